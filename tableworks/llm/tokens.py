"""Token ids and token counts of texts, and totals kept current by signed changes."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import run_folder

CACHE_WORDS = 500_000
MARK = "\x01"
# Letters that lower-casing and Unicode normalization map one to one, then ASCII signs but no apostrophe.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
KEYS = ["source", "lang", "tokenizer"]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of a tokenizer in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _letter_encoder(path: str) -> Callable[[list[str]], list[bytes]] | None:
    """Ids of lower-case words of letters, by a faster library with the same vocabulary.

    The vocabulary marks the last letter of a word.  Here a mark byte after the word
    merges with its last letter before anything else does.  Returns None for a
    vocabulary whose ids do not follow the order of its merges.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, suffix = settings["model"], settings["model"].get("end_of_word_suffix")
    vocabulary = model["vocab"]
    merged = [vocabulary.get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
    if not suffix or None in merged or merged != sorted(merged) or "Lowercase" not in json.dumps(settings["normalizer"]):
        return None
    # Vocabularies over bytes write printable bytes as themselves and the others as letters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks, ids = {bytes([b]): b for b in range(256)}, np.zeros(256 + max(vocabulary.values()) + 1, "<u4")
    for token, number in vocabulary.items():
        body = token.removesuffix(suffix)
        if all(c in letters for c in body) and not token.startswith("<|"):
            spelled = bytes(letters[c] for c in body) + MARK.encode() * (body != token)
            rank = ranks.setdefault(spelled, 256 + number)
            ids[rank] = number
    encode = tiktoken.Encoding("words", pat_str=f"[^{MARK}]+{MARK}", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    ends = np.zeros(len(ids), bool)
    ends[[rank for spelled, rank in ranks.items() if spelled.endswith(MARK.encode())]] = True

    def encode_words(words: list[str]) -> list[bytes]:
        found = np.array(encode(MARK.join(words) + MARK), np.int64)
        data, stops = ids[found].tobytes(), ((np.flatnonzero(ends[found]) + 1) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *stops], stops)]

    return encode_words


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for tokenizers that drop white space.

    Such a tokenizer never joins letters across a space, so the ids of a text are those
    of its words in turn.  Words repeat far more often than texts, so each worker keeps
    the ids of the words it has met; the memory is emptied when it is full.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(path).encode
    encode_letters = _letter_encoder(path)
    known: dict[str, bytes] = {}
    signs: dict[str, bytes] = {"": b""}

    def exact(word: str) -> bytes:
        return np.array(encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(words: list[str]) -> None:
        plain = []
        for word in words:
            parts = _PLAIN_WORD.fullmatch(word) if encode_letters else None
            if parts:
                plain.append((word, parts[1].lower(), parts[2]))
            else:
                known[word] = exact(word)
        if plain:
            for (word, _, tail), ids in zip(plain, encode_letters([letters for _, letters, _ in plain])):
                if tail not in signs:
                    signs[tail] = exact(tail)
                known[word] = ids + signs[tail]

    def ids_of(text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        missing = [w for w in set(words) if w not in known]
        if missing:
            if len(known) > CACHE_WORDS:
                known.clear()
                signs.clear()
                signs[""] = b""
                missing = list(set(words))
            learn(missing)
        return np.frombuffer(b"".join([known[w] for w in words]), "<u4")

    return ids_of


def count_tokens(docs: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer`` and ``tokens`` of every document; a null text has no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path)
        for batch in batches:
            counts = [len(encode(t.as_py() or "")) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             ["source", "lang", "tokens"])

    return (docs.select(F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(run, "source string, lang string, tokens long")
            .select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens"))


class TokenTotals:
    """Additive totals of documents and tokens by source, language and tokenizer version.

    Every batch of changes is summed to one row per key and written to a folder named
    after the batch.  Totals are the sums over all batches, so a batch may hold inserts
    (``sign`` 1), deletes (-1), and revisions as a delete of the old and an insert of the
    new count.  A batch that is committed again replaces itself, so retries change nothing.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add the batch: rows of ``source``, ``lang``, ``tokenizer``, ``tokens`` and ``sign``.

        Null keys are a group of their own; rows with a null count or sign change nothing.
        """
        (changes.where("tokens IS NOT NULL AND sign IS NOT NULL").groupBy(*KEYS)
         .agg(F.sum("sign").cast("long").alias("documents"),
              F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"))
         .write.mode("overwrite").parquet(f"{self.folder}/batch={batch}"))

    def totals(self) -> DataFrame:
        """Current ``documents`` and ``tokens`` per key; keys whose documents are all deleted are left out."""
        return (self.spark.read.parquet(self.folder).groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 OR tokens <> 0"))


def document_token_totals(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k") -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    totals = TokenTotals(spark, run_folder(spark, "token_totals"))
    counted = count_tokens(docs, tokenizer_path(f"{tokenizer}.json"), tokenizer)
    totals.commit("initial", counted.withColumn("sign", F.lit(1)))
    return totals.totals()
