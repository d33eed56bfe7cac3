"""Remove long passages that an earlier document already holds.

A window is a run of ``WINDOW`` words.  Consecutive windows that share their minimizer,
the smallest hash among the word groups inside them, form one packed string.  Equal
windows have equal minimizers, so they meet in the bucket of that minimizer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.words import mix, pieces, word_digests
from tableworks.session import checkpointed

WINDOW = 50
GROUP = 8
LONGEST = 64
BUCKET_STRINGS = 200
# A run by its minimizer and the two halves of a 128-bit hash of its words.
RUN = ["minimizer", "content", "content2"]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def packed_runs(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """The runs of windows that share a minimizer, over a batch of texts.

    Returns, per run: the text's row, the first window's position in words, the number
    of windows (``LONGEST`` at most), the minimizer and the two halves of a 128-bit hash of
    all the run's words.
    """
    group = min(GROUP, window)
    words, others, counts = word_digests(texts)
    ends = np.cumsum(counts)
    if len(words) < window:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    grams = np.zeros(len(words) - group + 1, np.uint64)
    for k in range(group):
        grams = grams * _STEP + words[k:k + len(grams)]
    grams = mix(grams)
    # The least of each window's groups, by doubling the width covered.
    width, needed = 1, window - group + 1
    while 2 * width <= needed:
        grams = np.minimum(grams[:-width], grams[width:])
        width *= 2
    if width < needed:
        grams = np.minimum(grams[:width - needed], grams[needed - width:])
    row = np.repeat(np.arange(len(counts)), np.maximum(counts, 0))[:len(grams)]
    at = np.flatnonzero(np.arange(len(grams)) + window <= ends[row])
    row, least = row[at], grams[at]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (least[1:] != least[:-1])
    run = np.flatnonzero(fresh)
    place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
    run = np.flatnonzero(place % LONGEST == 0)
    sizes = np.diff(np.append(run, len(at)))
    start = at[run]
    up, down = _powers(_STEP, len(words)), _powers(_BACK, len(words))[start]
    halves = []
    for part in (words, others):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(part * up, dtype=np.uint64)])
        halves.append(mix((sums[start + sizes + window - 1] - sums[start]) * down))
    return row[run], start - (ends - counts)[row[run]], sizes, least[run].view(np.int64), *(h.view(np.int64) for h in halves)


def _runs(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in pieces(whole, 2)):
            row, first, size, *run_key = packed_runs(batch.column(2), window)
            keys = batch.select([0, 1]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(first, pa.int32()), pa.array(size, pa.int32()), *map(pa.array, run_key)],
                ["doc_id", "text_key", "first", "size", *RUN])

    return (docs.where("doc_id IS NOT NULL").select("doc_id", "text_key", "text")
            .mapInArrow(run, "doc_id long, text_key long, first int, size int, minimizer long, content long, content2 long"))


def _packed_strings(wanted: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """The words of each wanted run as one string, or, in a crowded bucket, a digest per window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(batch.column(k).to_pylist() for k in range(3))):
                words = (text or b"").split()
                for r in runs:
                    part = words[r["first"]:r["first"] + r["size"] + window - 1]
                    key = (*(r[k] for k in RUN), doc)
                    if r["crowded"]:
                        rows += [(*key, i, xxhash.xxh3_128_digest(b" ".join(part[i:i + window]))) for i in range(r["size"])]
                    else:
                        rows.append((*key, -1, b" ".join(part)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.int32()), pa.array(columns[5], pa.binary())],
                [*RUN, "doc_id", "i", "packed"])

    by_text = (wanted.groupBy("doc_id", "text_key")
               .agg(F.collect_list(F.struct(*RUN, "first", "size", "crowded")).alias("runs")))
    return (docs.join(by_text, ["doc_id", "text_key"]).select("doc_id", F.col("text").cast("binary"), "runs")
            .mapInArrow(run, "minimizer long, content long, content2 long, doc_id long, i int, packed binary"))


def _sort_buckets(strings: DataFrame, window: int) -> DataFrame:
    """For every packed string, the windows that a smaller document in its bucket holds too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple[int, int, int, int, list[int]]] = []
        for minimizer, bucket in groupby(rows, key=lambda r: r[0]):
            windows, repeated = [], {}
            for _, *content, doc, packed in bucket:
                words = packed.split(b" ")
                repeated[*content, doc] = []
                windows += [(b" ".join(words[i:i + window]), doc, (*content, doc), i) for i in range(len(words) - window + 1)]
            windows.sort()
            for _, same in groupby(windows, key=lambda w: w[0]):
                least = None
                for _, doc, key, i in same:
                    least = doc if least is None else least
                    if doc > least:
                        repeated[key].append(i)
            out += [(minimizer, *key, found) for key, found in repeated.items()]
            if len(out) >= 5000:
                yield _repeated_batch(out)
                out = []
        yield _repeated_batch(out)

    return (strings.repartition("minimizer").sortWithinPartitions("minimizer")
            .select(*RUN, "doc_id", "packed")
            .mapInArrow(run, "minimizer long, content long, content2 long, holder long, repeated array<int>"))


def _repeated_batch(rows: list[tuple[int, int, int, int, list[int]]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.list_(pa.int32()))],
                                      [*RUN, "holder", "repeated"])


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Windows that a document with a smaller id holds too.

    ``docs`` holds ``doc_id``, ``text_key`` and ``text``.  Returns ``doc_id``, ``text_key``, the
    position ``first`` and number ``size`` of a run of windows, and ``repeated``, the windows
    within the run; null means all of them.

    A minimizer found in one document only needs no further look.  Strings with one 128-bit
    hash are alike; a bucket of nothing else is settled by its smallest document.  For the
    others one copy of each distinct string, from the smallest document that holds it,
    travels to its bucket; every later document repeats the whole string.  A bucket of more than ``BUCKET_STRINGS`` distinct
    strings, as many near copies of a text make, would burden one task: its windows are
    instead compared one by one under their 128-bit digests, which spread over all tasks.
    """
    runs = checkpointed(_runs(docs, window))
    shared = checkpointed(runs.groupBy("minimizer").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"),
        *[f(c).alias(f"{c}_{n}") for c in RUN[1:] for n, f in (("low", F.min), ("high", F.max))]).where("owner < last")
        .select("minimizer", "owner", F.expr("content_low = content_high AND content2_low = content2_high").alias("alike")))
    met = checkpointed(runs.join(shared, "minimizer"))
    alike = met.where("alike AND doc_id > owner").select(
        "doc_id", "text_key", "first", "size", F.lit(None).cast("array<int>").alias("repeated"))

    mixed = met.where("NOT alike")
    distinct = checkpointed(mixed.groupBy(*RUN).agg(
        F.min(F.struct("doc_id", "text_key", "first", "size")).alias("r")).select(*RUN, "r.*"))
    crowds = distinct.groupBy("minimizer").agg((F.count("*") > BUCKET_STRINGS).alias("crowded"))
    packed = checkpointed(_packed_strings(distinct.join(crowds, "minimizer"), docs, window))
    single = packed.where("i >= 0")
    shared_windows = (single.groupBy("packed").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                      .where("owner < last").select("packed", "owner"))
    later = single.join(shared_windows, "packed").where("doc_id > owner").select(*RUN, "doc_id", "i")
    crowded = (single.where("i = 0").select(*RUN, "doc_id", F.lit(None).cast("int").alias("i"))
               .unionByName(later).groupBy(*RUN, F.col("doc_id").alias("holder"))
               .agg(F.collect_list("i").alias("repeated")))
    found = checkpointed(_sort_buckets(packed.where("i < 0"), window).unionByName(crowded))
    told = (mixed.join(found, RUN).where("doc_id > holder OR size(repeated) > 0")
            .select("doc_id", "text_key", "first", "size", F.expr("IF(doc_id > holder, NULL, repeated)").alias("repeated")))
    return alike.unionByName(told)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every word that lies in a window which a document with a smaller id holds too.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept`` (the kept words, one
    space between them), one row per row of ``docs``.  Words are runs of anything but
    ASCII white space.  Windows are judged on the given texts, not on what is left of
    them.  Texts of fewer than ``window`` words stay whole, null texts have no words, and
    rows without a ``doc_id`` have no order, so they stay whole and remove nothing.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    covers = (repeated_windows(keyed, window).distinct().groupBy("doc_id", "text_key")
              .agg(F.collect_list(F.struct("first", "size", "repeated")).alias("runs")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, removed, digests, kept = batch.column(0), [], [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                if runs.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    for r in runs.as_py():
                        hits = np.arange(r["size"]) if r["repeated"] is None else np.array(r["repeated"])
                        np.add.at(change, r["first"] + hits, 1)
                        np.add.at(change, r["first"] + hits + window, -1)
                    words = [w for w, c in zip(words, np.cumsum(change).tolist()) if not c]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
                digests.append(hashlib.sha256(kept[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return (keyed.join(covers, ["doc_id", "text_key"], "left").select("doc_id", F.col("text").cast("binary"), "runs")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after removing passages of 50 words that an earlier one holds."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
