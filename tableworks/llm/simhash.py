"""Near-duplicate documents by fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.components import connected_components
from tableworks.session import checkpointed

BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned fingerprint of a UTF-8 text; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    joined = b" ".join(words)
    last = ends[min(shingle_words, len(words)) - 1:]
    shingles = (joined[a:b] for a, b in zip(starts, last))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", len(last))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _text_key(text: Column) -> Column:
    return F.coalesce(F.sha2(text.cast("string"), 256), F.lit(""))


def fingerprints(docs: DataFrame, shingle_words: int = 4, with_key: bool = False) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed BIGINT) of every document, and a ``text_key`` if asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "fingerprint", "text_key"][:len(batch.columns)])

    key = [_text_key(F.col("text")).alias("text_key")] * with_key
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *key)
            .mapInArrow(run, "doc_id long, fingerprint long" + ", text_key string" * with_key))


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each pair of bits is set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, BITS * BITS), pa.int32()),
                                          pa.array([rows, *total.ravel()], pa.float64())], ["cell", "n"])

    cells = dict(prints.select("fingerprint").mapInArrow(run, "cell int, n double")
                 .groupBy("cell").agg(F.sum("n")).collect())
    return int(cells.get(-1, 0)), np.array([cells.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def correlated_groups(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of like size that keep correlated bits together."""
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    bound = np.abs((both / n - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(bound, 0)
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(free, key=lambda b: bound[b, free].max())]
        free.remove(group[0])
        while len(group) < -(-(len(free) + len(group)) // left) and free:
            group.append(max(free, key=lambda b: bound[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits, each with the number of differing bits up to which it is probed.

    Two fingerprints within ``distance`` differ, in at least one group, by no more
    than that group's threshold if the thresholds plus one add up to ``distance + 1``.
    Among all such thresholds, and over several numbers of groups, dynamic programming
    picks the cheapest by the expected number of probes and candidates, taken from how
    often each bit is set over all fingerprints.  The choice changes the cost, not the links.
    """
    share = np.diag(both) / n
    differs = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        state = {0: (0.0, [])}
        for group in correlated_groups(n, both, parts):
            chance = np.array([1.0])
            for p in differs[group]:
                chance = np.convolve(chance, [1 - p, p])
            step: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in state.items():
                for extra in range(distance + 2 - used):
                    probes = sum(comb(len(group), k) for k in range(extra))
                    if probes > 4000:
                        break
                    found = cost + (n * (probes + 1) + n * n / 2 * chance[:extra].sum() if extra else 0)
                    if found < step.get(used + extra, (float("inf"),))[0]:
                        step[used + extra] = (found, chosen + [(group, extra - 1)] * bool(extra))
            state = step
        if distance + 1 in state and state[distance + 1][0] < best[0]:
            best = state[distance + 1]
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _near_pairs(prints: DataFrame, plan: list[tuple[list[int], int]], distance: int) -> DataFrame:
    """Pairs ``a < b`` of ids whose fingerprints differ in at most ``distance`` bits, some of them repeated."""
    groups = ", ".join(f"struct({g} AS part, {_literal(_signed(bits))} AS mask)" for g, (bits, _) in enumerate(plan))
    probes = ", ".join(f"struct({g} AS part, {_literal(_signed(bits))} AS mask, {_literal(_signed(flip))} AS flip)"
                       for g, (bits, most) in enumerate(plan)
                       for k in range(most + 1) for flip in combinations(bits, k))
    index = (prints.select("id", "fingerprint", F.expr(f"explode(array({groups}))").alias("g"))
             .select(F.col("g.part").alias("part"), F.expr("fingerprint & g.mask").alias("bits"),
                     F.col("id").alias("b"), F.col("fingerprint").alias("fb")))
    asked = (prints.select("id", "fingerprint", F.expr(f"explode(array({probes}))").alias("g"))
             .select(F.col("g.part").alias("part"), F.expr("(fingerprint & g.mask) ^ g.flip").alias("bits"),
                     F.col("id").alias("a"), F.col("fingerprint").alias("fa")))
    near = F.expr(f"a < b AND bit_count(fa ^ fb) <= {distance}")
    return asked.join(index, ["part", "bits"]).where(near).select("a", "b")


def _spanning_links(pairs: DataFrame) -> DataFrame:
    """Enough of the pairs to connect the same ids: a task drops pairs whose ends it has connected already.

    A large group of near copies has far more pairs than members; this leaves, per task,
    fewer links than members, so neither a shuffle nor a checkpoint holds all pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def root(node: int) -> int:
            while node in above:
                up = above[node]
                if up in above:
                    above[node] = above[up]
                node = up
            return node

        for batch in batches:
            keep = []
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                low, high = sorted((root(a), root(b)))
                keep.append(low < high)
                if low < high:
                    above[high] = low
            yield batch.filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def fingerprint_components(prints: DataFrame, distance: int) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest id reachable over steps of at most ``distance`` bits.

    ``prints`` holds one row per distinct ``fingerprint`` with its ``id``.
    """
    n, both = _bit_counts(prints)
    pairs = _near_pairs(prints, allocate(max(n, 1), both, distance), distance)
    components = connected_components(_spanning_links(pairs))
    return (prints.join(components, F.col("id") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("component", "id").alias("component_id")))


def _literal(value: int) -> str:
    # The smallest BIGINT cannot be written as a literal.
    return f"{value}L" if value != -(1 << 63) else "(-9223372036854775807L - 1L)"


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents link when their fingerprints differ in at most ``distance`` bits; the
    component is the smallest ``doc_id`` reachable over links.  Null and blank texts
    have fingerprint zero and link like any other.  Rows without a ``doc_id`` take the
    component of their fingerprint, null if no row with an id shares it.  Documents
    with equal fingerprints are one node, so groups of copies cost one row each.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL"))
    return (prints.join(fingerprint_components(nodes, distance), "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs``, all columns, without near-duplicates of a document that stays.

    Of each component the text of the smallest ``doc_id`` stays, once.  Different texts that
    share an id stay unless they are near-duplicates; rows without an id all stay.
    """
    prints = checkpointed(fingerprints(docs.where("doc_id IS NOT NULL"), shingle_words, True))
    # Texts that share an id are told apart, so the fingerprints themselves are the nodes.
    nodes = checkpointed(prints.select("fingerprint", F.col("fingerprint").alias("id")).distinct())
    texts = (prints.join(fingerprint_components(nodes, distance), "fingerprint")
             .groupBy("component_id", "doc_id", "text_key").agg(F.count("*").alias("n")))
    first = checkpointed(texts.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key", "n")).alias("first")).select("first.*"))
    # Packed as one value, the rows may have columns of any name.
    rows = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), _text_key(F.col("text")).alias("text_key"), F.struct("*").alias("row"))
    kept = rows.join(first, ["doc_id", "text_key"], "left_semi")
    if not first.where("n > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text_key"])
    return kept.select("row.*").unionByName(docs.where("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
