"""Key-membership tests: an exact semi join and a blocked Bloom-filter prefilter.

The Bloom filter is a table of 512-bit blocks ``(block, words ARRAY<BIGINT>[8])``.
Each key sets ``k`` bits inside one block chosen by a hash, so a probe needs one
equi-join on the block id and a bit test, all in native expressions:

* build: keys -> (block, word, bit) -> partial ``bit_or`` per (block, word) ->
  one row per block.  Duplicated or hot keys collapse in the partial aggregate.
* probe: every probe row computes its block and bit positions, joins the filter
  and keeps rows whose bits are all set.  The filter's size is fixed by
  ``expected`` and ``fpp`` before anything runs, so it is broadcast only when that
  bound fits ``max_broadcast_bytes``; otherwise the join shuffles, still exact.

Keys are hashed as strings, so both sides must be cast to one type first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 512
WORD_BITS = 64
WORDS_PER_BLOCK = BLOCK_BITS // WORD_BITS
# Blocked filters lose a little accuracy against a flat bit array; extra bits make up for it.
BLOCK_SLACK = 1.25
# Rough broadcast cost of one block row: 8 longs plus row overhead.
BYTES_PER_BLOCK = WORDS_PER_BLOCK * 8 + 48


@dataclass(frozen=True)
class BloomSpec:
    n_blocks: int
    k: int

    @property
    def size_bytes(self) -> int:
        return self.n_blocks * BYTES_PER_BLOCK


def bloom_spec(expected: int, fpp: float) -> BloomSpec:
    """Blocks and hash count for ``expected`` keys at false-positive rate ``fpp``."""
    if not 0 < fpp < 1:
        raise ValueError("fpp must lie in (0, 1)")
    n = max(int(expected), 1)
    bits = -n * math.log(fpp) / (math.log(2) ** 2) * BLOCK_SLACK
    k = max(1, round(bits / n / BLOCK_SLACK * math.log(2)))
    return BloomSpec(n_blocks=max(1, math.ceil(bits / BLOCK_BITS)), k=k)


def _key(col: str) -> Column:
    return F.col(col).cast("string")


def _block(col: str, spec: BloomSpec) -> Column:
    return F.pmod(F.xxhash64(_key(col), F.lit(-1)), F.lit(spec.n_blocks))


def _bit(col: str, i: int) -> Column:
    return F.pmod(F.xxhash64(_key(col), F.lit(i)), F.lit(BLOCK_BITS))


def build_bloom(keys: DataFrame, key_col: str, spec: BloomSpec) -> DataFrame:
    """The filter table (block, words) for the non-NULL keys of ``keys``."""
    bits = keys.where(F.col(key_col).isNotNull()).select(
        _block(key_col, spec).alias("block"),
        F.explode(F.array(*[_bit(key_col, i) for i in range(spec.k)])).alias("pos"))
    words = bits.groupBy("block", F.expr(f"CAST(pos DIV {WORD_BITS} AS INT)").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(pos % {WORD_BITS} AS INT))")).alias("bits"))
    per_block = words.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(WORDS_PER_BLOCK - 1)),
                        lambda w: F.coalesce(F.element_at(F.col("_m"), w), F.lit(0).cast("bigint")))
    return per_block.select("block", dense.alias("words"))


def probe_bloom(probe: DataFrame, key_col: str, bloom: DataFrame, spec: BloomSpec,
                max_broadcast_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Probe rows whose key may be in the filter (no false negatives)."""
    side = F.broadcast(bloom) if spec.size_bytes <= max_broadcast_bytes else bloom
    joined = probe.withColumn("_block", _block(key_col, spec)) \
        .join(side.withColumnRenamed("block", "_block"), "_block")
    positions = [f"_p{i}" for i in range(spec.k)]
    staged = joined.select("*", *[_bit(key_col, i).alias(p) for i, p in enumerate(positions)])
    test = " AND ".join(
        f"(shiftright(words[CAST({p} DIV {WORD_BITS} AS INT)], CAST({p} % {WORD_BITS} AS INT)) & 1) = 1"
        for p in positions)
    return staged.where(F.expr(test)).drop("_block", "words", *positions)


def semi_join(probe: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Probe rows whose key equals a build key exactly; build keys never multiply rows.

    Spark broadcasts the key side when its measured size allows and otherwise
    shuffles both sides once (AQE splits a skewed probe key).
    """
    return probe.join(keys.select(key_col), on=key_col, how="left_semi")
