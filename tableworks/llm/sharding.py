"""Place documents on shards through a permutation-filled lookup table."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number in each of ``size`` slots; ``size`` must be prime.

    Every shard has its own preference order over the slots, fixed by its name:
    it starts at an offset and moves by a constant step, which visits every slot
    because the size is prime.  Shards take turns, each claiming its next free
    slot, so their shares differ by one slot at most, and adding or removing a
    shard moves few slots besides its own.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    position = [zlib.crc32(f"offset {name}".encode()) % size for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    table = [-1] * size
    turn = 0
    for _ in range(size):
        shard = turn % len(shards)
        while table[position[shard]] >= 0:
            position[shard] = (position[shard] + step[shard]) % size
        table[position[shard]] = shard
        turn += 1
    return table


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows of ``slot`` and ``shard``; its size is the bound for broadcasting it."""
    filled = ",".join(map(str, fill_table(shards, size)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    return (spark.range(1).select(F.posexplode(F.split(F.lit(filled), ",")).alias("slot", "number"))
            .select("slot", names[F.col("number").cast("int")].alias("shard")))


def place(rows: DataFrame, key: Column, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, in constant time per row and without a shuffle.

    Rows with equal keys share a shard; rows with a null key share one too.  Columns
    of ``rows`` named ``slot`` or ``shard`` are replaced.  Shard names hold no line breaks.
    """
    slotted = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    return slotted.join(F.broadcast(lookup_table(rows.sparkSession, shards, size)), "slot")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """Assign every document to one of ``shards`` training shards: ``doc_id``, ``slot``, ``shard``.

    The document id is the key, so a hot source or a group of copies spreads over all shards.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id")
    names = [f"shard-{i:05d}" for i in range(shards)]
    return place(docs, F.col("doc_id"), names).select("doc_id", "slot", "shard")
