"""Pack documents into training sequences along a space-filling curve."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.tokens import tokenizer_path, word_encoder
from tableworks.llm.words import word_hashes

SEQUENCE = 4096
AXES = 4
AXIS_BITS = 10


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """The position of each row of ``points`` (whole numbers below ``2 ** bits``) on a Hilbert curve.

    Works from the highest bit down: a set bit flips the lower bits of the first axis, a
    clear one swaps them with that axis; the Gray code of the result is the position.
    """
    axes = [points[:, k].astype(np.int64).copy() for k in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            high = (axis >> bit) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(high, low, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flip = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> bit) & 1)
    return key


def curve_order(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``curve``: the Hilbert key of the document's hashed word vector.

    Each word votes up or down on every axis by bits of its hash.  The vote, divided by
    the root of the number of words, is spread evenly over the cells of an axis.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = word_hashes(batch.column(1))
            ends = np.cumsum(counts)
            points = np.empty((len(counts), AXES), np.int64)
            for axis in range(AXES):
                ones = np.concatenate([[0], np.cumsum((hashes >> np.uint64(63 - axis)) & np.uint64(1), dtype=np.int64)])
                votes = 2 * (ones[ends] - ones[ends - counts]) - counts
                share = 1 / (1 + np.exp(-1.7 * votes / np.sqrt(np.maximum(counts, 1))))
                points[:, axis] = np.minimum(share * (1 << AXIS_BITS), (1 << AXIS_BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_key(points, AXIS_BITS))],
                                             ["doc_id", "text", "curve"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, text string, curve long"))


def pack(docs: DataFrame, path: str, end_id: int = 2, sequence: int = SEQUENCE) -> DataFrame:
    """Cut all documents into sequences of at most ``sequence`` token ids, without padding.

    Documents are range-sorted along the curve, so neighbours in a sequence are alike.
    Each task lines up the ids of its documents, each document followed by ``end_id``, and
    cuts a sequence whenever one is full.  What is left at a task's end is cut into
    lengths that are powers of two, which need no padding.  A null text counts as empty
    and is its end id alone; repeated rows are packed like any others.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids``, the token ids as little-endian 32-bit numbers.
    """
    fields = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = word_encoder(path)
        number = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        open_pieces: list[tuple] = []
        filled = 0

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:-1]]
                                              + [pa.array(columns[-1], pa.binary())], fields)

        def piece(doc: int | None, start: int, ids: np.ndarray, total: int, at: int) -> tuple:
            data = ids.tobytes()
            return doc, start, len(ids), zlib.crc32(data), total, number, at, data

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                while start < len(ids):
                    part = ids[start:start + sequence - filled]
                    open_pieces.append((doc, start, part, len(ids)))
                    start += len(part)
                    filled += len(part)
                    if filled == sequence:
                        at = 0
                        for owner, begin, own, total in open_pieces:
                            rows.append(piece(owner, begin, own, total, at))
                            at += len(own)
                        open_pieces, filled = [], 0
                        number += 1
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
        # The rest: its binary digits are the lengths of its sequences.
        room = at = 0
        for owner, begin, own, total in open_pieces:
            while len(own):
                if at == room:
                    number += room > 0
                    room, at = 1 << (filled.bit_length() - 1), 0
                    filled -= room
                rows.append(piece(owner, begin, own[:room - at], total, at))
                taken = min(len(own), room - at)
                begin, at, own = begin + taken, at + taken, own[taken:]
        yield batch_of(rows)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (curve_order(docs).repartitionByRange(parts, "curve", "doc_id").sortWithinPartitions("curve", "doc_id", "text")
            .select("doc_id", "text")
            .mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                             "sequence_id long, offset long, ids binary"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k") -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: one row per piece, without its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, tokenizer_path(f"{tokenizer}.json")).drop("ids")
