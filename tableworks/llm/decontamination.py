"""Find benchmark passages in documents by shared q-grams and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import checkpointed

Q = 8
TABLE_BITS = 22
CHUNK_BYTES = 1 << 21
BLOCK_BYTES = 2 << 20
QUOTE_BYTES = 150
QUOTE_SHARE = 0.85
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SIGNS = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


def plain(text: str | None) -> bytes:
    """The text in lower case as UTF-8, with one space for every run of white space and ASCII signs."""
    return b" ".join((text or "").lower().encode("utf-8", "ignore").translate(_SIGNS).split())


def _grams(data: bytes) -> np.ndarray:
    """Every run of ``Q`` bytes as one number."""
    count = len(data) - Q + 1
    grams = np.empty(max(count, 0), np.uint64)
    for shift in range(min(Q, len(grams))):
        grams[shift::Q] = np.frombuffer(data, "<u8", (count - shift + Q - 1) // Q, shift)
    return grams


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * _MIX) >> np.uint64(64 - TABLE_BITS)


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of all passages, sorted, with the passage and position of each."""

    item_ids: np.ndarray
    passages: list[bytes]
    quotes: np.ndarray
    edits: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    position: np.ndarray
    table: np.ndarray


def _quoted_parts(data: bytes) -> Iterator[bytes]:
    """Overlapping parts of an item, so that every quote of ``QUOTE_BYTES`` or ``QUOTE_SHARE`` of it holds a whole one."""
    quote = min(QUOTE_BYTES, int(len(data) * QUOTE_SHARE))
    size = min(QUOTE_BYTES * 2 // 3, int(len(data) * (2 * QUOTE_SHARE - 1)))
    last = len(data) - size
    for start in [*range(0, last, quote - size), last]:
        yield data[start:start + size]


def index_passages(items: list[tuple[int, str | None]], edit_share: float = 0.1,
                   passage_bytes: int = 400, least_bytes: int = 48) -> PassageIndex:
    """Cut each item into passages of up to ``passage_bytes`` at word ends and index their q-grams.

    Shorter, overlapping parts of each item are passages too and find quotes from it.
    A passage allows ``edit_share`` of its length in edits.  By the q-gram lemma a region
    within that budget shares at least ``length + 1 - Q * (edits + 1)`` q-grams with it.
    Items shorter than ``least_bytes`` must occur unchanged as whole words: a space on either
    side belongs to them and no edit is allowed.  With these spaces an item needs ``Q`` bytes; a
    shorter one is a single short word, which proves no leak, and is left out.
    """
    ids, passages, quotes = [], [], []
    for item, text in items:
        data = plain(text)
        if Q - 2 <= len(data) < least_bytes:
            ids.append(item)
            passages.append(b" " + data + b" ")
            quotes.append(False)
            continue
        pieces = -(-len(data) // passage_bytes)
        start = 0
        for left in range(pieces, 0, -1):
            end = len(data) if left == 1 else data.find(b" ", start + (len(data) - start) // left)
            end = len(data) if end < 0 else end
            if end - start >= least_bytes:
                ids.append(item)
                passages.append(data[start:end].strip())
                quotes.append(False)
            start = end
        if len(data) >= least_bytes:
            parts = list(_quoted_parts(data))
            ids += [item] * len(parts)
            passages += parts
            quotes += [True] * len(parts)
    sizes = np.array([len(p) for p in passages], np.int64)
    edits = (sizes * edit_share).astype(np.int64)
    edits = np.where(sizes < least_bytes + 2, 0, np.minimum(edits, (sizes + 1) // Q - 2))
    grams = [_grams(p) for p in passages]
    every = np.concatenate(grams) if grams else np.empty(0, np.uint64)
    order = np.argsort(every, kind="stable")
    distinct, first = np.unique(every[order], return_index=True)
    table = np.zeros(1 << TABLE_BITS, bool)
    table[_slots(every)] = True
    return PassageIndex(np.array(ids, np.int64), passages, np.array(quotes, bool), edits,
                        sizes + 1 - Q * (edits + 1), distinct, np.append(first, len(every)),
                        np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order],
                        np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else np.empty(0, int), table)


def banded_distance(passage: bytes, region: bytes, most: int) -> int:
    """The fewest edits that turn ``passage`` into some part of ``region``; ``most + 1`` if more.

    The part may start anywhere in the region; cells further from the diagonals that a
    start within the region's slack and ``most`` edits can reach are never filled.
    """
    if passage in region:
        return 0
    width = len(region) - len(passage) + 2 * most + 1
    if width <= most:
        return most + 1
    padded = np.zeros(len(passage) + width, np.uint8)
    room = min(len(region), len(padded) - most)
    padded[most:most + room] = np.frombuffer(region, np.uint8, room)
    differs = np.lib.stride_tricks.sliding_window_view(padded, width)[:len(passage)] \
        != np.frombuffer(passage, np.uint8)[:, None]
    steps = np.arange(width)
    starts = steps - most
    row = np.where((starts >= 0) & (starts <= len(region)), 0, most + 1)
    for i in range(len(passage)):
        # Cell k of row i stands for an end at region position i + k - most.
        cost = row + differs[i]
        np.minimum(cost[:-1], row[1:] + 1, out=cost[:-1])
        row = np.minimum.accumulate(cost - steps) + steps
        if i % 8 == 7 and row.min() > most:
            break
    return int(min(row.min(), most + 1))


def _search(data: bytes, index: PassageIndex) -> Iterator[tuple[int, int, int]]:
    """Passages found in ``data``: passage number, a position within it, edits."""
    grams = _grams(data)
    at = np.flatnonzero(index.table[_slots(grams)])
    if not len(at):
        return
    known = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    same = index.grams[known] == grams[at]
    at, known = at[same], known[same]
    low = index.first[known]
    times = index.first[known + 1] - low
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
    owner = index.owner[entry]
    keys = np.sort((owner << 40) + np.repeat(at, times) - index.position[entry] + CHUNK_BYTES)
    # An alignment within its edits stays on that many neighbouring diagonals and one more.
    # Such a band starts at every hit; it counts if enough hits follow within its width.
    owner = keys >> 40
    end = np.arange(len(keys)) + index.least[owner] - 1
    full = np.flatnonzero(end < len(keys))
    full = full[keys[end[full]] - keys[full] <= index.edits[owner[full]]]
    if not len(full):
        return
    bands, owner = keys[full] & ((1 << 40) - 1), owner[full]
    fresh = np.flatnonzero(np.append(True, np.diff(keys[full]) > index.edits[owner[1:]]))
    for a, b in zip(fresh, np.append(fresh[1:], len(full))):
        number = int(owner[a])
        most, size = int(index.edits[number]), len(index.passages[number])
        first, last = int(bands[a]) - CHUNK_BYTES, int(bands[b - 1]) - CHUNK_BYTES + most
        edits = banded_distance(index.passages[number], data[max(first - most, 0):last + size + most], most)
        if edits <= most:
            yield number, (first + last + size) // 2, edits


def _leaks_of(texts: list[str | None], index: PassageIndex) -> list[list[dict]]:
    """The benchmark items in each text, the whole list searched as a few long pieces."""
    found: list[dict[int, tuple[bool, int]]] = [{} for _ in texts]
    gap = b"\0" * Q
    rows: list[int] = []
    starts: list[int] = []
    parts: list[bytes] = []
    size = 0

    def search() -> None:
        for number, at, edits in _search(b"".join(parts), index):
            leaks = found[rows[int(np.searchsorted(starts, at, side="right")) - 1]]
            item = int(index.item_ids[number])
            # The edits of a part count only where no longer passage of the item is found.
            match = bool(index.quotes[number]), edits
            leaks[item] = min(match, leaks.get(item, match))

    step = CHUNK_BYTES // 2
    for row, text in enumerate(texts):
        data = b" " + plain(text) + b" "
        # Long texts are searched in pieces that overlap by more than a passage.
        for begin in range(0, len(data), step):
            piece = data[begin:begin + step + 1024]
            if size + len(piece) > CHUNK_BYTES - Q and parts:
                search()
                rows, starts, parts, size = [], [], [], 0
            rows.append(row)
            starts.append(size)
            parts += [piece, gap]
            size += len(piece) + Q
    search()
    return [[{"item_id": i, "edits": e} for i, (_, e) in sorted(leaks.items())] for leaks in found]


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, into: str = "leaks") -> DataFrame:
    """Every row of ``docs`` with a column ``into``: the ``item_id`` and ``edits`` of each benchmark item in its text.

    A quote of ``QUOTE_BYTES`` from an item, or of ``QUOTE_SHARE`` of a short one, is enough.
    ``benchmark`` holds ``item_id`` and ``text``.  Its size is measured first; a benchmark
    of more than ``BLOCK_BYTES`` is searched in blocks of about that size, one job after the
    other, so that neither tasks nor the driver ever hold more than one block.  Null texts and
    an empty benchmark have no leaks; items without an id are left out.  A column of ``docs``
    named ``into`` is replaced.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    text = F.col("text").cast("string")
    if blocks == 1:
        return docs.withColumn(into, _leak_finder(docs.sparkSession, items, edit_share)(text))
    keyed = docs.where("text IS NOT NULL").select(text.alias("text"))
    found = None
    for number in range(blocks):
        search = _leak_finder(docs.sparkSession, items.where(block == number), edit_share)
        part = checkpointed(keyed.select(F.sha2("text", 256).alias("_key"), F.explode(search("text")).alias("leak")).distinct())
        found = part if found is None else found.unionByName(part)
    leaks = found.groupBy("_key").agg(F.sort_array(F.collect_list("leak")).alias("_leaks"))
    none = F.array().cast("array<struct<item_id:bigint,edits:int>>")
    told = docs.drop(into).withColumn("_key", F.sha2(text, 256)).join(leaks, "_key", "left")
    return told.withColumn(into, F.coalesce("_leaks", none)).drop("_key", "_leaks").select(
        *[c for c in docs.columns if c.lower() != into.lower()], into)


def _leak_finder(spark: SparkSession, items: DataFrame, edit_share: float):
    shared = spark.sparkContext.broadcast(index_passages([tuple(r) for r in items.collect()], edit_share))

    @F.arrow_udf("array<struct<item_id:bigint,edits:int>>")
    def leaks(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
        return pa.array(_leaks_of(texts.to_pylist(), shared.value), kind)

    return leaks


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds or quotes, with up to a tenth of the text edited."""
    found = find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                       spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
