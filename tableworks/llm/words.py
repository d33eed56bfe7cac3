"""Words of texts as numbers, for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BASE = 0x100000001B3
_BLOCK = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, the start and end of every word in them, and each text's number of words.

    Words are runs of anything but ASCII white space; a null text has none.
    """
    texts = texts.cast(pa.binary())
    joined = b" ".join([t or b"" for t in texts.to_pylist()]) + b" "
    data = np.frombuffer(joined, np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    borders = np.cumsum(sizes.astype(np.int64) + 1)
    return data, starts, ends, np.diff(np.searchsorted(starts, borders), prepend=0)


def pieces(batch: pa.RecordBatch, column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about ``size`` bytes, or one longer text."""
    sums = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = sums[start - 1] if start else 0
        end = max(int(np.searchsorted(sums, before + size, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def word_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both halves of a 128-bit hash of every word in the texts, in order, and each text's number of words."""
    digests = [b"".join(map(xxhash.xxh3_128_digest, (t.as_py() or b"").split())) for t in texts.cast(pa.binary())]
    halves = np.frombuffer(b"".join(digests), np.uint64)
    return halves[::2], halves[1::2], np.array([len(d) // 16 for d in digests], np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in the texts, in order, and the number of words in each text."""
    data, starts, ends, counts = word_spans(texts)
    return hash_spans(data, starts, ends), counts


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes that depends on its bytes alone.

    Within a block, differences of running sums give the polynomial of a span; the few
    spans that cross a block's end are summed on their own.
    """
    out = np.empty(len(starts), np.uint64)
    first = starts // _BLOCK
    inner = (ends - 1) // _BLOCK == first
    bounds = np.searchsorted(first, np.arange(len(data) // _BLOCK + 2))
    for block in range(len(bounds) - 1):
        low, high = bounds[block], bounds[block + 1]
        if low == high:
            continue
        part = data[block * _BLOCK:(block + 1) * _BLOCK]
        sums = np.concatenate([[np.uint64(0)], np.cumsum((part + np.uint64(1)) * _UP[:len(part)], dtype=np.uint64)])
        a = starts[low:high] - block * _BLOCK
        b = np.minimum(ends[low:high] - block * _BLOCK, len(part))
        out[low:high] = (sums[b] - sums[a]) * _DOWN[a]
    for k in np.flatnonzero(~inner):
        total, power = 0, 1
        span = data[starts[k]:ends[k]]
        for at in range(0, len(span), _BLOCK):
            part = span[at:at + _BLOCK]
            total += int(((part + np.uint64(1)) * _UP[:len(part)]).sum(dtype=np.uint64)) * power
            power = power * pow(_BASE, _BLOCK, 1 << 64) % (1 << 64)
        out[k] = total % (1 << 64)
    return mix(out)
