"""Find stretches of a text that repeat with a short period, and cut them to one period.

A word is a basic factor of length 1; two equal factors side by side name a factor of
twice the length.  For every length, the places where a factor occurs again within a
window of twice that length lie in arithmetic progressions, and the step of a
progression is the period of a run around it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 6
LEAST_EXPONENT = 4
BLOCK_WORDS = 500_000


def _repeated(names: np.ndarray) -> np.ndarray:
    """Names of factors that occur more than once; the others become -1."""
    return np.where(np.bincount(names)[names] > 1, names, -1) if len(names) else names


def _agreement(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from each ``left`` on equal those from ``right`` on, or those before them."""
    size = len(levels[0])
    total = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        shift = total if forward else -total - step
        a, b = left + shift, right + shift
        inside = (b < size) & (a >= 0)
        names = levels[k][np.where(inside, a, 0)]
        total += step * (inside & (names >= 0) & (names == levels[k][np.where(inside, b, 0)]))
    return total


def find_runs(words: np.ndarray, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> np.ndarray:
    """All runs of a sequence of small whole numbers: ``start``, ``length``, ``period``, in that order.

    A run is a stretch with a smallest period that no neighbouring word extends.  It counts
    if it has ``least_length`` words and ``least_exponent`` (4 or more) periods.

    A factor at least as long as the period of a run occurs again exactly one period later,
    so every period is proposed at the shortest power of two that reaches it, and there only.
    """
    size, names, levels = 1, _repeated(words), []
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while True:
        levels.append(names)
        at = np.flatnonzero(names >= 0)
        order = at[np.argsort(names[at], kind="stable")]
        gaps = np.where(names[order[1:]] == names[order[:-1]], np.diff(order), 0)
        even = np.flatnonzero((gaps[:-1] == gaps[1:]) & (gaps[:-1] <= size) & (2 * gaps[:-1] > size))
        starts.append(order[even])
        periods.append(gaps[even])
        at = at[at + size < len(names)]
        at = at[names[at + size] >= 0]
        if not len(at):
            break
        pairs = names[at].astype(np.int64) * len(names) + names[at + size]
        longer = _repeated(np.unique(pairs, return_inverse=True)[1])
        names = np.full(len(names), -1, np.int32)
        names[at] = longer
        size *= 2
    # Neighbouring places with one period lie in the same run: extend the first of them.
    places = np.unique(np.concatenate(periods) * (len(words) + 2) + np.concatenate(starts))
    places = places[np.diff(places, prepend=-2) > 1]
    period, start = np.divmod(places, len(words) + 2)
    before = _agreement(levels, start, start + period, False)
    length = before + period + _agreement(levels, start, start + period, True)
    runs = np.column_stack([start - before, length, period])
    runs = runs[length >= np.maximum(least_length, least_exponent * period)]
    return np.unique(runs, axis=0)[:, [0, 1, 2]] if len(runs) else runs


def _blocks(texts: list[bytes | None]) -> Iterator[tuple[list[list[bytes]], np.ndarray]]:
    """The words of some texts at a time, with a number for each word that no other text shares."""
    number = count()
    split: list[list[bytes]] = []
    names: list[int] = []
    for text in texts:
        known: defaultdict[bytes, int] = defaultdict(number.__next__)
        split.append((text or b"").split())
        names += [known[w] for w in split[-1]]
        if len(names) >= BLOCK_WORDS:
            yield split, np.array(names, np.int32)
            number, split, names = count(), [], []
    yield split, np.array(names, np.int32)


def collapse_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` in words from 0, ``length``, ``period``, by
    start) and ``collapsed`` (the kept words, one space between them), one row per row of
    ``docs``.  Words are runs of anything but ASCII white space and compare exactly.  A null,
    empty or blank text has no words and no runs.  Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            done = 0
            for texts, names in _blocks(batch.column(1).to_pylist()):
                sizes = np.array([len(t) for t in texts], np.int64)
                ends = np.cumsum(sizes)
                runs = find_runs(names, least_length, least_exponent)
                change = np.zeros(len(names) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                keep = np.cumsum(change) == 0
                owner = np.searchsorted(ends, runs[:, 0], side="right")
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                runs[:, 0] -= (ends - sizes)[owner]
                found, kept = [], []
                for k, words in enumerate(texts):
                    own = runs[bounds[k]:bounds[k + 1]].tolist()
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                    mask = keep[ends[k] - sizes[k]:ends[k]].tolist() if own else ()
                    kept.append(b" ".join([w for w, good in zip(words, mask) if good] if own else words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array(sizes), pa.array(found, kind),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])
                done += len(texts)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
            .mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"))
