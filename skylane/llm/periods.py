"""Runs of words that repeat with a fixed period, and texts without the repeats.

A run is a longest stretch of words in which words one period apart are equal, for
the smallest such period. It counts if it holds the period at least ``TIMES`` times
and ``LEAST`` words. Every run is found:

* Periods up to ``DIRECT`` words are found by comparing all words with those a fixed
  lag later.
* Longer periods fall into scales. At each scale every block of words has a hash, and
  the blocks with the least hash of some window are its minimizers. A block as long as
  the period recurs in a run at exactly the period's distance, and so do the minimizers.
  Neighbouring minimizers with equal hashes therefore give seeds (a place and a lag),
  which are extended word by word in both directions.

A scale's blocks and windows are at most one and a half times its smallest period, so
that four repeats always hold two equal minimizers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.words import Texts, Words, chunks, mix, window_hashes

TIMES = 4
LEAST = 6
DIRECT = 8
_NONE = np.uint64((1 << 64) - 1)
_SALT = np.uint64(0x9E3779B97F4A7C15)


def scales(longest: int) -> Iterator[tuple[int, int]]:
    """(low, high) of each scale: it finds periods above ``low`` and up to ``high``, for texts of ``longest`` words."""
    low = DIRECT
    while TIMES * (low + 1) <= longest:
        high = 3 * (low + 1) // 2
        yield low, high
        low = high


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    total, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:total], values[width - span : width - span + total])


def minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the least of some ``width`` neighbouring ones."""
    if len(values) < width:
        return np.zeros(0, dtype=np.int64)
    least = np.pad(_sliding(np.minimum, values, width), width - 1)
    return np.flatnonzero((values == _sliding(np.maximum, least, width)) & (values != _NONE))


def _short_periods(hashes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(start, end, period) of the runs with short periods, by direct comparison at each lag."""
    for lag in range(1, min(DIRECT, len(hashes) - 1) + 1):
        same = np.zeros(len(hashes) - lag + 2, dtype=bool)
        same[1:-1] = hashes[lag:] == hashes[:-lag]
        across = (ends[:, None] - np.arange(lag)).ravel()  # the word one lag later is in another text
        same[across[(across > 0) & (across < len(same))]] = False
        start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        long = end - start + lag >= max(LEAST, TIMES * lag)
        yield start[long], end[long] + lag, lag


def _seeds(hashes: np.ndarray, first: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of neighbouring minimizers with equal hashes, in all texts long enough for the scale."""
    counts = np.diff(first)
    texts = np.flatnonzero(counts >= TIMES * (low + 1))
    counts = counts[texts]
    at = np.concatenate([[0], np.cumsum(counts)])
    moved = np.repeat(first[texts] - at[:-1], counts)
    blocks = window_hashes(hashes[np.arange(at[-1]) + moved], high)
    across = (at[1:, None] - np.arange(1, high)).ravel()
    blocks[across[across < len(blocks)]] = _NONE
    place = minimizers(blocks, high)
    owner = np.searchsorted(at, place, side="right").astype(np.uint64)
    key = mix(blocks[place] + owner * _SALT)
    order = np.argsort(key, kind="stable")
    key, place = key[order], place[order]
    lag = np.diff(place)
    some = np.flatnonzero((key[1:] == key[:-1]) & (lag > low) & (lag <= high))
    return place[some] + moved[place[some]], lag[some]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays are equal."""
    done, size = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done : done + size] != b[done : done + size])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, 2 * size
    return len(a)


def periodic_runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(start, end, period) of every run, by start, then period.

    ``hashes`` stand for the words of all texts, ``first`` is the number of each text's
    first word (one more at the end). Starts and ends count in the same numbers.
    """
    found = {}
    for start, end, lag in _short_periods(hashes, first[1:]):
        for run in zip(start.tolist(), end.tolist()):
            found.setdefault(run, lag)
    for low, high in scales(int(np.diff(first).max(initial=0))):
        place, lag = _seeds(hashes, first, low, high)
        order = np.lexsort((place, lag))
        done = (0, 0)  # lag and end of the last stretch: further seeds in it lead to the same one
        for p, q in zip(place[order].tolist(), lag[order].tolist()):
            if done[0] == q and p + q < done[1]:
                continue
            text = int(np.searchsorted(first, p, side="right"))
            a, b = int(first[text - 1]), int(first[text])
            start = p - _agreeing(hashes[a:p][::-1], hashes[a + q : p + q][::-1])
            end = p + _agreeing(hashes[p : b - q], hashes[p + q : b]) + q
            done = (q, end)
            if end - start >= TIMES * q:
                found.setdefault((start, end), q)  # a multiple of the period has the same stretch, and comes later
    return np.array(sorted((a, q, b) for (a, b), q in found.items()), dtype=np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    which = np.flatnonzero(keep)
    length = words.end[which] - words.start[which] + 1
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    data = words.texts.data[np.arange(total) + np.repeat(words.start[which] - (ends - length), length)]
    data[ends - 1] = 32
    kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
    at = np.concatenate([[0], ends])[kept]
    last = ends[kept[1:][np.diff(kept) > 0] - 1] - 1  # the space after a text's last word
    data, gone = np.delete(data, last), np.concatenate([[0], np.cumsum(np.diff(kept) > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(kept) - 1, [None, pa.py_buffer((at - gone).astype(np.int64)), pa.py_buffer(data)])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text, and the text with each run cut to its first period.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (``start``,
    ``length`` and ``period`` in words, by start, then period) and ``collapsed`` (the words
    left, joined by one space). A word stays if no run holds it after its first period.
    A null text, like one without words, has no runs and an empty ``collapsed``. Rows are
    judged alone, so repeated rows give repeated results; columns beside ``doc_id`` and ``text`` are ignored.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words.of(Texts.of(chunk.column("text")))
            start, end, period = periodic_runs(words.hashes(), words.first).T
            steps = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(steps, start + period, 1)
            np.add.at(steps, end, -1)
            text = np.searchsorted(words.first, start, side="right") - 1
            cuts = np.searchsorted(text, np.arange(chunk.num_rows + 1))
            rows = pa.StructArray.from_arrays([pa.array(c) for c in (start - words.first[text], end - start, period)], fields=list(kind))
            columns = {
                "doc_id": chunk.column("doc_id"),
                "n_words": pa.array(words.counts, pa.int64()),
                "runs": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows),
                "collapsed": _joined(words, np.cumsum(steps[:-1]) == 0).cast(pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
