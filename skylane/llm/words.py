"""Words of whole texts as flat arrays: positions, 64-bit hashes and hashes of word windows.

A word is a run of bytes other than ASCII space, tab, newline, vertical tab,
form feed and carriage return. All arrays cover one chunk of documents, so the
memory of a task is bounded by the chunk (or by the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MUL = np.uint64(0x9E3779B97F4A7C15)
_MUL2 = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x5851F42D4C957F2D
_LONG = 512
_MASK = np.array([0] + [(1 << (8 * k)) - 1 for k in range(1, 9)], dtype=np.uint64)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of about ``limit`` bytes of ``column``; a longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * _MUL2
    values = (values ^ (values >> np.uint64(29))) * _MUL2
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """The UTF-8 bytes of a chunk of texts (null counts as empty) with room for 8-byte reads at the end."""

    data: np.ndarray
    at: np.ndarray  # start of each text, and the end of the last

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = pa.array(column).cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        low = int(at[0])
        padded = np.zeros(int(at[-1]) - low + 8, dtype=np.uint8)
        padded[:-8] = raw[low : int(at[-1])]
        return cls(padded, at - low)

    @property
    def size(self) -> int:
        return len(self.data) - 8

    def hashes(self, start: np.ndarray, end: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of each byte slice, eight bytes at a time for all slices at once."""
        data = self.data if data is None else data
        reads = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
        length = end - start
        out = length.astype(np.uint64) * _MUL
        live = np.flatnonzero(length > 0)
        for step in range(_LONG // 8):
            if not len(live):
                break
            left = np.minimum(length[live] - 8 * step, 8)
            part = reads[start[live] + 8 * step] & _MASK[left]
            mixed = (out[live] ^ part) * _MUL
            out[live] = mixed ^ (mixed >> np.uint64(32))
            live = live[length[live] > 8 * (step + 1)]
        for k in live:  # slices beyond _LONG bytes are few: fold the rest of each at once
            tail = np.zeros(-(-(int(length[k]) - _LONG) // 8) * 8, dtype=np.uint8)
            tail[: int(length[k]) - _LONG] = data[int(start[k]) + _LONG : int(end[k])]
            salted = mix(tail.view("<u8") + np.arange(len(tail) // 8, dtype=np.uint64) * _MUL)
            out[k] ^= salted.sum(dtype=np.uint64)
        return mix(out)


@dataclass
class Words:
    """Words of a chunk: byte span of each, and the index of each text's first word (one more at the end)."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Texts, lines: bool = False) -> "Words":
        """Words, or with ``lines`` the runs between newlines that hold at least one byte."""
        size = texts.size
        inside = texts.data[:size] != 10 if lines else ~_SPACE[texts.data[:size]]
        before = np.zeros(size + 1, dtype=bool)
        before[1:] = inside
        before[texts.at] = False
        after = np.zeros(size + 1, dtype=bool)
        after[:size] = inside
        after[texts.at] = False
        start = np.flatnonzero(inside & ~before[:size])
        end = np.flatnonzero(inside & ~after[1:]) + 1
        return cls(texts, start, end, np.searchsorted(start, texts.at))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word lies in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        return self.texts.hashes(self.start, self.end, data)


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case, everything else unchanged."""
    upper = (data >= 65) & (data <= 90)
    return data + upper.astype(np.uint8) * np.uint8(32)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` hashes, modulo 2**64.

    The polynomial of a window is put together from those of its power-of-two
    parts, so a window costs a few multiplications whatever its size.
    """
    total = len(hashes) - size + 1
    if total <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, done = np.zeros(total, dtype=np.uint64), 0
    part, width = hashes.astype(np.uint64), 1
    left = size
    while left:
        if left & 1:
            out = out * np.uint64(pow(_BASE, width, 1 << 64)) + part[done : done + total]
            done += width
        left >>= 1
        if left:
            part = part[: len(part) - width] * np.uint64(pow(_BASE, width, 1 << 64)) + part[width:]
            width *= 2
    return mix(out)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Index of the first word of every window that lies within one text."""
    starts = np.maximum(np.diff(first) - size + 1, 0)
    shift = np.repeat(first[:-1] - (np.cumsum(starts) - starts), starts)
    return np.arange(int(starts.sum())) + shift
