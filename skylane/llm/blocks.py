"""Hashed occurrences packed into blocks, so that a shuffle moves few large rows.

A chunk of documents deals its occurrences (hash, document, position) out over
hash bins. Each bin gets one row per chunk; the top bits of a hash are its bin,
so only the rest is stored. Documents and positions are stored as compressed
differences. Bins and document groups follow ``spark.sql.shuffle.partitions``,
which is sized to the data, so one group stays small enough for one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HASH_BYTES = 7


def bin_bits(spark: SparkSession) -> int:
    """Bits of the hash that name a bin: at least 8, and at least one bin per shuffle partition."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(8, (partitions - 1).bit_length())


def squeeze(values: np.ndarray) -> bytes:
    """Integers as compressed differences."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    low, high = (int(steps.min()), int(steps.max())) if len(steps) else (0, 0)
    kind = next(k for k in ("i1", "i2", "i4", "i8") if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return kind[1].encode() + zstandard.compress(steps.astype("<" + kind).tobytes(), 1)


def expand(data: bytes) -> np.ndarray:
    """The integers that ``squeeze`` packed."""
    steps = np.frombuffer(zstandard.decompress(data[1:]), dtype="<i" + data[:1].decode())
    return np.cumsum(steps, dtype=np.int64)


def short(hashes: np.ndarray, width: int = HASH_BYTES) -> bytes:
    """The low ``width`` bytes of each hash."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def long(data: bytes, width: int = HASH_BYTES) -> np.ndarray:
    """Hashes without the bytes that ``short`` left out."""
    out = np.zeros((len(data) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def dealt(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(group, indices of its members in their given order) for every group that occurs."""
    if not len(groups):
        return
    keys = groups.astype(np.uint16) if int(groups.max()) < 1 << 16 else groups
    order = np.argsort(keys, kind="stable")
    sorted_keys = groups[order]
    cuts = np.flatnonzero(np.diff(sorted_keys)) + 1
    for part in np.split(order, cuts):
        yield int(groups[part[0]]), part


def document_groups(ids: np.ndarray, bits: int) -> np.ndarray:
    """Group of each document id, from 0 to ``2**bits - 1``.

    All bits of the id are folded together, so ids in steps of any power of two spread over all groups.
    """
    folded = np.zeros(len(ids), dtype=np.uint64)
    for shift in range(0, 64, bits):
        folded ^= ids.astype(np.uint64) >> np.uint64(shift)
    return (folded & np.uint64((1 << bits) - 1)).astype(np.int64)


def document_group(doc_id: Column, bits: int) -> Column:
    """``document_groups`` as a column expression."""
    folded = reduce(Column.bitwiseXOR, (F.shiftrightunsigned(doc_id, shift) for shift in range(0, 64, bits)))
    return folded.bitwiseAND((1 << bits) - 1)
