"""Packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and a rest. The
histogram of piece lengths (one number per length, whatever the corpus size) is
covered by patterns: shallow combinations of lengths that fill a sequence. The
repeat count of each pattern comes from non-negative least squares against the
histogram; the few pieces left by rounding are packed greedily. Each piece then
finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.tables import running_total
from skylane.llm.words import Texts, Words, chunks, lowered
from skylane.session import saved

LENGTH = 4096
END_ID = 2
CACHED_WORDS = 1_000_000

_caches: dict[str, "_WordIds"] = {}


class _WordIds:
    """Token ids of words, kept between the chunks and tasks of a worker up to a number of words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def add(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self.keys) + len(keys) > CACHED_WORDS:
            self.clear()
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter((i for ids in lists for i in ids), np.uint32, int(count.sum()))
        start = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, flat])
        order = np.argsort(all_keys := np.concatenate([self.keys, keys]), kind="stable")
        self.keys = all_keys[order]
        self.start = np.concatenate([self.start, start])[order]
        self.count = np.concatenate([self.count, count])[order]


def _units(texts: Texts) -> Words:
    """Words, cut once more before a full stop or comma that follows an ASCII letter; tokens never cross these cuts."""
    words = Words.of(texts)
    data = texts.data[: texts.size]
    low = data | 32
    stop = (data[1:] == 44) | (data[1:] == 46)
    cut = np.flatnonzero(stop & (low[:-1] >= 97) & (low[:-1] <= 122)) + 1
    cut = cut[~np.isin(cut, texts.at)] if len(cut) else cut
    start = np.sort(np.concatenate([words.start, cut]))
    end = np.sort(np.concatenate([words.end, cut]))
    return Words(texts, start, end, np.searchsorted(start, texts.at))


def token_ids(texts: Texts, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, and where each text starts (one more at the end).

    The tokenizer must drop white space and split at it, so that the ids of a text
    are those of its words; each distinct word is tokenised once.
    """
    cache = _caches.get(path) or _caches.setdefault(path, _WordIds(path))
    units = _units(texts)
    keys = units.hashes(lowered(texts.data) if cache.folds_case else None)
    marked = np.flatnonzero(texts.data[: texts.size] == 60)  # special tokens such as <|x|> keep their case
    if len(marked):
        odd = np.unique(np.searchsorted(units.start, marked, side="right") - 1)
        keys[odd] = ~texts.hashes(units.start[odd], units.end[odd])
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    new = np.flatnonzero(cache.look_up(distinct) < 0)
    if len(new):
        if len(cache.keys) + len(new) > CACHED_WORDS:
            cache.clear()
            new = np.arange(len(distinct))
        data = texts.data.tobytes()
        at = first[new]
        cache.add(distinct[new], [data[a:b].decode() for a, b in zip(units.start[at].tolist(), units.end[at].tolist())])
    found = cache.look_up(distinct)[which]
    count = cache.count[found]
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    ids = cache.ids[np.arange(total) + np.repeat(cache.start[found] - (ends - count), count)]
    return ids, np.concatenate([[0], ends])[units.first]


def _pieces(path: str, length: int, end_id: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            ids, at = token_ids(Texts.of(chunk.column("text")), path)
            rows = []
            for k, doc in enumerate(chunk.column("doc_id").to_pylist()):
                own = np.append(ids[at[k] : at[k + 1]], end_id).astype("<u4")
                for start in range(0, len(own), length):
                    piece = own[start : start + length]
                    rows.append((doc, start, len(piece), zlib.crc32(piece), len(own), piece.astype(np.int32) if with_ids else None))
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:5]]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array([r[5] for r in rows], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def _repeat_counts(counts: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern (one piece of length a, ``times`` of length b)."""
    size = len(counts)
    use = lambda x: np.bincount(a, x, size) + np.bincount(b, x * times, size)
    back = lambda r: r[a] + times * r[b]
    probe = np.ones(len(a))
    for _ in range(20):  # largest eigenvalue, for the step width
        probe = back(use(probe))
        scale = np.linalg.norm(probe)
        probe /= scale
    x = ahead = np.zeros(len(a))
    speed = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - back(use(ahead) - counts) / (1.05 * scale))
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


def plan_patterns(counts: np.ndarray, length: int = LENGTH, depth: int = 8, slack: int = 8) -> list[tuple[dict[int, int], int]]:
    """Patterns ({piece length: pieces}, repeats) that use up ``counts`` (pieces per length, from 0 to ``length``)."""
    left = counts.astype(np.int64).copy()
    out = []
    if left[length]:
        out.append(({length: 1}, int(left[length])))
        left[length] = 0
    have = np.flatnonzero(left)
    if len(have) > 1:
        patterns = []
        for a in have:  # fill the window beside one piece of length a with up to depth equal pieces
            times = np.minimum((length - a) // have, depth)
            gap = length - a - times * have
            good = np.flatnonzero((times > 0) & (gap <= slack))
            good = good[np.lexsort((gap[good], -left[have[good]]))[:12]]
            patterns += [(a, have[g], times[g]) for g in good]
        if patterns:
            a, b, times = map(np.array, zip(*patterns))
            repeats = np.floor(_repeat_counts(left.astype(float), a, b, times) + 1e-6).astype(np.int64)
            for k in np.argsort(-repeats, kind="stable"):
                if not repeats[k]:
                    break
                need = {int(a[k]): 1}
                need[int(b[k])] = need.get(int(b[k]), 0) + int(times[k])
                n = min(int(repeats[k]), *(int(left[size]) // m for size, m in need.items()))
                if n > 0:
                    out.append((need, n))
                    for size, m in need.items():
                        left[size] -= n * m
    sizes = np.flatnonzero(left).tolist()
    while sizes:
        need, room, top = {}, length, len(sizes)
        while (top := bisect_right(sizes, room, hi=top)) and room:
            size = sizes[top - 1]
            need[size] = min(room // size, int(left[size]))
            room -= size * need[size]
            top -= 1
        n = min(int(left[size]) // m for size, m in need.items())
        out.append((need, n))
        for size, m in need.items():
            left[size] -= n * m
            if not left[size]:
                sizes.remove(size)
    return out


def _places(patterns: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """For each use of a length in a pattern: first rank, pieces a sequence, first sequence and offset, by length and rank."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for need, n in patterns:
        offset = 0
        for size, m in need.items():
            first = rank.get(size, 0)
            rows.append((size, first, m, sequence, offset))
            rank[size] = first + n * m
            offset += size * m
        sequence += n
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "pieces", "sequence", "offset"), table.T))


def _placed(places: dict[str, np.ndarray]):
    key = (places["length"] << 48) + places["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(key, (size << 48) + rank, side="right") - 1
            turn = rank - places["rank"][at]
            sequence = places["sequence"][at] + turn // places["pieces"][at]
            offset = places["offset"][at] + turn % places["pieces"][at] * size
            columns = {c: batch.column(c) for c in batch.schema.names if c != "rank"}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    return place


def pack(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Place the tokens of every document in sequences of at most ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is
    its token ids and ``end_id`` (a null text: ``end_id`` alone). Returns one row per
    piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` if asked for.
    ``tokenizer_file`` must be readable on every executor.
    """
    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    kinds += ", ids array<int>" if with_ids else ""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = saved(texts.mapInArrow(_pieces(tokenizer_file, length, end_id, with_ids), kinds), "packing")
    counts = np.zeros(length + 1, dtype=np.int64)
    for size, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[size] = n
    ranked = running_total(
        pieces.withColumn("place", F.xxhash64("doc_id", "start", "ids_crc32")), ["length"], "place", F.lit(1).cast("long"), "rank"
    ).drop("place")
    return ranked.select(*pieces.columns, "rank").mapInArrow(_placed(_places(plan_patterns(counts, length))), f"{kinds}, sequence_id long, offset long")
