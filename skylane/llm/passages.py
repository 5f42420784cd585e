"""Removal of passages that already stand elsewhere in the corpus.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. The hashes
are counted in Spark: each hash bin gathers the occurrences of its windows from
all documents and marks all but the earliest. The marks go back to their
documents, where overlapping windows merge into maximal removal intervals.

A chunk of documents sends each distinct window once (its earliest occurrence
there; later ones are repeats whatever the others hold), so a passage that a
third of all documents share reaches its bin once per chunk, not once per
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm import blocks
from skylane.llm.words import Texts, Words, chunks, whole_windows, window_hashes

NO_ID = -(1 << 63)
_TAG_BITS = 16


def _later(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each occurrence has an equal hash at a smaller (document, start)."""
    out = np.zeros(len(hashes), dtype=bool)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    some = order[twice]
    if not len(some):
        return out
    start = at[some] >> _TAG_BITS
    some = some[np.lexsort((start, docs[some], hashes[some]))]
    fresh = np.ones(len(some), dtype=bool)
    fresh[1:] = hashes[some[1:]] != hashes[some[:-1]]
    least = some[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    out[some] = (docs[some] != docs[least]) | (at[some] >> _TAG_BITS != at[least] >> _TAG_BITS)
    return out


def _positions(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and (start << 16 | text tag) of every window.

    The tag tells apart rows that share an id but not their text.
    """
    first = whole_windows(words.first, size)
    hashes = window_hashes(words.hashes(), size)[first] if len(first) else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(words.first) - 1), np.maximum(words.counts - size + 1, 0))
    tag = words.texts.hashes(words.texts.at[:-1], words.texts.at[1:]) >> np.uint64(64 - _TAG_BITS)
    return hashes, text, ((first - words.first[text]) << _TAG_BITS) | tag.astype(np.int64)[text]


def _occurrences(size: int, bits: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            ids = chunk.column("doc").to_numpy()
            hashes, text, at = _positions(Words.of(Texts.of(chunk.column("text"))), size)
            docs = ids[text]
            later = _later(hashes, docs, at)
            bins = (hashes >> np.uint64(64 - bits)).astype(np.int64)
            rows = []
            for known in (False, True):  # known: already a repeat within the chunk
                own = np.flatnonzero(later == known)
                for group, part in blocks.dealt(bins[own]):
                    part = own[part]
                    packed = None if known else blocks.short(hashes[part])
                    rows.append((group, packed, blocks.squeeze(docs[part]), blocks.squeeze(at[part])))
            if rows:
                group, packed, docs, at = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group, pa.int32()), pa.array(packed, pa.binary()), pa.array(docs, pa.binary()), pa.array(at, pa.binary())],
                    ["bin", "hashes", "docs", "at"],
                )

    return deal


def _repeats(bits: int):
    def mark(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table.column(c).to_pylist() for c in ("hashes", "docs", "at"))))
        open_rows = [r for r in rows if r[0] is not None]
        known = [r for r in rows if r[0] is None]
        empty = np.zeros(0, np.int64)
        docs = np.concatenate([empty, *(blocks.expand(r[1]) for r in open_rows)])
        at = np.concatenate([empty, *(blocks.expand(r[2]) for r in open_rows)])
        later = _later(np.concatenate([np.zeros(0, np.uint64), *(blocks.long(r[0]) for r in open_rows)]), docs, at)
        docs = np.concatenate([docs[later], *(blocks.expand(r[1]) for r in known)])
        at = np.concatenate([at[later], *(blocks.expand(r[2]) for r in known)])
        order = np.lexsort((at, docs))
        docs, at = docs[order], at[order]
        out = [
            (group, blocks.squeeze(docs[part]), blocks.squeeze(at[part]))
            for group, part in blocks.dealt(blocks.document_groups(docs, bits))
        ]
        group, docs, at = zip(*out) if out else ((), (), ())
        return pa.table({"group": pa.array(group, pa.int64()), "docs": pa.array(docs, pa.binary()), "at": pa.array(at, pa.binary())})

    return mark


def _keep(size: int):
    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        empty = np.zeros(0, np.int64)
        docs = np.concatenate([empty, *map(blocks.expand, marks.column("docs").to_pylist())])
        at = np.concatenate([empty, *map(blocks.expand, marks.column("at").to_pylist())])
        order = np.lexsort((at, docs))
        docs, at = docs[order], at[order]
        out = []
        for chunk in chunks(iter(texts.to_batches())):
            ids = chunk.column("doc").to_numpy()
            source = Texts.of(chunk.column("text"))
            words = Words.of(source)
            tags = (source.hashes(source.at[:-1], source.at[1:]) >> np.uint64(64 - _TAG_BITS)).astype(np.int64)
            low, high = np.searchsorted(docs, ids), np.searchsorted(docs, ids, side="right")
            kept, removed = [], []
            for k, doc in enumerate(ids):
                a, b = int(words.first[k]), int(words.first[k + 1])
                mine = at[low[k] : high[k]]
                starts = np.unique(mine[(mine & ((1 << _TAG_BITS) - 1)) == tags[k]] >> _TAG_BITS)
                fresh = np.flatnonzero(np.diff(starts, prepend=-size - 1) > size)
                spans = [
                    (int(starts[i]), int(starts[j - 1]) + size)
                    for i, j in zip(fresh, [*fresh[1:], len(starts)])
                ]
                removed.append([{"start": s, "end": e} for s, e in spans])
                keep = np.ones(b - a, dtype=bool)
                for s, e in spans:
                    keep[s:e] = False
                kept.append(_joined(words, np.flatnonzero(keep) + a))
            out.append(
                pa.table(
                    {
                        "doc_id": pa.array(ids, mask=ids == NO_ID),
                        "n_words": pa.array(words.counts, pa.int64()),
                        "removed": pa.array(removed, _SPANS),
                        "kept": pa.array(kept, pa.string()),
                    }
                )
            )
        return pa.concat_tables(out) if out else _EMPTY

    return cut


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_EMPTY = pa.table(
    {"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "removed": pa.array([], _SPANS), "kept": pa.array([], pa.string())}
)


def _joined(words: Words, which: np.ndarray) -> str:
    """The given words (ascending) joined by one space."""
    if not len(which):
        return ""
    length = words.end[which] - words.start[which] + 1
    ends = np.cumsum(length)
    source = np.arange(int(ends[-1])) + np.repeat(words.start[which] - (ends - length), length)
    data = words.texts.data[source]
    data[ends - 1] = 32
    return data[:-1].tobytes().decode()


def drop_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """Each document without the words covered by a window that also starts earlier.

    Earlier means in a document with a smaller id, or in the same document
    further up. Windows are judged on the given texts, not on what is left of
    them. Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns
    are ignored): ``doc_id``, ``n_words``, ``removed`` (maximal intervals of word
    numbers, end exclusive) and ``kept`` (the other words joined by one space).

    A null text has no words; a null id counts as smaller than every other. Rows
    that share an id are versions of one document: windows at the same place do
    not repeat each other, so exact repeats of a row stay whole. Equal windows are
    told by a 64-bit hash.
    """
    spark = docs.sparkSession
    bits = blocks.bin_bits(spark)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    marks = (
        texts.mapInArrow(_occurrences(size, bits), "bin int, hashes binary, docs binary, at binary")
        .groupBy("bin")
        .applyInArrow(_repeats(bits), "group long, docs binary, at binary")
    )
    return (
        texts.withColumn("group", blocks.document_group(F.col("doc"), bits))
        .groupBy("group")
        .cogroup(marks.groupBy("group"))
        .applyInArrow(_keep(size), "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept string")
    )
