"""Removal of lines that recur across documents, found with a tree of line templates.

A line's place in the tree is fixed by its number of words and its first words,
where words with a digit count as variable. Lines in one leaf that agree in most
words share a template; the words in which they differ are its variable fields. A
template that turns up in a fixed number of different documents is boilerplate.

Near duplicates, exact copies among them, count as one document: what they share is
their text, and it stays unless enough other documents hold it. They are told by a sketch
of their n-grams, so that texts need not move for it.

Lines, templates and what is to be removed are tables, joined by hashes, so their
number is not bounded by the memory of one process. Most lines share their leaf with too
few others to recur, so only hashes of them are kept; words are read in a second pass,
from the lines of leaves that a bitmap of fixed size lets through.

Whether a line goes depends on the line alone, and boilerplate has few different lines. So these
are sent to the texts, which stay where they are; only lines beyond a fixed number are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skylane.llm import blocks
from skylane.llm.similar import near_duplicates
from skylane.llm.words import Texts, Words, chunks, mix
from skylane.session import saved

LEADING = 3
ALIKE = 0.7
LEAST = 5
SKETCH = 64  # n-grams of a text that tell near duplicates
SLOT_BITS = 24  # hashes share this many bits of a 2 MB bitmap
SENT = 1 << 22  # different lines of boilerplate that are sent to all tasks, 8 bytes each
VARIABLE = 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ParsedLines:
    """Lines with at least one word: owning text, word hashes with variable ones masked, leaf and whole-line hash."""

    texts: Texts
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    count: np.ndarray
    tokens: np.ndarray
    leaf: np.ndarray
    line: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, often: np.ndarray | None = None) -> "ParsedLines":
        """Lines of a column of texts; with ``often`` (a bitmap of leaves), only those whose leaf it lets through."""
        texts = Texts.of(column)
        words, runs = Words.of(texts), Words.of(texts, lines=True)
        first = np.searchsorted(words.start, runs.start)
        count = np.searchsorted(words.start, runs.end) - first
        data = texts.data[: texts.size]
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57), dtype=np.int32)])

        def masked(at: np.ndarray) -> np.ndarray:
            start, end = words.start[at], words.end[at]
            return np.where(digits[end] > digits[start], np.uint64(VARIABLE), texts.hashes(start, end))

        leaf = count.astype(np.uint64) * _STEP
        for k in range(LEADING):
            leading = np.zeros(len(leaf), dtype=np.uint64)
            leading[count > k] = masked(first[count > k] + k)
            leaf = mix(leaf ^ leading)
        kept = count > 0
        if often is not None:
            kept &= _passes(often, leaf)
        first, count, leaf = first[kept], count[kept], leaf[kept]
        own = np.cumsum(count) - count
        place = np.arange(int(count.sum())) - np.repeat(own, count)
        tokens = masked(place + np.repeat(first, count))
        line = np.add.reduceat(mix(tokens + place.astype(np.uint64) * _STEP), own) if len(own) else np.zeros(0, np.uint64)
        return cls(texts, runs.text[kept], runs.start[kept], runs.end[kept], own, count, tokens, leaf, mix(line + count.astype(np.uint64)))

    def once(self) -> np.ndarray:
        """Indices of the lines without repeats inside a text."""
        order = np.lexsort((self.line, self.text))
        text, line = self.text[order], self.line[order]
        return order[(np.diff(text, prepend=-1) != 0) | (np.diff(line, prepend=line[:1]) != 0)]

    def without(self, gone: np.ndarray) -> pa.Array:
        """The texts without the lines in ``gone`` and the newline after each."""
        at, size = self.texts.at, self.texts.size
        edges = np.zeros(size + 1, dtype=np.int8)
        edges[self.start[gone]] = 1
        edges[np.minimum(self.end[gone] + 1, at[self.text[gone] + 1])] -= 1
        keep = np.cumsum(edges[:size], dtype=np.int8) == 0
        offsets = np.concatenate([[0], np.cumsum(keep)])[at]
        data = self.texts.data[:size][keep]
        return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _pairs(text: np.ndarray, line: np.ndarray) -> np.ndarray:
    """One hash for a line in a text."""
    return mix(mix(text.astype(np.uint64)) ^ line)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and different line."""
    for chunk in chunks(batches):
        lines = ParsedLines.of(chunk.column("text"))
        some = lines.once()
        columns = [chunk.column("mark").to_numpy()[lines.text[some]], lines.leaf[some].view(np.int64), lines.line[some].view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["mark", "leaf", "line"])


def _bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """Bits of the slots that the hashes in ``column`` fall into: 2 MB, however many there are."""
    slot = F.shiftrightunsigned(column, 64 - SLOT_BITS).alias("slot")
    bits = hashes.select(slot).groupBy(F.expr("slot div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toArrow()
    out = np.zeros(1 << SLOT_BITS - 6, dtype=np.int64)
    out[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
    return out.view(np.uint64)


def _passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash falls into a slot of ``bitmap``."""
    slot = hashes >> np.uint64(64 - SLOT_BITS)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _worded(often: np.ndarray):
    """Different lines of the leaves in ``often``: the line's words and how many texts of a chunk hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            lines = ParsedLines.of(chunk.column("text"), often)
            some = lines.once()
            _, at, texts = np.unique(lines.line[some], return_index=True, return_counts=True)
            some = some[at]
            tokens = [lines.tokens[a : a + n].astype("<u4").tobytes() for a, n in zip(lines.first[some], lines.count[some])]
            columns = [lines.leaf[some].view(np.int64), lines.line[some].view(np.int64), texts]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(tokens, pa.binary())], ["leaf", "line", "texts", "tokens"])

    return run


def templates_of(tokens: np.ndarray) -> np.ndarray:
    """For each line of a leaf (a row of word hashes) the first line of its template: the most similar one, or its own."""
    templates, first, out = np.empty_like(tokens), [], np.empty(len(tokens), dtype=np.int64)
    for k, line in enumerate(tokens):
        alike = (templates[: len(first)] == line).mean(1)
        best = int(alike.argmax()) if first else 0
        if first and alike[best] >= ALIKE:
            templates[best][templates[best] != line] = VARIABLE
        else:
            best = len(first)
            templates[best] = line
            first.append(k)
        out[k] = first[best]
    return out


def _templates(table: pa.Table) -> pa.Table:
    table = table.sort_by([("leaf", "ascending"), ("texts", "descending"), ("line", "ascending")])
    leaf, line, tokens = table.column("leaf").to_numpy(), table.column("line").to_numpy(), table.column("tokens").to_pylist()
    template = line.copy()
    cuts = np.append(np.flatnonzero(np.diff(leaf, prepend=~leaf[:1])), len(leaf))
    for k in np.flatnonzero(np.diff(cuts) > 1):
        a, b = cuts[k], cuts[k + 1]
        template[a:b] = line[a:b][templates_of(np.frombuffer(b"".join(tokens[a:b]), "<u4").reshape(b - a, -1))]
    return pa.table({"line": line, "template": template})


def recurring_templates(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Boilerplate in ``docs``: ``mark`` (hash of a text), ``line`` (hash of a line in it) and the line's ``template``.

    A template is boilerplate if at least ``least`` different documents hold it;
    near duplicates count as one.
    """
    bits = blocks.bin_bits(docs.sparkSession)
    texts = docs.select(F.xxhash64("text").alias("mark"), "text")
    lines = saved(texts.mapInArrow(_lines, "mark long, leaf long, line long"), "lines")
    often = _bitmap(lines.groupBy("leaf").agg(F.count("*").alias("texts")).where(F.col("texts") >= least), "leaf")
    worded = docs.select("text").mapInArrow(_worded(often), "leaf long, line long, texts long, tokens binary")
    different = worded.groupBy("leaf", "line").agg(F.sum("texts").alias("texts"), F.min("tokens").alias("tokens"))
    templates = different.groupBy(F.pmod(F.xxhash64("leaf"), F.lit(1 << bits)).alias("bin")).applyInArrow(_templates, "line long, template long")
    held = saved(lines.drop("leaf").join(templates, "line").distinct(), "template-lines")

    def recurring(found: DataFrame, document: str) -> DataFrame:
        return found.select("template", document).distinct().groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("template")

    again = saved(held.join(recurring(held, "mark"), "template", "left_semi"), "recurring-lines")
    classes = near_duplicates(texts.select(F.col("mark").alias("doc_id"), "text"), sketch=SKETCH)
    classes = classes.select(F.col("doc_id").alias("mark"), "class").distinct()
    boilerplate = again.join(recurring(again.join(classes, "mark"), "class"), "template", "left_semi")
    return saved(boilerplate.select("mark", "line", "template"), "boilerplate")


def drop_lines(docs: DataFrame, templates: DataFrame, count: str | None = None, sent: int = SENT) -> DataFrame:
    """``docs`` without the lines that ``recurring_templates`` found in them; with ``count``, a last column says how many went.

    A document that would lose every line with a word stays as it is, as do null
    texts. All other columns are carried along. ``templates`` must stem from a search that
    covered all texts of ``docs``. Up to ``sent`` different lines are sent to the texts; with more,
    each text is joined with the list of its own.
    """
    found = templates.select("line").distinct().limit(sent + 1).toArrow().column("line").to_numpy()
    mark = F.xxhash64(docs["text"])
    if len(found) <= sent:
        boilerplate, holders = np.sort(found.view(np.uint64)), _bitmap(templates, "mark")
        marked = docs.withColumn("text mark", mark)

        def holding(marks: pa.Array) -> np.ndarray:
            return _passes(holders, marks.to_numpy().view(np.uint64))

        def recurs(lines: ParsedLines, marks: pa.Array) -> np.ndarray:
            return boilerplate[np.searchsorted(boilerplate[:-1], lines.line)] == lines.line

    else:
        lists = templates.groupBy(F.col("mark").alias("text mark")).agg(F.collect_set("line").alias("lines to drop"))
        marked = docs.join(lists, mark == F.col("text mark"), "left").drop("text mark")

        def holding(lists: pa.Array) -> np.ndarray:
            return lists.is_valid().to_numpy(zero_copy_only=False)

        def recurs(lines: ParsedLines, lists: pa.Array) -> np.ndarray:
            owner = np.repeat(np.arange(len(lists)), pa.compute.list_value_length(lists).to_numpy())
            return np.isin(_pairs(lines.text, lines.line), _pairs(owner, lists.flatten().to_numpy().view(np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            told, chunk = chunk.column(chunk.num_columns - 1), chunk.select(chunk.schema.names[:-1])
            texts, dropped = chunk.column("text"), np.zeros(chunk.num_rows, dtype=np.int64)
            some = np.flatnonzero(holding(told))
            if len(some):
                lines = ParsedLines.of(texts.take(pa.array(some)))
                gone = recurs(lines, told.take(pa.array(some)))
                number = np.bincount(lines.text[gone], minlength=len(some))
                number[number == np.bincount(lines.text, minlength=len(some))] = 0
                dropped[some] = number
                shorter = lines.without(gone).cast(texts.type)
                source = np.arange(chunk.num_rows)
                source[some[number > 0]] = chunk.num_rows + np.flatnonzero(number)
                texts = pa.concat_arrays([texts, shorter]).take(pa.array(source))
            columns = [texts if name == "text" else chunk.column(name) for name in chunk.schema.names]
            names = list(chunk.schema.names)
            if count:
                columns.append(pa.array(dropped, pa.int64()))
                names.append(count)
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = [*docs.schema.fields, *([StructField(count, LongType())] if count else [])]
    return marked.mapInArrow(run, StructType(fields))
