"""Quality rules and line labels that decide which documents stay.

Counting rules find texts that are too short or repeat themselves. A linear-chain
conditional random field then labels every line as content or boilerplate by
Viterbi decoding; a document stays if content lines hold enough of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.words import Texts, Words, chunks, lowered, mix, whole_windows, window_hashes

SAMPLE = 2000
SAMPLE_BYTES = 20_000
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MIN_WORDS = 20
MOST_REPEATED = 30
MIN_CONTENT = 0.3
FEATURES = 12


def _kind(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


_UPPER = _kind(bytes(range(65, 91)))
_DIGIT = _kind(bytes(range(48, 58)))
_STOP = _kind(b".!?")
_LETTER = _kind(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def _sums(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of set flags in each slice."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
    return total[end] - total[start]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


@dataclass
class Measures:
    """Counts of each text, and features of each line with a word."""

    words: Words
    lines: Words
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    line_words: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Measures":
        texts = Texts.of(column)
        words = Words.of(texts)
        data = texts.data[: texts.size]
        runs = Words.of(texts, lines=True)
        line_words = np.searchsorted(words.start, runs.end) - np.searchsorted(words.start, runs.start)
        full = line_words > 0
        start, end, line_words = runs.start[full], runs.end[full], line_words[full]
        lines = Words(texts, start, end, np.searchsorted(start, texts.at))
        leads = (data & 0xC0) != 0x80  # first bytes of code points
        word_lengths = _sums(leads, words.start, words.end)
        per_text = lambda values, items: np.diff(np.concatenate([[0], np.cumsum(values)])[items.first])

        keys = mix(lines.hashes() + lines.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, earliest = np.unique(keys, return_index=True)
        again = np.ones(len(keys), dtype=np.int64)
        again[earliest] = 0

        hashes = words.hashes()
        first = whole_windows(words.first, 8)
        windows = window_hashes(hashes, 8)[first] if len(first) else np.zeros(0, np.uint64)
        owner = np.searchsorted(words.first, first, side="right") - 1
        twice = first[_repeated(mix(windows + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
        cover = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + 8, -1)
        covered = np.cumsum(cover[:-1]) > 0

        size = np.maximum(end - start, 1)
        share = lambda table: _sums(table[data], start, end) / size
        symbols = _sums(SYMBOLS[data], start, end) / line_words
        chars = _sums(leads & (data != 32), start, end) / line_words
        letters = np.maximum(_sums(_LETTER[data], start, end), 1)
        folded = words.texts.hashes(words.start, words.end, lowered(texts.data))
        at = np.searchsorted(words.start, start)
        next_same = np.zeros(len(hashes), dtype=bool)
        next_same[:-1] = folded[1:] == folded[:-1]
        features = np.column_stack(
            [
                np.ones(len(start)),
                np.log1p(line_words) / 3,
                np.abs(chars - 5) / 5,
                np.minimum(symbols, 3),
                symbols > 0.3,
                _sums(_UPPER[data], start, end) / letters,
                share(_DIGIT) * 3,
                _STOP[data[end - 1]] if len(end) else np.zeros(0),
                _sums(covered, at, at + line_words) / line_words,
                _sums(next_same, at, at + line_words) / line_words,
                again,
                _sums(_STOP[data], start, end) / line_words,
            ]
        )
        return cls(
            words, lines, per_text(word_lengths, words), np.diff(np.concatenate([[0], np.cumsum(SYMBOLS[data])])[texts.at]),
            per_text(again, lines), per_text(covered, words), line_words, features,
        )


@dataclass
class LineModel:
    """Weights of the random field: ``emit`` (features x 2 labels) and ``move`` (label x next label); label 1 is content."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Most likely labels of all lines (Viterbi), all texts at once, line by line."""
        scores = features @ self.emit
        labels = np.zeros(len(scores), dtype=np.int64)
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        live = int((counts > 0).sum())
        back = np.zeros((len(scores), 2), dtype=np.int64)
        best = scores[first[order[:live]]] if live else scores[:0]
        ends = np.zeros((len(counts), 2))
        for step in range(1, int(counts.max(initial=0)) + 1):
            still = int(np.searchsorted(-counts[order], -step))  # texts with more than ``step`` lines
            ends[order[still:live]] = best[still:]
            live, best = still, best[:still]
            if not live:
                break
            rows = first[order[:live]] + step
            paths = best[:, :, None] + self.move
            back[rows] = paths.argmax(1)
            best = paths.max(1) + scores[rows]
        state = ends.argmax(1)
        for step in range(int(counts.max(initial=0)) - 1, -1, -1):
            live = int(np.searchsorted(-counts[order], -step))
            texts = order[:live]
            rows = first[texts] + step
            labels[rows] = state[texts]
            state[texts] = back[rows, state[texts]]
        return labels


def fit_lines(features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 150) -> LineModel:
    """Train the random field by gradient ascent on the likelihood of the labels (one per line).

    Forward and backward sums run over all texts at once, padded to 64 lines; longer texts are cut.
    """
    cuts = np.unique(np.concatenate([first, *(np.arange(a, b, 64) for a, b in zip(first[:-1], first[1:]))])) if len(first) > 1 else first
    counts = np.diff(cuts)
    texts, width = len(counts), int(counts.max(initial=1))
    there = np.arange(width) < counts[:, None]
    x = np.zeros((texts, width, features.shape[1]))
    x[there] = features
    y = np.zeros((texts, width), dtype=np.int64)
    y[there] = labels
    one = np.eye(2)
    pair = there[:, 1:]
    seen_emit = np.einsum("twf,twl->fl", x, one[y] * there[..., None])
    seen_move = np.einsum("twa,twb->ab", one[y[:, :-1]] * pair[..., None], one[y[:, 1:]])
    theta = np.zeros((features.shape[1] + 2, 2))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    lines = max(int(there.sum()), 1)
    for turn in range(1, rounds + 1):
        emit, move = theta[:-2], theta[-2:]
        scores = x @ emit
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for k in range(1, width):
            new = np.logaddexp(ahead[:, k - 1, :1] + move[0], ahead[:, k - 1, 1:] + move[1]) + scores[:, k]
            ahead[:, k] = np.where(there[:, k, None], new, ahead[:, k - 1])
        for k in range(width - 2, -1, -1):
            after = scores[:, k + 1] + behind[:, k + 1]
            new = np.logaddexp(move[:, 0] + after[:, :1], move[:, 1] + after[:, 1:])
            behind[:, k] = np.where(there[:, k + 1, None], new, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None, None]
        single = np.exp(ahead + behind - total) * there[..., None]
        double = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None] - total[..., None]) * pair[..., None, None]
        slope = np.vstack([seen_emit - np.einsum("twf,twl->fl", x, single), seen_move - double.sum((0, 1))]) / lines - 1e-3 * theta
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return LineModel(theta[:-2], theta[-2:])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineModel:
    """Fit the line model on at most ``sample`` labelled documents, the same ones on every run.

    A document labelled as good counts as content throughout, one labelled as bad as
    boilerplate. At most the first 20,000 characters of each sampled text are used.
    Without labels of both kinds the model calls every line content.
    """
    known = labels.select(F.col("doc_id").alias("id"), "quality").where("quality IN (0, 1)").dropDuplicates(["id"])
    bad = F.when(F.col("quality") == 0, 0).otherwise(1)
    chosen = (
        known.withColumn("turn", F.xxhash64("id", "quality"))
        .orderBy(F.pmod("turn", F.lit(4)) * bad, "turn", "id")
        .limit(sample)
    )
    rows = (
        docs.select(F.col("doc_id").alias("id"), F.substring("text", 1, SAMPLE_BYTES).alias("text"))
        .join(F.broadcast(chosen), "id")
        .orderBy("turn", "id", "text")
        .limit(sample)
        .collect()
    )
    quality = np.array([r.quality for r in rows], dtype=np.int64)
    if len(set(quality.tolist())) < 2:
        return LineModel(np.zeros((FEATURES, 2)) + [[0, 1]] * np.eye(FEATURES, 1), np.zeros((2, 2)))
    texts = pa.RecordBatch.from_pydict({"text": pa.array([r.text for r in rows], pa.string())})
    parts = [Measures.of(part.column("text")) for part in chunks(iter([texts]), limit=1 << 19)]
    lines = np.concatenate([p.lines.counts for p in parts])
    features = np.concatenate([p.features for p in parts])
    return fit_lines(features, np.concatenate([[0], np.cumsum(lines)]), np.repeat(quality, lines))


RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double"
)


def _verdicts(model: LineModel, column: pa.Array) -> dict[str, pa.Array]:
    found = Measures.of(column)
    n_words = found.words.counts
    content = np.concatenate([[0], np.cumsum(found.line_words * model.decode(found.features, found.lines.first))])
    share = np.diff(content[found.lines.first]) / np.maximum(n_words, 1)
    failed = (n_words < MIN_WORDS) | (100 * found.n_repeat_words > MOST_REPEATED * n_words)
    values = (n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words)
    names = [part.split()[0] for part in RESULT.split(",")]
    return dict(zip(names, [*(pa.array(v, pa.int64()) for v in values), pa.array(failed), pa.array(~failed & (share >= MIN_CONTENT)), pa.array(share)]))


def judge(docs: DataFrame, model: LineModel) -> DataFrame:
    """Counts and verdict for every document: ``doc_id`` and the columns of ``RESULT``.

    ``docs`` needs ``doc_id`` and ``text``; a null text has no words and fails the rules.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": chunk.column("doc_id")} | _verdicts(model, chunk.column("text")))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {RESULT}")


def keep_good(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows of ``docs`` that the rules and the line labels keep, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield chunk.filter(_verdicts(model, chunk.column("text"))["kept"])

    return docs.mapInArrow(run, docs.schema)
