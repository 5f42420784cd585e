"""Language identification by unigram pieces, summed over all segmentations.

Each language has its own probabilities for the pieces of one fixed public
vocabulary. The probability of a word in a language is the sum over every way to
cut it into pieces, found by a forward pass over its characters; a text's score
is the product over its words. The probabilities are learned by expectation
maximisation, with the same forward pass and its backward mirror.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.llm.words import Texts, Words, chunks, mix, window_hashes

UNKNOWN = "und"
PER_LANGUAGE = 500
SAMPLE_CHARS = 20_000
STRETCH = 32  # characters between two rescalings of the sums, which would run out of range in long words
RARE = 1e-8
CACHED_WORDS = 1_000_000


def vocabulary(path: str) -> list[str]:
    """Lower-case pieces in a sentencepiece file; word starts are marked by U+2581."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return sorted({model.id_to_piece(k).lower() for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_byte(k) or model.is_unknown(k))})


class Segmenter:
    """Pieces that occur in words, and sums over all segmentations."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        self.found = []
        for length in range(1, self.longest + 1):
            own = [k for k, p in enumerate(pieces) if len(p) == length]
            codes = self._codes("".join(pieces[k] for k in own))
            hashes = window_hashes(codes, length)[::length] if own else np.zeros(0, np.uint64)
            order = np.argsort(hashes)
            self.found.append((hashes[order], np.array(own, dtype=np.int64)[order]))

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return mix(np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64) + np.uint64(1))

    def read(self, words: list[str], cut: int | None = None) -> None:
        """Look up every piece of every word; a piece that is not there has the number ``size``, a lone character ``size + 1``.

        With ``cut``, words are taken apart after every ``cut`` characters.
        """
        parts, owner = [], []
        for k, word in enumerate(words):
            word = "▁" + word.lower()
            for at in range(0, len(word), cut or len(word)):
                parts.append(word[at : at + (cut or len(word))])
                owner.append(k)
        self.owner = np.array(owner, dtype=np.int64)
        length = np.fromiter(map(len, parts), np.int64, len(parts))
        order = np.argsort(-length, kind="stable")
        self.owner, self.length = self.owner[order], length[order]
        codes = self._codes("".join(parts[k] for k in order))
        self.start = np.cumsum(self.length) - self.length
        self.pieces = np.full((self.longest, len(codes)), self.size, dtype=np.int32)
        room = np.repeat(self.start + self.length, self.length) - np.arange(len(codes))
        for k, (hashes, ids) in enumerate(self.found):
            long_enough = int(self.length[self.length > k].sum())  # the longest parts come first
            seen = window_hashes(codes[:long_enough], k + 1)
            if len(seen) and len(hashes):
                at = np.minimum(np.searchsorted(hashes, seen), len(hashes) - 1)
                good = (hashes[at] == seen) & (room[: len(seen)] > k)
                self.pieces[k, : len(seen)] = np.where(good, ids[at], self.size)
        self.pieces[0][self.pieces[0] == self.size] = self.size + 1

    def forward(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum over segmentations of what stands before each character (row: part start + characters + part number).

        In parts longer than ``STRETCH`` the latest sums are divided by their last one after every stretch; the
        second result is the logarithm of all divisors of a part, by language.
        """
        base = self.start + np.arange(len(self.start))
        out = np.zeros((len(self.pieces[0]) + len(base), table.shape[1]))
        out[base] = 1
        scale = np.zeros((len(base), table.shape[1]))
        for end in range(1, int(self.length.max(initial=0)) + 1):
            live = int(np.searchsorted(-self.length, -end, side="right"))
            begins = end - 1 - np.arange(min(end, self.longest))[:, None]
            ids = self.pieces[end - 1 - begins, self.start[:live] + begins]
            for begin, own in zip(begins[:, 0], ids) if live > self.longest else ():
                hit = np.flatnonzero(own != self.size)
                out[base[hit] + end] += out[base[hit] + begin] * table[own[hit]]
            if live <= self.longest:  # few long parts: all lengths of pieces at once
                out[base[:live] + end] = (out[base[:live] + begins] * table[ids]).sum(0)
            if end % STRETCH == 0:
                longer = int(np.searchsorted(-self.length, -end))
                last = out[base[:longer] + end]
                scale[:longer] += np.log(last)
                out[base[:longer] + end - np.arange(min(end, self.longest))[:, None]] /= last
        return out, scale

    def expected(self, table: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece (rows) by language, for words with the given weights by language.

        The words must have been read with a ``cut`` of at most ``STRETCH``, or be no longer than that.
        """
        base = self.start + np.arange(len(self.start))
        ahead, _ = self.forward(table)
        behind = np.zeros_like(ahead)
        behind[base + self.length] = 1
        share = weights[self.owner] / ahead[base + self.length]
        counts = np.zeros_like(table)
        for begin in range(int(self.length.max(initial=0)) - 1, -1, -1):
            for k in range(self.longest):
                inside = int(np.searchsorted(-self.length, -(begin + k)))
                ids = self.pieces[k, self.start[:inside] + begin]
                hit = np.flatnonzero(ids != self.size)
                if not len(hit):
                    continue
                ids, at = ids[hit], base[hit] + begin
                use = table[ids] * behind[at + k + 1]
                behind[at] += use
                use = use * ahead[at] * share[hit]
                for c in range(table.shape[1]):
                    counts[:, c] += np.bincount(ids, use[:, c], len(table))
        return counts

    def scores(self, table: np.ndarray, words: int) -> np.ndarray:
        """Log probability of each word in each language."""
        ends, scale = self.forward(table)
        out = np.zeros((words, table.shape[1]))
        np.add.at(out, self.owner, np.log(ends[self.start + np.arange(len(self.start)) + self.length]) + scale)
        return out


class LanguageModel:
    """Piece probabilities by language, with the scores of words seen so far in this worker."""

    def __init__(self, pieces: list[str], languages: list[str], table: np.ndarray):
        self.pieces, self.languages, self.table = pieces, languages, table
        self.segmenter = None

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "languages": self.languages, "table": self.table, "segmenter": None}

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.known = np.zeros((0, len(self.languages) + 1), dtype=np.float32)

    def _word_scores(self, words: Words) -> np.ndarray:
        """Log probability of every word by language; the last column is 1 where the word has a letter."""
        if self.segmenter is None:
            self.segmenter = Segmenter(self.pieces)
            self._clear()
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            if len(self.keys) + int(new.sum()) > CACHED_WORDS:
                self._clear()
                new[:] = True
            data, spans = words.texts.data.tobytes(), first[new]
            texts = [data[a:b].decode() for a, b in zip(words.start[spans].tolist(), words.end[spans].tolist())]
            parts = []
            for k in range(0, len(texts), 50_000):
                some = texts[k : k + 50_000]
                self.segmenter.read(some)
                letters = np.fromiter((any(map(str.isalpha, w)) for w in some), np.float64, len(some))
                parts.append(np.column_stack([self.segmenter.scores(self.table, len(some)), letters]).astype(np.float32))
            keys = np.concatenate([self.keys, distinct[new]])
            order = np.argsort(keys, kind="stable")
            self.keys, self.known = keys[order], np.concatenate([self.known, *parts])[order]
        return self.known[np.searchsorted(self.keys, distinct)[which]]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and its probability."""
        words = Words.of(Texts.of(column))
        scores = self._word_scores(words)
        sums = np.column_stack([np.bincount(words.text, c, len(column)) for c in scores.T.astype(np.float64)])
        letters, sums = sums[:, -1] > 0, sums[:, :-1]
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        best = sums.argmax(1)
        chance = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)], np.where(letters, chance, 0.0)


def learn(docs: DataFrame, vocabulary_file: str, per_language: int = PER_LANGUAGE, rounds: int = 4) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang`` of at most ``per_language`` documents of each language.

    The sample is the same on every run; of each sampled text the first 20,000
    characters count, and words longer than 32 characters are learned in parts. Rows without a text or
    language are left out.
    """
    pieces = vocabulary(vocabulary_file)
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").alias("id"), "lang", "text")
    turn = F.xxhash64("id", "lang")
    chosen = (
        known.select("id", "lang")
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(turn, "id")))
        .where(F.col("n") <= per_language)
        .select("id", "lang")
        .distinct()
    )
    rows = known.join(F.broadcast(chosen), ["id", "lang"]).select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect()
    languages = sorted({r.lang for r in rows})
    counts: dict[str, np.ndarray] = {}
    for r in rows:
        column = languages.index(r.lang)
        for word in r.text.split():
            if (own := counts.get(word)) is None:
                own = counts[word] = np.zeros(len(languages))
            own[column] += 1
    segmenter = Segmenter(pieces)
    words = list(counts)
    table = np.full((len(pieces) + 2, len(languages)), 1 / max(len(pieces), 1))
    table[-2:] = [[0.0], [RARE]]
    for _ in range(rounds):
        uses = np.zeros_like(table)
        for k in range(0, len(words), 50_000):
            segmenter.read(words[k : k + 50_000], STRETCH)
            uses += segmenter.expected(table, np.array([counts[w] for w in words[k : k + 50_000]]))
        table = uses + 0.05
        table[-2:] = 0
        table /= table.sum(0)
        table[-1] = RARE
    return LanguageModel(pieces, languages, table)


def detect(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for the whole text of every document.

    A text that is null or has no letter gets ``und`` and the score 0, as does every
    text if the model learned no language. Columns beside ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            names, score = model.predict(chunk.column("text"))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
