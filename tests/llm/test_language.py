import math
import os
from fractions import Fraction

import numpy as np
import pytest

from skylane.llm import language

FILE = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
PIECES = ["▁", "▁a", "a", "b", "ab", "ba", "bab", "é"]


def by_hand(word, chance):
    """Sum over all segmentations, by recursion."""
    if not word:
        return 1.0
    total = 0.0
    for length in range(1, len(word) + 1):
        head = word[:length]
        total += (chance[head] if head in chance else 1e-8 if length == 1 else 0) * by_hand(word[length:], chance)
    return total


def test_sum_over_segmentations():
    table = np.zeros((len(PIECES) + 2, 2))
    table[: len(PIECES)] = np.random.default_rng(2).random((len(PIECES), 2))
    table[-1] = language.RARE
    words = ["ababbab", "B", "aébx", "日", "a" * 12, "éééé"]
    segmenter = language.Segmenter(PIECES)
    segmenter.read(words)
    scores = segmenter.scores(table, len(words))
    for k, word in enumerate(words):
        for c in range(2):
            assert scores[k, c] == pytest.approx(np.log(by_hand("▁" + word.lower(), dict(zip(PIECES, table[:, c])))))
    uses = segmenter.expected(table, np.ones((len(words), 2)))
    lengths = np.array([*map(len, PIECES), 0, 1])
    assert uses.T @ lengths == pytest.approx([sum(len(w) + 1 for w in words)] * 2)


def test_long_words_are_summed_as_a_whole():
    """Against a plain sum with exact fractions."""
    pieces = [*PIECES, "abababababab", "b" * 16]
    table = np.zeros((len(pieces) + 2, 2))
    table[: len(pieces)] = np.random.default_rng(4).random((len(pieces), 2)) / 50
    table[-1] = language.RARE
    words = ["ab" * 50, "b" * 100, "日" * 70 + "ab" * 60, "b" * 31, "b" * 32, *["ab" * 40 + "a" * k for k in range(30)]]
    segmenter = language.Segmenter(pieces)
    segmenter.read(words)
    scores = segmenter.scores(table, len(words))
    for c in range(2):
        chance = {p: Fraction(float(x)) for p, x in zip(pieces, table[:, c])}
        for k, word in enumerate(words):
            sums = [Fraction(1)]
            for end in range(1, len(word) + 2):
                heads = ((begin, ("▁" + word)[begin:end]) for begin in range(max(0, end - 16), end))
                sums.append(sum(sums[b] * chance.get(h, Fraction(language.RARE) if len(h) == 1 else 0) for b, h in heads))
            total = sums[-1]
            log = math.log(total.numerator) - math.log(total.denominator)
            assert scores[k, c] == pytest.approx(log, rel=1e-9)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.learn(docs.where("doc_id % 2 = 0"), FILE, per_language=100)
    odd = docs.where("doc_id % 2 = 1")
    got = language.detect(odd, model).join(odd.select("doc_id", "lang"), "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.lang == r.lang_pred for r in got]) >= 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog " * 5, "en"), (2, "le chat et la souris " * 5, "fr"), (3, None, "en"), (4, "", None), (5, "123 ... !", "fr"), (None, "the dog", "en"), (1, "the " * 3 + "x" * 9000, "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, score int")
    got = sorted(language.detect(docs.repartition(2), language.learn(docs, FILE)).collect(), key=repr)
    assert [(r.doc_id, r.lang_pred) for r in got] == [(1, "en"), (1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (None, "en")]
    none = language.learn(docs.limit(0), FILE)
    assert {r.lang_pred for r in language.detect(docs, none).collect()} == {"und"}
    assert language.detect(docs.limit(0), none).collect() == []
