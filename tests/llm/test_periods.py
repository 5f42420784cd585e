"""Periodic runs against a search that tries every place and period."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skylane.llm.periods import LEAST, TIMES, collapse_runs, periodic_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // TIMES + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(LEAST, TIMES * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def runs_of(texts: list[list[int]]) -> list[list[tuple]]:
    first = np.cumsum([0, *map(len, texts)])
    hashes = np.array([w * 7919 + 1 for t in texts for w in t], dtype=np.uint64)
    out = [[] for _ in texts]
    for start, end, period in periodic_runs(hashes, first).tolist():
        k = int(np.searchsorted(first, start, side="right")) - 1
        out[k].append((start - int(first[k]), end - start, period))
    return [sorted(r, key=lambda x: (x[0], x[2])) for r in out]


PIECE = st.tuples(st.lists(st.integers(0, 5), min_size=1, max_size=40), st.integers(1, 9), st.integers(0, 30))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PIECE, max_size=4), min_size=1, max_size=4))
def test_runs_equal_an_exhaustive_search(texts):
    texts = [[w for piece, times, tail in pieces for w in piece * times + piece[:tail]] for pieces in texts]
    expected = [sorted(every_run(t), key=lambda x: (x[0], x[2])) for t in texts]
    assert runs_of(texts) == expected


def test_long_periods_between_other_words():
    rng = np.random.default_rng(1)
    for period in (8, 9, 12, 13, 19, 20, 100, 637, 2000):
        for times in (4, 4.5, 7):
            piece = rng.integers(0, 1 << 30, period).tolist()
            run = (piece * 8)[: int(period * times)]
            text = [*range(5), *run, *range(10, 17)]
            assert runs_of([[1, 2], text, []])[1] == [(5, len(run), period)]


def test_texts_keep_the_first_period(spark):
    rows = [
        (1, "a b  a b\na b a b c"), (2, None), (3, " \n"), (3, "x x x x x"), (4, "é " * 6 + "end"), (None, "one two"),
        (5, "say it " * 3 + "say now " + "no " * 7),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' runs", "1 collapsed")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(
        [
            (1, 9, [(0, 8, 2)], "a b c"), (2, 0, [], ""), (3, 0, [], ""), (3, 5, [], "x x x x x"), (4, 7, [(0, 6, 1)], "é end"),
            (None, 2, [], "one two"), (5, 15, [(8, 7, 1)], "say it say it say it say now no"),
        ],
        key=repr,
    )
    assert collapse_runs(docs.limit(0)).collect() == []
