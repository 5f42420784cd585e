import random
import re

import numpy as np
import pyarrow as pa
import pytest

from skylane.llm.graph import components
from skylane.llm.similar import keep_one, near_duplicates, shingles, sketched
from skylane.llm.words import mix

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingle_set(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows):
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    return sorted(((d, len(s), least[g]) for (d, _), s, g in zip(rows, sets, group)), key=repr)


def made_rows(pick):
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(4))
    line = " ".join(word() for _ in range(12))
    rows = []
    for _ in range(40):
        base = [word() for _ in range(pick.choice([3, 8, 40, 120]))] + line.split() * pick.randint(0, 1)
        for _ in range(pick.choice([1, 2, 6])):
            own = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 3])):
                own[pick.randrange(len(own))] = word()
            rows.append((len(rows) * 3, pick.choice([" ", "\n", " \t "]).join(own)))
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("part", [2000, 5])
def test_same_as_brute_force(spark, part):
    rows = made_rows(random.Random(part))
    rows += [(1, None), (2, ""), (4, " \n"), (5, "one"), (7, "ONE"), (8, "a b"), (None, rows[0][1]), rows[1], (rows[2][0], "other text under one id"), (None, "alone by itself here")]
    rows += [(10, "x" * 70000), (11, "X" * 70000), (13, "same " * 50), (14, "same " * 90)]
    base, tail = [" ".join(f"{c}{k}" for k in range(n)) for c, n in (("k", 84), ("a", 20))]
    rows += [(2000, base), (2001, f"{base} {tail}"), (2002, f"{base} {tail[3:].replace('a', 'b')}")]  # the first links the others, which aren't linked
    docs = spark.createDataFrame([(d, t, "s", 1) for d, t in rows], "doc_id long, text string, `set` string, size int").repartition(5)
    got = near_duplicates(docs, part=part).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == expected(rows)


def test_keep_one(spark):
    rows = made_rows(random.Random(3)) + [(1, None), (2, ""), (None, "")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string").repartition(4)
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    want = {c for _, n, c in expected(rows) if n} | {1, 2, None}
    got = [r.doc_id for r in kept.collect()]
    assert len(got) == len(want) and set(got) == want


def test_keep_one_without_ids(spark):
    stay = [(None, "the river runs north"), (None, "a hill in the south"), (None, ""), (None, ""), (None, None), (5, ""), (5, " "), (5, "five words and no more")]
    docs = spark.createDataFrame([*stay, (6, "Five words and no more"), (None, "A hill in the south")], "doc_id long, text string")
    got = [(r.doc_id, (r.text or "").lower()) for r in keep_one(docs).collect()]
    assert sorted(got, key=repr) == sorted([(d, (t or "").lower()) for d, t in stay], key=repr)


def test_components_of_a_chain(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {k: 0 for k in order} | {100: 100, 101: 100}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == [] and keep_one(docs).collect() == []


@pytest.mark.parametrize("sketch", [1, 8, 64])
def test_sketch_holds_the_first_ngrams_of_each_text(sketch):
    rng = random.Random(5)
    text = lambda n, words: " ".join(str(rng.randrange(words)) for _ in range(n))
    texts = pa.array([None, "", "a", text(9, 99), text(2000, 999), "x y z " * 500 + text(40, 99), text(130, 99), text(2000, 2)])
    owner, grams = shingles(texts, 5)
    expected = {k: set(sorted(grams[owner == k], key=lambda g: int(mix(np.array([g]))[0]))[:sketch]) for k in range(len(texts))}
    found, firsts = sketched(texts, 5, sketch)
    assert found.tolist() == sorted(found) and len(found) == sum(map(len, expected.values()))
    assert {k: set(firsts[found == k]) for k in range(len(texts))} == expected
