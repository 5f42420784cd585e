# All addresses and numbers in this file are made up for the tests.
import random
import re

import pytest

from skylane.llm.personal import disguised_spans, find_personal_data, plain_spans

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def fits(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 2:
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def by_patterns(text):
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if fits(k, m[0]))


def test_same_as_the_patterns():
    pick = random.Random(5)
    parts = ["a", "b.c", "@", ".", "-", "+", " ", "(", ")", "1", "22", "300", "é", "4111 1111 1111 1111", "x@y.z", "10.0.0.1", "+49 30 1234567", "000"]
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        assert plain_spans(text) == by_patterns(text), text


@pytest.mark.parametrize(
    "text, hidden, kind",
    [
        ("Write to jane.doe [at] example [dot] org now", "jane.doe [at] example [dot] org", 0),
        ("Write to jane at example dot org now", "jane at example dot org", 0),
        ("é jаne@exаmple.org, please", "jаne@exаmple.org", 0),
        ("jane＠example．org", "jane＠example．org", 0),
        ("call plus four nine three zero one two three four five six seven.", "plus four nine three zero one two three four five six seven", 3),
        ("host one nine two dot one six eight dot one dot one is up", "one nine two dot one six eight dot one dot one", 1),
        ("card ４１１１ 1111 1111 1111 ok", "４１１１ 1111 1111 1111", 2),
        ("card 4111\u200b1111\u200b1111\u200b1111 ok", "4111\u200b1111\u200b1111\u200b1111", 2),
    ],
)
def test_disguises_map_back(text, hidden, kind):
    at = text.index(hidden)
    assert (at, kind, at + len(hidden)) in disguised_spans(text)


@pytest.mark.parametrize("text", ["Look at example.com for more.", "We met at noon. The dot is red.", "one two three go", "un deux trois", "Ünï çödé – straße", "plus 3 at 5"])
def test_clean_texts(text):
    assert plain_spans(text) == disguised_spans(text) == []


def test_rows(spark):
    rows = [(1, "a@b.cd and a at b dot cd"), (2, None), (3, ""), (None, "10.0.0.1"), (4, "9" * 50_000 + "a" * 50_000 + " " * 50_000), (1, "a@b.cd and a at b dot cd")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, spans int")
    got = find_personal_data(docs.repartition(2)).collect()
    seen = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in got), key=repr)
    both = (1, [("email", 0, 6, False), ("email", 11, 24, True)])
    assert seen == [both, both, (2, []), (3, []), (4, []), (None, [("ip", 0, 8, False)])]
    assert find_personal_data(docs.limit(0)).collect() == []
