"""Licence notices against a search that looks for every phrase at every place."""

import random
import re

import regex

from skylane.llm import queries
from skylane.llm.notices import NOTICES, Notice, find_notices

PLAIN = queries.PLAIN_NOTICES


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_plain_phrases_equal_a_search_at_every_word(spark):
    rng = random.Random(3)
    pieces = ["under", "the", "MIT", "License", "Apache", "version", "2", "CC", "BY", "NC", "é", "x", "cc-by-nc", "under the mit license", "Apache License, Version 2.0"]
    texts = [rng.choice([" ", "\n", ", ", " ", "_"]).join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300)]
    rows = [(k, t) for k, t in enumerate([None, "", " . ", *texts])]
    got = {r.doc_id: r for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string"), PLAIN).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        words = words_of(text)
        expected = [
            (at, k, at + len(phrase))
            for at in range(len(words))
            for k, phrase in enumerate(n.phrase.split() for n in PLAIN)
            if words[at : at + len(phrase)] == phrase
        ]
        assert (got[doc].n_words, [(n.start, n.notice, n.end) for n in got[doc].notices]) == (len(words), expected)


def edited(rng, phrase, edits):
    for _ in range(edits):
        at = rng.randrange(1, len(phrase) - 1)
        phrase = phrase[:at] + rng.choice(["", "q", "q" + phrase[at]]) + phrase[at + 1 :]
    return phrase


def test_misspelled_notices_are_found_where_a_full_search_finds_them(spark):
    rng = random.Random(5)
    filler = lambda: " ".join(rng.choices(["lorem", "ipsum", "license", "the terms", "public", "rights"], k=30))
    rows = []
    for k, notice in enumerate(n for n in NOTICES for _ in range(8)):
        rows.append((k, f"{filler()} {edited(rng, notice.phrase, k % (notice.errors + 2))} {filler()}"))
    got = {r.doc_id: r.notices for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, text in rows:
        plain = " " + " ".join(words_of(text)) + " "
        expected = {k for k, n in enumerate(NOTICES) if regex.search(f"(?<= )(?:{n.phrase}){{e<={n.errors}}}(?= )", plain)}
        assert {n.notice for n in got[doc]} == expected
        for n in got[doc]:
            span = " ".join(words_of(text)[n.start : n.end])
            assert n.edits <= NOTICES[n.notice].errors and regex.fullmatch(f"(?:{NOTICES[n.notice].phrase}){{e<={n.edits}}}", span)


def test_number_of_parts():
    for notice in NOTICES:
        parts = notice.parts()
        assert len(parts) == notice.errors + 1 and "".join(p for _, p in parts) == notice.phrase
    assert Notice("x", "a b").parts() == [(-1, " a b ")]
