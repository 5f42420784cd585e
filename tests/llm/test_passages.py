import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from skylane.llm import blocks
from skylane.llm.passages import drop_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(rows, size):
    """Brute force over (doc_id, text) rows."""
    words = [WORD.findall(text or "") for _, text in rows]
    seen = {}
    for (doc, _), own in zip(rows, words):
        for at in range(len(own) - size + 1):
            window = tuple(own[at : at + size])
            place = (-(1 << 63) if doc is None else doc, at)
            seen[window] = min(seen.get(window, place), place)
    out = []
    for (doc, _), own in zip(rows, words):
        gone = set()
        for at in range(len(own) - size + 1):
            if seen[tuple(own[at : at + size])] < (-(1 << 63) if doc is None else doc, at):
                gone.update(range(at, at + size))
        out.append((doc, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("size", [3, 20])
def test_same_as_brute_force(spark, size):
    passage = " ".join(f"w{k}" for k in range(30))
    rows = [
        (5, f"start {passage} end"),
        (2, f"{passage}\n{passage} tail"),
        (9, passage.replace("w15", "other")),
        (7, "a a a a a a a a a a a a a a a a a a a a a a a a a"),
        (8, None),
        (10, ""),
        (11, " \t\n"),
        (None, f"é ü {passage}"),
        (12, "x" * 5000 + f" {passage} " + "x" * 5000),
        (5, f"start {passage} end"),
        (5, f"another text {passage} under the same id"),
    ]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, `group` int, doc string")
    got = drop_repeated_passages(docs.repartition(3), size).collect()
    result = sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in got), key=repr)
    assert result == expected(rows, size)
    for r in got:
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(docs).collect() == []


@pytest.mark.parametrize("bits", [8, 11])
def test_ids_in_steps_spread_over_all_groups(spark, bits):
    for step in (1, 4096, 1 << 40):
        ids = np.arange(-2000, 6000) * step
        groups = blocks.document_groups(ids, bits)
        counts = np.bincount(groups, minlength=1 << bits)
        assert len(counts) == 1 << bits and counts.max() <= 4 * len(ids) / len(counts)
        frame = spark.createDataFrame([(int(i),) for i in ids[::50]], "id long")
        assert [r[0] for r in frame.select(blocks.document_group(F.col("id"), bits)).collect()] == groups[::50].tolist()
