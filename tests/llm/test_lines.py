import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa

from skylane.llm.lines import LEAST, ParsedLines, drop_lines, recurring_templates
from skylane.session import work_root


def sentence(pick, words=9):
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(words))


def test_boilerplate_goes_and_copies_stay(spark):
    pick = random.Random(7)
    fixed = "Copyright by the owners of this page"
    pages = lambda k: f"Page {k} of 90 printed by {pick.choice(['anna', 'bert', 'carl'])} on monday morning again"
    rows = [(k, "\n".join([sentence(pick), fixed, sentence(pick), "", pages(k), sentence(pick)])) for k in range(60)]
    original = "\n".join(sentence(pick) for _ in range(6))
    rows += [(100 + k, original.replace("a", "a", k)) for k in range(30)]
    rows += [(200, None), (201, ""), (202, fixed), (203, f"{fixed}\n"), (None, f"é\n{fixed}"), rows[0]]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, leaf int")
    templates = recurring_templates(docs.repartition(3))
    assert templates.select("template").distinct().count() == 2
    got = drop_lines(docs, templates, count="n_dropped").collect()
    assert len(got) == len(rows)
    by_text = {r.doc_id: (r.text, r.n_dropped) for r in got}
    for doc, text in rows:
        lines = (text or "").split("\n")
        if doc is not None and doc < 60:
            assert by_text[doc] == ("\n".join([lines[0], lines[2], "", lines[5]]), 2)
        elif doc is None:
            assert by_text[doc] == ("é\n", 1)
        else:
            assert by_text[doc] == (text, 0)
    assert drop_lines(docs, templates).schema == docs.schema


def test_few_documents_of_many_and_whole_blocks(spark):
    pick = random.Random(8)
    footer = "All rights reserved by the owners\nWrite to the office for more"
    pages = ["\n".join(sentence(pick) for _ in range(4)) for _ in range(3000)]
    original = [sentence(pick, 60) for _ in range(3)]
    near = ["\n".join(f"new{'er' * k} {line}" if n == k % 3 else line for n, line in enumerate(original)) for k in range(12)]
    rows = [f"{p}\n{footer}" for p in pages[:5]] + [f"{pages[5]}\n{footer}"] * 40 + pages[6:] + near
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.text.rstrip("\n") for r in drop_lines(docs, recurring_templates(docs)).collect()}
    assert got == dict(enumerate(pages[:5] + [pages[5]] * 40 + pages[6:] + near))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_lines(docs, recurring_templates(docs)).collect() == []


def test_lines_of_random_documents_equal_a_plain_count(spark):
    rng = random.Random(11)
    line = lambda n: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n))
    pool = [line(rng.randrange(1, 9)) for _ in range(60)]
    docs = {k: [line(40), *rng.choices(pool, k=rng.randrange(8)), line(40)] for k in range(100)}  # text of its own makes each different
    held = Counter(text for doc in docs.values() for text in set(doc))
    expected = {k: "\n".join(text for text in doc if held[text] < LEAST) for k, doc in docs.items()}
    frame = spark.createDataFrame([(k, "\n".join(doc)) for k, doc in docs.items()], "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.text for r in drop_lines(frame, recurring_templates(frame)).collect()} == expected
    assert 5 < sum(n >= LEAST for n in held.values()) < 60


def test_lines_that_can_not_recur_leave_only_hashes(spark):
    pick = random.Random(12)
    rows = [(k, "\n".join(sentence(pick, 40) for _ in range(20))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = Path(work_root(spark).removeprefix("file:"), "skylane")
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*.parquet"))
    before = size()
    assert recurring_templates(docs).collect() == []
    assert 0 < size() - before < sum(len(text) for _, text in rows) / 5


def test_texts_stay_in_place_unless_boilerplate_has_too_many_lines(spark):
    pick = random.Random(13)
    footers = [sentence(pick) for _ in range(12)]
    rows = [(k, "\n".join([sentence(pick), *pick.sample(footers, 3), sentence(pick)])) for k in range(80)] + [(80, None), (81, footers[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).localCheckpoint()
    templates = recurring_templates(docs)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the lists of lines were too large to broadcast
    try:
        in_place, joined = drop_lines(docs, templates, "n"), drop_lines(docs, templates, "n", sent=11)
        moves = ["Exchange" in d._jdf.queryExecution().executedPlan().toString() for d in (in_place, joined)]
        got = sorted(in_place.collect())
        assert got == sorted(joined.collect())
    finally:
        spark.conf.set(threshold, before)
    assert moves == [False, True]
    assert [r.n for r in got] == [3] * 80 + [0, 0]


def test_cut_texts_keep_every_other_byte():
    texts = pa.array([None, "é\n\n a b \nc", "", "c", "a b\nc\n", "c\na b"])
    lines = ParsedLines.of(texts)
    gone = np.isin(lines.line, lines.line[lines.text == 3])
    assert lines.without(gone).to_pylist() == ["", "é\n\n a b \n", "", "", "a b\n", "a b"]
