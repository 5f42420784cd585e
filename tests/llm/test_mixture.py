import random

import pytest

from skylane.llm.mixture import schedule, source_targets, training_stream


def water_fill(sizes, weights, most=3):
    """Reshare the excess until no target is above its cap."""
    caps = {s: most * n for s, n in sizes.items()}
    target, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(caps[s] for s in capped)
        free = sum(weights[s] for s in sizes if s not in capped)
        target = {s: caps[s] if s in capped else left * weights[s] / free for s in sizes}
        over = {s for s in sizes if target[s] > caps[s] * (1 + 1e-12)}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "c": 900, "é": 0, None: 40}, {"x": 7}, {"a": 0}, {"b": 10, "a": 1000, "c": 1000, "d": 1}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = water_fill(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(expected)


def test_mix_meets_targets(spark):
    pick = random.Random(4)
    rows = [(k, "w " * pick.choice([0, 1, 5, 40, 300]), pick.choice(["a", "b", "b", "b", "c", None]), "x") for k in range(800)]
    rows += [(1, None, "a", "y"), (None, "w w", "c", "z"), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, `size` string")
    got = schedule(docs.repartition(4)).collect()
    assert len(got) == len(rows)
    taken, target = {}, {}
    for r in got:
        assert r.mix["size"] == len((r.text or "").split()) and r["size"] in "xyz"
        assert r.mix.taken <= 3 * r.mix["size"] and r.mix.taken == len(r.mix.positions) * r.mix["size"]
        assert all(0 <= p <= 1 for p in r.mix.positions)
        taken[r.source] = taken.get(r.source, 0) + r.mix.taken
        target[r.source] = r.mix.target
    for source in target:
        assert abs(taken[source] - target[source]) <= 300
    again = schedule(docs.repartition(7)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    assert training_stream(docs).count() == sum(len(r.mix.positions) for r in got)
    assert training_stream(docs).columns == docs.columns


def test_empty_table(spark):
    assert schedule(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
