import math
import random

import pytest

from skylane.llm.neighbours import nearest


def expected(vectors, queries, k):
    usable = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    whole = lambda v: [math.floor(1024 * x) for x in v]
    rows = [(i, whole(v)) for i, v in vectors if i is not None and usable(v)]
    asked = {}
    for i, v in queries:
        if i is not None and usable(v):
            asked[i] = min(asked.get(i, whole(v)), whole(v))
    out = []
    for q, v in asked.items():
        clip = lambda x: max(-(1 << 63), min((1 << 63) - 1, x))
        found = sorted((-clip(sum(a * b for a, b in zip(v, w))), i) for i, w in rows if i != q and len(v) == len(w))[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("shard, block, k", [(16384, 4096, 10), (150, 7, 3)])
def test_same_as_brute_force(spark, shard, block, k):
    pick = random.Random(6)
    rows = [(i, [pick.gauss(i % 5 - 2, 0.3) for _ in range(8)]) for i in range(900)]
    rows += [(900 + i, rows[i % 7][1]) for i in range(60)]
    rows += [(1000, None), (1001, []), (1002, [1.0, None] * 4), (1003, [math.nan] * 8), (1004, [math.inf] * 8), (None, [1.0] * 8)]
    rows += [(1100, [1.0, 2.0]), (1101, [2.0, 1.0]), (1200, [1e12] * 8), (1201, [-1e12] * 8), (20, [0.5] * 8), rows[3], (1300, [1.0] * 3)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = nearest(frame.repartition(3), frame.where("vec_id % 20 = 0"), k, shard, block)
    assert sorted(map(tuple, got.collect())) == expected(rows, [r for r in rows if r[0] is not None and r[0] % 20 == 0], k)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(frame, frame).collect() == []
