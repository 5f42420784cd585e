"""Exact nearest neighbours by integer inner product, with ball trees.

Vectors are dealt into shards and queries into blocks, so every task holds one
shard and one block whatever the number of rows. Each shard is a ball tree; the
largest inner product a query can reach in a ball is ``q . centre + |q| * radius``.
Balls are visited from the highest bound down and left out when the bound is below
the query's current k-th score. The first shard's k-th scores are passed to all
other shards, which start from there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD = 16_384
BLOCK = 4_096
LEAF = 256
_LIMIT = 1 << 53


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of one common length as a matrix."""
    flat = pa.compute.list_flatten(column.combine_chunks()).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def ball_tree(vectors: np.ndarray, leaf: int = LEAF) -> list[tuple[np.ndarray, float, np.ndarray | None, int, int]]:
    """Nodes (centre, radius, members of a leaf, left child, right child); the root is first."""
    nodes: list = []

    def grow(members: np.ndarray) -> int:
        own = vectors[members]
        centre = own.mean(0)
        distance = np.sqrt(((own - centre) ** 2).sum(1))
        at = len(nodes)
        nodes.append(None)
        if len(members) <= leaf or distance.max() == 0:
            nodes[at] = (centre, distance.max(), members, -1, -1)
            return at
        far = own[distance.argmax()]
        other = own[((own - far) ** 2).sum(1).argmax()]
        side = np.argsort(own @ (far - other), kind="stable")
        half = len(members) // 2
        left, right = grow(members[side[:half]]), grow(members[side[half:]])
        nodes[at] = (centre, distance.max(), None, left, right)
        return at

    if len(vectors):
        grow(np.arange(len(vectors)))
    return nodes


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, held to the range of 64 bits."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < _LIMIT:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.array([[int(x) for x in q] for q in queries], dtype=object) @ np.array([[int(x) for x in v] for v in vectors], dtype=object).T
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def search(query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, vector id, score) of each query's ``k`` best vectors with a score of at least ``floor``, ties to smaller ids."""
    nodes = ball_tree(vectors)
    norms = np.sqrt((queries**2).sum(1))
    best_score = np.full((len(queries), k), np.iinfo(np.int64).min)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    filled = np.zeros((len(queries), k), dtype=bool)
    least = floor.astype(np.float64)

    def bound(node: int, who: np.ndarray) -> np.ndarray:
        reach = queries[who] @ nodes[node][0] + norms[who] * nodes[node][1]
        return reach + 1e-9 * (np.abs(reach) + norms[who] * (np.abs(nodes[node][0]).max() + nodes[node][1])) + 1e-6

    def visit(node: int, who: np.ndarray) -> None:
        who = who[bound(node, who) >= least[who]]
        if not len(who):
            return
        _, _, members, left, right = nodes[node]
        if members is None:
            first = bound(left, who) >= bound(right, who)
            visit(left, who[first])
            visit(right, who[~first])
            visit(right, who[first])
            visit(left, who[~first])
            return
        for at in range(0, len(members), 4 * LEAF):
            part = members[at : at + 4 * LEAF]
            scores = np.concatenate([best_score[who], _products(queries[who], vectors[part])], 1)
            names = np.concatenate([best_id[who], np.broadcast_to(ids[part], (len(who), len(part)))], 1)
            real = np.concatenate([filled[who], ids[part] != query_ids[who, None]], 1)
            order = np.lexsort((names, ~scores, ~real), axis=1)[:, :k]
            best_score[who], best_id[who], filled[who] = (np.take_along_axis(x, order, 1) for x in (scores, names, real))
            full = filled[who, k - 1]
            least[who[full]] = np.maximum(least[who[full]], best_score[who[full], k - 1])

    if nodes and len(queries):
        visit(0, np.arange(len(queries)))
    filled &= best_score >= floor[:, None]
    owner = np.nonzero(filled)[0]
    return owner, best_id[filled], best_score[filled]


def _cell(k: int):
    def find(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        query_ids = queries.column("query_id").to_numpy()
        floor = queries.column("floor").to_numpy()
        owner, ids, scores = search(query_ids, _rows(queries.column("q")), floor, vectors.column("vec_id").to_numpy(), _rows(vectors.column("v")), k)
        return pa.table({"query_id": query_ids[owner], "vec_id": ids, "score": scores})

    return find


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; components count as
    ``floor(1024 * x)``. A query meets every row but those of its own id, and only
    vectors of its own length. Equal scores go to the smaller id. Vectors that are
    null, empty or hold a null or non-finite component take no part, nor do rows
    without an id. A query id that repeats is asked once, with its smallest vector.
    Scores beyond 64 bits count as the nearest number of 64 bits.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    usable = "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), whole.alias("v"))
    asked = queries.where(usable).groupBy(F.col("vec_id").cast("long").alias("query_id")).agg(F.min(whole).alias("q"))
    shards = max(1, -(-rows.count() // shard))
    blocks = max(1, -(-asked.count() // block))
    number = lambda stop, start=0: F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "v"), F.lit(shards)).cast("int")).withColumn("size", F.size("v"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("size", F.size("q"))
    cell = ["size", "shard", "block"]

    def searched(part: DataFrame, who: DataFrame) -> DataFrame:
        return part.groupBy(*cell).cogroup(who.groupBy(*cell)).applyInArrow(_cell(k), "query_id long, vec_id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    lowest = F.lit(-(1 << 63))
    first = searched(
        rows.where("shard = 0").withColumn("block", number(blocks)), asked.withColumn("shard", F.lit(0)).withColumn("floor", lowest)
    )
    if shards > 1:
        floors = ranked(first).where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
        others = asked.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", lowest)).withColumn("shard", number(shards, 1))
        first = first.unionByName(searched(rows.where("shard > 0").withColumn("block", number(blocks)), others))
    return ranked(first).select("query_id", "rank", "vec_id", "score")
