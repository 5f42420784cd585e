"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.session import saved



def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node with a link to another (roots included).

    ``links`` has two long columns. Every round first links each node's larger
    neighbours, then its smaller ones, to its least neighbour, until each component is
    a star; the number of rounds grows with the logarithm of its width. A
    node's neighbours are never gathered: least ones are aggregated and joined back.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        edges = saved(
            smaller.select("node", F.col("least").alias("root"))
            .union(smaller.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root")))
            .distinct(),
            "links",
        )
        new = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if new == state:
            return edges.union(edges.select("root", "root").distinct())
        state = new
