"""Mixing of sources to target weights along a curriculum.

Every source has a weight and a schedule that says how its share of the training
stream rises or falls over time. The integral of the schedule is the source's
cumulative demand; a document that begins after ``d`` words of its source is
placed where the demand reaches ``d``. Sorting by that position gives the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.llm.tables import running_total
from skylane.session import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SLOPES = (-0.5, 0.0, 0.5)  # early, even and late sources
MOST = 3


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES, most: int = MOST) -> DataFrame:
    """Add ``target`` and ``slope`` to a table of sources (``source``, ``source_size``).

    Sources in code point order (null last) take the weights in turn and share the
    sum of all sizes. No target exceeds ``most`` times its source's size: targets are
    ``min(cap, level * weight)`` at the one level where they add up to the whole.
    """
    pick = lambda values, n: F.element_at(F.array(*map(F.lit, values)), (n % len(values) + 1).cast("int"))
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * most
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("whole") - full) / weight_left
    return (
        totals.withColumn("n", rank)
        .withColumn("weight", pick(weights, F.col("n")))
        .withColumn("slope", pick(slopes, F.col("n")))
        .withColumn("whole", F.sum("source_size").over(everything))
        .withColumn("level", level)
        .withColumn("open", F.col("level") * F.col("weight") <= cap)
        .withColumn("level", F.min(F.when(F.col("open"), F.struct(cap / F.col("weight"), F.col("n"), F.col("level")))).over(everything)["level"])
        .withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap.cast("double"))))
        .select("source", "source_size", "target", "slope")
    )


def _position(share: Column, slope: Column) -> Column:
    """Time in 0..1 at which a source with rate ``1 + slope * (2t - 1)`` has given ``share`` of its words."""
    rest = 1 - slope
    bent = (F.sqrt(rest * rest + 4 * slope * share) - rest) / (2 * slope)
    return F.when(slope == 0, share).otherwise(bent)


def schedule(
    docs: DataFrame,
    carry: list[str] | None = None,
    weights: tuple[float, ...] = WEIGHTS,
    slopes: tuple[float, ...] = SLOPES,
    most: int = MOST,
) -> DataFrame:
    """Rows of ``docs`` (columns ``carry``, by default all) with the struct ``mix``: ``size``, ``source_size``, ``target``, ``taken``, ``positions``.

    ``size`` counts the words of ``text`` (null: 0). The mix takes every document of a
    source as often as its target is a multiple of its size, and a share of the
    documents, in the order of a hash of id and text, once more; ``positions`` has one
    training position in 0..1 for each time. Equal input gives equal results. A
    null ``source`` is a source of its own. A column of ``docs`` named ``mix`` gives way to the new one.
    """
    own = [c for c in carry or docs.columns if c.lower() != "mix"]
    return _placed(docs, own, weights, slopes, most).select("row.*", "mix")


def _placed(docs: DataFrame, own: list[str], weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES, most: int = MOST) -> DataFrame:
    """The columns ``own`` of every document as the struct ``row``, beside its ``mix``."""
    counted = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("place"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
    )
    totals = counted.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(totals, weights, slopes, most), "mixture").select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "source_size", "target", "slope"
    )
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    every = F.floor(ratio)
    once_more = F.col("before") + F.col("size") / 2 < (ratio - every) * F.col("source_size")
    times = (every + once_more.cast("int")).cast("int")
    share = lambda n: F.least(F.lit(1.0), (n * F.col("source_size") + F.col("before") + F.col("size") / 2) / F.greatest("target", F.lit(1.0)))
    return (
        running_total(counted, ["key"], "place", F.col("size"), "before")
        .join(targets, "key")
        .withColumn("times", times)
        .withColumn(
            "mix",
            F.struct(
                "size",
                "source_size",
                "target",
                (F.col("times") * F.col("size")).alias("taken"),
                F.transform(
                    F.when(F.col("times") > 0, F.sequence(F.lit(0), F.col("times") - 1)).otherwise(F.array().cast("array<int>")),
                    lambda n: _position(share(n), F.col("slope")),
                ).alias("positions"),
            ),
        )
        .select("row", "mix")
    )


def training_stream(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them, repeats included, sorted over all partitions by training position."""
    placed = _placed(docs, docs.columns, **options).select("row", F.explode("mix.positions").alias("position"))
    return placed.orderBy("position", "row.doc_id").select("row.*")
