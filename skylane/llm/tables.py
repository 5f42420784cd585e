"""Running totals that hold for any size and any skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.llm.blocks import bin_bits


def running_total(frame: DataFrame, keys: list[str], order: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same ``keys``, by the hash column ``order``.

    Each key is cut into ranges of the hash. Totals of the ranges are summed
    first, so no task sorts a whole key, however many rows it has. ``keys`` must
    not be null. ``frame`` is evaluated twice.
    """
    bits = bin_bits(frame.sparkSession)
    part, start, amount = f"{name}_part", f"{name}_start", f"{name}_value"
    parted = frame.withColumn(part, F.shiftrightunsigned(F.col(order), 64 - bits)).withColumn(amount, value)
    ranges = parted.groupBy(*keys, part).agg(F.sum(amount).alias(start))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn(start, F.coalesce(F.sum(start).over(earlier), F.lit(0)))
    within = Window.partitionBy(*keys, part).orderBy(order, amount).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parted.join(ranges, [*keys, part])
        .withColumn(name, F.col(start) + F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .drop(part, start, amount)
    )
