"""Last-write-wins views over landed, repeated rows.

The landed table receives every delivered message, including producer
retries, re-polled stale states and batches landed twice. The current table
keeps, per ``(icao24, last_contact)``, the whole row of the latest write:
greatest log offset, then greatest log partition. Rows equal on both are
copies of one message, so any of them may be kept.

``row_number() == 1`` over a window plans as a partial ``WindowGroupLimit``
before the shuffle, so every map task forwards at most one row per key; a hot
key (an unset transponder address repeated many times) cannot pile up in
one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.timefmt import epoch_day
from skylane.schema import STATE_COLUMNS


def keep_latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (whole rows, nulls included)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_states(landed: DataFrame, keep_log_columns: bool = False) -> DataFrame:
    """One current row per ``(icao24, last_contact)``: the latest write, taken whole."""
    latest = keep_latest(
        landed,
        ["icao24", "last_contact"],
        [F.col("msg_offset").desc(), F.col("msg_partition").desc()],
    )
    if keep_log_columns:
        return latest.select(*STATE_COLUMNS, "msg_partition", "msg_offset")
    return latest.select(*STATE_COLUMNS)


def with_day(states: DataFrame) -> DataFrame:
    """Add ``day``: the UTC calendar date of ``last_contact``."""
    return states.withColumn("day", epoch_day(F.col("last_contact")))
