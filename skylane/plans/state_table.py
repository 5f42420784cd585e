"""The current state table, kept in buckets so that timelines need no shuffle.

Removing repeats reads and shuffles all landed rows. This table does it once for all
queries: it holds the current states in buckets by aircraft and time chunk, which is how
transitions, visits and everything built on them group their rows. Buckets by aircraft
alone would put an address that many emitters share into one bucket.

    states = write_state_table(landed, "current_states", "/data/tables/current_states")
    Airspace(spark, data, states=states).transitions      # or states=spark.table("current_states")
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skylane.operators.current import current_states, with_day
from skylane.operators.transitions import time_chunk


def write_state_table(landed: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write the current states of ``landed`` to a new ``table`` at ``path``; returns the table.

    It is partitioned by ``day`` of contact, with one file per day and bucket. ``buckets``
    defaults to the number of shuffle partitions, so size that setting to the data. The session's
    catalog must not have the table yet.
    """
    spark = landed.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    states = with_day(current_states(landed)).withColumn("chunk", time_chunk())
    # The same hash deals rows to tasks and to buckets, so each bucket is written by one task.
    rows = states.repartition(buckets, "icao24", "chunk")
    rows.write.partitionBy("day").bucketBy(buckets, "icao24", "chunk").sortBy("icao24", "chunk").option("path", path).saveAsTable(table)
    return spark.table(table)
