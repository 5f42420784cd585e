"""Publishing state messages: one keyed JSON message per aircraft entry of each poll response.

Messages of one key always go to the same log partition (a hash of the key)
and, within a micro-batch, leave in arrival order (response time, file,
position in the response), so a consumer sees each aircraft's states in the
order they were polled. The offline sink is a Parquet log of micro-batches. There, a
key's messages are cut into time ranges that separate tasks write and number, since one
key (an unset address) may hold a third of all messages; a range starts with the total of
the ranges before it. With a broker the same rows go to a Kafka topic, whose ``partition``
column pins each key to its partition, and each key leaves through one task, in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylane.sources.snapshots import encode_messages, snapshot_states
from skylane.streaming.ingest import trigger_options

DEFAULT_PARTITIONS = 3

RANGE_SECONDS = 900  # of poll times: what one task writes and numbers of a key
LANE_BITS, POSITION_BITS = 10, 30  # of an offset in the Parquet log; the rest numbers the micro-batch
ARRIVAL = ["response_time", "source_file", "state_index"]
LOG_SCHEMA = (
    "key string, value binary, partition int, response_time long, source_file string, state_index int, batch_id long"
)


def _time_range() -> Column:
    return F.coalesce(F.floor(F.col("response_time") / RANGE_SECONDS), F.lit(0))


def keyed_messages(snapshots: DataFrame, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Snapshots to messages with ``key``, ``value``, log ``partition`` and arrival columns."""
    typed = snapshot_states(snapshots).drop("key")
    messages = encode_messages(typed)
    return messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))


def publish_snapshots(
    snapshots: DataFrame,
    log_path: str,
    checkpoint: str,
    partitions: int = DEFAULT_PARTITIONS,
    kafka_options: dict | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start publishing landed poll responses as keyed messages.

    Each micro-batch is shuffled once, by key and time range, and sorted by arrival.
    ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) sends the messages to a
    broker instead of the Parquet log, one task for each key.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dealt = ["key"] if kafka_options else ["key", _time_range()]
        out = keyed_messages(batch, partitions).repartition(*dealt).sortWithinPartitions(*ARRIVAL)
        if kafka_options:
            out.select("key", "value", "partition").write.format("kafka").options(**kafka_options).save()
        else:
            out.select("key", "value", "partition", *ARRIVAL, F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
                "append"
            ).parquet(log_path)

    return (
        snapshots.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def read_log(log: DataFrame) -> DataFrame:
    """The Parquet log as messages with a per-partition ``offset`` that rises with each key's arrivals.

    An offset holds the micro-batch, one of 1024 lanes (a hash of the key) and the
    position in that lane. Time ranges of a lane are numbered apart, each from the total of
    the earlier ones. A batch replayed after a failure appears twice; its copies are dropped first.
    """
    lane = F.pmod(F.hash("key"), F.lit(1 << LANE_BITS)).cast("long")
    once = log.dropDuplicates(["partition", "batch_id", *ARRIVAL]).withColumns({"lane": lane, "range": _time_range()})
    lanes = ["partition", "batch_id", "lane"]
    earlier = Window.partitionBy(*lanes).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = once.groupBy(*lanes, "range").agg(F.count(F.lit(1)).alias("n"))
    begins = totals.select(*lanes, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begins"))
    within = Window.partitionBy(*lanes, "range").orderBy(*ARRIVAL)
    start = F.shiftleft(F.shiftleft("batch_id", LANE_BITS) + F.col("lane"), POSITION_BITS) + F.col("begins")
    numbered = once.withColumn("number", F.row_number().over(within)).join(begins, [*lanes, "range"])
    return numbered.withColumn("offset", start + F.col("number") - 1).select("key", "value", "partition", "offset")
