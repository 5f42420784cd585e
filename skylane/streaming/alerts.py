"""Alerts for aircraft that send an emergency transponder code.

A streaming aggregation keeps one state row per address, code and hour of contact, so a state row holds at
most 3,600 distinct contact times. Every micro-batch labels the rows it changed and appends them to the alerts
table; readers take the newest version of each and add up the hours. Repeated, late and replayed
messages change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skylane.operators.current import keep_latest
from skylane.operators.labelling import with_region
from skylane.operators.spatial import CellIndex
from skylane.sources.messages import decode_messages, valid_states
from skylane.streaming.ingest import trigger_options
from skylane.streaming.store import BatchTable

# Transponder codes for hijack, radio failure and general emergency.
EMERGENCY_CODES = ["7500", "7600", "7700"]

ALERT_KEYS = ["icao24", "squawk", "hour"]
ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("squawk", T.StringType()),
        T.StructField("hour", T.LongType()),
        T.StructField("first_contact", T.LongType()),
        T.StructField("last_contact", T.LongType()),
        T.StructField("n_reports", T.LongType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("IDENT", T.StringType()),
    ]
)


def emergency_stream(
    messages: DataFrame, index: CellIndex, out_dir: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, BatchTable]:
    """Start the alert stream; returns the query and the alerts table it brings up to date after each batch."""
    alerts = BatchTable(messages.sparkSession, f"{out_dir}/alerts", ALERTS_SCHEMA).ensure()
    reports = valid_states(decode_messages(messages)).filter(F.col("squawk").isin(EMERGENCY_CODES))
    newest = F.max_by(F.struct("callsign", "longitude", "latitude"), F.struct("last_contact", "msg_offset", "msg_partition"))
    changed = reports.groupBy("icao24", "squawk", F.floor(F.col("last_contact") / 3600).alias("hour")).agg(
        F.min("last_contact").alias("first_contact"),
        F.max("last_contact").alias("last_contact"),
        F.size(F.collect_set("last_contact")).alias("n_reports"),
        newest.alias("_newest"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        alerts.append(with_region(batch.select("*", "_newest.*"), index), batch_id)

    query = (
        changed.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )
    return query, alerts


def current_alerts(alerts: BatchTable) -> DataFrame:
    """One row per address and code, with the position and region of its newest message."""
    hours = keep_latest(alerts.read(), ALERT_KEYS, [F.col("batch_id").desc()])
    newest = F.max_by(F.struct("callsign", "longitude", "latitude", "IDENT"), F.col("hour"))
    return (
        hours.groupBy("icao24", "squawk")
        .agg(
            F.min("first_contact").alias("first_contact"),
            F.max("last_contact").alias("last_contact"),
            F.sum("n_reports").alias("n_reports"),
            newest.alias("_newest"),
        )
        .select("icao24", "squawk", "first_contact", "last_contact", "n_reports", "_newest.*")
    )
