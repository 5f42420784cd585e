"""Streams equal their batch definitions, whatever the batch split, restarts or replays.

Landed tables are copied into several files so that each micro-batch sees
one file; rows arrive out of time order, so late reports land in later batches.
"""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import normalized

from skylane.operators import current, labelling, regions, transitions
from skylane.operators.traffic import entrance_exit_counts
from skylane.schema import LANDED_SCHEMA, STATE_COLUMNS
from skylane.sources.tables import read_table, stream_table
from skylane.streaming import tracking


def same(a, b):
    assert a.columns == b.columns
    x = normalized([tuple(r) for r in a.collect()], 15)
    y = normalized([tuple(r) for r in b.collect()], 15)
    assert len(x) == len(y)
    assert x == y


def split_table(src_file: str, dst_dir: str, name: str, parts: int, first: int | None = None) -> None:
    """Copy a Parquet table into ``parts`` files (rows dealt round-robin); write only the first ``first``."""
    table = pq.read_table(src_file)
    os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
    n = table.num_rows
    for i in range(parts if first is None else first):
        idx = list(range(i, n, parts))
        pq.write_table(table.take(idx), f"{dst_dir}/{name}.parquet/part-{i:04d}.parquet")


@pytest.fixture(scope="module")
def source(data_root):
    d = f"{data_root}/odd"
    return d if os.path.isdir(d) else f"{data_root}/sf0.001"


@pytest.fixture()
def land(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="module")
def index(spark, source):
    return labelling.region_index(regions.prepare_regions(read_table(spark, source, "airspace_features")))


def test_label_stream_equals_batch(spark, source, land, tmp_path, index):
    split_table(f"{source}/position_states.parquet", land, "position_states", 4)
    stream = stream_table(spark, land, "position_states", LANDED_SCHEMA, max_files_per_trigger=1)
    q, store = tracking.label_stream(stream, index, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    expected = labelling.enrich(current.current_states(read_table(spark, source, "position_states")), index)
    same(tracking.current_labels(store.read()), expected)


@pytest.mark.parametrize("chunk", [3600, 120])
def test_transition_stream_equals_batch(spark, source, land, tmp_path, index, chunk):
    split_table(f"{source}/position_states.parquet", land, "position_states", 4, first=2)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = stream_table(spark, land, "position_states", LANDED_SCHEMA, max_files_per_trigger=1)
    q, tracker = tracking.transition_stream(stream, index, out, ckpt, chunk_seconds=chunk)
    q.awaitTermination()
    split_table(f"{source}/position_states.parquet", land, "position_states", 4)
    stream = stream_table(spark, land, "position_states", LANDED_SCHEMA, max_files_per_trigger=1)
    q, tracker = tracking.transition_stream(stream, index, out, ckpt, chunk_seconds=chunk)
    q.awaitTermination()
    labelled = labelling.enrich(current.current_states(read_table(spark, source, "position_states")), index)
    expected = transitions.transitions(labelled.filter(F.col("time_position").isNotNull()))
    same(tracker.transitions(), expected)
    # A replay of the last micro-batch (written again, not yet committed) changes nothing.
    last = tracker.labels.read().agg(F.max("batch_id")).first()[0]
    replayed = tracker.labels.read().filter(F.col("batch_id") == last).drop("batch_id", "lc_chunk").persist()
    tracker.ingest(replayed, last)
    same(tracker.transitions(), expected)
    expected_counts = entrance_exit_counts(expected).select(
        "IDENT", "entrances", "exits", (F.col("entrances") + F.col("exits")).alias("total")
    )
    same(tracker.running_counts(), expected_counts)


def test_new_hours_leave_old_partitions_unread(spark, source, tmp_path, index):
    labelled = labelling.enrich(read_table(spark, source, "position_states"), index, keep=STATE_COLUMNS + ["msg_partition", "msg_offset"])
    tracker = tracking.TransitionTracker(spark, str(tmp_path))
    tracker.ingest(labelled.persist(), 0)
    before = tracker.transitions().count()
    kept = {}
    for path in tmp_path.glob("*/*chunk=*/*.parquet"):  # partitions of earlier hours can't be read for a while
        kept[path] = path.read_bytes()
        path.write_bytes(b"unreadable")
    assert len({path.parent.parent.name for path in kept}) == 4
    later = 1_000_000_000  # seconds after every stored report
    moved = labelled.withColumns({c: F.col(c) + later for c in ("time_position", "last_contact")}).persist()
    tracker.ingest(moved, 1)
    for path, data in kept.items():
        path.write_bytes(data)
    assert tracker.transitions().count() >= 2 * before > 0


def test_a_busy_hour_is_written_by_several_tasks(spark):
    rows = spark.range(1000).selectExpr("'000000' AS icao24", "id AS last_contact", "0 AS lc_chunk")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join parts this small
    try:
        sizes = tracking.TransitionTracker._spread(rows, "lc_chunk").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 1000


def test_the_tracker_keeps_only_what_transitions_need(spark, tmp_path):
    rows = spark.sql(
        "SELECT 'a' AS icao24, 'A1' AS callsign, 60 * id AS time_position, 60 * id AS last_contact, -100.0D AS longitude, 40.0D AS latitude,"
        " '7000' AS squawk, if(id < 2, 'EAST', 'WEST') AS IDENT, 0 AS msg_partition, id AS msg_offset FROM range(4)"
    )
    tracker = tracking.TransitionTracker(spark, str(tmp_path))
    tracker.ingest(rows, 0)
    assert not {"longitude", "latitude", "squawk", "NAME"} & set(tracker.labels.read().columns)
    assert [(r.time_position, r.IDENT_prev, r.IDENT_new) for r in tracker.transitions().collect()] == [(120, "EAST", "WEST")]
