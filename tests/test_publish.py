"""Poll files and region files from disk, and the keyed message log."""

import json
import os

from pyspark.sql import functions as F
from skylane.schema import SNAPSHOT_SCHEMA
from skylane.sources import features, snapshots
from skylane.streaming import publish


def write_polls(folder):
    """Two poll responses, made up for the test."""
    polls = {
        "poll-1.json": {"time": 1741500000, "states": [
            ["abc123", "AB1     ", "Testland", 1741499990, 1741499995, -97.25, 35.5, 1000.0, False, 200.0, 90.0, 0.0, None, 1010.0, "0071", False, 0],
            ["543e99", None, "Testland", None, 1741499993, None, None, None, True, 0.0, None, None, [1012, 1033], None, None, False, 0, 7],
        ]},
        "poll-2.json": {"time": 1741500090, "states": [
            ["abc123", "AB1     ", "Testland", 1741500080, 1741500085, -97.0, 35.5, 1000.0, False, 200.0, 90.0, 0.0, None, 1010.0, "0071", False],
        ]},
        "poll-3.json": {"time": 1741500180, "states": None},
    }
    for i, (name, doc) in enumerate(polls.items()):
        (folder / name).write_text(json.dumps(doc))
        # Landed in poll order: the file source takes files by modification time.
        os.utime(folder / name, (1_700_000_000 + i, 1_700_000_000 + i))


def test_read_snapshot_files_and_type_states(spark, tmp_path):
    write_polls(tmp_path)
    snaps = snapshots.read_snapshot_files(spark, str(tmp_path))
    counts = {r.source_file.rsplit("/", 1)[-1]: r.n_states for r in snapshots.snapshot_state_counts(snaps).collect()}
    assert counts == {"poll-1.json": 2, "poll-2.json": 1, "poll-3.json": 0}
    typed = {(r.source_file.rsplit("/", 1)[-1], r.state_index): r for r in snapshots.snapshot_states(snaps).collect()}
    a = typed[("poll-1.json", 0)]
    assert (a.longitude, a.on_ground, a.squawk, a.position_source) == (-97.25, False, "0071", 0)
    b = typed[("poll-1.json", 1)]
    assert b.sensors == [1012, 1033] and b.on_ground is True and b.time_position is None
    assert typed[("poll-2.json", 0)].position_source is None


def test_a_busy_key_is_written_by_several_tasks_in_order(spark, tmp_path):
    state = lambda address, seen: [json.dumps(v) for v in (address, None, "Testland", seen, seen, 1.5, 2.5, 3.5, False, 4.5, 5.5, 6.5, None, 7.5, None, False, 0)]
    text = lambda row: [None if v == "null" else v.strip('"') for v in row]
    polls = [
        (f"poll-{k:03d}", 90 * k, [text(state("000000", 100_000 * k + i)) for i in range(10)] + [text(state(f"{i:06x}", k)) for i in range(1, 21)])
        for k in range(100)
    ]  # made-up polls: a third of all entries share one address
    spark.createDataFrame(polls, SNAPSHOT_SCHEMA).write.parquet(f"{tmp_path}/polls")
    stream = spark.readStream.schema(SNAPSHOT_SCHEMA).parquet(f"{tmp_path}/polls")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or one task takes so few rows
    try:
        publish.publish_snapshots(stream, f"{tmp_path}/log", f"{tmp_path}/ckpt").awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    log = spark.read.parquet(f"{tmp_path}/log")
    busy = F.col("key").cast("string") == "ICAO_000000"
    assert log.filter(busy).select(F.input_file_name()).distinct().count() > 2
    read = publish.read_log(log)
    assert read.count() == read.select("partition", "offset").distinct().count() == 3000
    sent = [json.loads(r.value)["last_contact"] for r in read.filter(busy).orderBy("offset").collect()]
    assert sent == sorted(sent) and len(sent) == 1000


def test_read_feature_collection(spark, tmp_path):
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"OBJECTID": 7, "IDENT": "AAA", "NAME": "Área Uno"},
             "geometry": {"type": "Polygon", "coordinates": [[[-100, 35], [-99, 35], [-99, 36], [-100, 36], [-100, 35]]]}},
            {"type": "Feature", "properties": {"OBJECTID": 8, "IDENT": "BBB"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[-98, 35], [-97, 35], [-97, 36], [-98, 35]]], [[[-96, 35], [-95, 35], [-95, 36], [-96, 35]]]]}},
            {"type": "Feature", "properties": {"OBJECTID": 9, "IDENT": "CCC"}, "geometry": None},
        ],
    }
    path = tmp_path / "regions.geojson"
    path.write_text(json.dumps(collection, ensure_ascii=False))
    rows = {r.feature_index: r for r in features.feature_summary(features.read_feature_collection(spark, str(path))).collect()}
    assert (rows[0].OBJECTID, rows[0].IDENT, rows[0].NAME, rows[0].n_vertices) == ("7", "AAA", "Área Uno", 5)
    assert (rows[1].geometry_type, rows[1].n_polygons, rows[1].n_rings, rows[1].n_vertices) == ("MultiPolygon", 2, 2, 8)
    assert rows[1].NAME is None
    assert rows[2].geometry_type is None and rows[2].n_polygons is None
