"""Messages, region files and outputs that are easy to get wrong."""

import json

import pytest

from skylane.plans import jobs
from skylane.schema import LANDED_SCHEMA
from skylane.sources.features import read_feature_collection
from skylane.operators import viewer
from skylane.operators.traffic import DENSITY_COLUMNS
from skylane.session import job_dir

# A made-up state object.
STATE = '{"icao24": "abc123", "last_contact": 5, "on_ground": false, "spi": false, "latitude": NaN%s}'


def test_jobs_without_states_save_empty_tables(spark, data_root, tmp_path):
    spark.createDataFrame([], LANDED_SCHEMA).write.parquet(f"{tmp_path}/position_states.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/airspace_features.parquet").write.parquet(f"{tmp_path}/airspace_features.parquet")
    metrics = jobs.transform_airspace_traffic(spark, str(tmp_path))
    assert metrics.columns == DENSITY_COLUMNS and metrics.collect() == []
    transformed = jobs.latest_generation(spark, job_dir(spark, "transform", str(tmp_path)))
    assert {r.stage: r.n_rows for r in spark.read.parquet(f"{transformed}/stage_counts").collect() if r.n_rows} == {"regions": 20}
    for run, tables in {jobs.run_analysis: ["latest_by_callsign", "density_map"], jobs.run_region_view: ["entrances", "aircraft", "regions"]}.items():
        saved = run(spark, transformed, f"{tmp_path}/{run.__name__}")
        for table in tables:
            assert "IDENT" in (found := spark.read.parquet(f"{saved}/{table}")).columns or table == "entrances"
            assert found.collect() == []


def test_regions_of_several_files_have_their_own_numbers(spark, tmp_path):
    feature = {"properties": {"IDENT": "A"}, "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}}
    for name in ("a", "b"):
        (tmp_path / f"{name}.json").write_text(json.dumps({"features": [feature, feature]}))
    assert sorted(r.feature_index for r in read_feature_collection(spark, str(tmp_path)).collect()) == [0, 1, 2, 3]


def test_recent_moves_as_rows(spark):
    recent = spark.sql(
        "SELECT * FROM VALUES ('A', 'x', timestamp_ntz'2025-01-01 10:00:00', 'B', 'A'),"
        " ('B', 'x', timestamp_ntz'2025-01-01 10:00:00', 'B', 'A') AS t(selected, callsign, datetime, IDENT_prev, IDENT_new)"
    )
    got = [(r.selected, r.move, r.time_utc, r.other_IDENT) for r in viewer.recent_move_rows(recent).collect()]
    assert got == [("A", "entrance", "10:00:00", "B"), ("B", "exit", "10:00:00", "A")]
