"""Saved outputs: transform metrics, GeoParquet round trip, compaction, generations."""

import pytest

from frames import normalized
from skylane.operators import current
from skylane.plans import jobs, queries
from skylane.plans.airspace import Airspace
from skylane.plans.region_view import RegionView
from skylane.operators.traffic import DENSITY_COLUMNS, density_map, traffic_density
from skylane.session import new_run_dir
from skylane.sources.tables import read_table


def rows(df, digits=12):
    return normalized([tuple(r) for r in df.collect()], digits)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_transform_saves_metrics_equal_to_density(spark, data_dir):
    out = new_run_dir(spark, "test-transform")
    gen = jobs.run_transform(spark, data_dir, out)
    assert jobs.latest_generation(spark, out) == gen
    saved = jobs.read_metrics(spark, gen).select(*DENSITY_COLUMNS)
    assert rows(saved) == rows(queries.region_traffic_density(spark, data_dir))
    stages = {r.stage: r.n_rows for r in spark.read.parquet(f"{gen}/stage_counts").collect()}
    assert stages == {r.stage: r.n_rows for r in queries.stage_row_counts(spark, data_dir).collect()}
    assert spark.read.parquet(f"{gen}/enriched").count() == stages["enriched"]
    newer = jobs.run_transform(spark, data_dir, out)
    assert jobs.latest_generation(spark, out) == newer != gen
    stopped = jobs.new_generation(out)  # a run that ended before its last table
    read_table(spark, data_dir, "airspace_features").write.parquet(f"{stopped}/enriched")
    assert jobs.latest_generation(spark, out) == newer


def test_polygons_come_with_regions_to_draw_and_densities(spark, data_dir):
    a = Airspace(spark, data_dir, materialize=True)
    prepared = {r.IDENT: r.polygons for r in a.regions.collect()}
    drawn = RegionView.write(spark, data_dir, new_run_dir(spark, "test-shapes")).drawn
    for table in (drawn, a.metrics, density_map(a.metrics, a.label_points)):
        found = table.collect()
        assert found and all(r.polygons == prepared[r.IDENT] for r in found)


def test_compaction_is_current_states_by_day_and_stable(spark, data_dir):
    path = new_run_dir(spark, "test-compact")
    first = jobs.write_compacted(read_table(spark, data_dir, "position_states"), f"{path}/a")
    expected = current.with_day(current.current_states(read_table(spark, data_dir, "position_states")))
    assert rows(first) == rows(expected)
    again = jobs.write_compacted(first, f"{path}/b")
    assert rows(again) == rows(first)
    days = {r.day for r in first.select("day").distinct().collect()}
    assert days == {r.day for r in expected.select("day").distinct().collect()}
