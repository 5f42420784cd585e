"""The region viewer's tables: the same rows as DuckDB finds over all history, from the partitions of a few hours."""

from pathlib import Path

import pytest

from frames import assert_same_rows, duck_query
from skylane.operators import viewer
from skylane.plans import queries_sql
from skylane.plans.region_view import RegionView


@pytest.fixture(scope="module")
def view(spark, data_root, tmp_path_factory):
    return RegionView.write(spark, f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("view")))


def test_hours_outside_all_windows_are_not_read(view, data_root):
    expected = duck_query(f"{data_root}/sf0.001", queries_sql.LIVE_AIRCRAFT_SQL)
    folders = [p for p in Path(view.path, "reports").glob("hour=*") if p.name not in [f"hour={h}" for h in view.hours]]
    folders += [p for p in Path(view.path, "moves").glob("hour=*") if p.name < f"hour={view.hours[0]}"]
    assert len(folders) > 5
    for file in (f for folder in folders for f in folder.glob("*.parquet")):
        file.write_bytes(b"unreadable")
        Path(file.parent, f".{file.name}.crc").unlink(missing_ok=True)
    assert_same_rows(view.aircraft, expected)


def test_windows_and_regions_to_draw(view, data_root):
    for frame, sql in ((view.windows, queries_sql.REGION_VIEW_WINDOWS_SQL), (view.drawn.drop("geometry_type", "polygons"), queries_sql.LIVE_REGIONS_SQL)):
        assert_same_rows(frame, duck_query(f"{data_root}/sf0.001", sql))


def test_shapes_are_nested_positions_with_the_selected_region_lighter(view):
    polygons = {r.IDENT: r.polygons for r in view.shapes.collect()}
    found = viewer.region_shapes(view.drawn).collect()
    assert {r.selected for r in found} == {r.selected for r in view.windows.collect()}
    for r in found:
        assert r.facecolor == ("#1E3A5F" if r.selected == r.IDENT else "#2D2D2D")
        assert r.polygons == [[[[p.x, p.y] for p in ring] for ring in polygon] for polygon in polygons[r.IDENT]]
