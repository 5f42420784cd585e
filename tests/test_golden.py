"""A hand-built airspace: areas, centroids, labels, transitions, rates, latest rows and bins.

Regions are boxes in degrees; the allow-list is AAA..EEE and BBB is pinned to
OBJECTID 114. Times are offsets from 1700000000 (2023-11-14 22:13:20 UTC).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import box, features, states
from skylane.operators import labelling, regions, snapshot, traffic, transitions
from skylane.schema import OUTSIDE

T0 = 1_700_000_000
IDENTS = ["AAA", "BBB", "CCC", "DDD", "EEE"]
PINS = {"BBB": "114"}


def P(oid, ident):
    return {"OBJECTID": str(oid), "IDENT": ident, "NAME": f"{ident} name"}


@pytest.fixture(scope="module")
def golden_features(spark):
    return features(
        spark,
        [
            (0, P(10, "AAA"), "Polygon", [box(-100, 35, -99, 36)]),
            (1, P(11, "AAA"), "Polygon", [box(-100, 35, -99, 36)]),
            (2, P(113, "BBB"), "Polygon", [box(-99, 35, -98.5, 36)]),
            (3, P(114, "BBB"), "Polygon", [box(-99, 35, -98, 36, clockwise=True)]),
            (4, P(20, "CCC"), "Polygon", [box(-98, 35, -97, 36), box(-97.75, 35.25, -97.25, 35.75)]),
            (5, P(30, "DDD"), "MultiPolygon", [[box(-100, 36, -99, 37)], [box(-96, 36, -95, 37)]]),
            (6, P(40, "EEE"), "Polygon", [box(-90, 35, -89, 36)]),
            (7, P(50, "XXX"), "Polygon", [box(-100, 35, -95, 37)]),
        ],
    )


@pytest.fixture(scope="module")
def golden_states(spark):
    rows = [
        dict(icao24="a00001", callsign="ONE", time_position=0, last_contact=0, longitude=-99.5, latitude=35.5, geo_altitude=11000.0, true_track=90.0),
        dict(icao24="a00001", callsign="ONE", time_position=3240, last_contact=3240, longitude=-98.5, latitude=35.5, geo_altitude=10000.0, true_track=90.0),
        dict(icao24="a00001", callsign="ONE", time_position=3540, last_contact=3540, longitude=-97.875, latitude=35.5, geo_altitude=12000.0, true_track=90.0),
        dict(icao24="543e99", callsign="TWO", time_position=None, last_contact=0),
        dict(icao24="543e99", callsign="TWO", time_position=3000, last_contact=3000, longitude=-98.5, latitude=35.25, geo_altitude=9000.0, true_track=270.0),
        dict(icao24="543e99", callsign="TWO", time_position=3400, last_contact=3400, longitude=-99.5, latitude=35.25, geo_altitude=9000.0, true_track=270.0),
        dict(icao24="a00003", callsign="THREE", time_position=100, last_contact=100, longitude=-95.5, latitude=36.5, geo_altitude=10500.0, true_track=180.0),
        dict(icao24="a00003", callsign="THREE", time_position=200, last_contact=200, longitude=-97.5, latitude=35.5, geo_altitude=10500.0, true_track=180.0),
        dict(icao24="a00004", callsign=None, time_position=3500, last_contact=3500, longitude=-99.0, latitude=35.5, geo_altitude=500.0),
        dict(icao24="a00005", callsign="FIVE", time_position=3500, last_contact=3500, longitude=-98.25, latitude=35.75, on_ground=True, true_track=0.0),
        dict(icao24="a00006", callsign="SIX", time_position=3450, last_contact=3450, longitude=-98.75, latitude=35.75, geo_altitude=8000.0, true_track=0.0),
    ]
    for r in rows:
        r["last_contact"] += T0
        if r["time_position"] is not None:
            r["time_position"] += T0
    return states(spark, rows)


@pytest.fixture(scope="module")
def prepared(golden_features):
    return regions.prepare_regions(golden_features, IDENTS, PINS)


@pytest.fixture(scope="module")
def labelled(golden_states, prepared):
    return labelling.enrich(golden_states, labelling.region_index(prepared))


def test_decisions(golden_features):
    got = {r.feature_index: r.decision for r in regions.feature_decisions(golden_features, IDENTS, PINS).collect()}
    assert got == {0: "kept", 1: "duplicate", 2: "not_pin", 3: "kept", 4: "kept", 5: "kept", 6: "kept", 7: "not_allowed"}


def test_areas_and_centroids(prepared):
    rows = {r.IDENT: r for r in prepared.collect()}
    assert sorted(rows) == IDENTS
    assert rows["BBB"].OBJECTID == "114"
    expected = {"AAA": 10066.089, "BBB": 10066.089, "CCC": 7549.508, "DDD": 19882.921, "EEE": 10066.089}
    for ident, area in expected.items():
        assert rows[ident].Area_km2 == pytest.approx(area, abs=1e-3)
    points = {r.IDENT: (r.x, r.y) for r in regions.label_points(prepared).collect()}
    centres = {"AAA": (-99.5, 35.5), "BBB": (-98.5, 35.5), "CCC": (-97.5, 35.5), "DDD": (-97.5, 36.5), "EEE": (-89.5, 35.5)}
    for ident, (x, y) in centres.items():
        assert points[ident] == pytest.approx((x, y), abs=1e-9)


def test_projection_check_point(spark):
    from skylane.functions.geometry import albers_xy

    row = spark.range(1).select(albers_xy(F.lit(-75.0), F.lit(35.0)).alias("p")).first().p
    assert row.x == pytest.approx(1885428.39, abs=0.01)
    assert row.y == pytest.approx(1535969.29, abs=0.01)


def test_labels(labelled):
    got = {(r.icao24, r.last_contact - T0): r.IDENT for r in labelled.collect()}
    assert got == {
        ("a00001", 0): "AAA",
        ("a00001", 3240): "BBB",
        ("a00001", 3540): "CCC",
        ("543e99", 0): OUTSIDE,
        ("543e99", 3000): "BBB",
        ("543e99", 3400): "AAA",
        ("a00003", 100): "DDD",
        ("a00003", 200): OUTSIDE,
        ("a00004", 3500): OUTSIDE,
        ("a00005", 3500): "BBB",
        ("a00006", 3450): "BBB",
    }
    assert labelled.filter(F.col("IDENT") == OUTSIDE).filter(F.col("NAME").isNotNull()).count() == 0


@pytest.mark.parametrize("chunk", [3600, 60, 1])
def test_transitions_and_rates(labelled, prepared, chunk):
    moves = transitions.transitions(labelled, chunk)
    got = sorted((r.icao24, r.time_position - T0, r.IDENT_prev, r.IDENT_new) for r in moves.collect())
    assert got == sorted(
        [
            ("a00001", 3240, "AAA", "BBB"),
            ("a00001", 3540, "BBB", "CCC"),
            ("543e99", 3000, OUTSIDE, "BBB"),
            ("543e99", 3400, "BBB", "AAA"),
            ("a00003", 200, "DDD", OUTSIDE),
        ]
    )
    first = moves.filter(F.col("icao24") == "a00001").orderBy("time_position").first()
    assert first.datetime == dt.datetime(2023, 11, 14, 23, 7, 20)
    rates = {r.IDENT: r for r in traffic.traffic_rates(moves, labelled).collect()}
    assert {k: (v.Entrances_Per_Hour, v.Exits_Per_Hour, v.Total_Events) for k, v in rates.items()} == {
        "AAA": (1.0, 1.0, 2),
        "BBB": (2.0, 2.0, 4),
        "CCC": (1.0, 0.0, 1),
        "DDD": (0.0, 1.0, 1),
        OUTSIDE: (1.0, 1.0, 2),
    }
    metrics = traffic.traffic_density(traffic.traffic_rates(moves, labelled), prepared)
    assert sorted(r.IDENT for r in metrics.collect()) == ["AAA", "BBB", "CCC", "DDD"]


def test_latest_airborne_by_callsign(labelled):
    got = {r.callsign: (r.icao24, r.last_contact - T0) for r in snapshot.latest_airborne_by_callsign(labelled).collect()}
    assert got == {
        "ONE": ("a00001", 3540),
        "TWO": ("543e99", 3400),
        "THREE": ("a00003", 200),
        None: ("a00004", 3500),
        "SIX": ("a00006", 3450),
    }


def test_cruise_bins(labelled):
    bins = snapshot.hexbin(snapshot.cruising(labelled), gridsize=2)
    got = sorted((round(r.x, 6), round(r.y, 6), r.n_reports) for r in bins.collect())
    assert got == [(-99.5, 35.5, 1), (-97.5, 35.5, 2), (-95.5, 36.5, 1)]


def test_view_of_bbb(labelled, prepared):
    from skylane.operators import viewer

    moves = transitions.transitions(labelled)
    metrics = traffic.traffic_density(traffic.traffic_rates(moves, labelled), prepared)
    selectable = viewer.selectable_regions(metrics).filter(F.col("selected") == "BBB")
    positions = viewer.viewable_positions(labelled)
    links = viewer.region_links(moves)
    related = viewer.related_regions(links, selectable)
    windows = viewer.view_windows(positions, related)
    recent = viewer.recent_links(links, selectable, windows)
    active = viewer.active_regions(recent, windows)
    assert sorted(r.IDENT for r in related.collect()) == ["AAA", "BBB", "CCC"]
    assert sorted(r.IDENT for r in active.collect()) == ["AAA", "BBB", "CCC"]
    w = windows.first()
    assert (w.anchor - T0, w.cutoff - T0) == (3540, 3240)
    entrances, exits = viewer.recent_moves(recent)
    assert [tuple(r)[1:] for r in entrances.collect()] == [("ONE", "23:07:20", "AAA")]
    assert [tuple(r)[1:] for r in exits.collect()] == [("ONE", "23:12:20", "CCC"), ("TWO", "23:10:00", "AAA")]
    planes = {r.icao24: r for r in viewer.live_aircraft(positions, related, windows, active, recent).collect()}
    assert set(planes) == {"a00001", "543e99", "a00006"}
    assert (planes["a00001"].status, planes["a00001"].color, planes["a00001"].time_position - T0) == ("Entered", "#00FF00", 3540)
    assert (planes["543e99"].status, planes["543e99"].color) == ("Exited", "#FF4444")
    assert (planes["a00006"].status, planes["a00006"].color) == ("Neither", "#CCCCCC")
    assert (planes["a00001"].dx, planes["a00001"].dy) == pytest.approx((0.1, 0.0), abs=1e-12)
    assert (planes["543e99"].dx, planes["543e99"].dy) == pytest.approx((-0.1, 0.0), abs=1e-12)
    assert (planes["a00006"].dx, planes["a00006"].dy) == pytest.approx((0.0, 0.1), abs=1e-12)
    drawn = viewer.live_regions(active, viewer.selectable_regions(metrics), regions.label_points(prepared), prepared)
    assert sorted((r.IDENT, r.is_selected) for r in drawn.collect()) == [("AAA", False), ("BBB", True), ("CCC", False)]
