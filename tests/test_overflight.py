"""Distances inside regions, airline totals, minute replay, forecast conflicts and restated hours on made-up reports."""

import random
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from builders import box, features, landed, states
from skylane.operators import encounters, forecast, labelling, overflight, regions, replay, restatement
from skylane.schema import OUTSIDE
from test_tracks import T0, as_is, metres, report

STAR = [[-100, 30], [-99.1, 30.6], [-98, 30.2], [-98.6, 31.2], [-98.2, 32.4], [-99.3, 31.5], [-100.4, 32], [-99.9, 31.1], [-100, 30]]
HOLE = box(-99.4, 30.9, -99.0, 31.3)


@pytest.fixture(scope="module")
def index(spark):
    shapes = [("STAR", [STAR, HOLE]), ("EAST", [box(-98.7, 30, -97, 32)])]
    rows = [(i, {"OBJECTID": str(i), "IDENT": name, "NAME": name}, "Polygon", rings) for i, (name, rings) in enumerate(shapes)]
    return labelling.region_index(regions.prepare_regions(features(spark, rows), ["STAR", "EAST"], {}))


def inside(ring, x, y):
    """Even-odd rule."""
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        odd ^= (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return odd


def test_shares_equal_dense_sampling(spark, index):
    rng = random.Random(3)
    legs = [(k, rng.uniform(-101, -96.5), rng.uniform(29.5, 32.5), rng.uniform(-3, 3), rng.uniform(-2, 2)) for k in range(40)]
    legs += [(40, -98.3, 31.0, 0.0, 0.0), (41, -99.2, 31.1, 0.0, 0.0), (42, -101.0, 31.0, 4.5, 0.0), (43, -98.5, 29.0, 0.0, 4.0)]
    found = defaultdict(float)
    for r in overflight.region_shares(spark.createDataFrame(legs, "k int, x0 double, y0 double, dx double, dy double"), index).collect():
        found[r.k, r.IDENT] += r.share
    n = 4000
    for k, x, y, dx, dy in legs:
        counts = defaultdict(int)
        for i in range(n):
            px, py = x + dx * (i + 0.5) / n, y + dy * (i + 0.5) / n
            labels = ["STAR"] * (inside(STAR, px, py) and not inside(HOLE, px, py)) + ["EAST"] * (-98.7 < px < -97 and 30 < py < 32)
            for label in labels or [OUTSIDE]:
                counts[label] += 1
        for label in ("STAR", "EAST", OUTSIDE):
            assert found[k, label] == pytest.approx(counts[label] / n, abs=3e-3), (k, label)


def test_airlines_are_charged_for_regions_between_reports(spark, index):
    rows = [
        report("a", 0, -97.5, 31.0, callsign=" abc12 "),
        report("a", 900, -96.5, 31.0),
        report("a", 901, -90.0, 31.0),  # too fast: counts nowhere
        report("b", 0, -96.5, 29.0, callsign="N12"),
        report("b", 600, -96.5, 29.5),
        report("c", 0, -96.5, 29.0, callsign="ABC7"),  # flies no distance
    ]
    flown = overflight.overflight_distances(labelling.enrich(states(spark, rows), index), index, as_is).cache()
    found = {(r.icao24, r.IDENT): (r.callsign, r.distance_km, r.seconds) for r in flown.collect()}
    assert set(found) == {("a", "EAST"), ("a", OUTSIDE), ("b", OUTSIDE)}
    assert found["a", "EAST"] == (" abc12 ", pytest.approx(47.66, abs=0.01), pytest.approx(450))
    use = {(r.level, r.airline, r.IDENT): r for r in overflight.airline_use(flown).collect()}
    assert len(use) == 3 + 2 + 2 + 1
    assert (use["airline", "ABC", None].flights, use["total", None, None].flights, use["region", None, OUTSIDE].aircraft) == (1, 2, 2)
    assert use["total", None, None].hours == pytest.approx(1500 / 3600)
    assert overflight.airline_use(flown.limit(0)).count() == 0


@pytest.mark.parametrize("chunk_seconds", [50, 3600])
def test_replay_fills_the_minutes_between_reports(spark, index, chunk_seconds):
    nan = float("nan")
    rows = [
        report("a", 30, -98.0, 31.0, geo_altitude=1000.0, callsign="A1"),
        report("a", 90, -97.8, 31.0, geo_altitude=2000.0),
        report("a", 120, -97.7, 31.0, geo_altitude=nan),
        dict(report("a", 120, -97.6, 31.0, geo_altitude=5.0), last_contact=T0 + 121),
        report("a", 200, -96.4, 31.0),  # 114 km in 80 seconds: no minute between
        report("a", 240, -96.4, 31.0),
        report("b", 59, -96.4, 31.0),
    ]
    found = replay.minute_positions(labelling.enrich(states(spark, rows), index), index, as_is, chunk_seconds=chunk_seconds).collect()
    by_time = {(r.icao24, r.time_position - T0): r for r in found}
    assert len(found) == len(by_time) and set(by_time) == {("a", 60), ("a", 120), ("a", 240)}
    first, second, last = (by_time["a", t] for t in (60, 120, 240))
    assert (first.longitude, first.geo_altitude, first.IDENT, first.callsign) == (pytest.approx(-97.9), pytest.approx(1500), "EAST", "A1")
    assert first.minute == datetime.fromtimestamp(T0 + 60, timezone.utc).replace(tzinfo=None)
    assert (second.longitude, second.geo_altitude) == (-97.6, 5.0)
    assert (last.IDENT, last.geo_altitude) == (OUTSIDE, None)


def test_conflicts_equal_a_comparison_at_every_second(spark):
    rng = random.Random(5)
    rows = [
        report(f"a{k:02}", 300 - rng.randrange(60), rng.uniform(-100.4, -99.6), rng.uniform(39.7, 40.3), geo_altitude=rng.uniform(9000, 10500),
               velocity=rng.uniform(150, 260), true_track=rng.uniform(0, 360), vertical_rate=rng.choice([None, float("nan"), 5.0, -8.0]))
        for k in range(40)
    ]
    rows += [report("b", 300, -100.0, 40.0, geo_altitude=9500.0), report("c", 900 - 599, -100.0, 40.0, velocity=200.0, true_track=1.0)]
    live = forecast.live_aircraft(states(spark, rows), as_is)
    found = {(r.icao24_a, r.icao24_b): (r.first_time - T0, r.min_distance_m) for r in encounters.forecast_conflicts(live).collect()}
    expected = {}
    for second in range(301, 602):
        now = []
        for r in rows[:40]:
            flown = second + T0 - r["time_position"]
            lon, lat = moved(r["longitude"], r["latitude"], r["true_track"], r["velocity"] * flown)
            climb = r["vertical_rate"] if r["vertical_rate"] in (5.0, -8.0) else 0.0
            now.append(dict(icao24=r["icao24"], longitude=lon, latitude=lat, up=r["geo_altitude"] + climb * flown))
        for i, a in enumerate(now):
            for b in now[i + 1 :]:
                if abs(a["up"] - b["up"]) < 304.8 and (far := metres(a, b)) < 9260:
                    first, least = expected.get(key := (a["icao24"], b["icao24"]), (second, far))
                    expected[key] = (first, min(least, far))
    assert len(expected) > 20 and set(found) == set(expected)
    for key, (first, far) in expected.items():
        assert found[key] == (first, pytest.approx(far, rel=1e-6, abs=0.01))


def test_places_ahead_are_never_sent_to_every_task(spark):
    rows = [report(f"a{k}", 300, -100.0, 40.0 + k / 100, geo_altitude=9000.0, velocity=200.0, true_track=1.0) for k in range(3)]
    live = forecast.live_aircraft(states(spark, rows), as_is)
    conflicts = encounters.forecast_conflicts(live)
    plan = conflicts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    assert conflicts.count() == 3


def moved(lon, lat, bearing, way):
    """Where a great circle leads, by turning the start's unit vector towards the direction of flight."""
    import numpy as np

    lam, phi, theta = np.radians([lon, lat, bearing])
    up = np.array([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])
    north = np.array([-np.sin(phi) * np.cos(lam), -np.sin(phi) * np.sin(lam), np.cos(phi)])
    east = np.array([-np.sin(lam), np.cos(lam), 0.0])
    angle = way / 6371008.8
    x, y, z = np.cos(angle) * up + np.sin(angle) * (np.cos(theta) * north + np.sin(theta) * east)
    return float(np.degrees(np.arctan2(y, x))), float(np.degrees(np.arcsin(z)))


def test_late_and_corrected_reports_change_only_fresh_counts(spark, index):
    def write(offset, t, lon, came, **more):
        at = datetime.fromtimestamp(T0 + came, timezone.utc)
        return dict(report("a", t, lon, 31.0), msg_offset=offset, ingested_at=at, **more)

    writes = [
        write(1, 10, -96.5, 20),
        write(2, 100, -97.5, 3600),  # enters EAST, known an hour late
        write(3, 3700, -97.5, 3710),
        write(4, 3800, -96.5, 3810),
        write(5, 3800, -97.5, 7300),  # corrected: it never left
        write(6, 7300, -97.5, 7310),
    ]
    fresh = restatement.fresh_hourly_traffic(landed(spark, writes), index, as_is)
    found = {(r.IDENT, r.hour.hour - datetime.fromtimestamp(T0, timezone.utc).hour): (r.entrances, r.exits) for r in fresh.collect()}
    assert found == {("EAST", 1): (0, 1), (OUTSIDE, 1): (1, 0)}
