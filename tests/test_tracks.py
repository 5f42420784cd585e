"""Flights, jumps, close encounters, forecasts, peak load and emergency alerts on hand-made reports."""

import json
import math
import random

import pytest

from builders import box, features, states
from frames import normalized
from skylane.functions.geometry import EARTH_RADIUS_M
from skylane.operators import encounters, forecast, labelling, regions, tracks, traffic
from skylane.plans import queries
from skylane.plans.airspace import Airspace
from skylane.schema import MESSAGE_SCHEMA, OUTSIDE, STATE_COLUMNS
from skylane.streaming import alerts

T0 = 1_700_000_000 - 1_700_000_000 % 3600


def as_is(rows):
    return rows


def values(df, digits=12):
    return normalized([tuple(r) for r in df.collect()], digits)


def metres(a, b):
    """Distance by the angle between two points on the unit sphere."""
    points = []
    for r in (a, b):
        lon, lat = math.radians(r["longitude"]), math.radians(r["latitude"])
        points.append((math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)))
    return 2 * EARTH_RADIUS_M * math.asin(math.dist(*points) / 2)


def report(icao24, t, lon=None, lat=None, **more):
    return dict(icao24=icao24, time_position=T0 + t, last_contact=T0 + t, longitude=lon, latitude=lat, **more)


@pytest.fixture(scope="module")
def index(spark):
    rows = [
        (i, {"OBJECTID": str(i), "IDENT": name, "NAME": name}, "Polygon", [box(x, 30, x + 1, 31)])
        for i, (name, x) in enumerate([("WEST", -100), ("EAST", -99)])
    ]
    return labelling.region_index(regions.prepare_regions(features(spark, rows), ["WEST", "EAST"], {}))


@pytest.mark.parametrize("chunk_seconds", [7, 600, 10**6])
def test_flights_are_split_by_ground_and_silence(spark, index, chunk_seconds):
    rows = [
        report("a", 0, -99.5, 30.5, on_ground=True),
        report("a", 10, -99.5, 30.5, callsign="UP1 "),
        report("a", 20),  # no position: outside, and no leg
        report("a", 30, -98.5, 30.5, callsign="  "),
        report("a", 40, -98.5, 30.5, on_ground=True),
        report("a", 50, -98.5, 30.5),
        report("a", 1851, -98.5, 30.5),
        report("b", 5, -99.5, 30.5),
        report("c", 5, -99.5, 30.5, on_ground=True),
    ]
    found = tracks.flights(labelling.enrich(states(spark, rows), index), as_is, chunk_seconds=chunk_seconds)
    flights = {(r.icao24, r.flight_no): r for r in found.collect()}
    assert set(flights) == {("a", 1), ("a", 2), ("a", 3), ("b", 1)}
    first = flights["a", 1]
    assert (first.callsign, first.start_time, first.end_time) == ("UP1 ", T0 + 10, T0 + 30)
    assert first.took_off and first.landed and first.regions == ["WEST", OUTSIDE, "EAST"]
    assert first.distance_km == pytest.approx(95.81, abs=0.01)  # one degree of longitude at 30.5 north
    assert (flights["a", 2].took_off, flights["a", 2].landed) == (True, False)
    assert (flights["a", 3].took_off, flights["a", 3].distance_km, flights["a", 3].callsign) == (False, 0.0, None)


def test_track_results_do_not_depend_on_the_chunk_width(spark, data_root):
    a = Airspace(spark, f"{data_root}/sf0.001", keep=[*queries.TIMELINE_COLUMNS, "longitude", "latitude", "on_ground"])
    for job in (tracks.flights, tracks.position_jumps):
        assert values(job(a.labelled, as_is, chunk_seconds=100)) == values(job(a.labelled, as_is, chunk_seconds=10**7))


def test_aircraft_meet_across_cells_and_the_date_line(spark):
    high = dict(geo_altitude=10_000.0)
    rows = [
        report("a", 0, 179.99, 0.0, **high),
        report("b", 10, -179.99, 0.0, **high),  # 2.2 km away
        report("b", 11, -179.99, 0.0, **high),  # too late
        report("c", 0, -179.99, 0.0, geo_altitude=10_305.0),  # high enough
        report("d", 0, 179.99, 0.2, **high),  # too far
        report("e", 0, 179.99, 0.0, on_ground=True, **high),
        report("f", 0, float("nan"), 0.0, **high),
    ]
    assert values(encounters.close_encounters(states(spark, rows), as_is), 4) == normalized(
        [("a", "b", 1, T0, T0 + 10, 2223.9)], 4
    )


def test_encounters_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    crowded = [(-100.0, 40.0), (180.0, 10.0), (0.0, 90.0)]  # the last two: date line and pole
    rows = []
    for t in range(400):
        lon, lat = rng.choice(crowded)
        lon, lat = lon + rng.uniform(-0.3, 0.3), min(lat + rng.uniform(-0.3, 0.3), 90.0)
        rows.append(report(f"a{t % 40:02}", t // 4, lon - 360 if lon > 180 else lon, lat, geo_altitude=rng.uniform(9000, 10000)))
    pairs = {}
    for a in rows:
        for b in rows:
            near = abs(a["time_position"] - b["time_position"]) <= 10 and abs(a["geo_altitude"] - b["geo_altitude"]) < 304.8
            if a["icao24"] < b["icao24"] and near and metres(a, b) < 9260:
                pairs.setdefault((a["icao24"], b["icao24"]), []).append((metres(a, b), a["time_position"], b["time_position"]))
    expected = [
        (*k, len(v), min(min(m[1:]) for m in v), max(max(m[1:]) for m in v), min(v)[0]) for k, v in pairs.items()
    ]
    assert len(expected) > 50
    assert values(encounters.close_encounters(states(spark, rows), as_is), 6) == normalized(expected, 6)


def test_forecast_follows_speed_and_track(spark, index):
    east = dict(velocity=200.0, true_track=90.0)
    rows = [
        report("a", 0, -99.5, 30.5, **east),  # superseded
        report("a", 400, -99.1, 30.5, callsign="A", **east),
        report("b", 500, -99.5, 30.5, velocity=0.0, true_track=10.0),
        report("c", 500, -98.5, 30.5, velocity=float("nan"), true_track=10.0),
        report("d", 500, 179.9, 0.0, **east),
        report("e", 199, -99.5, 30.5, **east),  # silent for too long
    ]
    found = {r.icao24: r for r in forecast.region_handovers(states(spark, rows), index, as_is).collect()}
    assert set(found) == {"a", "b", "c", "d"}
    a, b, c, d = (found[k] for k in "abcd")
    assert (a.IDENT_now, a.IDENT_next, a.handover) == ("WEST", "EAST", True)
    assert a.next_longitude == pytest.approx(-98.265, abs=0.001)  # 80 km in 400 seconds
    assert (b.IDENT_now, b.IDENT_next, b.handover) == ("WEST", "WEST", False)
    assert (c.IDENT_now, c.next_longitude, c.next_latitude, c.IDENT_next, c.handover) == ("EAST", None, None, None, None)
    assert d.next_longitude == pytest.approx(-179.560, abs=0.001) and d.IDENT_next == OUTSIDE


def test_peak_load_counts_an_aircraft_once_at_a_shared_second(spark):
    visits = spark.createDataFrame(
        [
            ("a", "R", T0 + 5, T0 + 10),
            ("a", "R", T0 + 10, T0 + 10),
            ("a", "R", T0 + 10, T0 + 7200),
            ("b", "R", T0 + 20, T0 + 20),
            ("c", "R", None, None),
            ("d", "S", T0 + 3599, T0 + 3599),
        ],
        "icao24 string, IDENT string, first_time long, last_time long",
    )
    found = sorted((r.IDENT, r.peak_aircraft, r.peak_time - T0) for r in traffic.peak_load(visits).collect())
    assert found == [("R", 1, 3600), ("R", 1, 7200), ("R", 2, 20), ("S", 1, 3599)]


def message(offset, icao24, contact, squawk, lon=None, callsign=None):
    """A made-up position message."""
    fields = dict.fromkeys(STATE_COLUMNS)
    fields |= dict(icao24=icao24, last_contact=T0 + contact, squawk=squawk, longitude=lon, latitude=30.5, callsign=callsign)
    fields |= dict(on_ground=False, spi=False)
    return (None, bytearray(json.dumps(fields).encode()), 0, offset, None)


def test_alerts_survive_repeats_late_messages_and_restarts(spark, index, tmp_path):
    batches = [
        [message(0, "a", 4000, "7700", -99.5), message(1, "b", 10, "1200", -99.5)],
        [message(2, "a", 10, "7700", -98.5), message(3, "a", 4000, "7700", -98.5, "LAST"), message(4, "a", 4000, "1200")],
        [message(0, "a", 4000, "7700", -99.5), message(5, "b", 20, "7500")],
    ]
    for batch in batches:  # each one lands after the stream before it stopped
        spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        source = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{tmp_path}/in")
        query, table = alerts.emergency_stream(source, index, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.awaitTermination()
    assert values(alerts.current_alerts(table)) == normalized(
        [
            ("a", "7700", T0 + 10, T0 + 4000, 2, "LAST", -98.5, 30.5, "EAST"),
            ("b", "7500", T0 + 20, T0 + 20, 1, None, None, 30.5, OUTSIDE),
        ],
        12,
    )
