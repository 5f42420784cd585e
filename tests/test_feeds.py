"""Decoding and validation of raw messages and poll responses, on messages made up for the test."""

import json

import pytest

from skylane.schema import SNAPSHOT_SCHEMA
from skylane.sources import snapshots

BASE = {
    "icao24": "543e99", "callsign": "TST123  ", "origin_country": "Testland", "time_position": 1741500000,
    "last_contact": 1741500003, "longitude": -97.5, "latitude": 35.25, "baro_altitude": 1000.0,
    "on_ground": False, "velocity": 100.0, "true_track": 90.0, "vertical_rate": 0.0, "sensors": None,
    "geo_altitude": 1010.5, "squawk": "0123", "spi": False, "position_source": 0,
}


def js(**changes):
    d = dict(BASE)
    d.update(changes)
    return json.dumps(d)


# (value, expected reason or None) -- all made up for the test.
CASES = [
    (js(), None),
    (js().replace("-97.5", "NaN"), None),
    (json.dumps({**BASE, "category": 3}), None),
    (json.dumps({k: v for k, v in BASE.items() if k != "position_source"}), None),
    (js(longitude=7), None),
    (js(sensors=[1012, 1033]), None),
    (None, "empty"),
    ("", "empty"),
    (js()[:40], "malformed"),
    ("[1, 2, 3]", "not_object"),
    ("null", "not_object"),
    (js(callsign=12), "bad_type"),
    (js(time_position=1.5), "bad_type"),
    (js(on_ground="false"), "bad_type"),
    (js(longitude="-97.5"), "bad_type"),
    (js(icao24=None), "missing_icao24"),
    (json.dumps({k: v for k, v in BASE.items() if k != "last_contact"}), "missing_last_contact"),
    (js(on_ground=None), "missing_on_ground"),
    (js(spi=None, icao24=None), "missing_icao24"),
    (js(spi=None), "missing_spi"),
]


def _snapshots(spark):
    full = ["abc123", "AB1     ", "Testland", "1741500000", "1741500003", "-97.1234", "35.5", "100.0",
            "false", "200.5", "45.0", "0.0", "[1012,1033]", "110.0", "0071", "false", "0"]
    extra = full + ["6"]
    short = full[:16]
    nan = list(full)
    nan[5] = "NaN"
    bad = list(full)
    bad[3] = "soon"
    bad[8] = "t"
    nulls = [None] + full[1:]
    return spark.createDataFrame(
        [
            ("f1", 1741500000, [full, extra, short]),
            ("f2", 1741500090, None),
            ("f3", 1741500180, []),
            ("f4", 1741500270, [nan, bad, nulls]),
        ],
        SNAPSHOT_SCHEMA,
    )


def test_snapshot_states(spark):
    typed = {(r.source_file, r.state_index): r for r in snapshots.snapshot_states(_snapshots(spark)).collect()}
    assert set(typed) == {("f1", 0), ("f1", 1), ("f1", 2), ("f4", 0), ("f4", 1), ("f4", 2)}
    a = typed[("f1", 0)]
    assert (a.icao24, a.callsign, a.squawk, a.time_position, a.sensors) == ("abc123", "AB1     ", "0071", 1741500000, [1012, 1033])
    assert bytes(a.key) == b"ICAO_abc123"
    assert typed[("f1", 1)].position_source == 0
    assert typed[("f1", 2)].position_source is None and typed[("f1", 2)].spi is False
    assert typed[("f4", 0)].longitude != typed[("f4", 0)].longitude
    assert typed[("f4", 1)].time_position is None and typed[("f4", 1)].on_ground is None
    assert bytes(typed[("f4", 2)].key) == b"ICAO_None"


def test_snapshot_counts_and_box(spark):
    snaps = _snapshots(spark)
    counts = {r.source_file: r.n_states for r in snapshots.snapshot_state_counts(snaps).collect()}
    assert counts == {"f1": 3, "f2": 0, "f3": 0, "f4": 3}
    inside = snapshots.within_box(snapshots.snapshot_states(snaps))
    assert sorted((r.source_file, r.state_index) for r in inside.collect()) == [
        ("f1", 0), ("f1", 1), ("f1", 2), ("f4", 1), ("f4", 2)
    ]
