"""Pairs of aircraft that came closer than en-route separation allows.

A join in space and time: positions are points in three dimensions, cut into cubes and time
slots. One side of the join stands in its own cell, the other in every cell within reach, so
each close pair of reports meets in exactly one cell, at the poles and the date line too. A
cell holds what flies in a small space within seconds, however long the table is.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.functions.geometry import EARTH_RADIUS_M, great_circle_m, has_position, travel

CELL_REACHES = 4  # cell width in reaches: wider cells need fewer copies but hold more candidates


def _space() -> dict[str, Column]:
    """Metres from the Earth's centre along three axes."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return {
        "cx": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        "cy": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        "cz": EARTH_RADIUS_M * F.sin(lat),
    }


def _neighbours(rows: DataFrame, axes: dict[str, tuple[Column, float]]) -> tuple[DataFrame, DataFrame, Column]:
    """``rows`` twice, as ``a`` and ``b``, and the condition under which two of them within reach share a cell.

    ``axes`` gives a place and a reach on each axis. Of two rows within reach on all axes, ``a`` meets ``b`` exactly once.
    Spark takes the size of ``rows`` for that of their copies, so it is told to shuffle both sides: a broadcast of
    the copies would have to fit into the driver.
    """
    own = rows.withColumns({name: F.floor(at / (CELL_REACHES * r)) for name, (at, r) in axes.items()})
    near = rows
    for name, (at, r) in axes.items():
        width = CELL_REACHES * r
        near = near.withColumn(name, F.explode(F.sequence(F.floor((at - r) / width), F.floor((at + r) / width))))
    same_cell = reduce(and_, (F.col(f"a.{name}") == F.col(f"b.{name}") for name in axes))
    return own.alias("a"), near.alias("b").hint("merge"), same_cell & (F.col("a.icao24") < F.col("b.icao24"))


def _apart() -> Column:
    return great_circle_m(*(F.col(f"{side}.{c}") for side in "ab" for c in ("longitude", "latitude")))


def close_encounters(
    states: DataFrame,
    hold: Callable[[DataFrame], DataFrame],
    max_distance_m: float = 9260.0,
    max_altitude_m: float = 304.8,
    max_seconds: int = 10,
) -> DataFrame:
    """One row per pair of addresses with airborne reports that meet.

    Two reports meet when they are less than ``max_distance_m`` (5 nautical miles) and
    ``max_altitude_m`` (1,000 feet) apart, and at most ``max_seconds``. Columns: ``icao24_a`` (the smaller),
    ``icao24_b``, ``n_meetings``, ``first_time``, ``last_time``, ``min_distance_m``.
    """
    known = F.col("time_position").isNotNull() & F.col("geo_altitude").isNotNull() & ~F.isnan("geo_altitude") & has_position()
    fixes = hold(
        states.filter(~F.col("on_ground") & known).select("icao24", "time_position", "longitude", "latitude", "geo_altitude")
    )
    reach = max_distance_m + 1  # a metre for rounding
    axes = {name: (at, reach) for name, at in _space().items()} | {"ct": (F.col("time_position"), max_seconds)}
    a, b, meets = _neighbours(fixes, axes)
    meets &= F.abs(F.col("a.time_position") - F.col("b.time_position")) <= max_seconds
    meets &= F.abs(F.col("a.geo_altitude") - F.col("b.geo_altitude")) < max_altitude_m
    pairs = a.join(b, meets).select(
        F.col("a.icao24").alias("icao24_a"),
        F.col("b.icao24").alias("icao24_b"),
        F.least("a.time_position", "b.time_position").alias("_from"),
        F.greatest("a.time_position", "b.time_position").alias("_to"),
        _apart().alias("_distance"),
    )
    return (
        pairs.filter(F.col("_distance") < max_distance_m)
        .groupBy("icao24_a", "icao24_b")
        .agg(
            F.count(F.lit(1)).alias("n_meetings"),
            F.min("_from").alias("first_time"),
            F.max("_to").alias("last_time"),
            F.min("_distance").alias("min_distance_m"),
        )
    )


def forecast_conflicts(
    live: DataFrame, ahead_seconds: int = 300, max_distance_m: float = 9260.0, max_altitude_m: float = 304.8
) -> DataFrame:
    """Pairs of live aircraft that come too close within ``ahead_seconds`` if both keep course and speed.

    ``live`` comes from ``forecast.live_aircraft``. Each aircraft is placed at every second ahead, so the work grows with
    the aircraft in the air now, not with the history. Aircraft without speed, track or altitude take no part; an
    unknown vertical rate counts as level flight. Columns: ``icao24_a`` (the smaller), ``icao24_b``,
    ``first_time`` (the first second of conflict) and ``min_distance_m`` (the least distance at such a second).
    """
    known = has_position("velocity", "true_track") & F.col("geo_altitude").isNotNull() & ~F.isnan("geo_altitude")
    flown = F.col("_at") - F.col("time_position")
    lon, lat = travel(F.col("longitude"), F.col("latitude"), F.col("true_track"), F.col("velocity") * flown)
    climb = F.when(F.isnan("vertical_rate"), 0.0).otherwise(F.coalesce("vertical_rate", F.lit(0.0)))
    ahead = (
        live.filter(known)
        .withColumn("_at", F.explode(F.sequence("_anchor", F.col("_anchor") + ahead_seconds)))
        .select("icao24", "_at", lon.alias("longitude"), lat.alias("latitude"), (F.col("geo_altitude") + climb * flown).alias("geo_altitude"))
    )
    reach = max_distance_m + 1  # a metre for rounding
    axes = {name: (at, reach) for name, at in _space().items()} | {"ch": (F.col("geo_altitude"), max_altitude_m)}
    a, b, meets = _neighbours(ahead, axes)
    meets &= (F.col("a._at") == F.col("b._at")) & (F.abs(F.col("a.geo_altitude") - F.col("b.geo_altitude")) < max_altitude_m)
    return (
        a.join(b, meets)
        .select(F.col("a.icao24").alias("icao24_a"), F.col("b.icao24").alias("icao24_b"), F.col("a._at").alias("_at"), _apart().alias("_distance"))
        .filter(F.col("_distance") < max_distance_m)
        .groupBy("icao24_a", "icao24_b")
        .agg(F.min("_at").alias("first_time"), F.min("_distance").alias("min_distance_m"))
    )
