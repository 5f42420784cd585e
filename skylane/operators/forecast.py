"""Where live aircraft will be in a few minutes, and which region takes them over."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.functions.geometry import has_position, travel
from skylane.operators.current import keep_latest
from skylane.operators.labelling import with_region
from skylane.operators.spatial import CellIndex


def live_aircraft(states: DataFrame, hold: Callable[[DataFrame], DataFrame], window_seconds: int = 300) -> DataFrame:
    """The newest airborne report with a position of every aircraft heard in the last ``window_seconds`` of the data.

    Adds ``_anchor``, the time of the newest report of all. ``hold`` keeps the newest report per aircraft, which is read twice.
    """
    flying = states.filter(~F.col("on_ground") & F.col("time_position").isNotNull() & has_position()).select(
        "icao24", "callsign", "time_position", "last_contact", "longitude", "latitude", "velocity", "true_track", "geo_altitude", "vertical_rate"
    )
    newest = hold(keep_latest(flying, ["icao24"], [F.col("time_position").desc(), F.col("last_contact").desc()]))
    return newest.withColumn("_anchor", newest.agg(F.max("time_position")).scalar()).filter(
        F.col("time_position") >= F.col("_anchor") - window_seconds
    )


def region_handovers(
    states: DataFrame, index: CellIndex, hold: Callable[[DataFrame], DataFrame], window_seconds: int = 300, ahead_seconds: int = 300
) -> DataFrame:
    """Forecast region of every airborne aircraft heard in the last ``window_seconds`` of the data.

    Each aircraft flies on from its newest position at constant speed along a great circle
    until ``ahead_seconds`` after the newest report of all. Without speed or track there is no forecast:
    ``next_longitude``, ``next_latitude``, ``IDENT_next`` and ``handover`` are null. A position in several regions
    takes the first by name.
    """
    live = live_aircraft(states, hold, window_seconds)
    metres = F.col("velocity") * (F.col("_anchor") + ahead_seconds - F.col("time_position"))
    next_lon, next_lat = travel(F.col("longitude"), F.col("latitude"), F.col("true_track"), metres)
    moving = has_position("velocity", "true_track")
    placed = with_region(live, index, "IDENT_now").withColumns(
        {"next_longitude": F.when(moving, next_lon), "next_latitude": F.when(moving, next_lat)}
    )
    labelled = with_region(placed, index, "_next", "next_longitude", "next_latitude").withColumn(
        "IDENT_next", F.when(moving, F.col("_next"))
    )
    return labelled.select(
        "icao24",
        "callsign",
        "time_position",
        "IDENT_now",
        "next_longitude",
        "next_latitude",
        "IDENT_next",
        (F.col("IDENT_next") != F.col("IDENT_now")).alias("handover"),
    )
