"""Where every flight was at each full minute, to play past traffic back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.functions.timefmt import from_epoch
from skylane.operators.labelling import with_region
from skylane.operators.spatial import CellIndex
from skylane.operators.tracks import callsigns, is_jump, numbered

_STEP = 60
SCHEMA = (  # with the hour that the saved replay is partitioned by
    "icao24 string, flight_no int, callsign string, minute timestamp_ntz, time_position long, longitude double,"
    " latitude double, geo_altitude double, IDENT string, hour long"
)
_PLACE = ["longitude", "latitude", "geo_altitude"]


def _between(name: str) -> Column:
    """The value of ``name`` at second ``_at``, changing evenly from ``_from`` to ``_fix``."""
    start, end = F.col(f"_from.{name}"), F.col(f"_fix.{name}")
    part = (F.col("_at") - F.col("_from.time_position")) / (F.col("_fix.time_position") - F.col("_from.time_position"))
    return (start + (end - start) * part).alias(name)


def minute_positions(labelled: DataFrame, index: CellIndex, hold: Callable[[DataFrame], DataFrame], **limits: int) -> DataFrame:
    """One row per flight and full minute between its first and its last position.

    Flights are those of ``tracks.flights`` (``limits`` as there). A report at the full minute gives the
    position, the last one if there are several. Else the aircraft moves evenly between the reports around the
    minute; if no aircraft is fast enough for that, the minute has no row. Columns: ``icao24``, ``flight_no``, ``callsign``,
    ``minute`` (zone-less UTC), ``time_position`` (the same in epoch seconds), ``longitude``, ``latitude``,
    ``geo_altitude`` (null if unknown), ``IDENT``.
    """
    track = numbered(labelled, hold, fix=["time_position", "last_contact", "IDENT", *_PLACE], **limits)
    fixes = track.filter(F.col("_fix").isNotNull())
    reported = (
        fixes.filter(F.pmod("_fix.time_position", F.lit(_STEP)) == 0)
        .groupBy("icao24", "flight_no", F.col("_fix.time_position").alias("_at"))
        .agg(F.max("_fix").alias("_fix"))
        .select("icao24", "flight_no", "_at", *(f"_fix.{c}" for c in _PLACE))
    )
    first = F.floor(F.col("_from.time_position") / _STEP) + 1
    last = F.ceil(F.col("_fix.time_position") / _STEP) - 1
    passed = (
        fixes.filter((first <= last) & ~is_jump("_from", "_fix"))
        .withColumn("_at", F.explode(F.sequence(first * _STEP, last * _STEP, F.lit(_STEP).cast("long"))))
        .select("icao24", "flight_no", "_at", *map(_between, _PLACE))
    )
    placed = with_region(reported.unionByName(passed), index)
    return placed.join(callsigns(track), ["icao24", "flight_no"]).select(
        "icao24",
        "flight_no",
        "callsign",
        from_epoch("_at").alias("minute"),
        F.col("_at").alias("time_position"),
        "longitude",
        "latitude",
        F.when(~F.isnan("geo_altitude"), F.col("geo_altitude")).alias("geo_altitude"),
        "IDENT",
    )
