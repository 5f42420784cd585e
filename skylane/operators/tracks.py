"""What each aircraft's track shows: flights, and positions that jump faster than aircraft fly.

Rows of one aircraft are ordered by ``time_position``, ``last_contact`` and ``IDENT``; reports
without a time take no part. As for transitions, tracks are cut into time chunks that
separate tasks order, and a summary per chunk joins them up again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.geometry import great_circle_m, has_position
from skylane.functions.text import strip_label
from skylane.operators.transitions import DEFAULT_CHUNK_SECONDS, with_previous

TRACK_ORDER = ["time_position", "last_contact", "IDENT"]
MAX_STEP_SECONDS = 1800  # a longer silence ends a flight
MAX_SPEED = 500.0  # metres a second, well above the speed of airliners


def _begins(row: str, before: str, max_step_seconds: int) -> Column:
    """Whether the report in struct ``row`` is the first of a flight, given the report before it."""
    step = F.col(f"{row}.time_position") - F.col(f"{before}.time_position")
    new = F.col(before).isNull() | F.col(f"{before}.on_ground") | (step > max_step_seconds)
    return ~F.col(f"{row}.on_ground") & new


def numbered(
    labelled: DataFrame,
    hold: Callable[[DataFrame], DataFrame],
    max_step_seconds: int = MAX_STEP_SECONDS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    fix: list[str] = ["longitude", "latitude"],
) -> DataFrame:
    """Timed reports with the number of their flight: consecutive airborne ones with no step above ``max_step_seconds``.

    Columns: ``icao24``, ``callsign``, ``flight_no`` (from 1 per aircraft; a report on the ground carries that
    of the flight before it), ``_row`` (the report's place in order), ``_before`` (that of the report
    before), ``_fix`` (the columns ``fix`` of an airborne report with a position, else null) and ``_from``
    (those of the position before it in the same flight). ``hold`` keeps the ordered rows, which are read twice.
    """
    chunk = Window.partitionBy("icao24", "_chunk").orderBy(*TRACK_ORDER)
    earlier = chunk.rowsBetween(Window.unboundedPreceding, -1)
    # Flights are first counted within a chunk, not counting one that its first report may begin.
    rows = hold(
        labelled.filter(F.col("time_position").isNotNull())
        .select(
            "icao24",
            "callsign",
            F.floor(F.col("time_position") / F.lit(chunk_seconds)).alias("_chunk"),
            F.struct(*TRACK_ORDER, "on_ground").alias("_row"),
            *TRACK_ORDER,
            F.when(~F.col("on_ground") & has_position(), F.struct(*fix)).alias("_fix"),
        )
        .withColumn("_prev", F.lag("_row").over(chunk))
        .withColumn("_new", F.col("_prev").isNotNull() & _begins("_row", "_prev", max_step_seconds))
        .withColumn("_n", F.count_if("_new").over(chunk.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_fix", F.when(F.col("_fix").isNotNull(), F.struct("_n", "_fix.*")))
        .withColumn("_last_fix", F.last("_fix", ignorenulls=True).over(earlier))
        .drop(*TRACK_ORDER)
    )
    chunks = Window.partitionBy("icao24").orderBy("_chunk")
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)
    end_fix = F.struct((F.col("_from_no") + F.col("_end._fix._n")).alias("_flight_no"), *(f"_end._fix.{c}" for c in fix))
    summary = (
        rows.groupBy("icao24", "_chunk")
        .agg(
            F.min("_row").alias("_first"),
            F.max("_row").alias("_last"),
            F.max("_n").alias("_inside"),
            F.max(F.when(F.col("_fix").isNotNull(), F.struct("_row", "_fix"))).alias("_end"),
        )
        .withColumn("_carry", F.lag("_last").over(chunks))
        .withColumn("_edge", _begins("_first", "_carry", max_step_seconds).cast("int"))
        .withColumn("_from_no", F.coalesce(F.sum(F.col("_edge") + F.col("_inside")).over(before), F.lit(0)) + F.col("_edge"))
        .withColumn("_carry_fix", F.last(F.when(F.col("_end").isNotNull(), end_fix), ignorenulls=True).over(before))
        .select("icao24", "_chunk", "_carry", "_from_no", "_carry_fix")
    )
    return (
        rows.join(summary, ["icao24", "_chunk"])
        .withColumn("flight_no", (F.col("_from_no") + F.col("_n")).cast("int"))
        .select(
            "icao24",
            "callsign",
            "flight_no",
            "_row",
            F.coalesce("_prev", "_carry").alias("_before"),
            F.col("_fix").dropFields("_n").alias("_fix"),
            F.when(F.col("_last_fix._n") == F.col("_n"), F.struct(*(f"_last_fix.{c}" for c in fix)))
            .when(
                F.col("_last_fix").isNull() & (F.col("_carry_fix._flight_no") == F.col("flight_no")),
                F.struct(*(f"_carry_fix.{c}" for c in fix)),
            )
            .alias("_from"),
        )
    )


def _last_callsign() -> Column:
    """The last callsign of a group's airborne reports that isn't blank."""
    named = ~F.col("_row.on_ground") & (strip_label("callsign") != "")
    return F.max_by("callsign", F.when(named, F.col("_row"))).alias("callsign")


def callsigns(track: DataFrame) -> DataFrame:
    """The callsign of every flight in ``track`` (from ``numbered``), null if all are blank."""
    return track.filter(~F.col("_row.on_ground")).groupBy("icao24", "flight_no").agg(_last_callsign())


def is_jump(start: str, end: str, max_speed: float = MAX_SPEED) -> Column:
    """Whether the way between two positions is too long for ``max_speed`` (m/s, with one second of slack)."""
    far = great_circle_m(*(F.col(f"{p}.{c}") for p in (start, end) for c in ("longitude", "latitude")))
    return far > max_speed * (F.col(f"{end}.time_position") - F.col(f"{start}.time_position") + 1)


def flights(
    labelled: DataFrame,
    hold: Callable[[DataFrame], DataFrame],
    max_step_seconds: int = MAX_STEP_SECONDS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per flight: consecutive airborne reports with no step above ``max_step_seconds``.

    ``flight_no`` counts from 1 per aircraft; ``callsign`` is the last one that isn't blank;
    ``took_off`` and ``landed`` tell whether the report right before or after is on the ground;
    ``regions`` lists the labels crossed in order; ``distance_km`` sums the legs between
    successive positions. ``hold`` keeps the ordered rows, which are read twice.
    """
    track = numbered(labelled, hold, max_step_seconds, chunk_seconds)
    airborne = ~F.col("_row.on_ground")
    # The report on the ground right after a flight still carries the flight's number.
    members = track.filter(airborne | ~F.col("_before.on_ground"))
    entered = airborne & (_begins("_row", "_before", max_step_seconds) | (F.col("_row.IDENT") != F.col("_before.IDENT")))
    leg = great_circle_m(F.col("_from.longitude"), F.col("_from.latitude"), F.col("_fix.longitude"), F.col("_fix.latitude"))
    return members.groupBy("icao24", "flight_no").agg(
        _last_callsign(),
        F.min(F.when(airborne, F.col("_row.time_position"))).alias("start_time"),
        F.max(F.when(airborne, F.col("_row.time_position"))).alias("end_time"),
        F.bool_or(airborne & F.coalesce(F.col("_before.on_ground"), F.lit(False))).alias("took_off"),
        F.bool_or(~airborne).alias("landed"),
        F.transform(F.sort_array(F.collect_list(F.when(entered, F.col("_row")))), lambda r: r["IDENT"]).alias("regions"),
        (F.coalesce(F.sum(leg), F.lit(0.0)) / 1000).alias("distance_km"),
    )


def position_jumps(
    labelled: DataFrame,
    hold: Callable[[DataFrame], DataFrame],
    max_speed: float = MAX_SPEED,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Addresses whose position moves faster than ``max_speed`` (m/s, with one second of slack).

    Columns: ``icao24``, ``n_reports`` with time and position, ``n_jumps``, ``n_moves`` (label
    differs from the report before) and ``n_jump_moves`` (both at once).
    """
    fixes = labelled.filter(F.col("time_position").isNotNull() & has_position()).select(
        "icao24", *TRACK_ORDER, "longitude", "latitude"
    )
    rows = with_previous(fixes, ["time_position", "IDENT", "longitude", "latitude"], TRACK_ORDER, chunk_seconds, hold)
    rows = rows.withColumn("_fix", F.struct("time_position", "longitude", "latitude"))
    jump = is_jump("_before", "_fix", max_speed)
    move = F.col("IDENT") != F.col("_before.IDENT")
    return (
        rows.groupBy("icao24")
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.count_if(jump).alias("n_jumps"),
            F.count_if(move).alias("n_moves"),
            F.count_if(jump & move).alias("n_jump_moves"),
        )
        .filter(F.col("n_jumps") > 0)
    )
