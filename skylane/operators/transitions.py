"""Region changes along each aircraft's time-ordered reports.

Rows of one aircraft are ordered by ``time_position`` (nulls first), then
``last_contact``, then ``IDENT``; labels are compared after stripping
surrounding white space. A transition is a row whose previous label exists
and differs from its own.

A plain ``lag`` over ``partitionBy('icao24')`` sends each aircraft to one
task. One address may carry a large share of all rows (an unset transponder
shared by many emitters), so the timeline is cut into fixed time chunks
instead. Each ``(icao24, chunk)`` shrinks to its runs of equal labels, one row
each, and only these are joined up across chunks: the first run of a chunk
takes its previous label from the last run of the aircraft's previous
non-empty chunk. Transitions and visits both follow from the runs, which are
far fewer than the reports and worth saving (``Airspace.runs``). Reports
without a time come first, chunked by ``last_contact``, which keeps the order
of chunks equal to the order of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.geometry import has_position
from skylane.functions.text import strip_label
from skylane.functions.timefmt import from_epoch

DEFAULT_CHUNK_SECONDS = 3600
_UNTIMED = 1 << 40  # puts the chunks of reports without a time before all others


def time_chunk(chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Number of the time chunk that a report's place in its aircraft's timeline lies in."""
    number = F.floor(F.coalesce("time_position", "last_contact") / F.lit(chunk_seconds))
    return number - F.when(F.col("time_position").isNull(), _UNTIMED).otherwise(0)


def label_runs(labelled: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each aircraft's reports as runs of equal labels, cut at time chunks.

    Columns: ``icao24``, ``chunk``, ``run`` (from 0 within the chunk), ``label`` (stripped), ``prev``
    (label of the run before in the chunk), ``callsign`` and ``time_position`` of the first
    report, ``first_time`` and ``last_time`` (non-null times only) and ``n_reports``.
    Reports that come with a ``chunk`` (see ``time_chunk``) keep it, so a table that is
    bucketed by ``icao24`` and ``chunk`` is not shuffled.
    """
    chunk = F.col("chunk") if "chunk" in labelled.columns else time_chunk(chunk_seconds).alias("chunk")
    rows = labelled.select(
        "icao24", chunk, "callsign", "time_position", "last_contact", "IDENT", strip_label(F.col("IDENT")).alias("label")
    )
    order = [F.col("time_position").asc_nulls_first(), F.col("last_contact").asc(), F.col("IDENT").asc()]
    w = Window.partitionBy("icao24", "chunk").orderBy(*order)
    first = F.col("prev").isNull() | (F.col("prev") != F.col("label"))
    runs = (
        rows.withColumn("prev", F.lag("label").over(w))
        .withColumn("_first", first)
        .withColumn("run", F.count_if("_first").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1)
    )
    of_first = lambda c: F.max(F.when(F.col("_first"), F.col(c))).alias(c)  # one report of a run is its first
    return runs.groupBy("icao24", "chunk", "run").agg(
        F.min("label").alias("label"),
        *map(of_first, ("prev", "callsign", "time_position")),
        F.min("time_position").alias("first_time"),
        F.max("time_position").alias("last_time"),
        F.count(F.lit(1)).alias("n_reports"),
    )


def _chunk_edges(runs: DataFrame) -> DataFrame:
    """One row per (aircraft, chunk): the label before it, and how many visits begin before its second run."""
    chunks = runs.groupBy("icao24", "chunk").agg(
        F.min_by("label", "run").alias("_first"), F.max_by("label", "run").alias("_last"), F.max("run").alias("_inside")
    )
    w = Window.partitionBy("icao24").orderBy("chunk")
    before = F.lag("_last").over(w)
    moved = F.coalesce((before != F.col("_first")).cast("int"), F.lit(0))
    earlier = F.sum(F.col("_moved") + F.col("_inside")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (
        chunks.withColumn("_before", before)
        .withColumn("_moved", moved)
        .withColumn("_visits", F.coalesce(earlier, F.lit(0)) + F.col("_moved") + 1)
        .select("icao24", "chunk", "_before", "_visits")
    )


def moves(runs: DataFrame) -> DataFrame:
    """The transitions between the runs from ``label_runs``."""
    stitched = runs.join(_chunk_edges(runs), ["icao24", "chunk"]).withColumn("_p", F.coalesce("prev", "_before"))
    return stitched.filter(F.col("_p") != F.col("label")).select(
        "icao24",
        "callsign",
        "time_position",
        from_epoch(F.col("time_position")).alias("datetime"),
        F.col("_p").alias("IDENT_prev"),
        F.col("label").alias("IDENT_new"),
    )


def stays(runs: DataFrame) -> DataFrame:
    """The visits that the runs from ``label_runs`` add up to."""
    numbered = runs.join(_chunk_edges(runs), ["icao24", "chunk"]).withColumn("visit_no", (F.col("_visits") + F.col("run")).cast("int"))
    return numbered.groupBy("icao24", "visit_no").agg(
        F.min("label").alias("IDENT"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("n_reports").alias("n_reports"),
    )


def transitions(labelled: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Every change of region label per aircraft.

    Columns: ``icao24``, ``callsign``, ``time_position``, ``datetime``
    (zone-less UTC), ``IDENT_prev``, ``IDENT_new``; callsign and time come
    from the arriving row.
    """
    return moves(label_runs(labelled, chunk_seconds))


def visits(labelled: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Maximal runs of one label per aircraft, numbered from 1 in time order.

    Columns: ``icao24``, ``visit_no``, ``IDENT`` (stripped label), ``first_time``,
    ``last_time`` (non-null times only), ``n_reports``.
    """
    return stays(label_runs(labelled, chunk_seconds))


def _as_is(rows: DataFrame) -> DataFrame:
    return rows


def with_previous(
    timed: DataFrame,
    values: list[str],
    order: list[str],
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    hold: Callable[[DataFrame], DataFrame] = _as_is,
) -> DataFrame:
    """Add ``_before``: the ``values`` of each aircraft's row before in ``order``, null for its first row.

    ``order`` starts with ``time_position``, which must not be null. Like transitions, the
    row before is found per time chunk and carried across chunk edges from a per-chunk
    summary, so one busy address never lands in one task.
    """
    w = Window.partitionBy("icao24", "_chunk").orderBy(*order)
    rows = hold(
        timed.withColumn("_chunk", F.floor(F.col("time_position") / F.lit(chunk_seconds)))
        .withColumn("_prev", F.lag(F.struct(*values)).over(w))
        .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
    )
    carry = (
        rows.filter(F.col("_is_last"))
        .select("icao24", "_chunk", F.struct(*values).alias("_last"))
        .withColumn("_carry", F.lag("_last").over(Window.partitionBy("icao24").orderBy("_chunk")))
        .select("icao24", "_chunk", "_carry")
    )
    stitched = rows.join(carry, ["icao24", "_chunk"], "left").withColumn("_before", F.coalesce("_prev", "_carry"))
    return stitched.drop("_chunk", "_prev", "_is_last", "_carry")


DEFAULT_GAP_SECONDS = 270


def fix_gaps(
    states: DataFrame,
    min_gap_seconds: int = DEFAULT_GAP_SECONDS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    hold: Callable[[DataFrame], DataFrame] = _as_is,
) -> DataFrame:
    """Gaps longer than ``min_gap_seconds`` between consecutive position fixes of each aircraft.

    Fixes are the reports with a time and a position, ordered by ``time_position`` then
    ``last_contact``; the default is three 90-second polls.
    Columns: ``icao24``, ``gap_start``, ``gap_end``, ``gap_seconds``, and the
    positions before and after the gap.
    """
    fixes = states.filter(F.col("time_position").isNotNull() & has_position()).select(
        "icao24", "time_position", "last_contact", "longitude", "latitude"
    )
    values = ["time_position", "longitude", "latitude"]
    rows = with_previous(fixes, values, ["time_position", "last_contact"], chunk_seconds, hold)
    gap = F.col("time_position") - F.col("_before.time_position")
    return rows.filter(gap > F.lit(min_gap_seconds)).select(
        "icao24",
        F.col("_before.time_position").alias("gap_start"),
        F.col("time_position").alias("gap_end"),
        gap.alias("gap_seconds"),
        F.col("_before.longitude").alias("from_longitude"),
        F.col("_before.latitude").alias("from_latitude"),
        F.col("longitude").alias("to_longitude"),
        F.col("latitude").alias("to_latitude"),
    )
