"""How far and how long flights fly inside each region, and what that adds up to for each airline.

A leg is the straight lon/lat line between two successive positions of a flight. It is cut where it
crosses a line of the region index's grid, and within each cell again where it crosses a region's
boundary. Each piece then lies wholly inside or outside every region, so the regions of its middle
are the regions of all of it. Regions crossed between two reports are found as well.

Cutting and labelling are narrow steps on the rows of the legs; only sums per flight and region are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.functions.geometry import great_circle_m
from skylane.functions.text import strip_label
from skylane.operators.spatial import CellIndex, match_regions
from skylane.operators.tracks import callsigns, is_jump, numbered
from skylane.schema import OUTSIDE

_SLACK = 1e-9  # a cut too many does no harm, a missed one would


def _grid_cuts(start: Column, end: Column, cell: float) -> Column:
    """Fractions of the way from ``start`` to ``end`` at which it crosses a grid line."""
    low, high = F.floor(F.least(start, end) / cell) + 1, F.floor(F.greatest(start, end) / cell)
    cuts = F.transform(F.sequence(low, high), lambda k: (k * F.lit(cell) - start) / (end - start))
    return F.when((low <= high) & (start != end), cuts).otherwise(F.array().cast("array<double>"))


def _pieces(cuts: Column, low: Column, high: Column) -> Column:
    """The stretches between ``low``, ``high`` and the ``cuts`` between them."""
    inner = F.filter(cuts, lambda t: (t > low) & (t < high))
    ends = F.array_sort(F.array_distinct(F.concat(F.array(low, high), inner)))
    return F.transform(
        F.sequence(F.lit(1), F.size(ends) - 1), lambda i: F.struct(F.get(ends, i - 1).alias("low"), F.get(ends, i).alias("high"))
    )


def _boundary_cut(e: Column) -> Column:
    """Fraction of the leg (``x0``, ``y0``, ``dx``, ``dy``) at which it crosses edge ``e``, else null."""
    ex, ey, ax, ay = e["x2"] - e["x1"], e["y2"] - e["y1"], e["x1"] - F.col("x0"), e["y1"] - F.col("y0")
    across = F.col("dx") * ey - F.col("dy") * ex
    along_edge = F.try_divide(ax * F.col("dy") - ay * F.col("dx"), across)
    return F.when(along_edge.between(-_SLACK, 1 + _SLACK), F.try_divide(ax * ey - ay * ex, across))


def region_shares(legs: DataFrame, index: CellIndex) -> DataFrame:
    """Each leg's share of every region that it passes through, in one row per piece.

    ``legs`` has the line's start (``x0``, ``y0``) and its way (``dx``, ``dy``), which are never null. Adds
    ``IDENT`` and ``share`` (0 to 1); overlapping regions each get their full share, and what
    lies in no region goes to the outside label. A leg of no length belongs to where its point lies.
    """
    middle = (F.col("_p.low") + F.col("_p.high")) / 2
    at = {"_x": F.col("x0") + middle * F.col("dx"), "_y": F.col("y0") + middle * F.col("dy")}
    grid = F.concat(*(_grid_cuts(F.col(a), F.col(a) + F.col(d), index.cell) for a, d in (("x0", "dx"), ("y0", "dy"))))
    cells = index.cells.select(
        F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), F.flatten(F.transform("cands", lambda c: c["edges"])).alias("_edges")
    ).filter(F.size("_edges") > 0)
    in_cells = (
        legs.withColumn("_p", F.explode(_pieces(grid, F.lit(0.0), F.lit(1.0))))
        .withColumns({"_cx": F.floor(at["_x"] / index.cell), "_cy": F.floor(at["_y"] / index.cell)})
        .join(F.broadcast(cells) if index.broadcast else cells, ["_cx", "_cy"], "left")
    )
    crossed = F.coalesce(F.filter(F.transform("_edges", _boundary_cut), F.isnotnull), F.array().cast("array<double>"))
    cut = (
        in_cells.withColumn("_p", F.explode(_pieces(crossed, F.col("_p.low"), F.col("_p.high"))))
        .withColumns(at)
        .withColumn("share", F.col("_p.high") - F.col("_p.low"))
        .select(*legs.columns, "share", "_x", "_y")
    )
    return (
        match_regions(cut, index, "_x", "_y")
        .withColumn("_region", F.explode_outer("_regions"))
        .select(*legs.columns, "share", F.coalesce("_region.IDENT", F.lit(OUTSIDE)).alias("IDENT"))
    )


def overflight_distances(
    labelled: DataFrame, index: CellIndex, hold: Callable[[DataFrame], DataFrame], min_km: float = 0.001, **limits: int
) -> DataFrame:
    """Distance and time of every flight inside each region, at least ``min_km``.

    Flights are those of ``tracks.flights`` (``limits`` as there). Legs too long for an aircraft's speed count nowhere.
    Columns: ``icao24``, ``flight_no``, ``callsign``, ``IDENT``, ``distance_km``, ``seconds``.
    """
    track = numbered(labelled, hold, fix=["time_position", "longitude", "latitude"], **limits)
    legs = track.filter(F.col("_fix").isNotNull() & F.col("_from").isNotNull() & ~is_jump("_from", "_fix")).select(
        "icao24",
        "flight_no",
        F.col("_from.longitude").alias("x0"),
        F.col("_from.latitude").alias("y0"),
        (F.col("_fix.longitude") - F.col("_from.longitude")).alias("dx"),
        (F.col("_fix.latitude") - F.col("_from.latitude")).alias("dy"),
        great_circle_m(*(F.col(f"{p}.{c}") for p in ("_from", "_fix") for c in ("longitude", "latitude"))).alias("metres"),
        (F.col("_fix.time_position") - F.col("_from.time_position")).alias("seconds"),
    )
    flown = (
        region_shares(legs, index)
        .groupBy("icao24", "flight_no", "IDENT")
        .agg(
            (F.sum(F.col("metres") * F.col("share")) / 1000).alias("distance_km"),
            F.sum(F.col("seconds") * F.col("share")).alias("seconds"),
        )
        .filter(F.col("distance_km") >= min_km)
    )
    return flown.join(callsigns(track), ["icao24", "flight_no"]).select(
        "icao24", "flight_no", "callsign", "IDENT", "distance_km", "seconds"
    )


def airline_use(flown: DataFrame) -> DataFrame:
    """Flights, aircraft, distance and hours per airline and region, with subtotals, from ``overflight_distances``.

    ``airline`` is the three-letter code that begins a callsign before a digit, else ``other``. ``level`` tells
    what a row is split by: ``airline_region``, ``airline``, ``region`` or ``total``; the other columns are null.
    """
    code = F.upper(F.regexp_extract(strip_label("callsign"), "^([A-Za-z]{3})[0-9]", 1))
    split = F.grouping_id("airline", "IDENT")
    level = F.when(split == 0, "airline_region").when(split == 1, "airline").when(split == 2, "region").otherwise("total")
    return (
        flown.withColumn("airline", F.coalesce(F.when(code != "", code), F.lit("other")))
        .cube("airline", "IDENT")
        .agg(
            level.alias("level"),
            F.count_distinct(F.struct("icao24", "flight_no")).alias("flights"),
            F.count_distinct("icao24").alias("aircraft"),
            F.sum("distance_km").alias("distance_km"),
            (F.sum("seconds") / 3600).alias("hours"),
        )
        .select("level", "airline", "IDENT", "flights", "aircraft", "distance_km", "hours")
    )
