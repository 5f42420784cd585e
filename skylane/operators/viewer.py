"""Region viewer tables, computed for every selectable region at once.

The viewer shows one chosen region: its moves to and from neighbouring
regions, a five-minute window anchored on the newest report among the
region and its all-time neighbours, the aircraft seen in that window with
an entered/exited status and a heading, and the polygons to draw. Instead of
a Python set per click, every table here carries the chosen region as the
``selected`` column, so one Spark job serves all choices; sets of region
identifiers become small tables bounded by the region collection.

Inputs: *positions* are airborne reports inside some region; *links* are
transitions with neither end outside; *selectable* regions are those with
traffic metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.timefmt import clock_time, from_epoch
from skylane.operators.current import keep_latest
from skylane.schema import OUTSIDE, STATUS_COLORS

RECENT_SECONDS = 300

TRANSITION_COLUMNS = ["icao24", "callsign", "time_position", "datetime", "IDENT_prev", "IDENT_new"]


def viewable_positions(labelled: DataFrame) -> DataFrame:
    """Airborne reports inside some region."""
    return labelled.filter((F.col("IDENT") != OUTSIDE) & ~F.col("on_ground"))


def region_links(transitions: DataFrame) -> DataFrame:
    """Transitions between two regions (neither end outside)."""
    return transitions.filter((F.col("IDENT_prev") != OUTSIDE) & (F.col("IDENT_new") != OUTSIDE))


def selectable_regions(metrics: DataFrame) -> DataFrame:
    return metrics.select(F.col("IDENT").alias("selected")).distinct()


def region_choices(metrics: DataFrame) -> DataFrame:
    """Selectable regions in binary string order, the first being the default.

    The metrics hold one row per region, so the ranking window, which has no
    partition key, orders a table bounded by the region collection.
    """
    ranked = metrics.select("IDENT").distinct().withColumn(
        "position", F.row_number().over(Window.orderBy("IDENT")).cast("int")
    )
    return ranked.withColumn("is_default", F.col("position") == 1)


def touching_links(links: DataFrame, selectable: DataFrame) -> DataFrame:
    """Each link under every selectable region at either of its ends."""
    ends = links.select("*", F.explode(F.array_distinct(F.array("IDENT_prev", "IDENT_new"))).alias("selected"))
    return ends.join(selectable, "selected", "left_semi")


def transition_log(links: DataFrame, selectable: DataFrame) -> DataFrame:
    """All moves touching each selectable region, oldest first within a region."""
    return touching_links(links, selectable).select("selected", *TRANSITION_COLUMNS).orderBy(
        "selected", F.col("datetime").asc_nulls_first(), "time_position", "icao24"
    )


def related_regions(links: DataFrame, selectable: DataFrame) -> DataFrame:
    """``(selected, IDENT)``: the region itself and every region it exchanged aircraft with.

    Each pair of regions needs to be in ``links`` only once.
    """
    own = selectable.select("selected", F.col("selected").alias("IDENT"))
    others = touching_links(links, selectable).select(
        "selected", F.explode(F.array("IDENT_prev", "IDENT_new")).alias("IDENT")
    )
    return own.unionByName(others).distinct()


def view_windows(positions: DataFrame, related: DataFrame, seconds: int = RECENT_SECONDS) -> DataFrame:
    """``(selected, anchor, cutoff)``: newest report time among related regions, minus ``seconds``.

    Positions reduce to one newest time per region first (a partial aggregate),
    so only region-sized tables meet the related sets. The newest position of each
    region is enough.
    """
    newest = positions.groupBy("IDENT").agg(F.max("time_position").alias("_t"))
    anchors = related.join(newest, "IDENT").groupBy("selected").agg(F.max("_t").alias("anchor"))
    return anchors.filter(F.col("anchor").isNotNull()).select(
        "selected", "anchor", (F.col("anchor") - F.lit(seconds)).alias("cutoff")
    )


def recent_links(links: DataFrame, selectable: DataFrame, windows: DataFrame) -> DataFrame:
    """Links touching each region at or after its window's cutoff (no upper bound)."""
    return (
        touching_links(links, selectable)
        .join(windows, "selected")
        .filter(F.col("datetime") >= from_epoch(F.col("cutoff")))
    )


def active_regions(recent: DataFrame, windows: DataFrame) -> DataFrame:
    """``(selected, IDENT)``: the region plus both ends of its recent links."""
    own = windows.select("selected", F.col("selected").alias("IDENT"))
    ends = recent.select("selected", F.explode(F.array("IDENT_prev", "IDENT_new")).alias("IDENT"))
    return own.unionByName(ends).distinct()


def recent_moves(recent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recent entrances and exits of each region as display tables, newest first.

    Entrances: ``selected``, ``Callsign``, ``Time of Entrance (UTC)``, ``Incoming Airspace``;
    exits: ``selected``, ``Callsign``, ``Time of Exit (UTC)``, ``Outgoing Airspace``.
    """
    entrances = (
        recent.filter(F.col("IDENT_new") == F.col("selected"))
        .orderBy("selected", F.col("datetime").desc())
        .select(
            "selected",
            F.col("callsign").alias("Callsign"),
            clock_time(F.col("datetime")).alias("Time of Entrance (UTC)"),
            F.col("IDENT_prev").alias("Incoming Airspace"),
        )
    )
    exits = (
        recent.filter(F.col("IDENT_prev") == F.col("selected"))
        .orderBy("selected", F.col("datetime").desc())
        .select(
            "selected",
            F.col("callsign").alias("Callsign"),
            clock_time(F.col("datetime")).alias("Time of Exit (UTC)"),
            F.col("IDENT_new").alias("Outgoing Airspace"),
        )
    )
    return entrances, exits


def live_aircraft(
    positions: DataFrame,
    related: DataFrame,
    windows: DataFrame,
    active: DataFrame,
    recent: DataFrame,
    arrow_length: float = 0.1,
) -> DataFrame:
    """Latest recent report per aircraft for each region, with status, colour and heading."""
    # A report is compared with the windows of its own region's viewers only if the earliest of them reaches it.
    earliest = related.join(windows, "selected").groupBy("IDENT").agg(F.min("cutoff").alias("_earliest"))
    candidates = (
        positions.join(earliest, "IDENT")
        .filter(F.col("time_position") >= F.col("_earliest"))
        .join(related, "IDENT")
        .join(windows, "selected")
        .filter(F.col("time_position").between(F.col("cutoff"), F.col("anchor")))
        .join(active, ["selected", "IDENT"], "left_semi")
    )
    latest = keep_latest(
        candidates,
        ["selected", "icao24"],
        [F.col("time_position").desc(), F.col("last_contact").desc(), F.col("IDENT").asc()],
    )
    flags = (
        recent.select(
            F.col("selected").alias("_sel"),
            F.col("callsign").alias("_cs"),
            (F.col("IDENT_new") == F.col("selected")).alias("_in"),
            (F.col("IDENT_prev") == F.col("selected")).alias("_out"),
        )
        .groupBy("_sel", "_cs")
        .agg(F.max("_in").alias("_entered"), F.max("_out").alias("_exited"))
    )
    marked = latest.join(
        flags,
        (F.col("selected") == F.col("_sel")) & F.col("callsign").eqNullSafe(F.col("_cs")),
        "left",
    )
    (s_in, c_in), (s_out, c_out), (s_none, c_none) = STATUS_COLORS
    status = (
        F.when(F.coalesce(F.col("_entered"), F.lit(False)), s_in)
        .when(F.coalesce(F.col("_exited"), F.lit(False)), s_out)
        .otherwise(s_none)
    )
    color = F.create_map(F.lit(s_in), F.lit(c_in), F.lit(s_out), F.lit(c_out), F.lit(s_none), F.lit(c_none))
    theta = F.radians(F.lit(90.0) - F.col("true_track"))
    return marked.withColumn("status", status).select(
        "selected",
        "icao24",
        "callsign",
        "time_position",
        from_epoch(F.col("time_position")).alias("datetime"),
        "longitude",
        "latitude",
        "IDENT",
        "status",
        color[F.col("status")].alias("color"),
        (F.lit(arrow_length) * F.cos(theta)).alias("dx"),
        (F.lit(arrow_length) * F.sin(theta)).alias("dy"),
    )


def live_regions(active: DataFrame, selectable: DataFrame, points: DataFrame, regions: DataFrame) -> DataFrame:
    """Regions to draw for each selected one (itself and its active neighbours that are selectable), with polygons."""
    drawn = active.join(selectable.select(F.col("selected").alias("IDENT")), "IDENT", "left_semi")
    shapes = regions.select("IDENT", "geometry_type", "polygons")
    return drawn.join(points, "IDENT").join(shapes, "IDENT").select(
        "selected", "IDENT", (F.col("IDENT") == F.col("selected")).alias("is_selected"), "x", "y", "geometry_type", "polygons"
    )


DRAWN_COLORS = {True: "#1E3A5F", False: "#2D2D2D"}  # fill of the selected region and of the others


def region_shapes(live: DataFrame) -> DataFrame:
    """Polygons as nested ``[longitude, latitude]`` positions, and fill colours, of the regions to draw."""
    shape = F.transform("polygons", lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, lambda p: F.array(p.x, p.y))))
    color = F.when(F.col("is_selected"), DRAWN_COLORS[True]).otherwise(DRAWN_COLORS[False])
    return live.select("selected", "IDENT", color.alias("facecolor"), shape.alias("polygons"))


def recent_move_rows(recent: DataFrame) -> DataFrame:
    """One row per recent entrance or exit of each region, newest first."""
    entered = F.col("IDENT_new") == F.col("selected")
    left = F.col("IDENT_prev") == F.col("selected")
    moves = F.filter(
        F.array(
            F.struct(F.lit("entrance").alias("move"), F.col("IDENT_prev").alias("other_IDENT"), entered.alias("real")),
            F.struct(F.lit("exit").alias("move"), F.col("IDENT_new").alias("other_IDENT"), left.alias("real")),
        ),
        lambda m: m.real,
    )
    return (
        recent.select("selected", "callsign", "datetime", F.explode(moves).alias("m"))
        .select("selected", "m.move", "callsign", "datetime", clock_time(F.col("datetime")).alias("time_utc"), "m.other_IDENT")
        .orderBy("selected", "move", F.desc("datetime"))
    )
