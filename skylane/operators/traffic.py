"""Traffic counts and rates per region label.

Entrances and exits come from one pass: each transition is exploded into its
two ends, ``(IDENT_new, entrance)`` and ``(IDENT_prev, exit)``, and a single
aggregate counts both, so no join of two count tables is needed and a label
with exits but no entrances keeps its identifier. The observed span is a
one-row aggregate used as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.timefmt import epoch_hour, from_epoch

SPAN_PAD_SECONDS = 60


def observed_span(reports: DataFrame, pad_seconds: int = SPAN_PAD_SECONDS) -> DataFrame:
    """One row: smallest and largest non-null ``time_position`` and the padded span in hours.

    No row when no report has a time.
    """
    span = reports.agg(
        F.min("time_position").alias("min_time_position"),
        F.max("time_position").alias("max_time_position"),
    )
    return span.filter(F.col("max_time_position").isNotNull()).select(
        "min_time_position",
        "max_time_position",
        (
            (F.col("max_time_position") - F.col("min_time_position") + F.lit(pad_seconds))
            / F.lit(3600.0)
        ).alias("observed_hours"),
    )


def transition_ends(transitions: DataFrame, *extra: str) -> DataFrame:
    """Each transition as two rows: ``IDENT`` with ``entrance`` and ``exit`` 0/1 flags."""
    ends = F.array(
        F.struct(F.col("IDENT_new").alias("IDENT"), F.lit(1).alias("entrance"), F.lit(0).alias("exit")),
        F.struct(F.col("IDENT_prev").alias("IDENT"), F.lit(0).alias("entrance"), F.lit(1).alias("exit")),
    )
    return transitions.select(*extra, F.explode(ends).alias("_e")).select(
        *extra, "_e.IDENT", "_e.entrance", "_e.exit"
    )


def entrance_exit_counts(transitions: DataFrame) -> DataFrame:
    """``IDENT``, ``entrances``, ``exits`` for every label at either end of a transition."""
    return (
        transition_ends(transitions)
        .groupBy("IDENT")
        .agg(F.sum("entrance").cast("bigint").alias("entrances"), F.sum("exit").cast("bigint").alias("exits"))
    )


def traffic_rates(transitions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Hourly entrance, exit and total rates per label over the observed span."""
    hours = observed_span(labelled).select("observed_hours").scalar()
    counts = entrance_exit_counts(transitions).withColumn("_hours", hours)
    return counts.filter(F.col("_hours").isNotNull()).select(
        "IDENT",
        (F.col("entrances") + F.col("exits")).alias("Total_Events"),
        (F.col("entrances") / F.col("_hours")).alias("Entrances_Per_Hour"),
        (F.col("exits") / F.col("_hours")).alias("Exits_Per_Hour"),
        ((F.col("entrances") + F.col("exits")) / F.col("_hours")).alias("Events_Per_Hour"),
    )


DENSITY_COLUMNS = [
    "IDENT",
    "OBJECTID",
    "NAME",
    "Area_km2",
    "Total_Events",
    "Entrances_Per_Hour",
    "Exits_Per_Hour",
    "Events_Per_Hour",
    "Events_Per_Hour_Per_Area",
]


def traffic_density(traffic: DataFrame, regions: DataFrame) -> DataFrame:
    """Rates of prepared regions with traffic, per square kilometre, with their polygons and properties.

    The outside label and regions without transitions drop out of the inner join.
    """
    density = F.try_divide(F.col("Events_Per_Hour"), F.col("Area_km2"))
    joined = traffic.join(regions, "IDENT").withColumn("Events_Per_Hour_Per_Area", density)
    return joined.select(*DENSITY_COLUMNS, "geometry_type", "polygons", "properties")


def density_map(metrics: DataFrame, points: DataFrame) -> DataFrame:
    """Traffic density of each region at its label point, with the polygon to colour."""
    return metrics.join(points, "IDENT").select("IDENT", "x", "y", "Events_Per_Hour_Per_Area", "geometry_type", "polygons")


def hourly_traffic(transitions: DataFrame) -> DataFrame:
    """Entrances and exits per label per clock hour; transitions without time drop."""
    timed = transitions.filter(F.col("time_position").isNotNull()).withColumn(
        "hour", epoch_hour(F.col("time_position"))
    )
    return (
        transition_ends(timed, "hour")
        .groupBy("IDENT", "hour")
        .agg(F.sum("entrance").cast("bigint").alias("entrances"), F.sum("exit").cast("bigint").alias("exits"))
    )


def hourly_occupancy(labelled: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct aircraft and report counts per label per clock hour."""
    timed = labelled.filter(F.col("time_position").isNotNull()).withColumn(
        "hour", epoch_hour(F.col("time_position"))
    )
    if approximate:
        aircraft = F.approx_count_distinct("icao24", rsd).cast("bigint").alias("aircraft_estimate")
    else:
        aircraft = F.count_distinct("icao24").alias("aircraft")
    return timed.groupBy("IDENT", "hour").agg(aircraft, F.count(F.lit(1)).alias("reports"))


def transition_edges(transitions: DataFrame) -> DataFrame:
    """Directed moves between labels with move and distinct-aircraft counts."""
    return transitions.groupBy("IDENT_prev", "IDENT_new").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.count_distinct("icao24").alias("n_aircraft")
    )


def dwell_times(visits: DataFrame) -> DataFrame:
    """Per label and clock hour of entry: visits, aircraft and observed time spent inside.

    A visit's dwell is the span between its first and last timed report, a lower
    bound of the time inside; visits without two timed reports count as visits
    but not in the dwell figures.
    """
    timed = visits.filter(F.col("first_time").isNotNull()).withColumn("hour", epoch_hour(F.col("first_time")))
    dwell = (F.col("last_time") - F.col("first_time")).cast("long")
    return timed.groupBy("IDENT", "hour").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("icao24").alias("n_aircraft"),
        F.avg(F.when(F.col("last_time") > F.col("first_time"), dwell)).alias("mean_dwell_seconds"),
        F.max(dwell).alias("max_dwell_seconds"),
    )


def pair_flow_by_hour(transitions: DataFrame) -> DataFrame:
    """Moves between each ordered pair of labels per clock hour, with distinct aircraft."""
    timed = transitions.filter(F.col("time_position").isNotNull()).withColumn(
        "hour", epoch_hour(F.col("time_position"))
    )
    return timed.groupBy("IDENT_prev", "IDENT_new", "hour").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.count_distinct("icao24").alias("n_aircraft")
    )


def peak_load(visits: DataFrame) -> DataFrame:
    """Largest number of aircraft in each label at one second, per clock hour, and the first such second.

    An aircraft is inside from the first to the last timed report of a visit. Visits are cut at
    full hours, so each hour of a label is a group of its own with at most 3,600 seconds. Visits of one aircraft
    follow each other and can share only a second at which one ends and the next begins;
    there it counts once.
    """
    hour = F.explode(F.sequence(F.floor(F.col("first_time") / 3600), F.floor(F.col("last_time") / 3600)))
    stays = visits.filter(F.col("first_time").isNotNull()).withColumn("_hour", hour).select(
        "icao24",
        "IDENT",
        "_hour",
        F.greatest("first_time", F.col("_hour") * 3600).alias("_from"),
        F.least("last_time", F.col("_hour") * 3600 + 3599).alias("_to"),
    )
    seconds = stays.withColumn("_t", F.explode(F.array_distinct(F.array("_from", "_to"))))
    aircraft = seconds.groupBy("IDENT", "_hour", "icao24", "_t").agg(
        (F.count(F.lit(1)) - 1).alias("_extra"),
        F.count_if(F.col("_t") == F.col("_from")).alias("_come"),
        F.count_if(F.col("_t") == F.col("_to")).alias("_go"),
    )
    steps = F.array(
        F.struct(F.col("_t").alias("t"), (F.col("_come") - F.col("_extra")).alias("step")),
        F.struct((F.col("_t") + 1).alias("t"), (F.col("_extra") - F.col("_go")).alias("step")),
    )
    changes = (
        aircraft.select("IDENT", "_hour", F.explode(steps).alias("_s"))
        .filter(F.col("_s.t") < (F.col("_hour") + 1) * 3600)
        .groupBy("IDENT", "_hour", F.col("_s.t").alias("_t"))
        .agg(F.sum("_s.step").alias("_step"))
    )
    load = F.sum("_step").over(Window.partitionBy("IDENT", "_hour").orderBy("_t"))
    peaks = changes.withColumn("_load", load).groupBy("IDENT", "_hour").agg(
        F.max(F.struct("_load", (-F.col("_t")).alias("_t"))).alias("_peak")
    )
    return peaks.select(
        "IDENT",
        from_epoch(F.col("_hour") * 3600).alias("hour"),
        F.col("_peak._load").alias("peak_aircraft"),
        (-F.col("_peak._t")).alias("peak_time"),
    )
