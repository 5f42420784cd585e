"""Current-traffic snapshots: newest report per key and hexagonal density of cruising reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.operators.current import keep_latest


def latest_airborne_by_callsign(labelled: DataFrame) -> DataFrame:
    """Newest airborne report per callsign (exact text; nulls form one group)."""
    airborne = labelled.filter(~F.col("on_ground"))
    latest = keep_latest(
        airborne,
        ["callsign"],
        [
            F.col("time_position").desc_nulls_last(),
            F.col("last_contact").desc(),
            F.col("icao24").asc(),
            F.col("IDENT").asc(),
        ],
    )
    return latest.select(
        "callsign", "icao24", "time_position", "last_contact", "longitude", "latitude", "geo_altitude", "IDENT"
    )


def latest_position_per_aircraft(labelled: DataFrame) -> DataFrame:
    """Newest labelled report per aircraft address, ground and outside rows included."""
    latest = keep_latest(
        labelled,
        ["icao24"],
        [F.col("time_position").desc_nulls_last(), F.col("last_contact").desc(), F.col("IDENT").asc()],
    )
    return latest.select(
        "icao24",
        "callsign",
        "time_position",
        "last_contact",
        "longitude",
        "latitude",
        "geo_altitude",
        "on_ground",
        "IDENT",
    )


def cruising(labelled: DataFrame, above: float = 10000.0) -> DataFrame:
    """Reports strictly above ``above`` in the altitude column's own unit; NaN and null drop."""
    alt = F.col("geo_altitude")
    return labelled.filter(alt.isNotNull() & ~F.isnan(alt) & (alt > above))


def _nonsingular(lo, hi, expander: float = 0.1):
    """Widen a zero-width extent the way plotting libraries do."""
    same = hi - lo <= F.lit(1e-300)
    lo2 = F.when(same & (lo == 0), -expander).when(same, lo - expander * F.abs(lo)).otherwise(lo)
    hi2 = F.when(same & (hi == 0), expander).when(same, hi + expander * F.abs(hi)).otherwise(hi)
    return lo2, hi2


def hexbin(points: DataFrame, x: str = "longitude", y: str = "latitude", gridsize: int = 100) -> DataFrame:
    """Counts per hexagon on the two-lattice grid over the points' extent (Carr et al. 1987).

    ``nx = gridsize`` hexagons across and ``ny = floor(nx / sqrt(3))`` up; the x
    extent is padded by 1e-9 of its width on each side. Lattice 1 has centres
    on integer grid positions, lattice 2 on half-integer ones; a point goes
    to the nearer centre in the hexagon metric, lattice 1 on ties only when
    strictly nearer. The extent is a one-row aggregate attached once as a
    scalar subquery; binning is per-row arithmetic and the counts a partial
    aggregate.
    """
    nx = int(gridsize)
    ny = int(math.floor(nx / math.sqrt(3)))
    px, py = F.col(x), F.col(y)
    pts = points.filter(px.isNotNull() & py.isNotNull() & ~F.isnan(px) & ~F.isnan(py)).select(
        px.alias("_x"), py.alias("_y")
    )
    extent = pts.agg(
        F.struct(
            F.min("_x").alias("xmin"), F.max("_x").alias("xmax"), F.min("_y").alias("ymin"), F.max("_y").alias("ymax")
        )
    ).scalar()
    with_extent = pts.withColumn("_e", extent)
    e = F.col("_e")
    xmin0, xmax0 = _nonsingular(e["xmin"], e["xmax"])
    ymin, ymax = _nonsingular(e["ymin"], e["ymax"])
    pad = (xmax0 - xmin0) * 1e-9
    grid = with_extent.select(
        "_x",
        "_y",
        (xmin0 - pad).alias("x0"),
        ymin.alias("y0"),
        ((xmax0 + pad - (xmin0 - pad)) / nx).alias("sx"),
        ((ymax - ymin) / ny).alias("sy"),
    )
    uv = grid.select(
        ((F.col("_x") - F.col("x0")) / F.col("sx")).alias("u"),
        ((F.col("_y") - F.col("y0")) / F.col("sy")).alias("v"),
        "x0",
        "y0",
        "sx",
        "sy",
    )
    u, v = F.col("u"), F.col("v")
    i1, j1 = F.rint(u), F.rint(v)
    i2, j2 = F.floor(u), F.floor(v)
    d1 = (u - i1) * (u - i1) + 3 * (v - j1) * (v - j1)
    d2 = (u - i2 - 0.5) * (u - i2 - 0.5) + 3 * (v - j2 - 0.5) * (v - j2 - 0.5)
    first = d1 < d2
    binned = uv.select(
        F.when(first, 1).otherwise(2).alias("lattice"),
        F.when(first, i1).otherwise(i2).cast("int").alias("i"),
        F.when(first, j1).otherwise(j2).cast("int").alias("j"),
        "x0",
        "y0",
        "sx",
        "sy",
    )
    counts = binned.groupBy("lattice", "i", "j", "x0", "y0", "sx", "sy").agg(
        F.count(F.lit(1)).alias("n_reports")
    )
    half = F.when(F.col("lattice") == 2, 0.5).otherwise(0.0)
    return counts.select(
        "lattice",
        "i",
        "j",
        (F.col("x0") + (F.col("i") + half) * F.col("sx")).alias("x"),
        (F.col("y0") + (F.col("j") + half) * F.col("sy")).alias("y"),
        "n_reports",
    )
