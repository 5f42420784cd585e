"""Label reports with the regions that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.operators.spatial import CellIndex, build_cell_index, match_regions
from skylane.schema import OUTSIDE, STATE_COLUMNS


def region_index(regions: DataFrame, **kwargs) -> CellIndex:
    """Cell index of prepared regions carrying ``IDENT`` and ``NAME``."""
    return build_cell_index(regions, ["IDENT", "NAME"], **kwargs)


def feature_index(features: DataFrame, **kwargs) -> CellIndex:
    """Cell index of raw features carrying ``feature_index`` and ``IDENT``."""
    return build_cell_index(features, ["feature_index", "IDENT"], **kwargs)


def enrich(states: DataFrame, index: CellIndex, keep: list[str] | None = None) -> DataFrame:
    """One row per (report, containing region); reports in no region get the outside label.

    Columns: the state columns (or ``keep``), ``NAME`` (null outside) and ``IDENT``.
    """
    cols = keep if keep is not None else STATE_COLUMNS
    matched = match_regions(states.select(*cols), index)
    # A report without regions keeps one row, whose label is then missing.
    return matched.select(*cols, F.explode_outer("_regions").alias("_l")).select(
        *cols, F.col("_l.NAME").alias("NAME"), F.coalesce("_l.IDENT", F.lit(OUTSIDE)).alias("IDENT")
    )


def label_all_features(states: DataFrame, index: CellIndex) -> DataFrame:
    """One row per (report, feature strictly containing it); unmatched reports drop."""
    matched = match_regions(states.select("icao24", "last_contact", "longitude", "latitude"), index)
    return matched.select("icao24", "last_contact", F.explode("_regions").alias("_r")).select(
        "icao24",
        "last_contact",
        F.col("_r.feature_index").alias("feature_index"),
        F.col("_r.IDENT").alias("IDENT"),
    )


def with_region(points: DataFrame, index: CellIndex, name: str = "IDENT", x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Add one label per row as column ``name``: the first containing region by name, else the outside label."""
    inside = F.array_min(F.transform("_regions", lambda r: r["IDENT"]))
    return match_regions(points, index, x, y).withColumn(name, F.coalesce(inside, F.lit(OUTSIDE))).drop("_regions")
