"""Region preparation: which delivered features become regions, their areas and label points.

A region collection may deliver several features per identifier: exact
repeats, older versions, or a whole region next to its sub-sectors. Cleaning
keeps allowed identifiers only (exact text), keeps the pinned OBJECTID for
identifiers delivered as a whole plus parts, and otherwise the first feature
in delivery order. The region table is small and fixed in size, so its
window runs on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.functions.geometry import albers_xy, area_km2, centroid
from skylane.schema import DEFAULT_IDENTS, DEFAULT_PINS
from skylane.sources.features import parse_features, prop


def _with_decision(parsed: DataFrame, idents: list[str], pins: dict[str, str]) -> DataFrame:
    ident, objectid = F.col("IDENT"), F.col("OBJECTID")
    allowed = F.coalesce(ident.isin(list(idents)), F.lit(False))
    if pins:
        pinned = F.coalesce(ident.isin(list(pins)), F.lit(False))
        pin_map = F.create_map(*[F.lit(v) for kv in pins.items() for v in kv])
        pin_match = pinned & F.coalesce(objectid == pin_map[ident], F.lit(False))
    else:
        pinned = F.lit(False)
        pin_match = F.lit(False)
    candidate = allowed & (~pinned | pin_match)
    first = F.min(F.when(candidate, F.col("feature_index"))).over(Window.partitionBy("IDENT"))
    decision = (
        F.when(~allowed, "not_allowed")
        .when(pinned & ~pin_match, "not_pin")
        .when(F.col("feature_index") == first, "kept")
        .otherwise("duplicate")
    )
    return parsed.withColumn("decision", decision)


def feature_decisions(
    features: DataFrame,
    idents: list[str] = DEFAULT_IDENTS,
    pins: dict[str, str] = DEFAULT_PINS,
) -> DataFrame:
    """Every feature with ``decision``: kept, not_allowed, not_pin or duplicate."""
    parsed = features.select(
        "feature_index", prop("IDENT").alias("IDENT"), prop("OBJECTID").alias("OBJECTID")
    )
    return _with_decision(parsed, idents, pins).select(
        "feature_index", "IDENT", "OBJECTID", "decision"
    )


def prepare_regions(
    features: DataFrame,
    idents: list[str] = DEFAULT_IDENTS,
    pins: dict[str, str] = DEFAULT_PINS,
) -> DataFrame:
    """One region per kept identifier with its geometry and equal-area size.

    Columns: ``IDENT``, ``OBJECTID``, ``NAME``, ``geometry_type``,
    ``feature_index``, ``properties``, ``polygons``, ``Area_km2``.
    """
    kept = _with_decision(parse_features(features), idents, pins).filter(F.col("decision") == "kept")
    return kept.select(
        "IDENT",
        "OBJECTID",
        "NAME",
        "geometry_type",
        "feature_index",
        "properties",
        "polygons",
        area_km2(F.col("polygons")).alias("Area_km2"),
    )


def all_feature_regions(features: DataFrame) -> DataFrame:
    """Every feature with a geometry, uncleaned: for labelling against the whole collection."""
    return parse_features(features).filter(F.col("polygons").isNotNull())


def projected_vertices(regions: DataFrame) -> DataFrame:
    """Every written position of each region, projected to Albers metres."""
    parts = regions.select("IDENT", F.posexplode("polygons").alias("part_no", "poly"))
    rings = parts.select("IDENT", "part_no", F.posexplode("poly").alias("ring_no", "ring"))
    verts = rings.select(
        "IDENT", "part_no", "ring_no", F.posexplode("ring").alias("vertex_no", "v")
    )
    xy = albers_xy(F.col("v.x"), F.col("v.y"))
    return verts.select(
        "IDENT",
        F.col("part_no").cast("int"),
        F.col("ring_no").cast("int"),
        F.col("vertex_no").cast("int"),
        xy["x"].alias("x"),
        xy["y"].alias("y"),
    )


def label_points(regions: DataFrame) -> DataFrame:
    """Area-weighted centroid of each region in plain lon/lat degrees."""
    c = centroid(F.col("polygons"))
    return regions.select("IDENT", c["x"].alias("x"), c["y"].alias("y"))
