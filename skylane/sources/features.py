"""Region features: from a GeoJSON FeatureCollection or its landed table to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.functions.geometry import parse_coordinates

_COLLECTION_SCHEMA = (
    "features array<struct<properties: map<string, string>, "
    "geometry: struct<type: string, coordinates: string>>>"
)


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON FeatureCollection file(s) to one row per feature, in source order.

    ``coordinates`` is read as raw JSON text and parsed later by geometry type,
    since Polygon and MultiPolygon nest to different depths. Features of several
    files are numbered through, in order of file path.
    """
    doc = spark.read.option("multiLine", True).schema(_COLLECTION_SCHEMA).json(path)
    placed = doc.select(F.col("_metadata.file_path").alias("file"), F.posexplode("features").alias("place", "f"))
    number = F.row_number().over(Window.orderBy("file", "place")) - 1  # region files hold few features
    return placed.select(
        number.cast("bigint").alias("feature_index"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )


def prop(name: str):
    """A feature property as exact text, null when absent."""
    return F.try_element_at(F.col("properties"), F.lit(name))


def parse_features(features: DataFrame) -> DataFrame:
    """Identifying properties, all properties and parsed geometry of every feature."""
    return features.select(
        "feature_index",
        prop("OBJECTID").alias("OBJECTID"),
        prop("IDENT").alias("IDENT"),
        prop("NAME").alias("NAME"),
        "properties",
        F.col("geometry.type").alias("geometry_type"),
        parse_coordinates(F.col("geometry.type"), F.col("geometry.coordinates")).alias("polygons"),
    )


def feature_summary(features: DataFrame) -> DataFrame:
    """One row per feature with its shape counts (all positions as written)."""
    parsed = parse_features(features)
    polys = F.col("polygons")
    rings = F.flatten(polys)
    has_shape = polys.isNotNull()
    return parsed.select(
        "feature_index",
        "OBJECTID",
        "IDENT",
        "NAME",
        "geometry_type",
        F.when(has_shape, F.size(polys)).alias("n_polygons"),
        F.when(has_shape, F.size(rings)).alias("n_rings"),
        F.when(
            has_shape,
            F.aggregate(F.transform(rings, lambda r: F.size(r)), F.lit(0), lambda a, b: a + b),
        ).alias("n_vertices"),
    )
