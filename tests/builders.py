"""Small inputs built by the tests: region features and state rows."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from skylane.schema import FEATURE_SCHEMA, LANDED_SCHEMA, STATE_COLUMNS, STATE_SCHEMA


def box(x0: float, y0: float, x1: float, y1: float, clockwise: bool = False) -> list[list[float]]:
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return ring[::-1] if clockwise else ring


def features(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (feature_index, properties dict, geometry type or None, coordinates or None)."""
    data = []
    for idx, props, gtype, coords in rows:
        geom = None if gtype is None else (gtype, json.dumps(coords))
        data.append((idx, props, geom))
    return spark.createDataFrame(data, FEATURE_SCHEMA)


def states(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """State rows from dicts; unlisted columns are null, ``spi`` and ``on_ground`` default false."""
    full = []
    for r in rows:
        d = {c: None for c in STATE_COLUMNS}
        d.update({"spi": False, "on_ground": False})
        d.update(r)
        full.append(tuple(d[c] for c in STATE_COLUMNS))
    return spark.createDataFrame(full, STATE_SCHEMA)


def landed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Landed rows: state fields plus msg_partition, msg_offset (ingested_at left null)."""
    names = [f.name for f in LANDED_SCHEMA.fields]
    full = []
    for r in rows:
        d = {c: None for c in names}
        d.update({"spi": False, "on_ground": False, "msg_partition": 0})
        d.update(r)
        full.append(tuple(d[c] for c in names))
    return spark.createDataFrame(full, LANDED_SCHEMA)
