"""Poll responses: snapshot arrays to typed state rows and keyed messages.

A snapshot row holds ``states``, one inner array per aircraft whose elements
are the 17 state fields in wire order, each as JSON text. Elements past the
17th are dropped and missing ones are null; text that does not parse as the
field's type becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylane.functions.text import message_key
from skylane.schema import FEED_BOX, STATE_COLUMNS, STATE_FIELDS


# A poll response document: its time and one positional array per aircraft. Mixed JSON
# values inside the arrays are read as their JSON text.
RESPONSE_SCHEMA = "time bigint, states array<array<string>>"


def read_snapshot_files(
    spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Poll response JSON files (one document per file) as ``source_file``, ``response_time``, ``states``.

    With ``stream`` the folder is read as a file stream: newly landed files
    are picked up by later micro-batches.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(RESPONSE_SCHEMA).option("multiLine", True)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("time").alias("response_time"),
        "states",
    )


_NUMBER = r"^\s*(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)\s*$"
_DOUBLES = "|".join(name for name, dtype in STATE_FIELDS if isinstance(dtype, T.DoubleType))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BooleanType):
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if isinstance(dtype, T.ArrayType):
        return F.from_json(text, dtype)
    return F.when(text.rlike(_NUMBER), text.try_cast(dtype))


def snapshot_states(snapshots: DataFrame) -> DataFrame:
    """One typed state row per inner array: ``source_file``, ``state_index``, ``key``, 17 fields."""
    exploded = snapshots.select(
        "source_file",
        "response_time",
        F.posexplode("states").alias("state_index", "vec"),
    )
    fields = [
        _typed(F.get(F.col("vec"), i), dtype).alias(name)
        for i, (name, dtype) in enumerate(STATE_FIELDS)
    ]
    typed = exploded.select(
        "source_file",
        "response_time",
        F.col("state_index").cast("int").alias("state_index"),
        *fields,
    )
    return typed.select(
        "source_file",
        "response_time",
        "state_index",
        message_key(F.col("icao24")).alias("key"),
        *STATE_COLUMNS,
    )


def snapshot_state_counts(snapshots: DataFrame) -> DataFrame:
    """Entries per poll response; a failed (null) or empty poll counts 0."""
    return snapshots.select(
        "source_file",
        "response_time",
        F.coalesce(F.when(F.col("states").isNotNull(), F.size("states")), F.lit(0))
        .cast("int")
        .alias("n_states"),
    )


def within_box(states: DataFrame, box: dict[str, float] = FEED_BOX) -> DataFrame:
    """Rows whose position lies in the box, bounds included; null or NaN positions drop."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return states.filter(
        ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(box["lat_min"], box["lat_max"])
        & lon.between(box["lon_min"], box["lon_max"])
    )


def encode_messages(states: DataFrame) -> DataFrame:
    """Keyed messages: ``key`` and a UTF-8 JSON object of the 17 fields with explicit nulls and bare NaN."""
    value = F.to_json(
        F.struct(*[F.col(c) for c in STATE_COLUMNS]), {"ignoreNullFields": "false"}
    )
    return states.select(
        message_key(F.col("icao24")).alias("key"),
        F.encode(F.regexp_replace(value, f'"({_DOUBLES})":"(NaN|-?Infinity)"', '"$1":$2'), "UTF-8").alias("value"),
        *[c for c in states.columns if c not in ("key", "value") and c not in STATE_COLUMNS],
    )
