"""Batch and streaming readers for the landed tables of a data folder.

Each table is one Parquet file or folder named ``<table>.parquet`` inside the
folder passed in. Streams read the same path as a file source, with a fixed
schema, so that newly landed files are picked up by later micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read ``<table>.parquet`` as a stream of landed Parquet files.

    The glob matches both a single file and a folder of part files; the base
    path keeps partition discovery at the data folder.
    """
    reader = spark.readStream.schema(schema).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name) + "*")
