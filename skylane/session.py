"""Where jobs keep the state they write: checkpoints, batch tables, saved outputs.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``).
When a session has neither (a bare local session), a folder inside the
session's warehouse is used and set as the checkpoint folder, so that
``DataFrame.checkpoint()`` works as well.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for this session's job state."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{work_root(spark)}/skylane/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder where every run of ``job`` over ``data_dir`` saves its outputs."""
    return f"{work_root(spark)}/skylane/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


_saved: list[str] = []  # folders that this process wrote with ``saved``


def saved(frame: DataFrame, job: str) -> DataFrame:
    """The rows of ``frame``, written once to the shared folder and read from there."""
    path = new_run_dir(frame.sparkSession, job)
    _saved.append(path)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def drop_saved(spark: SparkSession) -> int:
    """Delete every table that ``saved`` wrote in this process; returns how many there were.

    Results that were not read to the end by then can't be read any more.
    """
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    number = len(_saved)
    while _saved:
        path = path_of(_saved.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return number
