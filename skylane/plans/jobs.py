"""Batch jobs that save their tables: transform, analysis, region view, compaction.

A job writes one *generation* of its outputs under its output folder,
``<out>/generation=<time>-<id>/<table>``, and marks it as complete once all
tables are written. The newest complete generation replaces earlier ones for
every reader (:func:`latest_generation`), and nothing is deleted, so a run that
dies half way stays unseen; old generations are left to the storage's retention
rules.

The ``(spark, data_dir)`` functions at the end run a job into the folder that the
session's shared work folder has for this job and ``data_dir``, and return its main table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.operators import current, regions, snapshot, viewer
from skylane.operators.traffic import DENSITY_COLUMNS, density_map, traffic_density
from skylane.plans.airspace import Airspace
from skylane.schema import STATE_COLUMNS
from skylane.session import job_dir, new_run_dir
from skylane.sources.geoparquet import read_geoparquet, write_geoparquet
from skylane.sources.tables import read_table

COMPLETE = "_COMPLETE"  # the file that marks a generation as complete


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_generation(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/generation={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def complete(spark: SparkSession, gen: str) -> str:
    """Mark a generation whose tables are all written, so that readers find it."""
    p, fs = _fs(spark, f"{gen}/{COMPLETE}")
    fs.create(p).close()
    return gen


def latest_generation(spark: SparkSession, out_dir: str) -> str:
    """The newest complete generation folder under ``out_dir``."""
    p, fs = _fs(spark, out_dir)
    paths = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("generation=")]
    names = [path.getName() for path in paths if fs.exists(path.suffix(f"/{COMPLETE}"))]
    if not names:
        raise FileNotFoundError(f"no complete generation under {out_dir}")
    return f"{out_dir.rstrip('/')}/{max(names)}"


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# -- transform ------------------------------------------------------------------


def run_transform(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Label reports, derive transitions, rates and region metrics; save them as a new generation.

    Saved tables: ``enriched``, ``transitions`` and ``traffic`` (Parquet), ``region_metrics``
    (GeoParquet: region properties, polygon, area, rates) and ``stage_counts``.
    The labelled table is written once and read back, so the spatial join runs
    once and every later stage scans Parquet. Stage rows are counted in the saved
    tables, where Parquet's footers hold the numbers. Without states the tables are
    empty. Returns the generation folder.
    """
    gen = new_generation(out_dir)
    a = Airspace(spark, data_dir)
    a.labelled = _save(a.labelled, f"{gen}/enriched")
    a.transitions = _save(a.transitions, f"{gen}/transitions")
    traffic = _save(a.traffic, f"{gen}/traffic")
    counts = {
        "states": a.states.count(),
        "regions": a.regions.count(),
        "enriched": a.labelled.count(),
        "transitions": a.transitions.count(),
        "traffic": traffic.count(),
        "metrics": write_geoparquet(traffic_density(traffic, a.regions), f"{gen}/region_metrics"),
    }
    order = ["states", "regions", "enriched", "transitions", "traffic", "metrics"]
    spark.createDataFrame([(n, counts[n]) for n in order], "stage string, n_rows bigint").coalesce(1).write.parquet(
        f"{gen}/stage_counts"
    )
    return complete(spark, gen)


def read_metrics(spark: SparkSession, gen: str) -> DataFrame:
    """Region metrics of a transform generation, with polygons restored."""
    return read_geoparquet(spark, f"{gen}/region_metrics")


# -- analysis -------------------------------------------------------------------


def run_analysis(spark: SparkSession, transform_gen: str, out_dir: str) -> str:
    """Snapshot map tables from a transform generation: latest airborne per callsign,
    cruising hexagon density, and density per region at its label point (with polygon)."""
    gen = new_generation(out_dir)
    enriched = spark.read.parquet(f"{transform_gen}/enriched")
    metrics = read_metrics(spark, transform_gen)
    snapshot.latest_airborne_by_callsign(enriched).write.parquet(f"{gen}/latest_by_callsign")
    snapshot.hexbin(snapshot.cruising(enriched)).write.parquet(f"{gen}/cruise_bins")
    write_geoparquet(density_map(metrics, regions.label_points(metrics)), f"{gen}/density_map")
    return complete(spark, gen)


# -- region view ----------------------------------------------------------------


def run_region_view(spark: SparkSession, transform_gen: str, out_dir: str, selected: str | None = None) -> str:
    """Tables of the region viewer for one region (default: the first choice).

    Saved: ``entrances``, ``exits`` (newest first, clock times), ``aircraft``
    (latest recent position, status, colour, heading) and ``regions`` (polygons
    to draw with label points).
    """
    gen = new_generation(out_dir)
    enriched = spark.read.parquet(f"{transform_gen}/enriched")
    moves = spark.read.parquet(f"{transform_gen}/transitions")
    metrics = read_metrics(spark, transform_gen)
    choice = viewer.region_choices(metrics)
    if selected is None:
        chosen = choice.filter(F.col("is_default")).select(F.col("IDENT").alias("selected"))
    else:
        chosen = choice.filter(F.col("IDENT") == selected).select(F.col("IDENT").alias("selected"))
    positions = viewer.viewable_positions(enriched)
    links = viewer.region_links(moves)
    related = viewer.related_regions(links, chosen)
    windows = viewer.view_windows(positions, related)
    recent = viewer.recent_links(links, chosen, windows)
    active = viewer.active_regions(recent, windows)
    entrances, exits = viewer.recent_moves(recent)
    entrances.write.parquet(f"{gen}/entrances")
    exits.write.parquet(f"{gen}/exits")
    viewer.live_aircraft(positions, related, windows, active, recent).write.parquet(f"{gen}/aircraft")
    drawn = viewer.live_regions(active, viewer.selectable_regions(metrics), regions.label_points(metrics), metrics)
    write_geoparquet(drawn, f"{gen}/regions")
    return complete(spark, gen)


# -- compaction -----------------------------------------------------------------


def compact_states(landed: DataFrame) -> DataFrame:
    """Current states plus ``day``, laid out for a day-partitioned write.

    Accepts the landed table (resolved by last write wins) or an already
    compacted table (whose keys are unique, so it passes through unchanged).
    """
    if "msg_offset" in landed.columns:
        states = current.current_states(landed)
    else:
        states = landed.select(*STATE_COLUMNS)
    return current.with_day(states).hint("rebalance", "day").sortWithinPartitions("day")


def write_compacted(landed: DataFrame, path: str) -> DataFrame:
    """Write the compact current table partitioned by day to a new ``path``; return it read back."""
    states = compact_states(landed)
    states.write.partitionBy("day").parquet(path)
    return landed.sparkSession.read.schema(states.schema).parquet(path).select(*STATE_COLUMNS, "day")


# -- (spark, data_dir) entry points -----------------------------------------------


def _contents(spark: SparkSession, gen: str, tables: list[str]) -> DataFrame:
    """Every row of the saved tables: the table's name and the row as JSON."""
    parts = [spark.read.parquet(f"{gen}/{t}").select(F.lit(t).alias("table"), F.to_json(F.struct("*")).alias("row")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transform_airspace_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job; returns the region metrics it saved, which replace those of earlier runs over ``data_dir``."""
    out = job_dir(spark, "transform", data_dir)
    run_transform(spark, data_dir, out)
    return read_metrics(spark, latest_generation(spark, out)).select(*DENSITY_COLUMNS)


def analyse_airspace_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform and analysis jobs; returns the rows of its tables."""
    transformed = run_transform(spark, data_dir, job_dir(spark, "transform", data_dir))
    gen = run_analysis(spark, transformed, job_dir(spark, "analysis", data_dir))
    return _contents(spark, gen, ["latest_by_callsign", "cruise_bins", "density_map"])


def explore_region_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform and the region view of the default region; returns the rows of its tables."""
    transformed = run_transform(spark, data_dir, job_dir(spark, "transform", data_dir))
    gen = run_region_view(spark, transformed, job_dir(spark, "region_view", data_dir))
    return _contents(spark, gen, ["entrances", "exits", "aircraft", "regions"])


def compact_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed states into a day-partitioned current table at a new location."""
    path = new_run_dir(spark, "compact") + "/states"
    return write_compacted(read_table(spark, data_dir, "position_states"), path)


def region_geoparquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save region metrics with polygons as GeoParquet and read them back."""
    a = Airspace(spark, data_dir, materialize=True)
    metrics = traffic_density(a.traffic, a.regions)
    path = new_run_dir(spark, "region_geoparquet") + "/region_metrics"
    write_geoparquet(metrics, path)
    return read_geoparquet(spark, path).select(*DENSITY_COLUMNS, "geometry_type", "polygons")

