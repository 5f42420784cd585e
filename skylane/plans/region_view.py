"""Tables behind the region viewer, laid out so that a look at the last minutes reads only those hours.

``RegionView.write`` labels all reports once and saves

* ``reports`` and ``moves`` (transitions between regions), partitioned by hour,
* ``newest`` (the newest viewable report time of each region) and ``links`` (each pair of regions
  that ever exchanged aircraft): all that the viewer needs of the older hours,
* ``choices``: the regions that can be selected.

The windows of all selectable regions follow from the small tables. Each covers a few
minutes, so the hours that they touch are few, however long the history is: they are read
first, and the scans of ``reports`` and ``moves`` then name their partitions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.operators import regions, viewer
from skylane.plans.airspace import Airspace

# Read with a fixed schema, so that Spark opens no file just to learn the columns.
SCHEMAS = {
    "reports": "icao24 string, callsign string, time_position long, last_contact long, IDENT string, longitude double,"
    " latitude double, true_track double, on_ground boolean, hour long",
    "moves": "icao24 string, callsign string, time_position long, datetime timestamp_ntz, IDENT_prev string, IDENT_new string, hour long",
    "newest": "IDENT string, time_position long",
    "links": "IDENT_prev string, IDENT_new string",
    "choices": "selected string",
}


def write_by_hour(timed: DataFrame, path: str) -> None:
    """Write ``timed`` with the ``hour`` of its ``time_position``, in one partition for each hour."""
    rows = timed.withColumn("hour", F.floor(F.col("time_position") / 3600)).hint("rebalance", "hour")
    rows.write.partitionBy("hour").parquet(path)


class RegionView:
    """The viewer's tables for every selectable region, read from a folder that ``write`` filled."""

    def __init__(self, spark: SparkSession, path: str, shapes: DataFrame):
        self.spark = spark
        self.path = path.rstrip("/")
        self.shapes = shapes

    @classmethod
    def write(cls, spark: SparkSession, data_dir: str, path: str, states: DataFrame | None = None) -> "RegionView":
        """Label the reports of ``data_dir`` (or the given current ``states``) and save the viewer's tables under ``path``."""
        view = cls(spark, path, Airspace(spark, data_dir).regions)
        columns = [field.split()[0] for field in SCHEMAS["reports"].split(",")[:-1]]
        write_by_hour(Airspace(spark, data_dir, states=states).labelled.select(*columns), f"{view.path}/reports")
        a = Airspace(spark, data_dir, labelled=view.table("reports"), materialize=True)
        write_by_hour(a.links, f"{view.path}/moves")
        a.positions.groupBy("IDENT").agg(F.max("time_position").alias("time_position")).write.parquet(f"{view.path}/newest")
        a.links.select("IDENT_prev", "IDENT_new").distinct().write.parquet(f"{view.path}/links")
        a.selectable.write.parquet(f"{view.path}/choices")
        return view

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.path}/{name}")

    @cached_property
    def selectable(self) -> DataFrame:
        return self.table("choices")

    @cached_property
    def related(self) -> DataFrame:
        return viewer.related_regions(self.table("links"), self.selectable)

    @cached_property
    def windows(self) -> DataFrame:
        return viewer.view_windows(self.table("newest"), self.related)

    @cached_property
    def hours(self) -> list[int]:
        """The hours that some window touches: at most two for each selectable region."""
        touched = F.explode(F.sequence(F.floor(F.col("cutoff") / 3600), F.floor(F.col("anchor") / 3600)))
        return sorted(r.hour for r in self.windows.select(touched.alias("hour")).distinct().collect())

    @cached_property
    def positions(self) -> DataFrame:
        """Viewable reports of the hours that some window touches."""
        return viewer.viewable_positions(self.table("reports").filter(F.col("hour").isin(self.hours))).drop("hour")

    @cached_property
    def recent(self) -> DataFrame:
        """Moves since the start of each region's window; they have no upper bound."""
        moves = self.table("moves")
        since = moves.filter(F.col("hour") >= self.hours[0] if self.hours else F.lit(False))
        return viewer.recent_links(since.drop("hour"), self.selectable, self.windows)

    @cached_property
    def active(self) -> DataFrame:
        return viewer.active_regions(self.recent, self.windows)

    @cached_property
    def aircraft(self) -> DataFrame:
        return viewer.live_aircraft(self.positions, self.related, self.windows, self.active, self.recent)

    @cached_property
    def drawn(self) -> DataFrame:
        return viewer.live_regions(self.active, self.selectable, regions.label_points(self.shapes), self.shapes)
