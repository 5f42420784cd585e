"""Point-in-polygon labelling of reports as a grid-cell equi-join.

The regions are cut into square cells of ``cell`` degrees (a power of two,
so that ``x / cell`` is exact). For every region a cell is

* a *boundary* cell when the bounding box of one of the region's edges
  meets it: points there get the exact test, which counts the edges that a ray
  to the right crosses. Only edges that meet the cell are stored and tested. The
  ray crosses an edge beyond the cell if just one of its ends is above the
  point, so these edges come down to the heights of their ends, and ends that
  two of them share cancel out: what is left are the few heights in the cell at which the
  number of crossings beyond it turns from odd to even or back (``turns``), and whether it
  is odd below them (``odd``);
* an *inside* cell when no edge meets it and its centre is inside: every
  point in it is inside, since a cell the boundary does not touch lies
  wholly on one side;
* otherwise the region is not a candidate for that cell.

The index holds one row per cell: the regions that hold all of it, and the
candidates that need the test. It is derived from the region table alone, so
its size is bounded by the regions, not by the reports. Reports compute their cell and join the index; after
that every step is a narrow per-row expression, so labelling never shuffles
the reports. The result is exactly that of the even-odd ray rule against all
edges: points on an edge or a vertex, or in a hole, are not inside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.functions.geometry import crosses_ray, polygon_edges, strictly_inside
from skylane.session import saved

DEFAULT_CELL = 0.25

# Rough in-memory cost of index entries, for the broadcast decision.
_BYTES_PER_CELL = 64
_BYTES_PER_CANDIDATE = 96
_BYTES_PER_EDGE = 48


@dataclass
class CellIndex:
    """Cell index of a region set, with the size figures behind the broadcast choice."""

    cells: DataFrame
    cell: float
    n_cells: int
    n_candidates: int
    n_edges: int
    broadcast: bool

    @property
    def estimated_bytes(self) -> int:
        return (
            self.n_cells * _BYTES_PER_CELL
            + self.n_candidates * _BYTES_PER_CANDIDATE
            + self.n_edges * _BYTES_PER_EDGE
        )


def _floor_cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell))


def _unpaired(heights: Column) -> Column:
    """The values of a sorted array that it holds an odd number of times, each once."""
    return F.aggregate(
        heights,
        F.array().cast("array<double>"),
        lambda kept, y: F.when(F.get(kept, F.size(kept) - 1) == y, F.slice(kept, F.lit(1), F.size(kept) - 1)).otherwise(F.concat(kept, F.array(y))),
    )


def build_cell_index(
    regions: DataFrame,
    payload: list[str],
    cell: float = DEFAULT_CELL,
    max_broadcast_bytes: int = 256 * 1024 * 1024,
) -> CellIndex:
    """Index ``regions`` (with a ``polygons`` column) by grid cell.

    ``payload`` names the region columns carried to matched reports; together
    they must identify a region.
    """
    g = float(cell)
    reg = regions.filter(F.col("polygons").isNotNull()).select(
        F.struct(*payload).alias("region"), "polygons"
    )
    edges = reg.select("region", F.explode(polygon_edges(F.col("polygons"))).alias("e")).select(
        "region",
        "e",
        _floor_cell(F.least("e.x1", "e.x2"), g).alias("cx0"),
        _floor_cell(F.greatest("e.x1", "e.x2"), g).alias("cx1"),
        _floor_cell(F.least("e.y1", "e.y2"), g).alias("cy0"),
        _floor_cell(F.greatest("e.y1", "e.y2"), g).alias("cy1"),
    )
    # Edges of each region per cell row; a row's list is bounded by the region's edges. The index keeps only near ones.
    band_edges = (
        edges.select("region", "e", F.explode(F.sequence("cy0", "cy1")).alias("cy"))
        .groupBy("region", "cy")
        .agg(F.collect_list("e").alias("edges"))
    )
    boundary = (
        edges.select("region", "cy0", "cy1", F.explode(F.sequence("cx0", "cx1")).alias("cx"))
        .select("region", "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy"))
        .distinct()
    )
    extent = edges.groupBy("region").agg(
        F.min("cx0").alias("cx0"),
        F.max("cx1").alias("cx1"),
        F.min("cy0").alias("cy0"),
        F.max("cy1").alias("cy1"),
    )
    all_cells = extent.select(
        "region", "cy0", "cy1", F.explode(F.sequence("cx0", "cx1")).alias("cx")
    ).select("region", "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy"))
    interior = all_cells.join(boundary, ["region", "cx", "cy"], "left_anti")
    xc = (F.col("cx") + 0.5) * g
    yc = (F.col("cy") + 0.5) * g
    inside_cells = (
        interior.join(band_edges, ["region", "cy"])
        .filter(F.pmod(F.size(F.filter("edges", lambda e: crosses_ray(e, xc, yc))), F.lit(2)) == 1)
        .select("cx", "cy", F.col("region").alias("whole"))
    )
    left, right, bottom, top = (c * g for c in (F.col("cx"), F.col("cx") + 1, F.col("cy"), F.col("cy") + 1))
    near = F.filter("edges", lambda e: (F.greatest(e["x1"], e["x2"]) >= left) & (F.least(e["x1"], e["x2"]) <= right))
    ends = F.flatten(F.transform(F.filter("edges", lambda e: F.least(e["x1"], e["x2"]) > right), lambda e: F.array(e["y1"], e["y2"])))
    boundary_cells = (
        boundary.join(band_edges, ["region", "cy"])
        .select("region", "cx", "cy", near.alias("near"), F.array_sort(F.filter(ends, lambda y: y <= top)).alias("ends"))
        .select(
            "cx",
            "cy",
            F.struct(
                F.col("region"),
                (F.pmod(F.size(F.filter("ends", lambda y: y <= bottom)), F.lit(2)) == 1).alias("odd"),
                _unpaired(F.filter("ends", lambda y: y > bottom)).alias("turns"),
                F.col("near").alias("edges"),
            ).alias("cand"),
        )
    )
    by_cell = (
        inside_cells.unionByName(boundary_cells, allowMissingColumns=True)
        .groupBy("cx", "cy")
        .agg(F.collect_list("whole").alias("whole"), F.collect_list("cand").alias("cands"))
    )
    cells = saved(by_cell, "cell-index")
    stats = cells.agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.coalesce(F.sum(F.size("whole") + F.size("cands")), F.lit(0)).alias("n_candidates"),
        F.coalesce(
            F.sum(F.aggregate("cands", F.lit(0), lambda acc, c: acc + F.size(c["edges"]))),
            F.lit(0),
        ).alias("n_edges"),
    ).first()
    index = CellIndex(
        cells=cells,
        cell=g,
        n_cells=int(stats["n_cells"]),
        n_candidates=int(stats["n_candidates"]),
        n_edges=int(stats["n_edges"]),
        broadcast=False,
    )
    index.broadcast = index.estimated_bytes <= max_broadcast_bytes
    return index


def match_regions(points: DataFrame, index: CellIndex, x: str = "longitude", y: str = "latitude") -> DataFrame:
    """Add ``_regions``: the payload structs of all regions strictly containing (x, y).

    Null or NaN coordinates match nothing. The join is a broadcast hash join
    when the index passed its size check, else a shuffle join on the cell.
    """
    g = index.cell
    px, py = F.col(x), F.col(y)
    valid = px.isNotNull() & py.isNotNull() & ~F.isnan(px) & ~F.isnan(py)
    keyed = points.withColumn("_cx", F.when(valid, _floor_cell(px, g))).withColumn(
        "_cy", F.when(valid, _floor_cell(py, g))
    )
    cells = index.cells.withColumnRenamed("cx", "_icx").withColumnRenamed("cy", "_icy")
    if index.broadcast:
        cells = F.broadcast(cells)
    joined = keyed.join(
        cells, (F.col("_cx") == F.col("_icx")) & (F.col("_cy") == F.col("_icy")), "left"
    )

    def inside(c: Column) -> Column:
        beyond = F.size(F.filter(c["turns"], lambda y: y <= py)) + c["odd"].cast("int")
        return strictly_inside(c["edges"], px, py, beyond)

    # Most reports lie in cells without a boundary, where the list of regions is known.
    tested = F.concat("whole", F.transform(F.filter("cands", inside), lambda c: c["region"]))
    found = F.when(F.size("cands") > 0, tested).otherwise(F.coalesce("whole", F.array().cast(cells.schema["whole"].dataType)))
    return joined.withColumn("_regions", found).drop("_cx", "_cy", "_icx", "_icy", "whole", "cands")
