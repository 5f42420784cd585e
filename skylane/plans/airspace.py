"""The airspace traffic chain, assembled once per data folder.

``Airspace`` wires the operators together in the order the pipeline runs:
landed states -> current states -> prepared regions -> labelled reports ->
transitions -> rates -> metrics. Each step is a lazily built DataFrame, so a
query only runs the steps it needs, and Catalyst prunes the columns and
pushes the filters of the final query down to the Parquet scans.

Transitions and visits follow from runs of equal labels, which are written once
under the session's shared work folder, so the scan, the de-duplication and the
spatial join before them run once. Queries that read the transitions many times set
``materialize`` to save those as well; queries that read the labelled reports
many times name the columns they use in ``keep``, and only these are saved. Once a
query's rows are read, ``skylane.session.drop_saved`` deletes all these tables.

``states`` takes the current states from a table that is kept up elsewhere (see
``skylane.plans.state_table``) instead of removing repeats from all landed rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skylane.operators import current, labelling, regions, traffic, transitions, viewer
from skylane.operators.spatial import CellIndex
from skylane.schema import DEFAULT_IDENTS, DEFAULT_PINS, STATE_COLUMNS
from skylane.session import saved
from skylane.sources.tables import read_table


class Airspace:
    """Lazily built tables of the traffic chain for one data folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        idents: list[str] = DEFAULT_IDENTS,
        pins: dict[str, str] = DEFAULT_PINS,
        chunk_seconds: int = transitions.DEFAULT_CHUNK_SECONDS,
        labelled: DataFrame | None = None,
        states: DataFrame | None = None,
        materialize: bool = False,
        keep: list[str] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.idents = idents
        self.pins = pins
        self.chunk_seconds = chunk_seconds
        self._labelled = labelled
        self._states = states
        self.materialize = materialize
        self.keep = keep

    def hold(self, rows: DataFrame) -> DataFrame:
        """Ordered rows as a written table, unless the reports they come from are saved already."""
        return rows if self.keep or self._labelled is not None else saved(rows, "timeline")

    # -- inputs ---------------------------------------------------------
    @cached_property
    def landed(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "position_states")

    @cached_property
    def features(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "airspace_features")

    # -- chain ----------------------------------------------------------
    @cached_property
    def states(self) -> DataFrame:
        return current.current_states(self.landed) if self._states is None else self._states

    @cached_property
    def regions(self) -> DataFrame:
        return regions.prepare_regions(self.features, self.idents, self.pins)

    @cached_property
    def index(self) -> CellIndex:
        return labelling.region_index(self.regions)

    @cached_property
    def labelled(self) -> DataFrame:
        if self._labelled is not None:
            return self._labelled
        chunk = ["chunk"] if "chunk" in self.states.columns else []
        enriched = labelling.enrich(self.states, self.index, [*STATE_COLUMNS, *chunk])
        return saved(enriched.select(*self.keep), "enriched") if self.keep else enriched

    @cached_property
    def runs(self) -> DataFrame:
        return saved(transitions.label_runs(self.labelled, self.chunk_seconds), "label-runs")

    @cached_property
    def transitions(self) -> DataFrame:
        moves = transitions.moves(self.runs)
        return saved(moves, "transitions") if self.materialize else moves

    @cached_property
    def visits(self) -> DataFrame:
        return transitions.stays(self.runs)

    @cached_property
    def traffic(self) -> DataFrame:
        reports = self.states if self._labelled is None else self._labelled  # the span needs no labels
        return traffic.traffic_rates(self.transitions, reports)

    @cached_property
    def metrics(self) -> DataFrame:
        return traffic.traffic_density(self.traffic, self.regions)

    @cached_property
    def label_points(self) -> DataFrame:
        return regions.label_points(self.regions)

    # -- viewer ---------------------------------------------------------
    @cached_property
    def positions(self) -> DataFrame:
        return viewer.viewable_positions(self.labelled)

    @cached_property
    def links(self) -> DataFrame:
        return viewer.region_links(self.transitions)

    @cached_property
    def selectable(self) -> DataFrame:
        return viewer.selectable_regions(self.metrics)

    @cached_property
    def related(self) -> DataFrame:
        return viewer.related_regions(self.links, self.selectable)
