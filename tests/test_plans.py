"""Physical plan shapes of the core chain: JVM-side work, broadcast labelling, pushed filters."""

import os

import pytest

from skylane.operators import transitions
from skylane.plans import queries
from skylane.plans.airspace import Airspace
from skylane.plans.state_table import write_state_table
from skylane.session import drop_saved, new_run_dir, saved
from skylane.sources.tables import read_table

PYTHON_EVAL = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInArrow", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "name", ["enrich_positions", "airspace_transitions", "airspace_traffic_rates", "region_traffic_density"]
)
def test_core_chain_stays_in_the_jvm_without_global_sort(spark, data_dir, name):
    plan = plan_of(getattr(queries, name)(spark, data_dir))
    assert not any(p in plan for p in PYTHON_EVAL)
    assert "rangepartitioning" not in plan


def test_labelling_is_a_broadcast_join_on_pruned_reports(spark, data_dir):
    plan = plan_of(queries.enrich_positions(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    transitions_plan = plan_of(transitions.transitions(Airspace(spark, data_dir).labelled))
    scan = [line for line in transitions_plan.splitlines() if "position_states" in line and "ReadSchema" in line][0]
    assert "origin_country" not in scan and "squawk" not in scan and "ingested_at" not in scan


def test_filters_on_the_state_key_reach_the_scan(spark, data_dir):
    df = queries.current_position_states(spark, data_dir).filter("icao24 = '000000'")
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(icao24,000000)" in scan


@pytest.mark.parametrize("name", ["airspace_transitions", "region_visits", "aircraft_fix_gaps"])
def test_reports_are_read_and_labelled_once(spark, data_dir, name, monkeypatch):
    held = []

    def count_scans(rows, job):
        if job != "cell-index":
            held.append(plan_of(rows).count("position_states.parquet"))
        return saved(rows, job)

    monkeypatch.setattr("skylane.plans.airspace.saved", count_scans)
    assert "position_states.parquet" not in plan_of(getattr(queries, name)(spark, data_dir))
    assert held == [1]


def test_rates_save_no_positions(spark, data_dir, monkeypatch):
    columns = []
    monkeypatch.setattr("skylane.plans.airspace.saved", lambda rows, job: columns.extend(rows.columns) or saved(rows, job))
    queries.airspace_traffic_rates(spark, data_dir)
    assert columns and not {"longitude", "latitude", "velocity", "squawk"} & set(columns)


def test_one_row_is_saved_for_each_run_of_equal_labels(spark, data_dir):
    a = Airspace(spark, data_dir)
    visits, reports, runs = a.visits.count(), a.labelled.count(), a.runs.count()
    chunks = a.labelled.select("icao24", transitions.time_chunk()).distinct().count()
    assert visits <= runs <= visits + chunks < reports


def test_bucketed_states_reach_the_timeline_without_a_shuffle(spark, data_dir):
    table = write_state_table(read_table(spark, data_dir, "position_states"), "states_in_buckets", new_run_dir(spark, "test-buckets"), buckets=5)
    a = Airspace(spark, data_dir, states=table)
    runs = transitions.label_runs(a.labelled)
    plan = plan_of(runs)
    assert "Window" in plan and "SelectedBucketsCount: 5 out of 5" in runs._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "Exchange hashpartitioning" not in plan
    landed = Airspace(spark, data_dir)
    assert sorted(a.transitions.collect(), key=str) == sorted(landed.transitions.collect(), key=str)
    assert sorted(a.visits.collect()) == sorted(landed.visits.collect())


def test_saved_tables_are_deleted_with_one_call(spark, data_dir):
    moves = queries.airspace_transitions(spark, data_dir)
    path = moves.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    assert drop_saved(spark) >= 2
    assert not os.path.exists(path) and drop_saved(spark) == 0
