"""Laws the queries must keep, checked on the landed tables."""

import os

import pytest
from pyspark.sql import functions as F

from frames import normalized
from skylane.operators import current, labelling, regions, snapshot, traffic, transitions
from skylane.plans import queries
from skylane.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    d = f"{data_root}/{request.param}"
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d


def rows(df):
    return normalized([tuple(r) for r in df.collect()], 12)


def test_approximate_occupancy_within_allowance(spark, data_dir):
    exact = queries.hourly_region_occupancy(spark, data_dir)
    approx = queries.approx_hourly_region_occupancy(spark, data_dir).withColumnRenamed("reports", "reports_estimated")
    both = exact.join(approx, ["IDENT", "hour"], "full").collect()
    assert all(r.aircraft is not None and r.aircraft_estimate is not None for r in both)
    assert all(r.reports == r.reports_estimated for r in both)
    errors = [abs(r.aircraft_estimate - r.aircraft) / r.aircraft for r in both]
    assert all(e <= 0.05 for e in errors)
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)
    assert all(r.aircraft_estimate >= 1 for r in both if r.aircraft == 1)


def test_entrances_balance_exits(spark, data_dir):
    counts = traffic.entrance_exit_counts(queries.airspace_transitions(spark, data_dir))
    total = counts.agg(F.sum("entrances").alias("e"), F.sum("exits").alias("x")).first()
    assert total.e == total.x > 0
    rates = queries.airspace_traffic_rates(spark, data_dir).agg(
        F.sum("Entrances_Per_Hour").alias("e"), F.sum("Exits_Per_Hour").alias("x")
    ).first()
    assert rates.e == pytest.approx(rates.x)


def test_hexagon_counts_sum_to_cruising_reports(spark, data_dir):
    labelled = queries.enrich_positions(spark, data_dir)
    cruising = snapshot.cruising(labelled).filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & ~F.isnan("longitude") & ~F.isnan("latitude")
    )
    bins = snapshot.hexbin(cruising)
    assert bins.agg(F.sum("n_reports")).first()[0] == cruising.count()


def test_visits_are_transitions_plus_one(spark, data_dir):
    moves = queries.airspace_transitions(spark, data_dir).groupBy("icao24").count()
    visits = queries.region_visits(spark, data_dir)
    per_aircraft = visits.groupBy("icao24").agg(F.count(F.lit(1)).alias("v"), F.sum("n_reports").alias("n"))
    joined = per_aircraft.join(moves, "icao24", "left").collect()
    assert all(r.v == (r["count"] or 0) + 1 for r in joined)
    labelled = queries.enrich_positions(spark, data_dir).groupBy("icao24").count()
    assert rows(per_aircraft.select("icao24", "n")) == rows(labelled)


def test_edges_leaving_a_label_equal_its_exits(spark, data_dir):
    edges = queries.region_transition_edges(spark, data_dir).groupBy("IDENT_prev").agg(F.sum("n_transitions").alias("n"))
    exits = traffic.entrance_exit_counts(queries.airspace_transitions(spark, data_dir)).filter("exits > 0")
    assert rows(edges) == rows(exits.select(F.col("IDENT").alias("IDENT_prev"), F.col("exits").alias("n")))


def test_results_ignore_row_order_and_partitioning(spark, data_dir):
    landed = read_table(spark, data_dir, "position_states")
    index = labelling.region_index(regions.prepare_regions(read_table(spark, data_dir, "airspace_features")))
    base = transitions.transitions(labelling.enrich(current.current_states(landed), index))
    shuffled = landed.repartition(13, F.rand(3)).sortWithinPartitions(F.rand(5))
    again = transitions.transitions(labelling.enrich(current.current_states(shuffled), index), chunk_seconds=600)
    assert rows(again) == rows(base)


def test_landing_rows_again_changes_nothing(spark, data_dir):
    landed = read_table(spark, data_dir, "position_states")
    twice = landed.unionByName(landed.sample(fraction=0.3, seed=11))
    assert rows(current.current_states(twice)) == rows(current.current_states(landed))


def test_fix_gaps_do_not_depend_on_chunking(spark, data_dir):
    states = current.current_states(read_table(spark, data_dir, "position_states"))
    wide = transitions.fix_gaps(states, min_gap_seconds=60, chunk_seconds=3600)
    narrow = transitions.fix_gaps(states, min_gap_seconds=60, chunk_seconds=45)
    assert wide.count() > 0
    assert rows(narrow) == rows(wide)
