"""Batch queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables ``position_states``, ``feed_messages``,
``feed_snapshots`` and ``airspace_features`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.operators import (
    encounters,
    forecast,
    labelling,
    overflight,
    regions,
    replay,
    restatement,
    snapshot,
    tracks,
    traffic,
    transitions,
    viewer,
)
from skylane.plans.airspace import Airspace
from skylane.plans.region_view import RegionView, write_by_hour
from skylane.session import new_run_dir, saved
from skylane.sources import features as feature_source
from skylane.sources import snapshots
from skylane.sources.tables import read_table

TIMELINE_COLUMNS = ["icao24", "callsign", "time_position", "last_contact", "IDENT"]

# -- landed states and feeds ------------------------------------------------


def current_position_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per (icao24, last_contact): the latest write, taken whole."""
    return Airspace(spark, data_dir).states


def produce_position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, keyed state rows from every inner array of the landed poll responses."""
    typed = snapshots.snapshot_states(read_table(spark, data_dir, "feed_snapshots"))
    return typed.drop("response_time")


def snapshot_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of state entries in each landed poll response."""
    return snapshots.snapshot_state_counts(read_table(spark, data_dir, "feed_snapshots"))


def states_within_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshot states whose position lies in the feed box, bounds included."""
    typed = snapshots.snapshot_states(read_table(spark, data_dir, "feed_snapshots"))
    return snapshots.within_box(typed).select("source_file", "state_index", "icao24", "longitude", "latitude")


# -- regions ----------------------------------------------------------------


def read_airspace_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered feature with identifying properties and shape counts."""
    return feature_source.feature_summary(read_table(spark, data_dir, "airspace_features"))


def region_feature_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether region preparation keeps each feature, or why it drops it."""
    return regions.feature_decisions(read_table(spark, data_dir, "airspace_features"))


def prepare_airspace_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One polygon per allowed region with its equal-area size in km²."""
    return Airspace(spark, data_dir).regions.select("IDENT", "OBJECTID", "NAME", "geometry_type", "Area_km2")


def equal_area_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the prepared regions on the Albers equal-area plane."""
    return regions.projected_vertices(Airspace(spark, data_dir).regions)


def region_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted centroid of each prepared region in lon/lat."""
    return Airspace(spark, data_dir).label_points


# -- labelling and traffic --------------------------------------------------


def enrich_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current report with each allowed region containing it, or the outside label."""
    return Airspace(spark, data_dir).labelled


def label_positions_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current report against every delivered feature: one row per containment."""
    a = Airspace(spark, data_dir)
    index = labelling.feature_index(regions.all_feature_regions(a.features))
    return labelling.label_all_features(a.states, index)


def airspace_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of region label along each aircraft's reports."""
    return Airspace(spark, data_dir).transitions


def airspace_traffic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly entrance, exit and total rates per label over the observed span."""
    return Airspace(spark, data_dir, materialize=True).traffic


def observed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed span of the current reports, padded by one minute, in hours."""
    return traffic.observed_span(Airspace(spark, data_dir).states)


def region_traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic rates of each region with traffic, per square kilometre."""
    return Airspace(spark, data_dir, materialize=True).metrics.select(*traffic.DENSITY_COLUMNS)


def hourly_region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entrances and exits per label per clock hour."""
    return traffic.hourly_traffic(Airspace(spark, data_dir).transitions)


def hourly_region_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft and reports per label per clock hour."""
    return traffic.hourly_occupancy(Airspace(spark, data_dir).labelled)


def approx_hourly_region_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct aircraft per label per clock hour."""
    return traffic.hourly_occupancy(Airspace(spark, data_dir).labelled, approximate=True)


def region_transition_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed moves between labels with move and aircraft counts."""
    return traffic.transition_edges(Airspace(spark, data_dir).transitions)


def region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of one label per aircraft, with entry and leave times."""
    return Airspace(spark, data_dir).visits


def region_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, aircraft and observed dwell per label per clock hour of entry."""
    return traffic.dwell_times(Airspace(spark, data_dir).visits)


def region_pair_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between each ordered pair of labels per clock hour."""
    return traffic.pair_flow_by_hour(Airspace(spark, data_dir).transitions)


def aircraft_fix_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than three polls between consecutive position fixes of each aircraft."""
    a = Airspace(spark, data_dir)
    return transitions.fix_gaps(a.states, hold=a.hold)


def region_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest number of aircraft in each label at the same second, per clock hour."""
    return traffic.peak_load(Airspace(spark, data_dir).visits)


def aircraft_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights of every aircraft, with regions crossed, take-off, landing and distance."""
    a = Airspace(spark, data_dir)
    return tracks.flights(a.labelled, a.hold)


def implausible_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose positions jump faster than airliners fly, and the region changes this causes."""
    a = Airspace(spark, data_dir)
    return tracks.position_jumps(a.labelled, a.hold)


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of airborne aircraft that came closer than en-route separation allows."""
    a = Airspace(spark, data_dir)
    return encounters.close_encounters(a.states, a.hold)


def forecast_region_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of every live aircraft now and in five minutes."""
    a = Airspace(spark, data_dir)
    return forecast.region_handovers(a.states, a.index, a.hold)


def forecast_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of live aircraft that will come too close within five minutes on their present course."""
    a = Airspace(spark, data_dir)
    return encounters.forecast_conflicts(forecast.live_aircraft(a.states, a.hold))


def overflight_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far and how long each flight flew inside each region, also between reports."""
    a = Airspace(spark, data_dir)
    return overflight.overflight_distances(a.labelled, a.index, a.hold)


def airline_airspace_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, kilometres and hours of each airline in each region, with subtotals."""
    return overflight.airline_use(overflight_distances(spark, data_dir))


def replay_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every flight was at each full minute, saved in one partition for each hour."""
    a = Airspace(spark, data_dir)
    path = new_run_dir(spark, "replay")
    write_by_hour(replay.minute_positions(a.labelled, a.index, a.hold), path)
    return spark.read.schema(replay.SCHEMA).parquet(path).drop("time_position", "hour")


def restate_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region traffic of each hour as known when the hour ended, beside the final figures."""
    a = Airspace(spark, data_dir)
    fresh = restatement.fresh_hourly_traffic(a.landed, a.index, a.hold)
    return restatement.compared(fresh, traffic.hourly_traffic(a.transitions))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows out of each stage of the traffic transform."""
    a = Airspace(spark, data_dir, materialize=True, keep=TIMELINE_COLUMNS)
    stages = [
        ("states", a.states),
        ("regions", a.regions),
        ("enriched", a.labelled),
        ("transitions", a.transitions),
        ("traffic", a.traffic),
        ("metrics", a.metrics),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows") for name, df in stages]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# -- snapshot analysis ------------------------------------------------------


def latest_airborne_by_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest airborne report per callsign with its region label."""
    return snapshot.latest_airborne_by_callsign(Airspace(spark, data_dir).labelled)


def latest_position_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest labelled report of every aircraft address."""
    return snapshot.latest_position_per_aircraft(Airspace(spark, data_dir).labelled)


def cruise_hexbin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hexagon counts of reports above 10000 (altitude unit) over the data's extent."""
    return snapshot.hexbin(snapshot.cruising(Airspace(spark, data_dir, keep=["longitude", "latitude", "geo_altitude"]).labelled))


def region_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour per km² of each region with traffic, at its label point."""
    a = Airspace(spark, data_dir, materialize=True)
    return traffic.density_map(a.metrics, a.label_points).drop("geometry_type", "polygons")


# -- region viewer ----------------------------------------------------------


def viewable_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airborne reports inside some region."""
    return Airspace(spark, data_dir).positions.select(
        "icao24", "last_contact", "time_position", "callsign", "longitude", "latitude", "true_track", "IDENT"
    )


def region_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable regions in order, with the default marked."""
    return viewer.region_choices(Airspace(spark, data_dir, materialize=True).metrics)


def region_transition_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All moves to and from each selectable region, oldest first."""
    a = Airspace(spark, data_dir, materialize=True)
    return viewer.transition_log(a.links, a.selectable)


def related_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selectable region with every region it ever exchanged aircraft with."""
    return Airspace(spark, data_dir, materialize=True).related


def _region_view(spark: SparkSession, data_dir: str) -> RegionView:
    return RegionView.write(spark, data_dir, new_run_dir(spark, "region-view"))


def region_view_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-anchored five-minute window of each selectable region."""
    return _region_view(spark, data_dir).windows


def live_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest recent position per aircraft for each selectable region, with status and heading."""
    return _region_view(spark, data_dir).aircraft


def live_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions that each selectable region's view draws, with label points."""
    return _region_view(spark, data_dir).drawn.drop("geometry_type", "polygons")


def live_region_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygons and fill colours that each selectable region's view draws."""
    return viewer.region_shapes(_region_view(spark, data_dir).drawn)


def recent_region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who entered or left each selectable region lately, and from or to where."""
    return viewer.recent_move_rows(_region_view(spark, data_dir).recent)
