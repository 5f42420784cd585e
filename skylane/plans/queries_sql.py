"""The same queries written as plain SQL for DuckDB, used to check the Spark jobs.

Each constant is a complete query over views named after the landed tables
(``position_states``, ``feed_messages``, ``feed_snapshots``,
``airspace_features``). They share CTE fragments so that region cleaning and
labelling are written once. Labelling here is deliberately brute force: every
report is tested against every edge of every region whose latitude range
covers it, with no grid index, so it checks the cell-index join
independently.
"""

from __future__ import annotations

from skylane.functions.geometry import ALBERS
from pyspark.sql import types as T

from skylane.schema import DEFAULT_IDENTS, DEFAULT_PINS, OUTSIDE, REQUIRED_FIELDS, STATE_COLUMNS, STATE_FIELDS

_STATE_COLS = ", ".join(STATE_COLUMNS)
_ALLOWED = "(" + ", ".join(f"'{i}'" for i in DEFAULT_IDENTS) + ")"
_PINNED = "(" + ", ".join(f"'{i}'" for i in DEFAULT_PINS) + ")"
_PIN_MATCH = " OR ".join(f"(IDENT = '{i}' AND OBJECTID = '{o}')" for i, o in DEFAULT_PINS.items())

CURRENT_STATES_CTE = f"""
current_states AS (
  SELECT {_STATE_COLS}
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY icao24, last_contact ORDER BY msg_offset DESC, msg_partition DESC) AS _rn
    FROM position_states)
  WHERE _rn = 1
)"""

FEATURES_CTE = """
features AS (
  SELECT feature_index,
         properties['OBJECTID'] AS OBJECTID,
         properties['IDENT'] AS IDENT,
         properties['NAME'] AS NAME,
         geometry.type AS geometry_type,
         CASE geometry.type
           WHEN 'Polygon' THEN [json_transform(geometry.coordinates, '[[["DOUBLE"]]]')]
           WHEN 'MultiPolygon' THEN json_transform(geometry.coordinates, '[[[["DOUBLE"]]]]')
         END AS polys
  FROM airspace_features
)"""

DECISIONS_CTE = f"""
flagged AS (
  SELECT *,
         coalesce(IDENT IN {_ALLOWED}, false) AS allowed,
         coalesce(IDENT IN {_PINNED}, false) AS pinned,
         coalesce({_PIN_MATCH}, false) AS pin_match
  FROM features
),
decisions AS (
  SELECT *,
         CASE WHEN NOT allowed THEN 'not_allowed'
              WHEN pinned AND NOT pin_match THEN 'not_pin'
              WHEN feature_index = min(CASE WHEN allowed AND (NOT pinned OR pin_match)
                                            THEN feature_index END) OVER (PARTITION BY IDENT)
                   THEN 'kept'
              ELSE 'duplicate' END AS decision
  FROM flagged
),
regions AS (SELECT * FROM decisions WHERE decision = 'kept')"""

EDGES_CTE = """
parts AS (
  SELECT IDENT, NAME, polys, unnest(generate_series(1, len(polys))) AS pi
  FROM regions WHERE polys IS NOT NULL
),
rings AS (
  SELECT IDENT, NAME, pi, polys[pi] AS poly, unnest(generate_series(1, len(polys[pi]))) AS ri
  FROM parts
),
verts AS (
  SELECT IDENT, NAME, pi, ri, poly[ri] AS ring, unnest(generate_series(1, len(poly[ri]))) AS vi
  FROM rings
),
edges AS (
  SELECT IDENT, NAME,
         ring[vi][1] AS x1, ring[vi][2] AS y1,
         ring[vi % len(ring) + 1][1] AS x2, ring[vi % len(ring) + 1][2] AS y2
  FROM verts
)"""

ENRICHED_CTE = f"""
pts AS (
  SELECT icao24, last_contact, longitude AS x, latitude AS y FROM current_states
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
),
tests AS (
  SELECT p.icao24, p.last_contact, e.IDENT, e.NAME,
         (e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) AS c,
         p.x, p.y, e.x1, e.y1, e.x2, e.y2
  FROM pts p JOIN edges e ON p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
),
pip AS (
  SELECT icao24, last_contact, IDENT, NAME,
         bool_or(c = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touch,
         sum(CASE WHEN ((y1 > y) <> (y2 > y)) AND ((c > 0) = (y2 > y1)) THEN 1 ELSE 0 END) AS crossings
  FROM tests GROUP BY icao24, last_contact, IDENT, NAME
),
inside AS (SELECT icao24, last_contact, IDENT, NAME FROM pip WHERE NOT touch AND crossings % 2 = 1),
enriched AS (
  SELECT s.*, i.NAME AS NAME, coalesce(i.IDENT, '{OUTSIDE}') AS IDENT
  FROM current_states s LEFT JOIN inside i
    ON s.icao24 = i.icao24 AND s.last_contact = i.last_contact
)"""

TRANSITIONS_CTE = r"""
sequenced AS (
  SELECT *, lag(label) OVER (
    PARTITION BY icao24 ORDER BY time_position ASC NULLS FIRST, last_contact ASC, IDENT ASC) AS prev
  FROM (SELECT *, regexp_replace(IDENT, '^\s+|\s+$', '', 'g') AS label FROM enriched)
),
transitions AS (
  SELECT icao24, callsign, time_position, make_timestamp(time_position * 1000000) AS datetime,
         prev AS IDENT_prev, label AS IDENT_new
  FROM sequenced WHERE prev IS NOT NULL AND prev <> label
)"""

TRAFFIC_CTE = """
span AS (
  SELECT (max(time_position) - min(time_position) + 60) / 3600.0::DOUBLE AS hours
  FROM enriched WHERE time_position IS NOT NULL
),
ends AS (
  SELECT IDENT_new AS IDENT, 1 AS ent, 0 AS ex FROM transitions
  UNION ALL SELECT IDENT_prev AS IDENT, 0 AS ent, 1 AS ex FROM transitions
),
counts AS (SELECT IDENT, sum(ent)::BIGINT AS entrances, sum(ex)::BIGINT AS exits FROM ends GROUP BY IDENT),
traffic AS (
  SELECT IDENT, entrances + exits AS Total_Events,
         entrances / hours AS Entrances_Per_Hour,
         exits / hours AS Exits_Per_Hour,
         (entrances + exits) / hours AS Events_Per_Hour
  FROM counts, span WHERE hours IS NOT NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_CHAIN = (CURRENT_STATES_CTE, FEATURES_CTE, DECISIONS_CTE, EDGES_CTE, ENRICHED_CTE)

CURRENT_POSITION_STATES_SQL = _with(CURRENT_STATES_CTE) + "\nSELECT * FROM current_states"

REGION_FEATURE_DECISIONS_SQL = (
    _with(FEATURES_CTE, DECISIONS_CTE) + "\nSELECT feature_index, IDENT, OBJECTID, decision FROM decisions"
)

READ_AIRSPACE_FEATURES_SQL = (
    _with(FEATURES_CTE)
    + """
SELECT feature_index, OBJECTID, IDENT, NAME, geometry_type,
       CAST(len(polys) AS INTEGER) AS n_polygons,
       CAST(list_sum([len(p) for p in polys]) AS INTEGER) AS n_rings,
       CAST(list_sum([list_sum([len(r) for r in p]) for p in polys]) AS INTEGER) AS n_vertices
FROM features"""
)

ENRICH_POSITIONS_SQL = _with(*_CHAIN) + "\nSELECT * FROM enriched"

AIRSPACE_TRANSITIONS_SQL = _with(*_CHAIN, TRANSITIONS_CTE) + "\nSELECT * FROM transitions"

AIRSPACE_TRAFFIC_RATES_SQL = _with(*_CHAIN, TRANSITIONS_CTE, TRAFFIC_CTE) + "\nSELECT * FROM traffic"

OBSERVED_HOURS_SQL = (
    _with(CURRENT_STATES_CTE)
    + """
SELECT min(time_position) AS min_time_position, max(time_position) AS max_time_position,
       (max(time_position) - min(time_position) + 60) / 3600.0::DOUBLE AS observed_hours
FROM current_states WHERE time_position IS NOT NULL
HAVING count(*) > 0"""
)

HOURLY_REGION_TRAFFIC_SQL = (
    _with(*_CHAIN, TRANSITIONS_CTE)
    + """
, timed AS (
  SELECT *, make_timestamp((time_position - time_position % 3600) * 1000000) AS hour
  FROM transitions WHERE time_position IS NOT NULL)
SELECT IDENT, hour, sum(ent)::BIGINT AS entrances, sum(ex)::BIGINT AS exits FROM (
  SELECT IDENT_new AS IDENT, hour, 1 AS ent, 0 AS ex FROM timed
  UNION ALL SELECT IDENT_prev AS IDENT, hour, 0 AS ent, 1 AS ex FROM timed)
GROUP BY IDENT, hour"""
)

RESTATE_HOURLY_TRAFFIC_SQL = (
    _with(*_CHAIN, TRANSITIONS_CTE)
    + rf"""
, places AS (
  SELECT DISTINCT longitude AS x, latitude AS y FROM position_states
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)),
place_tests AS (
  SELECT p.x, p.y, e.IDENT, e.x1, e.x2, e.y1, e.y2, (e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) AS c
  FROM places p JOIN edges e ON p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)),
place_labels AS (
  SELECT x, y, IDENT FROM place_tests GROUP BY x, y, IDENT
  HAVING NOT bool_or(c = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
     AND sum(CASE WHEN ((y1 > y) <> (y2 > y)) AND ((c > 0) = (y2 > y1)) THEN 1 ELSE 0 END) % 2 = 1),
hours AS (SELECT DISTINCT time_position // 3600 AS h FROM position_states WHERE time_position IS NOT NULL),
known AS (
  SELECT h, icao24, last_contact, time_position, longitude, latitude
  FROM position_states JOIN hours ON epoch(ingested_at) < (h + 1) * 3600
  QUALIFY row_number() OVER (PARTITION BY h, icao24, last_contact ORDER BY msg_offset DESC, msg_partition DESC) = 1),
known_labels AS (
  SELECT k.*, coalesce(l.IDENT, '{OUTSIDE}') AS IDENT FROM known k LEFT JOIN place_labels l ON k.longitude = l.x AND k.latitude = l.y),
known_moves AS (
  SELECT h, time_position, label AS IDENT_new, lag(label) OVER (
    PARTITION BY h, icao24 ORDER BY time_position ASC NULLS FIRST, last_contact ASC, IDENT ASC) AS IDENT_prev
  FROM (SELECT *, regexp_replace(IDENT, '^\s+|\s+$', '', 'g') AS label FROM known_labels)
  QUALIFY IDENT_prev <> IDENT_new),
both_versions AS (
  SELECT h, IDENT_prev, IDENT_new, 1 AS fresh FROM known_moves WHERE time_position // 3600 = h
  UNION ALL SELECT time_position // 3600, IDENT_prev, IDENT_new, 0 FROM transitions WHERE time_position IS NOT NULL),
version_ends AS (
  SELECT h, fresh, IDENT_new AS IDENT, 1 AS ent, 0 AS ex FROM both_versions
  UNION ALL SELECT h, fresh, IDENT_prev, 0, 1 FROM both_versions)
SELECT IDENT, make_timestamp(h * 3600000000) AS hour,
       sum(ent * fresh)::BIGINT AS entrances_fresh, sum(ex * fresh)::BIGINT AS exits_fresh,
       sum(ent * (1 - fresh))::BIGINT AS entrances_final, sum(ex * (1 - fresh))::BIGINT AS exits_final
FROM version_ends GROUP BY IDENT, h"""
)

HOURLY_REGION_OCCUPANCY_SQL = (
    _with(*_CHAIN)
    + """
SELECT IDENT, make_timestamp((time_position - time_position % 3600) * 1000000) AS hour,
       count(DISTINCT icao24) AS aircraft, count(*) AS reports
FROM enriched WHERE time_position IS NOT NULL GROUP BY ALL"""
)

REGION_TRANSITION_EDGES_SQL = (
    _with(*_CHAIN, TRANSITIONS_CTE)
    + """
SELECT IDENT_prev, IDENT_new, count(*) AS n_transitions, count(DISTINCT icao24) AS n_aircraft
FROM transitions GROUP BY IDENT_prev, IDENT_new"""
)

REGION_VISITS_SQL = (
    _with(*_CHAIN, TRANSITIONS_CTE)
    + """
, runs AS (
  SELECT *, sum(CASE WHEN prev IS NOT NULL AND prev <> label THEN 1 ELSE 0 END) OVER (
      PARTITION BY icao24 ORDER BY time_position ASC NULLS FIRST, last_contact ASC, IDENT ASC
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1 AS visit_no
  FROM sequenced)
SELECT icao24, CAST(visit_no AS INTEGER) AS visit_no, min(label) AS IDENT,
       min(time_position) AS first_time, max(time_position) AS last_time, count(*) AS n_reports
FROM runs GROUP BY icao24, visit_no"""
)

LATEST_AIRBORNE_BY_CALLSIGN_SQL = (
    _with(*_CHAIN)
    + """
SELECT callsign, icao24, time_position, last_contact, longitude, latitude, geo_altitude, IDENT
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY callsign
    ORDER BY time_position DESC NULLS LAST, last_contact DESC, icao24 ASC, IDENT ASC) AS _rn
  FROM enriched WHERE NOT on_ground)
WHERE _rn = 1"""
)

LATEST_POSITION_PER_AIRCRAFT_SQL = (
    _with(*_CHAIN)
    + """
SELECT icao24, callsign, time_position, last_contact, longitude, latitude, geo_altitude, on_ground, IDENT
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY icao24 ORDER BY time_position DESC NULLS LAST, last_contact DESC, IDENT ASC) AS _rn
  FROM enriched)
WHERE _rn = 1"""
)

VIEWABLE_POSITIONS_SQL = (
    _with(*_CHAIN)
    + f"""
SELECT icao24, last_contact, time_position, callsign, longitude, latitude, true_track, IDENT
FROM enriched WHERE IDENT <> '{OUTSIDE}' AND NOT on_ground"""
)

CRUISE_HEXBIN_DENSITY_SQL = (
    _with(*_CHAIN)
    + """
, cruise_pts AS (
  SELECT longitude AS x, latitude AS y FROM enriched
  WHERE geo_altitude > 10000 AND NOT isnan(geo_altitude)
    AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)),
ext AS (SELECT min(x) AS xmin0, max(x) AS xmax0, min(y) AS ymin, max(y) AS ymax FROM cruise_pts),
grid AS (
  SELECT xmin0 - (xmax0 - xmin0) * 1e-9 AS x0, ymin AS y0,
         (xmax0 + (xmax0 - xmin0) * 1e-9 - (xmin0 - (xmax0 - xmin0) * 1e-9)) / 100 AS sx,
         (ymax - ymin) / 57 AS sy
  FROM ext),
uv AS (SELECT (x - x0) / sx AS u, (y - y0) / sy AS v, x0, y0, sx, sy FROM cruise_pts, grid),
pick AS (
  SELECT *, round_even(u, 0) AS i1, round_even(v, 0) AS j1, floor(u) AS i2, floor(v) AS j2 FROM uv),
binned AS (
  SELECT CASE WHEN (u - i1) * (u - i1) + 3 * (v - j1) * (v - j1)
                 < (u - i2 - 0.5) * (u - i2 - 0.5) + 3 * (v - j2 - 0.5) * (v - j2 - 0.5)
              THEN 1 ELSE 2 END AS lattice, *
  FROM pick)
SELECT lattice,
       CAST(CASE WHEN lattice = 1 THEN i1 ELSE i2 END AS INTEGER) AS i,
       CAST(CASE WHEN lattice = 1 THEN j1 ELSE j2 END AS INTEGER) AS j,
       any_value(x0) + (CAST(CASE WHEN lattice = 1 THEN i1 ELSE i2 END AS INTEGER)
                        + CASE WHEN lattice = 2 THEN 0.5 ELSE 0.0 END) * any_value(sx) AS x,
       any_value(y0) + (CAST(CASE WHEN lattice = 1 THEN j1 ELSE j2 END AS INTEGER)
                        + CASE WHEN lattice = 2 THEN 0.5 ELSE 0.0 END) * any_value(sy) AS y,
       count(*) AS n_reports
FROM binned GROUP BY lattice, i, j"""
)

SNAPSHOT_STATE_COUNTS_SQL = """
SELECT source_file, response_time, CAST(coalesce(len(states), 0) AS INTEGER) AS n_states
FROM feed_snapshots"""

REGION_DWELL_TIMES_SQL = (
    _with(*_CHAIN, TRANSITIONS_CTE)
    + """
, runs AS (
  SELECT *, sum(CASE WHEN prev IS NOT NULL AND prev <> label THEN 1 ELSE 0 END) OVER (
      PARTITION BY icao24 ORDER BY time_position ASC NULLS FIRST, last_contact ASC, IDENT ASC
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1 AS visit_no
  FROM sequenced),
visits AS (
  SELECT icao24, visit_no, min(label) AS IDENT, min(time_position) AS first_time, max(time_position) AS last_time
  FROM runs GROUP BY icao24, visit_no)
SELECT IDENT, make_timestamp((first_time - first_time % 3600) * 1000000) AS hour,
       count(*) AS n_visits, count(DISTINCT icao24) AS n_aircraft,
       avg(CASE WHEN last_time > first_time THEN last_time - first_time END) AS mean_dwell_seconds,
       max(last_time - first_time) AS max_dwell_seconds
FROM visits WHERE first_time IS NOT NULL GROUP BY ALL"""
)

REGION_PAIR_FLOW_BY_HOUR_SQL = (
    _with(*_CHAIN, TRANSITIONS_CTE)
    + """
SELECT IDENT_prev, IDENT_new, make_timestamp((time_position - time_position % 3600) * 1000000) AS hour,
       count(*) AS n_transitions, count(DISTINCT icao24) AS n_aircraft
FROM transitions WHERE time_position IS NOT NULL GROUP BY ALL"""
)

VIEWER_CTE = f"""
positions AS (SELECT * FROM enriched WHERE IDENT <> '{OUTSIDE}' AND NOT on_ground),
links AS (SELECT * FROM transitions WHERE IDENT_prev <> '{OUTSIDE}' AND IDENT_new <> '{OUTSIDE}'),
selectable AS (SELECT DISTINCT t.IDENT AS selected FROM traffic t JOIN regions r ON t.IDENT = r.IDENT),
touching AS (
  SELECT s.selected, l.icao24, l.callsign, l.time_position, l.datetime, l.IDENT_prev, l.IDENT_new
  FROM selectable s JOIN links l ON l.IDENT_prev = s.selected OR l.IDENT_new = s.selected
),
related AS (
  SELECT selected, selected AS IDENT FROM selectable
  UNION SELECT selected, IDENT_prev AS IDENT FROM touching
  UNION SELECT selected, IDENT_new AS IDENT FROM touching
),
windows AS (
  SELECT r.selected, max(p.time_position) AS anchor, max(p.time_position) - 300 AS cutoff
  FROM related r JOIN positions p ON p.IDENT = r.IDENT
  GROUP BY r.selected HAVING max(p.time_position) IS NOT NULL
),
recent AS (
  SELECT t.* FROM touching t JOIN windows w ON t.selected = w.selected
  WHERE t.datetime >= make_timestamp(w.cutoff * 1000000)
),
active AS (
  SELECT selected, selected AS IDENT FROM windows
  UNION SELECT selected, IDENT_prev AS IDENT FROM recent
  UNION SELECT selected, IDENT_new AS IDENT FROM recent
)"""

_VIEW = (*_CHAIN, TRANSITIONS_CTE, TRAFFIC_CTE, VIEWER_CTE)

REGION_CHOICES_SQL = (
    _with(*_VIEW)
    + """
SELECT IDENT, CAST(row_number() OVER (ORDER BY IDENT) AS INTEGER) AS position,
       row_number() OVER (ORDER BY IDENT) = 1 AS is_default
FROM (SELECT selected AS IDENT FROM selectable)"""
)

REGION_TRANSITION_LOG_SQL = _with(*_VIEW) + "\nSELECT * FROM touching"

RELATED_REGIONS_SQL = _with(*_VIEW) + "\nSELECT * FROM related"

REGION_VIEW_WINDOWS_SQL = _with(*_VIEW) + "\nSELECT * FROM windows"

LIVE_AIRCRAFT_SQL = (
    _with(*_VIEW)
    + """
, candidates AS (
  SELECT w.selected, p.*
  FROM windows w JOIN related r ON r.selected = w.selected JOIN positions p ON p.IDENT = r.IDENT
  WHERE p.time_position BETWEEN w.cutoff AND w.anchor
    AND EXISTS (SELECT 1 FROM active a WHERE a.selected = w.selected AND a.IDENT = p.IDENT)
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY selected, icao24 ORDER BY time_position DESC, last_contact DESC, IDENT ASC) AS _rn
    FROM candidates)
  WHERE _rn = 1
),
flags AS (
  SELECT selected, callsign, bool_or(IDENT_new = selected) AS entered, bool_or(IDENT_prev = selected) AS exited
  FROM recent GROUP BY selected, callsign
)
SELECT l.selected, l.icao24, l.callsign, l.time_position, make_timestamp(l.time_position * 1000000) AS datetime,
       l.longitude, l.latitude, l.IDENT,
       CASE WHEN coalesce(f.entered, false) THEN 'Entered' WHEN coalesce(f.exited, false) THEN 'Exited' ELSE 'Neither' END AS status,
       CASE WHEN coalesce(f.entered, false) THEN '#00FF00' WHEN coalesce(f.exited, false) THEN '#FF4444' ELSE '#CCCCCC' END AS color,
       0.1 * cos(radians(90.0 - l.true_track)) AS dx,
       0.1 * sin(radians(90.0 - l.true_track)) AS dy
FROM latest l LEFT JOIN flags f ON l.selected = f.selected AND l.callsign IS NOT DISTINCT FROM f.callsign"""
)

STAGE_ROW_COUNTS_SQL = (
    _with(*_VIEW)
    + """
SELECT 'states' AS stage, count(*) AS n_rows FROM current_states
UNION ALL SELECT 'regions', count(*) FROM regions
UNION ALL SELECT 'enriched', count(*) FROM enriched
UNION ALL SELECT 'transitions', count(*) FROM transitions
UNION ALL SELECT 'traffic', count(*) FROM traffic
UNION ALL SELECT 'metrics', count(*) FROM selectable"""
)

LABEL_POSITIONS_ALL_FEATURES_SQL = (
    _with(CURRENT_STATES_CTE, FEATURES_CTE)
    + """
, parts AS (
  SELECT feature_index, IDENT, polys, unnest(generate_series(1, len(polys))) AS pi
  FROM features WHERE polys IS NOT NULL
),
rings AS (SELECT feature_index, IDENT, polys[pi] AS poly, unnest(generate_series(1, len(polys[pi]))) AS ri FROM parts),
verts AS (SELECT feature_index, IDENT, poly[ri] AS ring, unnest(generate_series(1, len(poly[ri]))) AS vi FROM rings),
edges AS (
  SELECT feature_index, IDENT, ring[vi][1] AS x1, ring[vi][2] AS y1,
         ring[vi % len(ring) + 1][1] AS x2, ring[vi % len(ring) + 1][2] AS y2
  FROM verts
),
pts AS (
  SELECT icao24, last_contact, longitude AS x, latitude AS y FROM current_states
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
),
tests AS (
  SELECT p.icao24, p.last_contact, e.feature_index, e.IDENT,
         (e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) AS c, p.x, p.y, e.x1, e.y1, e.x2, e.y2
  FROM pts p JOIN edges e ON p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
)
SELECT icao24, last_contact, feature_index, IDENT FROM tests
GROUP BY icao24, last_contact, feature_index, IDENT
HAVING NOT bool_or(c = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
   AND sum(CASE WHEN ((y1 > y) <> (y2 > y)) AND ((c > 0) = (y2 > y1)) THEN 1 ELSE 0 END) % 2 = 1"""
)

AIRCRAFT_FIX_GAPS_SQL = (
    _with(CURRENT_STATES_CTE)
    + """
, fixes AS (
  SELECT *, lag(time_position) OVER w AS prev_t, lag(longitude) OVER w AS prev_x, lag(latitude) OVER w AS prev_y
  FROM current_states WHERE time_position IS NOT NULL
    AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
  WINDOW w AS (PARTITION BY icao24 ORDER BY time_position, last_contact)
)
SELECT icao24, prev_t AS gap_start, time_position AS gap_end, time_position - prev_t AS gap_seconds,
       prev_x AS from_longitude, prev_y AS from_latitude, longitude AS to_longitude, latitude AS to_latitude
FROM fixes WHERE prev_t IS NOT NULL AND time_position - prev_t > 270"""
)

# Albers equal-area conic on GRS80: the cone constants, written out at full precision.
_K = ALBERS

VERTICES_CTE = f"""
rparts AS (
  SELECT IDENT, polys, unnest(generate_series(1, len(polys))) AS pi FROM regions WHERE polys IS NOT NULL
),
rrings AS (SELECT IDENT, pi, polys[pi] AS poly, unnest(generate_series(1, len(polys[pi]))) AS ri FROM rparts),
rverts AS (
  SELECT IDENT, pi, ri, poly[ri] AS ring, unnest(generate_series(1, len(poly[ri]))) AS vi FROM rrings
),
lonlat AS (
  SELECT IDENT, pi, ri, vi, ring[vi][1] AS lon, ring[vi][2] AS lat, sin(radians(ring[vi][2])) AS s FROM rverts
),
conic AS (
  SELECT *, {_K['a']!r} * sqrt({_K['c']!r} - {_K['n']!r} * q) / {_K['n']!r} AS rho,
         {_K['n']!r} * radians(lon - ({_K['lon0']!r})) AS theta
  FROM (SELECT *, (1 - {_K['e2']!r}) * (s / (1 - {_K['e2']!r} * s * s)
                   - ln((1 - {_K['e']!r} * s) / (1 + {_K['e']!r} * s)) / (2 * {_K['e']!r})) AS q
        FROM lonlat)
),
projected AS (
  SELECT IDENT, pi, ri, vi, lon, lat, rho * sin(theta) AS x, {_K['rho0']!r} - rho * cos(theta) AS y FROM conic
),
ring_edges AS (
  SELECT IDENT, pi, ri, lon, lat, x, y,
         coalesce(lead(x) OVER w, first_value(x) OVER w) AS x2,
         coalesce(lead(y) OVER w, first_value(y) OVER w) AS y2,
         coalesce(lead(lon) OVER w, first_value(lon) OVER w) AS lon2,
         coalesce(lead(lat) OVER w, first_value(lat) OVER w) AS lat2,
         first_value(x) OVER w AS x0, first_value(y) OVER w AS y0
  FROM projected
  WINDOW w AS (PARTITION BY IDENT, pi, ri ORDER BY vi ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
ring_sums AS (
  SELECT IDENT, pi, ri,
         CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END AS sign,
         sum((x - x0) * (y2 - y0) - (x2 - x0) * (y - y0)) AS area2,
         sum(lon * lat2 - lon2 * lat) AS k,
         sum((lon + lon2) * (lon * lat2 - lon2 * lat)) AS mx,
         sum((lat + lat2) * (lon * lat2 - lon2 * lat)) AS my
  FROM ring_edges GROUP BY IDENT, pi, ri
),
region_shapes AS (
  SELECT IDENT,
         sum(sign * abs(area2) / 2) / 1e6 AS Area_km2,
         sum(sign * sign(k) * mx / 6) / sum(sign * abs(k) / 2) AS cx,
         sum(sign * sign(k) * my / 6) / sum(sign * abs(k) / 2) AS cy
  FROM ring_sums GROUP BY IDENT
)"""

_REGIONS = (FEATURES_CTE, DECISIONS_CTE, VERTICES_CTE)

PREPARE_AIRSPACE_REGIONS_SQL = (
    _with(*_REGIONS)
    + """
SELECT r.IDENT, r.OBJECTID, r.NAME, r.geometry_type, s.Area_km2
FROM regions r LEFT JOIN region_shapes s ON r.IDENT = s.IDENT"""
)

EQUAL_AREA_VERTICES_SQL = (
    _with(*_REGIONS)
    + """
SELECT IDENT, CAST(pi - 1 AS INTEGER) AS part_no, CAST(ri - 1 AS INTEGER) AS ring_no,
       CAST(vi - 1 AS INTEGER) AS vertex_no, x, y
FROM projected"""
)

REGION_LABEL_POINTS_SQL = (
    _with(*_REGIONS)
    + """
SELECT r.IDENT, s.cx AS x, s.cy AS y FROM regions r LEFT JOIN region_shapes s ON r.IDENT = s.IDENT"""
)

_DENSITY = (*_CHAIN, TRANSITIONS_CTE, TRAFFIC_CTE, VERTICES_CTE)

REGION_TRAFFIC_DENSITY_SQL = (
    _with(*_DENSITY)
    + """
SELECT t.IDENT, r.OBJECTID, r.NAME, s.Area_km2, t.Total_Events, t.Entrances_Per_Hour, t.Exits_Per_Hour,
       t.Events_Per_Hour, CASE WHEN s.Area_km2 <> 0 THEN t.Events_Per_Hour / s.Area_km2 END AS Events_Per_Hour_Per_Area
FROM traffic t JOIN regions r ON t.IDENT = r.IDENT LEFT JOIN region_shapes s ON r.IDENT = s.IDENT"""
)

REGION_DENSITY_MAP_SQL = (
    _with(*_DENSITY)
    + """
SELECT t.IDENT, s.cx AS x, s.cy AS y,
       CASE WHEN s.Area_km2 <> 0 THEN t.Events_Per_Hour / s.Area_km2 END AS Events_Per_Hour_Per_Area
FROM traffic t JOIN regions r ON t.IDENT = r.IDENT LEFT JOIN region_shapes s ON r.IDENT = s.IDENT"""
)

LIVE_REGIONS_SQL = (
    _with(*_VIEW, VERTICES_CTE)
    + """
SELECT a.selected, a.IDENT, a.IDENT = a.selected AS is_selected, s.cx AS x, s.cy AS y
FROM active a JOIN selectable sel ON a.IDENT = sel.selected LEFT JOIN region_shapes s ON a.IDENT = s.IDENT"""
)

# -- raw messages and poll responses -------------------------------------------------


def _json_types(dtype: T.DataType) -> str:
    """JSON types DuckDB reports for values allowed in a column of ``dtype`` (null included)."""
    if isinstance(dtype, T.StringType):
        return "('VARCHAR', 'NULL')"
    if isinstance(dtype, T.BooleanType):
        return "('BOOLEAN', 'NULL')"
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return "('UBIGINT', 'BIGINT', 'NULL')"
    if isinstance(dtype, T.DoubleType):
        return "('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')"
    return "('ARRAY', 'NULL')"


def _fits(text: str, sql_type: str) -> str:
    """Whether a number, given as text, fits its column; null does."""
    return f"({text} IS NULL OR try_cast({text} AS {sql_type}) IS NOT NULL)"


def _field_ok(name: str, dtype: T.DataType) -> str:
    t = f"json_type(txt, '$.{name}')"
    ok = f"coalesce({t} IN {_json_types(dtype)}, true)"
    if isinstance(dtype, T.ArrayType):
        items = f"json_type(txt, '$.{name}[*]')"
        ok += f" AND coalesce(list_bool_and(list_transform({items}, lambda e: e IN ('UBIGINT', 'BIGINT', 'NULL'))), true)"
        ok += f" AND coalesce(list_bool_and(list_transform(json_extract_string(txt, '$.{name}[*]'), lambda e: {_fits('e', 'INTEGER')})), true)"
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        ok += f" AND {_fits(f"json_extract_string(txt, '$.{name}')", 'BIGINT' if isinstance(dtype, T.LongType) else 'INTEGER')}"
    return ok


def _field_value(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return f"json_extract_string(txt, '$.{name}')"
    sql_type = {
        T.LongType: "BIGINT",
        T.IntegerType: "INTEGER",
        T.DoubleType: "DOUBLE",
        T.BooleanType: "BOOLEAN",
    }.get(type(dtype), "INTEGER[]")
    return f"CAST(json_extract(txt, '$.{name}') AS {sql_type})"


_MISSING = "\n".join(
    f"         WHEN coalesce(json_type(txt, '$.{f}'), 'NULL') = 'NULL' THEN 'missing_{f}'" for f in REQUIRED_FIELDS
)

MESSAGES_CTE = f"""
raw AS (SELECT partition, "offset", key, value, try(decode(value)) AS txt FROM feed_messages),
checked AS (
  SELECT *,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
              WHEN txt IS NULL OR NOT json_valid(txt) THEN 'malformed'
              WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
              WHEN NOT ({" AND ".join(_field_ok(n, t) for n, t in STATE_FIELDS)}) THEN 'bad_type'
{_MISSING}
         END AS reason
  FROM raw
)"""

DECODED_CTE = (
    MESSAGES_CTE
    + """,
decoded AS (
  SELECT partition, "offset", reason, parse_ok, """
    + ", ".join(f"{_field_value(n, t)} AS {n}" for n, t in STATE_FIELDS)
    + """
  FROM (SELECT partition, "offset", reason, parse_ok, CASE WHEN parse_ok THEN txt END AS txt
        FROM (SELECT *, coalesce(reason IS NULL OR starts_with(reason, 'missing_'), false) AS parse_ok FROM checked))
)"""
)

DECODE_POSITION_MESSAGES_SQL = (
    _with(DECODED_CTE) + f"\nSELECT partition, \"offset\", parse_ok, {_STATE_COLS} FROM decoded"
)

CONSUME_POSITION_MESSAGES_SQL = (
    _with(DECODED_CTE)
    + f"""
SELECT {_STATE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24, last_contact ORDER BY "offset" DESC, partition DESC) AS _rn
  FROM decoded WHERE reason IS NULL)
WHERE _rn = 1"""
)

STREAM_LATEST_POSITIONS_SQL = (
    _with(DECODED_CTE)
    + """
SELECT icao24, callsign, last_contact, time_position, longitude, latitude, geo_altitude, on_ground, true_track
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY icao24 ORDER BY last_contact DESC, "offset" DESC, partition DESC) AS _rn
  FROM decoded WHERE reason IS NULL)
WHERE _rn = 1"""
)

QUARANTINE_BAD_MESSAGES_SQL = (
    _with(MESSAGES_CTE)
    + "\nSELECT partition, \"offset\", try(decode(key)) AS key_text, reason FROM checked WHERE reason IS NOT NULL"
)


def _text_value(i: int, dtype: T.DataType) -> str:
    v = f"vec[{i + 1}]"
    if isinstance(dtype, T.StringType):
        return v
    if isinstance(dtype, T.BooleanType):
        return f"CASE {v} WHEN 'true' THEN true WHEN 'false' THEN false END"
    sql_type = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE"}.get(type(dtype), "INTEGER[]")
    return f"TRY_CAST({v} AS {sql_type})"


SNAPSHOT_STATES_CTE = (
    """
entries AS (
  SELECT source_file, response_time, CAST(i - 1 AS INTEGER) AS state_index, states[i] AS vec
  FROM (SELECT source_file, response_time, states, unnest(generate_series(1, len(states))) AS i
        FROM feed_snapshots WHERE states IS NOT NULL AND len(states) > 0)
),
typed AS (
  SELECT source_file, response_time, state_index, encode('ICAO_' || coalesce(vec[1], 'None')) AS key, """
    + ", ".join(f"{_text_value(i, t)} AS {n}" for i, (n, t) in enumerate(STATE_FIELDS))
    + """
  FROM entries
)"""
)

PRODUCE_POSITION_MESSAGES_SQL = (
    _with(SNAPSHOT_STATES_CTE) + f"\nSELECT source_file, state_index, key, {_STATE_COLS} FROM typed"
)

INGEST_SNAPSHOT_FILES_SQL = (
    _with(SNAPSHOT_STATES_CTE)
    + f"""
SELECT {_STATE_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY icao24, last_contact ORDER BY response_time DESC, source_file DESC, state_index DESC) AS _rn
  FROM typed WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL AND on_ground IS NOT NULL AND spi IS NOT NULL)
WHERE _rn = 1"""
)

STATES_WITHIN_BBOX_SQL = (
    _with(SNAPSHOT_STATES_CTE)
    + """
SELECT source_file, state_index, icao24, longitude, latitude FROM typed
WHERE NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN 24.5 AND 49 AND longitude BETWEEN -125 AND -66.9"""
)

COMPACT_STATE_TABLE_SQL = (
    _with(CURRENT_STATES_CTE)
    + "\nSELECT *, DATE '1970-01-01' + CAST(floor(last_contact / 86400) AS INTEGER) AS day FROM current_states"
)

STREAM_ENRICH_POSITIONS_SQL = ENRICH_POSITIONS_SQL

STREAM_REGION_TRANSITIONS_SQL = (
    _with(*_CHAIN, TRANSITIONS_CTE.replace("FROM enriched)", "FROM enriched WHERE time_position IS NOT NULL)"))
    + "\nSELECT * FROM transitions"
)

STREAM_REGION_TRAFFIC_COUNTS_SQL = (
    _with(*_CHAIN, TRANSITIONS_CTE.replace("FROM enriched)", "FROM enriched WHERE time_position IS NOT NULL)"))
    + """
, ends AS (
  SELECT IDENT_new AS IDENT, 1 AS ent, 0 AS ex FROM transitions
  UNION ALL SELECT IDENT_prev AS IDENT, 0 AS ent, 1 AS ex FROM transitions
)
SELECT IDENT, sum(ent)::BIGINT AS entrances, sum(ex)::BIGINT AS exits, (sum(ent) + sum(ex))::BIGINT AS total
FROM ends GROUP BY IDENT"""
)

_EARTH = 6371008.8


def _metres(x1: str, y1: str, x2: str, y2: str) -> str:
    h = (
        f"(pow(sin(radians({y2} - {y1}) / 2), 2)"
        f" + pow(sin(radians({x2} - {x1}) / 2), 2) * cos(radians({y1})) * cos(radians({y2})))"
    )
    return f"2 * {_EARTH} * atan2(sqrt{h}, sqrt(abs(1 - {h})))"


_PLACED = "longitude IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)"

# Counts aircraft at every second at which one comes in or an hour begins.
REGION_PEAK_LOAD_SQL = (
    REGION_VISITS_SQL.replace("SELECT icao24, CAST(visit_no", ", visits AS (\nSELECT icao24, CAST(visit_no")
    + """ HAVING min(time_position) IS NOT NULL),
moments AS (
  SELECT IDENT, first_time AS t FROM visits
  UNION SELECT IDENT, unnest(generate_series(first_time - first_time % 3600 + 3600, last_time, 3600)) FROM visits),
loads AS (
  SELECT m.IDENT, m.t, count(DISTINCT v.icao24) AS n
  FROM moments m JOIN visits v ON v.IDENT = m.IDENT AND m.t BETWEEN v.first_time AND v.last_time GROUP BY ALL)
SELECT IDENT, make_timestamp((t - t % 3600) * 1000000) AS hour, max(n) AS peak_aircraft,
       arg_min(t, (-n, t)) AS peak_time
FROM loads GROUP BY ALL"""
)

AIRCRAFT_FLIGHTS_SQL = (
    _with(*_CHAIN)
    + f"""
, timed AS (
  SELECT *, lag(on_ground) OVER w AS ground_before, lead(on_ground) OVER w AS ground_after,
         time_position - lag(time_position) OVER w AS step
  FROM enriched WHERE time_position IS NOT NULL
  WINDOW w AS (PARTITION BY icao24 ORDER BY time_position, last_contact, IDENT)),
airborne AS (
  SELECT *, sum(CASE WHEN ground_before IS NULL OR ground_before OR step > 1800 THEN 1 ELSE 0 END) OVER (
    PARTITION BY icao24 ORDER BY time_position, last_contact, IDENT) AS flight_no
  FROM timed WHERE NOT on_ground),
named AS (
  SELECT *, lag(IDENT) OVER (PARTITION BY icao24, flight_no ORDER BY time_position, last_contact, IDENT) AS ident_before
  FROM airborne),
legs AS (
  SELECT icao24, flight_no, {_metres("lag(longitude) OVER w", "lag(latitude) OVER w", "longitude", "latitude")} AS leg
  FROM airborne WHERE {_PLACED}
  WINDOW w AS (PARTITION BY icao24, flight_no ORDER BY time_position, last_contact, IDENT)),
lengths AS (SELECT icao24, flight_no, sum(leg) AS metres FROM legs GROUP BY ALL)
SELECT icao24, CAST(flight_no AS INTEGER) AS flight_no,
       last(callsign ORDER BY time_position, last_contact, IDENT) FILTER (WHERE regexp_matches(callsign, '\\S')) AS callsign,
       min(time_position) AS start_time, max(time_position) AS end_time,
       bool_or(coalesce(ground_before, false)) AS took_off, bool_or(coalesce(ground_after, false)) AS landed,
       list(IDENT ORDER BY time_position, last_contact, IDENT) FILTER (WHERE IDENT IS DISTINCT FROM ident_before) AS regions,
       coalesce(any_value(metres), 0) / 1000 AS distance_km
FROM named LEFT JOIN lengths USING (icao24, flight_no) GROUP BY icao24, flight_no"""
)

IMPLAUSIBLE_POSITION_JUMPS_SQL = (
    _with(*_CHAIN)
    + f"""
, steps AS (
  SELECT icao24, IDENT <> lag(IDENT) OVER w AS moved,
         {_metres("lag(longitude) OVER w", "lag(latitude) OVER w", "longitude", "latitude")}
           > 500 * (time_position - lag(time_position) OVER w + 1) AS jumped
  FROM enriched WHERE time_position IS NOT NULL AND {_PLACED}
  WINDOW w AS (PARTITION BY icao24 ORDER BY time_position, last_contact, IDENT))
SELECT icao24, count(*) AS n_reports, count(*) FILTER (WHERE jumped) AS n_jumps,
       count(*) FILTER (WHERE moved) AS n_moves, count(*) FILTER (WHERE jumped AND moved) AS n_jump_moves
FROM steps GROUP BY icao24 HAVING n_jumps > 0"""
)

CLOSE_ENCOUNTERS_SQL = (
    _with(CURRENT_STATES_CTE)
    + f"""
, fixes AS (
  SELECT * FROM current_states
  WHERE NOT on_ground AND time_position IS NOT NULL AND geo_altitude IS NOT NULL AND NOT isnan(geo_altitude) AND {_PLACED}),
pairs AS (
  SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, a.time_position AS ta, b.time_position AS tb,
         {_metres("a.longitude", "a.latitude", "b.longitude", "b.latitude")} AS metres
  FROM fixes a JOIN fixes b ON a.icao24 < b.icao24 AND b.time_position BETWEEN a.time_position - 10 AND a.time_position + 10
    AND abs(a.geo_altitude - b.geo_altitude) < 304.8)
SELECT icao24_a, icao24_b, count(*) AS n_meetings, min(least(ta, tb)) AS first_time, max(greatest(ta, tb)) AS last_time,
       min(metres) AS min_distance_m
FROM pairs WHERE metres < 9260 GROUP BY ALL"""
)

STREAM_EMERGENCY_ALERTS_SQL = (
    _with(DECODED_CTE, FEATURES_CTE, DECISIONS_CTE, EDGES_CTE)
    + """
, sent AS (SELECT * FROM decoded WHERE reason IS NULL AND squawk IN ('7500', '7600', '7700')),
spans AS (
  SELECT icao24, squawk, min(last_contact) AS first_contact, count(DISTINCT last_contact) AS n_reports
  FROM sent GROUP BY ALL),
current_states AS (
  SELECT * FROM sent
  QUALIFY row_number() OVER (PARTITION BY icao24, squawk ORDER BY last_contact DESC, "offset" DESC, partition DESC) = 1),"""
    + ENRICHED_CTE.replace("icao24, last_contact", "icao24, squawk, last_contact")
    .replace("p.icao24, p.last_contact", "p.icao24, p.squawk, p.last_contact")
    .replace("s.last_contact = i.last_contact", "s.last_contact = i.last_contact AND s.squawk = i.squawk")
    + """
SELECT icao24, squawk, any_value(first_contact) AS first_contact, any_value(last_contact) AS last_contact,
       any_value(n_reports) AS n_reports, any_value(callsign) AS callsign, any_value(longitude) AS longitude,
       any_value(latitude) AS latitude, min(IDENT) AS IDENT
FROM enriched JOIN spans USING (icao24, squawk) GROUP BY icao24, squawk"""
)
