"""Schemas, column names and default constants of the position pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of a state vector, in wire order, with their Spark types.
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.ArrayType(T.IntegerType())),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.IntegerType()),
]

STATE_COLUMNS: list[str] = [name for name, _ in STATE_FIELDS]
STATE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STATE_FIELDS])

# A report is stored only when these fields are present.
REQUIRED_FIELDS: list[str] = ["icao24", "last_contact", "on_ground", "spi"]

# Landed table: the state vector plus where and when the message was landed.
LANDED_SCHEMA = T.StructType(
    STATE_SCHEMA.fields
    + [
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

# Raw log records as a broker hands them over.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Landed poll responses: one inner array of JSON texts per aircraft.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("response_time", T.LongType(), True),
        T.StructField("states", T.ArrayType(T.ArrayType(T.StringType())), True),
    ]
)

# Region features as delivered: properties map and GeoJSON geometry text.
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("feature_index", T.LongType(), True),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType(), True),
                    T.StructField("coordinates", T.StringType(), True),
                ]
            ),
            True,
        ),
    ]
)

# Geometry as nested arrays: polygons -> rings -> vertices; ring 0 is the shell.
VERTEX_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POLYGONS_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX_TYPE)))

# Label of reports that fall in no region.
OUTSIDE = "Outside National Airspace"

# The twenty centre regions of the delivered region collection (allow-list, exact text).
DEFAULT_IDENTS: list[str] = [
    "QWA", "QWB", "QWC", "QWD", "QLB", "QLC", "QLD", "QLE", "QMC", "QMD",
    "QME", "QMF", "QRD", "QRE", "QRF", "QRG", "QEA", "QEB", "QNP", "QEH",
]

# Regions delivered as a whole plus sub-sectors: keep only the feature with this OBJECTID.
DEFAULT_PINS: dict[str, str] = {"QNP": "300"}

# Feed request box: latitude 24.5 to 49 N, longitude 125 to 66.9 W.
FEED_BOX = {"lat_min": 24.5, "lat_max": 49.0, "lon_min": -125.0, "lon_max": -66.9}

# Status of an aircraft in the region viewer, and its display colour.
STATUS_COLORS: list[tuple[str, str]] = [
    ("Entered", "#00FF00"),
    ("Exited", "#FF4444"),
    ("Neither", "#CCCCCC"),
]

MESSAGE_KEY_PREFIX = "ICAO_"
