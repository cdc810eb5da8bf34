"""Table schemas, field lists and the thresholds the analyses share."""

from __future__ import annotations

from pyspark.sql import types as T

# Event classes that denote an aircraft pass; all other labels are other noise.
AIRCRAFT_LABELS = (21, 32, 33, 34)

# The 24 fields of one feed event, in the order the feed lists them.
FEED_FIELDS = (
    ("time", T.LongType()),
    ("location_short", T.StringType()),
    ("location_long", T.StringType()),
    ("duration", T.DoubleType()),
    ("SEL", T.DoubleType()),
    ("SELd", T.DoubleType()),
    ("SELe", T.DoubleType()),
    ("SELn", T.DoubleType()),
    ("SELden", T.DoubleType()),
    ("SEL_dB", T.DoubleType()),
    ("lasmax_dB", T.DoubleType()),
    ("callsign", T.StringType()),
    ("type", T.StringType()),
    ("altitude", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("winddirection", T.DoubleType()),
    ("windspeed", T.DoubleType()),
    ("label", T.IntegerType()),
    ("hex_s", T.StringType()),
    ("registration", T.StringType()),
    ("icao_type", T.StringType()),
    ("serial", T.StringType()),
    ("operator", T.StringType()),
    ("tags", T.StringType()),
)
FEED_FIELD_NAMES = tuple(name for name, _ in FEED_FIELDS)

NOISE_EVENTS = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_FIELDS]
    + [T.StructField("fetched_at", T.TimestampType(), True)]
)

FEED_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("area", T.StringType(), True),
        T.StructField("window_start", T.LongType(), True),
        T.StructField("window_end", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

FLEET_REGISTER = T.StructType(
    [T.StructField("sheet_row", T.LongType(), True)]
    + [
        T.StructField(n, T.StringType(), True)
        for n in (
            "operator_name", "operator_icao", "country", "aircraft_family", "icao_type",
            "aircraft_model", "registration", "serial_number", "line_number", "first_flight",
            "delivery_date", "status", "engines", "seat_capacity",
        )
    ]
)

WEATHER_COLUMNS = ("DDVEC", "FHVEC", "FG", "FHX", "TG", "TN", "TX", "SQ", "DR", "RH", "PG", "UG")
WEATHER_DAILY = T.StructType(
    [T.StructField("YYYYMMDD", T.IntegerType(), True), T.StructField("STN", T.IntegerType(), True)]
    + [T.StructField(n, T.DoubleType(), True) for n in WEATHER_COLUMNS]
)

STATIONS = T.StructType(
    [
        T.StructField("location_long", T.StringType(), True),
        T.StructField("location_short", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("area", T.StringType(), True),
    ]
)

WORKBOOKS = T.StructType(
    [
        T.StructField("workbook_id", T.LongType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

SCHEMAS = {
    "noise_events": NOISE_EVENTS,
    "feed_responses": FEED_RESPONSES,
    "fleet_register": FLEET_REGISTER,
    "weather_daily": WEATHER_DAILY,
    "stations": STATIONS,
    "workbooks": WORKBOOKS,
}

# Default analysis windows, as UTC dates [start, end).
SHORT_WINDOW = ("2025-03-01", "2025-03-03")
WEATHER_WINDOW = ("2025-01-01", "2025-03-23")
FULL_WINDOW = ("2025-01-01", "2025-04-01")

# Dashboard cleaning ranges, inclusive at both ends.
DASHBOARD_ALTITUDE = (100.0, 4000.0)
DASHBOARD_LEVEL = (50.0, 100.0)
EXPLORATION_ALTITUDE = (500.0, 40000.0)
EXPLORATION_TRIM = (0.01, 0.99)

# The eight columns of the altitude/level exploration and the ten of the dashboard.
EXPLORATION_COLUMNS = (
    "time", "location_long", "altitude", "SEL_dB", "distance", "callsign", "icao_type", "operator",
)
DASHBOARD_COLUMNS = (
    "time", "location_long", "location_short", "altitude", "SEL_dB", "distance", "callsign",
    "icao_type", "operator", "type",
)

# The airport's weather station.
AIRPORT_WEATHER_STATION = 240

# Seconds between two events of one aircraft beyond which it is taken to have come back.
OVERFLIGHT_GAP = 600

# Minimum number of events for an aircraft type to be ranked or offered as a choice.
RANKING_MIN_COUNT = 10
CHOICE_MIN_COUNT = 20
TIMELINE_RESOLUTIONS = (15, 30, 60)

# Header text that recurs among the fleet register's data rows.
FLEET_HEADER_MARKER = "AIRCRAFT ICAO CODE"
