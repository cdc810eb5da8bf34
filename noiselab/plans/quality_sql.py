"""Reference SQL (DuckDB dialect) for the store checks and summaries."""

from noiselab.schemas import FEED_FIELD_NAMES, NOISE_EVENTS

_FIELDS = ", ".join(FEED_FIELD_NAMES)

DISTINCT_EVENTS_SQL = f"""
SELECT {_FIELDS}, min(fetched_at) AS first_fetched_at, count(*) AS copies
FROM noise_events GROUP BY ALL
"""

EVENT_VALUE_BOUNDS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"count({c}) AS non_null FROM noise_events"
    for c in ("time", "altitude", "SEL_dB")
)

PROFILE_EVENT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null, count(*) AS rows FROM noise_events"
    for i, f in enumerate(NOISE_EVENTS.fields)
)

UNKNOWN_STATION_EVENTS_SQL = """
SELECT location_long, location_short, count(*) AS events,
       make_timestamp(min(time) * 1000000) AS first_time, make_timestamp(max(time) * 1000000) AS last_time
FROM noise_events
WHERE location_long IS NULL OR location_long NOT IN (SELECT location_long FROM stations)
GROUP BY location_long, location_short
"""

STATION_DIRECTORY_SQL = """
SELECT e.location_long, e.location_short, s.latitude, s.longitude, count(*) AS events
FROM noise_events e LEFT JOIN stations s ON e.location_long = s.location_long
WHERE e.location_long IS NOT NULL AND e.location_short IS NOT NULL
GROUP BY e.location_long, e.location_short, s.latitude, s.longitude
"""

EVENT_QUALITY_REPORT_SQL = f"""
WITH e AS (
  SELECT *, CAST(make_timestamp((time - time % 86400) * 1000000) AS DATE) AS event_date FROM noise_events
),
d AS (SELECT event_date, count(*) AS k FROM (SELECT DISTINCT event_date, {_FIELDS} FROM e) x GROUP BY event_date)
SELECT e.event_date, count(*) AS rows,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN (21, 32, 33, 34)) AS not_aircraft,
       count(*) FILTER (WHERE SEL_dB IS NULL) AS null_sel_db,
       count(*) FILTER (WHERE SEL_dB IS NOT NULL AND NOT (SEL_dB BETWEEN 50 AND 100)) AS sel_db_out_of_range,
       count(*) FILTER (WHERE altitude IS NULL) AS null_altitude,
       count(*) FILTER (WHERE altitude IS NOT NULL AND NOT (altitude BETWEEN 100 AND 4000)) AS altitude_out_of_range,
       count(*) FILTER (WHERE location_long IS NULL
                        OR location_long NOT IN (SELECT location_long FROM stations)) AS unknown_station,
       count(*) - any_value(d.k) AS repeat_rows
FROM e JOIN d ON e.event_date IS NOT DISTINCT FROM d.event_date
GROUP BY e.event_date
"""

REFERENCE_SQL = {
    "distinct_events": DISTINCT_EVENTS_SQL,
    "event_value_bounds": EVENT_VALUE_BOUNDS_SQL,
    "profile_event_columns": PROFILE_EVENT_COLUMNS_SQL,
    "unknown_station_events": UNKNOWN_STATION_EVENTS_SQL,
    "station_directory": STATION_DIRECTORY_SQL,
    "event_quality_report": EVENT_QUALITY_REPORT_SQL,
}
