"""Reference SQL (DuckDB dialect) for the dashboard analyses with default parameters.

Each constant states what the analysis of the same name in
:mod:`noiselab.plans.dashboard` returns, over views named like the stored
tables. The tests run both and compare the results. Window bounds are the UTC
midnights of the defaults in epoch seconds: 2025-03-01 is 1740787200,
2025-03-03 is 1740960000, 2025-01-01 is 1735689600, 2025-04-01 is 1743465600.
"""


def dashboard_rows_sql(start: int = 1740787200, end: int = 1740960000) -> str:
    """Complete aircraft events within the fixed ranges and the default altitude range."""
    return f"""
    WITH fixed AS (
      SELECT time, location_long, location_short, altitude, SEL_dB, distance, callsign, icao_type,
             operator, type
      FROM noise_events
      WHERE label IN (21, 32, 33, 34) AND time >= {start} AND time < {end}
        AND location_long IS NOT NULL AND location_short IS NOT NULL AND altitude IS NOT NULL
        AND SEL_dB IS NOT NULL AND distance IS NOT NULL AND callsign IS NOT NULL
        AND icao_type IS NOT NULL AND operator IS NOT NULL AND type IS NOT NULL
        AND altitude BETWEEN 100 AND 4000 AND SEL_dB BETWEEN 50 AND 100
    ), bounds AS (
      SELECT trunc(min(altitude)) AS lo, trunc(max(altitude)) AS hi FROM fixed
    )
    SELECT fixed.* FROM fixed, bounds WHERE fixed.altitude BETWEEN bounds.lo AND bounds.hi
    """


ROWS = dashboard_rows_sql()

DASHBOARD_BASE_SQL = f"""
WITH r AS ({ROWS})
SELECT make_timestamp(r.time * 1000000) AS time, r.location_long, r.location_short, r.altitude, r.SEL_dB,
       r.distance, r.callsign, r.icao_type, r.operator, r.type, s.latitude, s.longitude
FROM r LEFT JOIN stations s ON r.location_long = s.location_long
"""

NOISE_HEATMAP_SQL = f"""
WITH r AS ({ROWS})
SELECT r.location_long, r.location_short, s.latitude, s.longitude, sum(r.SEL_dB) AS weight,
       count(*) AS events
FROM r LEFT JOIN stations s ON r.location_long = s.location_long
GROUP BY r.location_long, r.location_short, s.latitude, s.longitude
"""

STATION_NOISE_SQL = f"""
WITH r AS ({ROWS})
SELECT r.location_long, r.location_short, avg(r.SEL_dB) AS mean_sel_db, count(*) AS events,
       s.latitude, s.longitude, (avg(r.SEL_dB) - 50) * 15 AS radius
FROM r LEFT JOIN stations s ON r.location_long = s.location_long
GROUP BY r.location_long, r.location_short, s.latitude, s.longitude
"""

_RANKED = f"""
WITH r AS ({ROWS}), stats AS (
  SELECT type || ' (' || icao_type || ')' AS aircraft, avg(SEL_dB) AS mean_sel_db, count(*) AS events
  FROM r GROUP BY 1 HAVING count(*) >= 10
)
SELECT aircraft, mean_sel_db, events,
       CAST(row_number() OVER (ORDER BY mean_sel_db, aircraft) - 1 AS INTEGER) AS rank
FROM stats
"""

AIRCRAFT_RANKING_SQL = _RANKED

AIRCRAFT_RANKING_BY_STATION_SQL = f"""
WITH r AS ({ROWS}), stats AS (
  SELECT location_long, type || ' (' || icao_type || ')' AS aircraft, avg(SEL_dB) AS mean_sel_db,
         count(*) AS events
  FROM r GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT location_long, aircraft, mean_sel_db, events,
       CAST(row_number() OVER (PARTITION BY location_long ORDER BY mean_sel_db, aircraft) - 1 AS INTEGER) AS rank
FROM stats
"""

QUIETEST_TYPES_SQL = f"""
WITH ranked AS ({_RANKED})
SELECT CAST(rank AS INTEGER) AS position, aircraft, mean_sel_db, events FROM ranked WHERE rank < 5
"""

LOUDEST_TYPES_SQL = f"""
WITH ranked AS ({_RANKED}), top AS (
  SELECT * FROM ranked ORDER BY mean_sel_db DESC, aircraft DESC LIMIT 5
)
SELECT CAST(row_number() OVER (ORDER BY mean_sel_db, aircraft) - 1 AS INTEGER) AS position,
       aircraft, mean_sel_db, events
FROM top
"""

NOISE_TIMELINE_SQL = f"""
WITH r AS ({ROWS})
SELECT make_timestamp((time - (time % 900)) * 1000000) AS bucket_start, avg(SEL_dB) AS mean_sel_db,
       count(*) AS events
FROM r GROUP BY 1
"""

NOISE_TIMELINE_ALL_CHOICES_SQL = f"""
WITH r AS ({ROWS}),
choice AS (SELECT type FROM r GROUP BY type HAVING count(*) >= 20),
res AS (SELECT unnest([15, 30, 60]) AS m),
st AS (SELECT NULL AS station UNION ALL SELECT DISTINCT location_long FROM r),
ac AS (SELECT NULL AS aircraft UNION ALL SELECT type FROM choice)
SELECT st.station, ac.aircraft, CAST(res.m AS INTEGER) AS resolution_minutes,
       make_timestamp((r.time - (r.time % (res.m * 60))) * 1000000) AS bucket_start,
       avg(r.SEL_dB) AS mean_sel_db, count(*) AS events
FROM r, res, st, ac
WHERE (st.station IS NULL OR r.location_long = st.station)
  AND (ac.aircraft IS NULL OR r.type = ac.aircraft)
GROUP BY 1, 2, 3, 4
"""

TIMELINE_CHOICES_SQL = f"""
WITH r AS ({ROWS})
SELECT 'station' AS kind, location_long AS value, count(*) AS events, location_long AS display
FROM r GROUP BY location_long
UNION ALL
SELECT 'aircraft', type, count(*), type || ' (' || CAST(count(*) AS VARCHAR) || ')'
FROM r GROUP BY type HAVING count(*) >= 20
"""

HOURLY_NOISE_PROFILE_SQL = f"""
WITH r AS ({dashboard_rows_sql(1735689600, 1743465600)})
SELECT location_long, CAST((time % 86400) // 3600 AS INTEGER) AS hour, avg(SEL_dB) AS mean_sel_db,
       count(*) AS events
FROM r GROUP BY 1, 2
"""

FREQUENT_AIRCRAFT_TYPES_SQL = """
WITH c AS (
  SELECT type, count(*) AS events FROM noise_events
  WHERE label IN (21, 32, 33, 34) AND time >= 1735689600 AND time < 1743465600 AND type IS NOT NULL
  GROUP BY type HAVING count(*) >= 20
)
SELECT type, events, CAST(row_number() OVER (ORDER BY events DESC, type) - 1 AS INTEGER) AS rank FROM c
"""

REFERENCE_SQL = {
    "dashboard_base": DASHBOARD_BASE_SQL,
    "noise_heatmap": NOISE_HEATMAP_SQL,
    "station_noise": STATION_NOISE_SQL,
    "aircraft_ranking": AIRCRAFT_RANKING_SQL,
    "aircraft_ranking_by_station": AIRCRAFT_RANKING_BY_STATION_SQL,
    "quietest_types": QUIETEST_TYPES_SQL,
    "loudest_types": LOUDEST_TYPES_SQL,
    "noise_timeline": NOISE_TIMELINE_SQL,
    "noise_timeline_all_choices": NOISE_TIMELINE_ALL_CHOICES_SQL,
    "timeline_choices": TIMELINE_CHOICES_SQL,
    "hourly_noise_profile": HOURLY_NOISE_PROFILE_SQL,
    "frequent_aircraft_types": FREQUENT_AIRCRAFT_TYPES_SQL,
}
