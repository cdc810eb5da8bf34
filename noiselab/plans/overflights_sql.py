"""DuckDB reference SQL for the overflights."""

OVERFLIGHTS_SQL = """
WITH e AS (
  SELECT DISTINCT * EXCLUDE (fetched_at) FROM noise_events
  WHERE label IN (21, 32, 33, 34) AND time IS NOT NULL AND hex_s IS NOT NULL
), s AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY hex_s ORDER BY time) <= 600 THEN 0 ELSE 1 END AS new
  FROM e
), f AS (
  SELECT *, sum(new) OVER (PARTITION BY hex_s ORDER BY time RANGE UNBOUNDED PRECEDING) AS flight FROM s
)
SELECT hex_s, make_timestamp(min(time) * 1000000) AS start_time, make_timestamp(max(time) * 1000000) AS end_time,
       count(*) AS events, count(DISTINCT location_long) AS stations, max(SEL_dB) AS max_sel_db,
       first(location_long ORDER BY SEL_dB DESC, location_long)
         FILTER (SEL_dB IS NOT NULL AND location_long IS NOT NULL) AS loudest_station
FROM f GROUP BY hex_s, flight
"""

REFERENCE_SQL = {"overflights": OVERFLIGHTS_SQL}
