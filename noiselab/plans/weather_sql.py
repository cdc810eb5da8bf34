"""Reference SQL (DuckDB dialect) for the weather analyses with default parameters.

The default window is 2025-01-01 (1735689600) up to 2025-03-23 (1742688000).
"""

STATION_DAILY_NOISE_SQL = """
SELECT CAST(make_timestamp((time - time % 86400) * 1000000) AS DATE) AS date, location_long AS station,
       avg(SEL_dB) AS sel_db, count(*) AS events, count(SEL_dB) AS measured
FROM noise_events
WHERE label IN (21, 32, 33, 34) AND time >= 1735689600 AND time < 1742688000 AND location_long IS NOT NULL
GROUP BY 1, 2
"""

LOAD_WEATHER_SHEET_SQL = """
SELECT CAST(strptime(CAST(YYYYMMDD AS VARCHAR), '%Y%m%d') AS DATE) AS date, STN, DDVEC, FHVEC, FG, FHX, TG, TN,
       TX, SQ, DR, RH, PG, UG
FROM weather_daily
"""

DAILY_NOISE_WEATHER_SQL = f"""
WITH d AS ({STATION_DAILY_NOISE_SQL}), w AS ({LOAD_WEATHER_SHEET_SQL})
SELECT d.date, d.station, d.sel_db, w.STN, w.DDVEC, w.FHVEC, w.FG, w.FHX, w.TG, w.TN, w.TX, w.SQ, w.DR,
       CASE WHEN w.RH IS NULL OR isnan(w.RH) OR w.RH < 0 THEN 0.0 ELSE w.RH END AS RH, w.PG, w.UG
FROM d JOIN w ON d.date = w.date
"""

_PER_DAY = f"""
SELECT date, station, max(sel_db) AS sel_db FROM ({DAILY_NOISE_WEATHER_SQL}) j GROUP BY date, station
"""

STATION_SNAPSHOT_SQL = f"""
WITH d AS ({_PER_DAY})
SELECT s.location_long, s.latitude, s.longitude, round_even(d.sel_db * 100, 0) / 100 AS sel_db,
       d.station IS NOT NULL AS has_data, CASE WHEN d.station IS NOT NULL THEN 'red' ELSE 'gray' END AS status
FROM stations s LEFT JOIN (SELECT * FROM d WHERE date = DATE '2025-03-01') d ON s.location_long = d.station
"""

STATION_SNAPSHOT_ALL_DAYS_SQL = f"""
WITH d AS ({_PER_DAY}), days AS (SELECT DISTINCT date FROM d)
SELECT days.date, s.location_long, s.latitude, s.longitude, round_even(d.sel_db * 100, 0) / 100 AS sel_db,
       d.station IS NOT NULL AS has_data, CASE WHEN d.station IS NOT NULL THEN 'red' ELSE 'gray' END AS status
FROM days CROSS JOIN stations s
LEFT JOIN d ON d.date = days.date AND d.station = s.location_long
"""

WEATHER_SCATTER_SQL = f"SELECT station, date, FG AS value, sel_db FROM ({DAILY_NOISE_WEATHER_SQL}) j"


def _corr(v: str) -> str:
    both = f"sel_db IS NOT NULL AND {v} IS NOT NULL"
    return f"""
    SELECT station, '{v}' AS variable,
           CASE WHEN count(*) FILTER (WHERE {both}) >= 2
                 AND var_pop(CASE WHEN {both} THEN sel_db END) > 0
                 AND var_pop(CASE WHEN {both} THEN {v} END) > 0
                THEN covar_pop(CASE WHEN {both} THEN sel_db END, CASE WHEN {both} THEN {v} END)
                     / sqrt(var_pop(CASE WHEN {both} THEN sel_db END) * var_pop(CASE WHEN {both} THEN {v} END))
           END AS correlation,
           count(*) FILTER (WHERE {both}) AS n
    FROM j GROUP BY station
    """


WEATHER_NOISE_CORRELATION_SQL = f"""
WITH j AS ({DAILY_NOISE_WEATHER_SQL})
{_corr('FG')} UNION ALL {_corr('RH')} UNION ALL {_corr('DDVEC')}
"""

WEATHER_GAPS_SQL = f"""
WITH w AS ({LOAD_WEATHER_SHEET_SQL}),
cal AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-03-22', INTERVAL 1 DAY)) AS DATE) AS date),
per AS (SELECT date, count(*) AS n, count(DISTINCT w) AS k FROM w GROUP BY date)
SELECT cal.date,
       CASE WHEN per.n IS NULL THEN 'missing' WHEN per.k > 1 THEN 'conflicting' ELSE 'repeated' END AS issue,
       coalesce(per.n, 0) AS weather_rows
FROM cal LEFT JOIN per ON cal.date = per.date
WHERE per.n IS NULL OR per.n >= 2
"""

STATION_COVERAGE_GAPS_SQL = """
WITH cal AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-03-22', INTERVAL 1 DAY)) AS DATE) AS date),
heard AS (
  SELECT DISTINCT location_long, CAST(make_timestamp((time - time % 86400) * 1000000) AS DATE) AS date
  FROM noise_events WHERE label IN (21, 32, 33, 34) AND time >= 1735689600 AND time < 1742688000
)
SELECT s.location_long, cal.date FROM stations s CROSS JOIN cal
WHERE NOT EXISTS (SELECT 1 FROM heard h WHERE h.location_long = s.location_long AND h.date = cal.date)
"""

REFERENCE_SQL = {
    "station_daily_noise": STATION_DAILY_NOISE_SQL,
    "load_weather_sheet": LOAD_WEATHER_SHEET_SQL,
    "daily_noise_weather": DAILY_NOISE_WEATHER_SQL,
    "station_snapshot": STATION_SNAPSHOT_SQL,
    "station_snapshot_all_days": STATION_SNAPSHOT_ALL_DAYS_SQL,
    "weather_scatter": WEATHER_SCATTER_SQL,
    "weather_noise_correlation": WEATHER_NOISE_CORRELATION_SQL,
    "weather_gaps": WEATHER_GAPS_SQL,
    "station_coverage_gaps": STATION_COVERAGE_GAPS_SQL,
}
