"""Reference SQL (DuckDB dialect) for the exploration analyses with default parameters.

The default window is 2025-03-01 (1740787200) up to 2025-03-03 (1740960000).
"""

_WINDOW = """
SELECT time, location_long, altitude, SEL_dB, distance, callsign, icao_type, operator
FROM noise_events
WHERE label IN (21, 32, 33, 34) AND time >= 1740787200 AND time < 1740960000
"""

_DISTINCT = f"SELECT DISTINCT * FROM ({_WINDOW}) w WHERE altitude IS NOT NULL AND SEL_dB IS NOT NULL"

_CUTS = f"SELECT quantile_cont(SEL_dB, 0.01) AS lo, quantile_cont(SEL_dB, 0.99) AS hi FROM ({_DISTINCT}) d"

EXPLORATION_SET_SQL = f"""
WITH d AS ({_DISTINCT}), q AS ({_CUTS})
SELECT make_timestamp(d.time * 1000000) AS time, d.location_long, d.altitude, d.SEL_dB, d.distance, d.callsign,
       d.icao_type, d.operator
FROM d, q
WHERE d.SEL_dB BETWEEN q.lo AND q.hi AND d.altitude BETWEEN 500 AND 40000
"""

EXPLORATION_QUARTILES_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS prob,
       unnest(coalesce(quantile_cont({c}, [0.0, 0.25, 0.5, 0.75, 1.0]), [NULL, NULL, NULL, NULL, NULL])) AS value,
       count({c}) AS non_null
FROM ({EXPLORATION_SET_SQL}) e
""" for c in ("altitude", "SEL_dB", "distance"))

EXPLORATION_CUT_POINTS_SQL = f"""
WITH w AS ({_WINDOW}), d AS ({_DISTINCT}), q AS ({_CUTS}),
t AS (SELECT d.* FROM d, q WHERE d.SEL_dB BETWEEN q.lo AND q.hi)
SELECT (SELECT count(*) FROM w) AS rows_in_window,
       (SELECT count(*) FROM w WHERE altitude IS NOT NULL AND SEL_dB IS NOT NULL) AS rows_complete,
       (SELECT count(*) FROM d) AS rows_distinct,
       (SELECT lo FROM q) AS p01, (SELECT hi FROM q) AS p99,
       (SELECT count(*) FROM t) AS rows_trimmed,
       (SELECT count(*) FROM t WHERE altitude BETWEEN 500 AND 40000) AS rows_out
"""


def _fit(x: str, y: str, varying_y: bool = False) -> str:
    ok = f"count(*) >= 2 AND var_pop({x}) > 0" + (f" AND var_pop({y}) > 0" if varying_y else "")
    return (f"CASE WHEN {ok} THEN covar_pop({x}, {y}) / var_pop({x}) END AS slope, "
            f"CASE WHEN {ok} THEN avg({y}) - covar_pop({x}, {y}) / var_pop({x}) * avg({x}) END AS intercept, "
            f"count(*) AS n")


ALTITUDE_TREND_SQL = f"SELECT {_fit('altitude', 'SEL_dB')} FROM ({_DISTINCT}) d"

LEVEL_QUANTILES_SQL = """
WITH q AS (
  SELECT quantile_cont(SEL_dB, [0.01, 0.99]) AS v FROM noise_events
  WHERE label IN (21, 32, 33, 34) AND SEL_dB IS NOT NULL
)
SELECT unnest([0.01, 0.99]) AS prob, unnest(v) AS value FROM q
"""

_FIT_ROWS = """
FROM noise_events
WHERE label IN (21, 32, 33, 34) AND {key} IS NOT NULL AND altitude IS NOT NULL AND SEL_dB IS NOT NULL
"""

NOISE_REGRESSION_BY_STATION_SQL = f"""
SELECT location_long, {_fit('altitude', 'SEL_dB', varying_y=True)},
       CASE WHEN count(*) >= 2 AND var_pop(altitude) > 0 AND var_pop(SEL_dB) > 0
            THEN covar_pop(altitude, SEL_dB) * covar_pop(altitude, SEL_dB) / (var_pop(altitude) * var_pop(SEL_dB))
       END AS r2
{_FIT_ROWS.format(key='location_long')}
GROUP BY location_long
"""

NOISE_REGRESSION_BY_TYPE_SQL = f"""
SELECT icao_type, {_fit('altitude', 'SEL_dB')}
{_FIT_ROWS.format(key='icao_type')}
GROUP BY icao_type
"""

LEVEL_IMPUTATION_MODEL_SQL = """
WITH a AS (SELECT * FROM noise_events WHERE label IN (21, 32, 33, 34)),
s AS (
  SELECT avg(altitude) m1, avg(distance) m2, avg(SEL_dB) my, var_pop(altitude) s11, var_pop(distance) s22,
         covar_pop(altitude, distance) s12, covar_pop(altitude, SEL_dB) s1y, covar_pop(distance, SEL_dB) s2y
  FROM a WHERE SEL_dB IS NOT NULL AND altitude IS NOT NULL AND distance IS NOT NULL
),
c AS (
  SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
         (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, m1, m2, my FROM s
)
SELECT make_timestamp(a.time * 1000000) AS time, a.location_long, a.callsign, a.altitude, a.distance,
       (c.my - c.b1 * c.m1 - c.b2 * c.m2) + c.b1 * a.altitude + c.b2 * a.distance AS predicted_sel_db
FROM a, c
WHERE a.SEL_dB IS NULL AND a.altitude IS NOT NULL AND a.distance IS NOT NULL
"""

REFERENCE_SQL = {
    "exploration_set": EXPLORATION_SET_SQL,
    "exploration_quartiles": EXPLORATION_QUARTILES_SQL,
    "exploration_cut_points": EXPLORATION_CUT_POINTS_SQL,
    "altitude_trend": ALTITUDE_TREND_SQL,
    "level_quantiles": LEVEL_QUANTILES_SQL,
    "noise_regression_by_station": NOISE_REGRESSION_BY_STATION_SQL,
    "noise_regression_by_type": NOISE_REGRESSION_BY_TYPE_SQL,
    "level_imputation_model": LEVEL_IMPUTATION_MODEL_SQL,
}
