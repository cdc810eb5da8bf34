"""Reference SQL (DuckDB dialect) for the daily exposure with default parameters.

The default window is 2025-01-01 (1735689600) up to 2025-03-23 (1742688000).
"""

DAILY_NOISE_EXPOSURE_SQL = """
WITH r AS (
  SELECT CAST(make_timestamp((time - time % 86400) * 1000000) AS DATE) AS date, location_long AS station,
         SEL_dB, SELden
  FROM noise_events
  WHERE label IN (21, 32, 33, 34) AND time >= 1735689600 AND time < 1742688000
    AND location_long IS NOT NULL AND SEL_dB IS NOT NULL
)
SELECT date, station, count(*) FILTER (SEL_dB <= 140) AS events, count(*) FILTER (SEL_dB > 140) AS implausible_events,
       10 * log10(avg(pow(10, SEL_dB / 10)) FILTER (SEL_dB <= 140)) AS energy_mean_sel_db,
       10 * log10(sum(pow(10, SEL_dB / 10)) FILTER (SEL_dB <= 140) / 86400) AS laeq_24h_db,
       10 * log10(sum(pow(10, SELden / 10)) FILTER (SEL_dB <= 140) / 86400) AS lden_db
FROM r GROUP BY date, station
"""

NIGHT_NOISE_SHARE_SQL = """
WITH r AS (
  SELECT CAST(make_timestamp((time - time % 86400) * 1000000) AS DATE) AS date, location_long AS station,
         SEL_dB, SELn
  FROM noise_events
  WHERE label IN (21, 32, 33, 34) AND time >= 1735689600 AND time < 1742688000
    AND location_long IS NOT NULL AND SEL_dB IS NOT NULL
)
SELECT date, station, count(*) FILTER (SEL_dB <= 140) AS events, count(*) FILTER (SEL_dB > 140) AS implausible_events,
       count(*) FILTER (SEL_dB <= 140 AND SELn IS NOT NULL) AS night_events,
       sum(CASE WHEN SELn IS NOT NULL THEN pow(10, SEL_dB / 10) ELSE 0 END) FILTER (SEL_dB <= 140)
         / sum(pow(10, SEL_dB / 10)) FILTER (SEL_dB <= 140)
         AS night_energy_share
FROM r GROUP BY date, station
"""

REFERENCE_SQL = {"daily_noise_exposure": DAILY_NOISE_EXPOSURE_SQL, "night_noise_share": NIGHT_NOISE_SHARE_SQL}
