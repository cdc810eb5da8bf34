"""Reference SQL (DuckDB dialect) for the per-seat analyses with default parameters.

The events window is 2025-03-01 (1740787200) up to 2025-03-03 (1740960000).
The white-space class ``[\\s\\x0B\\x{85}\\pZ]`` is Unicode white space: ASCII
blanks and controls, next line, and every space, line and paragraph separator.
"""

_EDGE = r"'^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$'"
_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

LOAD_FLEET_REGISTER_SQL = f"""
WITH t AS (
  SELECT sheet_row, upper(regexp_replace(icao_type, {_EDGE}, '', 'g')) AS icao_type, aircraft_model,
         upper(regexp_replace(registration, {_EDGE}, '', 'g')) AS registration,
         regexp_replace(seat_capacity, {_EDGE}, '', 'g') AS seats
  FROM fleet_register
)
SELECT sheet_row, icao_type, aircraft_model, registration,
       CASE WHEN regexp_full_match(seats, {_NUMBER}) THEN TRY_CAST(seats AS DOUBLE) END AS seat_capacity
FROM t
WHERE icao_type IS NULL OR icao_type <> 'AIRCRAFT ICAO CODE'
"""

FLEET_SEAT_SUMMARY_SQL = f"""
SELECT icao_type, aircraft_model, avg(seat_capacity) AS seat_capacity, count(*) AS airframes
FROM ({LOAD_FLEET_REGISTER_SQL}) f
WHERE seat_capacity > 0 AND icao_type IS NOT NULL AND aircraft_model IS NOT NULL
GROUP BY icao_type, aircraft_model
"""

AIRCRAFT_NOISE_MEANS_SQL = """
SELECT icao_type, type AS aircraft_fullname, avg(SEL_dB) AS avg_sel_db, count(*) AS events
FROM noise_events
WHERE label IN (21, 32, 33, 34) AND time >= 1740787200 AND time < 1740960000
  AND icao_type IS NOT NULL AND SEL_dB IS NOT NULL AND type IS NOT NULL
GROUP BY icao_type, type
"""

FLEET_NOISE_FANOUT_SQL = f"""
WITH m AS ({AIRCRAFT_NOISE_MEANS_SQL}), s AS ({FLEET_SEAT_SUMMARY_SQL}),
p AS (
  SELECT m.icao_type || ' (' || m.aircraft_fullname || ')' AS icao_label, m.icao_type, m.aircraft_fullname,
         s.aircraft_model, m.avg_sel_db, s.seat_capacity, m.avg_sel_db / s.seat_capacity AS sound_per_passenger
  FROM m JOIN s ON m.icao_type = s.icao_type
)
SELECT * FROM p WHERE sound_per_passenger > 0 AND isfinite(sound_per_passenger)
"""

QUIETEST_PER_SEAT_SQL = f"""
WITH f AS ({FLEET_NOISE_FANOUT_SQL}),
best AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY icao_label ORDER BY sound_per_passenger, aircraft_model) = 1
),
top AS (SELECT * FROM best ORDER BY sound_per_passenger, icao_label LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY sound_per_passenger, icao_label) - 1 AS INTEGER) AS position,
       icao_label, icao_type, aircraft_fullname, aircraft_model, avg_sel_db, seat_capacity, sound_per_passenger
FROM top
"""

UNMATCHED_AIRCRAFT_CODES_SQL = f"""
SELECT icao_type, count(*) AS events FROM noise_events
WHERE label IN (21, 32, 33, 34) AND icao_type IS NOT NULL
  AND icao_type NOT IN (SELECT icao_type FROM ({FLEET_SEAT_SUMMARY_SQL}) s)
GROUP BY icao_type
"""

REFERENCE_SQL = {
    "load_fleet_register": LOAD_FLEET_REGISTER_SQL,
    "fleet_seat_summary": FLEET_SEAT_SUMMARY_SQL,
    "aircraft_noise_means": AIRCRAFT_NOISE_MEANS_SQL,
    "fleet_noise_fanout": FLEET_NOISE_FANOUT_SQL,
    "quietest_per_seat": QUIETEST_PER_SEAT_SQL,
    "unmatched_aircraft_codes": UNMATCHED_AIRCRAFT_CODES_SQL,
}
