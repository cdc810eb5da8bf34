"""Which aircraft types are quietest per seat.

Mean noise per aircraft (code and name) and mean seats per fleet model (code
and model) are each reduced by an aggregate first; only those small tables
meet in the many-to-many join on the code, where every aircraft name pairs
with every model of its code.

The fleet's codes are normalised (white space stripped, upper-cased); the
events' codes are used as stored, so a lower-case event code finds no model.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.functions import is_finite_positive, normalize_code, pair_label, per_seat, to_number
from noiselab.operators.aggregates import mean_by_aircraft, mean_seats
from noiselab.operators.cleaning import aircraft_events, drop_header_rows
from noiselab.operators.joins import join_fleet
from noiselab.operators.ranking import best_per_key, number_rows
from noiselab.schemas import FLEET_HEADER_MARKER, SHORT_WINDOW

log = logging.getLogger(__name__)


def load_fleet_register(register: DataFrame, keys=("sheet_row",)) -> DataFrame:
    """Typed airframe rows: normalised code and registration, numeric seats, header rows removed.

    Seats are the stripped text read as a decimal number when it is one
    (``189``, ``189.0``) and null otherwise (``n/a``, ``-``, ``189d``, ``1,890``).
    Rows with a null code are kept.
    """
    typed = register.select(
        *keys,
        normalize_code("icao_type").alias("icao_type"),
        "aircraft_model",
        normalize_code("registration").alias("registration"),
        to_number("seat_capacity").alias("seat_capacity"),
    )
    return drop_header_rows(typed, "icao_type", FLEET_HEADER_MARKER)


def fleet_seat_summary(fleet: DataFrame) -> DataFrame:
    """Mean positive seat count and airframe count per (normalised code, model)."""
    return mean_seats(fleet).select("icao_type", "aircraft_model", "seat_capacity", "airframes")


def aircraft_noise_means(events: DataFrame, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1]) -> DataFrame:
    """Mean level and count per (code, name) as stored, over aircraft events of the window."""
    return mean_by_aircraft(aircraft_events(events, start, end)).select(
        "icao_type", "aircraft_fullname", "avg_sel_db", "events")


def fleet_noise_fanout(noise_means: DataFrame, seats: DataFrame) -> DataFrame:
    """Every aircraft name paired with every fleet model of its code, with noise per seat.

    ``sound_per_passenger`` is the mean level (decibels) divided by the mean
    seats; only finite positive values are kept.
    """
    pairs = join_fleet(noise_means.select("icao_type", "aircraft_fullname", "avg_sel_db"),
                       seats.select("icao_type", "aircraft_model", "seat_capacity"))
    out = pairs.withColumn("sound_per_passenger", per_seat("avg_sel_db", "seat_capacity"))
    out = out.where(is_finite_positive("sound_per_passenger"))
    return out.select(pair_label("icao_type", "aircraft_fullname").alias("icao_label"), "icao_type",
                      "aircraft_fullname", "aircraft_model", "avg_sel_db", "seat_capacity", "sound_per_passenger")


def quietest_per_seat(fanout: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` labels with the least noise per seat, one row per label.

    Per label the model with the lowest ratio wins (the model with most seats;
    ties by model name), then labels are ranked by ratio, ties by label.
    """
    best = best_per_key(fanout, ["icao_label"], ["sound_per_passenger", "aircraft_model"])
    top = best.orderBy(F.col("sound_per_passenger").asc(), F.col("icao_label").asc()).limit(n)
    return number_rows(top, ["sound_per_passenger", "icao_label"]).select(
        "position", "icao_label", "icao_type", "aircraft_fullname", "aircraft_model", "avg_sel_db",
        "seat_capacity", "sound_per_passenger")


def report_shortfall(ranked: DataFrame, n: int) -> int:
    """Count the ranked rows (at most ``n``, an action) and log a warning when fewer than ``n`` exist."""
    got = ranked.count()
    if got < n:
        log.warning("only %d distinct aircraft are available for the per-seat ranking (wanted %d)", got, n)
    return got


def unmatched_aircraft_codes(events: DataFrame, seats: DataFrame) -> DataFrame:
    """Event codes (as stored) with no seat data in the fleet summary, with their event counts."""
    counts = (aircraft_events(events).where(F.col("icao_type").isNotNull())
              .groupBy("icao_type").agg(F.count(F.lit(1)).alias("events")))
    return counts.join(seats.select("icao_type").distinct(), "icao_type", "left_anti")
