"""Energy-based noise exposure per station and day.

Decibels are logarithmic, so what a day's passes add up to is a sum of sound
energies, not an average of levels. For events with sound exposure levels
``L_i`` (referenced to one second):

* energy-mean level: ``10 log10(mean(10^(L_i / 10)))``;
* LAeq over 24 hours: ``10 log10(sum(10^(L_i / 10)) / 86400)``;
* Lden: the same with the day-evening-night weighted level ``SELden``
  (evening and night passes already carry their 5 and 10 dB penalties).

All three are algebraic aggregates of ``10^(L / 10)``, so they combine
map-side like the arithmetic means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.functions import SECONDS_PER_DAY, utc_date
from noiselab.operators.cleaning import aircraft_events
from noiselab.schemas import WEATHER_WINDOW

# Levels above this are instrument glitches, not passes; one would dominate a day's energy.
MAX_PLAUSIBLE_LEVEL = 140.0


def _energy(col: str) -> F.Column:
    return F.pow(F.lit(10.0), F.col(col) / 10.0)


def daily_noise_exposure(events: DataFrame, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1],
                         max_level: float = MAX_PLAUSIBLE_LEVEL) -> DataFrame:
    """Per UTC day and station: events, energy-mean SEL, LAeq over 24 h and Lden, in dB.

    Rows are aircraft events of the window with a station and a level. Levels
    above ``max_level`` are left out of the sums and counted as
    ``implausible_events``; Lden uses those rows that also carry ``SELden``.
    """
    rows = aircraft_events(events, start, end).where(
        F.col("location_long").isNotNull() & F.col("SEL_dB").isNotNull())
    plausible = F.col("SEL_dB") <= max_level
    sums = rows.groupBy(utc_date("time").alias("date"), F.col("location_long").alias("station")).agg(
        F.count(F.when(plausible, 1)).alias("events"), F.count(F.when(~plausible, 1)).alias("implausible_events"),
        F.sum(F.when(plausible, _energy("SEL_dB"))).alias("_e"),
        F.sum(F.when(plausible, _energy("SELden"))).alias("_eden"))
    return sums.select(
        "date", "station", "events", "implausible_events",
        (10 * F.log10(F.try_divide("_e", "events"))).alias("energy_mean_sel_db"),
        (10 * F.log10(F.col("_e") / SECONDS_PER_DAY)).alias("laeq_24h_db"),
        (10 * F.log10(F.col("_eden") / SECONDS_PER_DAY)).alias("lden_db"))


def night_noise_share(events: DataFrame, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1],
                      max_level: float = MAX_PLAUSIBLE_LEVEL) -> DataFrame:
    """Per UTC day and station: events, night events and the night share of the summed sound energy.

    A night pass is one the feed files in its night slot (``SELn`` present).
    Rows are those of :func:`daily_noise_exposure`.
    """
    rows = aircraft_events(events, start, end).where(
        F.col("location_long").isNotNull() & F.col("SEL_dB").isNotNull())
    plausible = F.col("SEL_dB") <= max_level
    night = F.col("SELn").isNotNull()
    sums = rows.groupBy(utc_date("time").alias("date"), F.col("location_long").alias("station")).agg(
        F.count(F.when(plausible, 1)).alias("events"), F.count(F.when(~plausible, 1)).alias("implausible_events"),
        F.count(F.when(plausible & night, 1)).alias("night_events"),
        F.sum(F.when(plausible, _energy("SEL_dB"))).alias("_e"),
        F.sum(F.when(plausible & night, _energy("SEL_dB")).otherwise(0.0)).alias("_n"))
    return sums.select("date", "station", "events", "implausible_events", "night_events",
                       (F.col("_n") / F.col("_e")).alias("night_energy_share"))
