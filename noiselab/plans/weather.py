"""How daily noise relates to the weather.

Daily station means are taken over *uncleaned* aircraft events (no range
filter, repeats counted), reduced to one row per station and day before the
join, so the join with the weather sheet (one row per day) is between two
small tables whatever the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.functions import (
    as_date, clamp_non_negative, data_status, parse_yyyymmdd, round_half_even, utc_date,
)
from noiselab.operators.aggregates import mean_by_station_day
from noiselab.operators.cleaning import aircraft_events
from noiselab.operators.joins import join_all_stations, join_weather
from noiselab.operators.stats import pearson
from noiselab.schemas import WEATHER_COLUMNS, WEATHER_WINDOW

WEATHER_VARIABLES = ("FG", "RH", "DDVEC")


def load_weather_sheet(weather: DataFrame) -> DataFrame:
    """Weather rows with ``date`` read from the day number; an invalid day number fails the job.

    Repeated and conflicting rows are all kept.
    """
    return weather.select(parse_yyyymmdd("YYYYMMDD").alias("date"), "STN", *WEATHER_COLUMNS)


def station_daily_noise(events: DataFrame, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1]) -> DataFrame:
    """Mean level, rows and measured rows per (UTC date, station) over uncleaned aircraft events."""
    return mean_by_station_day(aircraft_events(events, start, end)).select(
        "date", "station", "sel_db", "events", "measured")


def daily_noise_weather(daily: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Station-day means joined with the same day's weather, precipitation clamped at zero.

    A day with several weather rows gives one row for each; days without
    weather drop out. Missing or negative precipitation becomes 0.
    """
    joined = join_weather(daily.select("date", "station", "sel_db"), weather_rows)
    return joined.select("date", "station", "sel_db", "STN",
                         *[clamp_non_negative(c).alias(c) if c == "RH" else F.col(c) for c in WEATHER_COLUMNS])


def _per_station_day(joined: DataFrame) -> DataFrame:
    # Several weather rows of one day repeat the same station mean; keep one.
    return joined.groupBy("date", "station").agg(F.first("sel_db", ignorenulls=True).alias("sel_db"))


def station_snapshot(joined: DataFrame, stations: DataFrame, day) -> DataFrame:
    """Every station's level on ``day`` (rounded to 2 decimals, halves to even) or a no-data marker."""
    day_rows = _per_station_day(joined.where(F.col("date") == F.lit(as_date(day))))
    left = stations.select("location_long", "latitude", "longitude")
    return _snapshot(left, day_rows.withColumnRenamed("station", "location_long"), ["location_long"])


def station_snapshot_all_days(joined: DataFrame, stations: DataFrame) -> DataFrame:
    """The station snapshot for every date that has joined noise and weather rows.

    The (date, station) grid is generated per station from a calendar sequence
    between the first and last date, then restricted to dates present, so it
    grows with stations × days and needs no cross join.
    """
    days = joined.select("date").distinct()
    span = days.agg(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    grid = (stations.select("location_long", "latitude", "longitude",
                            F.explode(F.sequence(span["lo"], span["hi"], F.expr("INTERVAL 1 DAY"))).alias("date"))
            .join(days, "date", "left_semi"))
    day_rows = _per_station_day(joined).withColumnRenamed("station", "location_long")
    return _snapshot(grid, day_rows, ["date", "location_long"]).select(
        "date", "location_long", "latitude", "longitude", "sel_db", "has_data", "status")


def _snapshot(left: DataFrame, day_rows: DataFrame, keys) -> DataFrame:
    out = join_all_stations(left, day_rows, keys)
    return out.select(*left.columns, round_half_even("sel_db", 2).alias("sel_db"), "has_data",
                      data_status("has_data").alias("status"))


def weather_scatter(joined: DataFrame, variable: str = "FG", station: str | None = None) -> DataFrame:
    """Points of daily station noise against one weather variable (FG, RH or DDVEC)."""
    if variable not in WEATHER_VARIABLES:
        raise ValueError(f"variable must be one of {WEATHER_VARIABLES}")
    rows = joined if station is None else joined.where(F.col("station") == F.lit(station))
    return rows.select("station", "date", F.col(variable).alias("value"), "sel_db")


def weather_noise_correlation(joined: DataFrame, variables=WEATHER_VARIABLES) -> DataFrame:
    """Pearson correlation of daily station noise with each weather variable, per station."""
    aggs = []
    for v in variables:
        both = F.col("sel_db").isNotNull() & F.col(v).isNotNull()
        aggs += [pearson("sel_db", v).alias(f"_r_{v}"), F.count(F.when(both, 1)).alias(f"_n_{v}")]
    wide = joined.groupBy("station").agg(*aggs)
    stacked = ", ".join(f"'{v}', `_r_{v}`, `_n_{v}`" for v in variables)
    return wide.selectExpr("station", f"stack({len(variables)}, {stacked}) as (variable, correlation, n)")


def _calendar(start, end) -> F.Column:
    lo, hi = as_date(start), as_date(end)
    return F.explode(F.sequence(F.lit(lo), F.date_sub(F.lit(hi), 1), F.expr("INTERVAL 1 DAY")))


def weather_gaps(weather: DataFrame, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1]) -> DataFrame:
    """Dates of ``[start, end)`` whose weather is missing, repeated or conflicting."""
    rows = load_weather_sheet(weather)
    lo, hi = as_date(start), as_date(end)
    rows = rows.where((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
    # Distinct rows per date (nulls equal), weighted by their copies.
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = copies.groupBy("date").agg(F.sum("_copies").alias("weather_rows"),
                                         F.count(F.lit(1)).alias("_distinct"))
    calendar = weather.sparkSession.range(1).select(_calendar(lo, hi).alias("date"))
    out = calendar.join(per_day, "date", "left").withColumn(
        "weather_rows", F.coalesce(F.col("weather_rows"), F.lit(0).cast("long")))
    issue = (F.when(F.col("weather_rows") == 0, F.lit("missing"))
             .when(F.col("_distinct") > 1, F.lit("conflicting"))
             .when(F.col("weather_rows") >= 2, F.lit("repeated")))
    return out.withColumn("issue", issue).where(F.col("issue").isNotNull()).select("date", "issue", "weather_rows")


def station_coverage_gaps(events: DataFrame, stations: DataFrame, start=WEATHER_WINDOW[0],
                          end=WEATHER_WINDOW[1]) -> DataFrame:
    """Station-days of ``[start, end)`` on which a listed station recorded no aircraft event."""
    heard = (aircraft_events(events, start, end).where(F.col("location_long").isNotNull())
             .select("location_long", utc_date("time").alias("date"))
             .distinct())
    grid = stations.select("location_long", _calendar(start, end).alias("date"))
    return grid.join(heard, ["location_long", "date"], "left_anti")

