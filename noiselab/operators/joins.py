"""Joins of the event facts with their dimensions.

No join here forces a broadcast. Spark's planner broadcasts a side only when
its size statistics are below ``spark.sql.autoBroadcastJoinThreshold``: for
a stored dimension table (stations, weather) that is the size of its files,
so the 12-row station table is broadcast while a large one would get a
shuffle join. Sides derived from the events (aggregates, choice lists) are
sized at run time by adaptive query execution, which switches to a broadcast
join only once the shuffle that produces them shows they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_coordinates(stations: DataFrame) -> DataFrame:
    """Station name to latitude and longitude."""
    return stations.select("location_long", "latitude", "longitude")


def attach_coordinates(events: DataFrame, stations: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``latitude`` and ``longitude`` by exact station name.

    Unknown stations get null coordinates; with ``strict`` the job fails on the
    first one instead, naming it.
    """
    coords = station_coordinates(stations).withColumn("_known", F.lit(True))
    out = events.join(coords, "location_long", "left")
    if strict:
        out = out.withColumn(
            "_known",
            F.when(F.col("_known"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("unknown station: "), F.coalesce(F.col("location_long"), F.lit("NULL"))))
            ),
        ).where(F.col("_known"))
    return out.drop("_known")


def join_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join of station-day rows with weather rows of the same date.

    A date with several weather rows gives one row for each; dates without
    weather disappear.
    """
    return daily.join(weather, "date", "inner")


def join_fleet(type_noise: DataFrame, seats: DataFrame) -> DataFrame:
    """Inner many-to-many join on ``icao_type``: every aircraft name pairs with every model of its code.

    Both sides are aggregates (one row per name or model), so the fan-out is
    bounded by names × models per code; adaptive execution broadcasts the
    smaller side once its size is known.
    """
    return type_noise.join(seats, "icao_type", "inner")


def join_all_stations(stations: DataFrame, day_rows: DataFrame, keys=("location_long",)) -> DataFrame:
    """Every station row, with the matching day row or nulls; ``has_data`` marks a match."""
    marked = day_rows.withColumn("has_data", F.lit(True))
    out = stations.join(marked, list(keys), "left")
    return out.withColumn("has_data", F.coalesce(F.col("has_data"), F.lit(False)))
