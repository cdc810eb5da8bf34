"""Aggregations.

Every keyed aggregate here is a ``groupBy().agg()`` of algebraic functions
(sum, count, avg, min, max), so Spark combines map-side before the shuffle and
a hot key (one station or one aircraft type holding a large share of rows)
costs one partial row per task rather than a skewed partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.functions import bucket_start, pair_label, utc_date


def value_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: name, min and max as double, non-null count."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double"), F.max(c).cast("double"), F.count(c)]
    wide = df.agg(*[a.alias(f"_{i}") for i, a in enumerate(aggs)])
    rows = ", ".join(f"'{c}', `_{3 * i}`, `_{3 * i + 1}`, `_{3 * i + 2}`" for i, c in enumerate(cols))
    return wide.selectExpr(
        f"stack({len(cols)}, {rows}) as (column_name, min_value, max_value, non_null)"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and non-null count of every column, plus the row count."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{f.name}`")).alias(f"_{i}") for i, f in enumerate(fields)])
    rows = ", ".join(
        f"{i}, '{f.name}', '{f.dataType.simpleString()}', `_{i}`" for i, f in enumerate(fields)
    )
    return wide.selectExpr(
        f"stack({len(fields)}, {rows}) as (position, column_name, data_type, non_null)", "_rows as rows"
    ).select(F.col("position").cast("int"), "column_name", "data_type", "non_null", "rows")


def level_stats(df: DataFrame, keys: Sequence[str], level: str = "SEL_dB",
                mean_name: str = "mean_sel_db", count_name: str = "events") -> DataFrame:
    """Arithmetic mean of the level (decibels averaged as numbers, not as energy) and row count per key."""
    return df.groupBy(*keys).agg(F.avg(level).alias(mean_name), F.count(F.lit(1)).alias(count_name))


def mean_by_station(df: DataFrame) -> DataFrame:
    """Mean level and event count per (station name, abbreviation)."""
    return level_stats(df, ["location_long", "location_short"])


def frequent_values(df: DataFrame, col: str, min_count: int = 20) -> DataFrame:
    """Count per non-null value, keeping values with at least ``min_count`` rows."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("events"))
            .where(F.col("events") >= min_count))


def mean_by_bucket(df: DataFrame, minutes: int = 15, keys: Iterable[str] = (), time_col: str = "time") -> DataFrame:
    """Mean level and count per fixed time bucket of epoch-second ``time_col``; empty buckets are absent."""
    return (df.withColumn("bucket_start", bucket_start(time_col, minutes))
            .groupBy(*keys, "bucket_start")
            .agg(F.avg("SEL_dB").alias("mean_sel_db"), F.count(F.lit(1)).alias("events")))


def mean_by_station_day(df: DataFrame) -> DataFrame:
    """Mean of non-null levels per (UTC date, station); a day whose levels are all null is kept."""
    return (df.where(F.col("location_long").isNotNull())
            .groupBy(utc_date("time").alias("date"), F.col("location_long").alias("station"))
            .agg(F.avg("SEL_dB").alias("sel_db"), F.count(F.lit(1)).alias("events"),
                 F.count("SEL_dB").alias("measured")))


def mean_by_aircraft(df: DataFrame) -> DataFrame:
    """Mean level per (aircraft code, aircraft name) over rows with all three present."""
    return (df.na.drop(subset=["icao_type", "SEL_dB", "type"])
            .groupBy("icao_type", F.col("type").alias("aircraft_fullname"))
            .agg(F.avg("SEL_dB").alias("avg_sel_db"), F.count(F.lit(1)).alias("events")))


def mean_seats(fleet: DataFrame) -> DataFrame:
    """Mean positive seat count and airframe count per (code, model)."""
    return (fleet.where((F.col("seat_capacity") > 0) & F.col("icao_type").isNotNull()
                        & F.col("aircraft_model").isNotNull())
            .groupBy("icao_type", "aircraft_model")
            .agg(F.avg("seat_capacity").alias("seat_capacity"), F.count(F.lit(1)).alias("airframes")))


def heat_weights(df: DataFrame, keys: Sequence[str] = ("location_long", "location_short")) -> DataFrame:
    """Summed level (heat-map weight) and count per location."""
    return df.groupBy(*keys).agg(F.sum("SEL_dB").alias("weight"), F.count(F.lit(1)).alias("events"))


def aircraft_label(df: DataFrame, name: str = "aircraft") -> DataFrame:
    """Add ``type (icao_type)``."""
    return df.withColumn(name, pair_label("type", "icao_type"))
