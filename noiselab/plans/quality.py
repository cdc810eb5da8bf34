"""Checks and summaries of the event store itself.

Repeated feed rows are identified by all 24 feed fields (nulls equal, text
exact), ignoring the landing time. Equal rows have equal hashes, so rows are
first counted by a hash, which takes a few bytes a row. A row whose hash is
alone has no copy and needs no grouping; only the others are grouped by all
fields. Spark combines copies map-side, so a group of copies holding a large
share of the rows is reduced to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.functions import from_epoch, utc_date
from noiselab.llm.staging import written
from noiselab.operators.aggregates import profile_columns, value_bounds
from noiselab.operators.cleaning import aircraft_events
from noiselab.schemas import AIRCRAFT_LABELS, DASHBOARD_ALTITUDE, DASHBOARD_LEVEL, FEED_FIELD_NAMES


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct event: the 24 fields, the earliest landing time and the copy count."""
    hashed = events.select(*FEED_FIELD_NAMES, "fetched_at", F.xxhash64(*FEED_FIELD_NAMES).alias("hash"))
    # Written first, so that Spark knows how few they are and leaves the events where they lie.
    shared = written(hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "shared-hashes")
    single = hashed.join(shared, "hash", "left_anti").select(
        *FEED_FIELD_NAMES, F.col("fetched_at").alias("first_fetched_at"), F.lit(1).cast("long").alias("copies"))
    return single.unionByName(hashed.join(shared, "hash", "left_semi").groupBy(*FEED_FIELD_NAMES).agg(
        F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("copies")))


def event_value_bounds(events: DataFrame) -> DataFrame:
    """Minimum, maximum and non-null count of time, altitude and level over all rows."""
    return value_bounds(events, ["time", "altitude", "SEL_dB"])


def profile_event_columns(events: DataFrame) -> DataFrame:
    """Name, type and non-null count of every column of the store, in table order."""
    return profile_columns(events)


def _known_stations(stations: DataFrame) -> DataFrame:
    return stations.select("location_long").distinct().withColumn("_known", F.lit(True))


def unknown_station_events(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows whose station name is null or not listed, grouped by (name, abbreviation)."""
    unmatched = events.join(_known_stations(stations).select("location_long"), "location_long", "left_anti")
    return unmatched.groupBy("location_long", "location_short").agg(
        F.count(F.lit(1)).alias("events"),
        from_epoch(F.min("time")).alias("first_time"), from_epoch(F.max("time")).alias("last_time"))


def station_directory(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct (name, abbreviation) pairs that events name, with coordinates and event counts."""
    pairs = (events.where(F.col("location_long").isNotNull() & F.col("location_short").isNotNull())
             .groupBy("location_long", "location_short").agg(F.count(F.lit(1)).alias("events")))
    coords = stations.select("location_long", "latitude", "longitude")
    return pairs.join(coords, "location_long", "left").select(
        "location_long", "location_short", "latitude", "longitude", "events")


def event_quality_report(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Per UTC day of ``time``: rows failing each check the analyses apply, and repeated rows.

    The events are collapsed once over the 24 fields with their copy counts;
    every check depends only on those fields, so each count is a sum of copies
    over the distinct rows and ``repeat_rows`` is rows minus distinct rows.
    """
    known = _known_stations(stations)
    marked = distinct_events(events).join(known, "location_long", "left")
    copies = F.col("copies")
    level, alt = F.col("SEL_dB"), F.col("altitude")

    def weighted(cond):
        return F.sum(F.when(cond, copies).otherwise(F.lit(0))).cast("long")

    return marked.groupBy(utc_date("time").alias("event_date")).agg(
        F.sum(copies).cast("long").alias("rows"),
        weighted(F.col("label").isNull() | ~F.col("label").isin(list(AIRCRAFT_LABELS))).alias("not_aircraft"),
        weighted(level.isNull()).alias("null_sel_db"),
        weighted(level.isNotNull() & ~level.between(*DASHBOARD_LEVEL)).alias("sel_db_out_of_range"),
        weighted(alt.isNull()).alias("null_altitude"),
        weighted(alt.isNotNull() & ~alt.between(*DASHBOARD_ALTITUDE)).alias("altitude_out_of_range"),
        weighted(F.col("_known").isNull()).alias("unknown_station"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("repeat_rows"),
    )


def approx_daily_flights(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and approximate distinct callsigns (HyperLogLog++) per UTC day and station."""
    rows = aircraft_events(events).where(F.col("time").isNotNull() & F.col("location_long").isNotNull()
                                         & F.col("callsign").isNotNull())
    return rows.groupBy(utc_date("time").alias("date"), "location_long").agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("callsign", rsd).alias("flights"))
