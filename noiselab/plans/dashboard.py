"""The dashboard analyses: where and when it is loud, and which aircraft types are loudest.

All of them start from the same cleaned rows (:func:`dashboard_rows`): complete
aircraft events inside fixed altitude and level ranges. Rows are kept with
``time`` in epoch seconds so bucket and day arithmetic stays integral; the
public :func:`dashboard_base` adds the timestamp and station coordinates.

Coordinates are joined after aggregation wherever a result is per station, so
the join sees one row per station instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noiselab.functions import from_epoch, noise_radius, pair_label, truncate_int, utc_hour
from noiselab.operators.aggregates import (
    aircraft_label, frequent_values, heat_weights, level_stats, mean_by_bucket, mean_by_station,
)
from noiselab.operators.cleaning import aircraft_events, drop_incomplete, filter_optional, filter_range
from noiselab.operators.joins import attach_coordinates, station_coordinates
from noiselab.operators.ranking import loudest, number_rows, quietest
from noiselab.operators.stats import common_slopes, group_moments
from noiselab.schemas import (
    CHOICE_MIN_COUNT, DASHBOARD_ALTITUDE, DASHBOARD_COLUMNS, DASHBOARD_LEVEL, RANKING_MIN_COUNT,
    SHORT_WINDOW, TIMELINE_RESOLUTIONS,
)


def default_altitude_range(rows: DataFrame):
    """The minimum and maximum altitude of ``rows`` truncated toward zero, as a scalar-subquery struct.

    Truncating the maximum drops rows whose fractional altitude lies above its
    integer part, as the interactive range selector does.
    """
    return rows.agg(F.struct(truncate_int(F.min("altitude")).alias("lo"),
                             truncate_int(F.max("altitude")).alias("hi"))).scalar()


def dashboard_rows(events: DataFrame, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1], altitude=None,
                   fixed_altitude=DASHBOARD_ALTITUDE, level=DASHBOARD_LEVEL) -> DataFrame:
    """Complete aircraft events within the fixed ranges; ``time`` stays epoch seconds.

    ``altitude=None`` applies the default range of the remaining rows
    (truncated minimum and maximum); pass ``(lo, hi)`` to use a range directly
    and save that extra aggregate. Repeated rows are kept.
    """
    rows = drop_incomplete(aircraft_events(events, start, end).select(*DASHBOARD_COLUMNS))
    rows = filter_range(rows, "altitude", *fixed_altitude)
    rows = filter_range(rows, "SEL_dB", *level)
    if altitude is None:
        bounds = default_altitude_range(rows)
        return rows.where(F.col("altitude").between(bounds["lo"], bounds["hi"]))
    return filter_range(rows, "altitude", *altitude)


def dashboard_base(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Dashboard rows with ``time`` as a UTC timestamp and station coordinates (null for unknown stations)."""
    out = attach_coordinates(rows, stations)
    return out.select(from_epoch("time").alias("time"), *DASHBOARD_COLUMNS[1:], "latitude", "longitude")


def _with_coordinates(per_station: DataFrame, stations: DataFrame) -> DataFrame:
    return per_station.join(station_coordinates(stations), "location_long", "left")


def noise_heatmap(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Heat-map weight (sum of levels) and count per station, with its coordinates."""
    out = _with_coordinates(heat_weights(rows), stations)
    return out.select("location_long", "location_short", "latitude", "longitude", "weight", "events")


def station_noise(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean level per station with coordinates and the map radius ``(mean - 50) * 15``."""
    out = _with_coordinates(mean_by_station(rows), stations)
    return out.select("location_long", "location_short", "mean_sel_db", "events", "latitude", "longitude",
                      noise_radius("mean_sel_db").alias("radius"))


def aircraft_ranking(rows: DataFrame, altitude=None, min_count: int = RANKING_MIN_COUNT) -> DataFrame:
    """Mean level per ``type (icao_type)`` with at least ``min_count`` rows, ranked quietest first."""
    if altitude is not None:
        rows = filter_range(rows, "altitude", *altitude)
    stats = level_stats(aircraft_label(rows), ["aircraft"]).where(F.col("events") >= min_count)
    return number_rows(stats, ["mean_sel_db", "aircraft"], "rank").select(
        "aircraft", "mean_sel_db", "events", "rank")


def aircraft_ranking_by_station(rows: DataFrame, min_count: int = RANKING_MIN_COUNT) -> DataFrame:
    """The aircraft ranking computed separately within each station."""
    stats = level_stats(aircraft_label(rows), ["location_long", "aircraft"]).where(F.col("events") >= min_count)
    return number_rows(stats, ["mean_sel_db", "aircraft"], "rank", partition=["location_long"]).select(
        "location_long", "aircraft", "mean_sel_db", "events", "rank")


def quietest_types(ranking: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` quietest ranked types with their 0-based position."""
    return quietest(ranking, k).select("position", "aircraft", "mean_sel_db", "events")


def loudest_types(ranking: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` loudest ranked types, positioned from quietest to loudest."""
    return loudest(ranking, k).select("position", "aircraft", "mean_sel_db", "events")


def noise_timeline(rows: DataFrame, station: str | None = None, aircraft: str | None = None,
                   resolution: int = 15) -> DataFrame:
    """Mean level per fixed bucket of ``resolution`` minutes, for one station and type or all.

    ``aircraft`` is the exact type text, so names containing `` (`` match too.
    """
    kept = filter_optional(rows, location_long=station, type=aircraft)
    return mean_by_bucket(kept, resolution).select("bucket_start", "mean_sel_db", "events")


def timeline_choices(rows: DataFrame, min_count: int = CHOICE_MIN_COUNT) -> DataFrame:
    """The valid station and aircraft-type choices of the timeline with their counts.

    The rows are reduced once to counts per (station, type); both lists are
    sums over that small table.
    """
    pairs = rows.groupBy("location_long", "type").agg(F.count(F.lit(1)).alias("_n"))
    stations = (pairs.groupBy(F.col("location_long").alias("value")).agg(F.sum("_n").alias("events"))
                .select(F.lit("station").alias("kind"), "value", "events", F.col("value").alias("display")))
    types = (pairs.groupBy(F.col("type").alias("value")).agg(F.sum("_n").alias("events"))
             .where(F.col("events") >= min_count)
             .select(F.lit("aircraft").alias("kind"), "value", "events",
                     F.concat(F.col("value"), F.lit(" ("), F.col("events").cast("string"), F.lit(")"))
                     .alias("display")))
    return stations.unionByName(types)


def noise_timeline_all_choices(rows: DataFrame, resolutions=TIMELINE_RESOLUTIONS,
                               min_count: int = CHOICE_MIN_COUNT) -> DataFrame:
    """The timeline for every station choice, aircraft choice and resolution; 'all' is null.

    The events are reduced once to sums and counts per (station, type, finest
    bucket). The type choices are read off that small table with a window, and every
    coarser bucket is a union of finest ones (all resolutions are multiples
    of the finest, counted from the epoch), so the grouping sets for all
    choices and resolutions never touch the events again.
    """
    resolutions = sorted(int(r) for r in resolutions)
    finest = resolutions[0]
    if any(r % finest for r in resolutions):
        raise ValueError("every resolution must be a multiple of the finest one")
    fine = (rows.groupBy(F.col("location_long").alias("station"), "type",
                         (F.col("time") - F.pmod(F.col("time"), F.lit(finest * 60))).alias("_b"))
            .agg(F.sum("SEL_dB").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    # A type is a choice when its finest-bucket counts add up to min_count; the window runs over
    # the reduced table, whose rows per type are bounded by stations x buckets.
    total = F.sum("_n").over(Window.partitionBy("type"))
    marked = fine.withColumn("aircraft", F.when(total >= min_count, F.col("type")))
    spread = (marked.withColumn("resolution_minutes", F.explode(F.array(*[F.lit(r) for r in resolutions])))
              .withColumn("_bucket", F.col("_b") - F.pmod(F.col("_b"), F.col("resolution_minutes") * 60)))
    dims = ["resolution_minutes", "_bucket"]
    sets = [["station", "aircraft", *dims], ["station", *dims], ["aircraft", *dims], dims]
    grouped = spread.groupingSets(sets, "station", "aircraft", *dims).agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("events"),
        F.grouping("aircraft").alias("_all_aircraft"))
    # A null aircraft inside a per-type set is the group of types that are no choice.
    kept = grouped.where((F.col("_all_aircraft") == 1) | F.col("aircraft").isNotNull())
    return kept.select(
        "station", "aircraft", F.col("resolution_minutes").cast("int"),
        F.timestamp_seconds("_bucket").alias("bucket_start"),
        (F.col("_sum") / F.col("events")).alias("mean_sel_db"), F.col("events").cast("long"))


def hourly_noise_profile(rows: DataFrame) -> DataFrame:
    """Mean level and count per station and UTC hour of day; hours without rows are absent."""
    return (rows.groupBy("location_long", utc_hour("time").alias("hour"))
            .agg(F.avg("SEL_dB").alias("mean_sel_db"), F.count(F.lit(1)).alias("events")))


def frequent_aircraft_types(events: DataFrame, start=None, end=None,
                            min_count: int = CHOICE_MIN_COUNT) -> DataFrame:
    """Aircraft type names by number of aircraft events (repeats counted), most frequent first."""
    counts = frequent_values(aircraft_events(events, start, end), "type", min_count)
    return number_rows(counts, [F.col("events").desc(), F.col("type").asc()], "rank").select(
        "type", "events", "rank")


def aircraft_level_model(rows: DataFrame, min_count: int = RANKING_MIN_COUNT) -> DataFrame:
    """Aircraft types ranked by their level at equal altitude and distance.

    Fits ``SEL_dB = own level + a * altitude + b * distance`` over all rows, with
    one own level per aircraft. ``adjusted_sel_db`` is an aircraft's fitted level at the
    mean altitude and distance of all rows. Aircraft with fewer than ``min_count``
    rows take part in the fit but are not listed. Level and rank are null when the
    rows leave the slopes open.
    """
    groups = group_moments(rows, pair_label("type", "icao_type").alias("aircraft"), "altitude", "distance", "SEL_dB")
    fit = common_slopes(groups)
    adjusted = F.col("my") + fit["a"] * (fit["m1"] - F.col("m1")) + fit["b"] * (fit["m2"] - F.col("m2"))
    listed = groups.where(F.col("n") >= min_count).select(
        "aircraft", F.col("n").alias("events"), F.col("my").alias("mean_sel_db"), adjusted.alias("adjusted_sel_db"))
    ranked = number_rows(listed, ["adjusted_sel_db", "aircraft"], "rank")
    return ranked.withColumn("rank", F.when(F.col("adjusted_sel_db").isNotNull(), F.col("rank")))
