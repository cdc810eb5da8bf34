"""Loading feed responses into the event store.

The store holds one row per distinct event, with the landing time and id of
the response it came from, partitioned by the UTC date of the event. A window
(area, hour) is owned by its latest usable response: when a window is fetched
again, the later fetch replaces every row of the earlier one.

Choosing the latest response is an aggregate over responses (one row each),
not over events; a semi-join keeps the chosen responses before their events are
decoded, so no event-level window or sort is needed and replaced fetches cost
no decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noiselab.functions import epoch_of_day, floor_epoch, utc_date
from noiselab.schemas import AIRCRAFT_LABELS, FEED_FIELD_NAMES, WEATHER_WINDOW
from noiselab.sources import store as versions
from noiselab.sources.feed import exploded_rows, parse_envelopes

WINDOW_KEY = ("area", "window_start")
STORE_COLUMNS = (*FEED_FIELD_NAMES, "fetched_at", "response_id", "event_date")


def latest_responses(envelopes: DataFrame) -> DataFrame:
    """The counting response of every window: latest ``fetched_at``, ties by largest ``response_id``."""
    usable = envelopes.where(F.col("envelope_ok"))
    latest = usable.groupBy(*WINDOW_KEY).agg(
        F.max(F.struct("fetched_at", "response_id")).alias("_latest"))
    return latest.select(*WINDOW_KEY, F.col("_latest.fetched_at").alias("fetched_at"),
                         F.col("_latest.response_id").alias("response_id"))


def store_rows(responses: DataFrame) -> DataFrame:
    """The event store built from landed responses.

    Rejected responses and rows are left out, only the latest usable response
    of each window counts, and rows equal in all 24 fields collapse to one
    (keeping the latest landing when the same row came from two windows).
    """
    counting = latest_responses(parse_envelopes(responses)).select("response_id")
    latest = responses.join(counting, "response_id", "left_semi")
    kept = exploded_rows(parse_envelopes(latest)).where(F.col("in_window"))
    collapsed = kept.groupBy(*FEED_FIELD_NAMES).agg(F.max(F.struct("fetched_at", "response_id")).alias("_src"))
    return collapsed.select(*FEED_FIELD_NAMES, F.col("_src.fetched_at").alias("fetched_at"),
                            F.col("_src.response_id").alias("response_id"),
                            utc_date("time").alias("event_date"))


def store_windows(envelopes: DataFrame) -> DataFrame:
    """The windows that the usable responses of a batch cover."""
    return envelopes.where(F.col("envelope_ok")).select(*WINDOW_KEY).distinct()


def _covered_hours(envelopes: DataFrame) -> DataFrame:
    """For each UTC hour that usable responses cover: the areas whose window starts with it, and when its responses landed."""
    last = F.greatest(F.col("window_start"), F.col("window_end") - 1)
    hours = F.sequence(floor_epoch("window_start", 3600), last - F.pmod(last, F.lit(3600)), F.lit(3600).cast("long"))
    covered = envelopes.where(F.col("envelope_ok")).select(*WINDOW_KEY, "fetched_at", F.explode(hours).alias("hour"))
    return covered.groupBy("hour").agg(
        F.collect_set(F.when(F.col("hour") == F.col("window_start"), F.col("area"))).alias("areas"),
        F.collect_set("fetched_at").alias("landings"))


def merge_refetched_windows(store: DataFrame, responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Upsert a batch of responses into the store, replacing each window the batch fetched again.

    A stored row belongs to window (area of its station, UTC hour of its
    time). Stored rows of windows the batch covers are replaced by the batch's
    rows; all other stored rows, including those with a null time or an
    unlisted station, stay as they are. A batch row that would not belong to
    one of the batch's windows once stored (its station is unlisted or of
    another area) is inserted only when the store does not already hold it,
    so merging the same batch twice gives the same store.

    Stored rows are judged where they lie. Only those that landed with a
    response of the batch can equal its rows, so only these are moved to be compared.
    """
    row_cols = [*FEED_FIELD_NAMES, "fetched_at"]
    # One row per hour, however many events the hours have.
    hours = F.broadcast(_covered_hours(parse_envelopes(responses)))
    areas = stations.select("location_long", "area").distinct()

    def with_window(df: DataFrame) -> DataFrame:
        placed = df.select(*row_cols).join(areas, "location_long", "left").withColumn("hour", floor_epoch("time", 3600)).join(hours, "hour", "left")
        return placed.withColumn("replaced", F.coalesce(F.array_contains("areas", F.col("area")), F.lit(False)))

    kept = with_window(store).where(~F.col("replaced"))
    landed = kept.where(F.array_contains("landings", F.col("fetched_at"))).select(*row_cols).alias("s")
    batch = with_window(store_rows(responses)).alias("b")
    # Batch rows always have a time, so time is a plain equi-join key; the rest compare null-safe.
    held = [~F.col("b.replaced"), F.col("b.time") == F.col("s.time")] + [
        F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}")) for c in row_cols if c != "time"]
    return kept.select(*row_cols).unionByName(batch.join(landed, held, "left_anti").select(*row_cols))


def merge_into_store(path: str, responses: DataFrame, stations: DataFrame,
                     events: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of responses into the stored events at ``path``, touching only the days that the batch covers.

    Only these days are read, and written as their new contents; the files of all
    other days stay as they are. Returns the rows of these days before and after.

    ``events`` are stored events that are not laid out by day yet. They take the
    place of those at ``path`` and are laid out and merged in one write.
    """
    spark = responses.sparkSession
    # One row per day at most, as rows of a window lie in its hour.
    days = [r["day"] for r in store_windows(parse_envelopes(responses)).select(
        utc_date("window_start").alias("day")).distinct().collect()]
    stored = versions.read_current(spark, path, partition_by="event_date") if events is None else events.withColumn(
        "event_date", utc_date("time"))
    before = stored.where(F.col("event_date").isin(days))
    if events is None and not days:
        return before, before
    merged = merge_refetched_windows(before if events is None else stored, responses, stations).withColumn("event_date", utc_date("time"))
    version = versions.write_version(merged, path, "event_date", partitions=[str(d) for d in days] if events is None else None)
    return before, versions.read_version(spark, path, version, before.schema).where(F.col("event_date").isin(days))


def noise_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The station-days whose aircraft levels differ between two states of the store, with both means.

    Levels are compared as counts per value, so neither state is sorted or joined row by row.
    """
    def levels(events: DataFrame, old: int) -> DataFrame:
        counted = events.where(F.col("label").isin(list(AIRCRAFT_LABELS)) & F.col("time").isNotNull() & F.col("location_long").isNotNull())
        return counted.select(utc_date("time").alias("date"), F.col("location_long").alias("station"), "SEL_dB",
                              F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    def mean(state: str) -> Column:
        measured = F.sum(F.when(F.col("SEL_dB").isNotNull(), F.col(state)))
        return F.try_divide(F.sum(F.col("SEL_dB") * F.col(state)), measured)

    values = levels(before, 1).unionByName(levels(after, 0)).groupBy("date", "station", "SEL_dB").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    return values.groupBy("date", "station").agg(
        F.max(F.col("old") != F.col("new")).alias("changed"), F.sum("old").alias("events_before"), F.sum("new").alias("events_after"),
        mean("old").alias("sel_db_before"), mean("new").alias("sel_db_after")).where("changed").drop("changed")


def slice_grid(stations: DataFrame, start, end) -> DataFrame:
    """Every area-hour slice of ``[start, end)`` (UTC dates), from an hourly sequence per area."""
    lo, hi = epoch_of_day(start), epoch_of_day(end)
    return stations.select("area").distinct().select(
        "area", F.explode(F.sequence(F.lit(lo).cast("long"), F.lit(hi - 3600).cast("long"),
                                     F.lit(3600).cast("long"))).alias("window_start")).withColumn(
        "window_end", F.col("window_start") + 3600)


def backfill_missing_slices(responses: DataFrame, stations: DataFrame, start=WEATHER_WINDOW[0],
                            end=WEATHER_WINDOW[1]) -> DataFrame:
    """Area-hour slices of ``[start, end)`` without a usable response, with attempts and last status.

    The slice grid grows with areas × hours; responses are reduced to one row per slice first.
    """
    envelopes = parse_envelopes(responses)
    per_slice = envelopes.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("envelope_ok").cast("int")).alias("_usable"),
        F.max_by("http_status", F.struct("fetched_at", "response_id")).alias("last_status"))
    out = slice_grid(stations, start, end).join(per_slice, list(WINDOW_KEY), "left")
    return out.where(F.coalesce(F.col("_usable"), F.lit(0)) == 0).select(
        "area", "window_start", "window_end",
        F.coalesce(F.col("attempts"), F.lit(0).cast("long")).alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"))
