"""Keeping the dashboard tables current while events arrive.

Events are read with the file stream source from a landing folder (or one
Parquet table), in as many micro-batches as ``max_files_per_trigger`` allows.
Every query keeps its progress and state in a checkpoint folder, so a stopped
job resumes where it left off; running with ``available_now`` processes what
has landed and stops.

* Aggregates with one row per station or type keep running sums and counts in
  the state store (complete mode); each micro-batch publishes the whole small
  result as a new table version, with station coordinates joined on.
* Aggregates over time, which grow with it, only give the rows that a
  micro-batch changed (update mode). These replace their earlier values in a
  table partitioned by day, so a late event rewrites its own day at most, and a
  watermark can drop old buckets from the state.
* Late events are a stateless filter into an exactly-once file sink.
* Distinct events are emitted once, with the landing time of their earliest
  copy; digests of all events seen are kept in the state store.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from noiselab.functions import bucket_start, from_epoch, utc_date
from noiselab.operators.aggregates import aircraft_label
from noiselab.operators.joins import station_coordinates
from noiselab.operators.ranking import number_rows
from noiselab.plans.dashboard import dashboard_rows
from noiselab.schemas import DASHBOARD_ALTITUDE, FEED_FIELD_NAMES, NOISE_EVENTS, RANKING_MIN_COUNT
from noiselab.sources import store


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored events at ``source`` (a landing folder or a Parquet table) as a stream."""
    reader = spark.readStream.schema(NOISE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def stream_rows(events: DataFrame) -> DataFrame:
    """Dashboard rows over all times with the fixed altitude range (no batch-wide default range)."""
    return dashboard_rows(events, None, None, altitude=DASHBOARD_ALTITUDE)


def station_noise_state(events: DataFrame) -> DataFrame:
    """Running mean level and count per station."""
    return (stream_rows(events).groupBy("location_long", "location_short")
            .agg(F.avg("SEL_dB").alias("mean_sel_db"), F.count(F.lit(1)).alias("events")))


def heatmap_state(events: DataFrame) -> DataFrame:
    """Running summed level and count per station."""
    return (stream_rows(events).groupBy("location_long", "location_short")
            .agg(F.sum("SEL_dB").alias("weight"), F.count(F.lit(1)).alias("events")))


def timeline_state(events: DataFrame, minutes: int = 15, watermark: str | None = None) -> DataFrame:
    """Running mean level and count per station and fixed bucket; late rows update their bucket.

    Without ``watermark`` every bucket stays open. With one (e.g. ``'14 days'``)
    buckets older than the watermark are dropped from state and rows later
    than it are ignored, which bounds the state when run with :func:`upsert_changes`.
    """
    rows = stream_rows(events).withColumn("bucket_start", bucket_start("time", minutes))
    if watermark:
        rows = rows.withWatermark("bucket_start", watermark)
    return (rows.groupBy("location_long", "bucket_start")
            .agg(F.avg("SEL_dB").alias("mean_sel_db"), F.count(F.lit(1)).alias("events")))


def daily_station_state(events: DataFrame) -> DataFrame:
    """Running mean of non-null levels, rows and measured rows per UTC day and station."""
    rows = events.where(F.col("label").isin(21, 32, 33, 34) & F.col("time").isNotNull()
                        & F.col("location_long").isNotNull())
    return (rows.groupBy(utc_date("time").alias("date"), F.col("location_long").alias("station"))
            .agg(F.avg("SEL_dB").alias("sel_db"), F.count(F.lit(1)).alias("events"),
                 F.count("SEL_dB").alias("measured")))


def aircraft_state(events: DataFrame) -> DataFrame:
    """Running mean level and count per ``type (icao_type)``."""
    return (aircraft_label(stream_rows(events)).groupBy("aircraft")
            .agg(F.avg("SEL_dB").alias("mean_sel_db"), F.count(F.lit(1)).alias("events")))


def rank_aircraft(snapshot: DataFrame, min_count: int = RANKING_MIN_COUNT) -> DataFrame:
    """Rank a snapshot of the aircraft aggregate, keeping types with at least ``min_count`` rows."""
    kept = snapshot.where(F.col("events") >= min_count)
    return number_rows(kept, ["mean_sel_db", "aircraft"], "rank").select("aircraft", "mean_sel_db", "events", "rank")


def with_coordinates(snapshot: DataFrame, stations: DataFrame) -> DataFrame:
    """Join station coordinates onto a per-station snapshot."""
    return snapshot.join(station_coordinates(stations), "location_long", "left")


def late_events(events: DataFrame, lateness_seconds: int = 6 * 3600) -> DataFrame:
    """Rows that landed more than ``lateness_seconds`` after they happened, with the delay."""
    delay = F.expr("(unix_micros(fetched_at) - time * 1000000) div 1000000")
    late = events.where(F.col("time").isNotNull()
                        & (F.expr("unix_micros(fetched_at)") > (F.col("time") + lateness_seconds) * 1000000))
    return late.select(from_epoch("time").alias("time"), "location_long", "callsign", "SEL_dB", "fetched_at",
                       delay.cast("long").alias("delay_seconds"))


def first_landings(events: DataFrame) -> DataFrame:
    """Each distinct event of the stream once, with the landing time of its earliest copy.

    Events equal in all feed fields are the same. The state store keeps the
    SHA-256 of every event seen, by station and day, so no batch reads earlier
    output. Needs events to land in ``fetched_at`` order across micro-batches;
    within one, the earliest copy is taken. Events without a time are spread over
    many groups by content, so no group grows without bound.
    """
    def exact(name: str) -> Column:
        return F.col(name) + F.lit(0.0) if events.schema[name].dataType == T.DoubleType() else F.col(name)  # -0.0 equals 0.0.

    rows = events.select(
        F.to_json(F.struct(*[exact(c).alias(c) for c in FEED_FIELD_NAMES])).alias("event"),
        F.unix_micros("fetched_at").alias("landed"), "location_long", F.expr("time div 86400").alias("day")).select(
        "event", "landed", F.unhex(F.sha2("event", 256)).alias("digest"), "location_long",
        F.coalesce("day", -1 - F.pmod(F.xxhash64("event"), F.lit(4096))).alias("day"))
    new = rows.groupBy("location_long", "day").applyInPandasWithState(
        _not_seen, "event string, landed long", "seen binary", "append", GroupStateTimeout.NoTimeout)
    fields = T.StructType([f for f in NOISE_EVENTS.fields if f.name in FEED_FIELD_NAMES])
    return new.select(F.from_json("event", fields).alias("e"), F.timestamp_micros("landed").alias("fetched_at")).select(
        *[F.col("e")[c].alias(c) for c in FEED_FIELD_NAMES], "fetched_at")


def _not_seen(key, batches, state):
    """The events of one station and day whose digest is new, each with its earliest landing."""
    seen = bytes(state.get[0]) if state.exists else b""
    known = {seen[i:i + 32] for i in range(0, len(seen), 32)}
    found: dict[bytes, tuple[int, str]] = {}
    for batch in batches:
        for digest, landed, event in zip(batch["digest"], batch["landed"], batch["event"]):
            if digest not in known and (digest not in found or landed < found[digest][0]):
                found[digest] = landed, event
    state.update((seen + b"".join(found),))
    yield pd.DataFrame({"event": [e for _, e in found.values()], "landed": [t for t, _ in found.values()]})


def upsert_changes(aggregate: DataFrame, keys: list[str], day: Column, out: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None):
    """Run an update-mode aggregate, writing changed rows over those with the same ``keys`` in the table at ``out``.

    The table is partitioned by ``day`` (as ``event_date``), and a micro-batch
    writes only the days in which a row changed. A replayed batch writes the same
    rows again. The aggregate's watermark, if it has one, trims its state; rows
    already written stay.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("event_date", day).persist()
        try:
            days = [r["event_date"] for r in changed.select("event_date").distinct().collect()]
            if not days:
                return
            rows = changed
            if store.current_version(batch.sparkSession, out):
                earlier = store.read_current(batch.sparkSession, out, changed.schema, "event_date").where(F.col("event_date").isin(days))
                rows = changed.unionByName(earlier.join(changed.select(*keys), keys, "left_anti"))
            # Rows are aggregates, so those of a day fit one file.
            store.write_version(rows.repartition("event_date"), out, "event_date", partitions=[str(d) for d in days])
        finally:
            changed.unpersist()

    writer = (aggregate.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_upserted(spark: SparkSession, out: str, columns: str) -> DataFrame:
    """The current rows of a table that :func:`upsert_changes` keeps; none if nothing has arrived yet."""
    if store.current_version(spark, out) is None:
        return spark.createDataFrame([], columns)
    return store.read_current(spark, out, f"{columns}, event_date date", "event_date").drop("event_date")


def publish_snapshots(aggregate: DataFrame, out: str, checkpoint: str, finish=None,
                      available_now: bool = True, processing_time: str | None = None):
    """Run a complete-mode aggregate, publishing each micro-batch's result as a new version of ``out``.

    ``finish`` turns the aggregate snapshot into the published table (a join
    or a ranking on the small result). With ``available_now`` the query
    processes what has landed and stops; otherwise it keeps running with the
    given processing-time trigger and the started query is returned.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.write_version(finish(batch) if finish else batch, out)

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def append_to_table(rows: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None):
    """Append a stream to a Parquet table with the exactly-once file sink."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
