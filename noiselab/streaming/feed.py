"""Loading feed responses into the event store as they land.

Each micro-batch of responses is decoded on the executors and split three
ways, each appended as a committed version of its own table:

* ``quarantine``: rejected responses and rows with their reason;
* ``responses``: the key (area, window, landing time, id) of every usable response;
* ``landed``: the in-window rows of usable responses, partitioned by event date.

A micro-batch that is replayed after a failure appends the same content
again, which the store build below absorbs. The store is built from the
logs by the same rules as the batch ingest: per window only the latest usable
response counts, and rows equal in all 24 fields collapse to one. Because the
logs are append-only and the build is a pure function of them, stopping and
restarting the stream at any point neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noiselab.functions import utc_date
from noiselab.plans.ingest import STORE_COLUMNS, WINDOW_KEY
from noiselab.schemas import FEED_FIELD_NAMES, FEED_FIELDS, FEED_RESPONSES
from noiselab.sources import store
from noiselab.sources.feed import exploded_rows, parse_envelopes, quarantine_feed_responses


RESPONSE_KEYS = "area string, window_start bigint, fetched_at timestamp, response_id bigint"
LANDED = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_FIELDS]
    + [T.StructField("area", T.StringType(), True), T.StructField("window_start", T.LongType(), True),
       T.StructField("fetched_at", T.TimestampType(), True), T.StructField("response_id", T.LongType(), True),
       T.StructField("event_date", T.DateType(), True)]
)


def response_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored feed responses at ``source`` as a stream."""
    reader = spark.readStream.schema(FEED_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def land_batch(batch: DataFrame, out: str, batch_id: int) -> None:
    """Decode one micro-batch of responses and append its three parts under ``out``."""
    batch = batch.persist()
    try:
        envelopes = parse_envelopes(batch)
        tag = f"{batch_id:012d}"
        store.write_version(quarantine_feed_responses(batch), f"{out}/quarantine", tag=tag)
        store.write_version(envelopes.where("envelope_ok").select(*WINDOW_KEY, "fetched_at", "response_id"),
                            f"{out}/responses", tag=tag)
        rows = exploded_rows(envelopes).where("in_window").select(
            *FEED_FIELD_NAMES, *WINDOW_KEY, "fetched_at", "response_id", utc_date("time").alias("event_date"))
        store.write_version(rows, f"{out}/landed", partition_by="event_date", tag=tag)
    finally:
        batch.unpersist()


def build_store(spark: SparkSession, out: str) -> DataFrame:
    """The event store from the landed logs: latest usable response per window, one copy per event."""
    responses = store.read_all(spark, f"{out}/responses", RESPONSE_KEYS)
    landed = store.read_all(spark, f"{out}/landed", LANDED)
    if responses is None or landed is None:
        return None
    latest = responses.groupBy(*WINDOW_KEY).agg(F.max(F.struct("fetched_at", "response_id")).alias("_l"))
    counting = latest.select(F.col("_l.response_id").alias("response_id"))
    kept = landed.join(counting, "response_id", "left_semi")
    collapsed = kept.groupBy(*FEED_FIELD_NAMES).agg(F.max(F.struct("fetched_at", "response_id")).alias("_src"))
    return collapsed.select(*FEED_FIELD_NAMES, F.col("_src.fetched_at").alias("fetched_at"),
                            F.col("_src.response_id").alias("response_id"), utc_date("time").alias("event_date"))


def run_ingest(responses: DataFrame, out: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Start the landing query; with ``available_now`` process what has landed, then stop."""
    writer = (responses.writeStream.foreachBatch(lambda b, i: land_batch(b, out, i))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def compact_store(spark: SparkSession, out: str) -> str | None:
    """Write the current store as a new version of ``<out>/events``, partitioned by event date."""
    built = build_store(spark, out)
    if built is None:
        return None
    return store.write_version(built.select(*STORE_COLUMNS), f"{out}/events", partition_by="event_date")
