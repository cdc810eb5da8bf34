"""Streaming jobs end with the same tables as the batch computations, across stops and restarts.

The tests land the stored events in several files ordered by landing time and
run each stream twice: once over the first files, then again after the rest
have landed, resuming from the checkpoint.
"""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest
from pyspark.sql import Window

from conftest import assert_same_rows, folder
from noiselab.plans import dashboard as dash
from noiselab.plans import ingest, quality
from noiselab.schemas import DASHBOARD_ALTITUDE, FEED_RESPONSES
from noiselab.sources import store, tables
from noiselab.streaming import events as stream
from noiselab.streaming import feed as stream_feed
from test_edge_cases import event, events_df

PARTS = 4


def _land(df, landing, parts, order_col="fetched_at"):
    """Write ``df`` as ``parts`` files ordered by landing time, returning their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{landing}/part-{p:02d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def events_root():
    return folder("sf0.01")


@pytest.fixture(scope="module")
def landed_events(spark, events_root, tmp_path_factory):
    base = tmp_path_factory.mktemp("landing")
    staging = str(base / "staging")
    paths = _land(tables.noise_events(spark, events_root), staging, PARTS)
    return base, paths


def _run_twice(spark, base, paths, name, run):
    """Run ``run(source)`` over the first half of the files, then over all of them."""
    landing = base / f"{name}-in"
    landing.mkdir()
    first, rest = paths[: PARTS // 2], paths[PARTS // 2:]
    for p in first:
        spark.read.parquet(p).write.parquet(str(landing / p.rsplit("/", 1)[1]))
    run(stream.event_stream(spark, str(landing) + "/*", max_files_per_trigger=1))
    for p in rest:
        spark.read.parquet(p).write.parquet(str(landing / p.rsplit("/", 1)[1]))
    run(stream.event_stream(spark, str(landing) + "/*", max_files_per_trigger=1))


def test_station_noise_stream(spark, landed_events, events_root):
    base, paths = landed_events
    out, ckpt = str(base / "station_out"), str(base / "station_ckpt")
    stations = tables.stations(spark, events_root)
    _run_twice(spark, base, paths, "station", lambda s: stream.publish_snapshots(
        stream.station_noise_state(s), out, ckpt, lambda snap: stream.with_coordinates(snap, stations)))
    rows = dash.dashboard_rows(tables.noise_events(spark, events_root), None, None, altitude=DASHBOARD_ALTITUDE)
    expected = dash.station_noise(rows, stations).drop("radius")
    actual = store.read_current(spark, out).select(*expected.columns)
    assert_same_rows(actual.toPandas(), expected.toPandas())


def test_timeline_and_daily_streams(spark, landed_events, events_root):
    base, paths = landed_events
    events = tables.noise_events(spark, events_root)
    for name, state, keys, day in (
            ("timeline", stream.timeline_state, ["location_long", "bucket_start"], F.to_date("bucket_start")),
            ("daily", stream.daily_station_state, ["date", "station"], F.col("date"))):
        out, ckpt = str(base / f"{name}_out"), str(base / f"{name}_ckpt")
        _run_twice(spark, base, paths, name, lambda s: stream.upsert_changes(state(s), keys, day, out, ckpt))
        expected = state(events)
        found = store.read_current(spark, out, partition_by="event_date").select(*expected.columns)
        assert_same_rows(found.toPandas(), expected.toPandas())


def test_late_events_rewrite_their_day_only_and_old_buckets_leave_the_state(spark, tmp_path):
    """Made-up events of six days in landing order, the last batch with one more event of the day before."""
    out, ckpt, landing = str(tmp_path / "out"), str(tmp_path / "ckpt"), tmp_path / "in"
    landing.mkdir()
    start, kept, files = 1_736_000_000 // 86400 * 86400, [], []
    batches = [[d * 86400 + q * 900 for q in range(40)] for d in range(6)] + [[4 * 86400 + 900]]
    for i, seconds in enumerate(batches):
        rows = events_df(spark, [event(time=start + s, SEL_dB=60.0 + i) for s in seconds])
        rows.coalesce(1).write.parquet(str(landing / f"part-{i}"))
        query = stream.upsert_changes(
            stream.timeline_state(stream.event_stream(spark, f"{landing}/*"), 15, "2 days"),
            ["location_long", "bucket_start"], F.to_date("bucket_start"), out, ckpt)
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        table = store.read_current(spark, out, partition_by="event_date")
        files.append({r.f for r in table.select(F.input_file_name().alias("f")).distinct().collect()})
    assert max(kept) < 6 * 40 and kept[-1] <= 4 * 40
    assert table.count() == 6 * 40
    assert table.where((F.unix_seconds("bucket_start") == start + 4 * 86400 + 900)).first().mean_sel_db == 65.0
    assert len(files[-2] - files[-1]) == 1 and len(files[-1] - files[-2]) == 1


def test_aircraft_ranking_stream(spark, landed_events, events_root):
    base, paths = landed_events
    out, ckpt = str(base / "rank_out"), str(base / "rank_ckpt")
    _run_twice(spark, base, paths, "rank", lambda s: stream.publish_snapshots(
        stream.aircraft_state(s), out, ckpt, stream.rank_aircraft))
    rows = dash.dashboard_rows(tables.noise_events(spark, events_root), None, None, altitude=DASHBOARD_ALTITUDE)
    assert_same_rows(store.read_current(spark, out).toPandas(), dash.aircraft_ranking(rows).toPandas())


def test_late_events_stream(spark, landed_events, events_root):
    base, paths = landed_events
    out, ckpt = str(base / "late_out"), str(base / "late_ckpt")
    _run_twice(spark, base, paths, "late", lambda s: stream.append_to_table(stream.late_events(s), out, ckpt))
    expected = stream.late_events(tables.noise_events(spark, events_root))
    assert_same_rows(spark.read.parquet(out).toPandas(), expected.toPandas())


def test_distinct_events_stream_equals_batch(spark, landed_events, events_root):
    base, paths = landed_events
    out, ckpt = str(base / "distinct_out"), str(base / "distinct_ckpt")
    _run_twice(spark, base, paths, "distinct", lambda s: stream.append_to_table(stream.first_landings(s), out, ckpt))
    expected = (quality.distinct_events(tables.noise_events(spark, events_root))
                .drop("copies").withColumnRenamed("first_fetched_at", "fetched_at"))
    actual = spark.read.parquet(out)
    assert_same_rows(actual.toPandas(), expected.toPandas())


def test_ingest_stream_equals_batch_ingest(spark, tmp_path):
    root = folder("sf0.01")
    responses = tables.feed_responses(spark, root)
    paths = _land(responses, str(tmp_path / "staging"), PARTS)
    landing = tmp_path / "in"
    landing.mkdir()
    out, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    for i, p in enumerate(paths):
        spark.read.parquet(p).write.parquet(str(landing / f"part-{i:02d}"))
        if i in (1, PARTS - 1):
            source = stream_feed.response_stream(spark, str(landing) + "/*", max_files_per_trigger=1)
            stream_feed.run_ingest(source, out, ckpt)
    version = stream_feed.compact_store(spark, out)
    actual = store.read_version(spark, f"{out}/events", version).select(*ingest.STORE_COLUMNS)
    expected = ingest.store_rows(spark.read.schema(FEED_RESPONSES).parquet(tables.table_path(root, "feed_responses")))
    assert_same_rows(actual.toPandas(), expected.select(*ingest.STORE_COLUMNS).toPandas())
