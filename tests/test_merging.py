"""Merging re-fetched windows into the day-partitioned store, and the noise corrections that follow."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, folder
from noiselab import jobs
from noiselab.plans import ingest, weather
from noiselab.schemas import FEED_FIELD_NAMES, FEED_RESPONSES, NOISE_EVENTS
from noiselab.sources import store, tables
from test_edge_cases import event, events_df, stations_df

DAY = 1_740_787_200
LANDED = datetime.datetime(2025, 3, 9)


def _files(rows):
    return {r.f for r in rows.select(F.input_file_name().alias("f")).collect()}


def _response(spark, number, hour, events, area="north", status=200):
    """A made-up answer of the feed for one hour after ``DAY``."""
    names = list(FEED_FIELD_NAMES)
    body = json.dumps({"metadata": {"headers": names}, "rows": [[e[n] for n in names] for e in events]})
    start = DAY + 3600 * hour
    return spark.createDataFrame([(number, area, start, start + 3600, LANDED, status, body)], FEED_RESPONSES)


def test_only_days_of_refetched_windows_are_written(spark, tmp_path):
    path = str(tmp_path / "events")
    kept = [event(time=DAY - 86400), event(time=DAY + 7200, SEL_dB=61.0), event(time=None), event(time=DAY + 60, location_long="Unlisted")]
    old = [event(time=DAY + 60, SEL_dB=70.0), event(time=DAY + 90, SEL_dB=72.0), event(time=DAY + 90, location_long="Beta")]
    stored = events_df(spark, kept + old)
    store.write_version(stored.withColumn("event_date", ingest.utc_date("time")), path, "event_date")
    files = _files(store.read_current(spark, path, partition_by="event_date"))
    new = [event(time=DAY + 60, SEL_dB=70.0), event(time=DAY + 90, SEL_dB=80.0), event(time=DAY + 90, SEL_dB=None)]
    batch = _response(spark, 1, 0, new)
    before, after = ingest.merge_into_store(path, batch, stations_df(spark))
    changes = {(r.date.isoformat(), r.station): tuple(r)[2:] for r in ingest.noise_changes(before, after).collect()}
    assert changes == {("2025-03-01", "Alpha"): (3, 4, pytest.approx(203 / 3), pytest.approx(211 / 3)), ("2025-03-01", "Beta"): (1, 0, 70.0, None)}
    merged = store.read_current(spark, path, partition_by="event_date")
    assert sorted((r.time or 0, r.location_long, r.SEL_dB or 0) for r in merged.collect()) == sorted(
        (e["time"] or 0, e["location_long"], e["SEL_dB"] or 0) for e in kept + new)
    assert len(files & _files(merged)) == 2
    again = ingest.merge_into_store(path, batch, stations_df(spark))
    assert ingest.noise_changes(*again).count() == 0


def test_merged_store_and_corrections_over_the_stored_tables(spark, tmp_path):
    root = folder("sf0.01")
    events, responses, stations = (f(spark, root) for f in (tables.noise_events, tables.feed_responses, tables.stations))
    whole = ingest.merge_refetched_windows(events, responses, stations)
    merged = jobs.merge_refetched_windows(spark, root, str(tmp_path / "merge"))
    assert merged.columns == NOISE_EVENTS.names
    assert merged.exceptAll(whole).count() == 0 and merged.count() == whole.count()
    changed = jobs.daily_noise_corrections(spark, root, str(tmp_path / "corrections"))

    def daily(rows):
        return weather.station_daily_noise(rows.where("time IS NOT NULL AND location_long IS NOT NULL"), None, None)

    # Station-days that are not listed keep their rows.
    unlisted = [daily(rows).join(changed, ["date", "station"], "left_anti").toPandas() for rows in (events, whole)]
    assert_same_rows(*unlisted)
    both = changed.join(daily(whole), ["date", "station"], "left")
    assert changed.count() > 0 and both.where("NOT (events_after <=> coalesce(events, 0)) OR abs(sel_db_after - sel_db) > 1e-9").count() == 0
    assert_same_rows(spark.table("corrected_daily_noise").toPandas(), daily(whole).toPandas())


def test_merging_writes_each_stored_row_once(spark, tmp_path):
    root, out = folder("sf0.001"), tmp_path / "corrections"
    jobs.daily_noise_corrections(spark, root, str(out))
    merged = store.read_current(spark, str(out / "events"), partition_by="event_date").count()
    assert merged > 0 and spark.read.parquet(str(out / "events" / "data")).count() == merged


def test_rows_outside_the_batch_windows_are_inserted_once(spark):
    """Made-up rows of an unlisted station and of the other area, which no window of the batch replaces."""
    stray = [event(time=DAY + 60, location_long="Unlisted"), event(time=DAY + 61, location_long=None)]
    batch = _response(spark, 1, 0, [event(time=DAY + 60), *stray])
    stored = events_df(spark, [*stray, event(time=DAY + 60, SEL_dB=1.0)])
    once = ingest.merge_refetched_windows(stored, batch, stations_df(spark))
    # Equal stored rows that landed at another time are other rows.
    assert once.count() == 5
    twice = ingest.merge_refetched_windows(once, batch, stations_df(spark))
    assert twice.exceptAll(once).count() == 0 and twice.count() == 5
