"""From the event service to the daily noise and weather table: landing, retries and the stored tables between."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

from conftest import assert_same_rows, folder
from noiselab import jobs
from noiselab.plans import landing
from noiselab.plans import weather as wx
from noiselab.sources import event_service, store, tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BODY = json.dumps({"metadata": {"headers": ["time"]}, "rows": []})


def made_up_service(area, start, end, labels, fields):
    """A made-up service for the test: 'down' never answers well, 'cut' sends half a body."""
    if area == "down":
        raise ConnectionRefusedError("made-up refusal")
    return 200, BODY[:20] if area == "cut" else BODY


def test_failed_slices_are_requested_again_and_listed(spark, tmp_path):
    out = str(tmp_path)
    slices = spark.createDataFrame([(a, h * 3600, (h + 1) * 3600) for a in ("up", "down", "cut") for h in range(2)],
                                   "area string, window_start long, window_end long")
    answers = event_service.http_answers(None, fetch=made_up_service, parallel=2)
    landed = landing.land_event_window(slices, answers, out, max_rounds=3).collect()
    assert sorted((r.area, r.attempt, r.usable) for r in landed) == sorted(
        [("up", 1, True)] * 2 + [(a, k, False) for a in ("down", "cut") for k in (1, 2, 3)] * 2)
    assert len({r.response_id for r in landed}) == len(landed)
    assert store.read_current(spark, f"{out}/open_slices").count() == 4

    mended = event_service.http_answers(None, fetch=lambda *request: (200, BODY), parallel=2)
    again = landing.land_event_window(slices, mended, out).collect()
    assert len(again) == len(landed) + 4
    assert {(r.area, r.attempt) for r in again if r.usable} == {("up", 1), ("down", 4), ("cut", 4)}
    assert store.read_current(spark, f"{out}/open_slices").count() == 0


def test_daily_noise_weather_from_landed_files(spark, tmp_path):
    root = folder("sf0.01")
    got = jobs.noise_weather_from_landing(spark, root, out=str(tmp_path))
    assert "PartitionFilters: [isnotnull(event_date" in got._jdf.queryExecution().toString()
    events = jobs.ingest_event_store(spark, root, str(tmp_path / "events_only")).drop("event_date")
    weather = jobs.import_weather_workbooks(spark, root, str(tmp_path / "weather_only")).where("STN = 240")
    expected = wx.daily_noise_weather(wx.station_daily_noise(events), weather)
    assert got.count() > 0
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_landing_the_same_responses_again_changes_nothing(spark, tmp_path):
    root, twice = folder("sf0.001"), str(tmp_path / "twice")
    responses = tables.feed_responses(spark, root)
    responses.unionByName(responses.selectExpr("response_id + 1000000 AS response_id", "* EXCEPT (response_id)")
                          ).write.parquet(f"{twice}/feed_responses.parquet")
    tables.workbooks(spark, root).write.parquet(f"{twice}/workbooks.parquet")
    once = jobs.noise_weather_from_landing(spark, root, out=str(tmp_path / "a")).toPandas()
    assert_same_rows(jobs.noise_weather_from_landing(spark, twice, out=str(tmp_path / "b")).toPandas(), once)
