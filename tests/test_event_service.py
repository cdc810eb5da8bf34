"""The remote event service source: one request per area and slice, decoded like stored responses."""

from __future__ import annotations

import json
import sys

from http.client import IncompleteRead

from pyspark import cloudpickle

from noiselab.plans import ingest, landing
from noiselab.sources import event_service, store
from noiselab.streaming import feed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = 1740787200  # 2025-03-01 00:00 UTC


def made_up_service(area, start, end, labels, fields):
    """A made-up service for the test: one event per hour mid-slice, a failure at 05:00 for 'east'."""
    if area == "east" and start == DAY + 5 * 3600:
        return 503, None
    rows = [[start + 1800, f"{area}-station", 60.0 + (start - DAY) / 3600, 21],
            [start + 1900, f"{area}-station", 61.0, 99],
            [end + 10, f"{area}-station", 62.0, 21]]
    return 200, json.dumps({"metadata": {"headers": ["time", "location_long", "SEL_dB", "label"]}, "rows": rows})


def test_responses_have_one_partition_per_slice(spark):
    raw = event_service.read_event_feed(spark, "2025-03-01", "2025-03-02", ["east"], slice_seconds=7200,
                                        fetch=made_up_service)
    assert raw.rdd.getNumPartitions() == 12
    assert sorted(r.window_start for r in raw.collect()) == [DAY + 7200 * i for i in range(12)]


def crowded_service(log):
    """A made-up service for the test: times out above 900 seconds, refuses first requests, cuts second ones short."""
    asked = {}

    def fetch(area, start, end, labels, fields):
        log.append((area, start, end))
        if end - start > 900:
            raise TimeoutError("made-up timeout")
        asked[start] = asked.get(start, 0) + 1
        if asked[start] == 1:
            return 429, None
        if asked[start] == 2:
            raise IncompleteRead(b"{")
        rows = [[t, f"{area}-station", 60.0, 21] for t in range(start, end, 300)]
        body = json.dumps({"metadata": {"headers": ["time", "location_long", "SEL_dB", "label"]}, "rows": rows})
        return 200, body[:30] if asked[start] == 3 else body
    return fetch


def test_an_overloaded_service_is_read_completely(spark, tmp_path, monkeypatch):
    waits, log = [], []
    monkeypatch.setattr(event_service.time, "sleep", waits.append)
    status, body = event_service.patient(crowded_service(log))("east", DAY, DAY + 3600, [21], ["time"])
    assert status == 200 and [r[0] for r in json.loads(body)["rows"]] == list(range(DAY, DAY + 3600, 300))
    assert len(waits) == 4 * 3 and all(0.5 <= a <= 1 and 1 <= b <= 2 and 2 <= c <= 4 for a, b, c in zip(*[iter(waits)] * 3))
    assert event_service.patient(lambda *request: (404, "none"))("east", DAY, DAY + 3600, [], []) == (404, "none")
    assert len(waits) == 12
    assert event_service.patient(lambda *request: (503, None), attempts=8)("east", DAY, DAY + 60, [], []) == (503, None)
    assert len(waits) == 19 and max(waits) <= 60

    answers = event_service.http_answers(None, fetch=event_service.patient(crowded_service([]), first_wait=0.001), parallel=2)
    areas = spark.createDataFrame([("east",), ("west",)], "area string")
    hours = ingest.slice_grid(areas, "2025-03-01", "2025-03-02").where(f"window_start < {DAY + 3 * 3600}")
    rows = landing.fetch_event_window(hours, answers, str(tmp_path)).collect()
    assert sorted((r.location_long, r.time) for r in rows) == [
        (f"{a}-station", t) for a in ("east", "west") for t in range(DAY, DAY + 3 * 3600, 300)]
    assert store.read_current(spark, f"{tmp_path}/open_slices").count() == 0


def test_fetching_reports_slices_that_fail(spark, tmp_path):
    areas = spark.createDataFrame([("east",), ("west",)], "area string")
    answers = event_service.http_answers(None, fetch=made_up_service, parallel=2)
    rows = landing.fetch_event_window(ingest.slice_grid(areas, "2025-03-01", "2025-03-02"), answers, str(tmp_path), max_rounds=2)
    # 24 slices per area, one aircraft row kept per slice, except the failed request.
    assert rows.count() == 47 and rows.columns[-1] == "fetched_at"
    assert all(r.label == 21 and DAY <= r.time < DAY + 86400 for r in rows.collect())
    failed = store.read_current(spark, f"{tmp_path}/open_slices").collect()
    assert [(r.area, r.window_start, r.attempt) for r in failed] == [("east", DAY + 5 * 3600, 3)]


def test_a_restarted_stream_requests_no_slice_again(spark, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def follow(end):
        stream = event_service.event_feed_stream(spark, "2025-03-01", ["east", "west"], slice_seconds=4 * 3600, end=end,
                                                 fetch=made_up_service)
        feed.run_ingest(stream, out, checkpoint)

    follow("2025-03-02")
    first = {r.response_id for r in store.read_all(spark, f"{out}/responses").collect()}
    follow("2025-03-02")
    assert {r.response_id for r in store.read_all(spark, f"{out}/responses").collect()} == first
    follow("2025-03-03")
    landed = store.read_all(spark, f"{out}/responses").collect()
    assert first < {r.response_id for r in landed}
    assert sorted((r.area, r.window_start) for r in landed) == [
        (a, DAY + 4 * 3600 * i) for a in ("east", "west") for i in range(12)]
