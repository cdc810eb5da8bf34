"""Feed decoding, quarantine, the event store and backfill slices against a plain-Python decoder.

The Python side parses each stored body with ``json`` and applies the rules
row by row; the Spark jobs must give exactly the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from conftest import assert_same_rows, folder
from noiselab import jobs
from noiselab.plans import ingest
from noiselab.schemas import FEED_FIELDS, FEED_RESPONSES
from noiselab.sources import feed, tables

NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _to_double(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.match(v):
        return float(v)
    return None


def _to_int(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v == math.floor(v) else None
    if isinstance(v, str):
        if INTEGER.match(v):
            return int(v)
        if NUMBER.match(v):
            d = float(v)
            return int(d) if d == math.floor(d) else None
    return None


def _to_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _headers(body):
    try:
        env = json.loads(body)
    except (TypeError, ValueError):
        return None, None
    if not isinstance(env, dict) or "metadata" not in env or not isinstance(env.get("rows"), list):
        return None, None
    meta = env["metadata"]
    if isinstance(meta, dict) and isinstance(meta.get("headers"), list):
        return meta["headers"], env["rows"]
    if isinstance(meta, list) and all(isinstance(m, dict) for m in meta):
        return [m.get("headers") for m in meta], env["rows"]
    return None, None


def python_decode(responses: pd.DataFrame):
    """(decoded rows, rejected units) following the feed rules literally."""
    decoded, rejected = [], []
    for r in responses.itertuples(index=False):
        if r.http_status != 200:
            rejected.append((r.response_id, None, "http_error", r.http_status))
            continue
        headers, rows = _headers(r.body)
        if headers is None:
            rejected.append((r.response_id, None, "bad_body", r.http_status))
            continue
        for i, values in enumerate(rows):
            if len(values) != len(headers):
                rejected.append((r.response_id, i, "bad_arity", r.http_status))
                continue
            by_name = {}
            for h, v in zip(headers, values):
                by_name.setdefault(h, v)
            out = {"response_id": r.response_id, "row_index": i}
            for name, dtype in FEED_FIELDS:
                v = by_name.get(name)
                kind = dtype.simpleString()
                out[name] = _to_int(v) if kind in ("bigint", "int") else _to_double(v) if kind == "double" else _to_text(v)
            t = out["time"]
            if t is None or not (r.window_start <= t < r.window_end):
                rejected.append((r.response_id, i, "outside_window", r.http_status))
            decoded.append(out)
    return decoded, rejected


DECODED_COLUMNS = ["response_id", "row_index"] + [n for n, _ in FEED_FIELDS]


def _frame(rows, columns):
    df = pd.DataFrame(rows, columns=columns)
    for name, dtype in FEED_FIELDS:
        if name in df and dtype.simpleString() in ("bigint", "int"):
            df[name] = df[name].astype("Int64")
    return df


def _spark_frame(sdf):
    pdf = sdf.toPandas()
    for name, dtype in FEED_FIELDS:
        if name in pdf and dtype.simpleString() in ("bigint", "int"):
            pdf[name] = pdf[name].astype("Int64")
    return pdf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark):
    root = folder(request.param)
    responses = tables.feed_responses(spark, root)
    decoded, rejected = python_decode(responses.toPandas())
    return root, responses, decoded, rejected


def test_decode_matches_python(landed, spark):
    root, responses, decoded, _ = landed
    expected = _frame(decoded, DECODED_COLUMNS)
    actual = _spark_frame(feed.decode_feed_responses(responses))
    assert_same_rows(actual, expected)


def test_quarantine_matches_python(landed):
    _, responses, _, rejected = landed
    expected = pd.DataFrame(rejected, columns=["response_id", "row_index", "reason", "http_status"])
    actual = feed.quarantine_feed_responses(responses).toPandas()
    actual["row_index"] = actual["row_index"].astype("Int64")
    expected["row_index"] = expected["row_index"].astype("Int64")
    assert_same_rows(actual, expected)


def test_every_envelope_row_is_stored_or_rejected_once(landed):
    _, responses, _, _ = landed
    kept = exploded = feed.exploded_rows(feed.parse_envelopes(responses))
    in_window = kept.where("in_window").select("response_id", "row_index")
    rows_rejected = feed.quarantine_feed_responses(responses).where("row_index IS NOT NULL").select(
        "response_id", "row_index")
    union = in_window.unionByName(rows_rejected)
    assert union.count() == exploded.count() == union.distinct().count()


def test_store_keeps_latest_fetch_and_one_copy(landed):
    _, responses, decoded, rejected = landed
    pdf = responses.toPandas()
    bad_rows = {(r[0], r[1]) for r in rejected if r[1] is not None}
    ok_responses = pdf[(pdf.http_status == 200) & pdf.body.map(lambda b: _headers(b)[0] is not None)]
    latest = (ok_responses.sort_values(["fetched_at", "response_id"])
              .groupby(["area", "window_start"]).tail(1))
    counting = dict(zip(latest.response_id, latest.fetched_at))
    store = {}
    for row in decoded:
        if row["response_id"] not in counting or (row["response_id"], row["row_index"]) in bad_rows:
            continue
        key = tuple(row[n] for n, _ in FEED_FIELDS)
        src = (counting[row["response_id"]], row["response_id"])
        store[key] = max(store.get(key, src), src)
    expected = _frame([(*k, v[0], v[1]) for k, v in store.items()],
                      [n for n, _ in FEED_FIELDS] + ["fetched_at", "response_id"])
    actual = _spark_frame(ingest.store_rows(responses).drop("event_date"))
    assert_same_rows(actual, expected)


def test_ingest_job_writes_partitioned_store_and_rerun_is_identical(spark, tmp_path):
    root = folder("sf0.01")
    first = jobs.ingest_event_store(spark, root, out=str(tmp_path / "store"))
    second = jobs.ingest_event_store(spark, root, out=str(tmp_path / "store"))
    assert first.schema == second.schema
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert [f.name for f in first.schema.fields][-1] == "event_date"
    versions = list((tmp_path / "store" / "events" / "data").iterdir())
    assert any(p.name.startswith("event_date=") for p in versions[0].iterdir())


# Made-up feed responses covering the envelope shapes and dirt the decoder must handle.
HAND_MADE = [
    (1, "north", 3600, 7200, 200, json.dumps({"metadata": {"headers": ["time", "SEL_dB", "label"]},
                                              "rows": [[3700, 61.5, 21], ["3800", "62.0", "32"], [3900, "x", 33],
                                                       [7200, 60.0, 21], [3650, 60.0]]})),
    (2, "north", 3600, 7200, 200, json.dumps({"metadata": [{"headers": "SEL_dB"}, {"headers": "time"}],
                                              "rows": [[70.0, 3999]]})),
    (3, "north", 7200, 10800, 200, '{"metadata": {"headers": ["time"]}, "rows": [[7300]'),
    (4, "north", 7200, 10800, 429, '{"error": "rate limit exceeded"}'),
    (5, "north", 7200, 10800, 200, json.dumps({"metadata": {"headers": ["time"]}, "rows": []})),
    (6, "north", 10800, 14400, 200, None),
    (7, "north", 10800, 14400, 200, json.dumps({"error": "no data"})),
]


def _hand_made(spark):
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(rid, area, ws, we, base + dt.timedelta(minutes=rid), st, body)
            for rid, area, ws, we, st, body in HAND_MADE]
    return spark.createDataFrame(rows, FEED_RESPONSES)


def test_hand_made_envelopes(spark):
    responses = _hand_made(spark)
    got = {(r.response_id, r.row_index): r for r in feed.decode_feed_responses(responses).collect()}
    assert got[(1, 1)].time == 3800 and got[(1, 1)].SEL_dB == 62.0 and got[(1, 1)].label == 32
    assert got[(1, 2)].SEL_dB is None
    assert got[(2, 0)].time == 3999 and got[(2, 0)].SEL_dB == 70.0 and got[(2, 0)].callsign is None
    assert (1, 4) not in got
    reasons = {(r.response_id, r.row_index): r.reason for r in feed.quarantine_feed_responses(responses).collect()}
    assert reasons == {(1, 3): "outside_window", (1, 4): "bad_arity", (3, None): "bad_body",
                       (4, None): "http_error", (6, None): "bad_body", (7, None): "bad_body"}


def test_refetch_replaces_the_window(spark):
    responses = _hand_made(spark)
    stored = ingest.store_rows(responses).collect()
    # Response 2 is the later fetch of window (north, 3600), so only its row is stored.
    assert [(r.time, r.response_id) for r in stored] == [(3999, 2)]


def test_backfill_lists_unusable_slices(spark, tmp_path):
    responses = _hand_made(spark)
    stations = spark.createDataFrame([("A", "a", 52.0, 4.0, "north")], "location_long string, location_short string, "
                                     "latitude double, longitude double, area string")
    out = ingest.backfill_missing_slices(responses, stations, "1970-01-01", "1970-01-02")
    rows = {r.window_start: (r.attempts, r.last_status) for r in out.collect()}
    assert 3600 not in rows and 7200 not in rows
    assert rows[10800] == (2, 200) and rows[0] == (0, None) and len(rows) == 22


def test_bodies_are_parsed_once(spark, root_sf001):
    decoded = feed.decode_feed_responses(tables.feed_responses(spark, root_sf001))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(metadata") == 1
