"""Fetching events from the remote event service as a Spark data source.

The service answers one request per area and time window with a feed
envelope. The data source plans one input partition per (area, time slice),
so a long window becomes many small requests spread over the executors; each
task returns the raw response (status and body), and decoding is left to the
same Spark expressions that decode stored responses
(:mod:`noiselab.sources.feed`). Filters on ``window_start`` and ``area`` prune
slices before any request is made; Spark still re-applies them.

The same source can be read as a stream (:func:`event_feed_stream`). Its offsets are
slice times, so a restarted query goes on with the first slice it has not finished.

The request itself is a callable ``fetch(area, start, end, labels, fields)``
returning ``(http_status, body)``; :func:`http_fetch` builds one for an HTTP
endpoint from a URL template, and :func:`patient` makes one that spares an
overloaded service.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import random
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from http.client import HTTPException

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, GreaterThan, GreaterThanOrEqual, In, InputPartition,
    LessThan, LessThanOrEqual,
)

from noiselab.functions import epoch_of_day
from noiselab.schemas import AIRCRAFT_LABELS, FEED_FIELD_NAMES

# Readers run in Python workers; ship this module by value so workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "noise_event_feed"
RESPONSE_SCHEMA = ("response_id bigint, area string, window_start bigint, window_end bigint, "
                   "fetched_at timestamp, http_status int, body string")


def http_fetch(url_template: str, timeout: float = 60.0):
    """A fetch callable for an HTTP endpoint.

    ``url_template`` may use ``{start}``, ``{end}`` and ``{area}`` (epoch
    seconds and area name) and ``{labels}`` and ``{fields}`` (comma lists),
    all URL-quoted.
    """
    def fetch(area, start, end, labels, fields):
        url = url_template.format(
            start=start, end=end, area=urllib.parse.quote(str(area)),
            labels=urllib.parse.quote(",".join(str(x) for x in labels)),
            fields=urllib.parse.quote(",".join(fields)))
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return err.code, body
    return fetch


NO_ANSWER = 0
TIMED_OUT = (408, 504)
TRY_AGAIN = (NO_ANSWER, *TIMED_OUT, 429, 500, 502, 503)


def attempted(fetch, *request):
    """``fetch(*request)``, with a failed transfer as an answer: status 408 after a timeout, else 0, and the reason as body."""
    try:
        return fetch(*request)
    except (OSError, HTTPException, UnicodeDecodeError) as err:
        late = isinstance(err, TimeoutError) or isinstance(getattr(err, "reason", None), TimeoutError)
        return 408 if late else NO_ANSWER, f"{type(err).__name__}: {err}"


def _envelope(body):
    """The column names and the parsed envelope of a complete answer, or None."""
    try:
        envelope = json.loads(body)
        meta, rows = envelope["metadata"], envelope["rows"]
        names = meta["headers"] if isinstance(meta, dict) else [m["headers"] for m in meta]
        return (names, envelope) if isinstance(rows, list) else None
    except (KeyError, TypeError, ValueError):
        return None


def patient(fetch, attempts: int = 6, first_wait: float = 1.0, longest_wait: float = 60.0, shortest_slice: int = 60):
    """A fetch callable that gets whole answers from an overloaded service without pressing it.

    After a refusal (429 or 5xx), a failed transfer or an answer cut short it asks again,
    ``attempts`` times in all, and waits about twice as long each time. A slice that
    times out is asked for in halves, down to ``shortest_slice`` seconds, whose rows
    are put together again. If a part stays without a whole answer, the slice gets
    that part's last answer. Other refusals, such as 404, are final.
    """
    def ask(area, start, end, labels, fields):
        wait = first_wait
        for attempt in range(1, attempts + 1):
            status, body = attempted(fetch, area, start, end, labels, fields)
            if status in TIMED_OUT and end - start >= 2 * shortest_slice:
                return in_halves(area, start, end, labels, fields)
            if status not in TRY_AGAIN and (status != 200 or _envelope(body)):
                break
            if attempt < attempts:
                # Tasks that were refused together must not come back together.
                time.sleep(wait * random.uniform(0.5, 1.0))
                wait = min(2 * wait, longest_wait)
        return status, body

    def in_halves(area, start, end, labels, fields):
        middle = (start + end) // 2
        parts = []
        for begin, stop in ((start, middle), (middle, end)):
            status, body = ask(area, begin, stop, labels, fields)
            part = _envelope(body) if status == 200 else None
            if part is None:
                return status, body
            parts.append(part)
        (names, whole), (other_names, other) = parts
        if names != other_names:
            return NO_ANSWER, "the parts of the slice have different columns"
        whole["rows"] += other["rows"]
        return 200, json.dumps(whole)
    return ask


class SlicePartition(InputPartition):
    """One request: an area and a half-open time slice."""

    def __init__(self, area: str, start: int, end: int):
        super().__init__((area, start, end))
        self.area, self.start, self.end = area, start, end


class SliceRequests:
    """What the batch and the stream reader share: the options, and one request per slice."""

    def __init__(self, options, fetch):
        self.start = int(options["start"])
        self.end = int(options["end"]) if "end" in options else None
        self.slice = int(options.get("slice_seconds", 3600))
        self.areas = [a for a in options.get("areas", "").split(",") if a]
        self.labels = [int(x) for x in options.get("labels", ",".join(map(str, AIRCRAFT_LABELS))).split(",") if x]
        self.fields = [f for f in options.get("fields", ",".join(FEED_FIELD_NAMES)).split(",") if f]
        self.fetch = fetch if fetch is not None else patient(http_fetch(options["url"]))

    def slices(self, start: int, end: int):
        return [SlicePartition(area, s, min(s + self.slice, end)) for area in self.areas for s in range(start, end, self.slice)]

    def read(self, partition):
        status, body = attempted(self.fetch, partition.area, partition.start, partition.end, self.labels, self.fields)
        fetched_at = _dt.datetime.now(_dt.timezone.utc)
        digest = hashlib.sha1(f"{partition.area}|{partition.start}|{fetched_at.isoformat()}".encode())
        response_id = int(digest.hexdigest()[:15], 16)
        yield (response_id, partition.area, partition.start, partition.end, fetched_at, int(status), body)


class EventFeedReader(SliceRequests, DataSourceReader):
    def __init__(self, options, fetch):
        super().__init__(options, fetch)
        self.keep_start = []

    def _kept(self, s: int) -> bool:
        checks = {"GreaterThan": s.__gt__, "GreaterThanOrEqual": s.__ge__, "LessThan": s.__lt__,
                  "LessThanOrEqual": s.__le__, "EqualTo": s.__eq__}
        return all(checks[op](v) for op, v in self.keep_start)

    def partitions(self):
        return [p for p in self.slices(self.start, self.end) if self._kept(p.start)]


class EventFeedStreamReader(SliceRequests, DataSourceStreamReader):
    """Slices become readable ``delay_seconds`` after they end; an offset is the time up to which all are requested."""

    def __init__(self, options, fetch):
        super().__init__(options, fetch)
        self.delay = int(options.get("delay_seconds", 600))

    def initialOffset(self):
        return {"time": self.start}

    def latestOffset(self):
        ready = int(time.time()) - self.delay
        if self.end is not None:
            ready = min(ready, self.end)
        return {"time": self.start + max(0, ready - self.start) // self.slice * self.slice}

    def partitions(self, start, end):
        return self.slices(start["time"], end["time"])

    def commit(self, end):
        """Nothing to release: Spark's checkpoint holds the offset."""


class PushdownEventFeedReader(EventFeedReader):
    """The reader with slice pruning by pushed filters (needs ``spark.sql.python.filterPushdown.enabled``)."""

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) else None
            if column == "window_start" and isinstance(
                    f, (GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual, EqualTo)):
                self.keep_start.append((type(f).__name__, f.value))
            elif column == "area" and isinstance(f, (EqualTo, In)):
                allowed = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.areas = [a for a in self.areas if a in allowed]
            yield f


class EventFeedSource(DataSource):
    """``spark.read.format("noise_event_feed")`` with options start, end (epoch seconds), areas, labels,
    fields, slice_seconds and url. A subclass made by :func:`register` may carry its own fetch callable."""

    fetch = None

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        cls = PushdownEventFeedReader if self.options.get("pushdown") == "true" else EventFeedReader
        return cls(self.options, type(self).fetch)

    def streamReader(self, schema):
        return EventFeedStreamReader(self.options, type(self).fetch)


def register(spark: SparkSession, fetch=None) -> None:
    """Register the feed source, optionally with a fetch callable instead of HTTP."""
    source = type("EventFeedSourceWithFetch", (EventFeedSource,), {"fetch": staticmethod(fetch)}) if fetch else EventFeedSource
    spark.dataSource.register(source)


def _options(start, areas, labels, fields, slice_seconds: int, url: str | None) -> dict[str, str]:
    options = {"start": str(epoch_of_day(start)), "areas": ",".join(areas), "labels": ",".join(str(x) for x in labels),
               "fields": ",".join(fields), "slice_seconds": str(int(slice_seconds))}
    return options | ({"url": url} if url else {})


def read_event_feed(spark: SparkSession, start, end, areas, labels=AIRCRAFT_LABELS, fields=FEED_FIELD_NAMES,
                    slice_seconds: int = 3600, fetch=None, url: str | None = None) -> DataFrame:
    """Raw responses of the service for ``[start, end)`` (UTC dates), one request per area and slice.

    Every action on the result requests the slices again;
    :func:`noiselab.plans.landing.fetch_event_window` stores the answers first.
    """
    register(spark, fetch)
    return (spark.read.format(SOURCE_NAME).options(**_options(start, areas, labels, fields, slice_seconds, url))
            .option("end", str(epoch_of_day(end)))
            .option("pushdown", spark.conf.get("spark.sql.python.filterPushdown.enabled", "false").lower())).load()


def event_feed_stream(spark: SparkSession, start, areas, labels=AIRCRAFT_LABELS, fields=FEED_FIELD_NAMES,
                      slice_seconds: int = 3600, delay_seconds: int = 600, end=None, fetch=None,
                      url: str | None = None) -> DataFrame:
    """Raw responses of the service from ``start`` (a UTC date) on, as a stream that asks for each slice once it is over.

    ``delay_seconds`` gives stations time to deliver a slice's last events; with ``end``
    the stream stops growing at that date. A restarted query requests no slice of a
    finished batch again. Failed requests are rows too, with their status, so
    :func:`noiselab.streaming.feed.run_ingest` quarantines them and
    ``backfill_missing_slices`` lists their slices.
    """
    register(spark, fetch)
    reader = (spark.readStream.format(SOURCE_NAME).options(**_options(start, areas, labels, fields, slice_seconds, url))
              .option("delay_seconds", str(int(delay_seconds))))
    return (reader if end is None else reader.option("end", str(epoch_of_day(end)))).load()


def http_answers(url: str | None, labels=AIRCRAFT_LABELS, fields=FEED_FIELD_NAMES, fetch=None, parallel: int = 32):
    """Answer requests of :mod:`noiselab.plans.landing` from an HTTP endpoint, one call per slice in ``parallel`` tasks.

    Calls are :func:`patient`, unless ``fetch`` is given. What still fails is an answer too, so it is landed and requested again.
    """
    call = fetch or patient(http_fetch(url))

    def answer(area, start, end):
        status, body = attempted(call, area, start, end, list(labels), list(fields))
        return _dt.datetime.now(_dt.timezone.utc), int(status), body

    def answers(requests: DataFrame) -> DataFrame:
        got = F.udf(answer, "fetched_at timestamp, http_status int, body string").asNondeterministic()
        # The number of tasks is also what bounds the load on the service.
        dealt = requests.repartition(parallel, "area", "window_start")
        called = dealt.select("area", "window_start", "window_end", "attempt",
                              F.inline(F.array(got("area", "window_start", "window_end"))))
        return called.select(F.xxhash64("area", "window_start", "attempt", "fetched_at").alias("response_id"),
                             "area", "window_start", "window_end", "fetched_at", "http_status", "body")
    return answers
