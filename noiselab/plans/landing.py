"""Landing the event service's raw answers, slice by slice, until each slice has a usable one.

Requests go out in rounds: one request for every open slice, spread over the
executors. Each round's answers are written to the landing table before the next
round starts, so a stopped job resumes where it was, and a rerun requests only
slices whose landed answers are all unusable.

The service is a function from requests (``area, window_start, window_end,
attempt``) to answers (the columns of the stored responses); a request may stay
without an answer. :func:`noiselab.sources.event_service.http_answers` makes one
for an HTTP endpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noiselab.schemas import AIRCRAFT_LABELS, FEED_FIELD_NAMES, FEED_RESPONSES
from noiselab.sources import store
from noiselab.sources.feed import exploded_rows, parse_envelopes

log = logging.getLogger(__name__)

SLICE = ("area", "window_start")


def usable_answer() -> Column:
    """Whether an answer succeeded and its body is a JSON object with ``metadata`` and ``rows``."""
    body = F.try_parse_json("body")
    parts = [F.try_variant_get(body, f"$.{name}", "variant").isNotNull() for name in ("metadata", "rows")]
    return F.coalesce((F.col("http_status") == 200) & parts[0] & parts[1], F.lit(False))


def open_slices(slices: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Slices without a usable landed answer, with the number of their next attempt."""
    wanted = slices.select(*SLICE, "window_end").distinct()
    if landed is None:
        return wanted.withColumn("attempt", F.lit(1))
    tried = landed.groupBy(*SLICE).agg(F.max("attempt").alias("_tried"), F.max("usable").alias("_done"))
    return wanted.join(tried, list(SLICE), "left").where(~F.coalesce("_done", F.lit(False))).select(
        *SLICE, "window_end", (F.coalesce("_tried", F.lit(0)) + 1).alias("attempt"))


def land_event_window(slices: DataFrame, answers: Callable[[DataFrame], DataFrame], out: str,
                      max_rounds: int | None = None) -> DataFrame:
    """Request every slice until it has a usable answer; returns the landed answers of these slices.

    Stops when no slice is open, when a round brings no answer at all, or after
    ``max_rounds``. Answers are appended to ``<out>/landing``; slices left without
    a usable answer are written to ``<out>/open_slices`` and logged.
    """
    spark = slices.sparkSession
    landing = f"{out}/landing"
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        requests = open_slices(slices, store.read_all(spark, landing))
        answered = answers(requests).join(requests.select(*SLICE, "attempt"), list(SLICE)).select(
            *FEED_RESPONSES.names, "attempt", usable_answer().alias("usable"))
        version = store.write_version(answered, landing)
        rounds += 1
        if store.read_version(spark, landing, version).isEmpty():
            break
    landed = store.read_all(spark, landing)
    left = f"{out}/open_slices"
    still_open = store.read_version(spark, left, store.write_version(open_slices(slices, landed), left)).count()
    if still_open:
        log.warning("%d slices have no usable answer; they are listed in %s", still_open, left)
    return landed.join(slices.select(*SLICE).distinct(), list(SLICE), "left_semi")


def fetch_event_window(slices: DataFrame, answers: Callable[[DataFrame], DataFrame], out: str,
                       labels=AIRCRAFT_LABELS, max_rounds: int | None = 5) -> DataFrame:
    """Events with the given labels in the slices, from the service's answers as :func:`land_event_window` lands them.

    Answers are stored before they are decoded, so no action on the result asks the
    service again, and the slices it lacks are listed in ``<out>/open_slices``. Rows
    outside their slice or with a wrong number of values are left out. Columns: the 24
    feed fields and ``fetched_at``.
    """
    landed = land_event_window(slices, answers, out, max_rounds)
    rows = exploded_rows(parse_envelopes(landed.where("usable"))).where("in_window")
    return rows.where(F.col("label").isin(list(labels))).select(*FEED_FIELD_NAMES, "fetched_at")
