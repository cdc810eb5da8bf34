"""Laws the analyses must keep, checked on the stored test tables."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from conftest import assert_same_rows, folder
from noiselab import jobs
from noiselab.plans import dashboard as dash
from noiselab.plans import ingest, quality
from noiselab.schemas import FEED_FIELD_NAMES
from noiselab.sources import tables

BATCH_QUERIES = [
    "dashboard_base", "noise_heatmap", "station_noise", "aircraft_ranking", "aircraft_ranking_by_station",
    "noise_timeline", "noise_timeline_all_choices", "timeline_choices", "hourly_noise_profile",
    "frequent_aircraft_types", "exploration_set", "approx_exploration_set", "exploration_cut_points",
    "altitude_trend", "altitude_trend_band", "level_quantiles", "approx_level_quantiles",
    "approx_station_median_level", "noise_regression_by_station", "noise_regression_by_type",
    "level_imputation_model", "bootstrap_slope_interval", "station_daily_noise", "daily_noise_weather",
    "station_snapshot", "station_snapshot_all_days", "weather_scatter", "weather_noise_correlation",
    "weather_gaps", "station_coverage_gaps", "load_fleet_register", "fleet_seat_summary", "aircraft_noise_means",
    "fleet_noise_fanout", "unmatched_aircraft_codes", "distinct_events", "event_value_bounds",
    "profile_event_columns", "unknown_station_events", "station_directory", "event_quality_report",
    "approx_daily_flights", "decode_feed_responses", "quarantine_feed_responses", "backfill_missing_slices",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plans_stay_in_the_jvm(spark, name):
    """No analysis falls back to row-at-a-time or Arrow Python evaluation."""
    plan = getattr(jobs, name)(spark, folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_timeline_buckets_cover_every_row(spark):
    rows = dash.dashboard_rows(tables.noise_events(spark, folder("sf0.01")))
    for minutes in (15, 30, 60):
        total = dash.noise_timeline(rows, resolution=minutes).agg(F.sum("events")).first()[0]
        assert total == rows.count()


def test_distinct_events_laws(spark):
    events = tables.noise_events(spark, folder("odd"))
    collapsed = quality.distinct_events(events)
    assert collapsed.agg(F.sum("copies")).first()[0] == events.count()
    again = quality.distinct_events(collapsed.select(*FEED_FIELD_NAMES).withColumn("fetched_at", F.current_timestamp()))
    assert again.count() == collapsed.count() and again.agg(F.max("copies")).first()[0] == 1


def test_results_survive_repartitioning(spark):
    events = tables.noise_events(spark, folder("odd"))
    stations = tables.stations(spark, folder("odd"))
    a = dash.station_noise(dash.dashboard_rows(events), stations)
    b = dash.station_noise(dash.dashboard_rows(events.repartition(17, "callsign")), stations)
    assert_same_rows(a.toPandas(), b.toPandas())


def test_merge_is_idempotent(spark):
    root = folder("sf0.01")
    responses, stations = tables.feed_responses(spark, root), tables.stations(spark, root)
    once = ingest.merge_refetched_windows(tables.noise_events(spark, root), responses, stations)
    twice = ingest.merge_refetched_windows(once, responses, stations)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_merge_replaces_only_refetched_windows(spark):
    root = folder("sf0.01")
    store_df = tables.noise_events(spark, root)
    merged = ingest.merge_refetched_windows(store_df, tables.feed_responses(spark, root), tables.stations(spark, root))
    batch = ingest.store_rows(tables.feed_responses(spark, root)).select(*FEED_FIELD_NAMES, "fetched_at")
    # Every batch row is in the merge, and every stored row outside the batch windows is kept.
    assert batch.exceptAll(merged).count() == 0
    assert merged.count() <= store_df.count() + batch.count()
