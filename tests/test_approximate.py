"""Approximate analyses meet their stated error bounds against exact brute-force answers."""

from __future__ import annotations

import numpy as np
import pyspark.sql.functions as F
import pytest

from conftest import folder
from noiselab.functions import utc_date
from noiselab.operators.cleaning import aircraft_events
from noiselab.plans import exploration as expl
from noiselab.plans import quality
from noiselab.schemas import EXPLORATION_COLUMNS
from noiselab.sources import tables

DATA = ["sf0.01", "odd"]


def _rank_ok(values: np.ndarray, v: float, p: float, slack: float) -> bool:
    n = len(values)
    return v in values and (values < v).sum() <= (p + slack) * n and (values <= v).sum() >= (p - slack) * n


@pytest.mark.parametrize("data", DATA)
def test_approx_level_quantiles_within_rank_error(spark, data):
    events = tables.noise_events(spark, folder(data))
    values = (aircraft_events(events).where("SEL_dB IS NOT NULL").select("SEL_dB").toPandas()["SEL_dB"].to_numpy())
    for row in expl.approx_level_quantiles(events).collect():
        assert _rank_ok(values, row.value, row.prob, 0.01), row


@pytest.mark.parametrize("data", DATA)
def test_approx_station_median_within_rank_error(spark, data):
    events = tables.noise_events(spark, folder(data))
    levels = (aircraft_events(events).where("SEL_dB IS NOT NULL AND location_long IS NOT NULL")
              .select("location_long", "SEL_dB").toPandas())
    got = {r.location_long: r for r in expl.approx_station_median_level(events).collect()}
    assert set(got) == set(levels.location_long)
    for station, group in levels.groupby("location_long"):
        values = group.SEL_dB.to_numpy()
        assert got[station].events == len(values)
        assert _rank_ok(values, got[station].median_sel_db, 0.5, 0.01)


@pytest.mark.parametrize("data", DATA)
def test_approx_exploration_set_uses_valid_cut_points(spark, data):
    events = tables.noise_events(spark, folder(data))
    distinct = expl.exploration_distinct(expl.exploration_window(events)).toPandas()
    out = expl.exploration_set(events, exact=False).toPandas()
    values = distinct.SEL_dB.to_numpy()
    n = len(values)
    lo, hi = out.SEL_dB.min(), out.SEL_dB.max()
    assert (values < lo).sum() <= 0.02 * n and (values <= hi).sum() >= 0.98 * n
    expected = distinct[(distinct.SEL_dB >= lo) & (distinct.SEL_dB <= hi)
                        & (distinct.altitude >= 500) & (distinct.altitude <= 40000)]
    assert len(expected) == len(out)
    assert list(out.columns) == list(EXPLORATION_COLUMNS)


@pytest.mark.parametrize("data", DATA)
def test_approx_daily_flights_error_bounds(spark, data):
    events = tables.noise_events(spark, folder(data))
    exact = (aircraft_events(events).where("time IS NOT NULL AND location_long IS NOT NULL AND callsign IS NOT NULL")
             .groupBy(utc_date("time").alias("date"), "location_long")
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("callsign").alias("exact")))
    joined = quality.approx_daily_flights(events).join(exact, ["date", "location_long"], "full")
    pdf = joined.toPandas()
    assert pdf.flights.notna().all() and pdf.exact.notna().all() and (pdf.events == pdf.n).all()
    err = (pdf.flights - pdf.exact).abs() / pdf.exact
    assert (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15


def test_bootstrap_slope_interval_brackets_the_fit(spark):
    events = tables.noise_events(spark, folder("sf0.01"))
    rows = expl.bootstrap_slope_interval(events, replicates=100).collect()
    assert rows and all(r.replicates == 100 for r in rows if r.n >= 50)
    inside = [r.lower <= r.slope <= r.upper for r in rows if r.n >= 50]
    assert sum(inside) >= 0.9 * len(inside)
    again = {r.location_long: (r.lower, r.upper) for r in expl.bootstrap_slope_interval(events, replicates=100).collect()}
    assert all(again[r.location_long] == (r.lower, r.upper) for r in rows)
