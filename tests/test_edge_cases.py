"""Hand-written edge cases on small tables built in the test (all values made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from noiselab import functions as nf
from noiselab.operators import stats
from noiselab.operators.joins import attach_coordinates
from noiselab.plans import dashboard as dash
from noiselab.plans import exploration as expl
from noiselab.plans import fleet as fl
from noiselab.plans import quality
from noiselab.plans import weather as wx
from noiselab.schemas import FEED_FIELDS, FLEET_REGISTER, NOISE_EVENTS, STATIONS, WEATHER_DAILY

T0 = 1740787200  # 2025-03-01 00:00 UTC
T1 = 1740960000  # 2025-03-03 00:00 UTC
LANDED = dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc)


def event(**kw):
    """A complete aircraft event inside the short window, with overrides."""
    base = dict(time=T0 + 3600, location_short="AA", location_long="Alpha", SEL_dB=70.0, callsign="XX1",
                type="Model A", altitude=1000.0, distance=500.0, label=21, icao_type="TA01", operator="XXO")
    base.update(kw)
    row = {name: base.get(name) for name, _ in FEED_FIELDS}
    row["fetched_at"] = base.get("fetched_at", LANDED)
    return row


def events_df(spark, rows):
    return spark.createDataFrame([Row(**r) for r in rows], NOISE_EVENTS)


def stations_df(spark, names=("Alpha", "Beta")):
    rows = [(n, n[:2].upper(), 52.0 + i / 10, 4.0 + i / 10, "north") for i, n in enumerate(names)]
    return spark.createDataFrame(rows, STATIONS)


def test_time_bounds_are_half_open(spark):
    df = events_df(spark, [event(time=T0), event(time=T1), event(time=T1 - 1)])
    assert sorted(r.time for r in dash.dashboard_rows(df, altitude=(0, 1e9)).collect()) == [T0, T1 - 1]


def test_level_bounds_are_inclusive(spark):
    df = events_df(spark, [event(SEL_dB=v) for v in (49.9, 50.0, 100.0, 100.1)])
    assert sorted(r.SEL_dB for r in dash.dashboard_rows(df, altitude=(0, 1e9)).collect()) == [50.0, 100.0]


def test_linear_interpolation_quantiles_and_trim(spark):
    df = events_df(spark, [event(SEL_dB=v, callsign=str(i)) for i, v in enumerate((10.0, 20.0, 30.0, 40.0))]
                   + [event(SEL_dB=None, callsign="n")])
    q = {r.prob: r.value for r in stats.quantiles(df, "SEL_dB", (0.01, 0.99)).collect()}
    assert q[0.01] == pytest.approx(10.3) and q[0.99] == pytest.approx(39.7)
    kept = expl.exploration_set(df.withColumn("altitude", df.altitude + 0), exact=True)
    assert sorted(r.SEL_dB for r in kept.collect()) == [20.0, 30.0]


def test_two_cleaning_paths(spark):
    df = events_df(spark, [event(), event(), event(callsign="Y", operator=None)])
    assert expl.exploration_set(df).count() == 2  # repeats collapse; a null operator survives
    assert dash.dashboard_rows(df).count() == 2  # repeats kept; a null operator is dropped


def test_truncated_default_altitude_range(spark):
    df = events_df(spark, [event(altitude=a) for a in (100.5, 2000.0, 3999.5)])
    assert sorted(r.altitude for r in dash.dashboard_rows(df).collect()) == [100.5, 2000.0]


def test_unknown_station_strict_and_lenient(spark):
    df = events_df(spark, [event(location_long="Elsewhere")])
    lenient = attach_coordinates(df, stations_df(spark)).collect()
    assert lenient[0].latitude is None
    with pytest.raises(Exception, match="unknown station: Elsewhere"):
        attach_coordinates(df, stations_df(spark), strict=True).collect()


def test_arithmetic_decibel_mean(spark):
    df = events_df(spark, [event(SEL_dB=60.0), event(SEL_dB=80.0, callsign="B")])
    row = dash.station_noise(dash.dashboard_rows(df), stations_df(spark)).collect()[0]
    assert row.mean_sel_db == 70.0 and row.radius == 300.0


def test_support_threshold_and_short_ranking(spark):
    rows = [event(type="Nine", callsign=f"n{i}") for i in range(9)]
    rows += [event(type=f"T{k}", SEL_dB=60.0 + k, callsign=f"t{k}-{i}") for k in range(3) for i in range(10)]
    ranking = dash.aircraft_ranking(dash.dashboard_rows(events_df(spark, rows)))
    assert {r.aircraft for r in ranking.collect()} == {"T0 (TA01)", "T1 (TA01)", "T2 (TA01)"}
    quiet = [r.aircraft for r in dash.quietest_types(ranking, 5).orderBy("position").collect()]
    loud = [r.aircraft for r in dash.loudest_types(ranking, 5).orderBy("position").collect()]
    assert quiet == loud == ["T0 (TA01)", "T1 (TA01)", "T2 (TA01)"]


def test_bucket_edges(spark):
    times = [T0 + 14 * 60 + 59, T0 + 15 * 60, T0 + 50 * 60]
    df = events_df(spark, [event(time=t, callsign=str(t)) for t in times])
    buckets = sorted(r.bucket_start for r in dash.noise_timeline(dash.dashboard_rows(df)).collect())
    base = dt.datetime(2025, 3, 1)
    assert buckets == [base, base + dt.timedelta(minutes=15), base + dt.timedelta(minutes=45)]


def test_type_name_with_bracket_filters_on_whole_name(spark):
    df = events_df(spark, [event(type="Model 3 (winglets)"), event(type="Model 3", callsign="B")])
    out = dash.noise_timeline(dash.dashboard_rows(df), aircraft="Model 3 (winglets)").collect()
    assert [r.events for r in out] == [1]


def test_rain_clamp(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (12.0,), (None,)], "RH double")
    assert [r.v for r in df.select(nf.clamp_non_negative("RH").alias("v")).collect()] == [0.0, 0.0, 12.0, 0.0]


def test_all_null_day_and_day_without_weather(spark):
    rows = [event(time=T0 + 100, SEL_dB=None), event(time=T0 + 86400 + 100, callsign="B")]
    daily = wx.station_daily_noise(events_df(spark, rows), "2025-03-01", "2025-03-03")
    got = {r.date: r for r in daily.collect()}
    assert got[dt.date(2025, 3, 1)].sel_db is None and got[dt.date(2025, 3, 1)].events == 1
    weather = spark.createDataFrame([(20250301, 240) + (1.0,) * 12], WEATHER_DAILY)
    joined = wx.daily_noise_weather(daily, wx.load_weather_sheet(weather))
    assert [r.date for r in joined.collect()] == [dt.date(2025, 3, 1)]
    snap = {r.location_long: r for r in wx.station_snapshot(joined, stations_df(spark), "2025-03-01").collect()}
    assert snap["Alpha"].has_data and snap["Alpha"].sel_db is None and snap["Alpha"].status == "red"
    assert not snap["Beta"].has_data and snap["Beta"].status == "gray"
    snap2 = wx.station_snapshot(joined, stations_df(spark), "2025-03-02").collect()
    assert not any(r.has_data for r in snap2)


def test_invalid_day_number_fails(spark):
    weather = spark.createDataFrame([(20250230, 240) + (1.0,) * 12], WEATHER_DAILY)
    with pytest.raises(Exception, match="not a valid day number"):
        wx.load_weather_sheet(weather).collect()


def test_half_even_rounding_of_snapshot_levels(spark):
    df = spark.createDataFrame([(63.125,), (63.135,), (-1.005,)], "v double")
    assert [r.r for r in df.select(nf.round_half_even("v", 2).alias("r")).collect()][:1] == [63.12]


def _fleet(spark, rows):
    full = [(i, None, None, None, None, code, model, None, None, None, None, None, None, None, seats)
            for i, (code, model, seats) in enumerate(rows)]
    return spark.createDataFrame(full, FLEET_REGISTER)


def test_dirty_fleet_rows(spark):
    # Made-up register rows: a blank-padded code, junk seat texts and a header row read as data.
    raw = _fleet(spark, [(" b738\t", "M1", "189"), ("B738 ", "M1", "n/a"), ("b738", "M1", "0"),
                         ("B738", "M1", " 189.0 "), ("B738", "M1", "189d"), ("B738", "M1", "1,890"),
                         ("Aircraft ICAO Code", "Model", "Seats"), (None, "M2", "100")])
    typed = fl.load_fleet_register(raw)
    assert typed.where("icao_type = 'AIRCRAFT ICAO CODE'").count() == 0
    assert typed.where("icao_type IS NULL").count() == 1
    summary = fl.fleet_seat_summary(typed).collect()
    assert [(r.icao_type, r.aircraft_model, r.seat_capacity, r.airframes) for r in summary] == [("B738", "M1", 189.0, 2)]


def test_fan_out_keeps_model_with_most_seats(spark):
    noise = spark.createDataFrame([("B738", "Jet", 72.0, 3)], "icao_type string, aircraft_fullname string, "
                                  "avg_sel_db double, events bigint")
    seats = spark.createDataFrame([("B738", "Short", 144.0, 1), ("B738", "Long", 180.0, 1)],
                                  "icao_type string, aircraft_model string, seat_capacity double, airframes bigint")
    fanout = fl.fleet_noise_fanout(noise, seats)
    assert fanout.count() == 2
    top = fl.quietest_per_seat(fanout, 10).collect()
    assert len(top) == 1 and top[0].aircraft_model == "Long" and top[0].sound_per_passenger == pytest.approx(0.4)


def test_empty_input_gives_typed_empty_results(spark):
    empty = events_df(spark, [])
    stations = stations_df(spark)
    for df in (dash.station_noise(dash.dashboard_rows(empty), stations), dash.aircraft_ranking(dash.dashboard_rows(empty)),
               expl.exploration_set(empty), expl.altitude_trend(empty), wx.station_daily_noise(empty)):
        assert df.count() in (0, 1)
    trend = expl.altitude_trend(empty).collect()[0]
    assert trend.slope is None and trend.n == 0


def test_regression_is_null_for_constant_altitude(spark):
    df = events_df(spark, [event(SEL_dB=60.0 + i, callsign=str(i)) for i in range(5)])
    row = expl.altitude_trend(df).collect()[0]
    assert row.slope is None and row.intercept is None and row.n == 5


def test_bootstrap_band_brackets_the_fit(spark):
    rows = [event(altitude=500.0 + 50 * i, SEL_dB=80.0 - 0.005 * (500 + 50 * i) + (i % 3), callsign=str(i))
            for i in range(60)]
    band = expl.altitude_trend_band(events_df(spark, rows), replicates=200, points=10).orderBy("point").collect()
    assert len(band) == 10
    assert all(r.lower <= r.fit <= r.upper for r in band)
    assert band[0].altitude == 500.0 and band[-1].altitude == pytest.approx(500.0 + 50 * 59)


def test_station_fit_is_null_for_constant_level(spark):
    rows = [event(altitude=500.0 + 100 * i, SEL_dB=65.0, callsign=str(i)) for i in range(5)]
    rows += [event(location_long="Beta", altitude=500.0 + 100 * i, SEL_dB=60.0 + i, callsign=f"b{i}") for i in range(5)]
    got = {r.location_long: r for r in expl.noise_regression_by_station(events_df(spark, rows)).collect()}
    assert got["Alpha"].slope is None and got["Alpha"].intercept is None and got["Alpha"].r2 is None
    assert got["Beta"].slope == pytest.approx(0.01) and got["Beta"].r2 == pytest.approx(1.0)
    by_type = expl.noise_regression_by_type(events_df(spark, rows[:5])).collect()[0]
    assert by_type.slope == pytest.approx(0.0)


def test_only_rows_with_equal_hashes_are_grouped(spark):
    # Nulls don't change a hash, so the first two rows share one without being equal.
    rows = [event(callsign="A", type=None), event(callsign=None, type="A"), event(SEL_dB=61.0), event(SEL_dB=61.0), event(SEL_dB=62.0)]
    found = quality.distinct_events(events_df(spark, rows))
    assert sorted((r.callsign or "", r.type or "", r.SEL_dB, r.copies) for r in found.collect()) == sorted(
        (r["callsign"] or "", r["type"] or "", r["SEL_dB"], n) for r, n in zip([*rows[:3], rows[4]], (1, 1, 2, 1)))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate [time") < plan.index("Join LeftSemi")
