"""Runnable jobs: one function per analysis, reading the stored tables under ``root``.

Each job takes a ``SparkSession`` and the folder holding the tables
(``<root>/<table>.parquet``), plus keyword parameters with the dashboard's
defaults, and returns a DataFrame without running it. Jobs that write tables
also take an output folder; by default they write below the session's
``spark.checkpoint.dir``, the shared folder of the cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noiselab.functions import utc_date
from noiselab.plans import dashboard as dash
from noiselab.plans import exploration as expl
from noiselab.plans import exposure as expo
from noiselab.plans import fleet as fl
from noiselab.plans import imports as imp
from noiselab.plans import ingest as ing
from noiselab.plans import landing as land
from noiselab.plans import overflights as fly
from noiselab.plans import quality as qual
from noiselab.plans import refresh as rf
from noiselab.plans import weather as wx
from noiselab.schemas import (
    AIRPORT_WEATHER_STATION, FULL_WINDOW, NOISE_EVENTS, OVERFLIGHT_GAP, SHORT_WINDOW, WEATHER_WINDOW,
)
from noiselab.sources import event_service, feed, store, tables
from noiselab.streaming import events as stream
from noiselab.streaming import feed as stream_feed


def _rows(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1], altitude=None):
    return dash.dashboard_rows(tables.noise_events(spark, root), start, end, altitude)


# ---------------------------------------------------------------- dashboard

def dashboard_base(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                   altitude=None) -> DataFrame:
    """Cleaned dashboard event rows with station coordinates."""
    return dash.dashboard_base(_rows(spark, root, start, end, altitude), tables.stations(spark, root))


def noise_heatmap(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                  altitude=None) -> DataFrame:
    """Heat-map weights per station."""
    return dash.noise_heatmap(_rows(spark, root, start, end, altitude), tables.stations(spark, root))


def station_noise(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                  altitude=None) -> DataFrame:
    """Mean level per station with coordinates and map radius."""
    return dash.station_noise(_rows(spark, root, start, end, altitude), tables.stations(spark, root))


def aircraft_ranking(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                     altitude=None, type_altitude=None, min_count: int = 10) -> DataFrame:
    """Aircraft types ranked by mean level."""
    return dash.aircraft_ranking(_rows(spark, root, start, end, altitude), type_altitude, min_count)


def aircraft_ranking_by_station(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                                altitude=None, min_count: int = 10) -> DataFrame:
    """Aircraft types ranked by mean level within each station."""
    return dash.aircraft_ranking_by_station(_rows(spark, root, start, end, altitude), min_count)


def aircraft_level_model(spark: SparkSession, root: str, start=FULL_WINDOW[0], end=FULL_WINDOW[1],
                         min_count: int = 10) -> DataFrame:
    """Aircraft types ranked by their fitted level at equal altitude and distance."""
    return dash.aircraft_level_model(_rows(spark, root, start, end), min_count)


def quietest_types(spark: SparkSession, root: str, k: int = 5, min_count: int = 10, **window) -> DataFrame:
    """The k quietest ranked aircraft types."""
    return dash.quietest_types(aircraft_ranking(spark, root, min_count=min_count, **window), k)


def loudest_types(spark: SparkSession, root: str, k: int = 5, min_count: int = 10, **window) -> DataFrame:
    """The k loudest ranked aircraft types, quietest first."""
    return dash.loudest_types(aircraft_ranking(spark, root, min_count=min_count, **window), k)


def noise_timeline(spark: SparkSession, root: str, station: str | None = None, aircraft: str | None = None,
                   resolution: int = 15, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1], altitude=None) -> DataFrame:
    """Mean level per time bucket for one choice of station and type."""
    return dash.noise_timeline(_rows(spark, root, start, end, altitude), station, aircraft, resolution)


def noise_timeline_all_choices(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                               altitude=None) -> DataFrame:
    """The timeline precomputed for every choice and resolution."""
    return dash.noise_timeline_all_choices(_rows(spark, root, start, end, altitude))


def timeline_choices(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                     altitude=None) -> DataFrame:
    """Valid timeline choices with their counts."""
    return dash.timeline_choices(_rows(spark, root, start, end, altitude))


def hourly_noise_profile(spark: SparkSession, root: str, start=FULL_WINDOW[0], end=FULL_WINDOW[1],
                         altitude=None) -> DataFrame:
    """Mean level per station and UTC hour of day."""
    return dash.hourly_noise_profile(_rows(spark, root, start, end, altitude))


def frequent_aircraft_types(spark: SparkSession, root: str, start=FULL_WINDOW[0], end=FULL_WINDOW[1],
                            min_count: int = 20) -> DataFrame:
    """Aircraft type names by event count."""
    return dash.frequent_aircraft_types(tables.noise_events(spark, root), start, end, min_count)


# ---------------------------------------------------------------- exploration

def exploration_set(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1]) -> DataFrame:
    """Cleaned rows of the altitude/level exploration (exact trimming)."""
    return expl.exploration_set(tables.noise_events(spark, root), start, end, exact=True)


def approx_exploration_set(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1]) -> DataFrame:
    """The exploration set with approximately found trimming cut points."""
    return expl.exploration_set(tables.noise_events(spark, root), start, end, exact=False)


def exploration_quartiles(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                          out: str | None = None) -> DataFrame:
    """Exact quartiles and extremes of altitude, level and distance in the exploration set, for box plots.

    Writes the set to ``<out>/exploration_set`` first, as the search reads it several times.
    """
    path = f"{out or store.job_location(spark, 'exploration_quartiles', root)}/exploration_set"
    version = store.write_version(exploration_set(spark, root, start, end), path)
    return expl.exploration_quartiles(store.read_version(spark, path, version))


def exploration_cut_points(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1]) -> DataFrame:
    """Cut points and row counts of each exploration cleaning step."""
    return expl.exploration_cut_points(tables.noise_events(spark, root), start, end)


def altitude_trend(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1]) -> DataFrame:
    """Least-squares line of level on altitude."""
    return expl.altitude_trend(tables.noise_events(spark, root), start, end)


def altitude_trend_band(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                        replicates: int = 1000, seed: int = 0) -> DataFrame:
    """95% bootstrap band of the level-on-altitude line at 100 altitudes."""
    return expl.altitude_trend_band(tables.noise_events(spark, root), start, end, replicates, seed=seed)


def level_quantiles(spark: SparkSession, root: str, probs=(0.01, 0.99)) -> DataFrame:
    """Exact level quantiles over all aircraft events."""
    return expl.level_quantiles(tables.noise_events(spark, root), probs)


def approx_level_quantiles(spark: SparkSession, root: str, probs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate level quantiles over all aircraft events."""
    return expl.approx_level_quantiles(tables.noise_events(spark, root), probs)


def approx_station_median_level(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median level per station."""
    return expl.approx_station_median_level(tables.noise_events(spark, root))


def noise_regression_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Level-on-altitude line per station."""
    return expl.noise_regression_by_station(tables.noise_events(spark, root))


def noise_regression_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Level-on-altitude line per aircraft code."""
    return expl.noise_regression_by_type(tables.noise_events(spark, root))


def level_imputation_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted levels of aircraft events whose level is missing."""
    return expl.level_imputation_model(tables.noise_events(spark, root))


def bootstrap_slope_interval(spark: SparkSession, root: str, replicates: int = 200, seed: int = 0) -> DataFrame:
    """Bootstrap interval of the level-on-altitude slope per station."""
    return expl.bootstrap_slope_interval(tables.noise_events(spark, root), replicates, seed=seed)


# ---------------------------------------------------------------- weather

def load_weather_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Typed weather rows with a real date."""
    return wx.load_weather_sheet(tables.weather_daily(spark, root))


def station_daily_noise(spark: SparkSession, root: str, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1]) -> DataFrame:
    """Mean level per station and UTC day over uncleaned aircraft events."""
    return wx.station_daily_noise(tables.noise_events(spark, root), start, end)


def daily_noise_weather(spark: SparkSession, root: str, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1]) -> DataFrame:
    """Daily station noise joined with the day's weather."""
    daily = wx.station_daily_noise(tables.noise_events(spark, root), start, end)
    return wx.daily_noise_weather(daily, wx.load_weather_sheet(tables.weather_daily(spark, root)))


def station_snapshot(spark: SparkSession, root: str, day="2025-03-01") -> DataFrame:
    """Every station's level on one day, or a no-data marker."""
    return wx.station_snapshot(daily_noise_weather(spark, root), tables.stations(spark, root), day)


def station_snapshot_all_days(spark: SparkSession, root: str) -> DataFrame:
    """The station snapshot for every joined day."""
    return wx.station_snapshot_all_days(daily_noise_weather(spark, root), tables.stations(spark, root))


def weather_scatter(spark: SparkSession, root: str, variable: str = "FG", station: str | None = None) -> DataFrame:
    """Daily station noise against one weather variable."""
    return wx.weather_scatter(daily_noise_weather(spark, root), variable, station)


def weather_noise_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily station noise with FG, RH and DDVEC per station."""
    return wx.weather_noise_correlation(daily_noise_weather(spark, root))


def weather_gaps(spark: SparkSession, root: str, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1]) -> DataFrame:
    """Missing, repeated and conflicting weather days."""
    return wx.weather_gaps(tables.weather_daily(spark, root), start, end)


def station_coverage_gaps(spark: SparkSession, root: str, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1]) -> DataFrame:
    """Station-days without any aircraft event."""
    return wx.station_coverage_gaps(tables.noise_events(spark, root), tables.stations(spark, root), start, end)


def daily_noise_exposure(spark: SparkSession, root: str, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1]) -> DataFrame:
    """Energy-based daily exposure (energy-mean SEL, LAeq 24 h, Lden) per station."""
    return expo.daily_noise_exposure(tables.noise_events(spark, root), start, end)


def night_noise_share(spark: SparkSession, root: str, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1]) -> DataFrame:
    """Night events and the night share of sound energy per station and UTC day."""
    return expo.night_noise_share(tables.noise_events(spark, root), start, end)


# ---------------------------------------------------------------- fleet

def load_fleet_register(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned airframe rows of the fleet register."""
    return fl.load_fleet_register(tables.fleet_register(spark, root))


def fleet_seat_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean seats per normalised code and model."""
    return fl.fleet_seat_summary(load_fleet_register(spark, root))


def aircraft_noise_means(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1]) -> DataFrame:
    """Mean level per aircraft code and name."""
    return fl.aircraft_noise_means(tables.noise_events(spark, root), start, end)


def fleet_noise_fanout(spark: SparkSession, root: str, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1]) -> DataFrame:
    """Aircraft noise paired with every fleet model of its code, per seat."""
    return fl.fleet_noise_fanout(aircraft_noise_means(spark, root, start, end), fleet_seat_summary(spark, root))


def quietest_per_seat(spark: SparkSession, root: str, n: int = 10, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                      report: bool = True) -> DataFrame:
    """The n aircraft with the least noise per seat; logs a warning when fewer exist."""
    ranked = fl.quietest_per_seat(fleet_noise_fanout(spark, root, start, end), n)
    if report:
        # At most n rows: computed once here, for the count and the caller alike.
        ranked = spark.createDataFrame(ranked.collect(), ranked.schema)
        fl.report_shortfall(ranked, n)
    return ranked


def unmatched_aircraft_codes(spark: SparkSession, root: str) -> DataFrame:
    """Event codes without seat data."""
    return fl.unmatched_aircraft_codes(tables.noise_events(spark, root), fleet_seat_summary(spark, root))


# ---------------------------------------------------------------- store quality

def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows collapsed with first landing time and copy count."""
    return qual.distinct_events(tables.noise_events(spark, root))


def event_value_bounds(spark: SparkSession, root: str, footers: int = 0) -> DataFrame:
    """Bounds and non-null counts of time, altitude and level.

    With ``footers=1`` they come from the Parquet footers alone, see :func:`noiselab.sources.tables.footer_session`.
    """
    return qual.event_value_bounds(tables.noise_events(tables.footer_session(spark) if footers else spark, root))


def profile_event_columns(spark: SparkSession, root: str, footers: int = 0) -> DataFrame:
    """Name, type and non-null count of every store column.

    With ``footers=1`` they come from the Parquet footers alone, see :func:`noiselab.sources.tables.footer_session`.
    """
    return qual.profile_event_columns(tables.noise_events(tables.footer_session(spark) if footers else spark, root))


def unknown_station_events(spark: SparkSession, root: str) -> DataFrame:
    """Rows naming a station missing from the station table."""
    return qual.unknown_station_events(tables.noise_events(spark, root), tables.stations(spark, root))


def station_directory(spark: SparkSession, root: str) -> DataFrame:
    """Stations that events name, with coordinates."""
    return qual.station_directory(tables.noise_events(spark, root), tables.stations(spark, root))


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-day counts of rows failing each check."""
    return qual.event_quality_report(tables.noise_events(spark, root), tables.stations(spark, root))


def overflights(spark: SparkSession, root: str, gap: int = OVERFLIGHT_GAP) -> DataFrame:
    """Events of one aircraft at successive stations joined into single overflights."""
    return fly.overflights(tables.noise_events(spark, root), gap)


def approx_daily_flights(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct flights per station and day."""
    return qual.approx_daily_flights(tables.noise_events(spark, root))


# ---------------------------------------------------------------- feed and event store

def decode_feed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Typed event rows decoded from the stored feed envelopes."""
    return feed.decode_feed_responses(tables.feed_responses(spark, root))


def quarantine_feed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses and envelope rows the event store rejects, with reasons."""
    return feed.quarantine_feed_responses(tables.feed_responses(spark, root))


def ingest_event_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the day-partitioned event store from the landed responses and return it.

    Writes ``<out>/events`` (partitioned by ``event_date``) and
    ``<out>/quarantine`` (rejected responses and rows with reasons) as new
    versions; a rerun after a stop writes the same content as a newer version.
    """
    out = out or store.job_location(spark, "ingest_event_store", root)
    responses = tables.feed_responses(spark, root)
    with ThreadPoolExecutor(max_workers=2) as pool:
        rejected = pool.submit(store.write_version, feed.quarantine_feed_responses(responses), f"{out}/quarantine")
        stored = pool.submit(store.write_version, ing.store_rows(responses), f"{out}/events", "event_date")
        rejected.result()
        version = stored.result()
    return store.read_version(spark, f"{out}/events", version).select(*ing.STORE_COLUMNS)


def merge_refetched_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the landed responses into the stored events, replacing re-fetched windows; returns the merge.

    Writes the merged store to ``<out>/events``, laid out by day.
    """
    out = out or store.job_location(spark, "merge_refetched_windows", root)
    _merge_stored_events(spark, root, f"{out}/events")
    return store.read_current(spark, f"{out}/events", partition_by="event_date").select(*NOISE_EVENTS.names)


def _merge_stored_events(spark: SparkSession, root: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the stored events with the landed responses merged in to ``path``; returns the batch's days before and after."""
    return ing.merge_into_store(path, tables.feed_responses(spark, root), tables.stations(spark, root), tables.noise_events(spark, root))


def daily_noise_corrections(spark: SparkSession, root: str, out: str | None = None,
                            view: str = "corrected_daily_noise") -> DataFrame:
    """Merge the landed responses into the stored events and list the station-days whose noise this changes.

    Writes the merged store to ``<out>/events`` and its daily noise to
    ``<out>/daily_noise``, which the catalog's view ``view`` shows.
    """
    out = out or store.job_location(spark, "daily_noise_corrections", root)
    before, after = _merge_stored_events(spark, root, f"{out}/events")
    merged = store.read_current(spark, f"{out}/events", partition_by="event_date")
    store.write_version(wx.station_daily_noise(
        merged.where("time IS NOT NULL AND location_long IS NOT NULL"), None, None), f"{out}/daily_noise")
    store.publish_view(spark, f"{out}/daily_noise", view)
    return ing.noise_changes(before, after)


def land_event_window(spark: SparkSession, root: str, url: str, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1],
                      out: str | None = None, max_rounds: int = 5) -> DataFrame:
    """Land the event service's raw answers for every area and hour of a window, retrying failures.

    ``url`` is the service's URL template (see :func:`noiselab.sources.event_service.http_fetch`);
    the areas are those of the stored stations.
    """
    out = out or store.job_location(spark, "land_event_window", root)
    return land.land_event_window(ing.slice_grid(tables.stations(spark, root), start, end),
                                  event_service.http_answers(url), out, max_rounds)


def fetch_event_window(spark: SparkSession, root: str, url: str, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1],
                       out: str | None = None, max_rounds: int = 5) -> DataFrame:
    """Fetch the aircraft events of a window from the event service, hour by hour for every station area.

    Takes what ``land_event_window`` takes; ``<out>/open_slices`` lists the hours that could not be fetched.
    """
    out = out or store.job_location(spark, "fetch_event_window", root)
    return land.fetch_event_window(ing.slice_grid(tables.stations(spark, root), start, end),
                                   event_service.http_answers(url), out, max_rounds=max_rounds)


def import_weather_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import the delivered weather workbooks into one table of daily observations.

    Writes ``<out>/weather`` and ``<out>/unreadable_weather_workbooks``.
    """
    out = out or store.job_location(spark, "import_weather_workbooks", root)
    return imp.import_workbooks(tables.workbooks(spark, root), "weather", imp.weather_table, out)


def import_fleet_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import the delivered fleet workbooks into one table of airframes and their seats.

    Writes ``<out>/fleet`` and ``<out>/unreadable_fleet_workbooks``.
    """
    out = out or store.job_location(spark, "import_fleet_workbooks", root)
    return imp.import_workbooks(tables.workbooks(spark, root), "fleet", imp.fleet_table, out)


def noise_weather_from_landing(spark: SparkSession, root: str, start=WEATHER_WINDOW[0], end=WEATHER_WINDOW[1],
                               station_number: int = AIRPORT_WEATHER_STATION, out: str | None = None) -> DataFrame:
    """Daily noise and weather straight from landed responses and workbooks, through the stored tables.

    Writes what :func:`ingest_event_store` and :func:`import_weather_workbooks` write, then
    reads the day folders of the window and the weather of one weather station.
    """
    out = out or store.job_location(spark, "noise_weather_from_landing", root)
    events = ingest_event_store(spark, root, out)
    weather = import_weather_workbooks(spark, root, out).where(F.col("STN") == station_number)
    return wx.daily_noise_weather(wx.station_daily_noise(events, start, end),
                                  weather.drop("workbook_id", "sheet_row"))


def backfill_missing_slices(spark: SparkSession, root: str, start=WEATHER_WINDOW[0],
                            end=WEATHER_WINDOW[1]) -> DataFrame:
    """Area-hour slices still lacking a usable response."""
    return ing.backfill_missing_slices(tables.feed_responses(spark, root), tables.stations(spark, root), start, end)


# ---------------------------------------------------------------- dashboard refresh

def refresh_dashboard_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recompute and publish every dashboard table; returns one row per table with its row count.

    Each table is written as a new version of ``<out>/<table name>``.
    """
    out = out or store.job_location(spark, "refresh_dashboard_tables", root)
    built = rf.dashboard_tables(tables.noise_events(spark, root), tables.weather_daily(spark, root),
                                tables.fleet_register(spark, root), tables.stations(spark, root))
    written = rf.publish(built, out)
    return spark.createDataFrame(written, "table_name string, rows bigint")


# ---------------------------------------------------------------- streaming

def _stream_base(spark: SparkSession, job: str, root: str, out: str | None) -> str:
    return out or store.job_location(spark, job, root)


def _events(spark: SparkSession, root: str, max_files_per_trigger: int | None):
    return stream.event_stream(spark, tables.stream_path(root, "noise_events"), max_files_per_trigger)


def streaming_station_noise(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean level per station kept current from the event stream; returns the latest published table."""
    base = _stream_base(spark, "streaming_station_noise", root, out)
    stations = tables.stations(spark, root)

    def finish(snapshot):
        return stream.with_coordinates(snapshot, stations).select(
            "location_long", "location_short", "mean_sel_db", "events", "latitude", "longitude")

    stream.publish_snapshots(stream.station_noise_state(_events(spark, root, max_files_per_trigger)),
                             f"{base}/table", f"{base}/checkpoint", finish)
    return store.read_current(spark, f"{base}/table")


def streaming_noise_heatmap(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Heat-map weights per station kept current from the event stream."""
    base = _stream_base(spark, "streaming_noise_heatmap", root, out)
    stations = tables.stations(spark, root)

    def finish(snapshot):
        return stream.with_coordinates(snapshot, stations).select(
            "location_long", "location_short", "latitude", "longitude", "weight", "events")

    stream.publish_snapshots(stream.heatmap_state(_events(spark, root, max_files_per_trigger)),
                             f"{base}/table", f"{base}/checkpoint", finish)
    return store.read_current(spark, f"{base}/table")


def streaming_noise_timeline(spark: SparkSession, root: str, out: str | None = None,
                             max_files_per_trigger: int | None = None, watermark: str | None = None) -> DataFrame:
    """15-minute mean level per station kept current from the event stream, late rows included."""
    base = _stream_base(spark, "streaming_noise_timeline", root, out)
    stream.upsert_changes(stream.timeline_state(_events(spark, root, max_files_per_trigger), 15, watermark),
                          ["location_long", "bucket_start"], utc_date(F.unix_seconds("bucket_start")),
                          f"{base}/table", f"{base}/checkpoint")
    return stream.read_upserted(spark, f"{base}/table",
                                "location_long string, bucket_start timestamp, mean_sel_db double, events bigint")


def streaming_daily_station_noise(spark: SparkSession, root: str, out: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily mean level per station kept current from the event stream."""
    base = _stream_base(spark, "streaming_daily_station_noise", root, out)
    stream.upsert_changes(stream.daily_station_state(_events(spark, root, max_files_per_trigger)),
                          ["date", "station"], F.col("date"), f"{base}/table", f"{base}/checkpoint")
    return stream.read_upserted(spark, f"{base}/table",
                                "date date, station string, sel_db double, events bigint, measured bigint")


def streaming_aircraft_ranking(spark: SparkSession, root: str, out: str | None = None, min_count: int = 10,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The aircraft ranking kept current from the event stream."""
    base = _stream_base(spark, "streaming_aircraft_ranking", root, out)
    stream.publish_snapshots(stream.aircraft_state(_events(spark, root, max_files_per_trigger)),
                             f"{base}/table", f"{base}/checkpoint",
                             lambda snapshot: stream.rank_aircraft(snapshot, min_count))
    return store.read_current(spark, f"{base}/table")


def streaming_late_events(spark: SparkSession, root: str, out: str | None = None, lateness_seconds: int = 6 * 3600,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Events that landed long after they happened, written to their own table; returns that table."""
    base = _stream_base(spark, "streaming_late_events", root, out)
    stream.append_to_table(stream.late_events(_events(spark, root, max_files_per_trigger), lateness_seconds),
                           f"{base}/late_events", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/late_events")


def streaming_distinct_events(spark: SparkSession, root: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct event once, at its first landing, from the event stream; returns the written table."""
    base = _stream_base(spark, "streaming_distinct_events", root, out)
    stream.append_to_table(stream.first_landings(_events(spark, root, max_files_per_trigger)),
                           f"{base}/distinct_events", f"{base}/checkpoint")
    return spark.read.schema(NOISE_EVENTS).parquet(f"{base}/distinct_events")


def streaming_ingest_feed(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Load feed responses into the event store as they land; returns the compacted store."""
    base = _stream_base(spark, "streaming_ingest_feed", root, out)
    responses = stream_feed.response_stream(spark, tables.stream_path(root, "feed_responses"), max_files_per_trigger)
    stream_feed.run_ingest(responses, base, f"{base}/checkpoint")
    version = stream_feed.compact_store(spark, base)
    if version is None:
        return spark.createDataFrame([], stream_feed.LANDED).select(*ing.STORE_COLUMNS)
    return store.read_version(spark, f"{base}/events", version).select(*ing.STORE_COLUMNS)
