"""Recomputing every dashboard table in one job.

The cleaned dashboard rows and the daily noise/weather join feed several
tables each, so both are computed once and cut from their lineage with a
reliable checkpoint in the shared folder before the tables are derived.
Every table is then published as a new version of its own folder, so a
reader sees either the previous complete set of rows or the new one, and a
rerun after a stop publishes the same rows again. A view of the table's name
shows the current version to every reader of the catalog.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from noiselab.plans import dashboard as dash
from noiselab.plans import fleet as fl
from noiselab.plans import weather as wx
from noiselab.schemas import SHORT_WINDOW, WEATHER_WINDOW
from noiselab.sources import store

DASHBOARD_TABLES = (
    "noise_heatmap", "station_noise", "aircraft_ranking", "noise_timeline_all_choices", "timeline_choices",
    "daily_noise_weather", "station_snapshot_all_days", "quietest_per_seat",
)


def dashboard_tables(events: DataFrame, weather: DataFrame, register: DataFrame, stations: DataFrame,
                     short_window=SHORT_WINDOW, weather_window=WEATHER_WINDOW, per_seat_n: int = 10) -> dict:
    """Name to DataFrame of every dashboard table, sharing checkpointed intermediate results."""
    rows = dash.dashboard_rows(events, *short_window).checkpoint(eager=True)
    daily = wx.station_daily_noise(events, *weather_window)
    joined = wx.daily_noise_weather(daily, wx.load_weather_sheet(weather)).checkpoint(eager=True)
    seats = fl.fleet_seat_summary(fl.load_fleet_register(register))
    fanout = fl.fleet_noise_fanout(fl.aircraft_noise_means(events, *short_window), seats)
    return {
        "noise_heatmap": dash.noise_heatmap(rows, stations),
        "station_noise": dash.station_noise(rows, stations),
        "aircraft_ranking": dash.aircraft_ranking(rows),
        "noise_timeline_all_choices": dash.noise_timeline_all_choices(rows),
        "timeline_choices": dash.timeline_choices(rows),
        "daily_noise_weather": joined,
        "station_snapshot_all_days": wx.station_snapshot_all_days(joined, stations),
        "quietest_per_seat": fl.quietest_per_seat(fanout, per_seat_n),
    }


def publish(tables: dict, out: str, parallel: int = 4) -> list[tuple[str, int]]:
    """Write each table as a new version of ``<out>/<name>``; returns (name, rows) per table.

    The tables are independent, so up to ``parallel`` of them are written at
    once as concurrent Spark jobs of the same session.
    """
    spark = next(iter(tables.values())).sparkSession

    def write(name: str) -> tuple[str, int]:
        version = store.write_version(tables[name], f"{out}/{name}")
        store.publish_view(spark, f"{out}/{name}", name)
        return name, store.read_version(spark, f"{out}/{name}", version).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(write, DASHBOARD_TABLES))
