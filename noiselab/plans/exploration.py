"""How noise varies with altitude: the cleaned exploration set, its fits and quantiles.

The exploration set is cleaned differently from the dashboard rows: only
altitude and level must be present, repeated rows collapse, and level outliers
are trimmed at the 1st and 99th percentile of the collapsed rows before the
altitude bound. The line of level on altitude is fitted after collapsing and
before trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.functions import from_epoch
from noiselab.operators.cleaning import aircraft_events, drop_incomplete
from noiselab.operators.stats import (
    bootstrap_fits, linear_fit, quantile_bounds, quantiles, refined_quantiles, trend_band, two_regressor_fit,
)
from noiselab.schemas import EXPLORATION_ALTITUDE, EXPLORATION_COLUMNS, EXPLORATION_TRIM, SHORT_WINDOW

# Rank accuracy of the approximate cut points: a rank error of n / 1000.
APPROX_ACCURACY = 1000


def exploration_window(events: DataFrame, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1]) -> DataFrame:
    """Aircraft events of the window projected to the eight exploration columns."""
    return aircraft_events(events, start, end).select(*EXPLORATION_COLUMNS)


def exploration_distinct(window_rows: DataFrame) -> DataFrame:
    """Window rows with altitude and level present, repeated rows collapsed (nulls equal)."""
    return drop_incomplete(window_rows, ["altitude", "SEL_dB"]).dropDuplicates()


def _trim(distinct: DataFrame, exact: bool, trim=EXPLORATION_TRIM, altitude=EXPLORATION_ALTITUDE):
    cut = quantile_bounds(distinct, "SEL_dB", trim[0], trim[1], exact=exact, accuracy=APPROX_ACCURACY)
    trimmed = distinct.where(F.col("SEL_dB").between(cut["lo"], cut["hi"]))
    return cut, trimmed, trimmed.where(F.col("altitude").between(*altitude))


def exploration_set(events: DataFrame, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1], exact: bool = True,
                    trim=EXPLORATION_TRIM, altitude=EXPLORATION_ALTITUDE) -> DataFrame:
    """The cleaned rows for the altitude, level and distance exploration, ``time`` as a timestamp.

    With ``exact=False`` the two level cut points come from a mergeable
    quantile sketch (rank error ``n / 1000``) instead of an exact percentile.
    """
    distinct = exploration_distinct(exploration_window(events, start, end))
    _, _, out = _trim(distinct, exact, trim, altitude)
    return out.select(from_epoch("time").alias("time"), *EXPLORATION_COLUMNS[1:])


def exploration_cut_points(events: DataFrame, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1],
                           trim=EXPLORATION_TRIM, altitude=EXPLORATION_ALTITUDE) -> DataFrame:
    """Row counts after each cleaning step of the exploration set, with the exact cut points.

    The window is counted in one pass, the collapsed rows in another (all
    three of their counts in one aggregate), plus the cut-point subquery.
    """
    window_rows = exploration_window(events, start, end)
    distinct = exploration_distinct(window_rows)
    cut = quantile_bounds(distinct, "SEL_dB", trim[0], trim[1], exact=True)
    trimmed = F.col("SEL_dB").between(cut["lo"], cut["hi"])
    steps = distinct.agg(F.struct(
        F.count(F.lit(1)).alias("rows_distinct"),
        F.count(F.when(trimmed, 1)).alias("rows_trimmed"),
        F.count(F.when(trimmed & F.col("altitude").between(*altitude), 1)).alias("rows_out"))).scalar()
    counts = window_rows.agg(
        F.count(F.lit(1)).alias("rows_in_window"),
        F.count(F.when(F.col("altitude").isNotNull() & F.col("SEL_dB").isNotNull()
                       & ~F.isnan("altitude") & ~F.isnan("SEL_dB"), 1)).alias("rows_complete"))
    return counts.select(
        "rows_in_window", "rows_complete", steps["rows_distinct"].alias("rows_distinct"),
        cut["lo"].alias("p01"), cut["hi"].alias("p99"),
        steps["rows_trimmed"].alias("rows_trimmed"), steps["rows_out"].alias("rows_out"))


def altitude_trend(events: DataFrame, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1]) -> DataFrame:
    """Least-squares line of level on altitude over the collapsed, untrimmed exploration rows."""
    distinct = exploration_distinct(exploration_window(events, start, end))
    return linear_fit(distinct, "altitude", "SEL_dB")


def altitude_trend_band(events: DataFrame, start=SHORT_WINDOW[0], end=SHORT_WINDOW[1], replicates: int = 1000,
                        ci: float = 95.0, points: int = 100, seed: int = 0) -> DataFrame:
    """Bootstrap confidence band of the level-on-altitude line at ``points`` evenly spaced altitudes.

    Rows are those of :func:`altitude_trend`. Each replicate reweights every
    row by a Poisson(1) draw; the band is the central ``ci`` percent of the replicate
    fits at each altitude. Columns: point, altitude, fit, lower, upper, replicates.
    """
    distinct = exploration_distinct(exploration_window(events, start, end))
    return trend_band(distinct, "altitude", "SEL_dB", replicates, ci, points, seed)


def exploration_quartiles(stored: DataFrame, probs=(0.0, 0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    """Exact quartiles and extremes of altitude, level and distance in a stored exploration set, for its box plots."""
    return refined_quantiles(stored, ["altitude", "SEL_dB", "distance"], probs)


def _all_aircraft_levels(events: DataFrame) -> DataFrame:
    return aircraft_events(events).where(F.col("SEL_dB").isNotNull())


def level_quantiles(events: DataFrame, probs=(0.01, 0.99)) -> DataFrame:
    """Exact quantiles (linear interpolation) of the level over all aircraft events."""
    return quantiles(_all_aircraft_levels(events), "SEL_dB", probs, exact=True)


def approx_level_quantiles(events: DataFrame, probs=(0.01, 0.25, 0.5, 0.75, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate level quantiles over all aircraft events, rank error ``n / accuracy``."""
    return quantiles(_all_aircraft_levels(events), "SEL_dB", probs, exact=False, accuracy=accuracy)


def approx_station_median_level(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median level and exact event count per station over all aircraft events."""
    rows = _all_aircraft_levels(events).where(F.col("location_long").isNotNull())
    return rows.groupBy("location_long").agg(
        F.percentile_approx("SEL_dB", 0.5, accuracy).alias("median_sel_db"),
        F.count(F.lit(1)).alias("events"))


def _fit_rows(events: DataFrame, key: str) -> DataFrame:
    return aircraft_events(events).where(
        F.col(key).isNotNull() & F.col("altitude").isNotNull() & F.col("SEL_dB").isNotNull())


def noise_regression_by_station(events: DataFrame) -> DataFrame:
    """Level-on-altitude line and r² per station over all aircraft events, repeats counted.

    All three are null for a station with fewer than two rows or a constant altitude or level.
    """
    return linear_fit(_fit_rows(events, "location_long"), "altitude", "SEL_dB", ["location_long"], r2=True,
                      varying_y=True)


def noise_regression_by_type(events: DataFrame) -> DataFrame:
    """Level-on-altitude line per aircraft code (as stored) over all aircraft events."""
    return linear_fit(_fit_rows(events, "icao_type"), "altitude", "SEL_dB", ["icao_type"])


def level_imputation_model(events: DataFrame) -> DataFrame:
    """Predict missing levels from altitude and distance with a least-squares plane.

    The plane is fitted on aircraft events with level, altitude and distance
    present; every aircraft event with a missing level and both regressors
    present gets ``predicted_sel_db``.
    """
    rows = aircraft_events(events)
    coef = two_regressor_fit(rows, "altitude", "distance", "SEL_dB")
    missing = rows.where(F.col("SEL_dB").isNull() & F.col("altitude").isNotNull() & F.col("distance").isNotNull())
    return missing.select(
        from_epoch("time").alias("time"), "location_long", "callsign", "altitude", "distance",
        (coef["b0"] + coef["b1"] * F.col("altitude") + coef["b2"] * F.col("distance")).alias("predicted_sel_db"))


def bootstrap_slope_interval(events: DataFrame, replicates: int = 200, ci: float = 95.0,
                             seed: int = 0) -> DataFrame:
    """Percentile bootstrap interval of the level-on-altitude slope per station.

    Rows are those of :func:`noise_regression_by_station`. Repeated rows are
    separate draws. Columns: location_long, slope, lower, upper, n, replicates.
    """
    rows = _fit_rows(events, "location_long")
    fits = bootstrap_fits(rows, "altitude", "SEL_dB", replicates, seed, keys=["location_long"])
    tail = (100.0 - ci) / 200.0
    interval = (fits.where(F.col("slope").isNotNull()).groupBy("location_long").agg(
        F.percentile("slope", F.array(F.lit(tail), F.lit(1.0 - tail))).alias("_q"),
        F.count(F.lit(1)).alias("replicates")))
    point = linear_fit(rows, "altitude", "SEL_dB", ["location_long"]).select("location_long", "slope", "n")
    return point.join(interval, "location_long", "left").select(
        "location_long", "slope", F.get("_q", 0).alias("lower"), F.get("_q", 1).alias("upper"), "n",
        F.coalesce(F.col("replicates"), F.lit(0)).alias("replicates"))
