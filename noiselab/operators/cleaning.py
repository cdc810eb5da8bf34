"""Filters on windows, ranges, choices and incomplete rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.functions import as_date, epoch_of_day
from noiselab.operators.ranking import preview
from noiselab.schemas import AIRCRAFT_LABELS


def filter_window(df: DataFrame, start=None, end=None, labels=AIRCRAFT_LABELS,
                  time_col: str = "time", label_col: str = "label") -> DataFrame:
    """Keep rows with ``start <= time < end`` (UTC midnights) and a label in ``labels``.

    ``start``, ``end`` or ``labels`` set to None drop that condition. A null time
    or label never passes a condition that names it. Both conditions are plain
    comparisons on stored columns, so they reach the Parquet scan as pushed
    filters. On a store partitioned by ``event_date`` (the UTC date of
    ``time``) the same bounds are also stated on that column, which is exact
    because the bounds are midnights, so only the window's day folders are read.
    """
    cond = F.lit(True)
    by_day = "event_date" in df.columns
    if start is not None:
        cond = cond & (F.col(time_col) >= F.lit(epoch_of_day(start)))
        if by_day:
            cond = cond & (F.col("event_date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col(time_col) < F.lit(epoch_of_day(end)))
        if by_day:
            cond = cond & (F.col("event_date") < F.lit(as_date(end)))
    if labels is not None:
        cond = cond & F.col(label_col).isin(list(labels))
    return df.where(cond)


def aircraft_events(events: DataFrame, start=None, end=None) -> DataFrame:
    """Aircraft passes in a UTC window: labels 21, 32, 33, 34 and a non-null time inside it."""
    return filter_window(events, start, end, AIRCRAFT_LABELS)


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``subset``, or in any column."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep ``lo <= col <= hi``; a null value fails. ``lo`` and ``hi`` may be Columns."""
    return df.where(F.col(col).between(lo, hi))


def filter_optional(df: DataFrame, **equals) -> DataFrame:
    """Equality filters, each skipped when its value is None (the 'all' choice)."""
    for col, value in equals.items():
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    return df


def drop_header_rows(df: DataFrame, col: str, marker: str) -> DataFrame:
    """Remove rows whose ``col`` equals ``marker``: header text read as data. Null stays."""
    return df.where(~F.col(col).eqNullSafe(F.lit(marker)))


def lookup_station_day(df: DataFrame, station: str, day, station_col: str = "station",
                       date_col: str = "date") -> DataFrame:
    """The row of one station and day, at most one; of several, the first by the order of their values."""
    found = df.where((F.col(station_col) == F.lit(station)) & (F.col(date_col) == F.lit(as_date(day))))
    return preview(found, df.columns, 1)
