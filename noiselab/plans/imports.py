"""Importing delivered workbooks into stored tables.

Each workbook is parsed once: the parsed sheets are written first, then both the
imported table and the list of unreadable workbooks are taken from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.plans.fleet import load_fleet_register
from noiselab.sources import store
from noiselab.sources.workbooks import FLEET_HEADER, WEATHER_HEADER, first_sheets, fleet_rows, weather_rows

WORKBOOK_KEYS = ("workbook_id", "sheet_row")
HEADER_ROWS = {"weather": WEATHER_HEADER, "fleet": FLEET_HEADER}


def weather_table(sheets: DataFrame) -> DataFrame:
    """Typed daily observations of parsed weather workbooks; days in several workbooks are all kept."""
    return weather_rows(sheets, keys=["workbook_id"])


def fleet_table(sheets: DataFrame) -> DataFrame:
    """Cleaned airframes of parsed fleet workbooks, without repeated header rows."""
    return load_fleet_register(fleet_rows(sheets, keys=["workbook_id"]), keys=WORKBOOK_KEYS)


def import_workbooks(workbooks: DataFrame, kind: str, to_table, out: str) -> DataFrame:
    """Import the workbooks of one kind and return the table that ``to_table`` makes of their sheets.

    Writes new versions of ``<out>/<kind>_sheets`` (the parsed sheets), ``<out>/<kind>``
    (the table) and ``<out>/unreadable_<kind>_workbooks`` (id, name and problem).
    """
    spark = workbooks.sparkSession
    chosen = workbooks.where(F.col("kind") == kind).select("workbook_id", "file_name", "content")

    def written(rows: DataFrame, name: str) -> DataFrame:
        return store.read_version(spark, f"{out}/{name}", store.write_version(rows, f"{out}/{name}"))

    sheets = written(first_sheets(chosen, HEADER_ROWS[kind]), f"{kind}_sheets")
    store.write_version(sheets.where(F.col("problem").isNotNull()).select("workbook_id", "file_name", "problem"),
                        f"{out}/unreadable_{kind}_workbooks")
    return written(to_table(sheets), kind)
