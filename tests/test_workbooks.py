"""Workbook readers: exact round trips of the stored weather and fleet tables through .xlsx files.

The tests write minimal workbooks themselves (shared strings, inline strings,
numbers, gaps) and read them back with the Spark readers.
"""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, folder
from noiselab import jobs
from noiselab.plans import fleet as fl
from noiselab.plans import weather as wx
from noiselab.sources import store, tables, workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _col(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def write_xlsx(path, rows):
    """Write ``rows`` (lists of str, numbers or None) as the first sheet; text alternates shared/inline."""
    shared, sheet_rows = [], []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                if (r + c) % 2:
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
        items = "".join(f'<si><r><t xml:space="preserve">{escape(s[:2])}</t></r><r><t xml:space="preserve">'
                        f'{escape(s[2:])}</t></r></si>' for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')


def _number(v):
    return None if v is None or pd.isna(v) else (int(v) if float(v).is_integer() else float(v))


def test_weather_sheet_round_trip(spark, tmp_path):
    weather = tables.weather_daily(spark, folder("sf0.001")).toPandas()
    preamble = [[f"made-up note {i}"] for i in range(41)]
    header = list(weather.columns)
    body = [[_number(v) for v in row] for row in weather.itertuples(index=False)]
    book = tmp_path / "books"
    book.mkdir()
    write_xlsx(book / "weather.xlsx", preamble + [header] + body)
    got = workbooks.read_weather_sheets(spark, str(book)).toPandas()
    expected = wx.load_weather_sheet(tables.weather_daily(spark, folder("sf0.001"))).toPandas()
    assert_same_rows(got.drop(columns=["path", "sheet_row"]), expected)
    assert sorted(got.sheet_row) == list(range(43, 43 + len(weather)))


def test_fleet_sheet_round_trip(spark, tmp_path):
    register = tables.fleet_register(spark, folder("sf0.01")).orderBy("sheet_row").toPandas()
    text_cols = [c for c in register.columns if c != "sheet_row"]
    header = ["Operator", "Operator ICAO", "Country", "Family", "Aircraft ICAO Code", "Model", "Registration",
              "Serial", "Line", "First flight", "Delivery", "Status", "Engines", "Seats"]
    rows = [header] + [[None if pd.isna(v) else v for v in r] for r in register[text_cols].itertuples(index=False)]
    book = tmp_path / "fleet"
    book.mkdir()
    write_xlsx(book / "fleet.xlsx", rows)
    got = workbooks.read_fleet_sheets(spark, str(book))
    expected = register[["icao_type", "aircraft_model", "registration", "seat_capacity"]].copy()
    expected = expected.replace("", None)
    expected.insert(0, "sheet_row", range(2, len(register) + 2))
    assert_same_rows(got.drop("path").toPandas(), expected)
    cleaned = fl.load_fleet_register(got)
    assert cleaned.where("icao_type = 'AIRCRAFT ICAO CODE'").count() == 0


HEADER = ["STN", "YYYYMMDD", "EV24", "RH", "FG"]
AIRFRAME = [None] * 4 + [" qa11\u00a0", "Model A", " pz-1", *[None] * 6]


def _delivered(spark, tmp_path, books):
    """A made-up workbooks table of ``(kind, sheet rows)``; rows given as bytes are a damaged file."""
    rows = []
    for i, (kind, content) in enumerate(books):
        if not isinstance(content, bytes):
            write_xlsx(tmp_path / f"{i}.xlsx", content)
            content = (tmp_path / f"{i}.xlsx").read_bytes()
        rows.append((i, kind, f"{i}.xlsx", bytearray(content)))
    root = tmp_path / "tables"
    spark.createDataFrame(rows, tables.SCHEMAS["workbooks"]).write.parquet(f"{root}/workbooks.parquet")
    return str(root)


def test_import_weather_workbooks(spark, tmp_path):
    preamble = [["made-up note"]] * 41
    root = _delivered(spark, tmp_path, [
        ("weather", preamble + [HEADER, [240, 20250301, 5, -1, 33], [], [240, 20250302, 5, None, "x"]]),
        ("weather", b"PK damaged"), ("fleet", [["x"]]), ("weather", preamble)])
    got = jobs.import_weather_workbooks(spark, root, str(tmp_path / "out"))
    rows = got.select("workbook_id", "sheet_row", F.col("date").cast("string"), "STN", "RH", "FG", "TG").collect()
    assert sorted(map(tuple, rows)) == [(0, 43, "2025-03-01", 240, -1.0, 33.0, None),
                                        (0, 45, "2025-03-02", 240, None, None, None)]
    unreadable = store.read_current(spark, str(tmp_path / "out/unreadable_weather_workbooks")).collect()
    assert [r.workbook_id for r in unreadable] == [1]


def test_impossible_day_number_fails_the_import(spark, tmp_path):
    root = _delivered(spark, tmp_path, [("weather", [["note"]] * 41 + [HEADER, [240, 20250230, 5, 1, 1]])])
    with pytest.raises(Exception, match="20250230"):
        jobs.import_weather_workbooks(spark, root, str(tmp_path / "out"))


def test_import_fleet_workbooks(spark, tmp_path):
    header = [None] * 4 + ["Aircraft ICAO Code", "Model", "Registration", *[None] * 6, "Seats"]
    root = _delivered(spark, tmp_path, [
        ("fleet", [header, AIRFRAME + [" 189 "], header, AIRFRAME + [180], ["only an operator"], []]),
        ("fleet", b"")])
    got = jobs.import_fleet_workbooks(spark, root, str(tmp_path / "out")).orderBy("sheet_row").collect()
    assert [tuple(r) for r in got] == [(0, 2, "QA11", "Model A", "PZ-1", 189.0), (0, 4, "QA11", "Model A", "PZ-1", 180.0),
                                       (0, 5, None, None, None, None)]
