"""Reading spreadsheet workbooks (weather sheets, fleet registers) as a Spark job.

Workbooks arrive as a table with one row per file and its bytes in ``content``,
or as a folder of ``.xlsx`` files (:func:`workbook_files`). A file is the unit
of parallelism: :func:`first_sheets` parses each one on the executors and emits
the rows of its first sheet one by one, or the reason why it can't be read, so a
large sheet is never held as a whole. Naming and typing the columns is then done
with Spark expressions:

* :func:`weather_rows` binds the weather columns by the names in the header row;
* :func:`fleet_rows` takes columns by position and names them.

The parser understands the parts of the format such exports use: shared
strings (including rich-text runs), inline strings, plain values, and cell
references with gaps.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from xml.etree import ElementTree

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noiselab.functions import parse_yyyymmdd, to_number, to_whole
from noiselab.schemas import WEATHER_COLUMNS

# The extractor runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header rows of the two kinds of sheets: weather exports start with 41 rows of explanations.
WEATHER_HEADER, FLEET_HEADER = 42, 1
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in re.match(r"[A-Za-z]*", ref).group(0).upper():
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _elements(file, tag: str):
    """The elements of one tag as they are parsed; each is freed before the next."""
    parents = []
    for event, node in ElementTree.iterparse(file, ("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == tag:
            yield node
            parents[-1].clear()


def _first_sheet(z: zipfile.ZipFile) -> str:
    try:
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rid = next(book.iter(f"{_MAIN}sheet")).get(f"{_REL}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rid)
        return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    except (KeyError, StopIteration):
        return "xl/worksheets/sheet1.xml"


def sheet_rows(content: bytes):
    """Yield ``(row_number, cells)`` for the first sheet; cells are text or None, by column position."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as strings:
                shared = [_text(si) for si in _elements(strings, f"{_MAIN}si")]
        with z.open(_first_sheet(z)) as sheet:
            for row in _elements(sheet, f"{_MAIN}row"):
                cells = {}
                for i, c in enumerate(row.iter(f"{_MAIN}c")):
                    col = _column_index(c.get("r")) if c.get("r") else i
                    kind = c.get("t")
                    v = c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        value = _text(c)
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    else:
                        value = v.text
                    cells[col] = value
                width = max(cells) + 1 if cells else 0
                yield int(row.get("r")), [cells.get(j) for j in range(width)]


@F.udtf(returnType="sheet_row int, header array<string>, cells array<string>, problem string")
class SheetRows:
    """The filled rows below the header row of a workbook's first sheet, each with the header's cells."""

    def eval(self, content, header_row):
        try:
            # A damaged workbook must give its problem alone, not the rows before the damage.
            for _ in sheet_rows(bytes(content)):
                pass
        except Exception as err:
            yield None, None, None, f"{type(err).__name__}: {err}"
            return
        header = None
        for number, cells in sheet_rows(bytes(content)):
            if number == header_row:
                header = cells
            elif number > header_row and any(cells):
                yield number, header, cells, None


def workbook_files(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """The workbooks of a folder: ``path`` and ``content``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select("path", "content")


def first_sheets(workbooks: DataFrame, header_row: int) -> DataFrame:
    """The rows below ``header_row`` of every workbook's first sheet.

    Replaces ``content`` by ``sheet_row`` (the 1-based row number), ``header`` and
    ``cells``; rows without any value are left out. A workbook that can't be read has
    one row, in which only ``problem`` is set and says why.
    """
    others = [c for c in workbooks.columns if c != "content"]
    rows = workbooks.lateralJoin(SheetRows(F.col("content").outer(), F.lit(header_row)))
    return rows.select(*others, "sheet_row", "header", "cells", "problem")


def weather_rows(sheets: DataFrame, keys=("path",)) -> DataFrame:
    """Daily weather observations from :func:`first_sheets`, one row per day.

    Columns are found by their exact header name; a missing one is null, as are
    empty cells and text in place of a number. ``date`` is the day number under
    ``YYYYMMDD``; one that is no calendar day fails the job.
    """
    data = sheets.where(F.col("problem").isNull())

    def by_name(name: str) -> F.Column:
        position = F.array_position("header", name).cast("int")
        return F.nullif(F.when(position > 0, F.try_element_at("cells", position)), F.lit(""))

    found = data.select(*keys, "sheet_row", *[by_name(c).alias(c) for c in ("YYYYMMDD", "STN", *WEATHER_COLUMNS)])
    day = F.coalesce(to_whole("YYYYMMDD").cast("string"), F.col("YYYYMMDD"))
    return found.withColumn("_day", day).select(
        *keys, "sheet_row", parse_yyyymmdd("_day").alias("date"), to_whole("STN", "int").alias("STN"),
        *[to_number(c).alias(c) for c in WEATHER_COLUMNS])


def fleet_rows(sheets: DataFrame, keys=("path",), positions=(4, 5, 6, 13),
               names=("icao_type", "aircraft_model", "registration", "seat_capacity")) -> DataFrame:
    """Fleet rows from :func:`first_sheets`: columns taken by 0-based position and named.

    Values stay text, empty cells are null; cleaning is :func:`noiselab.plans.fleet.load_fleet_register`.
    """
    return sheets.where(F.col("problem").isNull()).select(
        *keys, "sheet_row",
        *[F.nullif(F.get("cells", p), F.lit("")).alias(n) for p, n in zip(positions, names)])


def read_weather_sheets(spark: SparkSession, path: str, header_row: int = WEATHER_HEADER) -> DataFrame:
    """Daily weather observations of every workbook in a folder, see :func:`weather_rows`."""
    return weather_rows(first_sheets(workbook_files(spark, path), header_row))


def read_fleet_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Fleet rows of every workbook in a folder, see :func:`fleet_rows`."""
    return fleet_rows(first_sheets(workbook_files(spark, path), FLEET_HEADER))
