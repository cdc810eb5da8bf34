"""Column functions against plain-Python definitions on generated values."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noiselab import functions as nf
from noiselab.operators.cleaning import lookup_station_day

EPOCHS = st.integers(min_value=0, max_value=4_102_444_800)  # 1970 up to 2100
SPACE = st.sampled_from([" ", "\t", " ", " ", "\n", ""])
CODES = st.builds(lambda a, core, b: a + core + b, SPACE, st.text("abcXYZ019-", min_size=0, max_size=6), SPACE)
NUMBER_TEXT = st.one_of(
    st.integers(-10_000, 10_000).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda f: f"{f:.3f}"),
    st.sampled_from(["n/a", "", "-", "189d", "1,890", "1e3", ".5", "5.", "+7", "abc"]),
)
PY_NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype, True)]))


@settings(max_examples=5, deadline=None)
@given(st.lists(EPOCHS, min_size=1, max_size=40))
def test_day_hour_and_bucket_arithmetic(spark, values):
    df = _one_column(spark, values, T.LongType())
    rows = df.select("v", nf.utc_date("v").alias("d"), nf.utc_hour("v").alias("h"),
                     nf.floor_epoch("v", 900).alias("b15"), nf.floor_epoch("v", 3600).alias("b60")).collect()
    for r in rows:
        when = dt.datetime.fromtimestamp(r.v, dt.timezone.utc)
        assert r.d == when.date() and r.h == when.hour
        assert r.b15 == r.v - r.v % 900 and r.b60 == r.v - r.v % 3600


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), CODES), min_size=1, max_size=40))
def test_normalize_code_strips_unicode_space_and_upper_cases(spark, values):
    got = [r.c for r in _one_column(spark, values, T.StringType()).select(nf.normalize_code("v").alias("c")).collect()]
    assert got == [None if v is None else v.strip().upper() for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), NUMBER_TEXT), min_size=1, max_size=40))
def test_to_number_reads_only_decimal_text(spark, values):
    got = [r.n for r in _one_column(spark, values, T.StringType()).select(nf.to_number("v").alias("n")).collect()]
    for v, n in zip(values, got):
        text = None if v is None else v.strip()
        expected = float(text) if text is not None and PY_NUMBER.match(text) else None
        assert (n is None and expected is None) or math.isclose(n, expected)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=5)), st.one_of(st.none(), st.text(max_size=5))),
                min_size=1, max_size=30))
def test_pair_label_is_null_when_a_part_is(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.l for r in df.select(nf.pair_label("a", "b").alias("l")).collect()]
    assert got == [None if a is None or b is None else f"{a} ({b})" for a, b in pairs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-100, 500, allow_nan=False)), min_size=1, max_size=30))
def test_rain_clamp_matches_python_max(spark, values):
    got = [r.c for r in _one_column(spark, values, T.DoubleType()).select(nf.clamp_non_negative("v").alias("c")).collect()]
    assert got == [0.0 if v is None else max(0.0, v) for v in values]


def test_epoch_of_day_accepts_unpadded_dates(spark):
    assert nf.epoch_of_day("2025-3-3") == nf.epoch_of_day("2025-03-03") == 1740960000
    row = spark.createDataFrame([("2025-3-3",)], "d string").select(nf.to_epoch("d").alias("e")).first()
    assert row.e == 1740960000


def test_floor_time_resolutions(spark):
    df = spark.createDataFrame([(1740787200 + 50 * 60,)], "t long")
    got = df.select(*[nf.floor_time("t", r).alias(r) for r in ("15min", "30min", "1H")]).first()
    base = dt.datetime(2025, 3, 1)
    assert [got["15min"], got["30min"], got["1H"]] == [base + dt.timedelta(minutes=m) for m in (45, 30, 0)]


def test_labels_are_formatted_and_cut_at_the_code(spark):
    df = spark.createDataFrame([("Model A (long)", "QA11"), (None, "QA11")], "type string, code string")
    got = df.select(nf.format_label("%s (%s)", "type", "code").alias("label"), nf.label_prefix(nf.pair_label("type", "code")).alias("type"))
    assert [tuple(r) for r in got.limit(1).collect()] == [("Model A (long) (QA11)", "Model A")]


def test_a_station_day_is_looked_up_the_same_way_each_time(spark):
    df = spark.createDataFrame([("a", "2025-03-01", 61.0), ("a", "2025-03-01", 60.0), ("a", "2025-03-02", 1.0), ("b", None, 2.0)],
                               "station string, date string, sel_db double").withColumn("date", F.col("date").cast("date"))
    assert [r.sel_db for r in lookup_station_day(df, "a", "2025-03-01").collect()] == [60.0]
    assert lookup_station_day(df, "b", "2025-03-01").count() == 0
