"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB view set."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("noise_events", "feed_responses", "fleet_register", "weather_daily", "stations")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("noiselab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="noiselab-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root_sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder_path}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    key = df.copy()
    for c in key.columns:
        if pd.api.types.is_float_dtype(key[c]):
            key[c] = key[c].round(4)
        key[c] = key[c].astype(str)
    return key


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9):
    """Same columns and the same multiset of rows, floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    ka, ke = _sort_key(a), _sort_key(e)
    a = a.iloc[np.lexsort([ka[c].to_numpy() for c in reversed(ka.columns)])].reset_index(drop=True)
    e = e.iloc[np.lexsort([ke[c].to_numpy() for c in reversed(ke.columns)])].reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            xs = [str(v) if v is not None else None for v in xs]
            ys = [str(v) if v is not None else None for v in ys]
            assert xs == ys, f"column {c} differs: {[p for p in zip(xs, ys) if p[0] != p[1]][:5]}"
