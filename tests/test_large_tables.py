"""Operators for tables too large for one buffer, one task or a full scan, against their plain counterparts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from conftest import assert_same_rows, folder
from noiselab import jobs
from noiselab.operators import stats
from noiselab.sources import workbooks
from test_workbooks import write_xlsx

PROBS = (0.0, 0.01, 0.25, 0.5, 0.9, 0.999, 1.0)


def test_refined_quantiles_equal_percentile(spark, tmp_path):
    rnd = np.random.default_rng(5)
    n = 6000
    wide = np.exp(rnd.normal(0, 60, n)) * rnd.choice([-1, 1], n)
    tied = np.where(rnd.random(n) < 0.4, 7.5, rnd.normal(7, 3, n))
    rows = [(float(a), None if i % 5 == 0 else float(b), None) for i, (a, b) in enumerate(zip(wide, tied))]
    path = str(tmp_path / "values")
    spark.createDataFrame(rows, "wide double, tied double, none double").write.parquet(path)
    df = spark.read.parquet(path)
    # A small sketch makes the search take several passes over few rows.
    for accuracy in (50, 10000):
        got = {(r.column_name, r.prob): r.value for r in stats.refined_quantiles(df, df.columns, PROBS, accuracy).collect()}
        for c in ("wide", "tied"):
            expected = [r.value for r in stats.quantiles(df, c, PROBS).orderBy("prob").collect()]
            assert [got[c, p] for p in PROBS] == pytest.approx(expected, rel=1e-12)
        assert all(got["none", p] is None for p in PROBS)


@pytest.mark.parametrize("name", ["event_value_bounds", "profile_event_columns"])
def test_footers_give_the_same_bounds_and_counts(spark, name):
    root = folder("sf0.01")
    pushed = getattr(jobs, name)(spark, root, footers=1)
    plan = pushed._jdf.queryExecution().toString()
    assert "PushedAggregation: [" in plan and "PushedAggregation: []" not in plan
    assert_same_rows(pushed.toPandas(), getattr(jobs, name)(spark, root).toPandas())


def test_memory_does_not_grow_with_a_sheet(tmp_path):
    def peak(rows: int) -> int:
        path = tmp_path / f"{rows}.xlsx"
        write_xlsx(path, [[1, 2.5, 3]] * rows)
        content = path.read_bytes()
        tracemalloc.start()
        assert sum(1 for _ in workbooks.sheet_rows(content)) == rows
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size
    assert peak(20_000) < 1.5 * peak(2_000)
