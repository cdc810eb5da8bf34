"""Every analysis with reference SQL returns the same rows as that SQL run by DuckDB.

Both engines read the same stored tables: the regular test folder and the
folder of odd rows (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, folder
from noiselab import jobs
from noiselab.plans import dashboard_sql, exploration_sql, exposure_sql, fleet_sql, overflights_sql, quality_sql, weather_sql

CASES = {
    **dashboard_sql.REFERENCE_SQL,
    **exploration_sql.REFERENCE_SQL,
    **weather_sql.REFERENCE_SQL,
    **exposure_sql.REFERENCE_SQL,
    **fleet_sql.REFERENCE_SQL,
    **overflights_sql.REFERENCE_SQL,
    **quality_sql.REFERENCE_SQL,
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, data):
    root = folder(data)
    actual = getattr(jobs, name)(spark, root).toPandas()
    expected = duck(root).execute(CASES[name]).df()
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same_rows(actual, expected)
