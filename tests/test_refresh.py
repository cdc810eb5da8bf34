"""The dashboard refresh publishes every table whole, with the same rows as the single queries."""

from __future__ import annotations

from conftest import folder
from noiselab import jobs
from noiselab.plans import refresh
from noiselab.sources import store


def test_refresh_writes_every_table_and_rerun_is_identical(spark, tmp_path):
    root, out = folder("sf0.01"), str(tmp_path / "dashboard")
    first = {r.table_name: r.rows for r in jobs.refresh_dashboard_tables(spark, root, out=out).collect()}
    assert set(first) == set(refresh.DASHBOARD_TABLES)
    versions = {name: store.current_version(spark, f"{out}/{name}") for name in first}
    second = {r.table_name: r.rows for r in jobs.refresh_dashboard_tables(spark, root, out=out).collect()}
    assert first == second
    for name in refresh.DASHBOARD_TABLES:
        assert store.current_version(spark, f"{out}/{name}") > versions[name]
        published = store.read_current(spark, f"{out}/{name}")
        expected = getattr(jobs, name)(spark, root)
        assert spark.table(name).exceptAll(published).count() == 0 and spark.table(name).count() == published.count()
        assert published.count() == first[name] == expected.count()
        assert published.exceptAll(expected.select(*published.columns)).count() == 0
