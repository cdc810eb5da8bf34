"""Versioned tables: readers see only complete writes, tagged versions count once."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from noiselab.sources import store


def _df(spark, values):
    return spark.createDataFrame([(v, v % 3) for v in values], "v long, day long")


def test_latest_version_wins_and_earlier_stay(spark, tmp_path):
    path = str(tmp_path / "t")
    assert store.current_version(spark, path) is None
    first = store.write_version(_df(spark, [1, 2]), path)
    second = store.write_version(_df(spark, [3, 4, 5]), path)
    assert first < second == store.current_version(spark, path)
    assert sorted(r.v for r in store.read_current(spark, path).collect()) == [3, 4, 5]
    assert sorted(r.v for r in store.read_version(spark, path, first).collect()) == [1, 2]


def test_unlogged_folder_is_never_read(spark, tmp_path):
    path = str(tmp_path / "t")
    store.write_version(_df(spark, [1]), path)
    # A write that stopped before it was logged leaves a data folder nobody reads.
    _df(spark, [99]).write.parquet(store.version_path(path, "99999999T999999999999-stopped"))
    assert [r.v for r in store.read_current(spark, path).collect()] == [1]


def test_tags_count_once_and_before_tag_skips_own_output(spark, tmp_path):
    path = str(tmp_path / "log")
    store.write_version(_df(spark, [1]), path, partition_by="day", tag="000000000000")
    store.write_version(_df(spark, [2]), path, partition_by="day", tag="000000000001")
    store.write_version(_df(spark, [2]), path, partition_by="day", tag="000000000001")
    assert sorted(r.v for r in store.read_all(spark, path).collect()) == [1, 2]
    assert [r.v for r in store.read_all(spark, path, before_tag="000000000001").collect()] == [1]
    assert store.read_all(spark, path, before_tag="000000000000") is None


def test_replacing_partitions_leaves_the_files_of_others(spark, tmp_path):
    path = str(tmp_path / "t")

    def rows():
        return sorted((r.v, r.day) for r in store.read_current(spark, path, partition_by="day").collect())

    def files():
        current = store.read_current(spark, path, partition_by="day")
        return {r.f for r in current.select(F.input_file_name().alias("f")).collect()}

    store.write_version(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c'd"), (4, None)], "v long, day string"), path, "day")
    before = files()
    store.write_version(spark.createDataFrame([(5, "b"), (6, None)], "v long, day string"), path, "day", partitions=["b", None])
    assert {(r.v, r.day) for r in store.read_current(spark, path, partition_by="day").collect()} == {(1, "a"), (5, "b"), (3, "c'd"), (6, None)}
    assert len(before & files()) == 2
    store.write_version(spark.createDataFrame([(7, "e")], "v long, day string"), path, "day", partitions=["c'd", "e"])
    found = {(r.v, r.day) for r in store.read_current(spark, path, partition_by="day").collect()}
    assert found == {(1, "a"), (5, "b"), (6, None), (7, "e")}
    store.publish_view(spark, path, "published_partitions", "day")
    assert {tuple(r) for r in spark.table("published_partitions").collect()} == found
    store.write_version(spark.createDataFrame([(8, "z")], "v long, day string"), path, "day")
    assert rows() == [(8, "z")]


def test_a_published_view_shows_each_row_once(spark, tmp_path):
    path = str(tmp_path / "t")
    for values in ([1, 2, 3], [4, 5, 6]):
        store.write_version(_df(spark, values), path)
        store.publish_view(spark, path, "published_rows")
        assert sorted(r.v for r in spark.table("published_rows").collect()) == values


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.read_current(spark, str(tmp_path / "none"))


def test_job_location_separates_inputs(spark):
    a, b = store.job_location(spark, "job", "/data/a"), store.job_location(spark, "job", "/data/b")
    assert a != b and a.startswith(store.shared_dir(spark))


def test_files_per_partition_do_not_grow_with_tasks(spark, tmp_path):
    rows = spark.range(0, 4000, numPartitions=16).selectExpr("id", "id % 5 AS day")
    version = store.write_version(rows, str(tmp_path), "day")
    files = list(Path(store.version_path(str(tmp_path), version)).glob("day=*/*.parquet"))
    assert len(files) == 5
    assert store.read_current(spark, str(tmp_path)).groupBy("day").count().where("count = 800").count() == 5
