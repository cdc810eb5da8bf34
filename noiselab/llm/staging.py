"""Intermediate tables in the cluster's shared folder, where every executor can read them again."""

from __future__ import annotations

import contextlib
import ctypes
import functools
import uuid
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame

from noiselab.sources import store

_MADE: ContextVar[list | None] = ContextVar("made", default=None)


def new_folder(spark, name: str) -> str:
    """A folder below the shared folder that no other run uses."""
    return store.default_location(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared folder and read it back.

    This ends the lineage: a lost executor costs no recomputation of what came
    before. The folders stay until the shared folder is cleared, as lazily
    evaluated results still read them, unless :func:`discarding` removes them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    if (made := _MADE.get()) is not None:
        made.append((rows, path))
    return rows


@contextlib.contextmanager
def discarding():
    """Remove the tables that :func:`written` makes in this block when the block ends.

    Yields a function that keeps a table: until the end of the block around this
    one, or for good if there is none. Nothing evaluated later may read the others.
    """
    made: list[tuple[DataFrame, str]] = []
    outer, kept = _MADE.get(), []

    def keep(rows: DataFrame) -> DataFrame:
        kept.extend(m for m in made if m[0] is rows)
        return rows

    token = _MADE.set(made)
    try:
        yield keep
    finally:
        _MADE.reset(token)
    if outer is not None:
        outer.extend(kept)
    stay = {path for _, path in kept}
    for rows, path in made:
        if path not in stay:
            spark = rows.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def releasing(run):
    """For a function over a task's batches: give unused memory back when the task ends.

    Idle workers stay for later tasks beside workers of other stages, and would
    hold what their largest batch took.
    """
    @functools.wraps(run)
    def wrapped(*batches):
        yield from run(*batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # Only some C libraries have it.
        if trim:
            trim(0)

    return wrapped
