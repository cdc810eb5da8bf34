"""Writing tables so that readers never see a half-written version.

A table lives in a folder with two parts:

* ``data/version=<version>/`` holds one complete write (Parquet, optionally partitioned);
* ``_commits/`` is an append-only Parquet log with one row per finished write.

A write goes to a fresh version folder first and is logged only after Spark
has committed every file of it, so readers, who take the latest logged
version, see either the old table or the new one. A job stopped half way
leaves an unlogged folder that nobody reads; its rerun writes a new version.
Nothing is ever deleted or overwritten, so earlier versions stay available
until an operator prunes them.

A write may also replace some partitions only. The others stay in the folders
of earlier versions, and readers take each partition from the latest version
that wrote it. :func:`publish_view` shows a table's current rows to every reader
of the session's catalog, who needs nothing of this library.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
COMMIT_LOG = "version string, tag string, committed_at timestamp, partitions array<string>"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder as its
    checkpoint folder; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path and _is_local(spark):
        path = tempfile.mkdtemp(prefix="noiselab-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an output folder explicitly")
    return path.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def default_location(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder for a job's output."""
    return "/".join([shared_dir(spark), "noiselab", *parts])


def job_location(spark: SparkSession, job: str, source: str) -> str:
    """Default output folder of a job run over the tables at ``source``, below the shared folder."""
    return default_location(spark, job, hashlib.sha1(source.encode("utf-8")).hexdigest()[:12])


def version_path(path: str, version: str) -> str:
    """The folder of one version of the table at ``path``."""
    return f"{path}/data/version={version}"


def read_version(spark: SparkSession, path: str, version: str, schema=None) -> DataFrame:
    """Read one version of the table at ``path``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(path, version))


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, partition_by=None, version: str | None = None,
                  tag: str | None = None, partitions: list[str | None] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path`` and log it; returns the version.

    ``tag`` names what the version holds (for example a micro-batch id); a
    tag written twice counts once, with its latest version. With ``partitions``,
    values of the one partition column as text, only these are replaced; ``df``
    then holds all their rows, and a partition without rows becomes empty.
    """
    version = version or new_version()
    by = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    # Brings the rows of a partition folder together first, so its files don't grow in number with the tasks.
    rows = df.hint("rebalance", *[F.col(c) for c in by]) if by else df
    rows.write.mode("errorifexists").partitionBy(*by).parquet(version_path(path, version))
    spark = df.sparkSession
    log = spark.createDataFrame([(version, tag, _dt.datetime.now(_dt.timezone.utc), partitions)], COMMIT_LOG)
    log.coalesce(1).write.mode("append").parquet(f"{path}/{COMMITS}")
    return version


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_LOG).parquet(f"{path}/{COMMITS}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def read_all(spark: SparkSession, path: str, schema=None, before_tag: str | None = None) -> DataFrame | None:
    """Read every tagged version of an append-only table (one version per tag), or None when empty.

    With ``before_tag`` only versions whose tag sorts before it are read.
    """
    commits = _commits(spark, path)
    if commits is None:
        return None
    if before_tag is not None:
        commits = commits.where(F.col("tag") < F.lit(before_tag))
    versions = [r["v"] for r in commits.groupBy(F.coalesce("tag", "version").alias("t"))
                .agg(F.max("version").alias("v")).collect()]
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    # One scan over all versions, whose folders are partitions of the common data folder.
    roots = [version_path(path, v) for v in sorted(versions)]
    return reader.option("basePath", f"{path}/data").parquet(*roots).drop("version")


def current_version(spark: SparkSession, path: str) -> str | None:
    """The latest logged version of the table at ``path``, or None when nothing was written."""
    commits = _commits(spark, path)
    if commits is None:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def _current(spark: SparkSession, path: str, by: str | None) -> dict[str, str]:
    """The versions that hold current rows of the table at ``path``, each with the SQL condition that selects them."""
    commits = _commits(spark, path)
    log = [] if commits is None else commits.orderBy(F.desc("version")).select("version", "partitions").collect()
    taken, found = set(), {}
    for version, partitions in log:  # One row per write, latest first.
        own = None if partitions is None else set(partitions) - taken
        rest, inside = (taken, "NOT IN") if own is None else (own, "IN")
        if own is None or own:
            # Null partitions are compared as a text that no folder has.
            values = ", ".join("'" + ("<null>" if v is None else str(v).replace("'", "\\'")) + "'" for v in sorted(rest, key=str))
            found[version] = f"version = '{version}'" + (
                f" AND coalesce(CAST(`{by}` AS STRING), '<null>') {inside} ({values})" if rest else "")
        if own is None:
            return found
        taken |= own
    if not found:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    return found


def read_current(spark: SparkSession, path: str, schema=None, partition_by: str | None = None) -> DataFrame:
    """Read the current rows of the table at ``path``.

    ``partition_by`` names the partition column of tables whose partitions are replaced singly.
    """
    found = _current(spark, path, partition_by)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if len(found) == 1 and partition_by is None:
        return reader.parquet(version_path(path, next(iter(found))))
    rows = reader.option("basePath", f"{path}/data").parquet(*[version_path(path, v) for v in sorted(found)])
    return rows.where(" OR ".join(f"({c})" for c in found.values())).drop("version")


def publish_view(spark: SparkSession, path: str, name: str, partition_by: str | None = None) -> None:
    """Let the catalog's view ``name`` show the current rows of the table at ``path``.

    The view changes from one set of rows to the next at once, so any reader sees
    the table whole and each row once.
    """
    chosen = " OR ".join(f"({c})" for c in _current(spark, path, partition_by).values())
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * EXCEPT (version) FROM parquet.`{path}/data` WHERE {chosen}")
