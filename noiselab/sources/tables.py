"""Reading the stored tables.

Each table is Parquet under one root folder (``<root>/<name>.parquet``, a file
or a folder of part files). Reads pass the declared schema so no footer has to
be sampled for inference, and leave pruning and filter pushdown to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noiselab.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The table's path as a glob naming exactly it.

    The file stream source needs a folder or a glob; a glob that matches only
    the table's own name lets it read a table stored as one file or as a
    folder of part files alike.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def footer_session(spark: SparkSession) -> SparkSession:
    """A session of the same application in which bounds and counts of whole Parquet tables come from file footers.

    Footers without statistics, for instance of a column holding NaN, fail such a query.
    """
    other = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if other.conf.isModifiable(name):
            other.conf.set(name, value)
    # Spark pushes aggregates only into its newer Parquet source.
    other.conf.set("spark.sql.sources.useV1SourceList", "")
    other.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return other


def noise_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "noise_events")


def feed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_responses")


def fleet_register(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fleet_register")


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_daily")


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def workbooks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workbooks")


def station_table(spark: SparkSession, rows) -> DataFrame:
    """A station table from literal rows ``(location_long, location_short, latitude, longitude, area)``."""
    return spark.createDataFrame(list(rows), SCHEMAS["stations"])
