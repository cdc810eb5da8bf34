"""Windows, sorts and top-k.

Ranks are taken over already aggregated rows (one per aircraft type or label),
whose number is bounded by the catalogue of types, not by the event count. A
top-k is ``orderBy().limit()``, which Spark runs as a per-task top-k and a
small merge (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def best_per_key(df: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the first row per key under ``order`` (an arg-min with explicit tie-breakers)."""
    w = Window.partitionBy(*key).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def number_rows(df: DataFrame, order: Sequence, name: str = "position",
                partition: Sequence[str] = ()) -> DataFrame:
    """Add the 0-based position under ``order`` (within ``partition`` when given)."""
    w = Window.partitionBy(*partition).orderBy(*_order(order)) if partition else Window.orderBy(*_order(order))
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def quietest(stats: DataFrame, k: int = 5, mean: str = "mean_sel_db", label: str = "aircraft") -> DataFrame:
    """The ``k`` lowest means, ties by label ascending, with their 0-based position."""
    top = stats.orderBy(F.col(mean).asc_nulls_last(), F.col(label).asc()).limit(k)
    return number_rows(top, [mean, label])


def loudest(stats: DataFrame, k: int = 5, mean: str = "mean_sel_db", label: str = "aircraft") -> DataFrame:
    """The ``k`` highest means (a larger label wins a tie), listed from quietest to loudest."""
    top = stats.orderBy(F.col(mean).desc_nulls_last(), F.col(label).desc()).limit(k)
    return number_rows(top, [mean, label])


def preview(df: DataFrame, order: Sequence, n: int = 5) -> DataFrame:
    """The first ``n`` rows under ``order``."""
    return df.orderBy(*_order(order)).limit(n)
