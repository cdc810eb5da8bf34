"""Groups and connected components of any size, without a task that holds a whole one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noiselab.llm import staging

SALTS = 32


def salt(column: str) -> Column:
    """Spreads the rows of a group over ``SALTS`` parts."""
    return F.pmod(F.xxhash64(column), F.lit(SALTS)).cast("int").alias("salt")


def salted_groups(rows: DataFrame, key: list[str], totals: dict[str, Column], merge: dict[str, Column]) -> DataFrame:
    """One row per group: its totals and the ``salts`` of its parts.

    ``totals`` aggregates the rows of a part, which need a column ``salt``, and
    ``merge`` the totals of a group's parts.
    """
    parts = rows.groupBy(*key, "salt").agg(*[c.alias(n) for n, c in totals.items()])
    return parts.groupBy(*key).agg(*[c.alias(n) for n, c in merge.items()], F.collect_list("salt").alias("salts"))


def attach(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """Join to every row the totals of its group, part by part; rows of other groups are left out."""
    return rows.join(groups.withColumn("salt", F.explode("salts")).drop("salts"), [*key, "salt"])


def group_totals(rows: DataFrame, key: list[str], totals: dict[str, Column], merge: dict[str, Column]) -> DataFrame:
    """Join to every row the totals of its group, for groups with a ``group_size`` of two or more."""
    return attach(rows, salted_groups(rows, key, totals, merge).where("group_size > 1"), key)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``. In every round each id is merged into
    its smallest neighbour, and the links between merged ids remain for the next
    round. Chains at least halve in each round, so few rounds are needed.
    """
    links = staging.written(_ordered(links), "links")
    merged: list[DataFrame] = []
    while not links.isEmpty():
        parents = staging.written(links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("parent")), "parents")
        while True:
            above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("top"))
            lifted = staging.written(parents.join(above, "parent", "left").select(
                "id", F.coalesce("top", "parent").alias("parent"), F.col("top").isNotNull().alias("moved")), "parents")
            parents = lifted.drop("moved")
            if lifted.where("moved").isEmpty():
                break
        merged.append(parents)
        for end in ("a", "b"):
            links = links.join(parents.withColumnRenamed("id", end), end, "left").withColumn(
                end, F.coalesce("parent", end)).drop("parent")
        links = staging.written(_ordered(links), "links")
    if not merged:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = merged[-1]
    for earlier in reversed(merged[:-1]):
        above = found.select(F.col("id").alias("parent"), F.col("parent").alias("top"))
        lifted = earlier.join(above, "parent", "left").select("id", F.coalesce("top", "parent").alias("parent"))
        found = lifted.unionByName(found)
    found = found.select("id", F.col("parent").alias("component"))
    roots = found.select(F.col("component").alias("id"), "component").distinct()
    return found.unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, the smaller end as ``a``."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
