"""Filtering web captures by dated URL lists.

List entries come and go. Each entry's dated additions and removals become
intervals in which it is active, and every capture is judged by the entries
that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 16


def active_intervals(changes: DataFrame) -> DataFrame:
    """When each list entry was active: ``entry``, ``active_from`` and ``active_to`` (open end: null).

    ``changes`` has ``entry`` (a host, which covers its subdomains, or a host
    with the first parts of a path), ``changed_at`` and ``listed`(true: added,
    false: removed). Of changes at the same moment the removal counts. Rows with
    a null are ignored; repeated ones don't matter.
    """
    in_time = Window.partitionBy("entry").orderBy("changed_at")
    states = changes.dropna(subset=["entry", "changed_at", "listed"]).groupBy(
        F.lower("entry").alias("entry"), "changed_at").agg(F.min("listed").alias("listed"))
    return states.withColumn("active_to", F.lead("changed_at").over(in_time)).where("listed").select(
        "entry", F.col("changed_at").alias("active_from"), "active_to")


def deepest_entry(changes: DataFrame) -> Column:
    """The most domain labels and path parts of any entry, as a scalar-subquery struct ``(labels, parts)``."""
    parts = F.split("entry", "/")
    return changes.agg(F.struct(
        F.coalesce(F.max(F.size(F.split(F.get(parts, 0), r"\."))), F.lit(1)).alias("labels"),
        F.coalesce(F.max(F.size(parts) - 1), F.lit(0)).alias("parts")).alias("depth")).scalar()


def url_entries(url: Column, depth: Column | None = None) -> Column:
    """Every entry that would cover a URL: its host, the domains above it, and its host with leading path parts.

    With ``depth``, from :func:`deepest_entry`, only entries that such a list can
    hold, so URLs with thousands of folders cost no more than others.
    """
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)(?::\d*)?([^?#]*)"
    host = F.lower(F.regexp_extract(url, parts, 1))
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(F.lower(F.regexp_extract(url, parts, 2)), "/"), lambda p: p != "")
    highest = F.lit(1)
    if depth is not None:
        highest = F.greatest(F.size(labels) - depth["labels"] + 1, F.lit(1))
        folders = F.slice(folders, F.lit(1), depth["parts"])
    domains = F.transform(F.sequence(highest, F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.aggregate(folders, F.array(host), lambda found, p: F.concat(found, F.array(F.concat_ws("/", F.element_at(found, -1), p))))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Say for every capture whether an entry active at its fetch time covers it.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Returns these with
    ``blocked``, ``entry`` (the longest one that applies, or null) and
    ``n_entries``. A capture without a URL, host or fetch time is not blocked.
    Rows that repeat a capture give one row; other columns are ignored.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    # Lists are small beside captures, so they are copied to each part of a busy host.
    intervals = active_intervals(changes).withColumn("salt", salts)
    rows = captures.select("page_id", "url", "fetched_at", deepest_entry(changes).alias("depth")).withColumns({
        "salt": F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"), "entry": F.explode_outer(url_entries(F.col("url"), F.col("depth")))})
    found = rows.alias("c").join(intervals.alias("i"), F.expr(
        "c.entry = i.entry AND c.salt = i.salt AND c.fetched_at >= i.active_from "
        "AND (i.active_to IS NULL OR c.fetched_at < i.active_to)"), "left")
    return found.groupBy("c.page_id", "c.url", "c.fetched_at").agg(
        F.max(F.struct(F.length("i.entry").alias("n"), F.col("i.entry").alias("entry"))).alias("longest"),
        F.count_distinct("i.entry").alias("n_entries"),
    ).select("page_id", "url", "fetched_at", (F.col("n_entries") > 0).alias("blocked"), "longest.entry", "n_entries")


def allowed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """The captures that no active entry covers, as :func:`judge_captures` returns them."""
    return judge_captures(captures, changes).where("NOT blocked")
