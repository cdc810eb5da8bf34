"""Exact deduplication by progressive refinement.

Texts can only be equal if they have the same length, then the same first
characters, then the same full hash. Each step reads more of the text, but only
of the rows that still share everything before, so most long texts are never
hashed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noiselab.llm import staging
from noiselab.llm.groups import group_totals, salt

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_CHARS = 64
SAME_ID = "d.doc_id <=> c.doc_id"


def folded(text: Column) -> Column:
    """The text with A-Z lower-cased and all else unchanged; null is empty.

    ``lower`` does the same to texts of single-byte characters, much faster.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Which documents have equal texts, ignoring the case of A-Z, and which of them stays.

    Returns a row for every row whose text occurs twice or more: ``doc_id``,
    ``keep_id`` (the group's largest id), ``group_size`` (its rows) and
    ``text_hash``. Null
    texts equal empty ones. A null id is smaller than others; rows that repeat
    an id count singly in ``group_size`` and share its fate. Other columns are
    ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sketches = docs.select(
        "doc_id", F.octet_length(text).alias("bytes"),
        F.xxhash64(folded(F.substring(text, 1, PREFIX_CHARS))).alias("prefix"),
        salt("doc_id"))
    sizes = {"group_size": F.count(F.lit(1))}, {"group_size": F.sum("group_size")}
    same_length = group_totals(sketches, ["bytes"], *sizes).drop("group_size")
    # Written first, so that Spark knows its size and doesn't move all texts to find a few.
    same_prefix = staging.written(group_totals(same_length, ["bytes", "prefix"], *sizes).select("doc_id"), "same-prefix")
    hashed = docs.select("doc_id", "text").alias("d").join(same_prefix.alias("c"), F.expr(SAME_ID), "left_semi").select(
        "doc_id", F.sha2(folded(F.col("text")), 256).alias("text_hash"),
        salt("doc_id"))
    return group_totals(
        staging.written(hashed, "text-hashes"), ["text_hash"],
        {"group_size": F.count(F.lit(1)), "keep_id": F.max("doc_id")},
        {"group_size": F.sum("group_size"), "keep_id": F.max("keep_id")},
    ).select("doc_id", "keep_id", "group_size", "text_hash")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without those whose text another row repeats, keeping the row with the largest id.

    Of rows with the same id and text one stays, whichever comes first. Rows that
    share an id but not the text are judged each by its own text.
    """
    groups = staging.written(copy_groups(docs), "copies")
    # The prefix test is true for equal hashes only. Unlike an equality it is no join key, so only rows with a matching id are hashed.
    same = F.expr(SAME_ID) & (F.col("c.text_hash").isNull() | F.startswith(F.sha2(folded(F.col("d.text")), 256), F.col("c.text_hash")))
    shared_ids = staging.written(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-ids")
    # An id of one row needs no hash to tell its text. Such a short list can reach all tasks, so texts stay where they are.
    dropped = staging.written(groups.where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("d").join(
        shared_ids.alias("c"), F.expr(SAME_ID), "left").select(
        "d.doc_id", F.when(F.col("c.n").isNotNull(), F.col("d.text_hash")).alias("text_hash")), "dropped")
    repeated = staging.written(groups.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("doc_id", "text_hash").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-rows")
    kept = docs.alias("d").join(dropped.alias("c"), same, "left_anti")
    if repeated.isEmpty():
        return kept
    one_each = docs.alias("d").join(repeated.alias("c"), same).select(
        F.struct("d.*").alias("row"), "c.doc_id", "c.text_hash").dropDuplicates(["doc_id", "text_hash"])
    return kept.alias("d").join(repeated.alias("c"), same, "left_anti").unionByName(one_each.select("row.*"))
