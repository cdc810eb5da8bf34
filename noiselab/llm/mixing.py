"""Mixing sources to target weights that change over training time.

Every source has a weight schedule over training time, which runs from 0 to 1.
The area under it is the source's share of all words that the mix takes; where
it reaches a given part of its area tells when that part is due. So each
document's place in its source's shuffled order gives its training position,
and sorting by position interleaves all sources as scheduled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noiselab.llm import staging

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1024
SLICE_BITS = 64 - 10


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def schedule_pieces(schedules: DataFrame) -> DataFrame:
    """The area under each source's schedule, and its pieces for finding times by area.

    ``schedules`` has ``source`` and ``schedule``, an array of structs ``time``
    (from 0 to 1) and ``weight``; weights are joined by straight lines.
    """
    by_time = Window.partitionBy("source").orderBy("time")
    knots = schedules.select("source", F.inline("schedule"))
    pieces = knots.withColumns({
        "span": F.lead("time").over(by_time) - F.col("time"), "next": F.lead("weight").over(by_time),
    }).where("span > 0").withColumns({
        "slope": (F.col("next") - F.col("weight")) / F.col("span"),
        "area": (F.col("next") + F.col("weight")) / 2 * F.col("span"),
    })
    before = F.sum("area").over(by_time) - F.col("area")
    return pieces.withColumn("before", before).groupBy("source").agg(
        F.sum("area").alias("weight"),
        F.sort_array(F.collect_list(F.struct("before", "time", "weight", "slope"))).alias("pieces"))


def time_at(pieces: Column, area: Column) -> Column:
    """When the area under a schedule reaches ``area``."""
    piece = F.try_element_at(F.filter(pieces, lambda p: p["before"] <= area), F.lit(-1))
    rest = area - piece["before"]
    speed = piece["weight"] + F.sqrt(F.greatest(F.pow(piece["weight"], 2) + 2 * piece["slope"] * rest, F.lit(0.0)))
    return F.least(F.lit(1.0), piece["time"] + F.when(speed > 0, 2 * rest / speed).otherwise(0.0))


def source_targets(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """Share ``share`` times all words among sources by ``weight``.

    No source gets more than ``repeats`` times its own words; what is over goes
    to the others by weight. ``sources`` has one row per source, with
    ``source_size`` and ``weight``; ``target`` is added.
    """
    everywhere, cap = Window.partitionBy(F.lit(0)), F.col("source_size") * repeats
    by_ratio = everywhere.orderBy("ratio", F.asc_nulls_last("source"))
    filled = sources.withColumn("ratio", cap / F.col("weight")).withColumns({
        "left": F.sum("source_size").over(everywhere) * share - F.sum(cap).over(by_ratio) + cap,
        "weights": F.sum("weight").over(everywhere) - F.sum("weight").over(by_ratio) + F.col("weight"),
    }).withColumn("level", F.col("left") / F.col("weights"))
    open_level = F.when(F.col("level") < F.col("ratio"), F.struct("ratio", F.col("source").isNull(), "source", "level"))
    level = F.min(open_level).over(everywhere)["level"]
    return filled.withColumn("common", level).withColumn(
        "target", F.when(F.col("common").isNull(), cap).otherwise(F.least(cap, F.col("common") * F.col("weight")))
    ).drop("ratio", "left", "weights", "level", "common")


def mix(docs: DataFrame, schedules: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Give every document its training positions in the mix, and sort by them.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (its words) beside any
    others but ``mix``, which is added: a struct of ``source_size``, ``target``
    (words the mix takes of the source), ``taken`` (words it takes of the
    document, repeats counted) and ``passes``, an array with the ``position``
    (0 to 1) and the ``words`` taken of each pass over the document. A source's
    last document is cut where the target is met. Null is a source of its own,
    sources without words have a target of 0, sources without a schedule are not taken, and empty documents have no pass.
    Rows that repeat a document are taken like others.
    """
    first = F.get(F.col("mix.passes"), F.lit(0))["position"]
    return _planned(docs, schedules, share, repeats).orderBy(F.asc_nulls_last(first), "doc_id")


def _planned(docs: DataFrame, schedules: DataFrame, share: float, repeats: int) -> DataFrame:
    """The documents with their ``mix``, in no order.

    A document's place in its source's shuffled order is its hash. Hashes are cut
    into slices whose words are summed once, so a place tells how many words come
    before it, taking words as even within a slice. Only the slice in which a
    source's target is met is summed document by document, to find where exactly.
    So the documents themselves stay where they are: a row per source and one per
    slice hold all that is needed to judge them.
    """
    place = F.struct(F.xxhash64("doc_id").alias("hash"), F.col("doc_id").alias("id"))
    within = F.col("hash").bitwiseAND(F.lit((1 << SLICE_BITS) - 1)) / float(1 << SLICE_BITS)
    keys = docs.select("source", "size", place.alias("place")).withColumn("slice", F.shiftright("place.hash", SLICE_BITS) + SLICES // 2)
    slices = staging.written(keys.groupBy("source", "slice").agg(F.sum("size").alias("words")), "mix-slices")
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(_with_source(sizes, schedule_pieces(schedules)), share, repeats).withColumn(
        "wanted", F.round("target").cast("long"))
    # The last pass takes this much of the source, up to the cut.
    rest = F.when(F.col("source_size") > 0, F.col("wanted") % F.greatest("source_size", F.lit(1))).otherwise(0)
    targets = targets.withColumns({"whole_passes": F.coalesce(F.expr("try_divide(wanted - wanted % greatest(source_size, 1L), source_size)"), F.lit(0)).cast("int"), "rest": rest})
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    placed = staging.written(slices.withColumn("before", before), "mix-starts")
    cut_slices = _with_source(placed, targets.select("source", "rest")).where("before <= rest AND rest < before + words")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("place", "size")) - F.col("size")
    in_cut = keys.alias("k").join(
        staging.written(cut_slices, "mix-cuts").alias("c"), F.expr("k.source <=> c.source AND k.slice = c.slice")).select(
        "k.source", "k.place", "k.size", "c.before", "c.rest").withColumn("start", F.col("before") + running)
    cuts = in_cut.where("start <= rest AND rest < start + size").select(
        "source", F.struct("place", "size").alias("cut"), (F.col("rest") - F.col("start")).alias("cut_words"))
    plan = staging.written(_with_source(targets, cuts, "left"), "mix-plan")
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id").alias("hash")).withColumn(
        "slice", F.shiftright("hash", SLICE_BITS) + SLICES // 2)
    judged = rows.alias("d").join(placed.alias("s"), F.expr("d.document.source <=> s.source AND d.slice = s.slice"), "left").join(
        plan.alias("p"), F.expr("d.document.source <=> p.source"), "left").select(
        "d.document", "d.hash", (F.col("s.before") + F.col("s.words") * within).alias("at"),
        F.struct(*[F.col(f"p.{c}") for c in plan.columns if c != "source"]).alias("plan"))
    size, own = F.col("document.size"), F.struct(F.struct(F.col("hash").alias("hash"), F.col("document.doc_id").alias("id")).alias("place"), F.col("document.size").alias("size"))

    def one_pass(n):
        last = F.when(F.col("plan.cut").isNull() | (own > F.col("plan.cut")), 0).when(own < F.col("plan.cut"), size).otherwise(F.col("plan.cut_words"))
        words = F.when(n < F.col("plan.whole_passes"), size).when(n == F.col("plan.whole_passes"), last).otherwise(0)
        demand = F.try_divide(F.col("at") + n * F.col("plan.source_size"), F.col("plan.wanted"))
        return F.struct(time_at(F.col("plan.pieces"), F.least(demand, F.lit(1.0)) * F.col("plan.weight")).alias("position"),
                        words.cast("long").alias("words"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats)), one_pass), lambda p: p["words"] > 0)
    mixed = judged.withColumn("passes", F.coalesce(passes, F.array())).withColumn("mix", F.struct(
        F.col("plan.source_size").alias("source_size"), F.coalesce("plan.target", F.lit(0.0)).alias("target"),
        F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"]).alias("taken"), "passes"))
    return mixed.select("document.*", "mix")


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, null matching null."""
    return left.alias("l").join(right.alias("r"), F.expr("l.source <=> r.source"), how).select(
        "l.*", *[f"r.{c}" for c in right.columns if c != "source"])


def take(docs: DataFrame, schedules: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The documents of the mix in training order, each as often as the mix takes it.

    Keeps all columns. A document that is cut keeps its first words with the
    white space between them.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    chosen = _planned(rows, schedules, share, repeats).select("document", "size", F.inline("mix.passes"))
    pieces = F.regexp_extract_all(F.col("document.text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), F.col("words").cast("int")), ""))
    ordered = chosen.orderBy("position", "document.doc_id")
    return ordered.select(*[
        (F.coalesce(text, F.col("document.text")) if c == "text" else F.col("document")[c]).alias(c)
        for c in docs.columns])
