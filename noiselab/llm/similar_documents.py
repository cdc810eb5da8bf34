"""Near copies: an exact join on the Jaccard similarity of word n-grams.

Two documents are linked when their sets of shingles, runs of a few words,
overlap by a given share or more. Shingles are ordered from rare to frequent.
Documents that similar must share one of the first few shingles, so only these
are indexed:

* rare shingles singly, as many as a similar set can lack and one more;
* if a document has fewer rare ones, also pairs of frequent shingles that are
  neighbours in the order. Each differing shingle breaks two pairs at most, so
  the prefix grows to twice the number of differences that are still allowed.

Pairs keep passages that thousands of documents share from making them all
candidates. Where an index entry has many documents, each is first compared with
one leader. Only entries whose documents are still in different components are
then compared pair by pair, so a large group of near copies costs a comparison
per copy, not per pair, and no link between different groups is missed. Before
texts are compared pair by pair, short bitmaps of the sets rule out pairs that
differ in more shingles than similar sets can.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.llm import staging
from noiselab.llm.groups import attach, components, salt, salted_groups
from noiselab.llm.tokens import bounded_slices
from noiselab.llm.words import mixed, split_words, window_hashes

COUNTERS = 1 << 24
CHUNK = 1 << 16
BITMAP_BITS = 512


class Rule(NamedTuple):
    """When documents are similar: their sets of ``words``-word shingles overlap by ``part / whole`` or more.

    With a set of n shingles, similar sets lack at most ``(whole - part) / whole * n`` of its shingles, and differ from it
    in at most ``(whole - part) / part * n``, counting both sides.
    """

    words: int = 3
    part: int = 9
    whole: int = 10

    @classmethod
    def of(cls, words: int, similarity: float) -> Rule:
        """The rule for an overlap from 0.8 to 1, taken to three decimal places."""
        if words < 1 or not 0.8 <= similarity <= 1:
            raise ValueError(f"shingles need a word or more and a similarity from 0.8 to 1, not {words} and {similarity}")
        return cls(words, *Fraction(round(1000 * similarity), 1000).as_integer_ratio())

    def lacking(self, n: int) -> int:
        return n * (self.whole - self.part) // self.whole

    def differing(self, n: int) -> int:
        return n * (self.whole - self.part) // self.part

    @property
    def similar(self) -> str:
        return f"{self.whole}L * shared >= {self.part}L * (n_a + n_b - shared)"

    @property
    def possible(self) -> str:
        """Whether two indexed sets can be similar, by their sizes.

        Similar sets share at least ``part / (part + whole)`` of their total size. A document with indexed pairs has all
        its rare shingles indexed too; two of them that meet only at pairs share no rare one, so they share at most what
        is left.
        """
        return (f"a.set_a != b.set_a AND {self.part + self.whole}L * least(a.n - a.rare, b.n - b.rare) "
                f">= {self.part}L * (a.n + b.n)")

    @property
    def near(self) -> str:
        """Whether bitmaps differ in no more places than similar sets of these sizes do in shingles."""
        places = " + ".join(f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(BITMAP_BITS // 64))
        return f"{self.part + self.whole}L * ({places}) <= {self.whole - self.part}L * (a.n + b.n)"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted set of hashed shingles of each text; a text of fewer words has one, an empty text none."""
    words = split_words(texts, fold_case=True)
    grams = window_hashes(words.hashes, size)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            sets.append(np.unique(grams[a:b - size + 1]))
        else:
            sets.append(mixed(np.add.reduce(words.hashes[a:b] * np.arange(3, 3 + b - a, dtype=np.uint64), keepdims=True))
                        if b > a else np.zeros(0, np.uint64))
    return sets


def _each_set(batches, size: int):
    """Document ids and shingle sets, some at a time."""
    for batch in batches:
        for part in bounded_slices(batch, "text", 1 << 22):
            yield part.column("doc_id"), shingle_sets(part.column("text"), size)


def parity_bitmaps(sets: list[np.ndarray]) -> pa.Array:
    """For each set, whether an odd number of its shingles falls to each of ``BITMAP_BITS`` places, as 64-bit numbers.

    Two sets' bitmaps differ in at most as many places as the sets differ in shingles.
    """
    odd = np.zeros((len(sets), BITMAP_BITS), np.uint8)
    for row, s in zip(odd, sets):
        row[:] = np.bincount((mixed(s) % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS) & 1
    numbers = np.packbits(odd, axis=1).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * (BITMAP_BITS // 64), numbers.ravel())


def _summaries(batches, size: int):
    for ids, sets in _each_set(batches, size):
        yield pa.RecordBatch.from_arrays([
            ids, pa.array([len(s) for s in sets], pa.int64()),
            pa.array(np.array([np.bitwise_xor.reduce(s) if len(s) else 0 for s in sets], np.uint64).view(np.int64)),
            pa.array(np.array([np.add.reduce(mixed(s)) if len(s) else 0 for s in sets], np.uint64).view(np.int64)),
            parity_bitmaps(sets),
        ], names=["doc_id", "n_shingles", "set_a", "set_b", "bitmap"])


def shingle_levels(docs: DataFrame, size: int) -> tuple[bytes, int]:
    """How frequent shingles are in all documents, and from which level on they count as frequent.

    Shingles are counted by hash in ``COUNTERS`` counters, so the result has one
    size for any corpus. Levels are logarithmic. A shared counter can only make
    a rare shingle look frequent, which costs time but no link.
    """
    @staging.releasing
    def count(batches):
        counts = np.zeros(COUNTERS, np.uint32)
        for _, sets in _each_set(batches, size):
            if sets:
                slots = np.concatenate(sets) % np.uint64(COUNTERS)
                np.add.at(counts, slots.astype(np.int64), 1)
        packed = [zstandard.compress(c.tobytes(), 1) for c in counts.reshape(-1, CHUNK)] if counts.any() else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int32()), pa.array(packed, pa.binary())],
                                         names=["chunk", "counts"])

    def total(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CHUNK, np.uint64)
        for batch in batches:
            for packed in batch.column("counts"):
                counts += np.frombuffer(zstandard.decompress(packed.as_py()), np.uint32)
        levels = np.minimum(np.round(8 * np.log2(counts + 1.0)), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([levels.tobytes()]),
                                          pa.array([int(counts.sum())])], names=["chunk", "levels", "total"])

    chunks = docs.select("doc_id", "text").mapInArrow(count, "chunk int, counts binary")
    found = chunks.groupBy("chunk").applyInArrow(total, "chunk int, levels binary, total long").orderBy("chunk").collect()
    usual = sum(r["total"] for r in found) / COUNTERS
    return b"".join(r["levels"] for r in found), int(8 * np.log2(usual + 4 * usual**0.5 + 4))


def index_entries(shingles: np.ndarray, levels: np.ndarray, frequent: int, rule: Rule = Rule()) -> tuple[np.ndarray, np.ndarray]:
    """What to index of one set; beside pairs, how many rare shingles the set has, and 0 beside single ones."""
    n = len(shingles)
    level = levels[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
    order = np.lexsort((shingles, level))
    rare = int((level < frequent).sum())
    single = rule.lacking(n) + 1
    if rare >= single:
        return shingles[order[:single]], np.zeros(single, np.int32)
    ordered = shingles[order[rare:rare + 2 * (rule.differing(n) - rare) + 2]]
    pairs = mixed(ordered[:-1] * np.uint64(0x9E3779B97F4A7C15) + ordered[1:])
    return np.concatenate([shingles[order[:rare]], pairs]), np.repeat(np.array([0, rare], np.int32), [rare, len(pairs)])


def _entries(docs: DataFrame, levels: bytes, frequent: int, rule: Rule) -> DataFrame:
    shared_levels = docs.sparkSession.sparkContext.broadcast(levels)

    @staging.releasing
    def run(batches):
        table = np.frombuffer(shared_levels.value, np.uint8)
        for ids, sets in _each_set(batches, rule.words):
            # Sets too small to differ in a shingle are only similar if they are equal.
            kept = [i for i, s in enumerate(sets) if rule.differing(len(s))]
            found = [index_entries(sets[i], table, frequent, rule) for i in kept]
            times = [len(e) for e, _ in found]
            rows = np.repeat(np.array(kept, np.int64), times)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([np.zeros(0, np.uint64), *[e for e, _ in found]]).view(np.int64)),
                ids.take(pa.array(rows)), pa.array(np.repeat(np.array([len(sets[i]) for i in kept], np.int32), times)),
                pa.array(np.concatenate([np.zeros(0, np.int32), *[r for _, r in found]])),
                pa.array(np.repeat(np.array([np.bitwise_xor.reduce(sets[i]) for i in kept], np.uint64), times).view(np.int64)),
            ], names=["entry", "doc_id", "n", "rare", "set_a"])

    return docs.mapInArrow(run, "entry long, doc_id long, n int, rare int, set_a long")


def verified(pairs: DataFrame, docs: DataFrame, rule: Rule) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose whole texts are similar."""
    # Written first, so that Spark knows its size and doesn't move all texts to find a few.
    wanted = staging.written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    texts = staging.written(docs.join(wanted, "doc_id", "left_semi"), "candidate-texts")

    @staging.releasing
    def compare(batches):
        for batch in batches:
            for part in bounded_slices(batch, "text_a", 1 << 22):
                one, two = (shingle_sets(part.column(c), rule.words) for c in ("text_a", "text_b"))
                shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, two)]
                yield pa.RecordBatch.from_arrays([
                    part.column("a"), part.column("b"), pa.array(shared, pa.int64()),
                    pa.array([len(x) for x in one], pa.int64()), pa.array([len(x) for x in two], pa.int64()),
                ], names=["a", "b", "shared", "n_a", "n_b"])

    both = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    found = both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, shared long, n_a long, n_b long")
    return staging.written(found.where(rule.similar).select("a", "b"), "similar")


def similar_groups(docs: DataFrame, words: int = 3, similarity: float = 0.9) -> DataFrame:
    """The group of near copies of every document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of shingles of ``words`` words have a
    Jaccard similarity of ``similarity``, from 0.8 to 1, or more.
    ``component_id`` is the smallest id that links can reach. A text of fewer
    than ``words`` words has its whole word sequence as one shingle. Null and empty
    texts have none and are linked with nothing. Rows without an id are left
    out; rows that repeat an id are taken as one document. Other columns are
    ignored. Shingles are compared by 64-bit hashes.
    """
    rule = Rule.of(words, similarity)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    sets = staging.written(docs.mapInArrow(
        staging.releasing(lambda batches: _summaries(batches, words)), "doc_id long, n_shingles long, set_a long, set_b long, bitmap array<long>").withColumn("salt", salt("doc_id")), "shingle-sets")
    links = staging.written(_links(docs, sets, rule), "similar")
    found = components(links).withColumnRenamed("id", "first_id")
    same = ["n_shingles", "set_a", "set_b"]
    groups = salted_groups(sets.where("n_shingles > 0"), same,
                           {"first_id": F.min("doc_id")}, {"first_id": F.min("first_id")})
    members = attach(sets, groups.join(found, "first_id", "left"), same).select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return members.unionByName(sets.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_similar(docs: DataFrame, words: int = 3, similarity: float = 0.9) -> DataFrame:
    """The documents without those that a near copy with a smaller id can stand for; rows without an id stay.

    ``words`` and ``similarity`` say what a near copy is, as in :func:`similar_groups`.
    """
    with staging.discarding() as keep:
        dropped = keep(staging.written(
            similar_groups(docs, words, similarity).where("doc_id != component_id").select("doc_id"), "near-copies"))
    return docs.alias("d").join(dropped.alias("c"), F.expr("d.doc_id = c.doc_id"), "left_anti")


def _links(docs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """Links that join all similar documents with different shingle sets, one document standing for equal sets."""
    # The index has many rows a document, most of which no other document shares.
    with staging.discarding() as keep:
        entries = staging.written(_entries(docs, *shingle_levels(docs, rule.words), rule), "index-entries")
        shared = staging.written(entries.groupBy("entry").agg(
            F.min("set_a").alias("low"), F.max("set_a").alias("high")).where("low != high").select("entry"), "shared-entries")
        # A written table on either side lets adaptive execution split an entry that many documents have.
        members = keep(staging.written(entries.join(shared, "entry", "left_semi").groupBy("entry", "set_a", "n", "rare").agg(
            F.min("doc_id").alias("doc_id")), "index-members"))
    leaders = staging.written(members.groupBy("entry").agg(
        F.min(F.struct("rare", "doc_id", "n", "set_a")).alias("leader")).select("entry", "leader.*"), "leaders")
    first = staging.written(members.alias("a").join(leaders.alias("b"), "entry").where(rule.possible).select(
        F.col("b.doc_id").alias("a"), F.col("a.doc_id").alias("b")).distinct(), "leader-pairs")
    linked = verified(first, docs, rule)
    found = components(linked)
    placed = members.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    placed = staging.written(placed, "index-members")
    split = placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    bitmaps = sets.select("doc_id", "set_a", "bitmap").dropDuplicates(["doc_id", "set_a"])
    open_members = staging.written(placed.join(split.select("entry"), "entry", "left_semi").join(
        bitmaps, ["doc_id", "set_a"]), "open-members")
    rest = open_members.alias("a").join(open_members.alias("b"), "entry").where(
        f"a.component < b.component AND {rule.possible} AND {rule.near}").select(
        F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()
    tried = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return linked.unionByName(verified(staging.written(rest.join(tried, ["a", "b"], "left_anti"), "other-pairs"), docs, rule))
