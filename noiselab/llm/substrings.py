"""Removing passages that occur elsewhere, by counting windows of words.

A passage recurs if a window of words, 35 by default, stands in more than one
place of the corpus. Windows are counted in small blocks, so that a document only
meets the blocks it can share:

* In every window of words, the eight-word group with the smallest hash is its
  anchor. Windows with one anchor form a block. Equal passages have equal anchors,
  so blocks are indexed by them, and a block whose anchor stands nowhere else
  holds no repeated window.
* All windows of a block that recurs as a whole are repeated.
* Other blocks with a recurring anchor lie where a copy begins, ends or was
  edited. Their windows are looked up one by one.

The words that repeated windows cover are removed. This is not a relative
Lempel-Ziv parse, which extends greedy factors along a reference: what to remove
depends only on which windows recur, and counts tell that without comparing texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.llm import staging
from noiselab.llm.groups import attach, salted_groups
from noiselab.llm.tokens import bounded_slices
from noiselab.llm.words import Words, mixed, split_words, text_bytes, whole_windows, window_hashes

WINDOW = 35
ANCHOR = 8
# The low bits of a hash make room for its place within a stretch of words.
PLACE = np.uint64((1 << 24) - 1)
STRETCH = 1 << 20
KEYS = ["doc_id", "text_hash"]


def anchor_places(groups: np.ndarray, span: int, stretch: int = STRETCH) -> np.ndarray:
    """Where the smallest hash of every ``span`` consecutive ones stands, the first of equal ones."""
    found = [np.zeros(0, np.int64)]
    for begin in range(0, len(groups) - span + 1, stretch):
        # Neighbouring stretches share the hashes that windows across their border need.
        part = groups[begin:begin + stretch + span - 1]
        least = (part & ~PLACE) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
        found.append((least & PLACE).astype(np.int64) + begin)
    return np.concatenate(found)


def blocks(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut all windows into blocks with one anchor: anchor hash, block hash, first window and number of windows."""
    windows = window_hashes(words.hashes, window)
    inside = np.flatnonzero(whole_windows(words.first, window, len(windows)))
    if not len(inside):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    groups = window_hashes(words.hashes, ANCHOR)
    anchors = anchor_places(groups, window - ANCHOR + 1)[inside]
    text = np.searchsorted(words.first, inside, side="right")
    starts = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(text) != 0)))
    counts = np.diff(np.append(starts, len(inside)))
    first = inside[starts]
    # The first and the last window overlap, so their hashes fix every word of the block.
    whole = mixed(windows[first] * np.uint64(31) + windows[first + counts - 1] + counts.astype(np.uint64))
    return groups[anchors[starts]], whole, first, counts


def _with_hash(docs: DataFrame) -> DataFrame:
    """Keys that tell rows apart even if an id is null or recurs; rows with equal keys have equal texts."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                       F.xxhash64("text").alias("text_hash"), "text")


def _parts(batches):
    for batch in batches:
        yield from bounded_slices(batch, "text", 1 << 23)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of windows that also start elsewhere: ``doc_id``, ``text_hash``, ``first`` window and ``count``."""
    def index(batches):
        for part in _parts(batches):
            words = split_words(part.column("text"))
            anchor, whole, first, counts = blocks(words, window)
            row = np.searchsorted(words.first, first, side="right") - 1
            keys = part.select(KEYS).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([
                *keys.columns, pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                pa.array((first - words.first[row]).astype(np.int32)), pa.array(counts.astype(np.int32)),
            ], names=[*KEYS, "anchor", "block", "first", "count"])

    found = staging.written(_with_hash(docs).mapInArrow(
        index, "doc_id long, text_hash long, anchor long, block long, first int, count int"), "blocks")
    recurring = staging.written(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = staging.written(found.join(recurring, "anchor").withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "first"), F.lit(32)).cast("int")), "shared-blocks")
    one = F.min(F.struct("doc_id", "text_hash", "first", "count"))
    kinds = staging.written(salted_groups(shared, ["anchor", "block"], {"n": F.count(F.lit(1)), "place": one},
                                          {"n": F.sum("n"), "place": F.min("place")}), "block-kinds")
    inner = attach(shared, kinds.where("n > 1").select("anchor", "block", "salts"), ["anchor", "block"])
    # Anchors with a block of their own, and one place of each different block with such an anchor.
    edges = kinds.groupBy("anchor").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("different")).where(
        "least = 1 AND different > 1").select("anchor")
    places = kinds.join(staging.written(edges, "edges"), "anchor").select("place.*", "n")
    windows = staging.written(_window_hashes(docs, places, window), "boundary-windows")
    known = staging.written(windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window"), "windows")
    outer = windows.where("n = 1").join(known, "window").select(*KEYS, "first", F.lit(1).alias("count"))
    return inner.select(*KEYS, "first", "count").unionByName(outer)


def _window_hashes(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Every window of the given blocks, with how often the block occurs."""
    def run(batches):
        for part in _parts(batches):
            words = split_words(part.column("text"))
            hashes = window_hashes(words.hashes, window)
            lists = part.column("places")
            flat = lists.flatten()
            first, count, n = (flat.field(i).to_numpy().astype(np.int64) for i in range(3))
            row = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            row = np.repeat(row, count)
            yield pa.RecordBatch.from_arrays([
                *part.select(KEYS).take(pa.array(row)).columns, pa.array(at.astype(np.int32)),
                pa.array(np.repeat(n, count)), pa.array(hashes[words.first[row] + at].view(np.int64)),
            ], names=[*KEYS, "first", "n", "window"])

    lists = places.groupBy(*KEYS).agg(F.collect_list(F.struct("first", "count", "n")).alias("places"))
    one_each = _with_hash(docs).join(lists, KEYS)
    return one_each.mapInArrow(run, "doc_id long, text_hash long, first int, n long, window long")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from every text the words of ``window``-word passages that also start elsewhere.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by single spaces. All copies of a passage are removed, the first one
    too, and passages may recur within a document. Null texts and texts shorter
    than a window lose nothing; rows that repeat a document repeat its passages.
    Other columns are ignored.
    """
    def strip(batches):
        for part in _parts(batches):
            texts = part.column("text")
            words = split_words(texts)
            raw, _ = text_bytes(texts)
            data = raw.tobytes()
            counts, removed, kept = np.diff(words.first), [], []
            for i, spans in enumerate(part.column("spans").to_pylist()):
                a, b = words.first[i], words.first[i + 1]
                gone = np.zeros(b - a + 1, np.int32)
                for span in spans or ():
                    gone[span["first"]] += 1
                    gone[min(span["first"] + span["count"] - 1 + window, b - a)] -= 1
                stay = np.flatnonzero(np.cumsum(gone)[:-1] == 0) + a
                removed.append(b - a - len(stay))
                kept.append(b" ".join([data[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]))
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    lists = repeated_spans(docs, window).distinct().groupBy(*KEYS).agg(
        F.collect_list(F.struct("first", "count")).alias("spans"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select(F.col("doc_id").alias("id"), "doc_id", "text")
    keyed = keyed.select("id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                         F.xxhash64("text").alias("text_hash"), "text")
    return keyed.join(lists, KEYS, "left").select("id", "text", "spans").mapInArrow(
        strip, f"doc_id {id_type}, n_words long, n_removed long, kept string")
