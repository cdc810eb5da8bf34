"""Packing documents into fixed-length token sequences by concatenating and cutting.

Every document is tokenized once, in parallel, and stored with the number of
tokens before it in its part: the block of a file that it was read from. One row
per part with its token total is enough to give each part its global offset.
Then every document knows where it lies in the one long stream of tokens, and
the stream is cut at multiples of the sequence length without moving any text
between tasks.

Parts are laid end to end in stored order. Tasks can't tell it, as Spark deals
out large blocks first. Rows that don't come straight from files, such as sorted
ones, have their task as part, and tasks are in order then.
"""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noiselab.llm import staging
from noiselab.llm.tokens import bounded_slices, encoder

SEQUENCE_TOKENS = 2048
PART = ["file", "block", "task"]


def with_places(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the ``file`` and ``block`` start that a row is read from; an empty name and -1 if it isn't."""
    try:
        return docs.select("doc_id", "text", F.input_file_name().alias("file"), F.input_file_block_start().alias("block"))
    except AnalysisException:  # Rows joined from several tables have no one file.
        return docs.select("doc_id", "text", F.lit("").alias("file"), F.lit(-1).cast("long").alias("block"))


def _by_place(batch: pa.RecordBatch):
    """Slices of a batch whose rows come from one block each, with its file and start."""
    places = list(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()))
    at = 0
    for place, rows in itertools.groupby(places):
        n = len(list(rows))
        yield place, batch.slice(at, n)
        at += n


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Token ids of every document with ``end_id`` appended, in stored form.

    Columns: ``doc_id``, the part as ``file``, ``block`` and ``task``, ``before``
    (tokens before the document in its part), ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A null text counts as empty.
    """
    @staging.releasing
    def run(batches):
        tokens = encoder(tokenizer_json)
        task, before = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for place, rows in _by_place(batch):
                for piece in bounded_slices(rows, "text"):
                    ids, starts = tokens.encode(piece.column("text"))
                    counts = np.diff(starts) + 1
                    ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                    ends = np.cumsum(counts)
                    offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([
                        piece.column("doc_id"), piece.column("file"), piece.column("block"),
                        pa.array(np.full(len(counts), task, np.int32)), pa.array(before[place] + ends - counts), pa.array(counts),
                        pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids)]),
                    ], names=["doc_id", *PART, "before", "doc_tokens", "ids"])
                    before[place] += int(ends[-1])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = with_places(docs).mapInArrow(
        run, f"doc_id {id_type}, file string, block long, task int, before long, doc_tokens long, ids binary")
    return staging.written(rows, "tokens")


def part_offsets(tokens: DataFrame) -> DataFrame:
    """Tokens in all earlier parts for every part that has tokens, as ``part_start``."""
    totals = tokens.groupBy(*PART).agg(F.max(F.col("before") + F.col("doc_tokens")).alias("tokens"))
    # Spark numbers files with five digits, and with more from 100,000 on.
    digits = F.length(F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1))
    before = F.sum("tokens").over(Window.orderBy(digits, *PART).rowsBetween(Window.unboundedPreceding, -1))
    return totals.select(*PART, F.coalesce(before, F.lit(0)).alias("part_start"))


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut all documents, laid end to end in stored or sorted order, into sequences of ``length`` tokens.

    Returns one row per piece, the part of a document in one sequence:
    ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and
    ``ids``. Only the last sequence is short. An empty or null text gives one
    piece with the end id; rows that repeat a document, or lack an id, are
    packed like others; other columns are left out; no rows give none.
    """
    @staging.releasing
    def cut(batches):
        for batch in batches:
            out: list[tuple] = []
            for doc_id, at, n, ids in zip(*(batch.column(c).to_pylist()
                                            for c in ("doc_id", "position", "doc_tokens", "ids"))):
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, n - start)
                    out.append((doc_id, start, size, n, sequence, offset, ids[4 * start:4 * (start + size)]))
                    start += size
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields) if out else \
                pa.RecordBatch.from_pylist([], schema=fields)

    tokens = tokenized(docs, tokenizer_json, end_id)
    id_field = tokens.schema["doc_id"].dataType.simpleString()
    fields = pa.schema([("doc_id", _arrow_type(id_field)), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("ids", pa.binary())])
    # One row per block of a file, so the broadcast stays small at any size.
    placed = tokens.join(F.broadcast(part_offsets(tokens)), PART).select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("position"), "doc_tokens", "ids")
    return placed.mapInArrow(cut, f"doc_id {id_field}, start long, length long, doc_tokens long, "
                                  "sequence_id long, offset long, ids binary")


def _arrow_type(name: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32()}.get(name, pa.string())


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ``ids`` by their CRC-32, for comparing packings without moving the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
