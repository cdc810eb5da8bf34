"""Writing corpora as compressed token ids, and reading them back.

Documents are range-sorted by id and tokenized; each task stores its ids as
frames of whole documents. A frame is one Parquet row: the ids in independently
coded, checksummed blocks (see :mod:`noiselab.llm.id_coder`) and the ids and
token counts of its documents. Parquet and Spark's output commit make the files
readable from any store and free of half-written parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noiselab.llm import id_coder, staging
from noiselab.llm.tokens import bounded_slices, encoder

FRAME_IDS = id_coder.BLOCKS * id_coder.LONGEST_BLOCK
FRAME = ("part int, frame int, doc_ids array<bigint>, doc_tokens array<bigint>, n_ids bigint, "
         "block_length int, blocks array<binary>, checks array<bigint>")


def write_ids(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Write the token ids of all documents in ascending ``doc_id`` order to a new folder.

    ``end_id`` closes every document. Null texts are empty; null ids come first;
    rows that repeat an id stay next to each other; other columns are left out.
    A frame holds ``FRAME_IDS`` ids, or one document if that is longer.
    """
    @staging.releasing
    def run(batches):
        tokens = encoder(tokenizer_json)
        part, frame, texts, held, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for piece in bounded_slices(batch, "text"):
                ids, starts = tokens.encode(piece.column("text"))
                held.append(np.insert(ids, starts[1:], end_id))
                texts += zip(piece.column("doc_id").to_pylist(), (np.diff(starts) + 1).tolist())
                size += len(held[-1])
                if size >= FRAME_IDS:
                    yield _frame(part, frame, texts, np.concatenate(held))
                    frame, texts, held, size = frame + 1, [], [], 0
        if texts:
            yield _frame(part, frame, texts, np.concatenate(held))

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(run, FRAME).write.parquet(path)


def _frame(part: int, frame: int, texts: list, ids: np.ndarray) -> pa.RecordBatch:
    length, blocks, checks = id_coder.compress(ids)
    row = {"part": part, "frame": frame, "doc_ids": [d for d, _ in texts], "doc_tokens": [n for _, n in texts],
           "n_ids": len(ids), "block_length": length, "blocks": blocks, "checks": checks}
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_pylist([row], schema=pa.schema([
        ("part", pa.int32()), ("frame", pa.int32()), ("doc_ids", longs), ("doc_tokens", longs), ("n_ids", pa.int64()),
        ("block_length", pa.int32()), ("blocks", pa.list_(pa.binary())), ("checks", longs)]))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents of a folder of token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). Fails if a block's
    checksum differs from its ids.
    """
    @staging.releasing
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = id_coder.decompress(row["block_length"], row["blocks"], row["checks"])[:row["n_ids"]]
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                offsets = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["frame_start"] + ends - counts),
                    pa.array(counts),
                    pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids)]),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    frames = spark.read.schema(FRAME).parquet(path)
    # One short row per frame of about two million ids.
    earlier = Window.orderBy("part", "frame").rowsBetween(Window.unboundedPreceding, -1)
    starts = frames.select("part", "frame", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("frame_start"))
    return frames.join(F.broadcast(starts), ["part", "frame"]).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
