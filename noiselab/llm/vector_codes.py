"""Compressing vectors to short codes by product quantisation, in exact integer arithmetic.

Vectors are cut into equal parts, and every part is replaced by the number of the
nearest entry in a small codebook of its place. Codebooks start from given
vectors and move to the mean of their members in each round.

The vectors are laid out once for all rounds. In each group of a few thousand,
every part position is sorted along a Hilbert curve, which keeps near parts
together, and cut into flat blocks with the box around their parts and their
sums. In each round the distances between boxes and entries leave a short list of
entries that can be nearest to anything in a block. A block with one such entry
is assigned whole, by its sum; in others, parts are compared with the short list.
Tasks return one sum per entry, so nothing but codebooks passes the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noiselab.llm import staging

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
GROUP_ROWS = 8192
BLOCK_ROWS = 64
LARGEST = 1 << 24


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(good, F.lit(False))


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points along a Hilbert curve through the box around them.

    Coordinates are scaled to as many bits as fit 64-bit keys for all axes, or to
    one bit of the first 62 axes. The keys follow Skilling's transform of
    coordinates, bit by bit for all points at once.
    """
    points = points[:, :62]
    bits = max(1, min(8, 62 // points.shape[1]))
    low = points.min(0)
    spread = np.maximum(points.max(0) - low, 1)
    axes = (((points - low) * ((1 << bits) - 1)) // spread).astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            high = (axis >> level & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros(points.shape[0], np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flips
    key = np.zeros(points.shape[0], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> level & 1
    return np.argsort(key, kind="stable")


def _laid_out(values: np.ndarray, parts: int) -> dict[str, bytes]:
    """The group's parts in curve order, place by place, with each block's box and sums."""
    starts = np.arange(0, len(values), BLOCK_ROWS)
    laid: dict[str, list] = {"places": [], "sorted": [], "low": [], "high": [], "sums": []}
    for own in np.split(values, parts, axis=1):
        order = hilbert_order(own)
        own = own[order]
        for name, part in (("places", order.astype(np.int32)), ("sorted", own), ("low", np.minimum.reduceat(own, starts)),
                           ("high", np.maximum.reduceat(own, starts)), ("sums", np.add.reduceat(own.astype(np.int64), starts))):
            laid[name].append(part)
    return {name: np.stack(part).tobytes() for name, part in laid.items()}


def _groups(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Groups of vectors laid out for the rounds; ``rows`` holds their other columns."""
    row_type = T.ArrayType(vectors.schema["row"].dataType)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                held.append(batch.slice(at, GROUP_ROWS - size))
                at, size = at + held[-1].num_rows, size + held[-1].num_rows
                if size == GROUP_ROWS:
                    yield group(held)
                    held, size = [], 0
        if held:
            yield group(held)

    def group(held):
        table = pa.Table.from_batches(held).combine_chunks()
        values = table.column("vector").chunk(0).flatten().to_numpy().reshape(-1, width).astype(np.int32)
        rows = table.column("row").chunk(0)
        laid = _laid_out(values, parts)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), *[pa.array([b], pa.binary()) for b in laid.values()]],
            names=["rows", *laid])

    schema = T.StructType([T.StructField("rows", row_type)] + [
        T.StructField(c, T.BinaryType()) for c in ("places", "sorted", "low", "high", "sums")])
    return staging.written(vectors.mapInArrow(run, schema), "vector-blocks")


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries can be nearest to a point in it, ties included."""
    below, above = low[:, None].astype(np.int64) - entries, entries - high[:, None].astype(np.int64)
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    return nearest <= farthest.min(1, keepdims=True)


def _assigned(own: np.ndarray, entries: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the wanted entries to each part, ties to the smallest number, and its squared distance."""
    numbers = np.flatnonzero(wanted)
    distances = ((own[:, None].astype(np.int64) - entries[numbers]) ** 2).sum(2)
    best = distances.argmin(1)
    return numbers[best], distances[np.arange(len(own)), best]


class _Group:
    """A stored group as arrays by part position."""

    def __init__(self, row: dict, parts: int, width: int):
        def array(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[name], kind)

        size = width // parts
        self.places = array("places", np.int32).reshape(parts, -1)
        self.sorted = array("sorted", np.int32).reshape(parts, -1, size)
        self.low, self.high = (array(c, np.int32).reshape(parts, -1, size) for c in ("low", "high"))
        self.sums = array("sums", np.int64).reshape(parts, -1, size)

    def blocks(self, part: int, entries: np.ndarray):
        """Each block's number, its parts and its short list."""
        for i, wanted in enumerate(short_lists(self.low[part], self.high[part], entries)):
            yield i, self.sorted[part, i * BLOCK_ROWS:(i + 1) * BLOCK_ROWS], wanted


def _stored(batches, parts: int, width: int):
    """Every group of the batches, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column("rows")[i].values if "rows" in batch.schema.names else None, _Group(
                {c: batch.column(c)[i].as_buffer() for c in batch.schema.names if c != "rows"}, parts, width)


def _next_codebooks(groups: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of the parts nearest to it, rounded down; entries without parts stay."""
    parts, count, size = codebooks.shape

    def run(batches):
        totals = np.zeros((parts, count, size + 1), np.int64)
        for _, group in _stored(batches, parts, parts * size):
            for part, entries in enumerate(codebooks):
                for i, own, wanted in group.blocks(part, entries):
                    if wanted.sum() == 1:
                        chosen = wanted.argmax()
                        totals[part, chosen, :size] += group.sums[part, i]
                        totals[part, chosen, size] += len(own)
                    else:
                        chosen, _ = _assigned(own, entries, wanted)
                        np.add.at(totals[part, :, :size], chosen, own)
                        totals[part, :, size] += np.bincount(chosen, minlength=count)
        flat = totals.reshape(-1, size + 1)
        used = np.flatnonzero(flat[:, size])
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in flat[used].T]], names=["entry", *columns])

    columns = [f"s{i}" for i in range(size + 1)]
    sums = groups.select("sorted", "places", "low", "high", "sums").mapInArrow(run, "entry long, " + ", ".join(f"{c} long" for c in columns))
    moved = codebooks.reshape(-1, size).copy()
    # One row per entry at most.
    for row in sums.groupBy("entry").agg(*[F.sum(c).alias(c) for c in columns]).collect():
        moved[row["entry"]] = [row[c] // row[columns[-1]] for c in columns[:-1]]
    return moved.reshape(codebooks.shape)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks to read them with.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are multiplied by
    ``scale`` and rounded down to integers. Codebooks start from the vectors with
    the smallest ids; with fewer than ``entries`` vectors they are smaller. The
    result has all columns but ``embedding``, with ``code`` (an entry's number
    per part, a byte each) and ``error`` (squared distances summed over parts),
    which replace columns of these names. The codebooks are an integer array by
    part, entry and component.

    Vectors that are null or hold null or non-finite components are left out.
    Ties go to the entry with the smaller number, and among first vectors with
    the same id to the smaller vector. Rows that repeat an id are kept. Fails if
    vectors differ in length, can't be cut into equal parts, or have scaled
    components beyond ``LARGEST``.
    """
    if not 1 <= entries <= 256:
        raise ValueError(f"codes have a byte per part, so codebooks have 1 to 256 entries, not {entries}")
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.where(finite(F.col("embedding"))).select(F.struct(*others).alias("row"), whole.alias("vector"))
    first = [r["vector"] for r in kept.orderBy("row.vec_id", "vector").limit(entries).collect()]
    width = len(first[0]) if first else parts
    if width % parts or not width:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    fits = (F.size("vector") == width) & F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    checked = kept.withColumn("vector", F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit(
        f"vectors must have {width} components like the first, of at most {LARGEST} when scaled")).cast("array<bigint>")))
    groups = _groups(checked, parts, width)
    codebooks = np.array(first, np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = _next_codebooks(groups, codebooks)
    return _encoded(groups, codebooks).select("row.*", "code", "error"), codebooks


def _encoded(groups: DataFrame, codebooks: np.ndarray) -> DataFrame:
    parts, _, size = codebooks.shape
    row_type = groups.schema["rows"].dataType.elementType

    def run(batches):
        for rows, group in _stored(batches, parts, parts * size):
            codes, errors = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
            for part, entries in enumerate(codebooks):
                for i, own, wanted in group.blocks(part, entries):
                    at = group.places[part, i * BLOCK_ROWS:(i + 1) * BLOCK_ROWS]
                    codes[at, part], distances = _assigned(own, entries, wanted)
                    errors[at] += distances
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], names=["row", "code", "error"])

    return groups.mapInArrow(run, T.StructType([
        T.StructField("row", row_type), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]))


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, joined by commas, by part, entry and component."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
