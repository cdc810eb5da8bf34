"""Approximate nearest neighbours by stable random projections.

Vectors are projected to a few dimensions with normally distributed factors.
The square of a projected distance, divided by that of the true distance, then
follows a chi-square distribution. A kd-tree over the projections yields points
in order of projected distance; each is verified with its true distance, until
the distribution says that a closer one is unlikely to be left.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTED = 8
LEAF_ROWS = 64
CONFIDENCE = 0.98
BLOCK_ROWS = 16_384
QUERY_ROWS = 16_384


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function of the chi-square distribution with ``PROJECTED`` (an even number) degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(PROJECTED // 2))


class Block:
    """Some of the vectors, with a kd-tree over their projections. Equal vectors are one point with several ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        bits = np.ascontiguousarray(vectors).view(np.uint64)
        factors = np.random.default_rng(7).integers(1, 2**63, bits.shape[1], dtype=np.uint64) | np.uint64(1)
        _, first, point = np.unique((bits ^ (bits >> np.uint64(29))) @ factors, return_index=True, return_inverse=True)
        self.vectors = vectors[first]
        by_point = np.argsort(point, kind="stable")
        again = (np.diff(ids[by_point]) == 0) & (np.diff(point[by_point]) == 0)
        by_point = by_point[np.append(True, ~again)]
        self.ids, self.at = ids[by_point], np.searchsorted(point[by_point], np.arange(len(first) + 1))
        # A query needs k ids at most, and one more if its own is among them.
        self.until = np.minimum(self.at[1:], self.at[:-1] + k + 1)
        self.k = k
        self.axes = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTED))
        self.projected = self.vectors @ self.axes
        self.leaves: list[np.ndarray] = []
        self._split(np.arange(len(first)))
        self.low = np.array([self.projected[leaf].min(0) for leaf in self.leaves])
        self.high = np.array([self.projected[leaf].max(0) for leaf in self.leaves])

    def _split(self, rows: np.ndarray) -> None:
        if len(rows) <= LEAF_ROWS:
            self.leaves.append(rows)
            return
        own = self.projected[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        self._split(rows[order[:len(rows) // 2]])
        self._split(rows[order[len(rows) // 2:]])

    def search(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest points found, nearest first, ties to the smaller id."""
        place = query @ self.axes
        gaps = np.maximum(np.maximum(self.low - place, place - self.high), 0)
        gaps = (gaps**2).sum(1)
        order = np.argsort(gaps)
        ids, distances, worst, at, take = np.zeros(0, np.int64), np.zeros(0), np.inf, 0, 4
        while at < len(order):
            if len(ids) == self.k and (worst == 0 and gaps[order[at]] > 0 or worst > 0 and
                                       chi_square(gaps[order[at]] / worst**2) >= CONFIDENCE):
                break
            rows = np.concatenate([self.leaves[i] for i in order[at:at + take]])
            true = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
            near = true <= worst
            rows, true = rows[near], true[near]
            counts = self.until[rows] - self.at[rows]
            slots = np.arange(counts.sum()) + np.repeat(self.at[rows] - np.cumsum(counts) + counts, counts)
            ids, distances = np.append(ids, self.ids[slots]), np.append(distances, np.repeat(true, counts))
            other = ids != query_id
            best = np.lexsort((ids[other], distances[other]))[:self.k]
            ids, distances = ids[other][best], distances[other][best]
            worst = distances[-1] if len(ids) == self.k else np.inf
            at, take = at + take, take * 2
        return ids, distances


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the Euclidean
    distance in double precision; ties go to the smaller id, and a query's own
    id is left out. With ``k`` candidates or fewer, all are returned. Null and
    zero vectors, and those with null or non-finite components, take no part;
    nor do rows without an id. Only vectors of equal length are compared. Other
    columns are ignored.

    Vectors are dealt into blocks of about ``BLOCK_ROWS`` rows, and every query
    visits every block, so a block's tree stays small however many rows there are.
    """
    def ready(rows: DataFrame) -> DataFrame:
        return rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
            F.size("embedding").alias("length"))

    data, asked = ready(vectors), ready(queries)
    blocks = max(1, -(-data.count() // BLOCK_ROWS))
    parties = max(1, -(-asked.count() // QUERY_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = data.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("party", every(parties))
    asking = asked.withColumn("party", F.pmod(F.xxhash64("vec_id"), F.lit(parties)).cast("int")).withColumn("block", every(blocks))

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        def matrix(t):
            flat = t.column("embedding").combine_chunks()
            flat = flat if isinstance(flat, pa.Array) else pa.concat_arrays(flat.chunks)
            return flat.flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1)

        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if own.num_rows and wanted.num_rows:
            block = Block(own.column("vec_id").to_numpy(), matrix(own), k)
            for query_id, query in zip(wanted.column("vec_id").to_numpy(), matrix(wanted)):
                ids, distances = block.search(query_id, query)
                found.append((np.full(len(ids), query_id), ids, distances))
        query_ids, ids, distances = (np.concatenate(c) for c in zip(*found))
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": distances})

    keys = ["length", "block", "party"]
    found = dealt.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    # A query that is stored twice gives its results twice.
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
