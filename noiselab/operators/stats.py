"""Quantiles, least-squares fits and the bootstrap, as aggregates.

* Exact quantiles use ``percentile``, whose partial buffers hold one entry per
  distinct value. Levels are recorded at 0.1 dB, so the buffer is bounded by
  the recording precision, not by the row count. On continuous columns, where
  that buffer would hold every value, :func:`refined_quantiles` finds the same
  values with bounded buffers. ``percentile_approx`` (a mergeable sketch with a
  stated rank error) is the choice where a close value will do.
* Fits are built from ``var_pop``/``covar_pop``, which combine map-side and are
  numerically stable. A fit is null when it is undefined (fewer than two rows,
  a constant regressor) instead of failing on a zero divisor.
* The bootstrap draws Poisson(1) weights from a hash of a row key, the
  replicate number and a seed, so each replicate is a weighted aggregate that
  Spark computes for all replicates in one pass with map-side combining. No
  sample is ever materialised and reruns give the same numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_U53 = float(1 << 53)
_DRAWS = 1 << 21


def cores(spark) -> int:
    """The session's default parallelism (all executor cores), or its shuffle partitions without a context."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def quantiles(df: DataFrame, col: str, probs: Sequence[float], exact: bool = True,
              accuracy: int = 10000) -> DataFrame:
    """One row per probability: ``prob`` and ``value`` (null when no value is present).

    Exact values interpolate linearly at position ``p * (n - 1)`` of the sorted
    values. Approximate values are input values within a rank error of
    ``1 / accuracy`` of ``n``.
    """
    probs = [float(p) for p in probs]
    probs_col = F.array(*[F.lit(p) for p in probs])
    agg = F.percentile(col, probs_col) if exact else F.percentile_approx(col, probs_col, accuracy)
    return (df.agg(agg.alias("_v"))
            .select(F.posexplode(probs_col).alias("_i", "prob"), "_v")
            .select("prob", F.get(F.col("_v"), F.col("_i")).cast("double").alias("value")))


def refined_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Exact quantiles of continuous columns: ``column_name``, ``prob``, ``value`` and ``non_null``.

    The values are those of :func:`quantiles`. A quantile lies between two order
    statistics. For each of them, a sketch of ``accuracy`` entries gives two values
    close by, exact counts say on which side of these it lies, and the next pass
    looks only between them. That divides the rows in question by about
    ``accuracy / 4`` each time, and the last ``accuracy`` of them are sorted. So no
    buffer grows with the rows, and a trillion rows take three passes of two
    aggregates. ``df`` is read each time: pass a stored table. NaN counts as the
    largest value; a column without values has null quantiles.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    counts = values.agg(*[F.count(c).alias(c) for c in cols]).first()
    places = {(c, p): float(p) * (counts[c] - 1) for c in cols for p in probs if counts[c]}
    found: dict[tuple[str, int], float] = {}
    # Where each order statistic is sought: a condition on rows, and its number among the rows that meet it.
    spans = {(c, r): (F.lit(True), r, counts[c]) for (c, _), at in places.items() for r in (math.floor(at), math.ceil(at))}
    while spans:
        few = {key: span for key, span in spans.items() if span[2] <= accuracy}
        many = {key: span for key, span in spans.items() if span[2] > accuracy}
        near = []
        for (c, _), (inside, k, n) in few.items():
            near.append(F.array(F.get(F.sort_array(F.collect_list(F.when(inside, F.col(c)))), k)))
        for (c, _), (inside, k, n) in many.items():
            around = [min(max(k / n + d / accuracy, 0.0), 1.0) for d in (-2, 2)]
            near.append(F.percentile_approx(F.when(inside, F.col(c)), around, accuracy))
        cuts = values.agg(*[a.alias(f"_{i}") for i, a in enumerate(near)]).first()
        found |= {key: cuts[i][0] for i, key in enumerate(few)}
        spans = {}
        if many:
            cuts = dict(zip(many, cuts[len(few):]))
            sides = [F.struct(*[F.count(F.when(inside & side, 1)) for cut in cuts[key]
                                for side in (F.col(key[0]) < cut, F.col(key[0]) <= cut)])
                     for key, (inside, _, _) in many.items()]
            below = values.agg(*[a.alias(f"_{i}") for i, a in enumerate(sides)]).first()
            for (key, (inside, k, n)), (under_a, to_a, under_b, to_b) in zip(many.items(), below):
                column, (a, b) = F.col(key[0]), cuts[key]
                if under_a <= k < to_a:
                    found[key] = a
                elif under_b <= k < to_b:
                    found[key] = b
                elif k < under_a:
                    spans[key] = (inside & (column < a), k, under_a)
                elif k < under_b:
                    spans[key] = (inside & (column > a) & (column < b), k - to_a, under_b - to_a)
                else:
                    spans[key] = (inside & (column > b), k - to_b, n - to_b)

    def value(c: str, p: float) -> float | None:
        if not counts[c]:
            return None
        at = places[c, p]
        low, high = found[c, math.floor(at)], found[c, math.ceil(at)]
        return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high

    return df.sparkSession.createDataFrame(
        [(c, float(p), value(c, p), counts[c]) for c in cols for p in probs],
        "column_name string, prob double, value double, non_null long")


def quantile_bounds(df: DataFrame, col: str, lo: float, hi: float, exact: bool = True,
                    accuracy: int = 10000) -> Column:
    """A scalar-subquery struct ``(lo, hi)`` of two quantiles of ``col``."""
    probs = F.array(F.lit(float(lo)), F.lit(float(hi)))
    agg = F.percentile(col, probs) if exact else F.percentile_approx(col, probs, accuracy)
    return df.agg(agg.alias("_q")).select(
        F.struct(F.get("_q", 0).cast("double").alias("lo"), F.get("_q", 1).cast("double").alias("hi"))
    ).scalar()


def _varies(col: str | Column) -> Column:
    """Whether a group holds two different values; a merged variance of equal values need not be exactly zero."""
    return F.min(col) < F.max(col)


def linear_fit(df: DataFrame, x: str, y: str, keys: Sequence[str] = (), r2: bool = False,
               varying_y: bool = False) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per key over rows with both present.

    Columns: the keys, ``slope``, ``intercept``, ``n`` and, with ``r2``, the squared
    Pearson correlation. Slope and intercept are null when ``n < 2`` or ``x`` is
    constant, and with ``varying_y`` also when ``y`` is constant; ``r2`` is null
    whenever either is constant.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"), F.covar_pop(x, y).alias("_cxy"),
        _varies(x).alias("_x_varies"), _varies(y).alias("_y_varies"),
    )
    defined = F.col("_x_varies")
    if varying_y:
        defined = defined & F.col("_y_varies")
    slope = F.when(defined, F.col("_cxy") / F.col("_vx"))
    out = stats.withColumn("slope", slope).withColumn(
        "intercept", F.when(defined, F.col("_my") - F.col("slope") * F.col("_mx")))
    cols = [*keys, "slope", "intercept", "n"]
    if r2:
        out = out.withColumn("r2", F.when(defined & F.col("_y_varies"),
                                          F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))))
        cols.append("r2")
    return out.select(*cols)


def two_regressor_fit(df: DataFrame, x1: str, x2: str, y: str) -> Column:
    """Least squares ``y = b0 + b1 * x1 + b2 * x2`` as a scalar-subquery struct ``(b0, b1, b2, n)``.

    Coefficients are null when the regressors are collinear or constant.
    """
    rows = df.where(F.col(x1).isNotNull() & F.col(x2).isNotNull() & F.col(y).isNotNull())
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"), F.var_pop(x2).alias("s22"), F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"), F.covar_pop(x2, y).alias("s2y"),
        (_varies(x1) & _varies(x2)).alias("vary"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    ok = (F.col("n") >= 3) & F.col("vary") & (det > 1e-12 * F.col("s11") * F.col("s22"))
    b1 = F.when(ok, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    b2 = F.when(ok, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    coef = s.select(b1.alias("b1"), b2.alias("b2"), "m1", "m2", "my", "n")
    return coef.select(F.struct(
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("b0"),
        "b1", "b2", "n",
    )).scalar()


def pearson(x: str, y: str) -> Column:
    """Pearson correlation of two columns over rows with both present; null when undefined."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x))
    ys = F.when(both, F.col(y))
    vx, vy, cxy = F.var_pop(xs), F.var_pop(ys), F.covar_pop(xs, ys)
    return F.when(_varies(xs) & _varies(ys), cxy / F.sqrt(vx * vy))


def _uniform(cells: np.ndarray, replicates: np.ndarray, seed: int) -> np.ndarray:
    """A number from 0 to 1 for every pair of a 64-bit cell hash and a replicate, the same in every run."""
    step = np.uint64(0x9E3779B97F4A7C15)
    z = cells.view(np.uint64)[:, None] + step * (replicates.astype(np.uint64) + np.uint64(1 + seed * 1_000_003))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / _U53


def poisson_draws(uniform: np.ndarray, mean: int) -> np.ndarray:
    """Poisson draws of a whole mean by inverting the distribution function at uniform numbers."""
    reach = 12 * math.sqrt(mean) + 20
    k = np.arange(max(0, int(mean - reach)), int(mean + reach))
    steps = np.log(mean) - np.log(np.maximum(k[1:], 1))
    first = k[0] * math.log(mean) - mean - math.lgamma(k[0] + 1)
    below = np.cumsum(np.exp(first + np.append(0.0, np.cumsum(steps))))
    return k[np.minimum(np.searchsorted(below, uniform, side="right"), len(k) - 1)]


def bootstrap_fits(df: DataFrame, x: str, y: str, replicates: int, seed: int = 0, keys: Sequence[str] = ()) -> DataFrame:
    """Slope and intercept of the weighted least-squares line for each bootstrap replicate and key.

    Rows equal in key, ``x`` and ``y`` are one cell with a count. A replicate
    draws a cell as often as a Poisson number with that count as its mean, which
    is what one draw per row adds up to. So the draws cost as many steps as there
    are distinct values, however many rows hold them, and no row is copied. Every
    task returns one row of weighted sums per key and replicate. ``x`` and ``y``
    are centred on their overall means first (scalar subqueries), so the sums
    stay well conditioned.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    centre = rows.agg(F.struct(F.avg(x).alias("mx"), F.avg(y).alias("my"))).scalar()
    cells = rows.groupBy(*keys, F.col(x).alias("_cell_x"), F.col(y).alias("_cell_y")).agg(F.count(F.lit(1)).alias("_n"))
    # Few cells take long to draw, so they are spread over all cores whatever their size in bytes.
    cells = cells.repartition(cores(df.sparkSession)).select(
        *keys, (F.col("_cell_x") - centre["mx"]).alias("_x"), (F.col("_cell_y") - centre["my"]).alias("_y"), "_n",
        F.xxhash64(*keys, "_cell_x", "_cell_y").alias("_cell"))
    names = ["sw", "sx", "sy", "sxx", "sxy", "low", "high"]

    def sums(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((replicates, len(names)))
        total[:, 5], total[:, 6] = np.inf, -np.inf
        for at in range(0, len(group), max(1, _DRAWS // replicates)):
            part = group.iloc[at:at + max(1, _DRAWS // replicates)]
            drawn = _uniform(part["_cell"].to_numpy(np.int64), np.arange(replicates), seed)
            counts = part["_n"].to_numpy()
            for n in np.unique(counts):
                drawn[counts == n] = poisson_draws(drawn[counts == n], int(n))
            xs, ys = part["_x"].to_numpy(float), part["_y"].to_numpy(float)
            total[:, :5] += drawn.T @ np.stack([np.ones(len(xs)), xs, ys, xs * xs, xs * ys], axis=1)
            total[:, 5] = np.minimum(total[:, 5], np.where(drawn > 0, xs[:, None], np.inf).min(0))
            total[:, 6] = np.maximum(total[:, 6], np.where(drawn > 0, xs[:, None], -np.inf).max(0))
        return pd.DataFrame(total, columns=names).assign(replicate=np.arange(replicates))

    def run(batches):
        for batch in batches:
            for key, group in batch.groupby(list(keys), dropna=False) if keys else [((), batch)]:
                if len(group):
                    yield sums(group).assign(**dict(zip(keys, key)))[[*keys, "replicate", *names]]

    schema = T.StructType([df.schema[k] for k in keys] + [T.StructField("replicate", T.IntegerType())]
                          + [T.StructField(n, T.DoubleType()) for n in names])
    total = cells.mapInPandas(run, schema).groupBy(*keys, "replicate").agg(
        *[F.sum(n).alias(n) for n in names[:5]], (F.min("low") < F.max("high")).alias("varies")).where("sw > 0")
    denom = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("varies") & (denom > 0),
                   (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    fits = total.withColumn("slope", slope).withColumn(
        "_ic", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("sw"))
    # Undo the centring: y = my + ic + slope * (x - mx).
    return fits.select(*keys, "replicate", "slope",
                       (centre["my"] + F.col("_ic") - F.col("slope") * centre["mx"]).alias("intercept"))


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over all rows: slope, intercept and n."""
    return linear_fit(df, x, y)


def trend_band(df: DataFrame, x: str, y: str, n_boot: int = 1000, ci: float = 95.0, points: int = 100,
               seed: int = 0) -> DataFrame:
    """Bootstrap confidence band of the least-squares line at ``points`` evenly spaced ``x`` values.

    Columns: point, x, fit, lower, upper, replicates.
    """
    fits = bootstrap_fits(df, x, y, n_boot, seed)
    full = linear_fit(df, x, y).select(F.struct("slope", "intercept").alias("f")).select("f").scalar()
    span = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.struct(F.min(x).alias("lo"), F.max(x).alias("hi"))).scalar()
    step = (span["hi"] - span["lo"]) / F.lit(max(points - 1, 1))
    grid = (fits.where(F.col("slope").isNotNull())
            .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn(x, span["lo"] + F.col("point") * step)
            .withColumn("_yhat", F.col("intercept") + F.col("slope") * F.col(x)))
    tail = (100.0 - ci) / 200.0
    band = grid.groupBy("point", x).agg(
        F.percentile("_yhat", F.array(F.lit(tail), F.lit(1.0 - tail))).alias("_q"),
        F.count(F.lit(1)).alias("replicates"))
    return band.select(F.col("point").cast("int"), x, (full["intercept"] + full["slope"] * F.col(x)).alias("fit"),
                       F.get("_q", 0).alias("lower"), F.get("_q", 1).alias("upper"), "replicates")


def common_slopes(groups: DataFrame) -> Column:
    """Slopes ``(a, b)`` of ``y = own level + a * x1 + b * x2`` with one own level per group, by least squares.

    ``groups`` holds per group the sizes, means and population moments that
    :func:`group_moments` gives. Only the variation within groups decides the slopes;
    they are null when it leaves them open: a regressor constant within every
    group, or both on a line. A scalar-subquery struct with the overall means ``m1`` and ``m2``.
    """
    def within(moment: str) -> Column:
        return F.sum(F.col("n") * F.col(moment))

    s = groups.agg(
        within("s11").alias("s11"), within("s22").alias("s22"), within("s12").alias("s12"),
        within("s1y").alias("s1y"), within("s2y").alias("s2y"),
        (F.max("x1_varies") & F.max("x2_varies")).alias("vary"),
        (within("m1") / F.sum("n")).alias("m1"), (within("m2") / F.sum("n")).alias("m2"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    # Rounding leaves regressors on a line a determinant near, not at, zero.
    ok = F.col("vary") & (det > 1e-12 * F.col("s11") * F.col("s22"))
    return s.select(F.struct(
        F.when(ok, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det).alias("a"),
        F.when(ok, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det).alias("b"),
        "m1", "m2")).scalar()


def group_moments(df: DataFrame, key: str | Column, x1: str, x2: str, y: str) -> DataFrame:
    """Per group: size ``n``, means ``m1, m2, my`` and the population moments of two regressors and a value."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
        F.when(_varies(x1), F.var_pop(x1)).otherwise(0.0).alias("s11"),
        F.when(_varies(x2), F.var_pop(x2)).otherwise(0.0).alias("s22"),
        F.when(_varies(x1) & _varies(x2), F.covar_pop(x1, x2)).otherwise(0.0).alias("s12"),
        F.when(_varies(x1), F.covar_pop(x1, y)).otherwise(0.0).alias("s1y"),
        F.when(_varies(x2), F.covar_pop(x2, y)).otherwise(0.0).alias("s2y"),
        _varies(x1).alias("x1_varies"), _varies(x2).alias("x2_varies"))
