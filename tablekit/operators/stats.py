"""Distribution statistics as DataFrame operators: quantiles, box plots, histograms, densities, bootstrap.

Design notes for large groups (one group may hold a third of all rows):

* Exact quantiles are computed from the table of distinct (group, value)
  counts, which partial aggregation builds map-side; a running count over
  that table locates the order statistics.  The running count is one sorted,
  spillable window per group when the widest group is checked to be small,
  and a range-partitioned, distributed prefix sum otherwise.  No group's rows
  are ever held in one buffer.
* Densities and bootstrap resamples aggregate with map-side partial sums, so
  the shuffle carries one row per (group, grid point) or (group, replicate)
  per task.
* Per-group statistics joined back to rows have one row per group; adaptive
  execution broadcasts them when they are measured small and otherwise uses
  a shuffled join, so nothing is broadcast on an unchecked size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.relational import attach_row


def _names(cols) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def running_counts(counts: DataFrame, by: Sequence[str], value: str, count: str) -> DataFrame:
    """Per group, the running total of ``count`` in ``value`` order, plus the group total.

    The (group, value) rows are range-partitioned, so a group with very many
    distinct values spans several partitions.  Running sums are taken inside
    each partition, that table is written once (fixing partition ids), and
    each partition's per-group subtotal is turned into an offset for the
    partitions after it.  No window ever covers a whole large group.
    """
    from tablekit.session import materialize

    spark = counts.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n, *by, value).withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    fixed = materialize(ranged.withColumn("_local", F.sum(count).over(local)))
    sub = fixed.groupBy(*by, "_part").agg(F.sum(count).alias("_sub"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sub.select(*by, "_part", F.coalesce(F.sum("_sub").over(before), F.lit(0)).alias("_offset"),
                         F.sum("_sub").over(Window.partitionBy(*by)).alias("_n"))
    keys = [*by, "_part"]
    # Group keys may be null; a null-safe equi-join still plans as a hash or sort-merge join.
    joined = fixed.alias("f").join(offsets.alias("o"), _null_safe_cond(keys), "inner")
    return joined.select(*[F.col(f"f.{k}").alias(k) for k in by], F.col(f"f.{value}").alias(value),
                         (F.col("f._local") + F.col("o._offset")).alias("_cum"), F.col("o._n").alias("_n"))


def _null_safe_cond(keys):
    cond = None
    for k in keys:
        c = F.col(f"f.{k}").eqNullSafe(F.col(f"o.{k}"))
        cond = c if cond is None else cond & c
    return cond


WINDOW_GROUP_LIMIT = 1_000_000


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by=None,
                    prefix: str = "q", window_limit: int = WINDOW_GROUP_LIMIT) -> DataFrame:
    """Linearly interpolated quantiles (as numpy's default) of ``value`` per group.

    For 1, 2, 4, 8: q(0.25) = 1.75, q(0.5) = 3.  Nulls are skipped.  Output: the
    group columns, ``n`` and one column per probability named ``{prefix}{i}``.
    Work is on the distinct (group, value) counts.  Their running totals use
    one sorted window per group while the largest group has at most
    ``window_limit`` distinct values (checked first); beyond that the
    distributed :func:`running_counts` takes over.
    """
    by = _names(by)
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*by, value)
              .agg(F.count(F.lit(1)).alias("_c")))
    widest = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("_d")).agg(F.max("_d")).first()[0] or 0
    if widest <= window_limit:
        w_run = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        ranked = counts.select(*by, F.col(value).cast("double").alias("_v"),
                               F.sum("_c").over(w_run).alias("_cum"),
                               F.sum("_c").over(Window.partitionBy(*by)).alias("_n"))
    else:
        ranked = running_counts(counts, by, value, "_c").select(
            *by, F.col(value).cast("double").alias("_v"), "_cum", "_n")
    aggs = [F.first("_n").alias("n")]
    for i, q in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(q))
        lo_rank, hi_rank = F.floor(h), F.ceil(h)
        aggs += [F.min(F.when(F.col("_cum") > lo_rank, F.col("_v"))).alias(f"_lo{i}"),
                 F.min(F.when(F.col("_cum") > hi_rank, F.col("_v"))).alias(f"_hi{i}"),
                 F.first(h - lo_rank).alias(f"_f{i}")]
    grouped = ranked.groupBy(*by).agg(*aggs)
    return grouped.select(
        *by, F.col("n").cast("bigint").alias("n"),
        *[(F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"{prefix}{i}")
          for i in range(len(probs))])


def box_stats(df: DataFrame, value: str, by=None) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    by = _names(by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by).select(
        *by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    # One row per group, used three times below: keep it rather than recompute the quantiles.
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).cache()
    rows = df.filter(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    joined = rows.join(q, by) if by else attach_row(rows, q)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("whisker_high"),
    )
    with_w = joined.join(whiskers, by) if by else attach_row(joined, whiskers)
    with_outliers = with_w.groupBy(*by).agg(
        F.count_if((F.col("_v") < F.col("whisker_low")) | (F.col("_v") > F.col("whisker_high")))
        .alias("outliers"))
    return q.join(whiskers, by).join(with_outliers, by).select(
        *by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def kde_grid(df: DataFrame, value: str, by: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced points from each group's min to max.

    Bandwidth h = sample sd * n^(-1/5).  Groups with fewer than 2 values or no
    spread give no rows.  Each row contributes to every grid point of its
    group; the sums are combined map-side, so the shuffle is one row per
    (group, point) per task.
    """
    by = _names(by)
    rows = df.filter(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    stats = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_sd"),
                                  F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_sd") > 0)).withColumn(
        "_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = rows.join(stats, by).select(
        *by, "_v", "_n", "_h", "_lo", "_hi", F.explode(grid).alias("point"))
    x = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("point") / F.lit(points - 1)
    u = (x - F.col("_v")) / F.col("_h")
    kernel = F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    summed = contrib.groupBy(*by, "point").agg(
        F.sum(kernel).alias("_k"), F.first("_n").alias("_n"), F.first("_h").alias("_h"),
        F.first(x).alias("x"))
    return summed.select(*by, F.col("point").cast("int").alias("point"), "x",
                         (F.col("_k") / F.col("_n") / F.col("_h")).alias("density"))


def bootstrap_mean_ci(df: DataFrame, value: str, by: Sequence[str], replicates: int = 1000,
                      seed: int = 42, level: float = 0.95) -> DataFrame:
    """Group mean with a percentile bootstrap interval (Poisson bootstrap).

    Resampling with replacement is approximated by giving each row a
    Poisson(1) weight per replicate.  Rows with equal values are exchangeable,
    so the job first counts each distinct (group, value) and draws one
    Poisson(count) weight per replicate for it, from a generator keyed by
    (seed, group, value): the result does not depend on partitioning.
    Per-(group, replicate) weighted sums are combined map-side.
    """
    by = _names(by)
    distinct = (df.filter(F.col(value).isNotNull()).groupBy(*by, value)
                .agg(F.count(F.lit(1)).alias("_c"))
                .withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in by], F.col(value))))
    key_fields = ", ".join(f"`{c}` string" for c in by)

    def draw(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf[by].astype(str).agg("\u0001".join, axis=1) if by else pd.Series([""] * len(pdf))
            out = []
            for g, part in pdf.groupby(groups.to_numpy(), sort=False):
                sw = np.zeros(replicates)
                swx = np.zeros(replicates)
                for key, cnt, v in zip(part["_key"].to_numpy(), part["_c"].to_numpy(),
                                       part[value].to_numpy(dtype=float)):
                    rng = np.random.Generator(np.random.Philox(key=int(key) & ((1 << 64) - 1)))
                    w = rng.poisson(float(cnt), replicates)
                    sw += w
                    swx += w * v
                first = part.iloc[0]
                frame = pd.DataFrame({"replicate": np.arange(replicates), "_sw": sw, "_swx": swx})
                for c in by:
                    frame[c] = str(first[c])
                out.append(frame)
            if out:
                yield pd.concat(out, ignore_index=True)

    schema = (key_fields + ", " if by else "") + "replicate int, _sw double, _swx double"
    sums = distinct.mapInPandas(draw, schema)
    means = sums.groupBy(*by, "replicate").agg(F.try_divide(F.sum("_swx"), F.sum("_sw")).alias("_m"))
    tail = (1 - level) / 2
    ci = means.groupBy(*by).agg(
        F.percentile("_m", F.lit(tail)).alias("ci_low"), F.percentile("_m", F.lit(1 - tail)).alias("ci_high"))
    exact = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    cast_keys = [F.col(c).cast("string").alias(c) for c in by]
    return exact.select(*cast_keys, "n", "mean").join(ci, by, "left").select(*by, "n", "mean", "ci_low", "ci_high")


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """``bins`` equal-width bins [lo + i w, lo + (i+1) w) from min to max; the last also holds the max.

    Empty bins are listed with count 0; when all values are equal one bin holds them all.
    """
    v = F.col(value).cast("double")
    rng = df.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / bins).otherwise(F.lit(1.0))
    rng = rng.withColumn("_w", width)
    rows = df.filter(v.isNotNull()).select(v.alias("_v"))
    binned = attach_row(rows, rng).select(
        F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("_count"))
    grid = rng.filter(F.col("_lo").isNotNull()).select(
        "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce("_count", F.lit(0)).alias("count"))


def log_bin(c, start: float, step: float) -> Column:
    """Bin index of a positive value on edges 10^(start + i * step)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor((F.log10(col) - F.lit(start)) / F.lit(step)).cast("int")


def support_tier(count: Column, limits: Sequence[int] = (10, 100, 1000, 5000)) -> Column:
    """0 for no rows, then 1, 2, ... for counts up to each limit, and one open-ended top tier."""
    expr = F.when(count <= 0, F.lit(0))
    for i, limit in enumerate(limits, start=1):
        expr = expr.when(count <= limit, F.lit(i))
    return expr.otherwise(F.lit(len(limits) + 1))


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k most frequent non-null values, ties to the smaller value: (value, count, rank)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_count"))
    top = counts.orderBy(F.desc("_count"), F.asc(col)).limit(k)
    return top.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc("_count"), F.asc(col))))


def right_closed_bins(c, edges: Sequence[float], missing_label: str | None = "Unknown",
                      fmt=lambda a, b: f"({a}, {b}]") -> Column:
    """Label values with right-closed bins (a, b]; null or out of range gets ``missing_label``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for a, b in zip(edges[:-1], edges[1:]):
        cond = (col > F.lit(a)) & (col <= F.lit(b))
        expr = F.when(cond, F.lit(fmt(a, b))) if expr is None else expr.when(cond, F.lit(fmt(a, b)))
    return expr.otherwise(F.lit(missing_label))


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair (a before b), over rows where both are present."""
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    for k, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        aggs += [F.count_if(both).alias(f"n{k}"),
                 F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(f"r{k}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{k}").alias("n"),
                        F.col(f"r{k}").alias("r")) for k, (a, b) in enumerate(pairs)]
    return wide.select(F.inline(F.array(*structs)))


def drop_collinear(df: DataFrame, features: Sequence[str], target: str, threshold: float = 0.9) -> list[str]:
    """Features to keep after dropping one of each pair with |r| above ``threshold``.

    Of a correlated pair the one less correlated with the target is dropped.
    All correlations come from one aggregate; only the small r table reaches
    the driver.
    """
    cols = list(features) + [target]
    table = {(r.col_a, r.col_b): r.r for r in correlation_pairs(df, cols).collect()}

    def r(a, b):
        v = table.get((a, b), table.get((b, a)))
        return 0.0 if v is None else abs(v)

    dropped = set()
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            if a in dropped or b in dropped:
                continue
            if r(a, b) > threshold:
                dropped.add(a if r(a, target) < r(b, target) else b)
    return [f for f in features if f not in dropped]
