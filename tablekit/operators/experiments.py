"""Experiment analysis: assignment cleaning, conversion rates, z-test, randomisation test, logit.

Everything reduces the exposure rows to per-arm (or per-cell) counts in one
aggregate; the statistics are then column arithmetic on those few rows.
Logistic regression on categorical designs is fitted on the cell table
(distinct design rows with their trial and success counts), which is exact
and has one row per design cell however many exposures there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.stats import normal_cdf
from tablekit.operators.relational import pick_row

Z_975 = 1.959963984540054


def aligned(arm: str, page: str, pairs: dict[str, str]):
    """True where the arm's expected page was shown; null arms or pages are not aligned."""
    cond = F.lit(False)
    for a, p in pairs.items():
        cond = cond | ((F.col(arm) == a) & (F.col(page) == p))
    return F.coalesce(cond, F.lit(False))


def clean_assignments(df: DataFrame, unit: str, arm: str, page: str, pairs: dict[str, str],
                      order_by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Drop rows whose arm and page disagree, then keep the first row per unit.

    Returns the cleaned rows and a long table (metric, value) with
    ``rows_in``, ``mismatched_rows``, ``repeated_rows`` and ``users``.
    """
    flagged = df.withColumn("_aligned", aligned(arm, page, pairs))
    kept = flagged.filter("_aligned").drop("_aligned")
    cleaned = pick_row(kept, [unit], list(order_by), keep="first")
    counts = flagged.agg(F.count(F.lit(1)).alias("rows_in"),
                         F.count_if(~F.col("_aligned")).alias("mismatched_rows"),
                         F.count_if(F.col("_aligned")).alias("aligned_rows"))
    users = cleaned.agg(F.count(F.lit(1)).alias("users"))
    long = counts.select(F.inline(F.array(
        *[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in counts.columns])))
    long = long.unionByName(users.select(F.lit("users").alias("metric"), F.col("users").alias("value")))
    report = long.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("m"))
    report = report.select(F.inline(F.array(
        F.struct(F.lit("rows_in").alias("metric"), F.col("m")["rows_in"].alias("value")),
        F.struct(F.lit("mismatched_rows").alias("metric"), F.col("m")["mismatched_rows"].alias("value")),
        F.struct(F.lit("repeated_rows").alias("metric"),
                 (F.col("m")["aligned_rows"] - F.col("m")["users"]).alias("value")),
        F.struct(F.lit("users").alias("metric"), F.col("m")["users"].alias("value")),
    )))
    return cleaned, report


def arm_counts(df: DataFrame, arm: str, outcome: str, by: Sequence[str] = ()) -> DataFrame:
    """Users and conversions per arm (and segment)."""
    return df.groupBy(*by, arm).agg(F.count(F.lit(1)).alias("users"),
                                    F.count_if(F.col(outcome) == 1).alias("conversions"))


def two_arm_summary(counts: DataFrame, arm: str, treatment: str, control: str,
                    by: Sequence[str] = ()) -> DataFrame:
    """Pivot per-arm counts to one row per segment: n_t, x_t, n_c, x_c."""
    return counts.groupBy(*by).agg(
        F.sum(F.when(F.col(arm) == treatment, F.col("users"))).alias("n_t"),
        F.sum(F.when(F.col(arm) == treatment, F.col("conversions"))).alias("x_t"),
        F.sum(F.when(F.col(arm) == control, F.col("users"))).alias("n_c"),
        F.sum(F.when(F.col(arm) == control, F.col("conversions"))).alias("x_c"),
    )


def proportion_ztest(summary: DataFrame) -> DataFrame:
    """Pooled two-proportion z and the one-sided p-value for treatment above control."""
    n_t, x_t, n_c, x_c = (F.col(c).cast("double") for c in ("n_t", "x_t", "n_c", "x_c"))
    p = (x_t + x_c) / (n_t + n_c)
    se = F.sqrt(p * (1 - p) * (1 / n_t + 1 / n_c))
    z = F.try_divide(x_t / n_t - x_c / n_c, se)
    return summary.withColumn("z", z).withColumn("p_value", F.lit(1.0) - normal_cdf(F.col("z")))


def logit_on_cells(cells: pd.DataFrame, terms: Sequence[str], trials: str = "n", successes: str = "x",
                   max_iter: int = 100, tol: float = 1e-12) -> pd.DataFrame:
    """Unpenalised logistic regression fitted by Newton-Raphson on grouped (cell) data.

    ``cells`` has one row per distinct design row with its trial and success
    counts; that is all the likelihood depends on.  An intercept is added.
    Terms that are constant (or collinear with earlier ones) get null
    statistics.  Returns term, coef, std_err, z, p_value, ci_low, ci_high.
    """
    names = ["intercept", *terms]
    x_full = np.column_stack([np.ones(len(cells))] + [cells[t].to_numpy(dtype=float) for t in terms])
    n = cells[trials].to_numpy(dtype=float)
    y = cells[successes].to_numpy(dtype=float)
    keep = []
    for j in range(x_full.shape[1]):
        trial = keep + [j]
        sub = x_full[:, trial] * np.sqrt(n)[:, None]
        if np.linalg.matrix_rank(sub) == len(trial):
            keep.append(j)
    x = x_full[:, keep]
    beta = np.zeros(len(keep))
    ok = True
    for _ in range(max_iter):
        eta = x @ beta
        mu = 1.0 / (1.0 + np.exp(-eta))
        w = n * mu * (1 - mu)
        grad = x.T @ (y - n * mu)
        info = x.T @ (x * w[:, None])
        try:
            step = np.linalg.solve(info, grad)
        except np.linalg.LinAlgError:
            ok = False
            break
        beta = beta + step
        if np.max(np.abs(step)) < tol:
            break
    rows = []
    cov = None
    if ok:
        eta = x @ beta
        mu = 1.0 / (1.0 + np.exp(-eta))
        info = x.T @ (x * (n * mu * (1 - mu))[:, None])
        try:
            cov = np.linalg.inv(info)
        except np.linalg.LinAlgError:
            cov = None
    for j, name in enumerate(names):
        if j in keep and cov is not None and np.all(np.isfinite(beta)):
            k = keep.index(j)
            coef = float(beta[k])
            se = float(math.sqrt(cov[k, k])) if cov[k, k] > 0 else float("nan")
            z = coef / se if se and se == se else float("nan")
            p = 2.0 * (1.0 - 0.5 * math.erfc(-abs(z) / math.sqrt(2.0))) if z == z else float("nan")
            rows.append((name, coef, se, z, p, coef - Z_975 * se, coef + Z_975 * se))
        else:
            rows.append((name, None, None, None, None, None, None))
    out = pd.DataFrame(rows, columns=["term", "coef", "std_err", "z", "p_value", "ci_low", "ci_high"])
    return out.astype({c: "float64" for c in out.columns if c != "term"})


def randomization_null(spark, n_t: int, n_c: int, p: float, replicates: int, seed: int) -> DataFrame:
    """``replicates`` simulated rate differences under the pooled rate ``p``.

    Each replicate draws its two binomial counts from a generator keyed by
    (seed, replicate), so the result does not depend on how replicates are
    partitioned.  The work is ``replicates`` rows spread over the cluster.
    """
    def draw(batches):
        for pdf in batches:
            out = np.empty(len(pdf))
            for i, rep in enumerate(pdf["id"].to_numpy()):
                rng = np.random.Generator(np.random.Philox(key=[seed, int(rep)]))
                out[i] = rng.binomial(n_t, p) / n_t - rng.binomial(n_c, p) / n_c
            yield pd.DataFrame({"replicate": pdf["id"], "diff": out})

    return spark.range(replicates).mapInPandas(draw, "replicate bigint, diff double")
