"""Ordered operators: trailing moving averages, top-k per group, ids in order of first appearance.

Windows are always partitioned by a grouping key; ids in order of first
appearance are numbered on the (small) table of distinct values, with the
distributed sequence of ``relational.add_sequence``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.relational import add_sequence


def moving_average(df: DataFrame, col: str, periods: int, order_by: str, by: Sequence[str] = (),
                   name: str | None = None) -> DataFrame:
    """Mean over this row and up to ``periods - 1`` preceding rows; nulls are skipped."""
    w = Window.partitionBy(*by).orderBy(order_by).rowsBetween(1 - periods, 0)
    return df.withColumn(name or f"{col}_ma{periods}", F.avg(col).over(w))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (planned with a per-partition group limit)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def encode_ids(df: DataFrame, col: str, order_by: str, name: str = "id") -> DataFrame:
    """Replace values by dense ids from 1 in order of first appearance; nulls share one id."""
    firsts = df.groupBy(col).agg(F.min(order_by).alias("_first"))
    numbered = add_sequence(firsts, ["_first"], name=name).select(col, name)
    return df.join(numbered, df[col].eqNullSafe(numbered[col]), "left").drop(numbered[col])


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """First non-null value of every other column per group, by ``order_by`` (may mix rows)."""
    others = [c for c in df.columns if c not in keys and c != order_by]
    return df.groupBy(*keys).agg(*[
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c) for c in others])
