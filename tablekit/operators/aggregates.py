"""Counting aggregates: frequencies with shares, distinct counts, distinct values per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.relational import attach_row


def value_counts(df: DataFrame, cols: Sequence[str], dropna: bool = False) -> DataFrame:
    """Rows per value combination and its share of all counted rows."""
    rows = df
    if dropna:
        for c in cols:
            rows = rows.filter(F.col(c).isNotNull())
    counts = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return attach_row(counts, total).withColumn("share", F.col("count") / F.col("_total")).drop("_total")


def count_unique(df: DataFrame, col: str, count_null: bool = False) -> DataFrame:
    """Exact distinct count, plus one when nulls count as a value and any exist."""
    extra = F.when(F.count_if(F.col(col).isNull()) > 0, F.lit(1)).otherwise(F.lit(0)) if count_null else F.lit(0)
    return df.agg((F.count_distinct(col) + extra).alias("unique"))


def distinct_per_group(df: DataFrame, key: str, col: str, at_least: int = 1) -> DataFrame:
    """Distinct values of ``col`` per entity, keeping entities with at least ``at_least``."""
    return df.groupBy(key).agg(F.count_distinct(col).alias("distinct")).filter(F.col("distinct") >= at_least)
