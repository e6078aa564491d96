"""Helpers shared by the corpus operators: word splitting, table reading, size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Most rows of a few fixed-width columns that are sent to every executor (some 50 MB in memory).
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, LOWER)


def words_of(text: Column) -> Column:
    """The words between runs of ASCII white space; null counts as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def shingle_at(words: Column, position: Column, length: int) -> Column:
    """``length`` words from the 0-based ``position`` on, joined by one space; fewer at the end."""
    return F.concat_ws(" ", *[F.get(words, position + i) for i in range(length)])


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Write ``df`` and read it back, marked for broadcast only if it has at most ``max_rows`` rows.

    A larger table comes back unmarked, so that the join shuffles both sides.
    """
    kept = materialize(df)
    return F.broadcast(kept) if kept.count() <= max_rows else kept
