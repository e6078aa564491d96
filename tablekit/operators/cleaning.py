"""Cleaning operators: fill, null out sentinels, recode, group into tiers, ordinal levels, units, patches, lists.

Each is a projection (or a join to a small patch table) over whole columns;
none needs a UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.text import split_exact


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing(col, *fallbacks) -> Column:
    """First non-null of the column and its fallbacks (other columns or constants)."""
    return F.coalesce(_col(col), *[f if isinstance(f, Column) else F.lit(f) for f in fallbacks])


def null_invalid(col, sentinels: Sequence = (), valid_range: tuple | None = None) -> Column:
    """Sentinel values and values outside ``valid_range`` (inclusive) become null; the row stays."""
    c = _col(col)
    bad = F.lit(False)
    if sentinels:
        bad = bad | c.isin(list(sentinels))
    if valid_range is not None:
        lo, hi = valid_range
        bad = bad | (c < F.lit(lo)) | (c > F.lit(hi))
    return F.when(F.coalesce(bad, F.lit(False)), F.lit(None)).otherwise(c)


def recode(col, mapping: Mapping) -> Column:
    """Whole-value replacement; unmapped values pass through unchanged."""
    c = _col(col)
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return c if expr is None else expr.otherwise(c)


def recode_by_pattern(col, rules: Sequence[tuple[str, str]]) -> Column:
    """Case-sensitive contains-rules applied in order; each rule sees the output of the one before."""
    c = _col(col)
    for needle, value in rules:
        c = F.when(c.contains(needle), F.lit(value)).otherwise(c)
    return c


def group_values(col, groups: Mapping[str, Sequence], default: str) -> Column:
    """Map member lists to tier names; every other value, null included, gets ``default``."""
    c = _col(col)
    expr = None
    for name, members in groups.items():
        cond = c.isin(list(members))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def as_ordinal(col, levels: Sequence[str]) -> Column:
    """1-based rank of the value in ``levels``; unlisted values (and null) become null."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), _col(col)), F.lit(0)).cast("int")


def normalize_units(value, unit, divisors: Mapping[str, float], default_divisor: float = 1.0) -> Column:
    """Divide each value by the divisor of its unit (e.g. yearly rent / 12); unknown units use the default."""
    u = _col(unit)
    div = F.lit(default_divisor)
    expr = None
    for name, d in divisors.items():
        expr = F.when(u == F.lit(name), F.lit(d)) if expr is None else expr.when(u == F.lit(name), F.lit(d))
    if expr is not None:
        div = expr.otherwise(F.lit(default_divisor))
    return _col(value) / div


def apply_corrections(df: DataFrame, patches: DataFrame, key: str, columns: str | Sequence[str]) -> DataFrame:
    """Overwrite cells by key, null patches included.

    ``patches`` holds the key and the new value of each of ``columns`` under its name; for a single column given as
    a string, it is called ``value``.  A flag marks patched rows, so a patch to null is applied rather than lost to
    ``coalesce``.  Unknown columns are rejected.
    """
    names = {columns: "value"} if isinstance(columns, str) else {c: c for c in columns}
    if unknown := set(names) - set(df.columns):
        raise ValueError(f"unknown column {', '.join(sorted(unknown))}")
    patch = patches.select(F.col(key), F.struct(*[F.col(v).alias(c) for c, v in names.items()]).alias("_patch"))
    return df.join(patch, key, "left").select(*[
        F.when(F.col("_patch").isNotNull(), F.col(f"_patch.{c}")).otherwise(F.col(c)).alias(c) if c in names else F.col(c)
        for c in df.columns])


def explode_delimited(df: DataFrame, col: str, sep: str = "|", alias: str | None = None) -> DataFrame:
    """One row per distinct non-empty value of a delimited list (taken exactly)."""
    return df.select("*", F.explode(split_exact(col, sep)).alias(alias or f"{col}_value"))


def explode_pairs(df: DataFrame, left: str, right: str, sep: str = "|") -> DataFrame:
    """Per-row product of two delimited lists, skipping rows where either is empty or null."""
    return (df.select("*", F.explode(split_exact(left, sep)).alias(f"{left}_value"))
            .select("*", F.explode(split_exact(right, sep)).alias(f"{right}_value")))


def multi_hot(df: DataFrame, col: str, vocabulary: Sequence[str], binary: bool = True, sep: str | None = None
              ) -> DataFrame:
    """One 0/1 (or count) column per vocabulary value from an array (or delimited) column."""
    arr = split_exact(col, sep) if sep is not None else F.coalesce(F.col(col), F.array().cast("array<string>"))
    cols = []
    for v in vocabulary:
        if binary:
            cols.append(F.array_contains(arr, v).cast("int").alias(v))
        else:
            cols.append(F.size(F.filter(arr, lambda x: x == F.lit(v))).alias(v))
    return df.select("*", *cols)


def flag_inconsistent(recorded, numerator, denominator, tol: float) -> Column:
    """True where a recorded ratio differs from numerator / denominator by more than ``tol``,
    or where the denominator is zero; null inputs give null."""
    derived = F.try_divide(_col(numerator), _col(denominator))
    return F.when(_col(denominator) == 0, F.lit(True)).otherwise(F.abs(derived - _col(recorded)) > F.lit(tol))
