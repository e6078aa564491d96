"""Profiling and data-quality operators: shapes, null profiles, duplicates, constraints, describe.

Each profile is one aggregate pass with map-side partial aggregation; the
result has one row per column or per check, never one per data row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """Raised before a write when a declared key or not-null column is violated."""


def _q(c: str):
    return F.col(f"`{c}`")


def null_profile(df: DataFrame, condition_null: str | None = None,
                 condition_name: str = "nulls_when_null", columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``nulls``, nulls among rows where ``condition_null`` is null, and ``share``.

    Empty strings are values, not nulls.
    """
    columns = list(columns) if columns is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(_q(c).isNull()).alias(f"n{i}"))
        if condition_null is not None:
            aggs.append(F.count_if(_q(c).isNull() & _q(condition_null).isNull()).alias(f"w{i}"))
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        fields = [F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")]
        if condition_null is not None:
            fields.append(F.col(f"w{i}").alias(condition_name))
        structs.append(F.struct(*fields))
    long = wide.select("_rows", F.inline(F.array(*structs)))
    out = ["column_name", "nulls"] + ([condition_name] if condition_null is not None else [])
    return long.select(*out, F.try_divide(F.col("nulls").cast("double"), F.col("_rows")).alias("share"))


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, Spark SQL type, the table's row count and the column's non-null count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.lit(table_name).alias("table_name"), "_rows", F.inline(F.array(*structs))).select(
        "table_name", "column_name", "position", "data_type", F.col("_rows").alias("rows"), "non_null")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row: rows with a null key plus rows beyond the first per non-null key value."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(_q(key))).alias("violations"))


def null_violations(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(_q(col).isNull()).alias("violations"))


def constraint_report(checks: Sequence[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Violation counts of (table, 'primary_key' | 'not_null', column, candidate rows) checks.

    Checks on the same rows are evaluated together in one aggregate, so each
    table is scanned once; the per-table results are stacked.
    """
    grouped: dict[int, tuple[DataFrame, list[tuple[str, str, str]]]] = {}
    for table, check, column, rows in checks:
        grouped.setdefault(id(rows), (rows, []))[1].append((table, check, column))
    parts = []
    for rows, items in grouped.values():
        aggs = []
        for i, (_, check, column) in enumerate(items):
            if check == "primary_key":
                aggs.append((F.count(F.lit(1)) - F.count_distinct(_q(column))).alias(f"v{i}"))
            else:
                aggs.append(F.count_if(_q(column).isNull()).alias(f"v{i}"))
        wide = rows.agg(*aggs)
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("check_name"), F.lit(col).alias("column_name"),
                     F.col(f"v{i}").cast("bigint").alias("violations"))
            for i, (t, c, col) in enumerate(items)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_no_violations(report: DataFrame) -> DataFrame:
    """Stop (raise) when any check of a constraint report is positive; else return the report."""
    bad = report.filter(F.col("violations") > 0).collect()
    if bad:
        listed = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name}: {r.violations}" for r in bad)
        raise ConstraintViolation(listed)
    return report


def require_no_nulls(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise naming the columns that hold nulls."""
    counts = df.agg(*[F.count_if(_q(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    bad = [c for i, c in enumerate(cols) if counts[f"c{i}"] > 0]
    if bad:
        raise ConstraintViolation("null values in " + ", ".join(bad))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    Statistics are doubles; the quartiles use ``percentile`` (exact, linear
    interpolation).
    """
    aggs = []
    for i, c in enumerate(columns):
        x = _q(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
                 F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("median"),
                 F.col(f"q{i}")[2].alias("q3"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*structs)))
