"""Reshaping and cleaning operators: melt, unstack repeated groups, collapse flags, pick the first qualifier.

All are single projections (``unpivot``, ``inline``, array functions), so
they add no shuffle and stay inside code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None, variable: str = "variable",
         value: str = "value") -> DataFrame:
    """Wide to long: one row per id and value column, nulls kept."""
    values = list(values) if values is not None else [c for c in df.columns if c not in ids]
    return df.unpivot(list(ids), values, variable, value)


def unstack_groups(df: DataFrame, ids: Sequence[str], groups: Sequence[Sequence[str]], names: Sequence[str],
                   keep_empty: bool = False) -> DataFrame:
    """Rows holding ids plus k repeated field groups become k rows of ids plus one group each.

    A group whose fields are all null (a short final row) is dropped unless
    ``keep_empty``.  The output has the ids, a 1-based ``group`` number and the
    group fields under ``names``.
    """
    structs = [F.struct(F.lit(i + 1).alias("group"), *[F.col(c).alias(n) for c, n in zip(g, names)])
               for i, g in enumerate(groups)]
    out = df.select(*ids, F.inline(F.array(*structs)))
    if not keep_empty:
        any_value = None
        for n in names:
            any_value = F.col(n).isNotNull() if any_value is None else (any_value | F.col(n).isNotNull())
        out = out.filter(any_value)
    return out


def collapse_flags(cols: Sequence[str], absent: Sequence[str] = ("None", ""), sep: str = ";") -> Column:
    """Marker columns to one sorted, de-duplicated list joined by ``sep``; null when no marker is set."""
    vals = F.array(*[F.when(~F.col(c).isin(list(absent)), F.col(c)) for c in cols])
    joined = F.array_join(F.array_sort(F.array_distinct(F.array_compact(vals))), sep)
    return F.when(joined != "", joined)


def first_qualifying(pairs: Sequence[tuple[str, str]]) -> Column:
    """Value of the first (value, flag) pair whose flag is true; null when none is."""
    expr = None
    for value, flag in pairs:
        cond = F.coalesce(F.col(flag).cast("boolean"), F.lit(False))
        expr = F.when(cond, F.col(value)) if expr is None else expr.when(cond, F.col(value))
    return expr


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named with ``sep``; arrays stay whole."""
    from pyspark.sql.types import StructType

    def walk(schema, prefix):
        cols = []
        for f in schema.fields:
            path = f"{prefix}.`{f.name}`" if prefix else f"`{f.name}`"
            name = f"{prefix.replace('`', '')}{sep}{f.name}" if prefix else f.name
            if isinstance(f.dataType, StructType):
                cols += walk(f.dataType, path)
            else:
                cols.append(F.col(path).alias(name.replace(".", sep)))
        return cols

    return df.select(*walk(df.schema, ""))


def array_to_columns(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """A fixed-length array column to named columns (missing positions give null)."""
    return df.select("*", *[F.get(F.col(col), i).alias(n) for i, n in enumerate(names)])
