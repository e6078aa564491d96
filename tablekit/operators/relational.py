"""Row choice, surrogate keys and other relational building blocks.

Choosing one row per key is written as a grouped ``min``/``max`` of a struct
whose leading fields are the ordering columns.  That is an ordinary hash
aggregate: it combines map-side before the shuffle, so a key that holds a
third of all rows costs one partial row per task instead of one giant sorted
window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def pick_row(df: DataFrame, keys, order_by, keep: str = "first",
             columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the first (smallest) or last (greatest) by ``order_by``.

    Ties on ``order_by`` are broken by the remaining columns, so the choice is
    deterministic.  In the ordering a null sorts below every value.
    """
    keys = _names(keys)
    order_by = _names(order_by)
    columns = list(columns) if columns is not None else df.columns
    rest = [c for c in columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)])
    agg = F.min(packed) if keep == "first" else F.max(packed)
    chosen = df.groupBy(*keys).agg(agg.alias("_pick"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_pick.o{i}").alias(c) for i, c in enumerate(order_by) if c in columns]
    out += [F.col(f"_pick.r{i}").alias(c) for i, c in enumerate(rest)]
    return chosen.select(*out).select(*[c for c in columns])


def dedupe(df: DataFrame, keys, order_by, keep: str = "first") -> DataFrame:
    """Keep the first (or last) whole row per key; unlike ``dropDuplicates`` the choice is defined."""
    return pick_row(df, keys, order_by, keep)


def add_sequence(df: DataFrame, order_by, name: str = "seq", start: int = 1,
                 partitions: int | None = None) -> DataFrame:
    """Dense surrogate key ``start, start+1, ...`` in ``order_by`` order.

    Range-partitions on the ordering and numbers rows inside each partition.
    That numbered table is written once (a lineage cut in the checkpoint
    folder), so partition ids and row numbers are fixed even if executors are
    lost.  Counts per partition (one row per partition) become offsets that
    are broadcast back.  No step gathers the data in one task; with a unique
    ``order_by`` the numbering is the same on every run.
    """
    from tablekit.session import materialize

    order_by = _names(order_by)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark's own ids hold the partition in their upper bits and the row's place in it in the lower 33.
    place = F.monotonically_increasing_id()
    ranged = (
        df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).withColumn("_id", place)
        .withColumn("_part", F.shiftright("_id", 33).cast("int"))
        .withColumn("_rn", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_id")
    )
    fixed = materialize(ranged)
    counts = fixed.groupBy("_part").agg(F.max("_rn").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # The offsets table has one row per partition, so broadcasting it is bounded.
    return (
        fixed.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_rn") + F.lit(start - 1))
        .drop("_part", "_offset", "_rn")
    )


def count_distinct_rows(df: DataFrame, keys) -> DataFrame:
    """Per key: ``copies`` (rows) and ``versions`` (distinct whole rows; nulls compare equal).

    The data are hash-partitioned on ``keys`` once; both aggregations then run
    inside those partitions, so there is a single shuffle.
    """
    keys = _names(keys)
    per_row = df.repartition(*keys).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.groupBy(*keys).agg(
        F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("versions")
    )


def suffix_join(left: DataFrame, right: DataFrame, on, how: str = "inner",
                suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join on shared key names; other clashing names get suffixes (J1 to J3)."""
    on = _names(on)
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), on, how)


def where_in(df: DataFrame, col: str, values, negate: bool = False) -> DataFrame:
    """List membership; the negated form keeps nulls."""
    test = F.col(col).isin(list(values))
    return df.filter(~test | F.col(col).isNull()) if negate else df.filter(test)


def drop_columns_matching(df: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Drop every column whose name contains one of ``substrings``."""
    keep = [c for c in df.columns if not any(s in c for s in substrings)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null on every row (one aggregate pass decides)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def extreme_rows(df: DataFrame, col: str, which: str = "max", where: Column | None = None) -> DataFrame:
    """All rows tied at the minimum or maximum of ``col`` (``max_by`` would keep only one)."""
    base = df if where is None else df.filter(where)
    agg = F.max(col) if which == "max" else F.min(col)
    target = base.agg(agg.alias("_t"))
    return attach_row(base, target).filter(F.col(col) == F.col("_t")).drop("_t")


def _literal(value, data_type) -> Column:
    """A typed literal Column for a Python value of ``data_type`` (nested arrays and structs included)."""
    from pyspark.sql.types import ArrayType, StructType

    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, ArrayType):
        if len(value) == 0:
            return F.array().cast(data_type)
        return F.array(*[_literal(v, data_type.elementType) for v in value])
    if isinstance(data_type, StructType):
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in data_type.fields])
    return F.lit(value).cast(data_type)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (a global aggregate) to every row of ``df``.

    The single row is computed first and added as typed literals, so the plan
    carries no join at all; only that bounded row passes through the driver.
    """
    row = one_row.first()
    cols = []
    for field in one_row.schema.fields:
        value = None if row is None else row[field.name]
        cols.append(_literal(value, field.dataType).alias(field.name))
    return df.select("*", *cols)
