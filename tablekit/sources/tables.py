"""Typed table access: each raw table is one Parquet file or folder under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablekit.sources.schemas import RAW_SCHEMAS, schema_of


class SchemaMismatch(ValueError):
    """A table on disk lacks a declared column or holds it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read a table with its declared schema (or ``schema``).

    Parquet files carry their own types; reading through the declared schema
    still prunes columns and pushes filters, and a column whose stored type
    disagrees fails the scan.
    """
    declared = schema if schema is not None else (schema_of(name) if name in RAW_SCHEMAS else None)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(data_dir, name))


def check_schema(df: DataFrame, declared: StructType, table: str = "table") -> None:
    """Raise :class:`SchemaMismatch` if a declared column is missing or typed differently."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{table}.{field.name} is missing")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{table}.{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the types stored in its files, and check them against the declaration."""
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df, schema_of(name), name)
    return df


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise
