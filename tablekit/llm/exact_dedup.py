"""Exact duplicates: group by a 128-bit content hash, compare the texts inside each group, keep one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.llm.common import table

WHITE_SPACE = " \t\n\x0b\f\r"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the group of equal texts that it belongs to.

    Texts are equal when they are identical after ASCII white space is deleted.  Rows are grouped by the
    MD5 hash and then by the text itself, so two texts that only share a hash stay apart.  Copies are
    merged before the shuffle, so a group that holds a third of the corpus sends one row per task.
    The group keeps the row with the most code points in its original text, then the smallest id.

    Null texts count as empty; empty texts equal each other.  Repeated rows count one by one in
    ``group_size`` and share ``kept``.  Other columns are not read.  An empty table gives no rows.
    """
    stripped = F.coalesce(F.col(text_col), F.lit(""))
    for space in WHITE_SPACE:
        stripped = F.replace(stripped, F.lit(space), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.char_length(F.col(text_col)), F.lit(0)).alias("chars"),
        stripped.alias("content"),
    ).withColumn("hash", F.md5("content"))
    best = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("reverse_id")))
    groups = (
        rows.groupBy("hash", "content")
        .agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "group_size",
                F.bitwise_not("best.reverse_id").alias("keep_id"))
    )
    return (
        rows.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
        .join(groups, ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                "text_sha256")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(table(spark, data_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS kept,
       sha256(content) AS text_sha256
FROM texts
"""
