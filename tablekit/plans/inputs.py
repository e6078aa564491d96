"""Jobs over raw inputs as they land: link extraction from stored pages and the ingest shape report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.functions.text import HREF_PATTERN, LINK_PATTERN, first_link_href, first_link_label
from tablekit.operators.quality import shape
from tablekit.sources.schemas import PROJECT_TABLES
from tablekit.sources.tables import read_checked, read_table


def link_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and target of the first link of every stored page (null when there is no link)."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", first_link_href("html").alias("href"),
                        first_link_label("html").alias("label"))


def ingest_shape_report(spark: SparkSession, data_dir: str, tables=PROJECT_TABLES) -> DataFrame:
    """Row count and each column's position, type and non-null count, for every raw input.

    Each table is checked against its declared schema first; a missing or
    retyped column stops the job.  One aggregate pass per table.
    """
    parts = [shape(read_checked(spark, data_dir, name), name) for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LINK_LABELS_SQL = f"""
SELECT page_id, url,
       CASE WHEN regexp_matches(html, '{LINK_PATTERN}')
                 AND regexp_matches(regexp_extract(html, '{LINK_PATTERN}', 1), '{HREF_PATTERN}')
            THEN regexp_extract(regexp_extract(html, '{LINK_PATTERN}', 1), '{HREF_PATTERN}', 1) END AS href,
       CASE WHEN regexp_matches(html, '{LINK_PATTERN}') THEN regexp_extract(html, '{LINK_PATTERN}', 2) END AS label
FROM pages
"""
