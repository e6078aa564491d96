"""From raw documents to a training mix: language, lines, near duplicates, benchmark leaks, source weights.

Every stage is a function of (spark, docs, data_dir) that returns a DataFrame; its result is written as Parquet and
read back as the next one's ``docs``.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.llm import decontamination, language_id, line_dedup, mixing, simhash
from tablekit.llm.common import small_side, table
from tablekit.session import materialize

#: A document goes if no language has at least this mean chance over its text.
LEAST_LANGUAGE_SCORE = 0.4


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped`` (doc_id)."""
    return docs.join(small_side(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are text in one of the labelled languages."""
    found = language_id.identify_languages(docs, F.lit(True))
    return _without(docs, found.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those that have no other lines go."""
    left = line_dedup.dedup_lines(docs).where(F.length(F.trim("text")) > 0)
    return left.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else left


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near duplicates."""
    groups = simhash.simhash_groups(docs, shingle=4, radius=4)
    return _without(docs, groups.where("doc_id != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.contaminated(docs, table(spark, data_dir, "benchmark")))


def balanced_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents, repeated so that all sources weigh the same, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unique_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", balanced_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
