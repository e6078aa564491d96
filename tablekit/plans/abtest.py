"""A/B test of a new landing page: cleaning, conversion rates, tests and regressions.

Exposures carry the assigned ``group`` and the ``landing_page`` shown.  Rows
where the two disagree are dropped, and each user keeps one row (earliest
exposure).  Every statistic is computed from per-arm or per-cell counts; the
only data that reach the driver are those few counts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.experiments import (
    arm_counts,
    clean_assignments,
    logit_on_cells,
    proportion_ztest,
    randomization_null,
    two_arm_summary,
)
from tablekit.operators.relational import attach_row
from tablekit.session import new_run_dir
from tablekit.sources.files import write_parquet
from tablekit.sources.tables import read_table

PAIRS = {"treatment": "new_page", "control": "old_page"}
EXPOSURE_COLUMNS = ["user_id", "timestamp", "group", "landing_page", "converted"]


def cleaned_exposures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    exposures = read_table(spark, data_dir, "exposures")
    cleaned, report = clean_assignments(exposures, "user_id", "group", "landing_page", PAIRS,
                                        ["timestamp", "converted", "landing_page"])
    return cleaned.select(*EXPOSURE_COLUMNS), report


def ab_clean_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned exposures, one per user."""
    return cleaned_exposures(spark, data_dir)[0]


def ab_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many mismatched and repeated rows the cleaning dropped."""
    return cleaned_exposures(spark, data_dir)[1]


def conversion_rates(cleaned: DataFrame) -> DataFrame:
    per_arm = arm_counts(cleaned, "group", "converted")
    overall = per_arm.groupBy().agg(F.lit("all").alias("group"), F.sum("users").alias("users"),
                                    F.sum("conversions").alias("conversions"))
    rows = per_arm.unionByName(overall).withColumn("rate", F.col("conversions") / F.col("users"))
    summary = rows.groupBy().agg(
        F.max(F.when(F.col("group") == "all", F.col("users"))).alias("_total"),
        F.max(F.when(F.col("group") == "treatment", F.col("rate"))).alias("_rt"),
        F.max(F.when(F.col("group") == "control", F.col("rate"))).alias("_rc"),
    )
    return attach_row(rows, summary).select(
        "group", F.col("users").cast("bigint").alias("users"),
        F.col("conversions").cast("bigint").alias("conversions"), "rate",
        (F.col("users") / F.col("_total")).alias("share"), (F.col("_rt") - F.col("_rc")).alias("diff"))


def ab_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and traffic share per arm and overall, with the treatment-minus-control difference."""
    return conversion_rates(ab_clean_assignments(spark, data_dir))


def ab_conversion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per country and arm, with each arm's lift over the same country's control."""
    cleaned = ab_clean_assignments(spark, data_dir)
    countries = read_table(spark, data_dir, "user_countries")
    joined = cleaned.join(countries, "user_id", "inner")
    per = arm_counts(joined, "group", "converted", by=["country"]).withColumn(
        "rate", F.col("conversions") / F.col("users"))
    control = per.filter(F.col("group") == "control").select("country", F.col("rate").alias("_control_rate"))
    return per.join(control, "country", "left").select(
        "country", "group", "users", "conversions", "rate",
        (F.col("rate") - F.col("_control_rate")).alias("lift"))


def ztest(cleaned: DataFrame) -> DataFrame:
    summary = two_arm_summary(arm_counts(cleaned, "group", "converted"), "group", "treatment", "control")
    return proportion_ztest(summary).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_t", "x_t", "n_c", "x_c")],
        "z", "p_value")


def ab_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-proportion z-test, one-sided for treatment above control."""
    return ztest(ab_clean_assignments(spark, data_dir))


def ab_randomization_test(spark: SparkSession, data_dir: str, replicates: int = 10_000,
                          seed: int = 42) -> DataFrame:
    """Null distribution of the rate difference from binomial draws at the pooled rate.

    With an arm missing there is nothing to compare: no replicates, and nulls for the rest.
    """
    counts = ztest(ab_clean_assignments(spark, data_dir)).first()
    n_t, x_t, n_c, x_c = counts.n_t, counts.x_t, counts.n_c, counts.x_c
    if not n_t or not n_c:
        return spark.range(1).select(
            F.lit(None).cast("double").alias("observed"), F.lit(0).cast("bigint").alias("replicates"),
            F.lit(None).cast("double").alias("null_sd"), F.lit(None).cast("double").alias("p_value"))
    observed = x_t / n_t - x_c / n_c
    pooled = (x_t + x_c) / (n_t + n_c)
    sims = randomization_null(spark, n_t, n_c, pooled, replicates, seed)
    return sims.agg(
        F.lit(observed).alias("observed"), F.count(F.lit(1)).alias("replicates"),
        F.stddev_samp("diff").alias("null_sd"),
        F.avg((F.col("diff") > F.lit(observed)).cast("double")).alias("p_value"))


def _logit_frame(spark: SparkSession, table: pd.DataFrame) -> DataFrame:
    rows = [tuple(None if pd.isna(v) else v for v in row) for row in table.itertuples(index=False, name=None)]
    return spark.createDataFrame(
        rows, "term string, coef double, std_err double, z double, p_value double, ci_low double, ci_high double")


def treatment_logit(cleaned: DataFrame) -> pd.DataFrame:
    cells = (cleaned.groupBy((F.col("group") == "treatment").cast("int").alias("treatment"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("converted").alias("x")).toPandas())
    return logit_on_cells(cells, ["treatment"])


def ab_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of conversion on the treatment arm, fitted on the two arm cells."""
    return _logit_frame(spark, treatment_logit(ab_clean_assignments(spark, data_dir)))


def ab_country_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit on arm, country dummies (baseline: alphabetically first) and arm-by-country terms."""
    cleaned = ab_clean_assignments(spark, data_dir)
    countries = read_table(spark, data_dir, "user_countries")
    cells = (cleaned.join(countries, "user_id", "inner")
             .groupBy((F.col("group") == "treatment").cast("int").alias("treatment"), "country")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("converted").alias("x")).toPandas())
    levels = sorted(cells["country"].dropna().unique())
    terms = ["treatment"]
    for level in levels[1:]:
        cells[f"country_{level}"] = (cells["country"] == level).astype(int)
        terms.append(f"country_{level}")
    for level in levels[1:]:
        cells[f"treatment_x_{level}"] = cells["treatment"] * cells[f"country_{level}"]
        terms.append(f"treatment_x_{level}")
    return _logit_frame(spark, logit_on_cells(cells, terms))


def ab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning counts, arm rates, z-test and treatment coefficient as one (metric, value) table."""
    cleaned, counts = cleaned_exposures(spark, data_dir)
    cleaned = cleaned.cache()
    c = {r.metric: float(r.value) for r in counts.collect()}
    z = ztest(cleaned).first()
    fit = treatment_logit(cleaned).set_index("term")
    cleaned.unpersist()
    rate_t = z.x_t / z.n_t if z.n_t else None
    rate_c = z.x_c / z.n_c if z.n_c else None
    metrics = [
        ("rows_in", c["rows_in"]), ("mismatched_rows", c["mismatched_rows"]),
        ("repeated_rows", c["repeated_rows"]), ("users", float(z.n_t + z.n_c)),
        ("users_treatment", float(z.n_t)), ("users_control", float(z.n_c)),
        ("rate_treatment", rate_t), ("rate_control", rate_c),
        ("diff", None if rate_t is None or rate_c is None else rate_t - rate_c),
        ("z", z.z), ("p_value_one_sided", z.p_value),
        ("logit_coef_treatment", fit.loc["treatment", "coef"]),
        ("logit_se_treatment", fit.loc["treatment", "std_err"]),
    ]
    report = spark.createDataFrame(
        [(m, None if v is None or v != v else float(v)) for m, v in metrics], "metric string, value double")
    return write_parquet(report, new_run_dir(spark, "ab_report"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

AB_CLEAN_ASSIGNMENTS_SQL = """
SELECT user_id, "timestamp", "group", landing_page, converted FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", converted, landing_page) AS rn
  FROM exposures
  WHERE ("group" = 'treatment' AND landing_page = 'new_page') OR ("group" = 'control' AND landing_page = 'old_page'))
WHERE rn = 1
"""

_CLEANED = f"cleaned AS ({AB_CLEAN_ASSIGNMENTS_SQL})"

AB_CONVERSION_RATES_SQL = f"""
WITH {_CLEANED},
arms AS (SELECT "group", count(*) AS users, sum(converted)::BIGINT AS conversions FROM cleaned GROUP BY 1
         UNION ALL SELECT 'all', count(*), sum(converted)::BIGINT FROM cleaned),
r AS (SELECT *, conversions / users AS rate FROM arms)
SELECT "group", users, conversions, rate, users / (SELECT users FROM r WHERE "group" = 'all') AS share,
       (SELECT rate FROM r WHERE "group" = 'treatment') - (SELECT rate FROM r WHERE "group" = 'control') AS diff
FROM r
"""

AB_CONVERSION_BY_COUNTRY_SQL = f"""
WITH {_CLEANED},
c AS (SELECT country, "group", count(*) AS users, sum(converted)::BIGINT AS conversions,
             sum(converted) / count(*) AS rate
      FROM cleaned JOIN user_countries USING (user_id) GROUP BY 1, 2)
SELECT c.country, c."group", c.users, c.conversions, c.rate, c.rate - k.rate AS lift
FROM c LEFT JOIN (SELECT country, rate FROM c WHERE "group" = 'control') k USING (country)
"""
