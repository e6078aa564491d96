"""Rental listings: cleaning in the published order, then the tables behind each chart.

Cleaning steps, in order: recode home types and energy labels; keep the 16
most common home types; drop withdrawn listings; convert yearly rents to
monthly; keep plausible areas (5 < area < 700) and rents (< 6500 a month);
add the rent per square metre.  The chart tables (pivot, box plot, violin,
bootstrap means, histograms) all start from the cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.functions.text import strip_capitalize
from tablekit.operators.quality import null_profile
from tablekit.operators.stats import (
    bootstrap_mean_ci,
    box_stats,
    exact_quantiles,
    kde_grid,
    log_bin,
    support_tier,
    top_values,
)
from tablekit.session import new_run_dir
from tablekit.sources.files import write_parquet
from tablekit.sources.tables import read_table

TOP_HOME_TYPES = 16
LUMP_TOP = 10
AREA_LIMITS = (5.0, 700.0)
RENT_LIMIT = 6500.0
# Energy-label levels shown on the pivot, best to worst; anything else is 'Unknown'.
ENERGY_LEVELS = ["A+++", "A++", "A+", "A", "B", "C", "D", "E", "F", "G"]
CLEAN_COLUMNS = ["listing_id", "source", "municipality", "home_type", "energy_label", "build_year", "area",
                 "monthly_rent", "rent_per_m2", "listed_on", "signed_on", "days_listed"]


def monthly_rent():
    yearly = F.lower(F.trim(F.col("rent_period"))) == "per year"
    return F.when(F.coalesce(yearly, F.lit(False)), F.col("rent") / 12).otherwise(F.col("rent"))


def recoded(listings: DataFrame) -> DataFrame:
    """Home type trimmed and capitalised; energy label trimmed and upper-cased."""
    return listings.withColumns({
        "home_type": strip_capitalize("home_type"),
        "energy_label": F.upper(F.regexp_replace("energy_label", r"^\s+|\s+$", "")),
    })


def clean_listings(listings: DataFrame) -> DataFrame:
    rec = recoded(listings)
    top = top_values(rec, "home_type", TOP_HOME_TYPES).select("home_type")
    # ``top`` has at most 16 rows, so the broadcast semi-join is bounded.
    kept = rec.join(F.broadcast(top), "home_type", "left_semi")
    kept = kept.filter(F.col("withdrawn") != 1).withColumn("monthly_rent", monthly_rent())
    kept = kept.filter((F.col("area") > AREA_LIMITS[0]) & (F.col("area") < AREA_LIMITS[1]))
    kept = kept.filter(F.col("monthly_rent") < RENT_LIMIT)
    return kept.withColumn("rent_per_m2", F.col("monthly_rent") / F.col("area")).select(*CLEAN_COLUMNS)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(read_table(spark, data_dir, "listings"))


def listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings, written as a table."""
    return write_parquet(cleaned(spark, data_dir), new_run_dir(spark, "listings_clean"))


def listing_municipality_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and exact median monthly rent of every municipality, over the raw rows.

    Rents are counted per distinct value first, so a municipality with most of the rows is no bottleneck.
    """
    rows = read_table(spark, data_dir, "listings").select(
        "municipality", F.nullif(monthly_rent().cast("double"), F.lit(float("nan"))).alias("rent"))
    counts = rows.groupBy("municipality").agg(F.count(F.lit(1)).alias("listings"))
    medians = exact_quantiles(rows, "rent", [0.5], by=["municipality"]).select(F.col("municipality").alias("place"), "q0")
    return counts.join(medians, F.col("municipality").eqNullSafe(F.col("place")), "left").select(
        "municipality", "listings", F.col("q0").alias("median_rent"))


LISTING_MUNICIPALITY_SKEW_SQL = """
SELECT municipality, count(*) AS listings, median(month) FILTER (NOT isnan(month)) AS median_rent
FROM (SELECT municipality,
             CAST(CASE WHEN lower(trim(rent_period)) = 'per year' THEN rent / 12 ELSE rent END AS DOUBLE) AS month
      FROM listings)
GROUP BY municipality
"""


def rent_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean rent for every (home type, energy label) cell, with a support tier."""
    rows = cleaned(spark, data_dir).withColumn(
        "energy_label",
        F.when(F.col("energy_label").isin(ENERGY_LEVELS), F.col("energy_label")).otherwise(F.lit("Unknown")))
    cells = rows.groupBy("home_type", "energy_label").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("monthly_rent").alias("mean_rent"))
    levels = F.array(*[F.lit(v) for v in ENERGY_LEVELS + ["Unknown"]])
    grid = rows.select("home_type").distinct().select("home_type", F.explode(levels).alias("energy_label"))
    joined = grid.join(cells, ["home_type", "energy_label"], "left")
    listings = F.coalesce("_n", F.lit(0))
    return joined.select("home_type", "energy_label", listings.alias("listings"), "mean_rent",
                         support_tier(listings).alias("tier"))


def rent_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of monthly rent per home type."""
    return box_stats(cleaned(spark, data_dir), "monthly_rent", ["home_type"])


def rent_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of monthly rent per home type on a 100-point grid (violin plot)."""
    return kde_grid(cleaned(spark, data_dir), "monthly_rent", ["home_type"], points=100)


def rent_mean_ci(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Mean monthly rent per home type with a 95% bootstrap interval."""
    return bootstrap_mean_ci(cleaned(spark, data_dir), "monthly_rent", ["home_type"], replicates, seed)


AREA_LOG_START = 0.5
AREA_LOG_STEP = 0.1


def area_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per logarithmic area bin, raw rows included."""
    rows = read_table(spark, data_dir, "listings").filter(F.col("area") > 0)
    counts = rows.groupBy(log_bin("area", AREA_LOG_START, AREA_LOG_STEP).alias("bin")).agg(
        F.count(F.lit(1)).alias("listings"))
    edge = lambda k: F.pow(F.lit(10.0), F.lit(AREA_LOG_START) + F.lit(AREA_LOG_STEP) * k)
    return counts.select("bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                         "listings")


def listing_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings outside the cleaning limits, counted per rule."""
    rows = read_table(spark, data_dir, "listings").withColumn("monthly_rent", monthly_rent())
    rules = {
        "area_low": F.col("area") <= AREA_LIMITS[0],
        "area_high": F.col("area") >= AREA_LIMITS[1],
        "rent_high": F.col("monthly_rent") >= RENT_LIMIT,
        "area_missing": F.col("area").isNull(),
        "rent_missing": F.col("rent").isNull(),
    }
    flags = {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}
    any_rule = None
    for v in flags.values():
        any_rule = v if any_rule is None else (any_rule | v)
    flags["any"] = any_rule
    wide = rows.agg(*[F.count_if(v).alias(k) for k, v in flags.items()])
    return wide.select(F.inline(F.array(
        *[F.struct(F.lit(k).alias("rule"), F.col(k).alias("rows")) for k in flags])))


def home_type_lumping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest home types by name, everything else (and missing) as 'Other'."""
    rec = recoded(read_table(spark, data_dir, "listings"))
    top = top_values(rec, "home_type", LUMP_TOP).select(F.col("home_type").alias("_top"))
    # ``top`` has at most ten rows, so the broadcast join is bounded.
    lumped = rec.join(F.broadcast(top), rec.home_type == top._top, "left").select(
        F.coalesce(F.col("_top"), F.lit("Other")).alias("home_type_group"))
    counts = lumped.groupBy("home_type_group").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy())
    return counts.select("home_type_group", "listings", (F.col("listings") / total).alias("share"))


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded hash of a unique key.

    Planned as a top-k (each task keeps its n best, then one merge), so the
    choice does not depend on partitioning.
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_r", rank).orderBy("_r", key).limit(n).drop("_r")


def listing_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of 1,000 raw listings."""
    return sample_rows(read_table(spark, data_dir, "listings"), n, "listing_id", seed)


PROFILE_COLUMNS = ["build_year", "area", "days_listed", "withdrawn", "rent"]


def listing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the numeric listing columns."""
    rows = read_table(spark, data_dir, "listings")
    return profile_columns(rows, PROFILE_COLUMNS)


def profile_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Describe numeric columns; quartiles from the distinct-value table of each column."""
    long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])))
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"]).select(
        "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    names = long.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(moments, "column_name", "left").join(quart, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "q1", "median",
        "q3", "max")


def listing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per listing column, overall and among listings with no rent."""
    return null_profile(read_table(spark, data_dir, "listings"), condition_null="rent",
                        condition_name="nulls_when_rent_null")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECODED = r"""
rec AS (
  SELECT * REPLACE (
    upper(substr(regexp_replace(home_type, '^\s+|\s+$', '', 'g'), 1, 1))
      || lower(substr(regexp_replace(home_type, '^\s+|\s+$', '', 'g'), 2)) AS home_type,
    upper(regexp_replace(energy_label, '^\s+|\s+$', '', 'g')) AS energy_label)
  FROM listings)"""

LISTINGS_CLEAN_SQL = f"""
WITH {_RECODED},
top AS (SELECT home_type FROM rec WHERE home_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, home_type LIMIT 16),
m AS (SELECT *, CASE WHEN lower(trim(rent_period)) = 'per year' THEN rent / 12 ELSE rent END AS monthly_rent
      FROM rec WHERE home_type IN (SELECT home_type FROM top) AND withdrawn <> 1)
SELECT listing_id, source, municipality, home_type, energy_label, build_year, area, monthly_rent,
       monthly_rent / area AS rent_per_m2, listed_on, signed_on, days_listed
FROM m WHERE area > 5 AND area < 700 AND monthly_rent < 6500
"""

_CLEANED = f"cleaned AS ({LISTINGS_CLEAN_SQL})"

RENT_PIVOT_SQL = f"""
WITH {_CLEANED},
lab AS (SELECT home_type, CASE WHEN energy_label IN ('A+++','A++','A+','A','B','C','D','E','F','G')
                               THEN energy_label ELSE 'Unknown' END AS energy_label, monthly_rent FROM cleaned),
cells AS (SELECT home_type, energy_label, count(*) AS n, avg(monthly_rent) AS mean_rent FROM lab GROUP BY 1, 2),
grid AS (SELECT DISTINCT home_type, unnest(['A+++','A++','A+','A','B','C','D','E','F','G','Unknown']) AS energy_label
         FROM cleaned)
SELECT g.home_type, g.energy_label, coalesce(c.n, 0) AS listings, c.mean_rent,
       CAST(CASE WHEN coalesce(c.n, 0) = 0 THEN 0 WHEN c.n <= 10 THEN 1 WHEN c.n <= 100 THEN 2
            WHEN c.n <= 1000 THEN 3 WHEN c.n <= 5000 THEN 4 ELSE 5 END AS INT) AS tier
FROM grid g LEFT JOIN cells c USING (home_type, energy_label)
"""

RENT_BOX_STATS_SQL = f"""
WITH {_CLEANED},
q AS (SELECT home_type, count(*) AS n, quantile_cont(monthly_rent, 0.25) AS q1,
             quantile_cont(monthly_rent, 0.5) AS median, quantile_cont(monthly_rent, 0.75) AS q3
      FROM cleaned GROUP BY 1),
w AS (SELECT q.home_type, min(monthly_rent) FILTER (WHERE monthly_rent >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(monthly_rent) FILTER (WHERE monthly_rent <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM cleaned JOIN q USING (home_type) GROUP BY 1),
o AS (SELECT home_type, count(*) FILTER (WHERE monthly_rent < whisker_low OR monthly_rent > whisker_high) AS outliers
      FROM cleaned JOIN w USING (home_type) GROUP BY 1)
SELECT home_type, n, q1, median, q3, whisker_low, whisker_high, outliers FROM q JOIN w USING (home_type) JOIN o USING (home_type)
"""

RENT_DENSITY_SQL = f"""
WITH {_CLEANED},
s AS (SELECT home_type, count(*) AS n, stddev_samp(monthly_rent) AS sd, min(monthly_rent) AS lo,
             max(monthly_rent) AS hi FROM cleaned GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(monthly_rent) > 0),
g AS (SELECT home_type, n, sd * pow(n, -0.2) AS h, lo, hi, CAST(p AS INT) AS point,
             lo + (hi - lo) * p / 99.0 AS x FROM s, range(100) t(p))
SELECT g.home_type, g.point, g.x,
       sum(exp(-0.5 * pow((g.x - c.monthly_rent) / g.h, 2)) / sqrt(2 * pi())) / g.n / g.h AS density
FROM g JOIN cleaned c USING (home_type) GROUP BY g.home_type, g.point, g.x, g.n, g.h
"""

AREA_LOG_HISTOGRAM_SQL = """
SELECT CAST(floor((log10(area) - 0.5) / 0.1) AS INT) AS bin,
       pow(10, 0.5 + 0.1 * floor((log10(area) - 0.5) / 0.1)) AS lower,
       pow(10, 0.5 + 0.1 * (floor((log10(area) - 0.5) / 0.1) + 1)) AS upper, count(*) AS listings
FROM listings WHERE area > 0 GROUP BY 1, 2, 3
"""

LISTING_OUTLIER_FLAGS_SQL = """
WITH m AS (SELECT *, CASE WHEN lower(trim(rent_period)) = 'per year' THEN rent / 12 ELSE rent END AS mr FROM listings),
f AS (SELECT coalesce(area <= 5, false) AS area_low, coalesce(area >= 700, false) AS area_high,
             coalesce(mr >= 6500, false) AS rent_high, area IS NULL AS area_missing, rent IS NULL AS rent_missing FROM m)
SELECT 'area_low' AS rule, count(*) FILTER (WHERE area_low) AS "rows" FROM f
UNION ALL SELECT 'area_high', count(*) FILTER (WHERE area_high) FROM f
UNION ALL SELECT 'rent_high', count(*) FILTER (WHERE rent_high) FROM f
UNION ALL SELECT 'area_missing', count(*) FILTER (WHERE area_missing) FROM f
UNION ALL SELECT 'rent_missing', count(*) FILTER (WHERE rent_missing) FROM f
UNION ALL SELECT 'any', count(*) FILTER (WHERE area_low OR area_high OR rent_high OR area_missing OR rent_missing) FROM f
"""

HOME_TYPE_LUMPING_SQL = f"""
WITH {_RECODED},
top AS (SELECT home_type FROM rec WHERE home_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, home_type LIMIT 10),
l AS (SELECT CASE WHEN home_type IN (SELECT home_type FROM top) THEN home_type ELSE 'Other' END AS home_type_group FROM rec)
SELECT home_type_group, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share FROM l GROUP BY 1
"""

LISTING_PROFILE_SQL = """
WITH l AS (SELECT unnest(['build_year', 'area', 'days_listed', 'withdrawn', 'rent']) AS column_name,
                  unnest([CAST(build_year AS DOUBLE), area, CAST(days_listed AS DOUBLE), CAST(withdrawn AS DOUBLE), rent]) AS value
           FROM listings)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM l GROUP BY 1
"""
