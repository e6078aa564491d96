"""Posts of a channel that rates animals: flat records, a cleaned master table and a report per animal.

The archive holds what was posted; details were fetched later and are nested (hashtags, links, the user).  They also
hold three guesses of what a post's image shows, and ratings that were corrected by hand because the archive's were
read from the text by a pattern that misses decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.functions.text import first_link_label
from tablekit.operators.cleaning import apply_corrections
from tablekit.operators.reshape import array_to_columns, collapse_flags, first_qualifying, flatten
from tablekit.sources.tables import read_table

MARKERS = ["fluffy", "sleepy", "tiny", "grumpy"]
REPOST_PREFIX = "RT @"
COMMONEST = 10


def parse_post_time(c: Column | str) -> Column:
    """'2023-02-14 11:01:11 +0000' as a UTC ``timestamp_ntz`` (the zone is always +0000)."""
    return F.to_timestamp_ntz(F.regexp_replace(c, r"\s*\+0000$", ""), F.lit("yyyy-MM-dd HH:mm:ss"))


def parse_fetched_date(c: Column | str) -> Column:
    """The date in 'Tue Feb 14 11:01:11 +0000 2023'; null for anything else."""
    parts = F.regexp_replace(c, r"^\w{3} (\w{3} \d{2}) [\d:]{8} \+0000 (\d{4})$", "$1 $2")
    return F.try_to_timestamp(parts, F.lit("MMM dd yyyy")).cast("date")


def with_ratings(posts: DataFrame, details: DataFrame) -> DataFrame:
    """Ratings as corrected by hand, even to null, and ``rating_score``, their ratio (null for a zero denominator)."""
    corrections = details.where("corrected").select(
        F.col("id").alias("post_id"), F.col("corrected_numerator").alias("rating_numerator"),
        F.col("corrected_denominator").alias("rating_denominator"))
    ratings = ["rating_numerator", "rating_denominator"]
    doubles = posts.withColumns({c: F.col(c).cast("double") for c in ratings})
    return apply_corrections(doubles, corrections, "post_id", ratings).withColumn("rating_score", F.try_divide(*ratings))


def flat_records(archive: DataFrame, details: DataFrame) -> DataFrame:
    """One row per archived post with its nested details as plain columns."""
    flat = array_to_columns(flatten(details.drop("user", "geo"), "_"), "display_text_range", ["display_text_start", "display_text_end"])
    fetched = flat.select(
        F.col("id").alias("post_id"), parse_fetched_date("created_at").alias("created_on"), "display_text_start", "display_text_end",
        F.get("entities_hashtags", F.lit(0))["text"].alias("hashtag"),
        F.when(F.size("entities_urls") > 0, F.col("entities_urls")).alias("urls"), "repost_count", "favorite_count")
    rated = with_ratings(archive.select("post_id", "rating_numerator", "rating_denominator"), details)
    return rated.join(fetched, "post_id", "left").select(
        *fetched.columns, "rating_numerator", "rating_denominator", "rating_score")


def post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived post as one flat record, reposts and replies included."""
    return flat_records(read_table(spark, data_dir, "post_archive"), read_table(spark, data_dir, "post_details"))


def clean_table(archive: DataFrame, details: DataFrame) -> DataFrame:
    """Original posts whose image was looked at, with what it shows and the corrected rating.

    Reposts and replies go.  ``animal`` is the likeliest guess that is an animal, null if none is.
    """
    originals = archive.where(F.col("repost_of_id").isNull() & F.col("reply_to_id").isNull()
                              & ~F.coalesce(F.col("text").startswith(REPOST_PREFIX), F.lit(False)))
    seen = details.where("p1 IS NOT NULL").select(
        F.col("id").alias("post_id"), first_qualifying([(p, f"{p}_pet") for p in ("p1", "p2", "p3")]).alias("animal"),
        "image_url", "repost_count", "favorite_count")
    return with_ratings(originals, details).join(seen, "post_id").select(
        "post_id", parse_post_time("posted_at").alias("posted_at"), first_link_label("source").alias("source_name"), "text",
        F.when(F.col("name") != "None", F.col("name")).alias("name"), collapse_flags(MARKERS).alias("markers"), "animal", "image_url",
        "rating_numerator", "rating_denominator", "rating_score", "repost_count", "favorite_count")


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master table of original posts with an image guess."""
    return clean_table(read_table(spark, data_dir, "post_archive"), read_table(spark, data_dir, "post_details"))


def animal_report(posts: DataFrame, commonest: int = COMMONEST) -> DataFrame:
    """Posts, their share and mean rating for the commonest animals; all others and unknown ones are 'other'.

    Spelling in other case is the same animal.
    """
    name = F.concat(F.upper(F.substring("animal", 1, 1)), F.lower(F.substring("animal", 2, 1 << 30)))
    counts = posts.groupBy(name.alias("animal")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("rating_score").alias("sum"), F.count("rating_score").alias("rated"))
    # One row per animal is left here, so these windows hold no more than the names.
    order = Window.orderBy(F.col("animal").isNull(), F.desc("posts"), "animal")
    kept = (F.row_number().over(order) <= commonest) & F.col("animal").isNotNull()
    groups = counts.select(F.when(kept, F.col("animal")).otherwise("other").alias("animal"), "posts", "sum", "rated").groupBy("animal").agg(
        F.sum("posts").alias("posts"), F.sum("sum").alias("sum"), F.sum("rated").alias("rated"))
    return groups.select("animal", "posts", (F.col("posts") / F.sum("posts").over(Window.partitionBy())).alias("share"),
                         F.try_divide("sum", "rated").alias("mean_score"))


def post_animal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest animals of the cleaned posts, with their ratings."""
    return animal_report(clean_posts(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RATED = """
SELECT a.* EXCLUDE (rating_numerator, rating_denominator), d.* EXCLUDE (corrected_numerator, corrected_denominator),
       CASE WHEN d.corrected THEN d.corrected_numerator ELSE a.rating_numerator END AS rating_numerator,
       CASE WHEN d.corrected THEN d.corrected_denominator ELSE a.rating_denominator END AS rating_denominator
FROM post_archive a LEFT JOIN post_details d ON d.id = a.post_id"""

POST_RECORDS_SQL = f"""
SELECT post_id, CAST(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS DATE) AS created_on,
       display_text_range[1] AS display_text_start, display_text_range[2] AS display_text_end,
       entities.hashtags[1].text AS hashtag, CASE WHEN len(entities.urls) > 0 THEN entities.urls END AS urls,
       repost_count, favorite_count, rating_numerator, rating_denominator,
       rating_numerator / nullif(rating_denominator, 0) AS rating_score
FROM ({_RATED})
"""

POST_ANIMAL_REPORT_SQL = f"""
WITH r AS (
  SELECT CASE WHEN p1_pet THEN p1 WHEN p2_pet THEN p2 WHEN p3_pet THEN p3 END AS a,
         rating_numerator / nullif(rating_denominator, 0) AS score
  FROM ({_RATED}) WHERE p1 IS NOT NULL AND repost_of_id IS NULL AND reply_to_id IS NULL AND NOT coalesce(starts_with(text, 'RT @'), false)),
n AS (SELECT upper(a[1]) || lower(a[2:]) AS a, score FROM r),
top AS (SELECT a FROM n WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a LIMIT 10)
SELECT CASE WHEN a IN (SELECT a FROM top) THEN a ELSE 'other' END AS animal, count(*) AS posts,
       count(*) / sum(count(*)) OVER () AS share, avg(score) AS mean_score
FROM n GROUP BY 1
"""
