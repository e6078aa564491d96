"""Film catalog analysis: cast and genre lists, eras, trends, correlations and extremes.

List columns hold pipe-separated values.  A list is split exactly (no
trimming, case kept), empty values are dropped and a value repeated within
one film counts once.  Products of two lists (cast by genre) are generated
inside each row with two ``explode`` steps, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.functions.text import split_exact
from tablekit.operators.relational import extreme_rows
from tablekit.operators.stats import correlation_pairs, right_closed_bins
from tablekit.sources.tables import read_table

# Release-era edges: right-closed bins (a, b].
ERA_EDGES = [1960, 1970, 1980, 1990, 1995, 2000, 2005, 2010, 2015]
NUMERIC_COLUMNS = ["budget", "revenue", "runtime", "popularity", "vote_average", "release_year"]
VERSATILE_MIN_GENRES = 10
TOP_KEYWORDS = 20
MAX_RUNTIME = 300
LOG_BIN_WIDTH = 0.25


def era(col: str = "release_year"):
    return right_closed_bins(col, ERA_EDGES, missing_label=None)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def cast_genre_rows(movies: DataFrame) -> DataFrame:
    """One row per (movie, actor, genre): the full per-film product of the two lists."""
    return (movies.select("movie_id", F.explode(split_exact("cast")).alias("actor"),
                          split_exact("genres").alias("_genres"))
            .select("movie_id", "actor", F.explode("_genres").alias("genre")))


def versatile_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors with films in at least ten distinct genres."""
    movies = _movies(spark, data_dir)
    genres = cast_genre_rows(movies).groupBy("actor").agg(F.count_distinct("genre").alias("genres"))
    films = (movies.select("movie_id", F.explode(split_exact("cast")).alias("actor"))
             .groupBy("actor").agg(F.count(F.lit(1)).alias("movies")))
    return genres.filter(F.col("genres") >= VERSATILE_MIN_GENRES).join(films, "actor").select(
        "actor", "genres", "movies")


def cast_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per (actor, genre) pair."""
    rows = cast_genre_rows(_movies(spark, data_dir))
    # Values are distinct within a film and films are unique, so a row count is a film count.
    return rows.groupBy("actor", "genre").agg(F.count(F.lit(1)).alias("movies"))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per genre with their mean rating and popularity."""
    movies = _movies(spark, data_dir)
    rows = movies.select("movie_id", "vote_average", "popularity", F.explode(split_exact("genres")).alias("genre"))
    return rows.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"), F.avg("vote_average").alias("mean_vote"),
                                     F.avg("popularity").alias("mean_popularity"))


def revenue_trend_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares revenue-on-budget line per era, over films with known budget and revenue."""
    movies = _movies(spark, data_dir).filter((F.col("budget") > 0) & (F.col("revenue") > 0))
    x, y = F.col("budget").cast("double"), F.col("revenue").cast("double")
    fitted = (movies.withColumn("era", era()).filter(F.col("era").isNotNull()).groupBy("era")
              .agg(F.count(F.lit(1)).alias("movies"), F.regr_sxy(y, x).alias("_sxy"), F.regr_sxx(y, x).alias("_sxx"),
                   F.avg(x).alias("_mx"), F.avg(y).alias("_my")))
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    return fitted.select("era", "movies", slope.alias("slope"),
                         (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def runtime_vote_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean popularity and rating per runtime, up to five hours."""
    movies = _movies(spark, data_dir).filter(F.col("runtime") <= MAX_RUNTIME)
    return movies.groupBy("runtime").agg(F.count(F.lit(1)).alias("movies"),
                                         F.avg("popularity").alias("mean_popularity"),
                                         F.avg("vote_average").alias("mean_vote"))


def era_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent keywords per era.

    Counts are aggregated first; the ranking window then runs per era over
    distinct keywords and is planned with a per-partition group limit.
    """
    movies = _movies(spark, data_dir).withColumn("era", era()).filter(F.col("era").isNotNull())
    counts = (movies.select("era", "movie_id", F.explode(split_exact("keywords")).alias("keyword"))
              .groupBy("era", "keyword").agg(F.count(F.lit(1)).alias("movies")))
    w = Window.partitionBy("era").orderBy(F.desc("movies"), F.asc("keyword"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= TOP_KEYWORDS)
            .select("era", F.col("rank").cast("int").alias("rank"), "keyword", "movies"))


def movie_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for each pair of numeric film columns."""
    return correlation_pairs(_movies(spark, data_dir), NUMERIC_COLUMNS)


def extreme_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film tied at the highest revenue and every film tied at the lowest known revenue."""
    movies = _movies(spark, data_dir).select("movie_id", "original_title", "revenue", "release_year")
    top = extreme_rows(movies, "revenue", "max").withColumn("extreme", F.lit("max"))
    low = extreme_rows(movies, "revenue", "min", where=F.col("revenue") > 0).withColumn("extreme", F.lit("min"))
    return top.unionByName(low).select("extreme", "movie_id", "original_title", "revenue", "release_year")


def budget_revenue_histogram2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per (decade, log-budget bin, log-revenue bin); empty cells omitted."""
    movies = _movies(spark, data_dir).filter((F.col("budget") > 0) & (F.col("revenue") > 0))
    return movies.groupBy(
        (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"),
        F.floor(F.log10("budget") / LOG_BIN_WIDTH).cast("int").alias("x_bin"),
        F.floor(F.log10("revenue") / LOG_BIN_WIDTH).cast("int").alias("y_bin"),
    ).agg(F.count(F.lit(1)).alias("movies"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LISTS = """
lists AS (
  SELECT movie_id,
         list_distinct(list_filter(coalesce(string_split("cast", '|'), []), lambda x: x <> '')) AS actors,
         list_distinct(list_filter(coalesce(string_split(genres, '|'), []), lambda x: x <> '')) AS genre_list,
         list_distinct(list_filter(coalesce(string_split(keywords, '|'), []), lambda x: x <> '')) AS keyword_list
  FROM movies)"""

_ERA = """CASE WHEN release_year > 1960 AND release_year <= 1970 THEN '(1960, 1970]'
  WHEN release_year > 1970 AND release_year <= 1980 THEN '(1970, 1980]'
  WHEN release_year > 1980 AND release_year <= 1990 THEN '(1980, 1990]'
  WHEN release_year > 1990 AND release_year <= 1995 THEN '(1990, 1995]'
  WHEN release_year > 1995 AND release_year <= 2000 THEN '(1995, 2000]'
  WHEN release_year > 2000 AND release_year <= 2005 THEN '(2000, 2005]'
  WHEN release_year > 2005 AND release_year <= 2010 THEN '(2005, 2010]'
  WHEN release_year > 2010 AND release_year <= 2015 THEN '(2010, 2015]' END"""

CAST_GENRE_PAIRS_SQL = f"""
WITH {_LISTS},
a AS (SELECT movie_id, unnest(actors) AS actor, genre_list FROM lists),
p AS (SELECT movie_id, actor, unnest(genre_list) AS genre FROM a)
SELECT actor, genre, count(DISTINCT movie_id) AS movies FROM p GROUP BY 1, 2
"""

VERSATILE_CAST_SQL = f"""
WITH {_LISTS},
a AS (SELECT movie_id, unnest(actors) AS actor, genre_list FROM lists),
p AS (SELECT movie_id, actor, unnest(genre_list) AS genre FROM a),
g AS (SELECT actor, count(DISTINCT genre) AS genres FROM p GROUP BY 1),
m AS (SELECT actor, count(DISTINCT movie_id) AS movies FROM a GROUP BY 1)
SELECT actor, genres, movies FROM g JOIN m USING (actor) WHERE genres >= 10
"""

GENRE_COUNTS_SQL = f"""
WITH {_LISTS},
g AS (SELECT movie_id, unnest(genre_list) AS genre FROM lists)
SELECT genre, count(*) AS movies, avg(vote_average) AS mean_vote, avg(popularity) AS mean_popularity
FROM g JOIN movies USING (movie_id) GROUP BY 1
"""

REVENUE_TREND_BY_ERA_SQL = f"""
WITH e AS (SELECT {_ERA} AS era, CAST(budget AS DOUBLE) AS x, CAST(revenue AS DOUBLE) AS y FROM movies
           WHERE budget > 0 AND revenue > 0)
SELECT era, count(*) AS movies,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM e WHERE era IS NOT NULL GROUP BY 1
"""

RUNTIME_VOTE_MEANS_SQL = """
SELECT runtime, count(*) AS movies, avg(popularity) AS mean_popularity, avg(vote_average) AS mean_vote
FROM movies WHERE runtime <= 300 GROUP BY 1
"""

ERA_TOP_KEYWORDS_SQL = f"""
WITH {_LISTS},
k AS (SELECT {_ERA} AS era, unnest(keyword_list) AS keyword FROM lists JOIN movies USING (movie_id)),
c AS (SELECT era, keyword, count(*) AS movies FROM k WHERE era IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY era ORDER BY movies DESC, keyword COLLATE "C") AS rank FROM c)
SELECT era, CAST(rank AS INT) AS rank, keyword, movies FROM r WHERE rank <= 20
"""

EXTREME_MOVIES_SQL = """
SELECT 'max' AS extreme, movie_id, original_title, revenue, release_year FROM movies
WHERE revenue = (SELECT max(revenue) FROM movies)
UNION ALL
SELECT 'min', movie_id, original_title, revenue, release_year FROM movies
WHERE revenue = (SELECT min(revenue) FROM movies WHERE revenue > 0)
"""

BUDGET_REVENUE_HISTOGRAM2D_SQL = """
SELECT CAST(floor(release_year / 10) * 10 AS INT) AS decade, CAST(floor(log10(budget) / 0.25) AS INT) AS x_bin,
       CAST(floor(log10(revenue) / 0.25) AS INT) AS y_bin, count(*) AS movies
FROM movies WHERE budget > 0 AND revenue > 0 GROUP BY 1, 2, 3
"""
