"""Article reading log: reader ids, summaries, popularity, similar readers and recommendations.

A reader is a non-null email (compared exactly); an article id is the whole
number in ``article_id``.  ``reads`` counts rows, repeats included.  The
reader-article matrix is only ever a sparse edge table; decompositions go
through Spark's distributed ``RowMatrix``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablekit.operators.linalg import factorize, item_factors, reconstruction_errors
from tablekit.operators.recommend import recommend, top_neighbours, user_rows
from tablekit.operators.relational import add_sequence, attach_row, pick_row
from tablekit.operators.stats import exact_quantiles
from tablekit.sources.tables import read_table

TRAIN_SHARE = 0.87
TOP_N = 10
SVD_RANKS = list(range(10, 700, 20))


def reads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "article_reads")
    return raw.select("row_id", F.col("article_id").cast("bigint").alias("article_id"), "title", "email")


def titles(reads: DataFrame) -> DataFrame:
    """The title on each article's smallest row id."""
    return pick_row(reads.select("article_id", "row_id", "title"), ["article_id"], ["row_id"]).select(
        "article_id", "title")


def reader_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact reader ids in order of first appearance; missing emails share one id."""
    reads = reads_table(spark, data_dir)
    per = reads.groupBy("email").agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("reads"))
    numbered = add_sequence(per, ["first_row_id"], name="user_id")
    return numbered.select("email", "user_id", "first_row_id", "reads")


def reading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and max reads per reader, distinct readers and articles, rows, and the most read article."""
    reads = reads_table(spark, data_dir)
    per_reader = reads.filter(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("n"))
    med = exact_quantiles(per_reader, "n", [0.5]).select(F.col("q0").alias("median_reads"))
    readers = per_reader.agg(F.max("n").alias("max_reads"), F.count(F.lit(1)).alias("readers"))
    totals = reads.agg(F.count_distinct("article_id").alias("articles"), F.count(F.lit(1)).alias("interactions"))
    top = (reads.groupBy("article_id").agg(F.count(F.lit(1)).alias("c"))
           .agg(F.min_by(F.col("article_id"), F.struct(-F.col("c"), F.col("article_id"))).alias("top_article"),
                F.max("c").alias("top_article_reads")))
    return attach_row(attach_row(attach_row(med, readers), totals), top).select(
        "median_reads", "max_reads", "readers", "articles", "interactions", "top_article", "top_article_reads")


def popularity(reads: DataFrame) -> DataFrame:
    return reads.groupBy("article_id").agg(F.count(F.lit(1)).alias("_popularity"))


def popular_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most read articles (all rows count), with titles."""
    reads = reads_table(spark, data_dir)
    top = popularity(reads).orderBy(F.desc("_popularity"), F.asc("article_id")).limit(TOP_N)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("_popularity"), F.asc("article_id"))).cast("int"))
    return ranked.join(titles(reads), "article_id").select(
        "rank", "article_id", "title", F.col("_popularity").alias("reads"))


def edges_of(reads: DataFrame) -> DataFrame:
    return (reads.filter(F.col("email").isNotNull()).groupBy("email", "article_id")
            .agg(F.count(F.lit(1)).alias("reads")))


def reader_article_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per (reader, article) read, with the number of reads."""
    return edges_of(reads_table(spark, data_dir))


def _reader_rows(reads: DataFrame) -> tuple[DataFrame, DataFrame]:
    edges = edges_of(reads).cache()
    return edges, user_rows(edges, "email", "article_id", edges.groupBy("email").agg(F.sum("reads").alias("_activity")))


def similar_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's ten most similar readers by articles read in common."""
    _, rows = _reader_rows(reads_table(spark, data_dir))
    return top_neighbours(rows, "email", TOP_N).select(
        F.col("user").alias("email"), "neighbor", "similarity", "neighbor_reads", F.col("rank").cast("int").alias("rank"))


def reader_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unread articles per reader, from the most similar readers' articles."""
    reads = reads_table(spark, data_dir)
    edges, rows = _reader_rows(reads)
    recs = recommend(rows, edges.select("email", "article_id"), "email", "article_id", popularity(reads), m=TOP_N)
    return recs.join(titles(reads), "article_id").select(
        "email", F.col("rank").cast("int").alias("rank"), "article_id", "title")


def split_by_position(reads: DataFrame, share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """The first floor(share * N) rows by row id train; the rest test."""
    numbered = add_sequence(reads, ["row_id"], name="_pos")
    cut = numbered.agg(F.floor(F.count(F.lit(1)) * F.lit(share)).alias("_cut"))
    flagged = attach_row(numbered, cut).withColumn("_train", F.col("_pos") <= F.col("_cut"))
    train = flagged.filter("_train").drop("_pos", "_cut", "_train")
    test = flagged.filter(~F.col("_train")).drop("_pos", "_cut", "_train")
    return train, test


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most read training articles for every reader first seen after the cut."""
    train, test = split_by_position(reads_table(spark, data_dir))
    new = (test.filter(F.col("email").isNotNull()).select("email").distinct()
           .join(train.filter(F.col("email").isNotNull()).select("email"), "email", "left_anti"))
    top = popularity(train).orderBy(F.desc("_popularity"), F.asc("article_id")).limit(TOP_N)
    # ``top`` has at most ten rows; it travels as one row of a ten-element list.
    top_list = top.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("_popularity")).alias("_neg"), "article_id", "_popularity"))).alias("_top"))
    return attach_row(new, top_list).select("email", F.posexplode("_top").alias("_i", "_t")).select(
        "email", (F.col("_i") + 1).cast("int").alias("rank"), F.col("_t.article_id").alias("article_id"),
        F.col("_t._popularity").alias("train_reads"))


def holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test readers and articles that also occur in training (predictable) and that do not."""
    train, test = split_by_position(reads_table(spark, data_dir))
    tr_readers = train.filter(F.col("email").isNotNull()).select("email").distinct().withColumn("_in", F.lit(1))
    te_readers = test.filter(F.col("email").isNotNull()).select("email").distinct()
    tr_articles = train.select("article_id").distinct().withColumn("_in", F.lit(1))
    te_articles = test.select("article_id").distinct()
    r = te_readers.join(tr_readers, "email", "left").agg(
        F.count(F.lit(1)).alias("test_readers"), F.count("_in").alias("test_readers_in_train"))
    a = te_articles.join(tr_articles, "article_id", "left").agg(
        F.count(F.lit(1)).alias("test_articles"), F.count("_in").alias("test_articles_in_train"))
    return attach_row(r, a).select(
        "test_readers", "test_readers_in_train",
        (F.col("test_readers") - F.col("test_readers_in_train")).alias("test_readers_new"),
        "test_articles", "test_articles_in_train",
        (F.col("test_articles") - F.col("test_articles_in_train")).alias("test_articles_new"))


def _indexed(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dense item indexes 0..n-1 (in id order) and the per-reader index lists."""
    items = add_sequence(edges.select("article_id").distinct(), ["article_id"], name="_idx", start=0)
    rows = (edges.join(items, "article_id").groupBy("email")
            .agg(F.array_sort(F.collect_list("_idx")).alias("items")))
    return items, rows


def svd_reconstruction_curve(spark: SparkSession, data_dir: str, ranks=SVD_RANKS) -> DataFrame:
    """Errors of the rank-k SVD estimate of the 0/1 reader-article matrix, for k = 10, 30, ...

    Ranks above the number of readers or articles are left out.
    """
    edges = edges_of(reads_table(spark, data_dir)).select("email", "article_id")
    items, rows = _indexed(edges)
    rows = rows.cache()
    n_users, n_items = rows.count(), items.count()
    ks = [k for k in ranks if k <= min(n_users, n_items)]
    if not ks:
        return spark.createDataFrame([], "k int, errors double, cells bigint, accuracy double")
    _, v = item_factors(rows, n_items, max(ks))
    errs = reconstruction_errors(rows, v, ks, n_items)
    cells = n_users * n_items
    return errs.select(F.col("k").cast("int").alias("k"), "errors", F.lit(cells).cast("bigint").alias("cells"),
                       (1 - F.col("errors") / F.lit(cells)).alias("accuracy"))


def holdout_error_curve(spark: SparkSession, data_dir: str, ranks=SVD_RANKS) -> DataFrame:
    """Train and held-out errors by rank, the decomposition fitted on training rows only."""
    train, test = split_by_position(reads_table(spark, data_dir))
    tr_edges = edges_of(train).select("email", "article_id")
    te_edges = edges_of(test).select("email", "article_id")
    items, rows = _indexed(tr_edges)
    te_lists = (te_edges.join(items, "article_id", "left").groupBy("email")
                .agg(F.collect_list("_idx").alias("test_items")))
    rows = (rows.join(te_lists, "email", "left")
            .withColumn("_in_test", F.col("test_items").isNotNull())
            .withColumn("test_items", F.coalesce("test_items", F.array().cast("array<bigint>")))).cache()
    n_users, n_items = rows.count(), items.count()
    common_items = sorted(r["_idx"] for r in te_edges.select("article_id").distinct().join(items, "article_id")
                          .select("_idx").collect())
    common_users = rows.filter("_in_test").count()
    import numpy as np

    mask = np.zeros(n_items, dtype=bool)
    mask[common_items] = True
    ks = [k for k in ranks if k <= min(n_users, n_items)]
    if not ks:
        return spark.createDataFrame([], "k int, train_errors double, train_cells bigint, train_accuracy double, "
                                         "test_errors double, test_cells bigint, test_accuracy double")
    _, v = item_factors(rows, n_items, max(ks))
    errs = reconstruction_errors(rows, v, ks, n_items, test_items="test_items", test_mask=mask)
    train_cells = n_users * n_items
    test_cells = common_users * len(common_items)
    return errs.select(
        F.col("k").cast("int").alias("k"), F.col("errors").alias("train_errors"),
        F.lit(train_cells).cast("bigint").alias("train_cells"),
        (1 - F.col("errors") / F.lit(train_cells)).alias("train_accuracy"),
        F.col("test_errors"), F.lit(test_cells).cast("bigint").alias("test_cells"),
        (1 - F.try_divide(F.col("test_errors"), F.lit(float(test_cells)))).alias("test_accuracy"))


def funk_factorization(spark: SparkSession, data_dir: str, rank: int = 4, iterations: int = 10) -> DataFrame:
    """Rank-4 reader and article factors fitted to the observed cells only, error by iteration of one fit."""
    edges = edges_of(reads_table(spark, data_dir)).select("email", "article_id").cache()
    items, rows = _indexed(edges)
    cells = edges.count()
    _, errors = factorize(rows.cache(), items.count(), rank, iterations) if cells else (None, [])
    return spark.createDataFrame([(i + 1, sse, cells, sse / cells) for i, sse in enumerate(errors)],
                                 "iteration int, sse double, cells bigint, mse double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

READER_IDS_SQL = """
WITH p AS (SELECT email, min(row_id) AS first_row_id, count(*) AS reads FROM article_reads GROUP BY 1)
SELECT email, row_number() OVER (ORDER BY first_row_id) AS user_id, first_row_id, reads FROM p
"""

READING_SUMMARY_SQL = """
WITH r AS (SELECT email, count(*) AS n FROM article_reads WHERE email IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(article_id AS BIGINT) AS article_id, count(*) AS c FROM article_reads GROUP BY 1)
SELECT (SELECT quantile_cont(n, 0.5) FROM r) AS median_reads, (SELECT max(n) FROM r) AS max_reads,
       (SELECT count(*) FROM r) AS readers, (SELECT count(*) FROM a) AS articles,
       (SELECT count(*) FROM article_reads) AS interactions,
       (SELECT article_id FROM a ORDER BY c DESC, article_id LIMIT 1) AS top_article,
       (SELECT max(c) FROM a) AS top_article_reads
"""

POPULAR_ARTICLES_SQL = """
WITH r AS (SELECT CAST(article_id AS BIGINT) AS article_id, row_id, title FROM article_reads),
c AS (SELECT article_id, count(*) AS reads FROM r GROUP BY 1),
t AS (SELECT DISTINCT ON (article_id) article_id, title FROM r ORDER BY article_id, row_id)
SELECT CAST(row_number() OVER (ORDER BY reads DESC, article_id) AS INT) AS rank, article_id, title, reads
FROM c JOIN t USING (article_id) ORDER BY reads DESC, article_id LIMIT 10
"""

READER_ARTICLE_EDGES_SQL = """
SELECT email, CAST(article_id AS BIGINT) AS article_id, count(*) AS reads
FROM article_reads WHERE email IS NOT NULL GROUP BY 1, 2
"""

SIMILAR_READERS_SQL = """
WITH e AS (SELECT DISTINCT email, CAST(article_id AS BIGINT) AS a FROM article_reads WHERE email IS NOT NULL),
act AS (SELECT email, count(*) AS reads FROM article_reads WHERE email IS NOT NULL GROUP BY 1),
s AS (SELECT x.email, y.email AS neighbor, count(*) AS similarity FROM e x JOIN e y ON x.a = y.a
      WHERE x.email <> y.email GROUP BY 1, 2),
r AS (SELECT s.*, act.reads AS neighbor_reads,
             row_number() OVER (PARTITION BY s.email ORDER BY similarity DESC, act.reads DESC,
                                s.neighbor COLLATE "C") AS rank
      FROM s JOIN act ON act.email = s.neighbor)
SELECT email, neighbor, similarity, neighbor_reads, CAST(rank AS INT) AS rank FROM r WHERE rank <= 10
"""

READER_RECOMMENDATIONS_SQL = """
WITH e AS (SELECT DISTINCT email, CAST(article_id AS BIGINT) AS a FROM article_reads WHERE email IS NOT NULL),
act AS (SELECT email, count(*) AS reads FROM article_reads WHERE email IS NOT NULL GROUP BY 1),
pop AS (SELECT CAST(article_id AS BIGINT) AS a, count(*) AS p FROM article_reads GROUP BY 1),
s AS (SELECT x.email, y.email AS neighbor, count(*) AS similarity FROM e x JOIN e y ON x.a = y.a
      WHERE x.email <> y.email GROUP BY 1, 2),
nr AS (SELECT s.email, s.neighbor, row_number() OVER (PARTITION BY s.email ORDER BY similarity DESC,
              act.reads DESC, s.neighbor COLLATE "C") AS nrank FROM s JOIN act ON act.email = s.neighbor),
c AS (SELECT nr.email, e.a, min(nrank) AS best FROM nr JOIN e ON e.email = nr.neighbor
      WHERE NOT EXISTS (SELECT 1 FROM e e2 WHERE e2.email = nr.email AND e2.a = e.a) GROUP BY 1, 2),
rk AS (SELECT c.email, c.a, row_number() OVER (PARTITION BY c.email ORDER BY best, pop.p DESC, c.a) AS rank
       FROM c JOIN pop USING (a)),
t AS (SELECT DISTINCT ON (article_id) CAST(article_id AS BIGINT) AS a, title FROM article_reads ORDER BY article_id, row_id)
SELECT email, CAST(rank AS INT) AS rank, rk.a AS article_id, t.title FROM rk JOIN t USING (a) WHERE rank <= 10
"""

_SPLIT = """
n AS (SELECT count(*) AS n FROM article_reads),
pos AS (SELECT *, row_number() OVER (ORDER BY row_id) AS p FROM article_reads),
tr AS (SELECT * FROM pos WHERE p <= (SELECT floor(0.87 * n) FROM n)),
te AS (SELECT * FROM pos WHERE p > (SELECT floor(0.87 * n) FROM n))"""

COLD_START_RECOMMENDATIONS_SQL = f"""
WITH {_SPLIT},
new AS (SELECT DISTINCT email FROM te WHERE email IS NOT NULL
        AND email NOT IN (SELECT email FROM tr WHERE email IS NOT NULL)),
top AS (SELECT CAST(article_id AS BIGINT) AS article_id, count(*) AS train_reads FROM tr GROUP BY 1
        ORDER BY train_reads DESC, article_id LIMIT 10),
rk AS (SELECT *, CAST(row_number() OVER (ORDER BY train_reads DESC, article_id) AS INT) AS rank FROM top)
SELECT new.email, rk.rank, rk.article_id, rk.train_reads FROM new, rk
"""

HOLDOUT_COVERAGE_SQL = f"""
WITH {_SPLIT},
ter AS (SELECT DISTINCT email FROM te WHERE email IS NOT NULL),
tea AS (SELECT DISTINCT CAST(article_id AS BIGINT) AS a FROM te)
SELECT (SELECT count(*) FROM ter) AS test_readers,
       (SELECT count(*) FROM ter WHERE email IN (SELECT email FROM tr WHERE email IS NOT NULL)) AS test_readers_in_train,
       (SELECT count(*) FROM ter WHERE email NOT IN (SELECT email FROM tr WHERE email IS NOT NULL)) AS test_readers_new,
       (SELECT count(*) FROM tea) AS test_articles,
       (SELECT count(*) FROM tea WHERE a IN (SELECT CAST(article_id AS BIGINT) FROM tr)) AS test_articles_in_train,
       (SELECT count(*) FROM tea WHERE a NOT IN (SELECT CAST(article_id AS BIGINT) FROM tr)) AS test_articles_new
"""
