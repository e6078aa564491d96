import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.operators import linalg, recommend
from tablekit.plans import reading as rd
from tests.oracle import assert_same, duckdb_result

CASES = [
    (rd.reader_ids, rd.READER_IDS_SQL),
    (rd.reading_summary, rd.READING_SUMMARY_SQL),
    (rd.popular_articles, rd.POPULAR_ARTICLES_SQL),
    (rd.reader_article_edges, rd.READER_ARTICLE_EDGES_SQL),
    (rd.similar_readers, rd.SIMILAR_READERS_SQL),
    (rd.reader_recommendations, rd.READER_RECOMMENDATIONS_SQL),
    (rd.cold_start_recommendations, rd.COLD_START_RECOMMENDATIONS_SQL),
    (rd.holdout_coverage, rd.HOLDOUT_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reading_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def _matrix(sf001, cut=None):
    df = duckdb_result("SELECT row_id, email, CAST(article_id AS BIGINT) AS a FROM article_reads ORDER BY row_id", sf001)
    if cut is not None:
        df = df.iloc[:cut]
    df = df[df.email.notna()]
    users = sorted(df.email.unique())
    items = sorted(df.a.unique())
    m = np.zeros((len(users), len(items)))
    m[[users.index(u) for u in df.email], [items.index(a) for a in df.a]] = 1
    return m


def test_svd_curve_matches_numpy(spark, sf001):
    out = rd.svd_reconstruction_curve(spark, sf001).toPandas().set_index("k").sort_index()
    m = _matrix(sf001)
    u, s, vt = np.linalg.svd(m, full_matrices=False)
    assert list(out.index) == [k for k in rd.SVD_RANKS if k <= min(m.shape)]
    for k, row in out.iterrows():
        est = u[:, :k] @ np.diag(s[:k]) @ vt[:k]
        errs = np.abs(m - np.rint(est)).sum()
        assert abs(row.errors - errs) <= max(2, 0.002 * m.size)
        assert row.cells == m.size
    assert out.errors.iloc[-1] <= out.errors.iloc[0]


def test_similarity_worked_case(spark):
    from tablekit.operators.recommend import recommend, top_neighbours, user_rows
    from pyspark.sql import functions as F
    # Invented reads: user 1 has A, B; 2 has A, B, C; 3 has A, D x4; 4 has B, E.
    rows = [("u1", 1), ("u1", 2), ("u2", 1), ("u2", 2), ("u2", 3), ("u3", 1)] + [("u3", 4)] * 4 + [("u4", 2), ("u4", 5)]
    reads = spark.createDataFrame(rows, "email string, article_id long")
    edges = reads.distinct()
    activity = reads.groupBy("email").agg(F.count(F.lit(1)).alias("_activity"))
    urows = user_rows(edges, "email", "article_id", activity)
    nb = top_neighbours(urows, "email", 10).filter("user = 'u1'").orderBy("rank").collect()
    assert [(r.neighbor, r.similarity) for r in nb] == [("u2", 2), ("u3", 1), ("u4", 1)]
    pop = reads.groupBy("article_id").agg(F.count(F.lit(1)).alias("_popularity"))
    recs = recommend(urows, edges, "email", "article_id", pop, m=3, first_depth=1)
    got = [r.article_id for r in recs.filter("email = 'u1'").orderBy("rank").collect()]
    assert got == [3, 4, 5]


def _made_up_reads(spark, readers):
    """Readers with 1 to 30 articles; some articles are read by nearly everyone."""
    n = F.col("id")
    articles = F.transform(F.sequence(F.lit(1), 1 + F.pmod(F.xxhash64(n), F.lit(1000)) % 10 * (1 + (F.xxhash64(n, F.lit(1)) % 9 == 0).cast("int") * 2)),
                           lambda i: F.floor(60 * F.pow(F.pmod(F.xxhash64(n, i), F.lit(1000)) / 1000, 3)))
    return spark.range(readers).select(F.concat(F.lit("r"), n.cast("string")).alias("email"), F.explode(articles).alias("article_id"))


def test_neighbours_equal_a_full_comparison_and_few_pairs_are_made(spark):
    pairs = []
    for readers in (300, 1200):
        reads = _made_up_reads(spark, readers)
        activity = reads.groupBy("email").agg(F.count(F.lit(1)).alias("_activity"))
        rows = recommend.user_rows(reads, "email", "article_id", activity)
        k = 5
        first = recommend.shared_items(recommend.first_pairs(rows, rows, k), rows)
        bounds = recommend._ranked(first).where(F.col("rank") == k).select("u", F.col("similarity").alias("least"), F.col("v").alias("last"))
        pairs.append(first.count() + recommend.further_pairs(rows, rows, bounds).count())
        people = [(r.email, set(r.items), r._activity) for r in rows.collect()]
        found = {}
        for r in recommend.top_neighbours(rows, "email", k).orderBy("rank").collect():
            found.setdefault(r.user, []).append((r.similarity, r.neighbor_reads, r.neighbor))
        for name, items, _ in people[:300]:
            every = sorted((-len(items & others), -reads_, other) for other, others, reads_ in people if other != name and items & others)
            assert found.get(name, []) == [(-s, -a, other) for s, a, other in every[:k]]
    # Of all pairs (sixteen times as many for four times the readers) a small and falling share is compared.
    assert pairs[0] / 300**2 < 0.2 and pairs[1] / 1200**2 < 0.6 * pairs[0] / 300**2


def test_recommendations_equal_a_full_ranking_and_compare_each_set_of_articles_once(spark, monkeypatch):
    # Invented reads: every reader has two doubles with the same articles, and three readers lack few articles or none.
    few = _made_up_reads(spark, 80)
    reads = few.crossJoin(spark.range(3)).select(F.concat("email", F.lit("-"), "id").alias("email"), "article_id")
    items = sorted(r.article_id for r in few.select("article_id").distinct().collect())
    wide = [(f"wide{n}", a) for n, lacking in enumerate(([], items[:1], items[-4:])) for a in items if a not in lacking]
    reads = reads.unionByName(spark.createDataFrame(wide, "email string, article_id long")).localCheckpoint()
    compared, pairs_of = [], recommend.first_pairs
    monkeypatch.setattr(recommend, "first_pairs", lambda rows, targets, k: compared.append(targets.count()) or pairs_of(rows, targets, k))
    edges = reads.distinct()
    activity = reads.groupBy("email").agg(F.count(F.lit(1)).alias("_activity"))
    popularity = reads.groupBy("article_id").agg(F.count(F.lit(1)).alias("_popularity"))
    rows = recommend.user_rows(edges, "email", "article_id", activity)
    found = {}
    for r in recommend.recommend(rows, edges, "email", "article_id", popularity, m=5).orderBy("rank").collect():
        found.setdefault(r.email, []).append(r.article_id)
    popular = {r.article_id: r._popularity for r in popularity.collect()}
    people = [(r.email, set(r.items), r._activity) for r in rows.collect()]
    for name, own, _ in people:
        best = {}
        near = sorted((-len(own & other), -reads_, n, sorted(other - own)) for n, other, reads_ in people if own & other and n != name)
        for rank, (*_, unseen) in enumerate(near):
            for a in unseen:
                best.setdefault(a, rank)
        assert found.get(name, []) == sorted(best, key=lambda a: (best[a], -popular[a], a))[:5]
    assert compared[0] == len({frozenset(own) for _, own, _ in people}) < len(people) / 2


def test_holdout_curve_matches_numpy(spark, sf001):
    out = rd.holdout_error_curve(spark, sf001).toPandas().set_index("k").sort_index()
    df = duckdb_result("SELECT row_id, email, CAST(article_id AS BIGINT) AS a FROM article_reads ORDER BY row_id", sf001)
    cut = int(np.floor(0.87 * len(df)))
    tr, te = df.iloc[:cut], df.iloc[cut:]
    tr, te = tr[tr.email.notna()], te[te.email.notna()]
    users, items = sorted(tr.email.unique()), sorted(tr.a.unique())
    m = np.zeros((len(users), len(items)))
    m[[users.index(x) for x in tr.email], [items.index(x) for x in tr.a]] = 1
    cu = sorted(set(te.email) & set(users))
    ci = sorted(set(te.a) & set(items))
    actual = np.zeros((len(cu), len(ci)))
    for e, a in zip(te.email, te.a):
        if e in cu and a in ci:
            actual[cu.index(e), ci.index(a)] = 1
    u, s, vt = np.linalg.svd(m, full_matrices=False)
    ui, ii = [users.index(x) for x in cu], [items.index(x) for x in ci]
    for k, row in out.iterrows():
        est = u[:, :k] @ np.diag(s[:k]) @ vt[:k]
        assert abs(row.train_errors - np.abs(m - np.rint(est)).sum()) <= max(2, 0.002 * m.size)
        test_err = np.abs(actual - np.rint(est[np.ix_(ui, ii)])).sum()
        assert abs(row.test_errors - test_err) <= max(2, 0.002 * actual.size)
        assert row.test_cells == actual.size


def test_funk_error_falls(spark, sf001):
    out = rd.funk_factorization(spark, sf001, iterations=4).toPandas().sort_values("iteration")
    assert list(out.iteration) == [1, 2, 3, 4]
    assert (out.sse >= 0).all()
    assert out.sse.iloc[-1] <= out.sse.iloc[0] + 1e-9


def test_factorization_reports_the_error_of_its_own_factors(spark):
    rng = np.random.default_rng(3)
    lists = [[int(i) for i in np.flatnonzero(rng.random(30) < 0.2)] for _ in range(80)]
    lists = [x for x in lists if x]
    rows = spark.createDataFrame([(x,) for x in lists], "items array<long>").repartition(3)
    known, _ = linalg.factorize(rows, 30, 2, 2)
    found, errors = linalg.factorize(rows, 30, 2, 3)
    total = 0.0
    for x in lists:
        reader = np.linalg.solve(known[x].T @ known[x] + 0.01 * np.eye(2), known[x].sum(axis=0))
        total += ((1 - found[x] @ reader) ** 2).sum()
    assert abs(errors[-1] - total) < 1e-6 and errors[2] < errors[0]


def test_leading_factors_match_numpy_in_small_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    matrix = (rng.random((300, 120)) < rng.random(120) ** 3).astype(float)
    rows = spark.createDataFrame([([int(i) for i in np.flatnonzero(r)],) for r in matrix], "items array<long>").repartition(5)
    monkeypatch.setattr(linalg, "ITEM_BLOCK", 50)
    values, _ = linalg.item_factors(rows, 120, 10)
    assert np.allclose(values, np.linalg.svd(matrix, compute_uv=False)[:10], rtol=1e-3)
