import numpy as np
import pytest

from tablekit.plans import movies as mv
from tests.oracle import assert_same

CASES = [
    (mv.versatile_cast, mv.VERSATILE_CAST_SQL),
    (mv.cast_genre_pairs, mv.CAST_GENRE_PAIRS_SQL),
    (mv.genre_counts, mv.GENRE_COUNTS_SQL),
    (mv.revenue_trend_by_era, mv.REVENUE_TREND_BY_ERA_SQL),
    (mv.runtime_vote_means, mv.RUNTIME_VOTE_MEANS_SQL),
    (mv.era_top_keywords, mv.ERA_TOP_KEYWORDS_SQL),
    (mv.extreme_movies, mv.EXTREME_MOVIES_SQL),
    (mv.budget_revenue_histogram2d, mv.BUDGET_REVENUE_HISTOGRAM2D_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_movies_match_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_correlations_match_numpy(spark, sf001):
    out = mv.movie_correlation_matrix(spark, sf001).toPandas()
    assert len(out) == 15
    raw = spark.read.parquet(f"{sf001}/movies.parquet").toPandas()
    for r in out.itertuples():
        a, b = raw[r.col_a].astype(float), raw[r.col_b].astype(float)
        assert r.n == len(raw)
        assert abs(r.r - np.corrcoef(a, b)[0, 1]) < 1e-9


def test_constant_column_gives_null(spark):
    from tablekit.operators.stats import correlation_pairs
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    assert correlation_pairs(df, ["a", "b"]).first().r is None


def test_list_split_is_exact(spark):
    from tablekit.plans.movies import cast_genre_rows
    # Invented film rows: a repeated actor, an empty value, a null genre list.
    df = spark.createDataFrame([(1, "Ann|Ann| Bo|", "X|Y"), (2, "Ann", None)], "movie_id long, cast string, genres string")
    rows = sorted(tuple(r) for r in cast_genre_rows(df).collect())
    assert rows == [(1, " Bo", "X"), (1, " Bo", "Y"), (1, "Ann", "X"), (1, "Ann", "Y")]
