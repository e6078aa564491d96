import math

import numpy as np
import pytest

from tablekit.operators.stats import exact_quantiles
from tablekit.plans import listings as ls
from tests.oracle import assert_same, duckdb_result

CASES = [
    (ls.listing_municipality_skew, ls.LISTING_MUNICIPALITY_SKEW_SQL),
    (ls.listings_clean, ls.LISTINGS_CLEAN_SQL),
    (ls.rent_pivot, ls.RENT_PIVOT_SQL),
    (ls.rent_box_stats, ls.RENT_BOX_STATS_SQL),
    (ls.rent_density, ls.RENT_DENSITY_SQL),
    (ls.area_log_histogram, ls.AREA_LOG_HISTOGRAM_SQL),
    (ls.listing_outlier_flags, ls.LISTING_OUTLIER_FLAGS_SQL),
    (ls.home_type_lumping, ls.HOME_TYPE_LUMPING_SQL),
    (ls.listing_profile, ls.LISTING_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_listings_match_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_quartiles_worked_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (None,)], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.5]).first()
    assert (row.n, row.q0, row.q1) == (4, 1.75, 3.0)


def test_sample_is_exact_and_partition_independent(spark, sf001):
    a = ls.listing_sample(spark, sf001)
    ids = [r.listing_id for r in a.select("listing_id").collect()]
    assert len(ids) == 1000 == len(set(ids))
    raw = spark.read.parquet(f"{sf001}/listings.parquet").repartition(7)
    b = ls.sample_rows(raw, 1000, "listing_id", 42)
    assert sorted(ids) == sorted(r.listing_id for r in b.select("listing_id").collect())
    assert ls.listing_sample(spark, sf001, seed=7).join(a, "listing_id").count() < 1000


def test_bootstrap_interval_within_tolerance(spark, sf001):
    out = ls.rent_mean_ci(spark, sf001).toPandas().set_index("home_type")
    clean = duckdb_result(ls.LISTINGS_CLEAN_SQL, sf001)
    for ht, g in clean.groupby("home_type"):
        n = len(g)
        assert out.loc[ht, "n"] == n
        assert math.isclose(out.loc[ht, "mean"], g.monthly_rent.mean(), rel_tol=1e-9)
        if n >= 30:
            se = g.monthly_rent.std(ddof=1) / math.sqrt(n)
            assert abs(out.loc[ht, "ci_low"] - (g.monthly_rent.mean() - 1.96 * se)) <= 0.3 * se
            assert abs(out.loc[ht, "ci_high"] - (g.monthly_rent.mean() + 1.96 * se)) <= 0.3 * se
            assert out.loc[ht, "ci_low"] <= out.loc[ht, "mean"] <= out.loc[ht, "ci_high"]
    again = ls.rent_mean_ci(spark, sf001).toPandas().set_index("home_type")
    assert np.allclose(again.loc[out.index, "ci_low"], out.ci_low)


def test_null_profile_has_all_columns(spark, sf001):
    rows = ls.listing_null_profile(spark, sf001).collect()
    assert len(rows) == 17
    by = {r.column_name: r for r in rows}
    assert by["rent"].nulls == by["rent"].nulls_when_rent_null
    assert by["listing_id"].nulls == 0
