import math

import pandas as pd
import pytest

from tablekit.functions.stats import normal_cdf
from tablekit.operators.experiments import logit_on_cells
from tablekit.plans import abtest
from tests.oracle import assert_same, duckdb_result

CASES = [
    (abtest.ab_clean_assignments, abtest.AB_CLEAN_ASSIGNMENTS_SQL),
    (abtest.ab_conversion_rates, abtest.AB_CONVERSION_RATES_SQL),
    (abtest.ab_conversion_by_country, abtest.AB_CONVERSION_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ab_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_normal_cdf_is_double_precision(spark):
    zs = [-40, -8, -5.5, -3, -1.3109, -0.2, 0.0, 0.7, 1.96, 4.2, 7.5, 39]
    got = spark.createDataFrame([(float(z),) for z in zs], "z double").select(normal_cdf("z").alias("p")).collect()
    for z, r in zip(zs, got):
        assert abs(r.p - 0.5 * math.erfc(-z / math.sqrt(2))) < 1e-12


def test_ztest_published_counts(spark):
    summary = spark.createDataFrame([(145310, 17264, 145274, 17489)], "n_t long, x_t long, n_c long, x_c long")
    row = abtest.proportion_ztest(summary).first()
    assert round(row.z, 4) == -1.3109
    assert round(row.p_value, 4) == 0.9051


def test_logit_published_counts():
    cells = pd.DataFrame({"treatment": [1, 0], "n": [145310, 145274], "x": [17264, 17489]})
    fit = logit_on_cells(cells, ["treatment"]).set_index("term")
    assert round(fit.loc["treatment", "coef"], 4) == -0.0150
    assert round(fit.loc["treatment", "std_err"], 4) == 0.0114
    closed = math.log(17264 / (145310 - 17264)) - math.log(17489 / (145274 - 17489))
    assert abs(fit.loc["treatment", "coef"] - closed) < 1e-10


def test_constant_term_gets_null_statistics():
    cells = pd.DataFrame({"a": [1, 0], "b": [0, 0], "n": [100, 100], "x": [30, 20]})
    fit = logit_on_cells(cells, ["a", "b"]).set_index("term")
    assert pd.isna(fit.loc["b", "coef"])
    assert not pd.isna(fit.loc["a", "coef"])


def test_ztest_and_report_agree(spark, sf001):
    z = abtest.ab_ztest(spark, sf001).first()
    rep = {r.metric: r.value for r in abtest.ab_report(spark, sf001).collect()}
    assert rep["users"] == rep["users_treatment"] + rep["users_control"]
    assert rep["rows_in"] == rep["users"] + rep["mismatched_rows"] + rep["repeated_rows"]
    assert abs(rep["z"] - z.z) < 1e-12
    p = z.x_t / z.n_t * 0 + (z.x_t + z.x_c) / (z.n_t + z.n_c)
    se = math.sqrt(p * (1 - p) * (1 / z.n_t + 1 / z.n_c))
    zz = (z.x_t / z.n_t - z.x_c / z.n_c) / se
    assert abs(z.z - zz) < 1e-12
    assert abs(z.p_value - (1 - 0.5 * math.erfc(-zz / math.sqrt(2)))) < 1e-9
    cleaned = duckdb_result(abtest.AB_CLEAN_ASSIGNMENTS_SQL, sf001)
    assert rep["users"] == len(cleaned)


def test_randomization_within_tolerance_and_seeded(spark, sf001):
    out = abtest.ab_randomization_test(spark, sf001).first()
    z = abtest.ab_ztest(spark, sf001).first()
    p = (z.x_t + z.x_c) / (z.n_t + z.n_c)
    sd = math.sqrt(p * (1 - p) * (1 / z.n_t + 1 / z.n_c))
    assert out.replicates == 10_000
    assert abs(out.null_sd - sd) <= 0.05 * sd
    assert abs(out.p_value - (1 - 0.5 * math.erfc(-(out.observed / sd) / math.sqrt(2)))) <= 0.02
    again = abtest.ab_randomization_test(spark, sf001).first()
    assert again.p_value == out.p_value and again.null_sd == out.null_sd


def test_country_logit_terms(spark, sf001):
    out = abtest.ab_country_logit(spark, sf001).toPandas().set_index("term")
    assert list(out.index) == ["intercept", "treatment", "country_UK", "country_US",
                               "treatment_x_UK", "treatment_x_US"]
    by = abtest.ab_conversion_by_country(spark, sf001).toPandas().set_index(["country", "group"])
    lg = lambda r: math.log(r / (1 - r))
    assert abs(out.loc["intercept", "coef"] - lg(by.loc[("CA", "control"), "rate"])) < 1e-8
    inter = (lg(by.loc[("US", "treatment"), "rate"]) - lg(by.loc[("US", "control"), "rate"])
             - lg(by.loc[("CA", "treatment"), "rate"]) + lg(by.loc[("CA", "control"), "rate"]))
    assert abs(out.loc["treatment_x_US", "coef"] - inter) < 1e-8
