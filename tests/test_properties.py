"""Properties: results survive repartitioning, splits are disjoint and complete, counts add up."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tablekit.operators.relational import add_sequence, pick_row
from tablekit.operators.stats import equal_width_histogram, exact_quantiles
from tablekit.plans import reading

rows_strategy = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50), st.one_of(st.none(), st.integers(-5, 5))),
                         min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 7))
def test_pick_row_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, o int, v int")
    a = sorted(map(tuple, pick_row(df, ["k"], ["o", "v"]).collect()), key=str)
    b = sorted(map(tuple, pick_row(df.repartition(parts), ["k"], ["o", "v"]).collect()), key=str)
    assert a == b
    assert len(a) == len({r[0] for r in rows})


@settings(max_examples=8, deadline=None)
@given(n=st.integers(1, 60), parts=st.integers(1, 6))
def test_sequence_is_dense_and_ordered(spark, n, parts):
    df = spark.range(n).select((F.col("id") * 7 % 101).alias("x"), F.col("id")).repartition(parts)
    out = sorted((r.x, r.id, r.seq) for r in add_sequence(df, ["x", "id"], name="seq", partitions=3).collect())
    assert [s for *_, s in out] == list(range(1, n + 1))


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=50), bins=st.integers(1, 8))
def test_histogram_counts_sum_to_rows(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out = equal_width_histogram(df, "v", bins).collect()
    assert len(out) == bins and sum(r["count"] for r in out) == len(values)


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.integers(-100, 100), min_size=1, max_size=40))
def test_quantiles_match_numpy(spark, values):
    import numpy as np
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    r = exact_quantiles(df, "v", [0.25, 0.5, 0.9]).first()
    for i, q in enumerate([0.25, 0.5, 0.9]):
        assert abs(r[f"q{i}"] - np.quantile(values, q)) < 1e-9


def test_no_recommendation_was_already_read(spark, sf001):
    recs = reading.reader_recommendations(spark, sf001)
    seen = reading.edges_of(reading.reads_table(spark, sf001)).select("email", "article_id")
    assert recs.join(seen, ["email", "article_id"]).count() == 0
    assert recs.groupBy("email").count().filter("count > 10").count() == 0


@settings(max_examples=6, deadline=None)
@given(values=st.lists(st.integers(-100, 100), min_size=1, max_size=40), groups=st.integers(1, 3))
def test_distributed_running_counts_match_window_path(spark, values, groups):
    df = spark.createDataFrame([(i % groups, float(v)) for i, v in enumerate(values)], "g int, v double")
    a = sorted(map(tuple, exact_quantiles(df, "v", [0.1, 0.5, 0.75], "g").collect()))
    b = sorted(map(tuple, exact_quantiles(df, "v", [0.1, 0.5, 0.75], "g", window_limit=0).collect()))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and all(abs(p - q) < 1e-9 for p, q in zip(x[2:], y[2:]))
