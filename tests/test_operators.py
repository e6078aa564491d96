import datetime

import pytest
from pyspark.sql import functions as F

from tablekit.functions.time import calendar_parts
from tablekit.operators import aggregates, cleaning, reshape, windows
from tablekit.operators.stats import equal_width_histogram, right_closed_bins
from tablekit.sources import sqlops


def test_moving_average_worked_case(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (4, 5.0)], "t int, v double")
    out = [r.v_ma2 for r in windows.moving_average(df, "v", 2, "t").orderBy("t").collect()]
    assert out == [1.0, 1.0, 3.0, 4.0]


def test_first_per_group_and_dedupe_differ(spark):
    from tablekit.operators.relational import dedupe
    df = spark.createDataFrame([("k", 1, None, "x"), ("k", 2, 7, "y")], "k string, o int, a int, b string")
    fp = windows.first_per_group(df, ["k"], "o").first()
    assert (fp.a, fp.b) == (7, "x")
    dd = dedupe(df, ["k"], ["o"]).first()
    assert (dd.a, dd.b) == (None, "x")


def test_right_closed_bins_worked_case(spark):
    df = spark.createDataFrame([(0,), (18,), (19,), (None,)], "v int")
    out = [r.b for r in df.select(right_closed_bins("v", [0, 18, 25]).alias("b")).collect()]
    assert out == ["Unknown", "(0, 18]", "(18, 25]", "Unknown"]


def test_calendar_parts_iso_week(spark):
    df = spark.createDataFrame([(datetime.datetime(2018, 12, 31, 5),)], "t timestamp_ntz")
    r = df.select(*[c.alias(n) for n, c in calendar_parts("t").items()]).first()
    assert (r.week, r.year, r.weekday, r.hour) == (1, 2018, 0, 5)


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "v double")
    assert [r.r for r in df.select(F.bround("v", 0).alias("r")).collect()] == [0.0, 2.0, 2.0]


def test_histogram_edges_and_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    out = {r.bin: r["count"] for r in equal_width_histogram(df, "v", 2).collect()}
    assert out == {0: 1, 1: 2}


def test_cleaning_operators(spark):
    df = spark.createDataFrame([("a", 118, "per year", 1200.0), ("b", 30, None, 900.0)],
                               "k string, age int, period string, rent double")
    out = df.select(
        cleaning.null_invalid("age", [118], (0, 110)).alias("age"),
        cleaning.recode("k", {"a": "A"}).alias("k"),
        cleaning.group_values("k", {"first": ["a"]}, "other").alias("g"),
        cleaning.as_ordinal("k", ["b", "a"]).alias("o"),
        cleaning.normalize_units("rent", "period", {"per year": 12.0}).alias("m"),
        cleaning.fill_missing("period", F.lit("per month")).alias("p"),
        cleaning.recode_by_pattern("k", [("a", "x"), ("x", "y")]).alias("r"),
    ).collect()
    assert [tuple(r) for r in out] == [(None, "A", "first", 2, 100.0, "per year", "y"),
                                       (30, "b", "other", 1, 900.0, "per month", "b")]


def test_apply_corrections_keeps_null_patches(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    patches = spark.createDataFrame([(1, None)], "id long, value string")
    out = {r.id: r.v for r in cleaning.apply_corrections(df, patches, "id", "v").collect()}
    assert out == {1: None, 2: "y"}
    with pytest.raises(ValueError):
        cleaning.apply_corrections(df, patches, "id", "misspelt")


def test_lists_and_multi_hot(spark):
    df = spark.createDataFrame([(1, "a|b|a"), (2, None)], "id long, l string")
    assert cleaning.explode_delimited(df, "l").count() == 2
    mh = {r.id: (r.a, r.b, r.c) for r in cleaning.multi_hot(df, "l", ["a", "b", "c"], sep="|").collect()}
    assert mh == {1: (1, 1, 0), 2: (0, 0, 0)}
    pairs = cleaning.explode_pairs(spark.createDataFrame([(1, "x|y", "p|q")], "id long, a string, b string"), "a", "b")
    assert pairs.count() == 4


def test_collapse_flags_and_first_qualifying(spark):
    df = spark.createDataFrame([("doggo", "None", "pupper", True, False), ("None", "None", "None", False, False)],
                               "a string, b string, c string, f1 boolean, f2 boolean")
    out = df.select(reshape.collapse_flags(["c", "a", "b"]).alias("s"),
                    reshape.first_qualifying([("a", "f1"), ("c", "f2")]).alias("q")).collect()
    assert [tuple(r) for r in out] == [("doggo;pupper", "doggo"), (None, None)]


def test_encode_ids_in_first_appearance_order(spark):
    df = spark.createDataFrame([(0, "e2"), (1, "e1"), (2, "e2"), (3, None), (4, None)], "row long, email string")
    out = {r.row: r.id for r in windows.encode_ids(df, "email", "row").collect()}
    assert out == {0: 1, 1: 2, 2: 1, 3: 3, 4: 3}


def test_value_counts_and_unique(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "v string")
    vc = {r.v: (r["count"], round(r.share, 4)) for r in aggregates.value_counts(df, ["v"]).collect()}
    assert vc == {"a": (2, 0.6667), None: (1, 0.3333)}
    assert aggregates.count_unique(df, "v", count_null=True).first().unique == 2


def test_sql_over_frames(spark):
    assert sqlops.sql(spark, "SELECT count(*) AS n FROM {t}", t=spark.range(2)).first().n == 2


def test_flag_inconsistent_and_array_columns(spark):
    df = spark.createDataFrame([(2.0, 4.0, 2.0), (2.0, 5.0, 2.0), (1.0, 1.0, 0.0)], "rec double, num double, den double")
    assert [r.f for r in df.select(cleaning.flag_inconsistent("rec", "num", "den", 0.1).alias("f")).collect()] == \
        [False, True, True]
    arr = spark.createDataFrame([([1.0, 2.0],)], "v array<double>")
    r = reshape.array_to_columns(arr, "v", ["a", "b", "c"]).first()
    assert (r.a, r.b, r.c) == (1.0, 2.0, None)


def test_drop_collinear_keeps_the_better_predictor(spark):
    from tablekit.operators.stats import drop_collinear
    rows = [(float(i), float(i) * 2 + (i % 2) * 0.01, float((i * 7) % 5), float(i) + (i % 3)) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    kept = drop_collinear(df, ["a", "b", "c"], "y", 0.9)
    assert "c" in kept and len(kept) == 2


def test_numbering_shuffles_rows_once(spark, monkeypatch):
    from tablekit import session
    from tablekit.operators.relational import add_sequence

    plans, write = [], session.materialize
    monkeypatch.setattr(session, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df))
    rows = spark.range(1000).selectExpr("999 - id AS v")
    out = add_sequence(rows, ["v"], start=5).collect()
    assert sorted((r.v, r.seq) for r in out) == [(v, v + 5) for v in range(1000)]
    assert plans[0].count("Exchange") == 1
