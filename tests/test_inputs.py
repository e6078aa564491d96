import os

import pytest

from tablekit.plans import inputs
from tablekit.sources.schemas import PROJECT_TABLES
from tablekit.sources.tables import SchemaMismatch, check_schema
from tests.oracle import assert_same, duckdb_result


def test_link_labels_match_reference_sql(spark, sf001):
    assert_same(inputs.link_labels(spark, sf001), inputs.LINK_LABELS_SQL, sf001)


def test_link_labels_on_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(inputs.link_labels(spark, odd), inputs.LINK_LABELS_SQL, odd)


def test_link_cases(spark):
    from tablekit.functions.text import first_link_href, first_link_label
    # Invented HTML snippets.
    rows = [('x <A class="k" href="/a">In <b>b</b></a> <a href="/z">z</a>',), ("<abbr>no</abbr>",), (None,),
            ("<a>bare</a>",), ('<a name=x>open only',)]
    df = spark.createDataFrame(rows, "h string").select(first_link_href("h").alias("href"), first_link_label("h").alias("label"))
    assert [tuple(r) for r in df.collect()] == [("/a", "In <b>b</b>"), (None, None), (None, None), (None, "bare"),
                                               (None, None)]


def test_shape_report(spark, sf001):
    out = inputs.ingest_shape_report(spark, sf001).toPandas()
    assert set(out.table_name) == set(PROJECT_TABLES)
    pl = out[out.table_name == "play_log"].set_index("column_name")
    raw = duckdb_result("SELECT count(*) AS n, count(userId) AS u FROM play_log", sf001)
    assert (pl["rows"] == raw.n[0]).all() and pl.loc["userId", "non_null"] == raw.u[0]
    assert pl.loc["artist", "position"] == 1 and pl.loc["sessionId", "data_type"] == "bigint"


def test_schema_check_fails_on_retyped_column(spark):
    from pyspark.sql.types import StructType
    df = spark.createDataFrame([(1,)], "id string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, StructType.fromDDL("id bigint, other int"), "t")
