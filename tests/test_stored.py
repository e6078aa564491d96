"""Stored tables: replacing, adding, keyed reads, and loads that break off.  All rows are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from tablekit.plans import music

SCHEMA = "k long, part string, v string"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_point_lookup_returns_the_row_of_the_lookup_table(spark, sf001):
    table = music.session_item_lookup(spark, sf001)
    for row in table.orderBy(F.xxhash64("session_id", "item_in_session")).limit(3).collect():
        assert music.session_item_point_lookup(spark, sf001, row.session_id, row.item_in_session).collect() == [row]
    assert music.session_item_point_lookup(spark, sf001, -1, 0).columns == table.columns
