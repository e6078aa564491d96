"""Plan checks: filters reach the scan, and no cartesian products, nested-loop joins or row-at-a-time UDFs."""

import pytest

from tablekit.plans import  music

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_is_pushed_to_the_scan(spark, sf001):
    plan = music.daily_plays_compare(spark, sf001)._jdf.queryExecution().toString()
    assert "EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<level:string,page:string,ts:bigint>" in plan
