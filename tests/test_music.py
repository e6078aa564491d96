import pytest
from pyspark.sql import functions as F

from tablekit.plans import music
from tests.oracle import assert_same

CASES = [
    (music.session_item_lookup, music.SESSION_ITEM_LOOKUP_SQL),
    (music.user_session_tracks, music.USER_SESSION_TRACKS_SQL),
    (music.song_listeners, music.SONG_LISTENERS_SQL),
    (music.play_log_consolidated, music.PLAY_LOG_CONSOLIDATED_SQL),
    (music.daily_plays_compare, music.DAILY_PLAYS_COMPARE_SQL),
    (music.weekend_activity, music.WEEKEND_ACTIVITY_SQL),
    (music.play_log_duplicate_report, music.PLAY_LOG_DUPLICATE_REPORT_SQL),
    (music.user_level_changes, music.USER_LEVEL_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_music_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_null_profile_counts(spark, sf001):
    out = {r.column_name: r for r in music.play_log_null_profile(spark, sf001).collect()}
    assert len(out) == 18
    log = spark.read.parquet(f"{sf001}/play_log.parquet")
    assert out["artist"].nulls == log.filter(F.col("artist").isNull()).count()
    assert out["userId"].nulls == out["userId"].nulls_when_user_null
    assert out["page"].nulls == 0


def test_session_quantiles_are_observed_and_close(spark, sf001):
    out = music.session_length_quantiles_approx(spark, sf001).toPandas()
    log = spark.read.parquet(f"{sf001}/play_log.parquet").toPandas()
    log = log[log.userId.notna()]
    g = log.groupby(["userId", "sessionId"])
    plays = g.page.apply(lambda s: (s == "NextSong").sum())
    level = g.apply(lambda d: d.sort_values(["ts", "itemInSession"]).level.iloc[-1], include_groups=False)
    sessions = plays[plays > 0]
    for (lvl, q), row in out.set_index(["level", "q"]).iterrows():
        vals = sorted(sessions[level[sessions.index] == lvl])
        assert row.sessions == len(vals)
        target = int(-(-q * len(vals) // 1))
        ranks = [i + 1 for i, v in enumerate(vals) if v == row.value]
        assert ranks, "value must be observed"
        assert min(abs(r - target) for r in ranks) <= 0.01 * len(vals) + 1
