"""Posts, yearly indicators and turnstile readings against reference SQL, and worked rows made up for the test."""

import datetime as dt

import pytest

from tablekit.plans import indicators, posts, transit
from tablekit.sources.schemas import schema_of
from tests.oracle import assert_same

CASES = [
    (posts.post_records, posts.POST_RECORDS_SQL),
    (posts.post_animal_report, posts.POST_ANIMAL_REPORT_SQL),
    (indicators.indicator_panel, indicators.INDICATOR_PANEL_SQL),
    (transit.turnstile_unstack, transit.TURNSTILE_UNSTACK_SQL),
    (transit.turnstile_daily_traffic, transit.TURNSTILE_DAILY_TRAFFIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_posts_with_corrections_and_missing_details(spark):
    archive_names, details_schema = schema_of("post_archive").names, schema_of("post_details")
    posted = {"posted_at": "2023-02-14 11:01:11 +0000", "source": '<a href="http://x.org">An app</a>', "text": "Good", "rating_numerator": 75,
              "rating_denominator": 10, "name": "None", "fluffy": "fluffy", "sleepy": "None", "tiny": "tiny", "grumpy": "None"}
    changes = [{}, {}, {"rating_denominator": 0}, {"text": "RT @x: Good"}, {"reply_to_id": 5}]
    archive = spark.createDataFrame([tuple(({"post_id": 600000000406810037 + i} | posted | c).get(n) for n in archive_names)
                                     for i, c in enumerate(changes)], schema_of("post_archive"))
    fetched = {"created_at": "Tue Feb 14 11:01:11 +0000 2023", "display_text_range": [0, 59], "entities": ([("dog", 3)], []), "p1": "CAT_tree",
               "p1_pet": False, "p2": "pUG", "p2_pet": True, "corrected": True, "corrected_numerator": 9.75, "corrected_denominator": 10.0}
    rows = [{"id": 600000000406810037} | fetched,
            {"id": 600000000406810038, "p1": "x", "corrected": True}, {"id": 600000000406810039, "created_at": "?", "display_text_range": []}]
    details = spark.createDataFrame([tuple(r.get(n) for n in details_schema.names) for r in rows], details_schema)

    records = {r.post_id - 600000000406810037: r for r in posts.flat_records(archive, details).collect()}
    assert tuple(records[0])[1:] == (dt.date(2023, 2, 14), 0, 59, "dog", None, None, None, 9.75, 10.0, 0.975)
    assert records[1].rating_score is None and records[1].rating_numerator is None
    assert records[2].rating_score is None and records[2].created_on is None and records[2].display_text_start is None
    assert records[3].rating_score == 7.5 and len(records) == 5

    clean = posts.clean_table(archive, details)
    assert [(r.animal, r.markers, r.source_name, r.name) for r in clean.orderBy("post_id").collect()] == [
        ("pUG", "fluffy;tiny", "An app", None), (None, "fluffy;tiny", "An app", None)]
    assert sorted(tuple(r) for r in posts.animal_report(clean).collect()) == [("Pug", 1, 0.5, 0.975), ("other", 1, 0.5, None)]


def test_traffic_after_a_reset_and_over_days(spark):
    rows = [("05-03-25", "04:00:00", 130), ("05-03-25", "00:00:00", 100), ("05-03-25", "00:00:00", 90), ("05-05-25", "00:00:00", 20),
            ("05-05-25", "04:00:00", 25), ("05-05-25", None, 900), ("13-05-25", "04:00:00", 900), ("05-05-25", "25:00:00", 900)]
    single = spark.createDataFrame([("B", "U", "D", d, t, " regular", n, 2 * n) for d, t, n in rows],
                                   "booth string, unit string, device string, date string, time string, event string, entries long, exits long")
    assert sorted(tuple(r) for r in transit.daily_traffic(single).collect()) == [
        ("U", dt.date(2025, 5, 3), 1, 30, 60), ("U", dt.date(2025, 5, 5), 1, 5, 10)]
