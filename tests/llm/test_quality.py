"""Quality scores: held-out accuracy, hashed features against a plain count, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import quality


def test_held_out_labels_are_predicted(spark, sf001):
    scored = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").select("quality", "predicted", "score").toPandas()
    assert (rows["quality"] == rows["predicted"]).mean() >= 0.93
    assert rows.loc[rows["quality"] == 1, "predicted"].mean() >= 0.98
    assert rows["score"].between(0, 1).all()


def test_features_are_all_words_pairs_and_grams_of_each_text():
    texts = [b"one two  two", b"", b"\xc3\xa9a", b" lone "]
    owner, bucket, weight = quality.features(texts)
    for i, text in enumerate(texts):
        words = text.split()
        expected = len(text) + quality.WORD * (len(words) + max(len(words) - 1, 0))
        assert weight[owner == i].sum() == expected
        alone = quality.features([text])[1]
        assert sorted(bucket[owner == i]) == sorted(alone)


def test_a_word_said_twice_is_one_feature_whatever_the_word():
    pair = quality.scatter(np.zeros(1, np.uint64), 1)[0]
    assert pair in quality.features([b"so so"])[1] and pair in quality.features([b"very very"])[1]
    assert pair not in quality.features([b"so very"])[1]


@pytest.fixture
def rows(spark):
    # Made up for the test: clean words are good, shouted ones bad.
    texts = [("calm plain words in a row", 1), ("SHOUT!! SHOUT!! MORE!!", 0)] * 30 + [("a label that means nothing", 7), (None, 1)]
    return spark.createDataFrame([(i, t, "en", label) for i, (t, label) in enumerate(texts)],
                                 "doc_id long, text string, score string, label int")


def test_odd_rows_get_a_score(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "SHOUT!! LOUD!!", "x"), (3, "SHOUT!! LOUD!!", "x"),
                                  (4, "plain words " * 50_000, "x")], "doc_id long, text string, score string")
    found = [(r.doc_id, r.score) for r in quality.score_quality(docs, rows).orderBy("doc_id").collect()]
    assert [i for i, _ in found] == [1, 2, 3, 3, 4]
    assert found[0][1] == found[1][1] and found[2] == found[3] and found[2][1] < 0.3 < found[4][1]
    assert quality.score_quality(docs.limit(0), rows).count() == 0


def test_nothing_to_learn_from(spark, rows):
    scores = quality.score_quality(rows, rows.where(F.lit(False))).select("score").distinct().collect()
    assert [r.score for r in scores] == [0.5]
