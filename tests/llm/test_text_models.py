"""Language identification and language-model scores against plain recounts, and odd rows."""

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablekit.llm import language_id, language_model

# Made up for the test: two "languages" that share no words.
TEXTS = {"aa": "oma kala vesi talo maa", "bb": "the water of this house and land"}


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, TEXTS[lang] * 3, lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(100, "½ 5 ② ²", "aa"), (101, None, "aa"), (102, "", None), (103, TEXTS["aa"], None), (103, TEXTS["aa"], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = [(r.doc_id, r.lang_pred) for r in language_id.identify_languages(docs, F.col("doc_id") < 100).where("doc_id >= 100").collect()]
    assert sorted(found) == [(100, "und"), (101, "und"), (102, "und"), (103, "aa"), (103, "aa")]
    assert language_id.identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_counts_and_base_score_equal_a_recount(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(10**6, None), (10**6 + 1, " \t\n"), (10**6 + 3, "neverseenword The THE")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(odd)
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), b"\n"] for r in rows.collect()}
    learned = {i for i in tokens if zlib.crc32(str(i).encode()) % 10}
    counts = Counter(word for i in learned for word in tokens[i])
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_texts(rows, ~language_model.held_out(F.col("doc_id"))).collect():
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words), rel_tol=1e-9)
        assert r.score < 0


def test_the_end_is_always_known(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 2)
    docs = spark.createDataFrame([(1, "a b c d e " * 40), (2, "a b c d e")], "doc_id long, text string")
    assert {r.doc_id: r.n_known for r in language_model.score_texts(docs, F.lit(True)).collect()} == {1: 201, 2: 6}


def test_network_gradients_match_small_changes_of_the_weights():
    network, end = language_model.RecurrentNetwork(7), 6
    rng = np.random.default_rng(2)
    classes = rng.integers(0, 7, (6, 5))
    texts = [np.append(rng.integers(0, 6, n), end) for n in (40, 3, 0)]
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}

    def loss():
        state, total = np.zeros((language_model.HIDDEN, 5)), 0.0
        for now, then in zip(classes, classes[1:]):
            state = network.step(now, state * (now != end))[0]
            total -= network.log_chances(state, then).mean() / 5
        return total

    grads, _ = network.gradients(classes, np.zeros((language_model.HIDDEN, 5)), end)
    for name, weight in network.weights.items():
        for at in zip(*(rng.integers(0, n, 4) for n in weight.shape)):
            kept, ends = weight[at], []
            for change in (1e-5, -1e-5):
                weight[at] = kept + change
                ends.append(loss())
            weight[at] = kept
            assert abs((ends[0] - ends[1]) / 2e-5 - grads[name][at]) < 1e-5
    # Side by side or alone, a text has the same score.
    assert np.allclose(network.score(texts, end), [network.score([t], end)[0] for t in texts])


def test_a_word_is_scored_against_few_of_the_classes_and_chances_add_up_to_one():
    network = language_model.RecurrentNetwork(242)
    assert network.group_size + len(network.weights["group_bias"]) <= 32
    state = np.random.default_rng(3).normal(size=(language_model.HIDDEN, 1)).repeat(242, axis=1)
    assert np.isclose(np.exp(network.log_chances(state, np.arange(242))).sum(), 1)
