"""Worked cases for the corpus operators, on small made-up rows that include nulls, repeats and clashing columns."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import (decontamination, exact_dedup, html_text, language_id, language_model, licenses, line_dedup, mixing,
                          simhash, warc)
from tests.oracle import assert_same

SCHEMA = "doc_id long, text string, lang string, source string, kept string, copy_no string"
WORDS = [f"word{i}" for i in range(60)]


@pytest.fixture(scope="module")
def docs(spark):
    long_text = " ".join(WORDS)
    rows = [(1, long_text), (2, long_text.upper()), (3, None), (4, ""), (5, " \n"), (6, "short text"), (7, long_text + " more")]
    return spark.createDataFrame([(i, t, "en", None if i == 3 else "a", "x", "y") for i, t in rows], SCHEMA)


def test_exact_copies_match_reference_sql(spark, sf0001):
    assert_same(exact_dedup.document_copies(spark, sf0001), exact_dedup.DOCUMENT_COPIES_SQL, sf0001)


def test_white_space_does_not_make_texts_differ(docs):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert len(rows) == 7
    assert [rows[i].keep_id for i in (3, 4, 5)] == [5, 5, 5] and rows[5].kept and rows[5].group_size == 3
    assert rows[1].keep_id == 1


def test_mixing_reaches_target_weights_and_repeats_itself(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "big").alias("source"))
    mixed = mixing.mix_sources(docs, {"big": 1.0})
    assert {r.source for r in mixed.select("source").distinct().collect()} == {"big"}
    even = mixing.mix_sources(docs).cache()
    counts = {r["source"]: r["count"] for r in even.groupBy("source").count().collect()}
    assert abs(counts["big"] - 2000) < 250 and abs(counts[None] - 2000) < 250
    assert even.select("doc_id", "copy_no").distinct().count() == even.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_archives_give_back_every_byte(spark, tmp_path):
    payloads = {1: b"a\r\n\r\nWARC/1.1\r\n" * 300, 2: b"x" * 2500 + b"\xff\n", 3: None, 4: b"x" * 2500 + b"\xff\n", 5: b"\n" * 999}
    records = spark.createDataFrame([(i, None, p) for i, p in payloads.items()], "record_id long, url string, payload binary")
    warc.write_archives(records, str(tmp_path / "archive"), chunk_bytes=1000)
    read = warc.read_archives(spark, str(tmp_path / "archive"), chunk_bytes=700).orderBy("record_id", "chunk_no").collect()
    assert all(r.intact for r in read)
    last = {r.record_id: r for r in read if r["last"]}
    assert last[2].refers_to == 4 and last[2].record_type == "revisit"
    for i, payload in payloads.items():
        payload = payload or b""
        assert last[i].payload_bytes == len(payload)
        assert last[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if i != 2:
            assert b"".join(r.data for r in read if r.record_id == i) == payload


def test_one_of_similar_lines_stays(spark, docs):
    line = "the quick brown fox jumps over the lazy dog and runs away into the dark green forest"
    rows = spark.createDataFrame([(1, f"{line}\n\nfirst"), (2, f"{line}s\nsecond"), (3, None), (4, line), (5, "")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.dedup_lines(rows).collect()}
    assert kept == {1: f"{line}\n\nfirst", 2: "second", 3: None, 4: "", 5: ""}
    assert line_dedup.dedup_lines(docs).columns == docs.columns


def test_bit_planes_find_all_close_fingerprints():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 1 << 63, 200, np.uint64)
    prints[100:] = prints[:100] ^ (np.uint64(1) << rng.integers(0, 63, 100, np.uint64))
    label = simhash.bucket_links(np.zeros(200, np.int64), prints, 4)
    assert list(label) == [*range(100), *range(100)]
    for _ in range(200):
        flipped = 0
        for bit in rng.choice(64, 4, replace=False):
            flipped |= 1 << int(bit)
        assert any(flipped & mask == 0 for mask in simhash.bucket_masks(4))


def test_simhash_groups_have_the_smallest_id(docs):
    rows = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    assert rows[2].component_id == 1 and rows[6].component_id == 6
    assert [rows[i].component_id for i in (3, 4, 5)] == [3, 3, 3] and rows[3].fingerprint == "0" * 16


def test_changed_benchmark_passages_are_found(spark):
    item = " ".join(WORDS[:40])
    changed = item.replace("word20", "other").replace(" ", ", ")
    rows = [(1, f"before {item} after"), (2, changed.upper()), (3, " ".join(WORDS[:20])), (4, None), (5, "")]
    found = decontamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7)}  # one word of 40 changes five of 36 shingles: 31 / 41 is below 0.8
    assert found[0].similarity == 1.0 and found[0].first_word == 1


def test_licences_match_in_any_form(spark):
    mit = dict((len(t), t) for k, t in licenses.KNOWN_TEXTS if k == "MIT")
    whole = "Copyright (c) 2020 A. Body\n" + mit[max(mit)].upper().replace("\n", " \n ")
    rows = [(1, whole), (2, "text\nreleased under the MIT LICENCE!\nmore"), (3, "a licence to sell"), (4, None), (5, "")]
    found = {(r.doc_id, r.line_no, r.license) for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, 0, "MIT"), (2, 2, "MIT")}


def test_full_licences_are_found_alone_and_inside_documents(spark):
    full = {k: t for k, t in licenses.KNOWN_TEXTS if "\n" in t}
    rows = [(1, full["BSD-3-Clause"]), (2, "The MIT License (MIT)\n\nCopyright (c) 2020 A. Body\n\n" + full["MIT"]),
            (3, "About\nthis tool\n" + " ".join(full["MIT"].split()) + "\nThe end"), (4, "Apache License\n" + full["Apache-2.0"] + "\nAPPENDIX"),
            (5, "About\n" + full["MIT"].replace("free of charge", "for a fee"))]
    found = sorted(tuple(r) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [r for r in found if r[0] != 3] == [(1, 0, "BSD-3-Clause"), (2, 0, "MIT"), (4, 2, "Apache-2.0")]
    assert {r for r in found if r[0] == 3} == {(3, 3, "MIT")}


def test_page_furniture_goes(spark):
    def page(i):
        return f"<body><nav>menu</nav><div><div>Join  us</div><p>Story {i} &amp; more<br>text<p>end{i}</div><div class='comments'>no</div>"

    rows = [(i, "http://a.example/x", page(i)) for i in range(12)] + [(20, None, None), (21, "http://b.example/", page(1))]
    texts = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Story 3 & more text\nend3"
    assert texts[20] == "" and texts[21] == "Join us\nStory 1 & more text\nend1"


def test_long_notices_on_all_pages_go(spark):
    notice = "All views on this site are those of their authors and of nobody else. " * 3
    rows = [(i, "http://a.example/x", f"<body><div>{notice}</div><p>Story {i}</p></body>") for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in html_text.main_text(pages).collect()} == {f"Story {i}" for i in range(12)}


@pytest.mark.parametrize("page", [
    "<div class='content no-sidebar'><p>A long story</p><div class='sidebar'>Links</div></div>",
    "<div class='post comments-open'><article class='post comments-open'><p>A long story</p></article></div><p>Other text on the page</p>",
    "<p>A long <span class='share'>Share</span> story</p>",
    "<main><p>A long story</p><article class='comment'>Nice</article></main>",
    "<form action='/x'><input name='state'><p>A long story</p></form>",
    "<div class='flex hidden md:block'><p>A long story</p></div><p hidden>No</p><p style='display: none'>No</p>",
    "<div title='The hidden valley'><p>A long story</p></div><div aria-hidden=true>No</div>",
    "<p>A long story</p><form class='search'>Find</form>",
])
def test_class_words_do_not_drop_the_story(page):
    assert html_text.page_blocks(page)[0] == ["A long story"]


def test_a_teaser_is_not_the_main_text():
    story = "A story that goes on for much longer than the card below it. " * 5
    assert html_text.page_blocks(f"<div><p>{story}</p></div><article>Next</article>")[0] == [story.strip(), "Next"]


def test_a_sentence_on_some_pages_of_a_large_site_stays(spark):
    rows = [(i, "http://a.example/x", f"<body><div>Join us</div><p>Story {i}</p>{'<p>He said no.</p>' if i < 14 else ''}") for i in range(400)]
    texts = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Story 3\nHe said no." and texts[300] == "Story 300"


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_model_beats_word_frequencies(spark, sf001):
    total = language_model.document_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > 0.95 * total[1]


def _drifting_lines(n: int) -> list[str]:
    """Made-up lines in chains: each differs from the one before in a few characters, ends of a chain are not alike."""
    rng, out = np.random.default_rng(1), []
    for _ in range(n // 12):
        letters = rng.integers(97, 123, 120)
        for _ in range(12):
            letters[(at := rng.integers(0, 114)):at + 3] = rng.integers(97, 123, 3)
            out.append(letters.astype(np.uint8).tobytes().decode())
    return list(rng.permutation(out))


def test_a_bucket_ties_together_all_similar_lines():
    lines = _drifting_lines(120)
    sets = [line_dedup.shingle_set(line.encode()) for line in lines]
    bucket, ties = line_dedup.Bucket(), []
    for i, shingles in enumerate(sets):
        ties += [(i, j) for j, in bucket.add((i,), shingles)]

    def groups(links):
        label = np.arange(len(lines))
        simhash.merge(label, *np.array(links).T)
        return list(label)

    brute = [(i, j) for i in range(len(sets)) for j in range(i) if line_dedup.similarity(sets[i], sets[j], 0.0) >= 0.8]
    assert len(ties) < len(brute) and groups(ties) == groups(brute)


def test_wide_buckets_give_the_same_lines(spark, monkeypatch):
    rows = [(i, line) for i, line in enumerate(_drifting_lines(240))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted(line_dedup.dedup_lines(docs).collect())
    monkeypatch.setattr(line_dedup, "PIECE", 2)
    assert sorted(line_dedup.dedup_lines(docs).collect()) == want


def test_network_learns_from_whole_texts(spark):
    rows = [(i, "start " * 400 + "left right " * 100) for i in range(200)] + [(1000, "left right " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert scores[1000].score > 0.8 * scores[1000].base_score


def test_leading_lines_of_a_wide_bucket_are_spread_and_all_meet(spark):
    lines = spark.range(60).select(F.lit(1).cast("long").alias("key"), F.lit(6).alias("pieces"), F.col("id").alias("doc_id"),
                                   F.lit(0).alias("line_no"))
    pieces = {}
    for r in line_dedup._paired(lines, lines.drop("pieces")).collect():
        pieces.setdefault(r.piece, set()).add(r.doc_id)
    assert max(map(len, pieces.values())) < 40
    assert len({(a, b) for ids in pieces.values() for a in ids for b in ids}) == 60 * 60
