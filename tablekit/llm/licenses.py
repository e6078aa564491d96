"""Find licences by canonical digest: texts that differ only in form from a known licence or notice."""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.llm.common import table

#: Known licences and notices: (identifier, text).  Copyright lines, case and punctuation do not matter.
KNOWN_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This work is licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
]
#: Full texts, from the first line that is the same in all editions to the last.
KNOWN_TEXTS += [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in sorted(
    files("tablekit.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name) if file.name.endswith(".txt")]

#: Headings under which a licence is still the whole document.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
}
#: Letters at the start of a line by which texts of several lines are looked up.
OPENING = 8

#: Every known text holds one of these, in any case; texts without them need no digest.
MARKS = ("licen", "public domain", "permission", "redistribution")

#: Spellings with one meaning, as (pattern, standard form), applied to lower-cased text.
SAME_MEANING = [
    (r"\blicen[cs](e|es|ed|ing)\b", "licens$1"),
    (r"\bsub-?licen[cs]", "sublicens"),
    (r"\bnon[- ]?infringement\b", "noninfringement"),
    (r"\bmerchantibility\b", "merchantability"),
    (r"\bcopyright (owner|holder)s?\b", "copyright holder"),
    (r"\bversion (?=\d)|\bv\.? ?(?=\d)", ""),
    (r"&", " and "),
]
COPYRIGHT_LINE = r"(?m)^\W*(copyright\s*(\(c\)|©|\d|by\b)|\(c\)|©|all rights reserved).*$"


def canonical(text: Column) -> Column:
    """Text in lower case without copyright lines and punctuation, in standard spelling; lines are kept."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    for pattern, standard in SAME_MEANING:
        out = F.regexp_replace(out, pattern, standard)
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def flat(lines: Column) -> Column:
    """Canonical text with line ends and other gaps turned into single spaces."""
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def digest(lines: Column) -> Column:
    """SHA-256 of flat canonical text."""
    return F.sha2(flat(lines), 256)


def marked(text: Column) -> Column:
    """Whether a text can be a known one at all: a cheap test that spares most texts the steps of ``canonical``."""
    tests = [F.contains(F.lower(text), F.lit(mark)) for mark in MARKS]
    return reduce(Column.__or__, tests)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """The distinct digests of known licence texts, made by the same steps as those of documents."""
    if unmarked := [t for _, t in texts if not any(mark in t.lower() for mark in MARKS)]:
        raise ValueError(f"known texts must hold one of {MARKS}: {unmarked[0][:80]!r}")
    listed = F.explode(F.array(*[F.struct(F.lit(k).alias("license"), F.lit(t).alias("text")) for k, t in texts]))
    return (
        spark.range(1).select(listed.alias("known"))
        .groupBy(digest(canonical(F.col("known.text"))).alias("digest")).agg(F.min("known.license").alias("license"))
    )


def _inside(docs: DataFrame, known: list[tuple[str, str]], whole: DataFrame) -> DataFrame:
    """(doc_id, line_no, license) of texts of several lines that start at a line of a longer (doc_id, text)."""
    known = [(k, t) for k, t in known if "\n" in t.strip()]
    if not known:
        return docs.select("doc_id", F.lit(1).alias("line_no"), F.lit("").alias("license")).limit(0)
    listed = F.explode(F.array(*[F.struct(F.lit(k).alias("license"), F.lit(t).alias("text")) for k, t in known]))
    texts = docs.sparkSession.range(1).select(listed.alias("known")).select(
        "known.license", flat(canonical(F.col("known.text"))).alias("text")).select(
        "license", F.left("text", F.lit(OPENING)).alias("opening"), F.length("text").alias("size"), F.sha2("text", 256).alias("digest"))
    rows = texts.distinct().collect()
    openings = F.array(*[F.lit(o) for o in sorted({r.opening for r in rows})])
    entire = F.array(*[F.lit(r.digest) for r in whole.select("digest").collect()])
    starts = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.array_contains(
        openings, F.left(F.ltrim(F.get("lines", i - 1)), F.lit(OPENING))))
    found = F.filter(F.array(*[F.struct(*[F.lit(r[c]).alias(c) for c in texts.columns]) for r in rows]), lambda k: (
        F.startswith(F.col("rest"), k["opening"])
        & F.substring(F.col("rest"), k["size"] + 1, F.lit(1)).isin("", " ")
        & (F.sha2(F.left(F.col("rest"), k["size"]), 256) == k["digest"])))
    return (
        docs.select("doc_id", canonical(F.col("text")).alias("text")).where(~F.array_contains(entire, digest(F.col("text"))))
        .select("doc_id", F.split("text", "\n").alias("lines"))
        .select("doc_id", "lines", F.explode(starts).alias("line_no"))
        .select("doc_id", "line_no", flat(F.array_join(F.slice("lines", F.col("line_no"), F.size("lines")), " ")).alias("rest"))
        .select("doc_id", "line_no", F.explode(found).alias("known")).select("doc_id", "line_no", "known.license")
    )


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licences that documents consist of or state: (doc_id, line_no, license), one row per text found.

    Texts of several lines are also found inside longer documents, however their lines are broken; ``line_no`` is
    then the line where they start.  A document's whole text (``line_no`` 0) and each of its lines (from 1) are looked up as entire texts, by
    the digest of their canonical form: case, punctuation, copyright lines and equivalent spellings do not
    count.  A text of one line is looked up once, as a whole.  Null and empty texts match nothing; a
    repeated input row is reported again.
    """
    known = KNOWN_TEXTS if known is None else known
    headed = [(k, f"{heading}\n{t}") for k, t in known if "\n" in t for heading in HEADINGS.get(k, ())]
    texts = known_digests(docs.sparkSession, known + headed)
    text = F.col(text_col)
    units = F.when(F.contains(text, F.lit("\n")), F.concat(F.array(text), F.split(text, "\n"))).otherwise(F.array(text))
    longer = docs.where(marked(text) & F.contains(text, F.lit("\n"))).select(F.col(id_col).alias("doc_id"), text.alias("text"))
    return (
        docs.where(marked(text))
        .select(F.col(id_col).alias("doc_id"), F.posexplode(units).alias("line_no", "unit"))
        .where(marked(F.col("unit")))
        .select("doc_id", "line_no", digest(canonical(F.col("unit"))).alias("digest"))
        .join(texts, "digest")
        .select("doc_id", "line_no", "license")
        .unionByName(_inside(longer, known, texts))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence notices in all documents."""
    return scan_licenses(table(spark, data_dir, "documents"))
