"""Near-duplicate lines: MinHash signatures, banding, exact Jaccard verification, one line kept per component."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.llm.common import small_side, table
from tablekit.llm.components import connected
from tablekit.session import materialize

#: Characters of a shingle, as UTF-8 bytes of the text in lower case (A-Z).
SHINGLE = 8
SIMILARITY = 0.8
#: Two lines with a similarity of 0.8 share one of 12 bands of 4 minima with a chance of 99.8 %.
BANDS, ROWS = 12, 4
FACTORS = np.random.default_rng(5).integers(1 << 20, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
#: Bytes of lines that are hashed at once.
AT_ONCE = 1 << 16
#: Lines of a bucket that one task compares at once, and their bytes.
PIECE, PIECE_BYTES = 2_000, 16 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def signatures(lines: list[bytes]) -> np.ndarray:
    """Band keys (lines x bands) of non-empty lines, from the minima of their hashed shingles."""
    keys = np.empty((len(lines), BANDS), np.uint64)
    sizes = np.array([max(len(line), SHINGLE) for line in lines])
    first, ends = 0, np.cumsum(sizes)
    while first < len(lines):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + AT_ONCE, "right")))
        text = b"".join(line.ljust(SHINGLE, b"\0") for line in lines[first:last]) + b"\0" * SHINGLE
        shingles = np.ndarray(len(text) - SHINGLE, "<u8", text, strides=(1,)) * MIX
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        stop = np.cumsum(sizes[first:last])
        edges = np.stack([stop - sizes[first:last], stop - SHINGLE + 1], axis=1).ravel()
        minima = np.stack([np.minimum.reduceat(hashes * f, edges)[::2] for f in FACTORS], axis=1).astype(np.uint64)
        band = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(last - first, 0)
        for row in range(ROWS):
            band = (band ^ minima[:, row::ROWS]) * MIX
            band ^= band >> np.uint64(29)
        keys[first:last] = band
        first = last
    return keys


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        places, lines = [], []
        for doc_id, text in docs.itertuples(index=False):
            for line_no, line in enumerate((text or b"").split(b"\n")):
                if line.strip():
                    places.append((doc_id, line_no, hashlib.blake2b(line, digest_size=16).digest(), len(line)))
                    lines.append(line.lower())
        out = pd.DataFrame(places, columns=["doc_id", "line_no", "digest", "size"])
        out["keys"] = pd.Series(list(signatures(lines).view(np.int64)), dtype=object)
        yield out


def shingle_set(line: bytes) -> np.ndarray:
    """The distinct shingles of a line, each of its eight bytes as a number, in order."""
    text = line.lower().ljust(SHINGLE, b"\0")
    return np.unique(np.ndarray(len(text) - SHINGLE + 1, "<u8", text, strides=(1,)))


def similarity(one: np.ndarray, other: np.ndarray, least: float) -> float:
    """The exact Jaccard similarity of two shingle sets, or 0 where their sizes rule out ``least``."""
    if min(len(one), len(other)) < least * max(len(one), len(other)):
        return 0.0
    both = np.sort(np.concatenate([one, other]))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared / (len(one) + len(other) - shared)


class Bucket:
    """The lines of a bucket so far, each under a leading line that it is like.

    Jaccard distance is a metric, so a line can only be like one that follows a leading line if it is within twice
    the distance of that leading line.  Only such followers are compared, and only until groups hang together.
    """

    def __init__(self) -> None:
        self.members: list[list[tuple[tuple, np.ndarray]]] = []  # of each group, its leading line first
        self.tied: list[int] = []  # for each group, an earlier one that it hangs together with, or itself

    def top(self, group: int) -> int:
        while self.tied[group] != group:
            group = self.tied[group]
        return group

    def add(self, place: tuple, shingles: np.ndarray) -> list[tuple]:
        """Take in a line; return places of similar lines, at least one of each set of groups that it ties together."""
        own, like, between = None, [], []
        far = 2 * SIMILARITY - 1 - 1e-9
        for group, (leading, *_) in enumerate(self.members):
            close = similarity(shingles, leading[1], far)
            if close >= SIMILARITY:
                like.append(leading[0])
                own = self.join(own, group)
            elif close >= far:
                between.append(group)
        for group in between:
            if own is None or self.top(own) != self.top(group):
                for other, theirs in self.members[group][1:]:
                    if similarity(shingles, theirs, SIMILARITY) >= SIMILARITY:
                        like.append(other)
                        if own is None:
                            own = self.lead(place, shingles)
                        self.join(own, group)
                        break
        if own is None:
            self.lead(place, shingles)
        elif self.members[own][0][0] != place:
            self.members[own].append((place, shingles))
        return like

    def lead(self, place: tuple, shingles: np.ndarray) -> int:
        self.members.append([(place, shingles)])
        self.tied.append(len(self.tied))
        return len(self.tied) - 1

    def join(self, own: int | None, group: int) -> int:
        if own is None:
            return group
        one, other = sorted((self.top(own), self.top(group)))
        self.tied[other] = one
        return own


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that tie together the similar lines of each bucket, and a row without ``b`` for each leading line.

    Rows come sorted by bucket.
    """
    at, bucket = None, Bucket()
    for batch in batches:
        rows = []
        for key, piece, doc_id, line_no, line in batch.itertuples(index=False):
            if (key, piece) != at:
                at, bucket = (key, piece), Bucket()
            groups = len(bucket.members)
            rows += [(key, doc_id, line_no, *place) for place in bucket.add((doc_id, line_no), shingle_set(line))]
            if len(bucket.members) > groups:
                rows.append((key, doc_id, line_no, None, None))
        out = pd.DataFrame(rows, columns=["key", "a_id", "a_no", "b_id", "b_no"])
        yield out.astype({"b_no": "Int32"} | ({"b_id": "Int64"} if batch["doc_id"].dtype.kind == "i" else {}))


def _pairs(found: DataFrame) -> DataFrame:
    return found.where("b_no IS NOT NULL").select(*[
        F.struct(F.col(f"{side}_id").alias("doc_id"), F.col(f"{side}_no").alias("line_no")).alias(side) for side in "ab"])


def _paired(rows: DataFrame, leading: DataFrame) -> DataFrame:
    """Leading lines (key, doc_id, line_no) of wide buckets, dealt so that any two of a bucket meet in some piece.

    They get as many parts as their share of the bucket's ``rows`` (key, pieces) needs, and a piece for each two parts.
    """
    lines = rows.groupBy("key").agg(F.max("pieces").alias("pieces"), F.count(F.lit(1)).alias("n"))
    parts = F.ceil(F.col("pieces") * F.col("count") / F.col("n")).cast("int")
    dealt = small_side(leading.groupBy("key").count().join(lines, "key").select("key", parts.alias("parts")))
    own = F.pmod(F.xxhash64("line_no", "doc_id"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(own, j) * F.col("parts") + F.greatest(own, j))
    return leading.join(dealt, "key").select("key", "doc_id", "line_no", F.explode(pairs).alias("piece"))


def _outsiders(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of (key, pieces, doc_id, line_no), dealt so that lines outside their bucket's largest group meet all others.

    Each bucket is a grid of its own pieces by pieces of its outsiders; buckets that hang together as a whole go.
    """
    place = F.struct("doc_id", "line_no")
    groups = connected(links).withColumnRenamed("node", "place")
    grouped = materialize(rows.withColumn("place", place).join(groups, "place", "left")
                          .withColumn("group", F.coalesce("component", "place")).drop("place", "component"))
    largest = grouped.groupBy("key", "group").count().groupBy("key").agg(
        F.max(F.struct("count", "group")).alias("most"), F.sum("count").alias("n")).where("n > most.count")
    pieces = F.ceil((F.col("n") - F.col("most.count")) / PIECE).cast("int")
    apart = small_side(largest.select("key", F.col("most.group").alias("main"), pieces.alias("across")))
    mixed = F.xxhash64("doc_id", "line_no")
    own, other = F.pmod(mixed, F.col("pieces")), F.pmod(mixed, F.col("across"))
    row = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda j: own * F.col("across") + j)
    column = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda i: i * F.col("across") + other)
    return (
        grouped.join(apart, "key")
        .select("key", "doc_id", "line_no", F.explode(
            F.when(F.col("group") == F.col("main"), row).otherwise(F.array_union(row, column))).alias("piece"))
    )


def _links(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of places that tie together all similar lines that share a band.

    Buckets of more than ``PIECE`` lines are compared in pieces first, then the leading lines of all pieces with each other, and last
    every line that is still outside its bucket's largest group with all other lines of the bucket.  Of buckets with the
    same lines, as similar lines share several, one is compared.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = lines.select("place.*", "size", F.explode("keys").alias("key"))
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "doc_id", "line_no")).alias(f"members_{seed}") for seed in (1, 2)]
    buckets = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.sum("size").alias("size"), *members)
    pieces = F.ceil(F.greatest(F.col("count") / PIECE, F.col("size") / PIECE_BYTES)).cast("int")
    shared = small_side(buckets.where("count > 1").groupBy("members_1", "members_2", "count", "size")
                        .agg(F.min("key").alias("key")).select("key", pieces.alias("pieces")))
    met = materialize(keyed.drop("size").join(shared, "key"))
    texts = materialize(
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .join(small_side(met.select("doc_id", "line_no").distinct()), ["doc_id", "line_no"])
        .dropDuplicates(["doc_id", "line_no"]).withColumn("line", F.col("line").cast("binary")))

    def compared(rows: DataFrame) -> DataFrame:
        return materialize(
            rows.join(texts, ["doc_id", "line_no"]).select("key", "piece", "doc_id", "line_no", "line")
            .repartition("key", "piece").sortWithinPartitions("key", "piece", "doc_id", "line_no")
            .mapInPandas(_compare, f"key long, a_id {kind}, a_no int, b_id {kind}, b_no int"))

    first = compared(met.withColumn("piece", F.pmod(F.xxhash64("doc_id", "line_no"), F.col("pieces"))))
    wide = met.where("pieces > 1")
    if wide.isEmpty():
        return _pairs(first)
    in_wide = first.join(small_side(wide.select("key").distinct()), "key")
    second = compared(_paired(wide, in_wide.where("b_no IS NULL").select(
        "key", F.col("a_id").alias("doc_id"), F.col("a_no").alias("line_no"))))
    third = compared(_outsiders(wide, _pairs(in_wide).unionByName(_pairs(second))))
    return _pairs(first).unionByName(_pairs(second)).unionByName(_pairs(third))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each group of equal or similar lines kept in one place: its first by id and line.

    Lines are similar at a Jaccard similarity of 0.8 or more over shingles of eight characters, and groups hang
    together by such pairs.  Blank lines stay.  All columns of ``docs`` are returned, with the shorter text in ``text_col``; a document may end up with an empty text, and a null text stays null.  Rows that repeat an id
    lose the same lines.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = texts.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        _signed, f"doc_id {kind}, line_no int, digest binary, size long, keys array<long>")
    lines = materialize(signed.groupBy("digest").agg(F.min(F.struct("doc_id", "line_no", "size", "keys")).alias("first")).select(
        F.struct("first.doc_id", "first.line_no").alias("place"), "first.size", "first.keys"))
    groups = connected(_links(lines, texts)).where("node > component").select(F.col("node").alias("place"))
    kept = lines.select("place").join(groups, "place", "left_anti").groupBy(F.col("place.doc_id").alias("id")).agg(
        F.collect_set("place.line_no").alias("kept"))
    split = F.split(F.col(text_col), "\n")
    blank = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.trim(F.translate(F.get("lines", i), "\t\r\x0b\x0c", "")) == "")
    places = F.array_sort(F.array_union(F.coalesce("kept", F.array().cast("array<int>")), blank))
    return (
        docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), split.alias("lines"))
        .join(kept, "id", "left")
        .select("row", F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n").alias("text"))
        .select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
    )


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that stand, alike or nearly so, in an earlier place."""
    return dedup_lines(table(spark, data_dir, "documents"))
