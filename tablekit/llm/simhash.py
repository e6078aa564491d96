"""Near duplicates by SimHash: 64-bit fingerprints linked at a small number of differing bits.

Fingerprints that agree on two of six bit blocks - which any two within four bits do - meet in one task, where
bit planes are compared for 64 fingerprints at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.llm.common import small_side, table
from tablekit.llm.components import connected
from tablekit.session import materialize

#: Fingerprints of one bucket that a task compares at once; a larger bucket is cut into pieces of this size,
#: and every two pieces meet in a task.
PIECE = 16_384
#: Comparisons (a fingerprint with a block of 64) that are counted in one go.
AT_ONCE = 1 << 15
#: Bytes of a text that are split into words at once.
TEXT_PIECE = 1 << 20
GAP = re.compile(rb"[\x20\x09-\x0D]")
SEED = repeat(42)


def word_pieces(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in pieces, each beginning with the last ``overlap`` words before it."""
    at, before = 0, []
    while at < len(text):
        end = at + TEXT_PIECE
        if end < len(text) and (gap := GAP.search(text, end)):
            end = gap.start()
        elif end < len(text):
            end = len(text)
        words = before + text[at:end].lower().split()
        yield words
        at, before = end, words[len(words) - overlap:] if overlap < len(words) else words


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each set if over half of the hashes of the text's word shingles have it set."""
    counts, n, words = np.zeros(64, np.int64), 0, []
    for words in word_pieces(text, shingle - 1):
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, SEED)), np.uint8).reshape(-1, 8)
        n += len(hashes)
        for i in range(0, len(hashes), 4096):
            counts += np.unpackbits(hashes[i:i + 4096], axis=1).sum(axis=0, dtype=np.int64)
    if n == 0:
        return xxhash.xxh64_intdigest(b" ".join(words), 42) if words else 0
    return int.from_bytes(np.packbits(2 * counts > n).tobytes())


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) with a bit set where over half of the document's shingle hashes have it set.

    Shingles are runs of ``shingle`` words with A-Z in lower case, repeats included, joined by a space and
    hashed with XXH64 (seed 42).  A shorter text is one shingle; a text without words has fingerprint 0.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = np.fromiter((fingerprint(t or b"", shingle) for t in rows["text"]), np.uint64, len(rows))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "fingerprint": values.view(np.int64)})

    kind = docs.select(F.col(id_col).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInPandas(
        each, f"doc_id {kind}, fingerprint long")


def bucket_masks(radius: int) -> list[int]:
    """Masks of every two of radius + 2 bit blocks: two fingerprints within the radius agree under one at least."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def within(planes: np.ndarray, query: np.ndarray, block: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each (query fingerprint, block of 64): the blocks' lanes within ``radius`` bits, as (comparison, lanes).

    ``planes[bit, block]`` holds one bit of 64 fingerprints.  Differing bits are added up for all lanes at
    once in binary counters, one word per digit; comparisons whose lanes all exceed the radius are dropped
    every eight planes.
    """
    digits = radius.bit_length()
    left = np.arange(len(query))
    count = [np.zeros(len(query), np.uint64) for _ in range(digits)]
    over = np.zeros(len(query), np.uint64)
    for bit in range(64):
        carry = planes[bit][block] ^ (np.uint64(0) - ((query >> np.uint64(bit)) & np.uint64(1)))
        for digit in count:
            digit ^= carry
            carry &= ~digit
        over |= carry
        if bit % 8 == 7:
            beyond, equal = over.copy(), ~over
            for k in reversed(range(digits)):
                if radius >> k & 1:
                    equal &= count[k]
                else:
                    beyond |= equal & count[k]
                    equal &= ~count[k]
            alive = np.flatnonzero(~beyond)
            if len(alive) < len(left):
                left, query, block, over, beyond = left[alive], query[alive], block[alive], over[alive], beyond[alive]
                count = [c[alive] for c in count]
    return left, ~beyond


def merge(label: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Union-find over arrays: rows tied by a link get the smallest label that they reach."""
    while len(one):
        a, b = label[one], label[other]
        apart = a != b
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def bucket_links(buckets: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by bucket: the first row that each hangs together with inside its bucket."""
    first = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    end = np.repeat(np.r_[first[1:], len(buckets)], np.diff(np.r_[first, len(buckets)]))
    bits = np.zeros((-(-len(prints) // 64) * 64, 64), np.uint8)
    bits[: len(prints)] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    label, rows = np.arange(len(prints)), np.arange(len(prints))
    blocks = np.where(rows + 1 < end, (end - 1) // 64 - (rows + 1) // 64 + 1, 0)
    upto, done, full = np.cumsum(blocks), 0, np.uint64(0xFFFFFFFFFFFFFFFF)
    while done < len(rows):
        before = upto[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(upto, before + AT_ONCE, "right")))
        query = np.repeat(rows[done:stop], blocks[done:stop])
        block = np.arange(len(query)) - np.repeat(upto[done:stop] - blocks[done:stop] - before, blocks[done:stop])
        block += (query + 1) // 64
        left, lanes = within(planes, prints[query], block, radius)
        query, block = query[left], block[left]
        lanes &= full << np.maximum(query + 1 - 64 * block, 0).astype(np.uint64)
        lanes &= full >> np.maximum(64 * block + 64 - end[query], 0).astype(np.uint64)
        at, lane = np.nonzero(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        merge(label, query[at], 64 * block[at] + lane)
        done = stop
    return label


def _links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) that tie together what lies within the radius in each bucket; rows come sorted by bucket."""
    held: list[pd.DataFrame] = []

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = rows["bucket"].to_numpy()
        shared = np.r_[False, bucket[1:] == bucket[:-1]]
        rows = rows[shared | np.r_[shared[1:], False]]
        label = bucket_links(rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), radius)
        node = rows["node"].to_numpy()
        tied = label != np.arange(len(label))
        return pd.DataFrame({"a": node[tied], "b": node[label[tied]]})

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= 4 * PIECE:
            rows = pd.concat(held, ignore_index=True)
            last = int(rows["bucket"].searchsorted(rows["bucket"].iloc[-1]))
            held = [rows.iloc[last:]]
            if last:
                yield compare(rows.iloc[:last])
    if held and sum(map(len, held)):
        yield compare(pd.concat(held, ignore_index=True))


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: its fingerprint (16 hex digits) and the smallest id reachable by links.

    Two documents are linked when their fingerprints differ in at most ``radius`` bits.  Equal fingerprints
    are merged first.  All links count: a bucket with more than ``PIECE`` fingerprints is cut into pieces and
    every two pieces are compared, each pair in its own place.  Null texts count as empty; texts without
    words have fingerprint 0, are linked like any other.  Rows that repeat an id are taken as one document.
    An empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in bucket_masks(radius)])
    keyed = (
        nodes.select("node", "fingerprint", F.posexplode(masks).alias("way", "mask"))
        .select("node", "fingerprint", F.xxhash64("way", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))
    )
    wide = keyed.groupBy("bucket").count().where(F.col("count") > PIECE)
    piece: Column = F.pmod(F.xxhash64("fingerprint"), F.col("pieces"))
    met = (
        keyed.join(small_side(wide.select("bucket", F.ceil(F.col("count") / PIECE).alias("pieces"))), "bucket", "left")
        .withColumn("other", F.explode(F.when(F.col("pieces").isNull(), F.array(F.lit(None).cast("long")))
                                       .otherwise(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))))
        .select("node", "fingerprint", F.when(F.col("other").isNull(), F.col("bucket")).otherwise(
            F.xxhash64("bucket", F.least("other", piece), F.greatest("other", piece))).alias("bucket"))
    )
    links = met.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
        lambda batches: _links(batches, radius), "a long, b long")
    groups = nodes.join(connected(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return simhash_groups(table(spark, data_dir, "documents"))
