"""Compress vectors to a few bytes: each part of a vector is replaced by the number of its nearest codebook entry.

Finding the nearest entry is short-cut by a grid.  For a coarse cell of the grid, the entries that can be nearest
to some point of its box are worked out once and kept; parts that fall into the cell are compared with those only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablekit.llm.common import small_side, table
from tablekit.session import materialize

#: Parts of a vector, entries of each part's codebook, rounds of moving the entries, and steps per unit of a component.
PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Edge of a grid cell, in steps (a power of two), and the cells that a task keeps for a part before it starts afresh.
CELL_BITS, CELLS = 8, 1 << 18
#: Largest component, in steps, whose squared distances still fit into 64 bits.
LARGEST = 1 << 24
MIX = np.random.default_rng(9).integers(1, 1 << 63, 1 << 12, np.uint64) | np.uint64(1)


class CellCache:
    """For cells of one part's grid: which codebook entries can be nearest to a point in the cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.cells = np.zeros((0, self.entries.shape[1]), np.int64)
        self.open = np.zeros((0, len(self.entries)), bool)

    def possible(self, cells: np.ndarray) -> np.ndarray:
        """(cell, entry) is true unless another entry is nearer to all points of the cell's box.

        That is so if the entry's least distance to the box exceeds the other's greatest.
        """
        low = (cells << CELL_BITS)[:, None, :]
        high = low + (1 << CELL_BITS) - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= greatest.min(axis=1, keepdims=True)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """The entries each point has to be compared with, looked up by the hash of its cell."""
        cells = points >> CELL_BITS
        keys = (cells.astype(np.uint64) * MIX[np.arange(cells.shape[1]) % len(MIX)]).sum(axis=1, dtype=np.uint64)
        found, first, place = np.unique(keys, return_index=True, return_inverse=True)
        new = ~np.isin(found, self.keys)
        if new.any():
            if len(self.keys) > CELLS:
                self.clear()
                new[:] = True
            order = np.argsort(np.concatenate([self.keys, found[new]]), kind="stable")
            self.keys = np.concatenate([self.keys, found[new]])[order]
            self.cells = np.concatenate([self.cells, cells[first[new]]])[order]
            self.open = np.concatenate([self.open, self.possible(cells[first[new]])])[order]
        at = np.searchsorted(self.keys, found)[place]
        # Cells that share a hash with another one are compared with every entry.
        return self.open[at] | (self.cells[at] != cells).any(axis=1)[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry; the first of equally near ones."""
        candidates = self.candidates(points)
        best = np.full(len(points), np.iinfo(np.int64).max)
        code = np.zeros(len(points), np.int64)
        for i, entry in enumerate(self.entries):
            rows = np.flatnonzero(candidates[:, i])
            distance = ((points[rows] - entry) ** 2).sum(axis=1)
            nearer = distance < best[rows]
            best[rows[nearer]], code[rows[nearer]] = distance[nearer], i
        return code, best


def vectors_in(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The rows of a list column whose lists all have the same length."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def in_steps(vectors: DataFrame, scale: int) -> DataFrame:
    """``vector`` as whole steps; rows whose vector is null or holds null or non-finite components go."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            bad = np.r_[0, np.cumsum(~np.isfinite(values))]
            keep = lists.is_valid().to_numpy(zero_copy_only=False) & (bad[ends] == bad[ends - sizes])
            steps = np.floor(np.where(np.isfinite(values), values, 0) * scale)
            whole = np.clip(steps, -LARGEST - 1, LARGEST + 1).astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes[keep])], pa.int32()),
                                            pa.array(whole[np.repeat(keep, sizes)]))
            rest = batch.filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays([rest.column("vec_id"), rest.column("label"), kept], ["vec_id", "label", "vector"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    return vectors.mapInArrow(each, f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector array<int>")


def first_codebooks(steps: DataFrame, parts: int, entries: int) -> np.ndarray:
    """(part, entry, position): the parts of the vectors with the smallest ids."""
    ids = [r["vec_id"] for r in steps.select("vec_id").where("vec_id IS NOT NULL").distinct().orderBy("vec_id").limit(entries).collect()]
    first = steps.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    books = np.array([r["vector"] for r in first], np.int64)
    return books.reshape(len(first), parts, -1).transpose(1, 0, 2)


def moved_codebooks(steps: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of the parts that are nearest to it, rounded down; unused entries stay.

    Tasks send one sum per entry and position, so the driver only sees numbers of the codebooks' size.
    """
    parts, entries, width = books.shape

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(book) for book in books]
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = vectors_in(batch, "vector").astype(np.int64).reshape(-1, parts, width)
            for part, cache in enumerate(caches):
                code, _ = cache.nearest(points[:, part])
                counts[part] += np.bincount(code, minlength=entries)
                order = np.argsort(code, kind="stable")
                used = np.unique(code)
                if len(used):
                    sums[part, used] += np.add.reduceat(points[order, part], np.searchsorted(code[order], used), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(books.size)), pa.array(sums.ravel()),
                                          pa.array(np.repeat(counts.ravel(), width))], ["place", "total", "n"])

    totals = steps.select("vector").mapInArrow(each, "place long, total long, n long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toPandas()
    books = books.copy()
    books.reshape(-1)[totals["place"]] = totals["total"] // totals["n"]
    return books


def encode(steps: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): two hex digits per part, and the squared distance to what the code stands for."""
    parts, _, width = books.shape
    digits = np.array([f"{i:02x}" for i in range(256)])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(book) for book in books]
        for batch in batches:
            points = vectors_in(batch, "vector").astype(np.int64).reshape(-1, parts, width)
            codes, errors = zip(*[cache.nearest(points[:, part]) for part, cache in enumerate(caches)])
            text = ["".join(row) for row in digits[np.stack(codes, axis=1)]]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()),
                                              pa.array(np.sum(errors, axis=0, dtype=np.int64))], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in steps.schema.fields}
    return steps.mapInArrow(each, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for every vector, and the codebooks as (part, entry, position).

    Components are rounded down to 1/``scale``.  A codebook starts with the parts of the ``entries`` vectors of
    smallest id (of rows that share an id, the smallest vector) and is moved ``rounds`` times to the means of the
    parts nearest to its entries.  At most 256 entries fit the code's two digits.

    Vectors that are null or hold null or non-finite components are left out; those without an id start no entry.
    Repeated rows count as often as they stand and are repeated.  Vectors must share one length that ``parts``
    divides, and components must stay below 2^24 / ``scale`` so that distances are exact; otherwise a ValueError
    says so.  An empty table gives no rows and no entries.
    """
    named = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    steps = materialize(in_steps(named, scale))
    size = steps.agg(F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most"),
                     F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("largest")).first()
    if size["least"] != size["most"] or (size["most"] or 0) % parts:
        raise ValueError(f"vectors of {size['least']} to {size['most']} components cannot be cut into {parts} equal parts")
    if (size["largest"] or 0) > LARGEST:
        raise ValueError(f"components must stay below {LARGEST / scale:g}")
    books = first_codebooks(steps, parts, entries) if size["most"] else np.zeros((parts, 0, 0), np.int64)
    if not books.size:
        return steps.select("vec_id", "label", F.repeat(F.lit("00"), F.lit(parts)).alias("code"), F.lit(0).cast("long").alias("error")), books
    for _ in range(rounds):
        books = moved_codebooks(steps, books)
    return encode(steps, books), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the summed error of all vectors with the same label; no label counts as one."""
    key: Column = F.struct("label")
    sums = small_side(codes.groupBy(key.alias("of")).agg(F.sum("error").alias("label_error")))
    return codes.withColumn("of", key).join(sums, "of").drop("of")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes of all embeddings: 8 parts with 16 entries each."""
    codes, books = compress_vectors(table(spark, data_dir, "embeddings"))
    return label_errors(materialize(codes)).select("vec_id", "code", "error", "label_error",
                                                   F.lit(codebook_digest(books)).alias("codebooks_sha256"))
