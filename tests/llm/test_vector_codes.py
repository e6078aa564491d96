"""Vector codes against a plain loop over all entries, and odd rows."""

import math

import numpy as np
import pytest

from tablekit.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry, in plain Python."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    first = sorted({i: v for i, v, _ in sorted(kept, key=lambda r: r[:2], reverse=True)}.items())[:entries]
    books = [[cut(v, p) for _, v in first] for p in range(parts)]
    nearest = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in kept:
                members[nearest(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
    out = []
    for i, v, label in kept:
        found = [nearest(cut(v, p), book) for p, book in enumerate(books)]
        out.append((i, "".join(f"{c:02x}" for _, c in found), sum(d for d, _ in found), label))
    return out, books


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 0.4, (6, 8))
    made = [(i, [float(np.float32(x)) for x in centres[i % 6] + rng.normal(0, 0.1, 8)], i % 3 if i % 7 else None, "x") for i in range(300)]
    odd = [(300, None, 1, "x"), (301, [0.5] * 7 + [float("nan")], 1, "x"), (302, [0.5] * 7 + [None], 1, "x"),
           (303, [float("inf")] * 8, None, "x")]
    return made + odd + [made[5]] * 40 + [made[0]]


def test_codes_equal_those_of_a_plain_loop(spark, rows):
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=4, entries=5, rounds=3)
    expected, expected_books = brute_force(rows, 4, 5, 3)
    assert books.tolist() == expected_books
    found = [(r.vec_id, r.code, r.error, r.label_error) for r in vector_codes.label_errors(codes).collect()]
    per_label = {label: sum(e for _, _, e, other in expected if other == label) for label in (None, 0, 1, 2)}
    assert sorted(found) == sorted((i, code, error, per_label[label]) for i, code, error, label in expected)


def test_cells_never_rule_out_the_nearest_entry(monkeypatch):
    rng = np.random.default_rng(2)
    entries, points = rng.integers(-2000, 2000, (16, 4)), rng.integers(-2500, 2500, (5000, 4))
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    for bits, kept in ((5, 100), (9, 1 << 18), (12, 1 << 18)):
        monkeypatch.setattr(vector_codes, "CELL_BITS", bits)
        monkeypatch.setattr(vector_codes, "CELLS", kept)
        cache = vector_codes.CellCache(entries)
        for part in np.array_split(points, 7):
            cache.nearest(part)
        code, best = cache.nearest(points)
        assert (code == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()
    assert vector_codes.CellCache(entries).candidates(points).mean() <= 1
    monkeypatch.setattr(vector_codes, "CELL_BITS", 6)
    assert vector_codes.CellCache(entries).candidates(points).mean() < 0.5


def test_tables_that_cannot_be_coded(spark, rows):
    empty = spark.createDataFrame(rows[:0], SCHEMA)
    codes, books = vector_codes.compress_vectors(empty)
    assert codes.count() == 0 and books.size == 0
    for vectors in ([[1.0] * 8, [1.0] * 16], [[1.0] * 9], [[1e9] * 8]):
        with pytest.raises(ValueError):
            vector_codes.compress_vectors(spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA))
