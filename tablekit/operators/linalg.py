"""Truncated SVD of a sparse 0/1 user-item matrix and its reconstruction error by rank.

The item factors come from a randomised decomposition: a random basis of a few more columns than factors is
multiplied by the matrix and its transpose, and made orthogonal again, until it spans the leading factors.  Tasks
work on the users' item lists and their sums are added up by blocks of items, so the driver only ever holds
matrices of items x factors and factors x factors, never items x items.

Reconstruction errors look at every cell, in blocks of bounded size; the rank-k estimate of a row x is x V_k V_k^T,
built up over k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products with the matrix, and further columns of the basis as a share of the factors and at least.
ROUNDS, SPARE_SHARE, SPARE = 8, 0.25, 20
#: Numbers in a block that a task holds at once, and items in a block of sums.
BLOCK, ITEM_BLOCK = 1 << 22, 512


def _parts(items: pd.Series, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row of consecutive parts, with (row, item) of their entries; ``width`` numbers belong to each."""
    sizes = items.map(len).to_numpy(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(items):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(np.maximum(ends - before, np.arange(len(ends)) - start + 1), BLOCK // width + 1)))
        entries = [np.asarray(x, np.int64) for x in items.iloc[start:stop]]
        yield start, stop, np.repeat(np.arange(stop - start), sizes[start:stop]), np.concatenate(entries)
        start = stop


def _sums(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Rows of ``values`` added up by group."""
    out = np.zeros((n, values.shape[1]))
    if len(groups):
        order = np.argsort(groups, kind="stable")
        found, first = np.unique(groups[order], return_index=True)
        out[found] = np.add.reduceat(values[order], first, axis=0)
    return out


def _item_sums(rows: DataFrame, n_items: int, width: int, of_entries: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """(n_items x width): what ``of_entries(row, item, rows)`` gives for the entries of each part, added up by item.

    Tasks add up their own entries; their sums meet in blocks of items.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_items, width))
        for batch in batches:
            for start, stop, row, item in _parts(batch["items"], width):
                total += _sums(of_entries(row, item, stop - start), item, n_items)
        starts = range(0, n_items, ITEM_BLOCK)
        yield pd.DataFrame({"start": starts, "block": [total[i:i + ITEM_BLOCK].tobytes() for i in starts]})

    def add(blocks: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(b) for b in blocks["block"])
        return pd.DataFrame({"start": blocks["start"].iloc[:1], "block": [total.tobytes()]})

    schema = "start long, block binary"
    blocks = rows.select("items").mapInPandas(each, schema).groupBy("start").applyInPandas(add, schema).toPandas()
    return np.concatenate([np.frombuffer(b).reshape(-1, width) for b in blocks.sort_values("start")["block"]])


def _product(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """A^T A times the basis, for the 0/1 matrix A whose rows list their items."""
    return _item_sums(rows, *basis.shape, lambda row, item, n: _sums(basis[item], row, n)[row])


def item_factors(rows: DataFrame, n_items: int, k: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values and their item factors (n_items x k) of the 0/1 matrix.

    ``rows`` has an ``items`` column of item indexes 0..n_items-1 per user.  Factors whose singular values hardly
    differ from those just beyond the k-th may mix with them.
    """
    width = min(n_items, k + max(SPARE, int(k * SPARE_SHARE)))
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_items, width)))[0]
    for _ in range(ROUNDS if width < n_items else 0):
        basis = np.linalg.qr(_product(rows, basis))[0]
    squares, turn = np.linalg.eigh(basis.T @ _product(rows, basis))
    largest = np.argsort(-squares)[:k]
    return np.sqrt(np.maximum(squares[largest], 0)), basis @ turn[:, largest]


def reconstruction_errors(rows: DataFrame, v: np.ndarray, ks: Sequence[int], n_items: int,
                          test_items: str | None = None, test_mask: np.ndarray | None = None) -> DataFrame:
    """Sum over users of |actual - round(estimate)| for every rank in ``ks``.

    Rounding is half to even.  With ``test_items`` (an array column of held-out item indexes) and ``test_mask``
    (items scored on held-out rows) it also sums the held-out errors of users whose ``_in_test`` flag is set.
    """
    ks = sorted(k for k in ks if k <= v.shape[1])
    block = min(n_items, 4096)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        errors = np.zeros((len(ks), 2))
        for batch in batches:
            for start, stop, row, item in _parts(batch["items"], max(block, v.shape[1])):
                weights = _sums(v[item], row, stop - start)
                scored = batch["_in_test"].to_numpy(bool)[start:stop] if test_items else None
                held = [np.asarray(x, np.int64) for x in batch[test_items].iloc[start:stop]] if test_items else []
                held_row, held_item = np.repeat(np.arange(len(held)), [len(x) for x in held]), np.concatenate([*held, np.zeros(0, np.int64)])
                for first in range(0, n_items, block):
                    factors = v[first:first + block]

                    def cells(r: np.ndarray, i: np.ndarray) -> np.ndarray:
                        out, here = np.zeros((stop - start, len(factors))), (i >= first) & (i < first + block)
                        out[r[here], i[here] - first] = 1
                        return out

                    actual, estimate, before = cells(row, item), np.zeros((stop - start, len(factors))), 0
                    if test_items:
                        columns = test_mask[first:first + block].astype(bool)
                        later = cells(held_row, held_item)[scored][:, columns]
                    for n, k in enumerate(ks):
                        estimate += weights[:, before:k] @ factors[:, before:k].T
                        before, rounded = k, np.rint(estimate)
                        errors[n, 0] += np.abs(actual - rounded).sum()
                        if test_items:
                            errors[n, 1] += np.abs(later - rounded[scored][:, columns]).sum()
        yield pd.DataFrame({"k": ks, "errors": errors[:, 0], "test_errors": errors[:, 1]})

    return (rows.mapInPandas(each, "k int, errors double, test_errors double")
            .groupBy("k").agg(F.sum("errors").alias("errors"), F.sum("test_errors").alias("test_errors")))


def factorize(rows: DataFrame, n_items: int, rank: int, iterations: int, ridge: float = 0.01, seed: int = 1) -> tuple[np.ndarray, list[float]]:
    """Item factors fitted to the observed cells (all 1) only, and the squared error after each iteration.

    An iteration is one pass: every user's best factors for the present item factors, then every item's best factors
    for those.  The error follows from the same sums.  ``ridge`` keeps users and items with few cells well posed.
    """
    factors = np.random.default_rng(seed).normal(0.5, 0.5, (n_items, rank))
    small, errors = ridge * np.eye(rank), []

    def solve(squares: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.linalg.solve(squares.reshape(-1, rank, rank) + small, sums[:, :, None])[:, :, 0]

    def outer(x: np.ndarray) -> np.ndarray:
        return (x[:, :, None] * x[:, None, :]).reshape(-1, rank * rank)

    for _ in range(iterations):
        def entries(row: np.ndarray, item: np.ndarray, n: int, known: np.ndarray = factors) -> np.ndarray:
            x = solve(_sums(outer(known[item]), row, n), _sums(known[item], row, n))[row]
            return np.concatenate([outer(x), x, np.ones((len(x), 1))], axis=1)

        totals = _item_sums(rows, n_items, rank * rank + rank + 1, entries)
        squares, sums, cells = np.split(totals, [rank * rank, rank * rank + rank], axis=1)
        factors = solve(squares, sums)
        fitted = np.einsum("ij,ijk,ik->", factors, squares.reshape(-1, rank, rank), factors)
        errors.append(max(0.0, float(cells.sum() - 2 * (factors * sums).sum() + fitted)))
    return factors, errors
