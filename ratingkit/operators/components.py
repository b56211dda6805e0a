"""Principal components of a sparse table with one row per user and one column per item.

The table is never filled or centred. Its covariance is applied to a few directions
at a time: the sparse products of item pairs, which don't grow with the users, less
what the columns' means add. Repeating that turns the directions towards the
components (block subspace iteration); only small square matrices reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.workspace import materialize

#: Directions carried beside those asked for; more of them make fewer rounds.
EXTRA = 10
#: The iteration ends when no variance asked for changes by more, relative to its size.
TOLERANCE = 1e-4
MAX_ROUNDS = 100
#: Keeps directions without any variance alive, relative to the variance of all items.
SHIFT = 1e-6


def _combined(table: DataFrame, columns: list[str], weights: np.ndarray, names: list[str], kept: list[str]) -> DataFrame:
    """``table`` with only the columns ``kept`` and, as ``names``, the weighted sums of ``columns``."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.stack([batch.column(c).to_numpy() for c in columns], axis=1) @ weights
            arrays = [*(batch.column(c) for c in kept), *(pa.array(s) for s in sums.T)]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, *names])

    types = dict(table.dtypes)
    schema = ", ".join([*(f"{c} {types[c]}" for c in kept), *(f"{c} double" for c in names)])
    return table.select(*kept, *columns).mapInArrow(combine, schema)


def _inner_products(table: DataFrame, left: list[str], right: list[str]) -> np.ndarray:
    """Products of each ``left`` column with each ``right`` one, summed over all rows."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(left), len(right)))
        for batch in batches:
            a, b = (np.stack([batch.column(c).to_numpy() for c in names]) for names in (left, right))
            total += a @ b.T
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    rows = table.select(*dict.fromkeys(left + right)).mapInArrow(summed, "sums array<double>").collect()  # one small matrix per task
    return np.sum([r["sums"] for r in rows], axis=0).reshape(len(left), len(right))


def principal_components(items: DataFrame, products: DataFrame, n_rows: int, k: int = 10) -> DataFrame:
    """The ``k`` directions in which the rows vary most, or as many as there are items.

    ``items`` has each column's ``item_id``, ``total`` and sum of ``squares``; ``products`` the sums
    of products of different columns (``item_id``, ``other_id``, ``product``), both ways round;
    ``n_rows`` counts all rows. Returns ``component`` (from 1), ``item_id``, ``loading`` and ``variance``.
    """
    n_items = items.count()
    size = min(k + EXTRA, n_items)
    k = min(k, n_items)
    if not k:
        return items.select(F.lit(0).alias("component"), "item_id", *[F.lit(0.0).alias(c) for c in ("loading", "variance")])
    v, w = [f"v{i}" for i in range(size)], [f"w{i}" for i in range(size)]
    squares = items.select("item_id", F.col("item_id").alias("other_id"), F.col("squares").alias("product"))
    cells = products.select("item_id", "other_id", "product").unionByName(squares)
    means = items.select("item_id", (F.col("total") / n_rows).alias("mean"))
    start = [(F.pmod(F.xxhash64("item_id", F.lit(i)), F.lit(2001)) / 1000 - 1).alias(c) for i, c in enumerate(v)]
    table = materialize(means.select("item_id", "mean", *start), "directions")
    squared = items.agg(F.sum("squares")).first()[0]
    shift = SHIFT * squared / max(n_rows - 1, 1) or 1.0
    before, shares = np.full(k, np.inf), _inner_products(table, ["mean"], v)[0]
    for _ in range(MAX_ROUNDS):
        directions = table.select(F.col("item_id").alias("other_id"), *v)
        applied = cells.join(directions, "other_id").groupBy("item_id").agg(*[F.sum(F.col("product") * F.col(a)).alias(b) for a, b in zip(v, w, strict=True)])
        centred = [((F.col(b) - F.lit(n_rows * float(s)) * F.col("mean")) / max(n_rows - 1, 1)).alias(b) for b, s in zip(w, shares, strict=True)]
        both = materialize(table.join(applied, "item_id").select("item_id", "mean", *v, *centred), "directions")
        inner = _inner_products(both, [*v, "mean"], v + w)
        variances, mix = _ritz(inner[:size, :size], inner[:size, size:])
        if np.all(np.abs(variances[:k] - before) <= TOLERANCE * np.maximum(variances[:k], shift)):
            break
        before = variances[:k]
        # Equally long directions next time: each is about as much longer as its variance says.
        scaled = mix / (np.maximum(variances, 0) + shift)
        turned = np.concatenate([shift * scaled, scaled])
        table, shares = materialize(_combined(both, v + w, turned, v, ["item_id", "mean"]), "directions"), inner[size] @ turned
    loadings = _combined(both, v, mix[:, :k], v[:k], ["item_id"])
    entries = [F.struct(F.lit(i + 1).alias("component"), F.col(v[i]).alias("loading"), F.lit(float(variances[i])).alias("variance")) for i in range(k)]
    return loadings.select("item_id", F.inline(F.array(*entries))).select("component", "item_id", "loading", "variance")


def _ritz(gram: np.ndarray, applied: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, greatest first, and the combinations of the directions that have them, at right angles to each other."""
    lower = np.linalg.cholesky((gram + gram.T) / 2)
    inverse = np.linalg.inv(lower)
    inside = inverse @ ((applied + applied.T) / 2) @ inverse.T
    values, vectors = np.linalg.eigh(inside)
    return values[::-1], (inverse.T @ vectors)[:, ::-1]
