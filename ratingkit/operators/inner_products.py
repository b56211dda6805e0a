"""Exact search for the items with the greatest inner products, skipping those that cannot be among them.

An inner product is at most the product of both vectors' lengths. Items are laid out in tiles, the
most promising first, and a tile is only multiplied for the queries that its longest vector could still serve.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.operators.ranking import numbered
from ratingkit.workspace import materialize

#: Items sent to the tasks at once: about 40 MB with vectors of 8 numbers.
BLOCK_ITEMS = 500_000
TILE_ITEMS = 256
#: Queries multiplied at once.
BATCH_QUERIES = 1024
STEP = 1e-9
_BEST = "array<struct<item_id: bigint, score: double>>"


def _steps(scores: np.ndarray) -> np.ndarray:
    """Whole numbers of steps, as :func:`ratingkit.operators.ranking.near` counts them."""
    return np.floor(scores / STEP + 0.37)


class _Tiles:
    """A block of items in tiles, with the greatest offset and vector length of each."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, vectors: np.ndarray):
        self.ids, self.offsets, self.vectors = ids, offsets, vectors
        self.by_id = np.argsort(ids)
        self.starts = np.arange(0, len(ids), TILE_ITEMS)
        self.top_offset = np.maximum.reduceat(offsets, self.starts)
        self.top_length = np.maximum.reduceat(np.linalg.norm(vectors, axis=1), self.starts)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where each id stands in this block, or -1."""
        at = self.by_id[np.minimum(np.searchsorted(self.ids, ids, sorter=self.by_id), len(self.ids) - 1)]
        return np.where(self.ids[at] == ids, at, -1)

    def search(self, queries: np.ndarray, owners: np.ndarray, excluded: np.ndarray, best: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Improve the scores ``best`` and items ``found`` of each query; returns how many items each was compared with.

        Query ``owners[i]`` must not get item ``excluded[i]``.
        """
        k, lengths = best.shape[1], np.linalg.norm(queries, axis=1)
        place = self.places(excluded)
        order = np.argsort(place, kind="stable")
        place, owners = place[order], owners[order]
        compared, row = np.zeros(len(queries), np.int64), np.full(len(queries), -1)
        for start, offset, length in zip(self.starts.tolist(), self.top_offset, self.top_length, strict=True):
            active = np.flatnonzero(offset + lengths * length + 2 * STEP >= best[:, -1])
            if not len(active):
                continue
            stop = min(start + TILE_ITEMS, len(self.ids))
            scores = self.offsets[start:stop] + queries[active] @ self.vectors[start:stop].T
            compared[active] += stop - start
            row[:] = -1
            row[active] = np.arange(len(active))
            low, high = np.searchsorted(place, [start, stop])
            at = row[owners[low:high]]
            scores[at[at >= 0], place[low:high][at >= 0] - start] = -np.inf
            # A list only changes where the tile has something as good as its last item.
            better = scores.max(axis=1) + 2 * STEP >= best[active, -1]
            active, scores = active[better], scores[better]
            if not len(active):
                continue
            scores = np.hstack([best[active], scores])
            ids = np.hstack([found[active], np.broadcast_to(self.ids[start:stop], (len(active), stop - start))])
            least = np.partition(scores, -k, axis=1)[:, -k]
            r, c = np.nonzero(scores >= least[:, None] - 2 * STEP)
            order = np.lexsort((ids[r, c], -_steps(scores[r, c]), r))
            r, c = r[order], c[order]
            first = np.searchsorted(r, np.arange(len(active)))[:, None] + np.arange(k)
            best[active], found[active] = scores[r[first], c[first]], ids[r[first], c[first]]
        return compared


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def best_products(queries: DataFrame, key: str, items: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each query the ``k`` items with the greatest ``offset`` plus inner product of both vectors.

    ``queries`` has ``key``, ``vector`` and ``excluded``, the ids of items not to be listed (null: none);
    ``items`` has a unique ``item_id``, ``offset`` and ``vector``. All vectors have one length and
    no nulls. Returns ``key``, ``vector``, ``best`` (``item_id`` and ``score``, the greatest first; scores within 1e-9
    are ordered by ``item_id``; fewer than ``k`` where no more items are left) and ``n_compared``,
    the number of items whose product was worked out.

    Items go to the tasks in blocks of ``block_items``. After each block the
    lists found so far are written, and the next block only has to beat them.
    """
    queries = queries.select(key, F.col("vector").cast("array<double>").alias("vector"), F.col("excluded").cast("array<bigint>").alias("excluded"))
    state = queries.withColumns({"best": F.array().cast(_BEST), "n_compared": F.lit(0).cast("bigint")})
    length = lambda c: F.sqrt(F.aggregate(c, F.lit(0.0), lambda total, x: total + x * x))
    typical = queries.agg(F.avg(length(F.col("vector")))).first()[0] or 0.0
    items = items.select("item_id", F.col("offset").cast("double").alias("offset"), F.col("vector").cast("array<double>").alias("vector"))
    promise = F.col("offset") + F.lit(typical) * length(F.col("vector"))
    ranked = materialize(numbered(items.withColumn("_promise", promise), [F.desc("_promise"), F.asc("item_id")], "promising_items"), "item_vectors")
    n_blocks = math.ceil(ranked.count() / block_items)
    for block in range(n_blocks):
        own = ranked.filter((F.col("rank") > block * block_items) & (F.col("rank") <= (block + 1) * block_items))
        held = own.orderBy("rank").select("item_id", "offset", "vector").toArrow().combine_chunks()
        ids, offsets = held["item_id"].to_numpy(), held["offset"].to_numpy()
        width = len(held["vector"][0])
        vectors = _matrix(held["vector"].combine_chunks(), width)
        shared = queries.sparkSession.sparkContext.broadcast((ids, offsets, vectors))

        def search(batches: Iterator[pa.RecordBatch], shared=shared, width=width) -> Iterator[pa.RecordBatch]:
            tiles = _Tiles(*shared.value)
            for whole in batches:
                for at in range(0, whole.num_rows, BATCH_QUERIES):
                    yield _searched(tiles, whole.slice(at, BATCH_QUERIES), width, k)

        state = state.mapInArrow(search, state.schema)
        if block + 1 < n_blocks:
            state = materialize(state, "best_products")
    return state.select(key, "vector", "best", "n_compared")


def _searched(tiles: _Tiles, batch: pa.RecordBatch, width: int, k: int) -> pa.RecordBatch:
    """A batch of queries with their lists brought up to date."""
    n = batch.num_rows
    owners, excluded = _flat(batch["excluded"])
    owner, earlier = _flat(batch["best"])
    best, found = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    best[owner, place] = earlier.field("score").to_numpy(zero_copy_only=False)
    found[owner, place] = earlier.field("item_id").to_numpy(zero_copy_only=False)
    compared = tiles.search(_matrix(batch["vector"], width), owners, excluded.to_numpy(zero_copy_only=False), best, found)
    real = best > -np.inf
    kind = batch.schema.field("best").type
    pairs = pa.StructArray.from_arrays([pa.array(found[real]), pa.array(best[real])], fields=list(kind.value_type))
    ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pairs, type=kind)
    total = pa.array(batch["n_compared"].to_numpy(zero_copy_only=False) + compared)
    return pa.RecordBatch.from_arrays([batch.column(0), batch["vector"], batch["excluded"], lists, total], schema=batch.schema)


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """All entries of a column of lists, and the row that each belongs to."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()
