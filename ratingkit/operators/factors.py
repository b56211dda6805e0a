"""Item and user vectors by alternating least squares, with ratings laid out by user.

Given the items' vectors, each user's best vector follows from that user's ratings alone. Ratings
are therefore packed into one row per user once. Every round sends the items' vectors to them, works out the
users' vectors there and adds up, per item, the equations that its next vector solves. Only these sums
are shuffled: neither ratings nor user vectors move again, however many rounds it takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.operators.ranking import numbered
from ratingkit.workspace import materialize, sent

#: Ratings whose equations are worked out together.
CHUNK = 1 << 16


def _equations(vectors: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Per rating what it adds to the other side's equations: products of the vector's entries, of these with ``left``, and 1."""
    i, j = np.triu_indices(vectors.shape[1])
    return np.concatenate([vectors[:, i] * vectors[:, j], vectors * left[:, None], np.ones((len(left), 1), vectors.dtype)], axis=1)


def _solved(sums: np.ndarray, rank: int, penalty: float) -> np.ndarray:
    """The vectors with the least squared error and, for each of their ratings, ``penalty`` times their squared length."""
    i, j = np.triu_indices(rank)
    square = np.empty((len(sums), rank, rank))
    square[:, i, j] = square[:, j, i] = sums[:, : len(i)]
    square[:, range(rank), range(rank)] += penalty * sums[:, -1:]
    return np.linalg.solve(square, sums[:, len(i) : -1, None].astype(float))[:, :, 0].astype(np.float32)


def _users(batch: pa.RecordBatch, items: np.ndarray, penalty: float) -> Iterator[tuple[np.ndarray, ...]]:
    """For some users at a time: each rating's item, what is left of it and its user's place among the users' vectors, and these."""
    column = batch.column("rated")
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    place, left = (column.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("place", "left"))
    ends = np.cumsum(size)
    first = 0
    while first < len(size):
        begin = ends[first] - size[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + CHUNK, "right")))
        part = slice(begin, ends[last - 1])
        sums = np.add.reduceat(_equations(items[place[part]], left[part]), ends[first:last] - size[first:last] - begin, axis=0)
        yield place[part], left[part], np.repeat(np.arange(last - first), size[first:last]), _solved(sums, items.shape[1], penalty)
        first = last


def alternating_least_squares(rows: DataFrame, rank: int, penalty: float, rounds: int, seed: int = 7) -> DataFrame:
    """Vectors of ``rank`` numbers whose dot products come close to ``left``.

    ``rows`` needs ``item_id``, ``user_id`` and ``left``. Returns ``side`` (the name of the key column), ``key``
    and ``vector``. A vector's penalty grows with its number of ratings.
    """
    spark = rows.sparkSession
    known = rows.select("item_id").distinct().dropna()
    index = materialize(numbered(known, [F.asc("item_id")], "numbered_items"), "item_places")
    rated = F.struct((F.col("rank") - 1).cast("int").alias("place"), "left")
    coded = rows.select("user_id", "item_id", F.col("left").cast("float").alias("left")).dropna().repartition("user_id")
    by_user = coded.join(sent(index), "item_id").groupBy("user_id").agg(F.collect_list(rated).alias("rated"))
    users = materialize(by_user, "left_by_user")
    n_items, width = index.count(), rank * (rank + 1) // 2 + rank + 1
    columns = [f"s{k}" for k in range(width)]

    def next_items(items: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(items)

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n_items, width), np.float32)
            for batch in batches:
                for place, left, owner, vectors in _users(batch, shared.value, penalty):
                    order = np.argsort(place, kind="stable")
                    touched, at = np.unique(place[order], return_index=True)
                    total[touched] += np.add.reduceat(_equations(vectors[owner[order]], left[order]), at, axis=0)
            touched = np.flatnonzero(total[:, -1])
            for some in np.array_split(touched, len(touched) // CHUNK + 1):
                yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *map(pa.array, total[some].T)], ["place", *columns])

        def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = np.stack([batch.column(c).to_numpy() for c in columns], axis=1)
                vectors = _solved(sums, rank, penalty)
                yield pa.RecordBatch.from_arrays([batch.column("place"), *map(pa.array, vectors.T)], ["place", *columns[:rank]])

        # Every task sends sums for nearly all items, so there are no more tasks than can run at once.
        parts = users.select("rated").coalesce(spark.sparkContext.defaultParallelism).mapInArrow(partial, ", ".join(["place int", *(f"{c} float" for c in columns)]))
        sums = parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in columns])
        found = sums.mapInArrow(solved, ", ".join(["place int", *(f"{c} float" for c in columns[:rank])])).toArrow()
        shared.unpersist()
        items = np.zeros((n_items, rank), np.float32)
        items[found["place"].to_numpy()] = np.stack([found[c].to_numpy() for c in columns[:rank]], axis=1)
        return items

    items = np.random.default_rng(seed).normal(size=(n_items, rank)).astype(np.float32)
    items /= np.linalg.norm(items, axis=1, keepdims=True)
    for _ in range(rounds):
        items = next_items(items)
    final = spark.sparkContext.broadcast(items)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.concatenate([v for *_, v in _users(batch, final.value, penalty)] or [np.zeros((0, rank), np.float32)])
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), _lists(vectors)], ["key", "vector"])

    of_users = users.mapInArrow(own, "key long, vector array<float>").select(F.lit("user_id").alias("side"), "key", "vector")
    table = spark.createDataFrame(pa.table({"rank": np.arange(1, n_items + 1), "vector": _lists(items)}))
    of_items = table.join(index, "rank").select(F.lit("item_id").alias("side"), F.col("item_id").alias("key"), "vector")
    return of_items.unionByName(of_users)


def _lists(vectors: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(vectors.ravel()))
