"""Products of all pairs of items that the same users rated: a sparse item by item matrix.

A user with n ratings contributes to n * n / 2 pairs, so heavy users make most of
the work. Items are therefore numbered by popularity and cut into blocks, and each pair of
blocks is a tile. A user's ratings go to the tiles that they touch, which spreads a heavy
user over many tasks; most users only touch the few blocks of popular items, so the tiles
of these are shared by as many tasks as their ratings need. Within
a task the pairs of a tile are few enough to be added up before they are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.operators.ranking import numbered
from ratingkit.workspace import materialize

BLOCK_ITEMS = 2048
#: Pairs that one task multiplies, and ratings that it reads for them.
TASK_PAIRS = 50_000_000
TASK_RATINGS = 4_000_000


def _tiles(own: DataFrame, blocks: Column) -> DataFrame:
    """One row per user and tile that they touch, with the user's entry of ``blocks`` for each of the tile's two blocks."""
    tiles = own.select("user_id", blocks.alias("_blocks")).select("user_id", "_blocks", F.posexplode("_blocks").alias("_at", "_low"))
    tiles = tiles.select("user_id", "_low", F.explode(F.slice("_blocks", F.col("_at") + 1, F.size("_blocks"))).alias("_high"))
    return tiles.withColumns({"low": F.col("_low.block"), "high": F.col("_high.block")})


def tile_parts(own: DataFrame) -> tuple[DataFrame, int]:
    """How many parts each tile (``low``, ``high``) is cut into by user, so that a task can take each, and the number of tasks for all.

    ``own`` has each ``user_id``'s ``blocks`` with their ``entries``.
    """
    sizes = F.transform("blocks", lambda b: F.struct(b["block"].alias("block"), F.size(b["entries"]).cast("double").alias("n")))
    a, b = F.col("_low.n"), F.col("_high.n")
    load = F.sum(F.greatest(a * b / TASK_PAIRS, (a + b) / TASK_RATINGS))
    loads = materialize(_tiles(own, sizes).groupBy("low", "high").agg(load.alias("load")), "tile_loads")
    least = 2 * own.sparkSession.sparkContext.defaultParallelism
    total = loads.agg(F.sum("load")).first()[0] or 0.0
    # With little to do, all tasks still share it evenly.
    share = min(1.0, total / least) or 1.0
    return loads.select("low", "high", F.ceil(2 * F.col("load") / share).alias("parts")), max(least, math.ceil(total))


def item_products(rows: DataFrame, value: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each two items with a common user: the sum of the products of their values, and the number of users.

    ``rows`` has one row per ``user_id`` and ``item_id``, with ``value``. Returns ``item_id``
    and ``other_id`` in both orders, ``product`` and ``n_common``. Pairs of an item with itself are left out.
    """
    sizes = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    ranked = numbered(sizes, [F.desc("_n"), F.asc("item_id")], "popular_items")
    blocks = ranked.select("item_id", F.floor((F.col("rank") - 1) / block_items).cast("int").alias("block"))
    entry = F.struct("item_id", F.col(value).cast("double").alias("v"))
    own = rows.join(blocks, "item_id").repartition("user_id")
    own = own.groupBy("user_id", "block").agg(F.collect_list(entry).alias("entries"))
    own = own.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("block", "entries"))).alias("blocks"))
    own = materialize(own, "blocks_by_user")
    parts, n_tasks = tile_parts(own)
    tiles = _tiles(own, F.col("blocks")).join(F.broadcast(parts), ["low", "high"]).select(
        F.pmod(F.xxhash64("user_id"), F.col("parts")).alias("_part"),
        "low",
        "high",
        F.col("_low.entries").alias("a"),
        F.col("_high.entries").alias("b"),
    ).repartition(n_tasks, "low", "high", "_part")
    each = tiles.select("low", "high", "b", F.explode("a").alias("x")).select("low", "high", "x", F.explode("b").alias("y"))
    each = each.filter((F.col("low") < F.col("high")) | (F.col("x.item_id") < F.col("y.item_id")))
    summed = each.groupBy(F.col("x.item_id").alias("item_id"), F.col("y.item_id").alias("other_id")).agg(
        F.sum(F.col("x.v") * F.col("y.v")).alias("product"), F.count(F.lit(1)).alias("n_common")
    )
    once = materialize(summed, "item_products")
    mirrored = once.select(F.col("other_id").alias("item_id"), F.col("item_id").alias("other_id"), "product", "n_common")
    return once.unionByName(mirrored)
