"""Pack documents into shards of equal size without splitting groups of equal texts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.words import mix
from ratingkit.workspace import materialize

#: Groups smaller than a shard divided by this are packed in bundles of about that size.
PIECES = 1000
CELL_ROWS = 1_000_000


class Rooms:
    """Bins in a balanced search tree (a treap) ordered by the room that is left in them."""

    def __init__(self):
        self._root = None

    def add(self, room: int, bin_: int) -> None:
        rank = int(mix(np.array([bin_ + 1], np.uint64))[0])
        below, above = _split(self._root, (room, bin_))
        self._root = _merge(_merge(below, [rank, (room, bin_), None, None]), above)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the room and the bin with the least room for ``size``, or None."""
        below, above = _split(self._root, (size, -1))
        key = _end(above, 2)
        self._root = _merge(below, above)
        return self._remove(key) if key else None

    def take_emptiest(self) -> tuple[int, int]:
        return self._remove(_end(self._root, 3))

    def _remove(self, key: tuple[int, int]) -> tuple[int, int]:
        below, above = _split(self._root, key)
        _, above = _split(above, (key[0], key[1] + 1))
        self._root = _merge(below, above)
        return key


def _end(node: list | None, side: int) -> tuple[int, int] | None:
    """The smallest (side 2) or largest (side 3) key below a node: [rank, key, smaller, larger]."""
    while node and node[side]:
        node = node[side]
    return node and node[1]


def _split(node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
    if node is None:
        return None, None
    if node[1] < key:
        node[3], above = _split(node[3], key)
        return node, above
    below, node[2] = _split(node[2], key)
    return below, node


def _merge(a: list | None, b: list | None) -> list | None:
    if a is None or b is None:
        return a or b
    if a[0] > b[0]:
        a[3] = _merge(a[3], b)
        return a
    b[2] = _merge(a, b[2])
    return b


def best_fit(sizes: list[int], capacity: int, bins: int | None = None) -> list[int]:
    """Bin of each item: largest first, each into the bin with the least room that still holds it.

    ``bins`` fixes their number; what fits nowhere then goes where most room is
    left. Otherwise it opens a new bin.
    """
    rooms, opened, out = Rooms(), bins or 0, [0] * len(sizes)
    for b in range(opened):
        rooms.add(capacity, b)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = rooms.take(sizes[i])
        if found is None and bins:
            found = rooms.take_emptiest()
        elif found is None:
            found, opened = (capacity, opened), opened + 1
        out[i] = found[1]
        rooms.add(found[0] - sizes[i], found[1])
    return out


def even_capacity(sizes: list[int], bins: int) -> int:
    """The least capacity of ``bins`` equal bins, leaving out items larger than that, which get their own."""
    total = sum(sizes)
    for size in sorted(sizes, reverse=True):
        if bins == 1 or size * bins <= total:
            break
        total, bins = total - size, bins - 1
    return math.ceil(total / bins)


def pack(docs: DataFrame, shards: int | None = None, capacity: int | None = None, shards_per_lot: int = 64) -> DataFrame:
    """Put every document into a shard, all with equal texts into the same one.

    Give either ``shards``, to get that many of nearly equal size, or
    ``capacity`` in bytes, to get as few as best fit needs. Returns one row per
    input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard`` and ``slot``, which counts the rows of a shard from
    0 without gaps. A null text counts as empty. A group larger than a shard is
    not split: it gets one of its own. ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored.

    Groups enter best fit by decreasing size, the many small ones in bundles of
    at most about a thousandth of a shard. So one task packs a bounded number of
    pieces; with ``capacity``, lots of ``shards_per_lot`` are packed side by side.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", (F.octet_length("text") + 8).cast("long").alias("size"), F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("text_hash")
    )
    rows = materialize(rows, "sizes")
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    lots = 1 if shards else max(1, math.ceil(total / (capacity * shards_per_lot)))
    bundles = PIECES * (shards or shards_per_lot)
    small = max(1, total // (lots * bundles))

    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    piece = F.when(F.col("size") >= small, F.col("text_hash")).otherwise(F.pmod(F.xxhash64("text_hash"), F.lit(lots * bundles)))
    groups = groups.select("text_hash", "size", piece.alias("piece"), (F.col("size") >= small).alias("alone"))
    groups = materialize(groups.withColumn("lot", F.pmod("piece", F.lit(lots)).cast("int")), "groups")

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("piece", "ascending"), ("alone", "ascending")])
        sizes = table["size"].to_pylist()
        bins = best_fit(sizes, capacity or even_capacity(sizes, shards), shards)
        return table.select(["lot", "piece", "alone"]).append_column("bin", pa.array(bins, pa.int32()))

    pieces = groups.groupBy("lot", "piece", "alone").agg(F.sum("size").alias("size"))
    pieces = materialize(pieces.groupBy("lot").applyInArrow(packed, "lot int, piece long, alone boolean, bin int"), "pieces")
    before = Window.orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    used = pieces.groupBy("lot").agg((F.max("bin") + 1).alias("bins"))
    used = used.select("lot", F.coalesce(F.sum("bins").over(before), F.lit(0)).alias("first"))
    pieces = pieces.join(used, "lot").select("piece", "alone", (F.col("first") + F.col("bin")).cast("int").alias("shard"))
    placed = rows.join(groups.select("text_hash", "piece", "alone").join(pieces, ["piece", "alone"]), "text_hash")
    return _with_slots(placed.select("doc_id", "size", "text_crc32", "shard"), n_rows)


def _with_slots(rows: DataFrame, n_rows: int) -> DataFrame:
    """Number the rows of each shard, in cells of about a million that are numbered side by side."""
    cells = max(1, math.ceil(n_rows / CELL_ROWS))
    rows = materialize(rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(cells)).cast("int")), "placed")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("shard", "cell").count()
    sizes = sizes.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1
    rows = rows.withColumn("place", place).join(sizes, ["shard", "cell"])
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
