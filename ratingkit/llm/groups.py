"""Deal documents into groups small enough for one task, and candidate rows into tiles.

Python functions on groups see bounded memory however large the table or a
single key is: text groups are formed by a hash of the document id, so a hot
source or a family of copies spreads over all of them, and a key with many rows
is cut into tiles that are compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUP_BYTES = 16 << 20


def text_groups(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """(``doc_id``, ``text``, ``grp``) and the number of groups, each of about ``group_bytes`` of text."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(2 * docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / group_bytes))
    return texts.withColumn("grp", F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")), n


def packed(texts: DataFrame) -> DataFrame:
    """``texts`` with the column ``text`` compressed, which makes a shuffle of whole texts a third smaller."""
    at = texts.columns.index("text")
    schema = T.StructType([T.StructField(f.name, T.BinaryType() if f.name == "text" else f.dataType) for f in texts.schema])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            column = pa.array([compress(t) for t in utf8(batch.column(at))], pa.binary())
            yield pa.RecordBatch.from_arrays([column if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return texts.mapInArrow(pack, schema)


def unpacked(column: pa.ChunkedArray) -> list[str]:
    """The texts of a column that :func:`packed` made; null became empty."""
    decompress = zstandard.ZstdDecompressor().decompress
    return [decompress(t.as_buffer()).decode() for t in column]


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null becomes empty."""
    return [b"" if t is None else t for t in column.cast(pa.large_binary()).to_pylist()]


def pair_tiles(rows: DataFrame, keys: list[str], item: str | Column, tile_rows: int) -> DataFrame:
    """Place rows so that any two with equal ``keys`` meet in exactly one tile (``low``, ``high``).

    Keys with one row are left out. A key with more than ``tile_rows`` rows is
    cut into parts by a hash of ``item``; part ``low`` then meets part ``high``
    in a tile of its own, so no task holds more than two parts of a key.
    ``part`` tells which of them a row belongs to. The result is sorted by tile
    within its partitions, for :func:`whole_tiles`.
    """
    sizes = rows.groupBy(*keys).count().filter("count > 1")
    sizes = sizes.select(*keys, F.ceil(F.col("count") / tile_rows).cast("int").alias("_parts"))
    placed = rows.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64(item), "_parts").cast("int"))
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    placed = placed.withColumn("low", F.least("part", "_other")).withColumn("high", F.greatest("part", "_other"))
    tile = [*keys, "low", "high"]
    return placed.drop("_parts", "_other").repartition(*tile).sortWithinPartitions(*tile)


def whole_tiles(batches: Iterator[pa.RecordBatch], tile: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no tile is split: tables with the row where each tile starts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        first = _cuts(pa.Table.from_batches([batch]), tile)
        cut = int(first[-1])
        if held and not cut and _same(held[-1], batch, tile):
            held.append(batch)
            continue
        yield from _ready([*held, batch.slice(0, cut)], tile)
        held = [batch.slice(cut)]
    yield from _ready(held, tile)


def _same(a: pa.RecordBatch, b: pa.RecordBatch, tile: list[str]) -> bool:
    return all(a.column(k)[a.num_rows - 1].as_py() == b.column(k)[0].as_py() for k in tile)


def _ready(parts: list[pa.RecordBatch], tile: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    parts = [p for p in parts if p.num_rows]
    if parts:
        table = pa.Table.from_batches(parts)
        yield table, np.append(_cuts(table, tile), table.num_rows)


def _cuts(table: pa.Table, tile: list[str]) -> np.ndarray:
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for k in tile:
        v = table.column(k).to_numpy()
        changed[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(changed)
