"""Near-duplicate vectors: balanced binary codes, multi-index Hamming tables, exact reranking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.components import connected_components, local_components
from ratingkit.llm.groups import pair_tiles, whole_tiles
from ratingkit.workspace import materialize

TILE_ROWS = 2048
#: Codes of each vector, from different rotations, and the tables that each code enters.
CODES = ("code", "second_code")
TABLES, TABLE_BITS = 4, 16


def iterative_quantisation(sample: np.ndarray, bits: int = 64, rounds: int = 50, seed: int = 0) -> np.ndarray:
    """Projection whose signs are balanced binary codes: principal axes, rotated to lose least by rounding.

    ``sample`` has unit vectors as rows. With fewer dimensions than bits, further
    bits come from the same axes, rotated from another random start.
    """
    rng = np.random.default_rng(seed)
    dims = sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample)
    out = []
    while sum(p.shape[1] for p in out) < bits:
        axes_used = axes[:, ::-1][:, : min(dims, bits - sum(p.shape[1] for p in out))]
        projected = sample @ axes_used
        rotation, _ = np.linalg.qr(rng.standard_normal((axes_used.shape[1],) * 2))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (left @ right).T
        out.append(axes_used @ rotation)
    return np.hstack(out)


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, max_bits: int = 16, sample_rows: int = 10_000
) -> DataFrame:
    """Link vectors at a cosine of ``min_cosine`` or more and group them.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Returns one row per input row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest ``vec_id`` that
    links lead to, itself included) and ``kept`` (whether that is its own).
    Vectors that are null, zero, or hold null or non-finite numbers link with
    nothing, and neither do vectors of different lengths.

    The rotation behind the codes is learned from ``sample_rows`` vectors, those
    with the smallest hashes; all vectors are indexed. Each vector has two 64-bit
    codes from different rotations, and each code enters four tables of 16 bits.
    Pairs that differ in at most one bit in some table, and in ``max_bits`` of
    its whole code, are compared by cosine in double precision, so no link is
    false. Up to 7 differing bits in either code are always found. About 95% of
    links at a cosine of 0.9 are found, and more of the closer ones. Equal
    vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    node = F.xxhash64(F.sha2(F.array_join("embedding", ","), 256))
    rows = rows.withColumn("node", F.when(F.coalesce(_usable(F.col("embedding")), F.lit(False)), node))
    distinct = rows.filter("node is not null").groupBy("node")
    distinct = distinct.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = materialize(distinct, "vectors")
    near = materialize(_compared(distinct, _projections(distinct, sample_rows), min_cosine, max_bits), "near-vectors")

    links = near.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(near.select(F.col("node").alias("a"), F.col("other").alias("b"))).select("node", "component")
    named = distinct.drop("embedding").join(links, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(ids, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (
        rows.select("vec_id", "node")
        .join(named, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _projections(distinct: DataFrame, sample_rows: int) -> dict[int, np.ndarray]:
    """By vector length, what turns vectors into the bits of all their codes."""
    sample = distinct.orderBy("node").limit(sample_rows).select("embedding").toArrow()["embedding"].to_pylist()
    by_length: dict[int, list] = {}
    for v in sample:
        by_length.setdefault(len(v), []).append(v)
    units = {n: _unit(np.array(v)) for n, v in by_length.items()}
    return {n: np.hstack([iterative_quantisation(v, TABLES * TABLE_BITS, seed=i) for i in range(len(CODES))]) for n, v in units.items()}


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = np.concatenate([c.flatten().to_numpy() for c in chunks])
    return flat.reshape(len(column), -1)


def _compared(distinct: DataFrame, projections: dict[int, np.ndarray], min_cosine: float, max_bits: int) -> DataFrame:
    """(``node``, ``other``, ``links``): vectors linked in a tile, how often, and one that leads to the rest of them."""
    spare = {n: p for n, p in projections.items()}

    entry = ["cell", "node", *CODES, "home"]
    schema = ", ".join(f"{c} {'boolean' if c == 'home' else 'long'}" for c in entry)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each code's place in every table, and the places one bit away that hold a 0 where it has a 1."""
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                if length not in spare:  # every task draws the same for a length
                    spare[length] = np.random.default_rng(int(length)).standard_normal((length, len(CODES) * TABLES * TABLE_BITS))
                bits = _unit(_matrix(own["embedding"])) @ spare[length] >= 0
                codes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
                nodes = own["node"].to_numpy()
                for t in range(len(CODES) * TABLES):
                    value = _part(codes[:, t // TABLES], t % TABLES).astype(np.int64)
                    row, bit = np.nonzero((value[:, None] >> np.arange(TABLE_BITS)) & 1)
                    at = np.concatenate([np.arange(len(value)), row])
                    cell = np.concatenate([value, value[row] ^ (1 << bit)]) + ((int(length) * len(CODES) * TABLES + t) << TABLE_BITS)
                    home = np.arange(len(at)) < len(value)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell), pa.array(nodes[at]), *(pa.array(c[at].view(np.int64)) for c in codes.T), pa.array(home)],
                        entry,
                    )

    tile = ["cell", "low", "high"]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The entries that have a candidate in their tile."""
        for table, cuts in whole_tiles(batches, tile):
            columns = {c: table[c].to_numpy() for c in (*CODES, "home", "part", "low", "high", "cell")}
            found = np.zeros(table.num_rows, bool)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if columns["home"][a:b].any():
                    left, right = _pairs({c: v[a:b] for c, v in columns.items()}, max_bits)
                    found[a + left] = found[a + right] = True
            yield from table.filter(pa.array(found)).select(entry).to_batches()

    def reranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_tiles(batches, tile):
            columns = {c: table[c].to_numpy() for c in (*CODES, "home", "part", "low", "high", "cell", "node", "copies")}
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                own = {c: v[a:b] for c, v in columns.items()}
                left, right = _pairs(own, max_bits)
                unit = _unit(_matrix(table["embedding"].slice(a, b - a)))
                close = np.concatenate(
                    [np.einsum("ij,ij->i", unit[left[i : i + 65536]], unit[right[i : i + 65536]]) for i in range(0, len(left), 65536)] or [left]
                )
                left, right = left[close >= min_cosine], right[close >= min_cosine]
                links = np.bincount(left, own["copies"][right], b - a) + np.bincount(right, own["copies"][left], b - a)
                linked = np.flatnonzero(links)
                label = local_components(b - a, left, right)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own["node"][linked]), pa.array(own["node"][label[linked]]), pa.array(links[linked].astype(np.int64))],
                    ["node", "other", "links"],
                )

    placed = distinct.select("node", "embedding").mapInArrow(entries, schema)
    found = pair_tiles(placed, ["cell"], "node", TILE_ROWS).mapInArrow(candidates, schema)
    found = materialize(found.distinct(), "vector-candidates")
    tiles = pair_tiles(found, ["cell"], "node", TILE_ROWS).join(distinct.select("node", "copies", "embedding"), "node")
    tiles = tiles.repartition(*tile).sortWithinPartitions(*tile)
    return tiles.mapInArrow(reranked, "node long, other long, links long")


def _part(codes: np.ndarray, table: int) -> np.ndarray:
    """The bits of codes that enter a table."""
    return (codes >> np.uint64(table * TABLE_BITS)) & np.uint64((1 << TABLE_BITS) - 1)


def _pairs(tile: dict[str, np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidate pairs of a tile, each pair of vectors in one tile of all tables only.

    That is the first table in which their codes differ in at most one bit, of
    those whose whole codes differ in at most ``max_bits``. An entry one bit away
    from its own place only meets those that are at home there.
    """
    codes, home, part = [tile[c].view(np.uint64) for c in CODES], tile["home"], tile["part"]
    table = int(tile["cell"][0] >> TABLE_BITS) % (len(CODES) * TABLES)
    own = codes[table // TABLES]
    low, high = tile["low"][0], tile["high"][0]
    a = np.flatnonzero(home & (part == low))
    b = np.arange(len(home)) if low == high else np.flatnonzero(part == high)
    left, right = [], []
    for first, second in ((a, b),) if low == high else ((a, b), (np.flatnonzero(home & (part == high)), np.flatnonzero(~home & (part == low)))):
        for i in range(0, len(first), 512):
            rows = first[i : i + 512]
            near = np.bitwise_count(own[rows, None] ^ own[None, second]) <= max_bits
            if low == high:
                near &= ~home[second] | (rows[:, None] < second)
            x, y = np.nonzero(near)
            x, y = rows[x], second[y]
            keep = np.ones(len(x), bool)
            differing = [c[x] ^ c[y] for c in codes[: table // TABLES + 1]]
            for t in range(table):
                code = differing[t // TABLES]
                keep &= (np.bitwise_count(_part(code, t % TABLES)) > 1) | (np.bitwise_count(code) > max_bits)
            left.append(x[keep])
            right.append(y[keep])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])
