"""Near-duplicate documents by SimHash: compare 64-bit fingerprints tile by tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.components import connected_components, local_components
from ratingkit.llm.groups import pair_tiles, utf8, whole_tiles
from ratingkit.workspace import materialize

TILE_ROWS = 2048


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text.

    A-Z are lower-cased, words are runs of bytes other than ASCII white space,
    shingles are ``shingle_words`` consecutive words joined by one blank (all
    words, if there are fewer). A bit is 1 if it is set in over half of the
    shingles' XXH64 values. Without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(len(words) - shingle_words + 1, 1)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    spans = zip([0, *ends[: n - 1]], ends[len(words) - n :], strict=True)
    values = np.fromiter((digest(joined[a : b - 1], seed) for a, b in spans), np.uint64, n)
    bits = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    full = n // 255 * 255  # sums of 255 bits fit a byte
    counts = bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    counts += bits[full:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``fingerprint`` (long, the 64 bits) and
    ``component_id``, the smallest ``doc_id`` that links lead to, itself
    included. A null text has no words; texts without words are linked like any
    others. Rows that repeat a ``doc_id`` keep their own fingerprints.

    Equal fingerprints are compared once. Two that differ in few bits agree in
    at least one of ``max_bits + 1`` bands, so fingerprints that share a band
    form tiles by their number of ones, and tiles are compared exactly unless
    these numbers alone differ by more than ``max_bits``.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in utf8(batch["text"])]
            column = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], column], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = materialize(rows.mapInArrow(prints, "doc_id long, fingerprint long"), "fingerprints")
    first = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(first.select("fingerprint"), max_bits))
    named = first.join(groups, F.col("fingerprint") == F.col("node"), "left")
    named = named.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(ids, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at ``max_bits`` or fewer differing bits.

    Within a tile, members of a component are linked to one of them, not each to each.
    """
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    bands = F.array(
        *(
            F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1).alias("value"))
            if b - a < 64
            else F.struct(F.lit(i).alias("band"), F.col("fingerprint").alias("value"))
            for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
        )
    )
    rows = distinct.select("fingerprint", F.inline(bands))
    tiles = pair_tiles(rows, ["band", "value"], "fingerprint", TILE_ROWS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_tiles(batches, ["band", "value", "low", "high"]):
            values = table["fingerprint"].to_numpy().view(np.uint64)
            found = [_linked(values[a:b], max_bits) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return tiles.mapInArrow(compare, "a long, b long")


def _linked(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the components of some fingerprints, each to the first of its component."""
    ones = np.bitwise_count(values)
    order = np.argsort(ones, kind="stable")
    values, ones = values[order], ones[order]
    starts = np.flatnonzero(np.diff(ones, prepend=ones[:1] ^ 1))
    ends = np.append(starts[1:], len(values))
    left, right = [], []
    for i in range(len(starts)):
        for j in range(i, len(starts)):
            if int(ones[starts[j]]) - int(ones[starts[i]]) > max_bits:
                break
            differing = np.bitwise_count(values[starts[i] : ends[i], None] ^ values[None, starts[j] : ends[j]])
            a, b = np.nonzero(differing <= max_bits)
            left.append(a + starts[i])
            right.append(b + starts[j])
    label = local_components(len(values), np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]
