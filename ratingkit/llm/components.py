"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``, both long).

    ``component`` is the smallest node reachable. Alternates two rewritings
    until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Both keep components intact
    and turn each into a star around its smallest node in a few rounds, even
    when it is a long chain. Every round is one join on the node, written to
    the shared checkpoint folder; no task holds all neighbours of a node.
    Links of a node to itself and rows with nulls are ignored.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen = materialize(edges, "links"), None
    while (state := _state(edges)) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        to_least = F.array(*(F.struct(F.col(c).alias("u"), F.col("m").alias("v")) for c in ("u", "v")))
        down = edges.join(least, "u").select(F.inline(to_least))
        edges = materialize(down.filter("u != v").distinct(), "links")
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 of one task, the smallest node reachable over the links a[i]-b[i]."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        while (further := new[new])[new != further].size:
            new = further
        label = new[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label
