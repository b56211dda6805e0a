"""Seeded key samples, top-k lists and ranks over small aggregated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.functions.columns import holdout_order_hash
from ratingkit.workspace import materialize

# Sub-groups used to split a large group before ranking it.
_TOP_K_SALT_BUCKETS = 64


def sample_keys(df: DataFrame, key: str, n: int = 100, seed: str = "sample") -> DataFrame:
    """Exactly ``min(n, distinct keys)`` distinct values of ``key``, drawn by a seeded hash.

    Keys are ordered by ``md5(seed || ':' || key)``, a uniform random permutation
    that is the same on any partitioning; the first ``n`` are drawn. The
    distinct is map-side combined and ``orderBy().limit()`` keeps only ``n``
    candidates per task.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.orderBy(holdout_order_hash(seed, key), F.col(key)).limit(n)


def near(score: str | Column, step: float = 1e-9) -> Column:
    """The score as a whole number of steps, by which scores that differ only by rounding errors are equal.

    The offset keeps simple fractions away from the edge between two numbers.
    """
    score = F.col(score) if isinstance(score, str) else score
    return F.floor(score / F.lit(step) + F.lit(0.37))


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``rank``, counting from 1 in ``order``, which must be total.

    Rows are sorted over all tasks and written; each part is then numbered on
    its own, after the number of rows in the parts before it.
    """
    parts = materialize(rows.orderBy(*order).withColumn("_part", F.spark_partition_id()), name)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").count()  # one row per part
    sizes = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ranked = parts.withColumn("_own", own).join(F.broadcast(sizes), "_part")
    return ranked.withColumn("rank", F.col("_own") + F.col("_before")).drop("_part", "_own", "_before")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    Planned as a take-ordered (each task keeps its own top k), so the global
    window only ever sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    tiebreak: str,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k.

    A group may be very large, so each group is first split into sub-groups
    by a hash of ``tiebreak`` (unique per row within a group); each sub-group
    keeps its own top k, and the final ranking only sees ``k * buckets`` rows
    per group.
    """
    bucket = F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(_TOP_K_SALT_BUCKETS))
    pre = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_pre", F.row_number().over(pre))
        .where(F.col("_pre") <= k)
        .drop("_bucket", "_pre")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
        .where(F.col(rank_col) <= k)
    )


def rank_groups(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of an aggregated table 1, 2, ... in ``order``.

    Meant for tables with one row per category (a few thousand rows at most),
    which one task ranks comfortably.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
