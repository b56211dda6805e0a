"""Which items the same users rate alike, and the main directions in which users' tastes differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators.components import principal_components
from ratingkit.operators.products import item_products
from ratingkit.operators.ranking import near, top_k_per_group
from ratingkit.plans.data import latest_rating_per_pair
from ratingkit.workspace import cached_table, input_key, materialize

#: Similarities up to this count as none.
LEAST_SIMILARITY = 1e-9


def with_deviations(rows: DataFrame) -> DataFrame:
    """``rows`` with ``deviation``: the rating less the mean of all ratings by that user."""
    means = rows.groupBy("user_id").agg(F.avg("rating").alias("_mean"))
    return rows.join(means, "user_id").withColumn("deviation", F.col("rating") - F.col("_mean")).drop("_mean")


def similarities(rows: DataFrame, k: int = 10) -> DataFrame:
    """For each item the ``k`` items that the same users rate most alike.

    ``rows`` has one ``rating`` per ``user_id`` and ``item_id``. Similarity is the cosine of two
    items' deviations from their users' means, taken over all raters of each. Returns
    ``item_id``, ``rank``, ``similar_id``, ``similarity`` and ``n_common``, the users who
    rated both. Equal similarities are ordered by ``similar_id``; only positive ones count.
    """
    deviations = materialize(with_deviations(rows).select("user_id", "item_id", "deviation"), "deviations")
    norms = deviations.groupBy("item_id").agg(F.sqrt(F.sum(F.pow("deviation", 2))).alias("norm")).filter("norm > 0")
    # An item whose ratings say nothing has no similar items, but its ratings count in the users' means.
    telling = deviations.join(norms.select("item_id"), "item_id", "left_semi")
    pairs = item_products(telling, "deviation").filter("product > 0")
    found = pairs.join(norms, "item_id").join(norms.select(F.col("item_id").alias("other_id"), F.col("norm").alias("_norm")), "other_id")
    # Rounding can lift a perfect similarity above 1.
    cosine = F.least(F.lit(1.0), F.col("product") / (F.col("norm") * F.col("_norm")))
    found = found.select("item_id", F.col("other_id").alias("similar_id"), cosine.alias("similarity"), "n_common")
    found = found.filter(F.col("similarity") > LEAST_SIMILARITY)
    order = [F.desc(near("similarity")), F.asc("similar_id")]
    best = top_k_per_group(found, ["item_id"], order, k, tiebreak="similar_id")
    return best.select("item_id", "rank", "similar_id", "similarity", "n_common")


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    """For each item the ten items that the same users rate most alike, over all current ratings."""
    key = ("similar_items", input_key(root, ("ratings", "rating_lines")))
    return cached_table(spark, key, lambda: similarities(latest_rating_per_pair(spark, root)), "similar_items")


def taste_components(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` main directions in which users' tastes differ, with each item's share in them.

    ``rows`` has one ``rating`` per ``user_id`` and ``item_id``. Users are compared by their ratings less
    their own mean, 0 where they gave none. See :func:`principal_components` for the result.
    """
    deviations = materialize(with_deviations(rows).select("user_id", "item_id", "deviation"), "deviations")
    items = deviations.groupBy("item_id").agg(F.sum("deviation").alias("total"), F.sum(F.pow("deviation", 2)).alias("squares"))
    n_users = deviations.select("user_id").distinct().count()
    return principal_components(materialize(items, "item_sums"), item_products(deviations, "deviation"), n_users, k)


def item_components(spark: SparkSession, root: str) -> DataFrame:
    """The ten main directions of taste over all current ratings."""
    key = ("item_components", input_key(root, ("ratings", "rating_lines")))
    return cached_table(spark, key, lambda: taste_components(latest_rating_per_pair(spark, root)), "item_components")
