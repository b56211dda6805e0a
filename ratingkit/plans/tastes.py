"""Recommendations from the effects and the learned vectors together."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators.effects import DAY, FOUR_EFFECTS, fit_effects
from ratingkit.operators.inner_products import best_products
from ratingkit.plans.data import catalog_upsert
from ratingkit.plans.models import DEFAULT_LAM, DEFAULT_MAX_SE, predict
from ratingkit.plans.recommend import current_rows, fit_vectors, item_scores
from ratingkit.workspace import cached_table, input_key, sent


def recommend_by_taste(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each user the ``k`` unrated items that the effects and the vectors together rate highest.

    The effects and vectors are fitted on all current ratings. Unlike
    ``recommend_items``, whose order of the items is the same for everyone, the list follows a user's own taste.
    """
    key = ("recommend_by_taste", input_key(root), k)
    lists = cached_table(spark, key, lambda: _lists(spark, root, k), "taste_recommendations")
    items = sent(taste_model(spark, root)[0])
    listed = lists.select("user", "vector", F.posexplode("best").alias("_at", "_best")).select("user.*", "vector", "_at", "_best.*")
    return listed.join(items.select("item_id", "offset", F.col("vector").alias("item_vector")), "item_id").select(
        "user_id",
        (F.col("_at") + 1).cast("int").alias("rank"),
        "item_id",
        (F.col("offset") + F.col("own")).alias("baseline"),
        (F.col("score") + F.col("own")).alias("prediction"),
        F.col("vector").alias("user_vector"),
        "item_vector",
    )


def taste_model(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Catalog items and users of all current ratings, each with a vector and what it adds to every prediction.

    An item's ``offset`` is the mean rating plus its own and its genres' effect; a
    user's is their effect. A prediction is both offsets plus the vectors' inner product.
    """

    def build() -> DataFrame:
        rows = current_rows(spark, root)
        fit = fit_effects(rows, FOUR_EFFECTS, (DEFAULT_LAM,), name="taste")
        # The day of a rating to come is unknown.
        lasting = replace(fit, effects=tuple(e for e in fit.effects if e != DAY))
        left = predict(lasting, rows, DEFAULT_MAX_SE).withColumn("left", F.col("rating") - F.col("prediction"))
        vectors = fit_vectors(left.select("item_id", "user_id", "left"))
        scores = item_scores(fit, catalog_upsert(spark, root), DEFAULT_MAX_SE)
        items = scores.select(F.lit("item_id").alias("side"), F.col("item_id").alias("key"), F.col("score").alias("offset"))
        users = fit.table("user_id").select(F.lit("user_id").alias("side"), F.col("user_id").alias("key"), F.col("b").alias("offset"))
        return vectors.withColumn("vector", F.col("vector").cast("array<double>")).join(items.unionByName(users), ["side", "key"])

    table = cached_table(spark, ("taste_model", input_key(root)), build, "taste_model", ["side"])
    items, users = (table.where(F.col("side") == c).select(F.col("key").alias(c), "offset", "vector") for c in ("item_id", "user_id"))
    return items, users


def _lists(spark: SparkSession, root: str, k: int) -> DataFrame:
    """One row per ``user`` (``user_id`` and ``own``, the user's offset) with their ``vector`` and ``best`` items.

    Written like this a user's vector is stored once, not once per item, and lists need no join with the users.
    """
    items, users = taste_model(spark, root)
    rated = current_rows(spark, root).groupBy("user_id").agg(F.collect_list("item_id").alias("excluded"))
    user = F.struct("user_id", F.col("offset").alias("own")).alias("user")
    queries = users.join(rated, "user_id").select(user, "vector", "excluded")
    return best_products(queries, "user", items, k).select("user", "vector", "best")
