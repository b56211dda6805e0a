"""Best and worst items by item effect, before and after shrinkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators.ranking import top_k, top_k_per_group
from ratingkit.plans.models import DEFAULT_LAM, item_effect, regularized_item_effect
from ratingkit.plans.splits import THREE_WAY_SPLIT_CTE, train_rows
from ratingkit.sources.tables import read_table

TOP_K = 10
GENRE_TOP_K = 5
GENRE_MIN_ITEMS = 5


def best_and_worst(effects: DataFrame, titles: DataFrame, k: int = TOP_K, with_n: bool = False) -> DataFrame:
    """The ``k`` items with the greatest and the ``k`` with the least effect ``b``.

    Ties go to the smaller item_id. Each side is a take-ordered, so only k
    rows per task travel; titles are looked up for those 2k rows only.
    """
    best = top_k(effects, [F.col("b").desc(), F.col("item_id").asc()], k).withColumn("side", F.lit("best"))
    worst = top_k(effects, [F.col("b").asc(), F.col("item_id").asc()], k).withColumn("side", F.lit("worst"))
    both = best.unionByName(worst)
    named = both.join(titles.select("item_id", "title"), "item_id", "left")
    cols = ["side", "rank", "item_id", "title", "b"] + (["n"] if with_n else [])
    return named.select(*cols)


def best_worst_items(spark: SparkSession, root: str) -> DataFrame:
    """Ten best and ten worst items by unshrunk item effect, with titles."""
    return best_and_worst(item_effect(spark, root), read_table(spark, root, "titles"))


def best_worst_items_counts(spark: SparkSession, root: str) -> DataFrame:
    """The unshrunk best and worst lists with each item's training count."""
    return best_and_worst(item_effect(spark, root), read_table(spark, root, "titles"), with_n=True)


def best_worst_items_regularized(spark: SparkSession, root: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Best and worst ten items once small samples are shrunk at penalty ``lam``."""
    return best_and_worst(regularized_item_effect(spark, root, lam), read_table(spark, root, "titles"), with_n=True)


def shrinkage_comparison(spark: SparkSession, root: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Raw against shrunk item effect per item, with sqrt(n), from one aggregate."""
    t = train_rows(spark, root)
    mu = t.agg(F.avg("rating")).first()[0]
    per_item = t.groupBy("item_id").agg(
        F.sum(F.col("rating") - F.lit(mu)).alias("_s"), F.count(F.lit(1)).alias("n")
    )
    return per_item.select(
        "item_id",
        (F.col("_s") / F.col("n")).alias("original"),
        (F.col("_s") / (F.col("n") + F.lit(float(lam)))).alias("regularized"),
        "n",
        F.sqrt("n").alias("sqrt_n"),
    )


def top_items_per_genre(
    spark: SparkSession,
    root: str,
    lam: float = DEFAULT_LAM,
    k: int = GENRE_TOP_K,
    min_items: int = GENRE_MIN_ITEMS,
) -> DataFrame:
    """Per genre string with at least ``min_items`` items, the ``k`` items with the greatest shrunk effect.

    The genre is the item's catalog value; items missing from the catalog or
    with null genres form one null group.
    """
    effects = regularized_item_effect(spark, root, lam)
    titles = read_table(spark, root, "titles").select("item_id", "title", "genres")
    items = effects.join(titles, "item_id", "left")
    sizes = items.groupBy("genres").agg(F.count(F.lit(1)).alias("_items"))
    big = sizes.where(F.col("_items") >= min_items).select(F.col("genres").alias("_g"))
    kept = items.join(big, items["genres"].eqNullSafe(big["_g"]), "left_semi")
    ranked = top_k_per_group(kept, ["genres"], [F.col("b").desc(), F.col("item_id").asc()], k, "item_id")
    return ranked.select("genres", "rank", "item_id", "title", "b", "n")


# ---------------------------------------------------------------- reference SQL

_TRAIN = (
    THREE_WAY_SPLIT_CTE
    + """,
t AS (SELECT * FROM split WHERE split = 'train'),
m AS (SELECT avg(rating) AS mu FROM t)"""
)


def _effects_sql(lam: float) -> str:
    return (
        _TRAIN
        + f""",
eff AS (SELECT item_id, (sum(rating) / count(*) - any_value(m.mu)) * (count(*) / (count(*) + {lam})) AS b,
        count(*) AS n FROM t, m GROUP BY item_id)"""
    )


def _best_worst_sql(lam: float, with_n: bool) -> str:
    n = ", e.n" if with_n else ""
    return (
        _effects_sql(lam)
        + f""",
ranked AS (
  SELECT 'best' AS side, CAST(row_number() OVER (ORDER BY b DESC, item_id) AS INTEGER) AS rank, * FROM eff
  UNION ALL
  SELECT 'worst', CAST(row_number() OVER (ORDER BY b, item_id) AS INTEGER), * FROM eff
)
SELECT e.side, e.rank, e.item_id, ti.title, e.b{n}
FROM ranked e LEFT JOIN titles ti ON e.item_id = ti.item_id
WHERE e.rank <= 10"""
    )


BEST_WORST_ITEMS_SQL = _best_worst_sql(0, False)
BEST_WORST_ITEMS_COUNTS_SQL = _best_worst_sql(0, True)
BEST_WORST_ITEMS_REGULARIZED_SQL = _best_worst_sql(3, True)

SHRINKAGE_COMPARISON_SQL = (
    _TRAIN
    + """
SELECT item_id, sum(rating - m.mu) / count(*) AS original, sum(rating - m.mu) / (count(*) + 3) AS regularized,
       count(*) AS n, sqrt(count(*)) AS sqrt_n
FROM t, m GROUP BY item_id"""
)

TOP_ITEMS_PER_GENRE_SQL = (
    _effects_sql(3)
    + """,
g AS (SELECT e.item_id, e.b, e.n, ti.title, ti.genres FROM eff e LEFT JOIN titles ti ON e.item_id = ti.item_id),
r AS (SELECT *, count(*) OVER (PARTITION BY genres) AS items,
             CAST(row_number() OVER (PARTITION BY genres ORDER BY b DESC, item_id) AS INTEGER) AS rank FROM g)
SELECT genres, rank, item_id, title, b, n FROM r WHERE items >= 5 AND rank <= 5"""
)
