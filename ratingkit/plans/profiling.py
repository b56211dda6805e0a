"""Profiles of the dev ratings (train plus test): sizes, popularity, category
averages with error bars, time trends and the sparsity of the rating matrix.

Each chart of an exploratory analysis is produced as the table behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators.histogram import histogram
from ratingkit.operators.loess import loess_curve
from ratingkit.operators.ranking import rank_groups, sample_keys, top_k
from ratingkit.plans.data import ENRICHED_RATINGS_SQL, enriched_ratings
from ratingkit.plans.models import item_effect
from ratingkit.plans.splits import THREE_WAY_SPLIT_CTE, dev_rows, train_rows

POPULAR_GENRE_MIN_N = 30000
SAMPLE_SEED = "sample"


# ---------------------------------------------------------------- sizes


def count_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users, distinct items and rows of the dev ratings."""
    return dev_rows(spark, root).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def ratings_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Dev ratings per item."""
    return dev_rows(spark, root).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def ratings_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Dev ratings per user."""
    return dev_rows(spark, root).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def item_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per item: count, sum, mean and sample standard deviation of its dev ratings."""
    return dev_rows(spark, root).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("total"),
        F.avg("rating").alias("mean"),
        F.stddev_samp("rating").alias("sd"),
    )


def distinct_item_titles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (item_id, title) pairs among the dev ratings."""
    return dev_rows(spark, root).select("item_id", "title").distinct()


def preview_rows(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The first ``n`` enriched ratings by user, time, item and rating."""
    order = [F.col(c).asc_nulls_last() for c in ("user_id", "ts", "item_id", "rating")]
    head = top_k(enriched_ratings(spark, root), order, n, rank_col="pos")
    return head.select("pos", "user_id", "item_id", "rating", "ts", "title", "genres")


# ---------------------------------------------------------------- histograms


def item_popularity_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Distribution of log10(ratings per item)."""
    return histogram(ratings_per_item(spark, root), F.log10(F.col("n")), bins)


def user_activity_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Distribution of log10(ratings per user)."""
    return histogram(ratings_per_user(spark, root), F.log10(F.col("n")), bins)


def item_effect_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Distribution of the unshrunk item effects."""
    return histogram(item_effect(spark, root), "b", bins)


def _user_means(spark: SparkSession, root: str) -> DataFrame:
    return train_rows(spark, root).groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n")
    )


def user_mean_histogram(spark: SparkSession, root: str, bins: int = 30, min_ratings: int = 1) -> DataFrame:
    """Distribution of users' mean training ratings, for users with >= min_ratings ratings."""
    kept = _user_means(spark, root).where(F.col("n") >= min_ratings)
    return histogram(kept, "mean_rating", bins)


def filter_table_size(spark: SparkSession, root: str, min_users: int = 100) -> DataFrame:
    """Every user's training mean when there are at least ``min_users`` users, else none.

    The table's own size decides, not a user's count of ratings.
    """
    means = _user_means(spark, root)
    n_users = means.count()
    return means.where(F.lit(n_users >= min_users)).select("user_id", "mean_rating", "n")


# ---------------------------------------------------------------- categories


def _genre_stats(spark: SparkSession, root: str) -> DataFrame:
    return dev_rows(spark, root).groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg"),
        (F.stddev_samp("rating") / F.sqrt(F.count(F.lit(1)))).alias("se"),
    )


def _genre_order() -> list:
    """Ascending mean (exact, as ratings are half stars), then genre string, null last."""
    return [F.col("avg").asc(), F.col("genres").asc_nulls_last()]


def genre_intervals(stats: DataFrame, z: float = 2.0) -> DataFrame:
    """Add ``lo, hi = avg -/+ z * se`` and a rank by ascending mean."""
    with_ci = stats.withColumns(
        {"lo": F.col("avg") - F.lit(z) * F.col("se"), "hi": F.col("avg") + F.lit(z) * F.col("se")}
    )
    return rank_groups(with_ci, _genre_order()).select("genres", "n", "avg", "se", "lo", "hi", "rank")


def genre_rating_intervals(spark: SparkSession, root: str, min_n: int = POPULAR_GENRE_MIN_N) -> DataFrame:
    """Genre strings with at least ``min_n`` dev ratings: mean, two-standard-error band, rank."""
    return genre_intervals(_genre_stats(spark, root).where(F.col("n") >= min_n))


def genre_rating_intervals_all(spark: SparkSession, root: str) -> DataFrame:
    """The genre intervals for every genre string with more than one dev rating."""
    return genre_intervals(_genre_stats(spark, root).where(F.col("n") > 1))


def rank_by_mean(spark: SparkSession, root: str) -> DataFrame:
    """Genre strings ordered by mean dev rating, ascending."""
    stats = _genre_stats(spark, root)
    return rank_groups(stats, _genre_order()).select("genres", "avg", "n", "rank")


def genre_count_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Dev ratings and mean rating per genre string and UTC year."""
    return (
        dev_rows(spark, root)
        .groupBy("genres", F.year("day").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    )


# ---------------------------------------------------------------- time


def daily_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean dev rating and count per UTC day; days without ratings are absent."""
    return dev_rows(spark, root).groupBy("day").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n")
    )


def rating_trend_loess(spark: SparkSession, root: str, span: float = 0.75, points: int = 80) -> DataFrame:
    """LOESS smooth of the daily mean rating, every day weighted equally, with a 95% band."""
    daily = daily_mean_rating(spark, root).select(F.unix_date("day").alias("t"), F.col("mean_rating").alias("y"))
    return loess_curve(daily, "t", "y", span=span, n_eval=points)


# ---------------------------------------------------------------- sparsity


def sample_users(spark: SparkSession, root: str, n: int = 100, seed: str = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, users) distinct dev users, drawn by a seeded hash."""
    return sample_keys(dev_rows(spark, root), "user_id", n, seed)


def sparsity_sample(
    spark: SparkSession, root: str, n_users: int = 100, n_items: int = 100, seed: str = SAMPLE_SEED
) -> DataFrame:
    """Rated-or-not grid for sampled users and sampled items they rated.

    Both samples hold at most 100 keys, so the grid has at most 10,000 cells.
    """
    dev = dev_rows(spark, root).select("user_id", "item_id")
    users = sample_keys(dev, "user_id", n_users, seed)
    their_rows = dev.join(F.broadcast(users), "user_id", "left_semi")
    items = sample_keys(their_rows, "item_id", n_items, seed)
    rated = their_rows.join(F.broadcast(items), "item_id", "left_semi").distinct().withColumn("rated", F.lit(True))
    grid = F.broadcast(users).crossJoin(F.broadcast(items))
    return grid.join(rated, ["user_id", "item_id"], "left").select(
        "user_id", "item_id", F.coalesce(F.col("rated"), F.lit(False)).alias("rated")
    )


def pivot_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The sparsity sample as a matrix: one row per sampled item, one column per sampled user.

    A cell is 1 where the user rated the item and null where not, the
    transpose of the wide user-by-item table. The column list is the bounded
    user sample.
    """
    cells = sparsity_sample(spark, root)
    users = sorted(r["user_id"] for r in cells.select("user_id").distinct().collect())
    wide = (
        cells.withColumn("cell", F.when(F.col("rated"), F.lit(1)))
        .groupBy("item_id")
        .pivot("user_id", users)
        .agg(F.max("cell"))
    )
    return wide.select("item_id", *[F.col(str(u)).alias(f"user_{u}") for u in users]).orderBy("item_id")


# ---------------------------------------------------------------- reference SQL

_DEV = THREE_WAY_SPLIT_CTE + ",\ndv AS (SELECT * FROM split WHERE split IN ('train', 'test'))"
_TRAIN = THREE_WAY_SPLIT_CTE + ",\nt AS (SELECT * FROM split WHERE split = 'train')"

COUNT_DISTINCT_KEYS_SQL = (
    _DEV + "\nSELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_rows FROM dv"
)
RATINGS_PER_ITEM_SQL = _DEV + "\nSELECT item_id, count(*) AS n FROM dv GROUP BY item_id"
RATINGS_PER_USER_SQL = _DEV + "\nSELECT user_id, count(*) AS n FROM dv GROUP BY user_id"
ITEM_RATING_STATS_SQL = (
    _DEV
    + "\nSELECT item_id, count(*) AS n, sum(rating) AS total, avg(rating) AS mean, stddev_samp(rating) AS sd"
    + " FROM dv GROUP BY item_id"
)
DISTINCT_ITEM_TITLES_SQL = _DEV + "\nSELECT DISTINCT item_id, title FROM dv"
PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id, ts, item_id, rating) AS INTEGER) AS pos,
       user_id, item_id, rating, ts, title, genres
FROM (SELECT * FROM ({ENRICHED_RATINGS_SQL}) ORDER BY user_id, ts, item_id, rating LIMIT 6)
"""


def _histogram_sql(values: str, x: str, bins: int) -> str:
    """Histogram of ``x`` over the relation ``values`` with the centred-bin rule."""
    return f"""
, hv AS (SELECT CAST({x} AS DOUBLE) AS x FROM {values} WHERE {x} IS NOT NULL),
hs AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins - 1} AS w FROM hv HAVING count(*) > 0),
hb AS (SELECT CASE WHEN hs.w > 0 THEN CAST(ceil(round(hv.x / hs.w - 0.5, 9)) AS INTEGER) ELSE 0 END AS bin
       FROM hv, hs),
hc AS (SELECT bin, count(*) AS n FROM hb GROUP BY bin),
hg AS (SELECT CAST(k AS INTEGER) AS bin, hs.* FROM hs,
         range((SELECT min(bin) FROM hb), (SELECT max(bin) FROM hb) + 1) r(k))
SELECT hg.bin,
       CASE WHEN w > 0 THEN (hg.bin - 0.5) * w ELSE lo END AS lo,
       CASE WHEN w > 0 THEN (hg.bin + 0.5) * w ELSE lo END AS hi,
       coalesce(hc.n, 0) AS n
FROM hg LEFT JOIN hc ON hg.bin = hc.bin"""


ITEM_POPULARITY_HISTOGRAM_SQL = (
    _DEV + ",\npi AS (SELECT item_id, count(*) AS n FROM dv GROUP BY item_id)" + _histogram_sql("pi", "log10(n)", 30)
)
USER_ACTIVITY_HISTOGRAM_SQL = (
    _DEV + ",\npu AS (SELECT user_id, count(*) AS n FROM dv GROUP BY user_id)" + _histogram_sql("pu", "log10(n)", 30)
)
ITEM_EFFECT_HISTOGRAM_SQL = (
    _TRAIN
    + """,
ie AS (SELECT item_id, avg(rating - (SELECT avg(rating) FROM t)) AS b FROM t GROUP BY item_id)"""
    + _histogram_sql("ie", "b", 10)
)
USER_MEAN_HISTOGRAM_SQL = (
    _TRAIN
    + ",\num AS (SELECT user_id, avg(rating) AS mean_rating, count(*) AS n FROM t GROUP BY user_id HAVING count(*) >= 1)"
    + _histogram_sql("um", "mean_rating", 30)
)
FILTER_TABLE_SIZE_SQL = (
    _TRAIN
    + """,
um AS (SELECT user_id, avg(rating) AS mean_rating, count(*) AS n FROM t GROUP BY user_id)
SELECT * FROM um WHERE (SELECT count(*) FROM um) >= 100"""
)

_GENRE_STATS_SQL = (
    _DEV
    + """,
gs AS (SELECT genres, count(*) AS n, avg(rating) AS avg, stddev_samp(rating) / sqrt(count(*)) AS se
       FROM dv GROUP BY genres)"""
)


def _intervals_sql(where: str) -> str:
    return (
        _GENRE_STATS_SQL
        + f"""
SELECT genres, n, avg, se, avg - 2 * se AS lo, avg + 2 * se AS hi,
       row_number() OVER (ORDER BY avg, genres NULLS LAST) AS rank
FROM gs WHERE {where}"""
    )


GENRE_RATING_INTERVALS_SQL = _intervals_sql("n >= 30000")
GENRE_RATING_INTERVALS_ALL_SQL = _intervals_sql("n > 1")
RANK_BY_MEAN_SQL = (
    _GENRE_STATS_SQL + "\nSELECT genres, avg, n, row_number() OVER (ORDER BY avg, genres NULLS LAST) AS rank FROM gs"
)
GENRE_COUNT_BY_YEAR_SQL = (
    _DEV
    + "\nSELECT genres, CAST(year(day) AS INTEGER) AS year, count(*) AS n, avg(rating) AS mean_rating"
    + " FROM dv GROUP BY genres, year(day)"
)
DAILY_MEAN_RATING_SQL = _DEV + "\nSELECT day, avg(rating) AS mean_rating, count(*) AS n FROM dv GROUP BY day"
