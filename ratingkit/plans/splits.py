"""Train, test and validation splits of the enriched ratings.

``three_way_split`` holds out 10% of the enriched ratings for validation
(salt 'outer'), repairs cold starts back into the remainder (dev), then holds
out 20% of dev as test (salt 'inner') and repairs against train. The result is
written once per session, partitioned by ``split``, so every later job reads
only the split it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators.splits import (
    exact_edges,
    leading_bytes,
    quantile_edges,
    repair_holdout,
    stratified_holdout,
    unseen_in,
)
from ratingkit.plans.data import (
    ENRICHED_COLUMNS,
    ENRICHED_RATINGS_SQL,
    RATING_COLUMNS,
    catalog,
    enriched_ratings,
    rating_view,
    with_derived,
)
from ratingkit.workspace import cached_table, input_key, materialize, sent, write_table

SPLIT_COLUMNS = [*ENRICHED_COLUMNS, "split"]
TRAIN, TEST, VALIDATION = "train", "test", "validation"


@dataclass(frozen=True)
class SplitConfig:
    """Holdout shares and salts of the two split steps."""

    p_validation: float = 0.1
    p_test: float = 0.2
    outer_salt: str = "outer"
    inner_salt: str = "inner"


DEFAULT_SPLIT = SplitConfig()


def build_three_way_split(rows: DataFrame, config: SplitConfig = DEFAULT_SPLIT) -> DataFrame:
    """Split ``rows`` into train, test and validation.

    Besides ``split`` the result keeps, for audits, each step's band and
    held-out flag before repair: ``outer_band``, ``outer_held``,
    ``inner_band`` and ``inner_held`` (null for validation rows). Every row is
    hashed once for both steps, and a narrow copy with the hashes' first bytes is
    written; of later steps only the held-out rows are.
    """
    hashes = {"_outer": leading_bytes(config.outer_salt, "rating_id"), "_inner": leading_bytes(config.inner_salt, "rating_id")}
    narrow = materialize(rows.select(*RATING_COLUMNS, *[c.alias(name) for name, c in hashes.items()]), "split_rows")
    hashed = with_derived(narrow)
    outer = stratified_holdout(
        hashed, config.p_validation, config.outer_salt, held_col="outer_held", band_col="outer_band", order="_outer"
    )
    outer = outer.drop("_outer", "rating_id", "day").withColumn("_validation", F.col("outer_held"))
    step1 = with_derived(repair_holdout(outer, held_col="_validation"))

    dev = step1.where(~F.col("_validation")).drop("_validation")
    inner = stratified_holdout(
        dev, config.p_test, config.inner_salt, held_col="inner_held", band_col="inner_band", order="_inner"
    )
    inner = inner.drop("_inner", "rating_id", "day").withColumn("_test", F.col("inner_held"))
    repaired = repair_holdout(inner, held_col="_test")
    dev_rows = repaired.withColumn("split", F.when(F.col("_test"), F.lit(TEST)).otherwise(F.lit(TRAIN))).drop("_test")
    validation = (
        step1.where(F.col("_validation"))
        .drop("_validation", "_inner", "rating_id", "day")
        .withColumns(
            {
                "inner_band": F.lit(None).cast("int"),
                "inner_held": F.lit(None).cast("boolean"),
                "split": F.lit(VALIDATION),
            }
        )
    )
    return with_derived(dev_rows.unionByName(validation))


def split_table(spark: SparkSession, root: str, config: SplitConfig = DEFAULT_SPLIT) -> DataFrame:
    """The written split table (with audit columns), built once per session.

    Titles and genres join in the last write, so the steps before carry narrow rows.
    """

    def build() -> DataFrame:
        titles = catalog(spark, root).select("item_id", "title", "genres")
        rows = build_three_way_split(rating_view(spark, root), config).drop("rating_id", "day")
        return rows.join(titles, "item_id", "left")

    written = cached_table(
        spark,
        ("three_way_split", input_key(root), config),
        build,
        "three_way_split",
        parts={"split": (TRAIN, TEST, VALIDATION)},
    )
    return with_derived(written)


def split_rows(spark: SparkSession, root: str, *splits: str) -> DataFrame:
    """Rows of the named splits; the filter prunes the other partitions."""
    df = split_table(spark, root)
    return df.where(F.col("split").isin(*splits)).select(*SPLIT_COLUMNS)


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root, TRAIN)


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root, TEST)


def validation_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root, VALIDATION)


def dev_rows(spark: SparkSession, root: str) -> DataFrame:
    """Train plus test: everything but the untouched validation split."""
    return split_rows(spark, root, TRAIN, TEST)


def three_way_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded stratified train/test/validation split with cold starts repaired."""
    return split_table(spark, root).select(*SPLIT_COLUMNS)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """The outer holdout alone (p = 0.1, salt 'outer'): band and held-out flag, before repair."""
    df = split_table(spark, root)
    return df.select("rating_id", "rating", F.col("outer_band").alias("band"), F.col("outer_held").alias("held_out"))


def stratified_split_approx(
    spark: SparkSession, root: str, p: float = 0.1, salt: str = "outer", accuracy: int = 1000
) -> DataFrame:
    """Stratified holdout with approximate quartile edges, for continuous targets at scale.

    ``percentile_approx`` bounds each edge's rank error by n / accuracy. The
    edges used are written next to the result; see ``approx_split_edges``.
    """
    enriched = enriched_ratings(spark, root)
    edges = quantile_edges(enriched, "rating", approx_accuracy=accuracy)
    out = stratified_holdout(enriched, p, salt, edges=edges).select("rating_id", "rating", "band", "held_out")
    result = materialize(out, "approx_split")
    edge_rows = [(i, float(e)) for i, e in enumerate(edges.interior)]
    edge_df = spark.createDataFrame(edge_rows, "edge_no int, edge double")
    _last_edges[(spark.sparkContext.applicationId, input_key(root))] = write_table(edge_df, "approx_split_edges")
    return result


def stratified_split_by_time(spark: SparkSession, root: str, p: float = 0.1, salt: str = "time") -> DataFrame:
    """Holdout that covers the whole history evenly: the bands are exact quarters of the rating times."""
    view = rating_view(spark, root)  # titles add no rows
    edges = exact_edges(view, "ts")
    return stratified_holdout(view, p, salt, target="ts", edges=edges).select("rating_id", "ts", "band", "held_out")


_last_edges: dict[tuple, str] = {}


def approx_split_edges(spark: SparkSession, root: str) -> DataFrame:
    """Interior band edges used by the last ``stratified_split_approx`` run on ``root``."""
    key = (spark.sparkContext.applicationId, input_key(root))
    if key not in _last_edges:
        stratified_split_approx(spark, root)
    return spark.read.parquet(_last_edges[key])


def cold_start_repair(spark: SparkSession, root: str) -> DataFrame:
    """Outer-holdout rows whose user or item would be unseen in the remainder.

    These are exactly the rows the first split step moves back to dev.
    """
    df = split_table(spark, root)
    held = df.where(F.col("outer_held"))
    rest = df.where(~F.col("outer_held"))
    flagged = unseen_in(held, rest, ("item_id", "user_id"), "reason")
    return flagged.where(F.col("reason").isNotNull()).select("rating_id", "user_id", "item_id", "rating", "reason")


def inner_cold_start_repair(spark: SparkSession, root: str) -> DataFrame:
    """Inner-holdout (test) rows whose user or item would be unseen in train.

    The second split step draws its holdout from dev; these are the rows it
    moves back to train, with the first unseen key as ``reason``.
    """
    dev = split_table(spark, root).where(F.col("split") != VALIDATION)
    held = dev.where(F.col("inner_held"))
    rest = dev.where(~F.col("inner_held"))
    flagged = unseen_in(held, rest, ("item_id", "user_id"), "reason")
    return flagged.where(F.col("reason").isNotNull()).select("rating_id", "user_id", "item_id", "rating", "reason")


def holdout_keys_in_train(spark: SparkSession, root: str) -> DataFrame:
    """Semi-join check of the inner holdout before repair.

    ``kept`` is true for held-out rows whose item and user both occur among
    the other dev rows; rows with ``kept`` false are the ones a whole-row
    anti-join of the holdout against the semi-joined rows returns. The four
    columns of a rating tell rows apart, so no others are carried.
    """
    dev = split_table(spark, root).where(F.col("split") != VALIDATION)
    held = dev.where(F.col("inner_held")).select(*RATING_COLUMNS)
    rest = dev.where(~F.col("inner_held"))
    items = sent(materialize(rest.select("item_id").distinct(), "items_in_rest"))
    users = rest.select("user_id").distinct()
    semi = materialize(held.join(items, "item_id", "left_semi").join(users, "user_id", "left_semi"), "known_holdout")
    same = [held[c].eqNullSafe(semi[c]) for c in RATING_COLUMNS]
    dropped = held.join(semi, same, "left_anti")
    both = semi.withColumn("kept", F.lit(True)).unionByName(dropped.withColumn("kept", F.lit(False)))
    return with_derived(both).select("rating_id", "user_id", "item_id", "kept")


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct users and items, and mean rating of each split."""
    return three_way_split(spark, root).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered under their own names; tests compare
# the jobs above with it. ``_holdout_sql`` spells out H(X, p, salt).


def _holdout_sql(source: str, p: str, salt: str, held: str, band: str, target: str = "rating") -> str:
    return f"""
  SELECT x.*, {band}, rn <= ceil({p} * band_n) AS {held}
  FROM (
    SELECT x.*, {band},
           row_number() OVER (PARTITION BY {band} ORDER BY md5('{salt}:' || rating_id), rating_id) AS rn,
           count(*) OVER (PARTITION BY {band}) AS band_n
    FROM (
      SELECT x.*,
             CAST(coalesce({target} > e[1], false) AS INTEGER)
           + CAST(coalesce({target} > e[2], false) AS INTEGER)
           + CAST(coalesce({target} > e[3], false) AS INTEGER) AS {band}
      FROM {source} x,
           (SELECT list_slice(s, 2, len(s) - 1) AS e
            FROM (SELECT list_sort(list_distinct(quantile_cont({target}, [0, 0.25, 0.5, 0.75, 1]))) AS s
                  FROM {source}))
    ) x
  ) x"""


THREE_WAY_SPLIT_CTE = f"""
WITH e AS ({ENRICHED_RATINGS_SQL}),
o AS ({_holdout_sql("e", "0.1", "outer", "outer_held", "outer_band")}),
o_rest AS (SELECT * FROM o WHERE NOT outer_held),
s1 AS (
  SELECT o.*, outer_held AND item_id IN (SELECT item_id FROM o_rest)
                         AND user_id IN (SELECT user_id FROM o_rest) AS is_validation
  FROM o
),
dev AS (SELECT rating_id, user_id, item_id, rating, ts, day, title, genres FROM s1 WHERE NOT is_validation),
i AS ({_holdout_sql("dev", "0.2", "inner", "inner_held", "inner_band")}),
i_rest AS (SELECT * FROM i WHERE NOT inner_held),
s2 AS (
  SELECT i.*, inner_held AND item_id IN (SELECT item_id FROM i_rest)
                         AND user_id IN (SELECT user_id FROM i_rest) AS is_test
  FROM i
),
split AS (
  SELECT rating_id, user_id, item_id, rating, ts, day, title, genres,
         CASE WHEN is_test THEN 'test' ELSE 'train' END AS split FROM s2
  UNION ALL
  SELECT rating_id, user_id, item_id, rating, ts, day, title, genres, 'validation' AS split
  FROM s1 WHERE is_validation
)"""

THREE_WAY_SPLIT_SQL = THREE_WAY_SPLIT_CTE + "\nSELECT * FROM split"

STRATIFIED_SPLIT_SQL = f"""
WITH e AS ({ENRICHED_RATINGS_SQL}),
o AS ({_holdout_sql("e", "0.1", "outer", "held_out", "band")})
SELECT rating_id, rating, band, held_out FROM o
"""

STRATIFIED_SPLIT_BY_TIME_SQL = f"""
WITH e AS ({ENRICHED_RATINGS_SQL}),
o AS ({_holdout_sql("e", "0.1", "time", "held_out", "band", "ts")})
SELECT rating_id, ts, band, held_out FROM o
"""

COLD_START_REPAIR_SQL = f"""
WITH e AS ({ENRICHED_RATINGS_SQL}),
o AS ({_holdout_sql("e", "0.1", "outer", "held_out", "band")}),
rest AS (SELECT * FROM o WHERE NOT held_out)
SELECT rating_id, user_id, item_id, rating,
       CASE WHEN item_id NOT IN (SELECT item_id FROM rest) THEN 'item' ELSE 'user' END AS reason
FROM o
WHERE held_out AND (item_id NOT IN (SELECT item_id FROM rest) OR user_id NOT IN (SELECT user_id FROM rest))
"""

INNER_COLD_START_REPAIR_SQL = THREE_WAY_SPLIT_CTE + """
SELECT rating_id, user_id, item_id, rating,
       CASE WHEN item_id NOT IN (SELECT item_id FROM i_rest) THEN 'item' ELSE 'user' END AS reason
FROM i
WHERE inner_held
  AND (item_id NOT IN (SELECT item_id FROM i_rest) OR user_id NOT IN (SELECT user_id FROM i_rest))
"""

HOLDOUT_KEYS_IN_TRAIN_SQL = THREE_WAY_SPLIT_CTE + """
SELECT rating_id, user_id, item_id,
       item_id IN (SELECT item_id FROM i_rest) AND user_id IN (SELECT user_id FROM i_rest) AS kept
FROM i WHERE inner_held
"""

SPLIT_SUMMARY_SQL = THREE_WAY_SPLIT_CTE + """
SELECT split, count(*) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating
FROM split GROUP BY split
"""
