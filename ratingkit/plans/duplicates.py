"""Catalog items entered twice under different ids, and their ratings brought together."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratingkit.plans.data import CATALOG_UPSERT_SQL, LATEST_RATING_PER_PAIR_SQL, catalog_upsert, latest_rating_per_pair
from ratingkit.workspace import cached_table, input_key

#: The characters that Unicode counts as white space.
_WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANKS = re.compile(f"[{_WHITE_SPACE}]+")


@F.pandas_udf(StringType())
def title_key(titles: pd.Series) -> pd.Series:
    """Titles in lower case, with composed accents and single blanks: equal for the same title."""
    return titles.map(lambda t: _BLANKS.sub(" ", unicodedata.normalize("NFC", t.lower())).strip(" "), na_action="ignore")


def same_titles(catalog: DataFrame) -> DataFrame:
    """``item_id``, ``canonical_id`` and ``title`` of every item that shares its title with another.

    ``canonical_id`` is the smallest ``item_id`` with that title. Null and blank titles match nothing.
    """
    keyed = catalog.select("item_id", "title", title_key("title").alias("_key")).filter("_key != ''")
    groups = keyed.groupBy("_key").agg(F.min("item_id").alias("canonical_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return keyed.join(groups, "_key").select("item_id", "canonical_id", "title")


def duplicate_items(spark: SparkSession, root: str) -> DataFrame:
    """:func:`same_titles` of the merged catalog, written as a table."""
    key = ("duplicate_items", input_key(root, ("titles", "title_lines")))
    return cached_table(spark, key, lambda: same_titles(catalog_upsert(spark, root)), "duplicate_items")


def canonical_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings under canonical item ids, written as a table.

    Where a user rated several copies of an item, the latest rating wins; on equal times a
    delivered line, then the higher rating.
    """

    def build() -> DataFrame:
        ids = duplicate_items(spark, root).select("item_id", "canonical_id")
        rows = latest_rating_per_pair(spark, root).join(ids, "item_id", "left")
        last = F.max_by(F.struct("rating", "ts"), F.struct("ts", "from_lines", "rating")).alias("_last")
        rows = rows.groupBy("user_id", F.coalesce("canonical_id", "item_id").alias("item_id")).agg(last)
        return rows.select("user_id", "item_id", "_last.*")

    return cached_table(spark, ("canonical_ratings", input_key(root)), build, "canonical_ratings")


def merge_duplicate_items(spark: SparkSession, root: str) -> DataFrame:
    """Each item that is in the catalog more than once, with its ratings and those shared with its canonical item.

    Writes the current ratings under canonical ids.
    """
    canonical_ratings(spark, root)
    items = duplicate_items(spark, root)
    rated = latest_rating_per_pair(spark, root).join(items.select("item_id", "canonical_id"), "item_id")
    canonical = rated.filter("item_id = canonical_id").select("user_id", "canonical_id", F.lit(1).alias("_both"))
    counts = rated.join(canonical, ["user_id", "canonical_id"], "left").groupBy("item_id")
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.count("_both").alias("n_common"))
    return items.join(counts, "item_id", "left").fillna(0, ["n", "n_common"]).select("item_id", "canonical_id", "title", "n", "n_common")


_SAME_TITLES_SQL = f"""
k AS (SELECT item_id, title, trim(regexp_replace(nfc_normalize(lower(title)), '[{_WHITE_SPACE}]+', ' ', 'g'), ' ') AS key
      FROM ({CATALOG_UPSERT_SQL})),
d AS (SELECT item_id, title, min(item_id) OVER w AS canonical_id FROM k WHERE key <> ''
      WINDOW w AS (PARTITION BY key) QUALIFY count(*) OVER w > 1),
c AS (SELECT * FROM ({LATEST_RATING_PER_PAIR_SQL}))
"""

MERGE_DUPLICATE_ITEMS_SQL = f"""
WITH {_SAME_TITLES_SQL}
SELECT d.item_id, d.canonical_id, d.title, count(c.user_id) AS n, count(o.user_id) AS n_common
FROM d LEFT JOIN c ON c.item_id = d.item_id
LEFT JOIN c o ON o.item_id = d.canonical_id AND o.user_id = c.user_id
GROUP BY ALL
"""

CANONICAL_RATINGS_SQL = f"""
WITH {_SAME_TITLES_SQL}
SELECT c.user_id, coalesce(d.canonical_id, c.item_id) AS item_id, c.rating, c.ts
FROM c LEFT JOIN d ON c.item_id = d.item_id
QUALIFY row_number() OVER (PARTITION BY c.user_id, coalesce(d.canonical_id, c.item_id)
                           ORDER BY c.ts DESC, from_lines DESC, rating DESC) = 1
"""
