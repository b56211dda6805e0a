"""Validated rating view, catalog and log maintenance jobs.

Every analysis reads ``rating_view``: the valid rows of the bulk rating log,
repeated loads counted once, with a row id and UTC day. The other jobs here
keep the catalog and the log current as raw text lines are delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.functions.columns import is_valid_rating, rating_id, utc_day
from ratingkit.sources.lines import parse_rating_lines, parse_title_lines
from ratingkit.sources.tables import read_table
from ratingkit.workspace import cached_table, input_key

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
VIEW_COLUMNS = ["rating_id", *RATING_COLUMNS, "day"]
ENRICHED_COLUMNS = [*VIEW_COLUMNS, "title", "genres"]


# ---------------------------------------------------------------- rating view


def rating_rejection_reason() -> F.Column:
    """Why a bulk-log row is not a valid rating, or null when it is one."""
    r, ts = F.col("rating"), F.col("ts")
    return (
        F.when(r.isNull(), F.lit("rating_null"))
        .when(~is_valid_rating(r), F.lit("rating_scale"))
        .when(ts.isNull(), F.lit("ts_null"))
    )


def build_rating_view(ratings: DataFrame) -> DataFrame:
    """Distinct valid rows of ``ratings`` with ``rating_id`` and UTC ``day``.

    Rows equal in all four columns count once; re-ratings of a pair at
    another time or value stay separate. Rows are dealt out by user, who rates an
    item a few times at most: files that hold a user's rows together are half as
    large, and later sums by user shrink before they are shuffled.
    """
    valid = ratings.where(rating_rejection_reason().isNull()).select(*RATING_COLUMNS)
    return with_derived(valid.repartition("user_id").distinct()).select(*VIEW_COLUMNS)


def with_derived(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``rating_id`` and ``day`` that follow from their other columns.

    Tables of ratings are written without the two, which would double their size.
    """
    return rows.withColumns({"rating_id": rating_id(), "day": utc_day("ts")})


def rating_view(spark: SparkSession, root: str) -> DataFrame:
    """The validated rating set, written once per session as a table, with the quarantine beside it."""

    def build() -> DataFrame:
        rating_quarantine(spark, root)
        return build_rating_view(read_table(spark, root, "ratings")).select(*RATING_COLUMNS)

    written = cached_table(spark, ("rating_view", input_key(root, ("ratings",))), build, "rating_view")
    return with_derived(written).select(*VIEW_COLUMNS)


def rating_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the bulk log that are not valid ratings, each with its reason."""
    ratings = read_table(spark, root, "ratings")
    return cached_table(
        spark,
        ("rating_quarantine", input_key(root, ("ratings",))),
        lambda: ratings.withColumn("reason", rating_rejection_reason()).where(F.col("reason").isNotNull()),
        "rating_quarantine",
    )


def rating_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Invalid bulk-log rows per rejection reason, with their share of all rows.

    ``reason`` is the first failed check: ``rating_null``, ``rating_scale``
    (off the half-star scale or NaN), ``ts_null``. ``n_rows`` counts every
    copy, ``n_distinct_rows`` rows equal in all four columns once. Totals come
    from one map-side-combined aggregate over at most four groups; the
    distinct count only shuffles the quarantined rows.
    """
    ratings = read_table(spark, root, "ratings")
    totals = ratings.groupBy(rating_rejection_reason().alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))
    all_rows = Window.partitionBy()
    totals = totals.withColumn("share_of_rows", F.col("n_rows") / F.sum("n_rows").over(all_rows))
    distinct = (
        rating_quarantine(spark, root)
        .select("reason", *RATING_COLUMNS)
        .distinct()
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    )
    return totals.where(F.col("reason").isNotNull()).join(distinct, "reason", "left").select(
        "reason",
        "n_rows",
        F.coalesce(F.col("n_distinct_rows"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        "share_of_rows",
    )


def rating_times(spark: SparkSession, root: str) -> DataFrame:
    """Each valid rating's epoch seconds as a UTC instant and its UTC day."""
    return rating_view(spark, root).select(
        "rating_id",
        "ts",
        F.timestamp_seconds("ts").alias("rated_at"),
        "day",
    )


def repeated_ratings_report(spark: SparkSession, root: str) -> DataFrame:
    """How often bulk-log rows repeat exactly and how often pairs are re-rated.

    All rows count, invalid ones included; grouping treats nulls as equal.
    Two map-side-combined aggregates: by whole row, then by pair.
    """
    ratings = read_table(spark, root, "ratings")
    copies = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_pair = copies.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("rows"),
        F.max("copies").alias("max_copies"),
    )
    return per_pair.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("versions") > 1).alias("n_rerated_pairs"),
        F.max("max_copies").cast("bigint").alias("max_copies"),
    )


# ---------------------------------------------------------------- enrichment


#: Up to so many items (a few hundred MB) the catalog goes to every task.
SENT_ITEMS = 2_000_000


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog to join ratings with: they stay where they are unless it is too large to be sent to them."""
    titles = read_table(spark, root, "titles")
    return F.broadcast(titles) if titles.count() <= SENT_ITEMS else titles


def enrich(view: DataFrame, titles: DataFrame) -> DataFrame:
    """Left-join title and genres onto each rating; unmatched items keep null text.

    The catalog has one row per item, so no rating is repeated or lost. Adaptive
    execution splits the partition of a hot item if a large catalog is sort-merged.
    """
    return view.join(titles.select("item_id", "title", "genres"), "item_id", "left").select(
        *ENRICHED_COLUMNS
    )


def enriched_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings with their item's title and genres; items without a title are reported in a table."""
    unmatched_ratings(spark, root)
    return enrich(rating_view(spark, root), catalog(spark, root))


def unmatched_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per item missing from the catalog: ratings, distinct users and time range."""

    def build() -> DataFrame:
        titles = read_table(spark, root, "titles").select("item_id")
        missing = rating_view(spark, root).join(titles, "item_id", "left_anti")
        return missing.groupBy("item_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )

    return cached_table(spark, ("unmatched_ratings", input_key(root)), build, "unmatched_ratings")


# ---------------------------------------------------------------- delivered lines


def parsed_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse_rating_lines(read_table(spark, root, "rating_lines"))


def keep_first_delivery(accepted: DataFrame) -> DataFrame:
    """Among accepted lines with one delivery key keep the earliest arrival.

    The key is the file name without '.retry' plus the line number; ties on
    arrival go to the smaller line_id. A grouped ``min`` over a struct ordered
    (arrived_at, line_id) picks the winner with map-side combine, no window.
    """
    winner = F.min(
        F.struct("arrived_at", "line_id", "source", "user_id", "item_id", "rating", "ts")
    ).alias("w")
    return accepted.groupBy("delivery_source", "line_no").agg(winner).select(
        F.col("w.line_id").alias("line_id"),
        F.col("w.source").alias("source"),
        F.col("w.arrived_at").alias("arrived_at"),
        F.col("w.user_id").alias("user_id"),
        F.col("w.item_id").alias("item_id"),
        F.col("w.rating").alias("rating"),
        F.col("w.ts").alias("ts"),
    )


def ingest_rating_lines_frame(lines: DataFrame) -> DataFrame:
    parsed = parse_rating_lines(lines)
    return keep_first_delivery(parsed.where(F.col("reason").isNull()))


def ingest_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed ratings from delivered lines, malformed lines and re-deliveries removed.

    The accepted rows are written as a table, and the rejected lines as
    another, which ``rating_line_quarantine`` returns.
    """

    def build() -> DataFrame:
        rating_line_quarantine(spark, root)
        return ingest_rating_lines_frame(read_table(spark, root, "rating_lines"))

    return cached_table(spark, ("ingest_rating_lines", input_key(root, ("rating_lines",))), build, "ingested_rating_lines")


def rating_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rating lines with line_id, source, line_no, value and reason."""
    return cached_table(
        spark,
        ("rating_line_quarantine", input_key(root, ("rating_lines",))),
        lambda: parsed_rating_lines(spark, root)
        .where(F.col("reason").isNotNull())
        .select("line_id", "source", "line_no", "value", "reason"),
        "rating_line_quarantine",
    )


def ingest_title_lines(spark: SparkSession, root: str) -> DataFrame:
    """Catalog lines split into item id, title and genres, one row per line; unusable ones are also quarantined."""
    title_line_quarantine(spark, root)
    parsed = parse_title_lines(read_table(spark, root, "title_lines"))
    return parsed.select("line_id", "item_id", "title", "genres")


def title_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Catalog lines without a usable item id, with line_id and value."""
    parsed = parse_title_lines(read_table(spark, root, "title_lines"))
    return cached_table(
        spark,
        ("title_line_quarantine", input_key(root, ("title_lines",))),
        lambda: parsed.where(F.col("item_id").isNull()).select("line_id", "value"),
        "title_line_quarantine",
    )


def upsert_catalog(titles: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Merge parsed catalog lines into the catalog.

    For each item the last line in (source, line_no) order replaces the
    catalog row; items without a line keep theirs unchanged.
    """
    lines = parsed_lines.where(F.col("item_id").isNotNull())
    latest = lines.groupBy("item_id").agg(
        F.max_by(F.struct("title", "genres"), F.struct("source", "line_no")).alias("new")
    )
    merged = titles.select("item_id", "title", "genres").join(latest, "item_id", "full")
    has_line = F.col("new").isNotNull()
    return merged.select(
        "item_id",
        F.when(has_line, F.col("new.title")).otherwise(F.col("title")).alias("title"),
        F.when(has_line, F.col("new.genres")).otherwise(F.col("genres")).alias("genres"),
    )


def catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with delivered lines merged in, written as a table; unusable lines are quarantined."""
    title_line_quarantine(spark, root)
    return cached_table(
        spark,
        ("catalog_upsert", input_key(root)),
        lambda: upsert_catalog(
            read_table(spark, root, "titles"),
            parse_title_lines(read_table(spark, root, "title_lines")),
        ),
        "catalog",
    )


def append_rating_log(view: DataFrame, ingested: DataFrame) -> DataFrame:
    """Union of the bulk view and ingested lines, each distinct rating once.

    Re-running with the same inputs gives the same rows, so a repeated
    append adds nothing.
    """
    both = view.select(*RATING_COLUMNS).unionByName(ingested.select(*RATING_COLUMNS)).distinct()
    return both.select(rating_id().alias("rating_id"), *RATING_COLUMNS, utc_day("ts").alias("day"))


def rating_log_append(spark: SparkSession, root: str) -> DataFrame:
    """The bulk log with newly delivered ratings appended, written as a table.

    A second run with the same inputs finds that table and adds nothing.
    """
    return cached_table(
        spark,
        ("rating_log", input_key(root, ("ratings", "rating_lines"))),
        lambda: append_rating_log(rating_view(spark, root), ingest_rating_lines(spark, root)),
        "rating_log",
    )


def merge_latest_ratings(view: DataFrame, ingested: DataFrame) -> DataFrame:
    """The current rating of every user-item pair.

    The candidate with the greatest ts wins; on equal ts a delivered line beats
    a bulk row, then a later arrival, then the higher rating. Candidates are dealt
    out by user once, which serves both the count of versions and the choice.
    """
    bulk = view.select(
        *RATING_COLUMNS,
        F.lit(False).alias("from_lines"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
    )
    lines = ingested.select(*RATING_COLUMNS, F.lit(True).alias("from_lines"), "arrived_at")
    candidates = bulk.unionByName(lines).repartition("user_id")
    order = F.struct("ts", "from_lines", "arrived_at", "rating")
    return candidates.groupBy("user_id", "item_id").agg(
        F.max_by(F.struct("rating", "ts", "from_lines"), order).alias("w"),
        F.count_distinct("rating", "ts").alias("n_versions"),
    ).select(
        "user_id",
        "item_id",
        F.col("w.rating").alias("rating"),
        F.col("w.ts").alias("ts"),
        "n_versions",
        F.col("w.from_lines").alias("from_lines"),
    )


def latest_rating_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """Bulk log and delivered corrections merged by (user_id, item_id), written as a table.

    The table is merged again only when ratings or lines have changed.
    """
    return cached_table(
        spark,
        ("current_ratings", input_key(root, ("ratings", "rating_lines"))),
        lambda: merge_latest_ratings(rating_view(spark, root), ingest_rating_lines(spark, root)),
        "current_ratings",
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their own names. Tests
# compare the jobs above with these statements.

RATING_VIEW_SQL = """
SELECT concat_ws(':', user_id, item_id, ts, CAST(rating * 2 AS BIGINT)) AS rating_id,
       user_id, item_id, rating, ts,
       CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day
FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings
      WHERE rating IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating)
        AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2))
"""

ENRICHED_RATINGS_SQL = f"""
SELECT v.rating_id, v.user_id, v.item_id, v.rating, v.ts, v.day, t.title, t.genres
FROM ({RATING_VIEW_SQL}) v LEFT JOIN titles t ON v.item_id = t.item_id
"""

UNMATCHED_RATINGS_SQL = f"""
SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS n_users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({RATING_VIEW_SQL}) v
WHERE item_id NOT IN (SELECT item_id FROM titles)
GROUP BY item_id
"""

RATING_QUARANTINE_REPORT_SQL = """
WITH tagged AS (
  SELECT *,
         CASE WHEN rating IS NULL THEN 'rating_null'
              WHEN isnan(rating) OR rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2)
                THEN 'rating_scale'
              WHEN ts IS NULL THEN 'ts_null'
         END AS reason
  FROM ratings
)
SELECT reason, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM tagged t2
                              WHERE t2.reason = t.reason)) AS n_distinct_rows,
       count(*) / (SELECT count(*) FROM ratings) AS share_of_rows
FROM tagged t
WHERE reason IS NOT NULL
GROUP BY reason
"""

RATING_TIMES_SQL = f"""
SELECT rating_id, ts, to_timestamp(ts) AS rated_at, day
FROM ({RATING_VIEW_SQL}) v
"""

REPEATED_RATINGS_REPORT_SQL = """
WITH copies AS (
  SELECT user_id, item_id, rating, ts, count(*) AS copies
  FROM ratings GROUP BY ALL
), pairs AS (
  SELECT user_id, item_id, count(*) AS versions FROM copies GROUP BY ALL
)
SELECT (SELECT sum(copies) FROM copies)::BIGINT AS n_rows,
       (SELECT count(*) FROM copies) AS n_distinct_rows,
       (SELECT count(*) FROM pairs) AS n_pairs,
       (SELECT count(*) FROM pairs WHERE versions > 1) AS n_rerated_pairs,
       (SELECT max(copies) FROM copies) AS max_copies
"""

_PARSED_RATING_LINES_SQL = r"""
SELECT line_id, source, line_no, value, arrived_at,
       regexp_replace(source, '\.retry$', '') AS delivery_source,
       parts, cleaned,
       trim(parts[1], ' \t') AS u, trim(parts[2], ' \t') AS i,
       trim(parts[3], ' \t') AS r, trim(parts[4], ' \t') AS t
FROM (
  SELECT *, string_split(cleaned, '::') AS parts
  FROM (SELECT *, regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r+$', '') AS cleaned
        FROM rating_lines)
)
"""

_TYPED_RATING_LINES_SQL = rf"""
WITH p AS ({_PARSED_RATING_LINES_SQL}),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(i, '[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(r AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ts
  FROM p
)"""

INGEST_RATING_LINES_SQL = _TYPED_RATING_LINES_SQL + r""",
accepted AS (
  SELECT * FROM typed
  WHERE cleaned <> '' AND len(parts) = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL
    AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2) AND ts IS NOT NULL
)
SELECT line_id, source, arrived_at, user_id, item_id, rating, ts
FROM (SELECT *, row_number() OVER (PARTITION BY delivery_source, line_no
                                   ORDER BY arrived_at, line_id) AS rn FROM accepted)
WHERE rn = 1
"""

RATING_LINE_QUARANTINE_SQL = _TYPED_RATING_LINES_SQL + """
SELECT line_id, source, line_no, value, reason
FROM (
  SELECT *,
    CASE WHEN cleaned = '' THEN 'empty'
         WHEN len(parts) <> 4 THEN 'field_count'
         WHEN user_id IS NULL THEN 'user_id'
         WHEN item_id IS NULL THEN 'item_id'
         WHEN rating IS NULL THEN 'rating_format'
         WHEN isnan(rating) OR rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2) THEN 'rating_scale'
         WHEN ts IS NULL THEN 'ts'
    END AS reason
  FROM typed
)
WHERE reason IS NOT NULL
"""

_PARSED_TITLE_LINES_SQL = r"""
SELECT line_id, source, line_no, value,
  CASE WHEN regexp_full_match(trim(head, ' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        AND TRY_CAST(trim(head, ' \t') AS DECIMAL(38, 6)) = floor(TRY_CAST(trim(head, ' \t') AS DECIMAL(38, 6)))
       THEN TRY_CAST(TRY_CAST(trim(head, ' \t') AS DECIMAL(38, 6)) AS BIGINT) END AS item_id,
  CASE WHEN p1 = 0 THEN '' ELSE substr(rest1, 1, CASE WHEN p2 = 0 THEN length(rest1) ELSE p2 - 1 END) END AS title,
  CASE WHEN p1 = 0 OR p2 = 0 THEN '' ELSE substr(rest1, p2 + 2) END AS genres
FROM (
  SELECT *, strpos(rest1, '::') AS p2
  FROM (
    SELECT *, CASE WHEN p1 = 0 THEN value ELSE substr(value, 1, p1 - 1) END AS head,
              CASE WHEN p1 = 0 THEN '' ELSE substr(value, p1 + 2) END AS rest1
    FROM (SELECT *, strpos(value, '::') AS p1 FROM title_lines)
  )
)
"""

INGEST_TITLE_LINES_SQL = f"""
SELECT line_id, item_id, title, genres FROM ({_PARSED_TITLE_LINES_SQL})
"""

TITLE_LINE_QUARANTINE_SQL = f"""
SELECT line_id, value FROM ({_PARSED_TITLE_LINES_SQL}) WHERE item_id IS NULL
"""

CATALOG_UPSERT_SQL = f"""
WITH lines AS (SELECT * FROM ({_PARSED_TITLE_LINES_SQL}) WHERE item_id IS NOT NULL),
latest AS (
  SELECT item_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY source DESC, line_no DESC) AS rn FROM lines)
  WHERE rn = 1
)
SELECT coalesce(l.item_id, t.item_id) AS item_id,
       CASE WHEN l.item_id IS NOT NULL THEN l.title ELSE t.title END AS title,
       CASE WHEN l.item_id IS NOT NULL THEN l.genres ELSE t.genres END AS genres
FROM titles t FULL OUTER JOIN latest l ON t.item_id = l.item_id
"""

RATING_LOG_APPEND_SQL = f"""
SELECT concat_ws(':', user_id, item_id, ts, CAST(rating * 2 AS BIGINT)) AS rating_id,
       user_id, item_id, rating, ts,
       CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day
FROM (SELECT user_id, item_id, rating, ts FROM ({RATING_VIEW_SQL})
      UNION
      SELECT user_id, item_id, rating, ts FROM ({INGEST_RATING_LINES_SQL}))
"""

LATEST_RATING_PER_PAIR_SQL = f"""
WITH c AS (
  SELECT user_id, item_id, rating, ts, false AS from_lines, NULL::TIMESTAMPTZ AS arrived_at
  FROM ({RATING_VIEW_SQL})
  UNION ALL
  SELECT user_id, item_id, rating, ts, true AS from_lines, arrived_at
  FROM ({INGEST_RATING_LINES_SQL})
)
SELECT user_id, item_id, rating, ts, n_versions, from_lines FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
           ORDER BY ts DESC, from_lines DESC, arrived_at DESC NULLS LAST, rating DESC) AS rn,
         count(DISTINCT (rating, ts)) OVER (PARTITION BY user_id, item_id) AS n_versions
  FROM c)
WHERE rn = 1
"""

DAILY_MEAN_RATING_STREAM_SQL = f"""
SELECT CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day,
       avg(rating) AS mean_rating, count(*) AS n
FROM ({INGEST_RATING_LINES_SQL})
GROUP BY 1
"""
