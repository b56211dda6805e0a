"""Lasting rating log, current ratings and catalog that grow with each delivered file.

The tables live below one folder and are only ever appended to, so a small
delivery costs a small write however long the log is:

* ``versions``: every rating of the bulk log and every kept delivered line.
  The log and the current ratings are read from it.
* ``catalog_lines``: usable catalog lines; merged into the titles on reading.
* ``quarantine``: rejected rating lines with their reason.
* ``applied``: what each delivered file changed. It is written last, and a file
  missing from it is applied (again) by the next run; readers count repeated rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.plans.data import (
    RATING_COLUMNS,
    append_rating_log,
    keep_first_delivery,
    merge_latest_ratings,
    rating_view,
    upsert_catalog,
)
from ratingkit.sources.lines import parse_rating_lines, parse_title_lines
from ratingkit.sources.tables import read_table
from ratingkit.workspace import materialize, new_path

PAIR = ["user_id", "item_id"]
SCHEMAS = {
    "versions": "user_id bigint, item_id bigint, rating double, ts bigint, arrived_at timestamp, source string",
    "catalog_lines": "source string, line_no bigint, item_id bigint, title string, genres string",
    "quarantine": "line_id bigint, source string, line_no bigint, value string, reason string",
    "applied": "source string, n_lines bigint, n_rejected bigint, n_copies bigint, n_added bigint, n_changed bigint",
}


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables}/{name}")


def _append(rows: DataFrame, tables: str, name: str) -> None:
    columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    rows.select(*columns).write.mode("append").parquet(f"{tables}/{name}")


def current_log(spark: SparkSession, tables: str) -> DataFrame:
    """The rating log: each distinct rating of the bulk log and the applied files once."""
    versions = _read(spark, tables, "versions")
    return append_rating_log(versions.where("source is null"), versions.where("source is not null"))


def current_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """The current rating of every user and item, corrections of the applied files included."""
    versions = _read(spark, tables, "versions")
    return merge_latest_ratings(versions.where("source is null"), versions.where("source is not null"))


def current_catalog(spark: SparkSession, root: str, tables: str) -> DataFrame:
    """The titles with the applied catalog lines merged in."""
    return upsert_catalog(read_table(spark, root, "titles"), _read(spark, tables, "catalog_lines"))


def count_changes(before: DataFrame, kept: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, the ratings it adds (``n_added``) and the pairs whose current rating it changes (``n_changed``).

    ``before`` and ``kept`` are rows of ``versions``, the latter those of the new
    files. ``files`` has each file's ``source`` and ``first_arrival``; files take
    effect in the order of both. All files are counted in one pass.
    """
    kept = kept.join(files.select("source", "first_arrival"), "source")
    new = kept.join(before, RATING_COLUMNS, "left_anti").groupBy(*RATING_COLUMNS)
    added = new.agg(F.min(F.struct("first_arrival", "source")).alias("f")).groupBy(F.col("f.source").alias("source"))
    added = added.agg(F.count(F.lit(1)).alias("n_added"))

    best = F.max(F.struct("ts", F.col("source").isNotNull().alias("from_lines"), "arrived_at", "rating")).alias("best")
    old = before.join(kept.select(*PAIR).distinct(), PAIR, "left_semi").groupBy(*PAIR).agg(best)
    old = old.withColumns({"first_arrival": F.lit(None).cast("timestamp"), "source": F.lit(None).cast("string")})
    steps = kept.groupBy(*PAIR, "first_arrival", "source").agg(best).unionByName(old)
    order = Window.partitionBy(*PAIR).orderBy(F.asc_nulls_first("first_arrival"), F.asc_nulls_first("source"))
    steps = steps.withColumn("now", F.max("best").over(order)).withColumn("was", F.lag("now").over(order))
    same = (F.col("now.ts") == F.col("was.ts")) & (F.col("now.rating") == F.col("was.rating"))
    changed = steps.where(F.col("source").isNotNull() & (F.col("was").isNull() | ~same))
    return added.join(changed.groupBy("source").agg(F.count(F.lit(1)).alias("n_changed")), "source", "full")


LASTING_SETTING = "spark.ratingkit.tables"
_homes: dict[tuple[str, str], str] = {}


def lasting_folder(spark: SparkSession, root: str) -> str:
    """Where lasting tables are kept when no folder is given.

    The session setting ``spark.ratingkit.tables`` names a folder on shared storage that later
    applications find again. Without it the tables last as long as the application, one folder for each ``root``.
    """
    named = spark.conf.get(LASTING_SETTING, None)
    home = (spark.sparkContext.applicationId, root)
    return named or _homes.setdefault(home, new_path(spark, "lasting"))


def apply_deliveries(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Apply every delivered file that the tables do not hold yet, and report what each file changed.

    ``tables`` is the folder of the lasting tables, on shared storage; by default
    that of :func:`lasting_folder`. The first run
    loads the bulk log. One row per applied file, those of earlier runs included:
    ``n_lines``, ``n_rejected``, ``n_copies`` (accepted lines that repeat a
    delivered one), ``n_added`` and ``n_changed``.
    """
    tables = tables or lasting_folder(spark, root)
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{tables}/{name}")

    if _read(spark, tables, "versions").where("source is null").isEmpty():
        bulk = rating_view(spark, root).withColumns(
            {"arrived_at": F.lit(None).cast("timestamp"), "source": F.lit(None).cast("string")}
        )
        _append(bulk, tables, "versions")

    titles = parse_title_lines(read_table(spark, root, "title_lines")).where(F.col("item_id").isNotNull())
    _append(titles.join(_read(spark, tables, "catalog_lines"), "source", "left_anti"), tables, "catalog_lines")

    parsed = parse_rating_lines(read_table(spark, root, "rating_lines"))
    applied = _read(spark, tables, "applied").select("source")
    files = parsed.groupBy("source").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("reason").alias("n_rejected"),
    )
    files = materialize(files.join(applied, "source", "left_anti"), "new_files")
    if not files.isEmpty():
        _append(parsed.where("reason is not null").join(files.select("source"), "source"), tables, "quarantine")
        kept = keep_first_delivery(parsed.where("reason is null")).join(files.select("source"), "source")
        kept = materialize(kept, "new_lines")
        # Rows that an interrupted run left of these files are not counted as known.
        known = _read(spark, tables, "versions").join(files.select("source"), "source", "left_anti")
        report = files.join(kept.groupBy("source").agg(F.count(F.lit(1)).alias("n_kept")), "source", "left")
        report = report.join(count_changes(known, kept, files), "source", "left").fillna(0)
        report = report.withColumn("n_copies", F.col("n_lines") - F.col("n_rejected") - F.col("n_kept"))
        report = materialize(report, "delivery_report")
        _append(kept, tables, "versions")
        _append(report, tables, "applied")
    return _read(spark, tables, "applied")
