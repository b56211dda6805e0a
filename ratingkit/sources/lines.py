"""Parsing of '::'-delimited rating and catalog text.

Delivered rating lines look like ``user::item::rating::epoch_seconds`` and
catalog lines like ``item_id::title::genres``. Parsing is done with built-in
string functions (``split``, ``regexp``, ``try_cast``), so malformed text
becomes a quarantine reason instead of an error, under any ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.columns import is_valid_rating
from ratingkit.sources.tables import RATINGS_SCHEMA

FIELD_SEPARATOR = "::"
# Blanks allowed around a field.
_BLANKS = r"^[ \t]+|[ \t]+\z"
# Patterns end in \z, since $ would also match before a line break.
_SIGNED_INT = r"^[+-]?[0-9]+\z"
_UNSIGNED_INT = r"^[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_RETRY_SUFFIX = r"\.retry\z"


def _strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, _BLANKS, "")


def clean_line(value: Column) -> Column:
    """Drop one leading byte-order mark and all trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(value, "^\\x{FEFF}", ""), r"\r+\z", "")


def _settled(df: DataFrame) -> DataFrame:
    """End a chain of parsing projections.

    Spark pushes a filter on a derived column below the projections that
    compute it by substituting their expressions, which would re-run the
    whole parse once per reference inside the filter. Passing the parsed
    rows through a generator (one struct per row) keeps every later filter
    on the parsed values themselves.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _integer_field(text: Column, pattern: str) -> Column:
    """The field as a 64-bit integer, or null when it is not one."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def with_parsed_rating(df: DataFrame, value: str = "value", signed: bool = False) -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating``, ``ts`` and ``reason`` parsed from ``value``.

    The fields are null unless the line is accepted; ``reason`` is null when
    it is accepted, else why it was rejected. A line is accepted when the
    cleaned text has exactly four '::' fields: a signed integer user, an
    unsigned integer item, a '.'-decimal rating on the half-star scale and an
    unsigned integer of epoch seconds, each fitting 64 bits; blanks around
    fields are allowed. With ``signed`` the item and the time may have a sign too.

    Each step is its own projection, so every intermediate (cleaned text,
    split parts, trimmed fields) is computed once per line.
    """
    keep = df.columns
    item_or_time = _SIGNED_INT if signed else _UNSIGNED_INT
    step = df.withColumn("_clean", clean_line(F.col(value)))
    step = step.withColumn("_parts", F.split("_clean", FIELD_SEPARATOR, -1))
    step = step.select(
        *keep,
        (F.col("_clean") == "").alias("_empty"),
        F.size("_parts").alias("_n"),
        *[_strip_blanks(F.get(F.col("_parts"), i)).alias(f"_f{i}") for i in range(4)],
    )
    step = step.select(
        *keep,
        "_empty",
        "_n",
        _integer_field(F.col("_f0"), _SIGNED_INT).alias("_user"),
        _integer_field(F.col("_f1"), item_or_time).alias("_item"),
        F.when(F.col("_f2").rlike(_DECIMAL), F.col("_f2").try_cast("double")).alias("_rating"),
        _integer_field(F.col("_f3"), item_or_time).alias("_ts"),
    )
    reason = (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(F.col("_n") != 4, F.lit("field_count"))
        .when(F.col("_user").isNull(), F.lit("user_id"))
        .when(F.col("_item").isNull(), F.lit("item_id"))
        .when(F.col("_rating").isNull(), F.lit("rating_format"))
        .when(~is_valid_rating("_rating"), F.lit("rating_scale"))
        .when(F.col("_ts").isNull(), F.lit("ts"))
    )
    step = step.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return _settled(
        step.select(
            *keep,
            F.when(ok, F.col("_user")).alias("user_id"),
            F.when(ok, F.col("_item")).alias("item_id"),
            F.when(ok, F.col("_rating")).alias("rating"),
            F.when(ok, F.col("_ts")).alias("ts"),
            "reason",
        )
    )


def delivery_key(source: str | Column = "source") -> Column:
    """Name of the delivered file with a trailing '.retry' removed."""
    s = F.col(source) if isinstance(source, str) else source
    return F.regexp_replace(s, _RETRY_SUFFIX, "")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``rating_lines`` rows; every input row is kept.

    Output: line_id, source, line_no, value, arrived_at, delivery_source,
    user_id, item_id, rating, ts, reason (null for accepted lines).
    """
    base = lines.select(
        "line_id",
        "source",
        "line_no",
        "value",
        "arrived_at",
        delivery_key("source").alias("delivery_source"),
    )
    return with_parsed_rating(base)


def with_item_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add (item_id, title, genres) split from a catalog line in ``value``.

    At most three parts, left to right: any further '::' stays inside the
    genres part and missing parts are ''. The id is the first part read as a
    number, allowing surrounding blanks; it is null unless the number is whole
    and fits 64 bits ('12.0' gives 12, 'bad' or a byte-order mark give null).
    Title and genres are kept exactly as given.
    """
    keep = df.columns
    step = df.withColumn("_parts", F.split(F.col(value), FIELD_SEPARATOR, 3))
    step = step.select(
        *keep,
        _strip_blanks(F.coalesce(F.get(F.col("_parts"), 0), F.lit(""))).alias("_id"),
        F.coalesce(F.get(F.col("_parts"), 1), F.lit("")).alias("title"),
        F.coalesce(F.get(F.col("_parts"), 2), F.lit("")).alias("genres"),
    )
    item_id = _integer_field(F.regexp_replace("_id", r"\.0*\z", ""), _SIGNED_INT)
    return _settled(step.select(*keep, item_id.alias("item_id"), "title", "genres"))


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """Parse ``title_lines`` rows: line_id, source, line_no, value, item_id, title, genres."""
    return with_item_fields(lines.select("line_id", "source", "line_no", "value"))


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``user::item::rating::epoch_seconds`` files.

    Lines are judged like delivered ones (see ``with_parsed_rating``), but any
    64-bit item and time is read, also those before 1970. Rejected lines are left out.
    """
    lines = with_parsed_rating(spark.read.text(path), signed=True)
    return lines.filter("reason is null").select(*RATINGS_SCHEMA.names)


def read_item_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``item_id::title::genres`` files with the three-field rule.

    Not the CSV reader: catalog lines have no quoting rules, and a title may
    start with a quote or contain further separators.
    """
    return with_item_fields(spark.read.text(path)).select("item_id", "title", "genres")
