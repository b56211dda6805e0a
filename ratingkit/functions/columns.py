"""Scalar column expressions for ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Rating scale: half stars from 0.5 to 5.
MIN_RATING = 0.5
MAX_RATING = 5.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column = "ts") -> Column:
    """UTC calendar date of epoch seconds: floor(ts / 86400) days after 1970-01-01.

    Integer arithmetic, so the result never depends on the session time zone.
    """
    t = _col(ts)
    days = (t - F.pmod(t, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_instant(ts: str | Column = "ts") -> Column:
    """The instant ``ts`` seconds after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(_col(ts))


def utc_year(ts: str | Column = "ts") -> Column:
    """UTC calendar year of epoch seconds."""
    return F.year(utc_day(ts))


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """True for a rating on the half-star scale [0.5, 5]; false for null or off-scale."""
    r = _col(rating)
    ok = (
        r.isNotNull()
        & ~F.isnan(r)
        & (r >= F.lit(MIN_RATING))
        & (r <= F.lit(MAX_RATING))
        & ((r * 2) == F.floor(r * 2))
    )
    return F.coalesce(ok, F.lit(False))


def rating_id(
    user_id: str | Column = "user_id",
    item_id: str | Column = "item_id",
    ts: str | Column = "ts",
    rating: str | Column = "rating",
) -> Column:
    """Row key of a distinct rating: 'user:item:ts:2*rating', e.g. '7:10:86400:9'."""
    half_stars = (_col(rating) * 2).cast("bigint")
    return F.concat_ws(
        ":",
        _col(user_id).cast("string"),
        _col(item_id).cast("string"),
        _col(ts).cast("string"),
        half_stars.cast("string"),
    )


def holdout_order_hash(salt: str, key: str | Column = "rating_id") -> Column:
    """Seeded sort key for sampling: lower-case hex MD5 of salt || ':' || key.

    MD5 spreads keys uniformly, so sorting by it is a seeded random
    permutation that does not depend on partitioning or row order.
    """
    return F.md5(F.concat(F.lit(salt + ":"), _col(key).cast("string")))
