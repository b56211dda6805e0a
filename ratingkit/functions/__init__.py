"""Column expressions shared by the jobs. All are built-in Spark functions,
so they run inside whole-stage code generation and never depend on the
session time zone or ANSI setting."""

from ratingkit.functions.columns import (
    holdout_order_hash,
    is_valid_rating,
    rating_id,
    utc_day,
    utc_instant,
    utc_year,
)

__all__ = [
    "holdout_order_hash",
    "is_valid_rating",
    "rating_id",
    "utc_day",
    "utc_instant",
    "utc_year",
]
