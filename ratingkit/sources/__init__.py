"""Readers for the rating log, the item catalog and their raw text deliveries."""

from ratingkit.sources.lines import (
    parse_rating_lines,
    parse_title_lines,
    read_item_text,
    read_rating_text,
)
from ratingkit.sources.tables import (
    RATING_LINES_SCHEMA,
    RATINGS_SCHEMA,
    TITLE_LINES_SCHEMA,
    TITLES_SCHEMA,
    read_table,
)

__all__ = [
    "RATINGS_SCHEMA",
    "RATING_LINES_SCHEMA",
    "TITLES_SCHEMA",
    "TITLE_LINES_SCHEMA",
    "parse_rating_lines",
    "parse_title_lines",
    "read_item_text",
    "read_rating_text",
    "read_table",
]
