"""Validation rules for incoming ratings, and counters for staged and dropped rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, isnotnull, when

MIN_STARS, MAX_STARS = 1, 5
STARS = range(MIN_STARS, MAX_STARS + 1)
MIN_LIKED_RATING = 4


def is_complete() -> Column:
    """Check that ``user_id``, ``book_id`` and ``rating`` are all non-null."""
    return isnotnull("user_id") & isnotnull("book_id") & isnotnull("rating")


def is_rating_in_range() -> Column:
    """Check that the rating is one to five stars; null for a null rating."""
    return col("rating").between(MIN_STARS, MAX_STARS)


def is_valid() -> Column:
    """Check that the row can be loaded into the fact table. Never null."""
    return is_complete() & is_rating_in_range()


def is_valid_event() -> Column:
    """Check that the row is valid and has an event timestamp."""
    return is_valid() & isnotnull("rated_at")


def is_liked() -> Column:
    """Check whether the rating is at least four stars."""
    return col("rating") >= MIN_LIKED_RATING


def drop_reason() -> Column:
    """Return the reason a row is dropped, or null if it is valid. Null checks take precedence."""
    return when(~is_complete(), "null_value").when(
        ~is_rating_in_range(), "out_of_range"
    )


def cleaning_counters() -> dict[str, Column]:
    """Return aggregates that count rows by cleaning outcome. Each row is counted exactly once."""
    return {
        "staged_rows": count_if(is_valid()),
        "dropped_nulls": count_if(~is_complete()),
        "dropped_out_of_range": count_if(is_complete() & ~is_rating_in_range()),
    }
