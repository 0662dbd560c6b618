"""Rating aggregates per book and per user.

Reports aggregate the facts before joining the catalogue. Partial aggregation removes the skew from
popular books, and the join processes one row per book instead of one per rating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from starshelf.functions.columns import coalesce_zero, sums
from starshelf.functions.scores import rounded_ratio
from starshelf.functions.validity import STARS
from starshelf.operators.skew import skew_join_condition

TOTALS_SCHEMA = "book_id bigint, ratings_count bigint, rating_sum bigint"


def count_and_sum() -> list[Column]:
    """Return the additive aggregate expressions ``ratings_count`` and ``rating_sum``."""
    return [count("*").alias("ratings_count"), F.sum("rating").alias("rating_sum")]


def mean_rating() -> Column:
    """Return the exact mean rounded to two decimals, from the ``count_and_sum`` columns."""
    return rounded_ratio(col("rating_sum"), col("ratings_count"))


def compute_book_totals(facts: DataFrame) -> DataFrame:
    """Compute ``ratings_count`` and ``rating_sum`` per rated ``book_id``, catalogued or not."""
    return facts.groupBy("book_id").agg(*count_and_sum())


def compute_totals_delta(changes: DataFrame) -> DataFrame:
    """Compute the change in book totals when each ``rating`` replaces its ``previous_rating``."""
    return changes.groupBy("book_id").agg(
        count_if(isnull("previous_rating")).alias("ratings_count"),
        F.sum(col("rating") - coalesce_zero("previous_rating")).alias("rating_sum"),
    )


def add_totals(parts: DataFrame) -> DataFrame:
    """Sum partial totals per book."""
    return parts.groupBy("book_id").agg(*sums("ratings_count", "rating_sum"))


def compute_user_activity(facts: DataFrame) -> DataFrame:
    """Compute ``ratings_given`` and ``avg_rating_given`` per user."""
    return (
        facts.groupBy("user_id")
        .agg(*count_and_sum())
        .select(
            "user_id",
            col("ratings_count").alias("ratings_given"),
            mean_rating().alias("avg_rating_given"),
        )
    )


def compute_star_histogram(facts: DataFrame, key: str) -> DataFrame:
    """Compute ``ratings_count`` and ``stars_1`` to ``stars_5``, grouped by ``key``."""
    star_counts = [
        count_if(col("rating") == value).alias(f"stars_{value}") for value in STARS
    ]
    return facts.groupBy(key).agg(count("*").alias("ratings_count"), *star_counts)


def count_ratings_per_id(facts: DataFrame) -> DataFrame:
    """Count ``ratings`` per book and per user, with the entity type in ``subject``."""
    book_counts, user_counts = (
        facts.groupBy(f"{subject}_id")
        .count()
        .select(lit(subject).alias("subject"), col("count").alias("ratings"))
        for subject in ("book", "user")
    )
    return book_counts.unionByName(user_counts)


def join_book_totals(
    books: DataFrame, totals: DataFrame, key: str = "source_book_id", how: str = "inner"
) -> DataFrame:
    """Join each book to the totals whose ``book_id`` matches its ``key`` column.

    Books that share a key each get the full totals. The computed ``ratings_count`` replaces the
    catalogue column of the same name.
    """
    renamed = totals.withColumnRenamed("book_id", "rated_id")
    joined = books.drop("ratings_count").join(
        renamed, skew_join_condition(key, "rated_id"), how
    )
    return joined.drop("rated_id")
