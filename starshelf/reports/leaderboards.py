"""Book and user leaderboards computed from the stored ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, count, desc

from starshelf.functions.scores import cast_decimals_to_double
from starshelf.operators.ranking import top_per_group
from starshelf.operators.totals import (
    compute_book_totals,
    join_book_totals,
    mean_rating,
    compute_user_activity,
)
from starshelf.sources.tables import DataFolder

BOOK_IDENTITY_COLUMNS = ["book_id", "source_book_id", "title", "authors"]


def get_rated_books(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Return catalog books that have ratings, with ``ratings_count`` and ``avg_rating``."""
    return join_book_totals(books, compute_book_totals(facts)).withColumn(
        "avg_rating", mean_rating()
    )


def get_most_rated_books(facts: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` books by rating count, excluding orphan ratings before ranking."""
    return (
        get_rated_books(facts, books)
        .select(*BOOK_IDENTITY_COLUMNS, "ratings_count", "avg_rating")
        .orderBy(desc("ratings_count"), "book_id")
        .limit(k)
    )


def get_most_rated_per_language(
    facts: DataFrame, books: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most-rated books per raw language code, treating null as its own group."""
    order_by = [desc("ratings_count"), desc("avg_rating"), asc("book_id")]
    return top_per_group(
        get_rated_books(facts, books), ["language_code"], order_by, k
    ).select(
        "book_id", "language_code", "place", "title", "ratings_count", "avg_rating"
    )


def get_most_active_users(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by rating count, including orphan ratings."""
    return (
        compute_user_activity(facts).orderBy(desc("ratings_given"), "user_id").limit(k)
    )


def count_ratings_by_star(facts: DataFrame) -> DataFrame:
    """Count ratings for each star value present in the data, in ascending star order."""
    return (
        facts.groupBy("rating").agg(count("*").alias("ratings_count")).orderBy("rating")
    )


def most_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated books with their average ratings."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(get_most_rated_books(data.facts, data.books))


def top_books_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated books for each language."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(get_most_rated_per_language(data.facts, data.books))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most ratings and the average rating each gave."""
    return cast_decimals_to_double(
        get_most_active_users(DataFolder(spark, data_dir).facts)
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count for each star value."""
    return count_ratings_by_star(DataFolder(spark, data_dir).facts)
