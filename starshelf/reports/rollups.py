"""Ratings rolled up by author, by work, and by language and decade."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
)

from starshelf.functions.scores import rounded_ratio, cast_decimals_to_double
from starshelf.functions.text import split_authors
from starshelf.operators.readers import aggregate_ratings_by_group
from starshelf.operators.totals import mean_rating
from starshelf.sources.tables import DataFolder


def aggregate_by_author(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Compute book, rating and distinct reader counts and the mean rating per credited author."""
    author = explode(split_authors(col("authors"))).alias("author")
    return aggregate_ratings_by_group(
        facts, books.select(author, "source_book_id"), ["author"]
    ).select(
        "author",
        "books_count",
        "ratings_count",
        "readers",
        mean_rating().alias("avg_rating"),
    )


def aggregate_by_work(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Compute edition count, reader count and mean rating per work.

    Each reader is counted once per work, using their highest rating.
    """
    return aggregate_ratings_by_group(
        facts, books.filter(isnotnull("work_id")), ["work_id"]
    ).select(
        "work_id",
        col("books_count").alias("editions"),
        "readers",
        rounded_ratio(col("best_rating_sum"), col("readers")).alias("avg_rating"),
    )


def aggregate_by_language_and_decade(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Compute rating count, reader count and mean rating over a cube of language and decade.

    ``grain`` distinguishes nulls in subtotal rows from an unknown language or decade.
    """
    language = col("language_code")
    decade = floor(col("original_publication_year") / 10) * 10
    grouping_sets = array(
        _grouping_key("language_decade", language, decade),
        _grouping_key("language", language, lit(None)),
        _grouping_key("decade", lit(None), decade),
        _grouping_key("total", lit(None), lit(None)),
    )
    group_columns = ["grain", "language_code", "decade"]
    return (
        aggregate_ratings_by_group(
            facts, books.select(inline(grouping_sets), "source_book_id"), group_columns
        )
        .filter(col("ratings_count") > 0)
        .select(
            *group_columns,
            "ratings_count",
            "readers",
            mean_rating().alias("avg_rating")
        )
    )


def _grouping_key(grain: str, language: Column, decade: Column) -> Column:
    return struct(
        lit(grain).alias("grain"),
        language.alias("language_code"),
        decade.alias("decade"),
    )


def author_fact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readership and mean rating per author, including co-authors."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(aggregate_by_author(data.facts, data.books))


def work_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ratings aggregated across all editions of each work."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(aggregate_by_work(data.facts, data.books))


def ratings_by_language_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating totals by language and publication decade, with subtotals and a grand total."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        aggregate_by_language_and_decade(data.facts, data.books)
    )
