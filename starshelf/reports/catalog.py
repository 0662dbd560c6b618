"""Reports based on the average ratings and vote counts stored in the catalog.

Descending sorts put nulls first, as in most SQL databases. Every sort uses a unique key as the
final tiebreaker, so top-k results are deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_first,
    floor,
    isnotnull,
    lit,
)

from starshelf.functions.scores import (
    DEFAULT_PRIOR,
    Prior,
    bayesian_score,
    score_sort_order,
    rounded_mean,
    cast_decimals_to_double,
)
from starshelf.functions.text import first_author
from starshelf.operators.ranking import number_rows
from starshelf.sources.tables import DataFolder

YEAR_COLUMN = "original_publication_year"


def get_top_scored_books(
    books: DataFrame, k: int = 100, prior: Prior = DEFAULT_PRIOR
) -> DataFrame:
    """Return the top ``k`` books by Bayesian score, excluding those with a null vote count."""
    score = prior.score(col("ratings_count"), col("average_rating"))
    return (
        books.filter(isnotnull("ratings_count"))
        .select("book_id", "title", "authors", "average_rating", "ratings_count")
        .withColumn("bayesian_score", score)
        .orderBy(*score_sort_order())
        .limit(k)
    )


def rank_all_books(
    books: DataFrame, prior_weight: int = DEFAULT_PRIOR.weight
) -> DataFrame:
    """Rank all rated books by Bayesian score, using the mean of their averages as the prior."""
    rated_books = books.filter(isnotnull("average_rating") & (col("ratings_count") > 0))
    score = bayesian_score(
        col("ratings_count"),
        col("average_rating"),
        col("prior_mean"),
        lit(prior_weight),
    )
    scored = rated_books.withColumn(
        "prior_mean", rated_books.agg(_mean_of_averages()).scalar()
    )
    scored = scored.select(
        "book_id", "ratings_count", "prior_mean", score.alias("bayesian_score")
    )
    return number_rows(scored, score_sort_order(), "place").drop("ratings_count")


def get_most_voted_authors(books: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` first authors by votes, with the unweighted mean of their book averages."""
    return (
        books.filter(isnotnull("authors"))
        .groupBy(first_author(col("authors")).alias("main_author"))
        .agg(
            F.sum("ratings_count").alias("total_ratings"),
            _mean_of_averages().alias("avg_rating"),
            count("*").alias("books_count"),
        )
        .orderBy(desc_nulls_first("total_ratings"), "main_author")
        .limit(k)
    )


def compute_average_rating_histogram(books: DataFrame) -> DataFrame:
    """Count books by average rating, rounded down to a whole star."""
    return (
        books.filter(isnotnull("average_rating"))
        .groupBy(floor("average_rating").cast("int").alias("rating_bucket"))
        .agg(count("*").alias("books_count"))
        .orderBy("rating_bucket")
    )


def aggregate_ratings_by_year(books: DataFrame, min_books: int = 1) -> DataFrame:
    """Return the mean rating and book count (including unrated) by ascending publication year."""
    return (
        books.filter(isnotnull(YEAR_COLUMN))
        .groupBy(YEAR_COLUMN)
        .agg(
            _mean_of_averages().alias("avg_rating"),
            count("*").alias("books_published"),
        )
        .filter(col("books_published") >= min_books)
        .orderBy(YEAR_COLUMN)
    )


def get_top_books_by_average(
    books: DataFrame, k: int = 10, min_votes: int = 5000
) -> DataFrame:
    """Return the top ``k`` books by average rating among those with at least ``min_votes`` votes."""
    return (
        books.filter(col("ratings_count") >= min_votes)
        .orderBy(desc_nulls_first("average_rating"), desc("ratings_count"), "book_id")
        .limit(k)
        .select("title", "authors", "average_rating", "ratings_count")
    )


def get_most_voted_books(books: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` books by vote count."""
    return (
        books.orderBy(desc_nulls_first("ratings_count"), "book_id")
        .limit(k)
        .select("title", "authors", "ratings_count", "average_rating")
    )


def _mean_of_averages() -> Column:
    # Widen the decimal first: SUM adds ten digits of precision, which would overflow at 2e10 books.
    return rounded_mean(col("average_rating").cast("decimal(8,2)"))


def catalog_bayesian_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 books by the Bayesian score of their catalog average."""
    return cast_decimals_to_double(
        get_top_scored_books(DataFolder(spark, data_dir).books)
    )


def bayesian_full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated books, using a prior mean computed from the catalog."""
    return cast_decimals_to_double(rank_all_books(DataFolder(spark, data_dir).books))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 first authors by total catalog vote count."""
    return cast_decimals_to_double(
        get_most_voted_authors(DataFolder(spark, data_dir).books)
    )


def catalog_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the catalog's average ratings in whole-star buckets."""
    return compute_average_rating_histogram(DataFolder(spark, data_dir).books)


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean catalog rating for each publication year with at least five books."""
    return cast_decimals_to_double(
        aggregate_ratings_by_year(DataFolder(spark, data_dir).books, min_books=5)
    )


def earliest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest publication years, to help spot mistyped values."""
    return cast_decimals_to_double(
        aggregate_ratings_by_year(DataFolder(spark, data_dir).books).limit(20)
    )


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 books by catalog average among those with at least 5,000 votes."""
    return cast_decimals_to_double(
        get_top_books_by_average(DataFolder(spark, data_dir).books)
    )


def most_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 books by catalog vote count."""
    return cast_decimals_to_double(
        get_most_voted_books(DataFolder(spark, data_dir).books)
    )
