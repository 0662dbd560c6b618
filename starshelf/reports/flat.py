"""Denormalized table of all ratings and their book details, for notebooks and charting tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starshelf.functions.text import first_author
from starshelf.operators.skew import KeySummary
from starshelf.sources.exports import export_table
from starshelf.sources.scratch import new_scratch_path
from starshelf.sources.tables import DataFolder

_BOOK_DETAIL_COLUMNS = [
    "book_id",
    "title",
    "main_author",
    "original_publication_year",
    "language_code",
]


def denormalize_ratings(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Left join each rating to every matching book. Unmatched ratings have null book details."""
    ratings = facts.withColumnRenamed("book_id", "source_book_id")
    book_details = books.withColumn("main_author", first_author(col("authors")))
    key_summary = KeySummary(
        ratings.groupBy("source_book_id").count(), ["source_book_id"], "count"
    )
    joined = key_summary.join(
        ratings, book_details.select("source_book_id", *_BOOK_DETAIL_COLUMNS), "left"
    )
    return joined.select(*ratings.columns, *_BOOK_DETAIL_COLUMNS)


def export_flat(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Export denormalized ratings from a warehouse or data directory and read them back."""
    data = DataFolder(spark, input_path)
    export_table(denormalize_ratings(data.facts, data.books), output_path)
    return spark.read.parquet(output_path)


def export_ratings_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized ratings twice to the same path and return the final contents."""
    path = new_scratch_path(spark, "flat")
    export_flat(spark, data_dir, path)
    return export_flat(spark, data_dir, path)
