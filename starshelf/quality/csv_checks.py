"""Validate pending CSV files with their loader's parsing rules, without loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from starshelf.functions.scores import cast_decimals_to_double
from starshelf.schemas import BOOKS
from starshelf.sources.csv_records import (
    BOOK_FEED,
    RATING_FEED,
    CsvInput,
    Feed,
    compute_file_layouts,
    parse_records,
)
from starshelf.sources.tables import DataFolder


def detect_header_drift(feed_name: str, csv: CsvInput, feed: Feed) -> DataFrame:
    """Return each file's missing required columns and unexpected columns."""
    return compute_file_layouts(csv, feed).select(
        lit(feed_name).alias("feed"),
        "file_id",
        array_join("missing_columns", ",").alias("missing_columns"),
        array_join("extra_columns", ",").alias("extra_columns"),
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each pending file's header differs from the expected schema."""
    data = DataFolder(spark, data_dir)
    books = detect_header_drift(
        "books", CsvInput.from_records(data.book_records), BOOK_FEED
    )
    ratings = detect_header_drift(
        "ratings", CsvInput.from_records(data.rating_records), RATING_FEED
    )
    return books.unionByName(ratings)


def read_books_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pending catalogue files into typed records, flagging errors that block a load."""
    csv = CsvInput.from_records(DataFolder(spark, data_dir).book_records)
    records = parse_records(csv, BOOK_FEED).withColumnRenamed("id", "source_book_id")
    return cast_decimals_to_double(
        records.select("file_id", "record_no", *BOOKS.names, "problem")
    )


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pending rating files into typed records, flagging errors that block a load."""
    csv = CsvInput.from_records(DataFolder(spark, data_dir).rating_records)
    return parse_records(csv, RATING_FEED)
