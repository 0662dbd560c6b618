"""Routine data quality checks on the catalog and fact table. No constraint is assumed to hold."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, lit, when

from starshelf.functions.columns import alias_columns, coalesce_zero
from starshelf.functions.scores import cast_decimals_to_double
from starshelf.functions.text import is_missing
from starshelf.functions.validity import is_rating_in_range
from starshelf.operators.constraints import find_duplicate_keys
from starshelf.schemas import RATING_KEY
from starshelf.sizing import use_tasks_for_rows
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import DataFolder


def check_books(books: DataFrame) -> DataFrame:
    """Summarize missing titles and authors, duplicate IDs and min/max average rating in one row."""
    duplicate_id_count = (
        find_duplicate_keys(books, ["book_id"]).agg(count("*")).scalar()
    )
    return books.agg(
        count_if(is_missing(col("title"))).alias("missing_titles"),
        duplicate_id_count.alias("duplicate_ids"),
        F.min("average_rating").alias("min_rating"),
        F.max("average_rating").alias("max_rating"),
        count_if(is_missing(col("authors"))).alias("missing_authors"),
    )


def check_facts(facts: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """Return the fact table's quality metrics as ``check_name``, ``item`` and ``figure`` columns.

    ``item`` is 0 for table-level metrics, and a star value or ID for per-item metrics.
    ``matched_book_ids`` and ``busiest_book`` join on ``books.book_id``, so they measure accidental
    overlap between the two ID spaces. Most checks reuse one aggregation by book and star value.
    """
    with use_tasks_for_rows(facts.sparkSession, facts.count() + books.count()):
        return materialize(_compute_fact_metrics(facts, books, k))


def _compute_fact_metrics(facts: DataFrame, books: DataFrame, k: int) -> DataFrame:
    rating_counts = materialize(
        facts.groupBy("book_id", "rating").agg(
            count("*").alias("figure"), count_if(isnull("user_id")).alias("null_users")
        )
    )
    total_count = F.sum("figure").alias("figure")
    matched_books = (
        rating_counts.groupBy("book_id")
        .agg(total_count)
        .join(books, "book_id", "left_semi")
    )
    user_counts = facts.groupBy("user_id").agg(count("*").alias("figure"))

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("figure"))))

    metric_dfs = [
        _aggregate_metrics(
            rating_counts,
            fact_rows=coalesce_zero(F.sum("figure")),
            null_user_id=coalesce_zero(F.sum("null_users")),
            null_book_id=count_rows_where(isnull("book_id")),
            null_rating=count_rows_where(isnull("rating")),
            min_rating=F.min("rating"),
            max_rating=F.max("rating"),
            out_of_range=count_rows_where(~is_rating_in_range()),
        ),
        _aggregate_metrics(
            find_duplicate_keys(facts, RATING_KEY), duplicate_pairs=count("*")
        ),
        _aggregate_metrics(
            matched_books, matched_book_ids=coalesce_zero(F.sum("figure"))
        ),
        _select_item_metrics(
            "rating_count", rating_counts.groupBy("rating").agg(total_count), "rating"
        ),
        _select_item_metrics(
            "busiest_user",
            user_counts.orderBy(desc("figure"), "user_id").limit(k),
            "user_id",
        ),
        _select_item_metrics(
            "busiest_book",
            matched_books.orderBy(desc("figure"), "book_id").limit(k),
            "book_id",
        ),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def _aggregate_metrics(rows: DataFrame, **metrics: Column) -> DataFrame:
    return (
        rows.agg(*alias_columns(metrics))
        .unpivot([], list(metrics), "check_name", "figure")
        .select("check_name", lit(0).cast("long").alias("item"), "figure")
    )


def _select_item_metrics(check_name: str, rows: DataFrame, item_col: str) -> DataFrame:
    return rows.select(
        lit(check_name).alias("check_name"), col(item_col).alias("item"), "figure"
    )


def books_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog's quality checks as one job."""
    return cast_decimals_to_double(check_books(DataFolder(spark, data_dir).books))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fact table's quality checks as one job."""
    data = DataFolder(spark, data_dir)
    return check_facts(data.facts, data.books)
