"""End-to-end warehouse pipelines: create tables, load data, run quality checks and rank books."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starshelf.functions.scores import cast_decimals_to_double
from starshelf.plans.book_loads import load_book_files, resume_book_deliveries
from starshelf.plans.deliveries import LoadReport
from starshelf.plans.rating_loads import load_rating_files, resume_rating_deliveries
from starshelf.quality.stored import check_books, check_facts
from starshelf.reports.rankings import get_top_books_from_facts
from starshelf.sizing import TEXT_ROW_WEIGHT, use_tasks_for_rows
from starshelf.sources.csv_records import CsvInput
from starshelf.sources.scratch import get_application_folder
from starshelf.sources.tables import DataFolder
from starshelf.sources.warehouse import NAMESPACE, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """A run's load reports, checks and ranking. The DataFrames are also saved in the warehouse."""

    book_load: LoadReport
    rating_load: LoadReport
    book_checks: DataFrame
    fact_checks: DataFrame
    ranking: DataFrame


def build(
    warehouse: Warehouse, book_files: CsvInput, rating_files: CsvInput
) -> RunResult:
    """Run the initial load: create the tables, load the book and rating CSVs, check and rank."""
    warehouse.create()
    book_load = load_book_files(warehouse, book_files)
    rating_load = load_rating_files(warehouse, rating_files)
    return _check_and_rank(warehouse, book_load, rating_load)


def refresh(
    warehouse: Warehouse, book_deliveries: DataFrame, rating_deliveries: DataFrame
) -> RunResult:
    """Run an incremental load: merge pending deliveries, then recompute the checks and ranking."""
    book_load = resume_book_deliveries(warehouse, book_deliveries)
    rating_load = resume_rating_deliveries(warehouse, rating_deliveries)
    return _check_and_rank(warehouse, book_load, rating_load)


def _check_and_rank(
    warehouse: Warehouse, book_load: LoadReport, rating_load: LoadReport
) -> RunResult:
    books = warehouse.books.read()
    facts = warehouse.facts.read()
    weighted_row_count = rating_load.total_rows + TEXT_ROW_WEIGHT * book_load.total_rows
    with use_tasks_for_rows(warehouse.spark, weighted_row_count):
        book_checks = warehouse.save_result("book_checks", check_books(books))
        fact_checks = warehouse.save_result("fact_checks", check_facts(facts, books))
        ranking = warehouse.save_result(
            "ranking", get_top_books_from_facts(facts, books)
        )
    logger.info("Checks and ranking are stored under %s/results", warehouse.location)
    return RunResult(book_load, rating_load, book_checks, fact_checks, ranking)


def create_warehouse(
    spark: SparkSession, data_dir: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Create and populate a scratch warehouse, rerun ``create``, and describe its tables."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(
        spark, f"{get_application_folder(spark)}/{namespace}", namespace
    )
    warehouse.create()
    warehouse.books.replace(data.books)
    warehouse.facts.replace(data.facts)
    warehouse.create()
    return warehouse.describe()


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scratch warehouse from only the CSV files and return its ranking."""
    data = DataFolder(spark, data_dir)
    book_files = CsvInput.from_records(data.book_records)
    rating_files = CsvInput.from_records(data.rating_records)
    return cast_decimals_to_double(
        build(Warehouse.trial(spark), book_files, rating_files).ranking
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending deliveries into a scratch copy of the stored tables; return the ranking."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.trial(spark, data.books, data.facts)
    return cast_decimals_to_double(
        refresh(warehouse, data.book_deliveries, data.rating_deliveries).ranking
    )
