"""Catalogue loader: conform, stage, validate the primary key and upsert on ``book_id``.

Each delivery is merged or rejected as a whole. New books are inserted with all columns; existing
books only have ``source_book_id`` updated. All deliveries in a run share one table rewrite. Each
book tracks its typed deliveries' load numbers, so late or corrected ones apply as if in order.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, when

from starshelf.functions.scores import cast_decimals_to_double
from starshelf.operators.upsert import upsert_books
from starshelf.plans.deliveries import (
    BAD_KEY,
    MERGED,
    Deliveries,
    LoadReport,
    RunLog,
    is_merged,
    filter_by_deliveries,
    with_table_sizes,
)
from starshelf.sizing import TEXT_ROW_WEIGHT, use_tasks_for_rows
from starshelf.sources.csv_records import BOOK_FEED, CsvInput
from starshelf.sources.tables import DataFolder
from starshelf.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

TABLE = "books"


def validate_book_deliveries(deliveries: Deliveries) -> DataFrame:
    """Return ``status`` and ``staged_rows`` per delivery, rejecting null or duplicate book ids."""
    summary = deliveries.summary(
        {"staged_rows": F.count("*"), "keys": count_distinct("book_id")}
    )
    status = when(col("keys") < col("staged_rows"), BAD_KEY).otherwise(col("status"))
    return summary.withColumn("status", status).drop("keys")


def stage_books(warehouse: Warehouse, rows: DataFrame) -> None:
    """Overwrite the staging table, discarding any rows from earlier runs."""
    warehouse.books_staging.replace(rows.withColumnRenamed("id", "source_book_id"))


def load_book_deliveries(warehouse: Warehouse, deliveries: Deliveries) -> LoadReport:
    """Apply the deliveries in ascending order. The load is idempotent."""
    run_log = RunLog(warehouse, TABLE, deliveries.from_files)
    with run_log.recording(validate_book_deliveries(deliveries)) as (
        statuses,
        counters,
    ):
        stage_books(
            warehouse,
            filter_by_deliveries(
                deliveries.rows, statuses.filter(isnotnull("staged_rows"))
            ),
        )
        if counters["merged"]:
            accepted = filter_by_deliveries(
                warehouse.books_staging.read(), statuses.filter(is_merged())
            )
            books = warehouse.dated_books.read()
            input_rows = books.count() + counters["staged_rows"]
            with use_tasks_for_rows(warehouse.spark, TEXT_ROW_WEIGHT * input_rows):
                warehouse.dated_books.replace(
                    upsert_books(books, accepted, deliveries.from_files)
                )
    return LoadReport(
        TABLE, statuses, counters, warehouse.books.read().count()
    ).logged()


def load_book_files(warehouse: Warehouse, csv: CsvInput) -> LoadReport:
    """Load each CSV file as one delivery."""
    return load_book_deliveries(warehouse, Deliveries.from_csv(csv, BOOK_FEED))


def resume_book_deliveries(warehouse: Warehouse, rows: DataFrame) -> LoadReport:
    """Load new or changed typed deliveries and replay the ones after them."""
    with RunLog(warehouse, TABLE).resuming(rows) as pending:
        return load_book_deliveries(warehouse, Deliveries(pending))


def append_book_sample(warehouse: Warehouse, csv: CsvInput, count: int = 10) -> str:
    """Append the first ``count`` records of the first file without staging, and return the status.

    Use this to smoke-test a new source. ``source_book_id`` stays null until a full load populates
    it. Nothing is appended if any of the books already exists.
    """
    sample = Deliveries.from_csv(csv.head(count), BOOK_FEED.without("id"))
    validation = validate_book_deliveries(sample).first()
    status = MERGED if validation is None else validation.status
    if status == MERGED:
        if warehouse.books.read().join(sample.rows, "book_id", "left_semi").isEmpty():
            warehouse.books.append_few(sample.rows)
        else:
            status = BAD_KEY
    if status != MERGED:
        logger.warning("%s refused the sample: %s", TABLE, status)
    return status


def audit_book_files(books: DataFrame, csv: CsvInput) -> DataFrame:
    """Dry-run the load, returning each file's status and the resulting catalogue row count."""
    deliveries = Deliveries.from_csv(csv, BOOK_FEED)
    audit = with_table_sizes(
        validate_book_deliveries(deliveries), deliveries.rows, books, ["book_id"]
    )
    return audit.withColumnRenamed("load_no", "file_id")


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending catalogue files into a trial warehouse and return its catalogue."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.trial(spark, books=data.books)
    load_book_files(warehouse, CsvInput.from_records(data.book_records))
    return cast_decimals_to_double(warehouse.books.read())


def load_books_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a ten-record sample to a trial catalogue twice; the key check rejects the rerun."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.trial(spark, books=data.books)
    csv = CsvInput.from_records(data.book_records)
    for _ in range(2):
        append_book_sample(warehouse, csv)
    return cast_decimals_to_double(warehouse.books.read())


def load_books_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status, staged row count and table size for each pending catalogue file."""
    data = DataFolder(spark, data_dir)
    return audit_book_files(data.books, CsvInput.from_records(data.book_records))
