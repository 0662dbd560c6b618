"""The ratings loader: clean, stage, deduplicate by user and book, validate and upsert.

Within a delivery the highest rating per key is kept. Across deliveries the latest is kept, even if
it is lower. Rows are never deleted, and all deliveries in a run share one table rewrite.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from starshelf.functions.columns import alias_columns
from starshelf.functions.validity import cleaning_counters, drop_reason, is_valid
from starshelf.operators.constraints import enforce_fact_constraints
from starshelf.operators.upsert import OverwritePolicy, upsert_ratings_in_buckets
from starshelf.plans.deliveries import (
    Deliveries,
    LoadReport,
    RunLog,
    is_merged,
    filter_by_deliveries,
    with_table_sizes,
)
from starshelf.schemas import RATING_KEY
from starshelf.sources.csv_files import read_single_line_csv
from starshelf.sources.csv_records import RATING_FEED, CsvInput
from starshelf.sources.tables import DataFolder
from starshelf.sources.warehouse import Warehouse

TABLE = "fact_rating"


def validate_rating_deliveries(deliveries: Deliveries) -> DataFrame:
    """Return each delivery's ``status`` and its valid and dropped row counts."""
    return deliveries.summary(cleaning_counters())


def stage_ratings(warehouse: Warehouse, rows: DataFrame) -> None:
    """Overwrite the staging table with the valid rows, discarding any from an earlier run."""
    warehouse.ratings_staging.replace(rows.filter(is_valid()))


def stage_with_quarantine(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Stage the valid rows, then quarantine and return the invalid ones with a ``reason``."""
    stage_ratings(warehouse, rows)
    invalid_rows = rows.filter(~is_valid()).withColumn("reason", drop_reason())
    return warehouse.save_result("ratings_quarantine", invalid_rows)


def merge_staged_ratings(warehouse: Warehouse, policy: OverwritePolicy) -> int:
    """Upsert the staged ratings, enforce constraints, publish, and return the fact row count."""
    staged = warehouse.ratings_staging.read()
    facts = warehouse.dated_facts
    buckets = facts.buckets_for(staged)
    merged = upsert_ratings_in_buckets(facts.read(), staged, buckets, policy)
    with facts.proposing(merged, buckets) as candidate:
        total_rows = enforce_fact_constraints(candidate)
    warehouse.update_indexes()
    return total_rows


def load_rating_deliveries(warehouse: Warehouse, deliveries: Deliveries) -> LoadReport:
    """Apply the deliveries in ascending ``load_no`` order. The load is idempotent."""
    run_log = RunLog(warehouse, TABLE, deliveries.from_files)
    policy = (
        OverwritePolicy.ALWAYS
        if deliveries.from_files
        else OverwritePolicy.UNLESS_LATER
    )
    with run_log.recording(validate_rating_deliveries(deliveries)) as (
        statuses,
        counters,
    ):
        stage_ratings(
            warehouse,
            filter_by_deliveries(deliveries.rows, statuses.filter(is_merged())),
        )
        if counters["staged_rows"]:
            total_rows = merge_staged_ratings(warehouse, policy)
        else:
            total_rows = warehouse.facts.read().count()
    return LoadReport(TABLE, statuses, counters, total_rows).logged()


def load_rating_files(warehouse: Warehouse, csv: CsvInput) -> LoadReport:
    """Load each CSV file as a separate delivery."""
    return load_rating_deliveries(warehouse, Deliveries.from_csv(csv, RATING_FEED))


def load_rating_export(warehouse: Warehouse, folder: str) -> LoadReport:
    """Load a folder of CSV files as one delivery, rejecting all of it if any file is malformed.

    Rows are parsed, counted and staged in a single pass. Staging is cleared if validation fails.
    """
    export = Deliveries.from_export(
        read_single_line_csv(warehouse.spark, folder), RATING_FEED
    )
    observation = Observation()
    stage_ratings(
        warehouse,
        export.rows.observe(observation, *export.measures(cleaning_counters())),
    )
    counts = {name: lit(count).cast("long") for name, count in observation.get.items()}
    summary = export.verdicts(
        export.headers.select("load_no", *alias_columns(counts)), cleaning_counters()
    )
    with RunLog(warehouse, TABLE, from_files=True).recording(summary) as (
        statuses,
        counters,
    ):
        if counters["staged_rows"]:
            total_rows = merge_staged_ratings(warehouse, OverwritePolicy.ALWAYS)
        else:
            warehouse.ratings_staging.replace(None)
            total_rows = warehouse.facts.read().count()
    return LoadReport(TABLE, statuses, counters, total_rows).logged()


def resume_rating_deliveries(warehouse: Warehouse, rows: DataFrame) -> LoadReport:
    """Load new or changed typed deliveries and replay all subsequent ones."""
    with RunLog(warehouse, TABLE).resuming(rows) as pending:
        return load_rating_deliveries(warehouse, Deliveries(pending))


def audit_rating_files(facts: DataFrame, csv: CsvInput) -> DataFrame:
    """Dry-run the load, returning each file's status and the resulting fact table row count."""
    deliveries = Deliveries.from_csv(csv, RATING_FEED)
    valid_rows = deliveries.rows.filter(is_valid())
    audit = with_table_sizes(
        validate_rating_deliveries(deliveries), valid_rows, facts, RATING_KEY
    )
    return audit.withColumnRenamed("load_no", "file_id")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending rating files into a scratch warehouse and return its facts."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.trial(spark, facts=data.facts)
    load_rating_files(warehouse, CsvInput.from_records(data.rating_records))
    return warehouse.facts.read()


def load_ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating file's status, staged and dropped row counts, and resulting table size."""
    data = DataFolder(spark, data_dir)
    return audit_rating_files(data.facts, CsvInput.from_records(data.rating_records))


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending ratings that fail validation, each with its rejection reason."""
    deliveries = DataFolder(spark, data_dir).rating_deliveries
    return stage_with_quarantine(Warehouse.trial(spark), deliveries)
