"""Data quality checks for typed incoming batches, run before loading."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, greatest, lit

from starshelf.functions.columns import alias_columns
from starshelf.functions.validity import is_rating_in_range
from starshelf.operators.constraints import find_duplicate_keys, violation_counts
from starshelf.operators.skew import broadcast_if_small
from starshelf.schemas import RATING_COLUMNS, RATING_KEY
from starshelf.sources.scratch import materialize, new_scratch_path
from starshelf.sources.tables import DataFolder
from starshelf.sources.versions import SnapshotTable

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 50
CANDIDATES_SCHEMA = "user_id bigint, book_id bigint, rating smallint, candidate string"


@dataclass(frozen=True)
class Findings:
    """All rows that failed a check, plus a small preview for manual inspection."""

    rows: DataFrame
    preview: DataFrame

    @classmethod
    def of(
        cls, check_name: str, failed_rows: DataFrame, preview_path: str
    ) -> "Findings":
        """Materialize the failed rows and write a preview to ``preview_path``."""
        failed_rows = materialize(failed_rows)
        preview_table = SnapshotTable(
            failed_rows.sparkSession, preview_path, failed_rows.schema
        )
        preview_table.replace(failed_rows.limit(PREVIEW_ROWS))
        logger.info("A preview of %s is in %s", check_name, preview_table.folder())
        return cls(failed_rows, preview_table.read())


def find_out_of_range_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with a rating outside the 1-5 range."""
    return ratings.filter(~is_rating_in_range()).select(*RATING_COLUMNS)


def validate_candidates(facts: DataFrame, batches: DataFrame) -> DataFrame:
    """Return violation counts and an ``accepted`` flag for the fact table and each raw batch.

    ``load_no`` is null for the fact table.
    """
    violations = violation_counts()
    rating_bounds = {"min_rating": F.min("rating"), "max_rating": F.max("rating")}
    aggregates = alias_columns({"row_count": count("*")} | rating_bounds | violations)

    def count_duplicate_keys(df: DataFrame, *group_cols: str) -> DataFrame:
        duplicates = find_duplicate_keys(
            df.dropna(subset=RATING_KEY), [*group_cols, *RATING_KEY]
        )
        return duplicates.groupBy(*group_cols).agg(count("*").alias("duplicate_pairs"))

    fact_metrics = facts.agg(
        *aggregates, count_duplicate_keys(facts).scalar().alias("duplicate_pairs")
    )
    batch_metrics = (
        batches.groupBy("load_no")
        .agg(*aggregates)
        .join(count_duplicate_keys(batches, "load_no"), "load_no", "left")
        .fillna(0, "duplicate_pairs")
    )
    batch_name = concat(lit("load_"), col("load_no").cast("string"))
    return fact_metrics.unionByName(batch_metrics, allowMissingColumns=True).select(
        "load_no",
        coalesce(batch_name, lit("fact_rating")).alias("candidate"),
        "row_count",
        *[f"null_{column}" for column in RATING_COLUMNS],
        "min_rating",
        "max_rating",
        "out_of_range",
        "duplicate_pairs",
        (greatest(*violations, "duplicate_pairs") == 0).alias("accepted"),
    )


def publish_accepted(facts: DataFrame, batches: DataFrame, path: str) -> DataFrame:
    """Write one partition per accepted candidate to ``path`` and return all validation results."""
    results = materialize(validate_candidates(facts, batches))
    accepted = results.filter("accepted").select(
        col("load_no").alias("accepted"), "candidate"
    )
    if not accepted.isEmpty():
        ratings = facts.unionByName(batches, allowMissingColumns=True)
        ratings = ratings.join(
            broadcast_if_small(accepted), col("load_no").eqNullSafe(col("accepted"))
        )
        table = SnapshotTable(facts.sparkSession, path, CANDIDATES_SCHEMA)
        unchanged = table.read().join(
            broadcast_if_small(accepted), "candidate", "left_anti"
        )
        table.replace(
            unchanged.unionByName(ratings.select(*unchanged.columns)), ["candidate"]
        )
    return results.drop("load_no")


def books_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book IDs duplicated within a catalog batch, which would cause its load to fail."""
    return find_duplicate_keys(
        DataFolder(spark, data_dir).book_deliveries, ["load_no", "book_id"]
    )


def ratings_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (user, book) keys across the pending rating batches."""
    duplicates = find_duplicate_keys(
        DataFolder(spark, data_dir).rating_deliveries, RATING_KEY
    )
    return Findings.of(
        "repeated pairs", duplicates, new_scratch_path(spark, "preview")
    ).rows


def ratings_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending ratings outside the 1-5 range."""
    out_of_range = find_out_of_range_ratings(
        DataFolder(spark, data_dir).rating_deliveries
    )
    return Findings.of(
        "off-scale ratings", out_of_range, new_scratch_path(spark, "preview")
    ).rows


def ratings_constraint_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate constraints on the fact table and each batch, and publish those that pass."""
    data = DataFolder(spark, data_dir)
    return publish_accepted(
        data.facts, data.rating_deliveries, new_scratch_path(spark, "accepted")
    )
