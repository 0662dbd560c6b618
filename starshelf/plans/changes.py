"""Audit the values that upserts change, overwrite or ignore, which stored tables do not show."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from starshelf.functions.columns import alias_columns
from starshelf.operators.upsert import (
    load_order_window,
    compute_rating_changes,
    get_valid_updates,
)
from starshelf.plans.book_loads import validate_book_deliveries
from starshelf.plans.deliveries import Deliveries, is_merged, filter_by_deliveries
from starshelf.schemas import BOOK_ATTRIBUTES, RATING_KEY
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import DataFolder
from starshelf.sources.warehouse import Warehouse


def summarize_merge(facts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count inserted, raised, lowered, unchanged and resulting total ratings per delivery."""
    rating = col("rating")
    previous = col("previous_rating")
    outcomes = {
        "inserted": count_if(previous.isNull()),
        "raised": count_if(rating > previous),
        "lowered": count_if(rating < previous),
        "unchanged": count_if(rating == previous),
    }
    counts = (
        compute_rating_changes(facts, get_valid_updates(deliveries))
        .groupBy("load_no")
        .agg(*alias_columns(outcomes))
    )
    # An unpartitioned window is safe here because there is only one row per delivery.
    cumulative_inserts = F.sum("inserted").over(Window.orderBy("load_no"))
    return (
        deliveries.select("load_no")
        .distinct()
        .join(counts, "load_no", "left")
        .fillna(0, list(outcomes))
        .withColumn("total_rows", cumulative_inserts + facts.agg(count("*")).scalar())
    )


def build_rating_history(facts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rating history, with each version valid over ``[from_load, to_load)``.

    ``from_load`` is null for a pre-existing rating; ``to_load`` is null for the current version.
    """
    changes = compute_rating_changes(facts, get_valid_updates(deliveries))
    return changes.filter(~col("rating").eqNullSafe(col("previous_rating"))).select(
        *RATING_KEY,
        row_number().over(load_order_window()).alias("version_no"),
        "rating",
        col("load_no").alias("from_load"),
        lead("load_no").over(load_order_window()).alias("to_load"),
    )


def get_versions_as_of(history: DataFrame, load_no: int) -> DataFrame:
    """Return the fact table snapshot just after a delivery, from ``build_rating_history``."""
    has_started = isnull("from_load") | (col("from_load") <= load_no)
    not_expired = isnull("to_load") | (col("to_load") > load_no)
    return history.filter(has_started & not_expired).drop("version_no")


def find_ignored_changes(books: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Diff each stored book against its latest valid delivery, comparing columns as strings."""
    accepted = materialize(
        validate_book_deliveries(Deliveries(deliveries)).filter(is_merged())
    )
    latest = (
        filter_by_deliveries(deliveries, accepted)
        .groupBy("book_id")
        .agg(
            F.max("load_no").alias("load_no"),
            max_by(struct(*BOOK_ATTRIBUTES), "load_no").alias("incoming"),
        )
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("stored_value"),
            col("incoming")[name].cast("string").alias("incoming_value"),
        )
        for name in BOOK_ATTRIBUTES
    ]
    return (
        books.join(latest, "book_id")
        .select("book_id", "load_no", inline(array(*comparisons)))
        .filter(~col("stored_value").eqNullSafe(col("incoming_value")))
        .select("book_id", "column_name", "load_no", "stored_value", "incoming_value")
    )


def ratings_merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dry run of the ratings upsert over the pending deliveries."""
    data = DataFolder(spark, data_dir)
    return summarize_merge(data.facts, data.rating_deliveries)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the version history of every rating to support point-in-time queries."""
    data = DataFolder(spark, data_dir)
    history = build_rating_history(data.facts, data.rating_deliveries)
    return Warehouse.trial(spark).save_result("rating_history", history)


def facts_as_of(spark: SparkSession, data_dir: str, as_of: int = 4) -> DataFrame:
    """Return the facts just after delivery ``as_of``, read from the saved history."""
    return get_versions_as_of(rating_history(spark, data_dir), as_of)


def books_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue corrections that are lost because the upsert updates only one column."""
    data = DataFolder(spark, data_dir)
    return find_ignored_changes(data.books, data.book_deliveries)
