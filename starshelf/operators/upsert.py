"""Upsert a sequence of deliveries into the stored tables.

Deliveries are ordered by ``load_no``: higher is later, and null marks a row that predates them all.
Results are equivalent to applying the deliveries sequentially but are computed in a single pass,
so the cost does not depend on the number of deliveries.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    when,
)

from starshelf.functions.validity import is_valid
from starshelf.schemas import BOOK_ORIGINS, RATING_COLUMNS, RATING_KEY

UPDATES_SCHEMA = "user_id bigint, book_id bigint, rating smallint, load_no bigint"


def get_valid_updates(deliveries: DataFrame) -> DataFrame:
    """Return the valid rows of rating deliveries, cast to the fact table's types."""
    return deliveries.filter(is_valid()).select(
        *RATING_KEY, col("rating").cast("smallint"), "load_no"
    )


def facts_to_updates(facts: DataFrame) -> DataFrame:
    """Convert stored ratings to updates with a null ``load_no``, so any delivery overrides them."""
    return facts.select(*RATING_COLUMNS, lit(None).cast("int").alias("load_no"))


def update_precedence() -> Column:
    """Return a sort key that ranks updates by latest delivery, then by highest rating.

    Using a single number instead of a struct lets Spark use hash rather than sort aggregation.
    """
    sentinel_load = lit(-1e19).cast("decimal(20,0)")
    return coalesce(col("load_no").cast("decimal(20,0)"), sentinel_load) * 8 + col(
        "rating"
    )


def latest_offers(updates: DataFrame) -> DataFrame:
    """Deduplicate updates, keeping the one with the highest precedence per rating key."""
    return updates.groupBy(*RATING_KEY).agg(
        max_by("rating", update_precedence()).alias("rating"),
        F.max("load_no").alias("load_no"),
    )


def upsert_ratings(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the updates into the facts with a single aggregation over their union."""
    return latest_offers(facts_to_updates(facts).unionByName(updates)).drop("load_no")


class OverwritePolicy(Enum):
    """The condition under which an update overwrites a stored rating that has a ``load_no``."""

    # Files are renumbered on each run, so the latest run takes precedence.
    ALWAYS = "true"
    # A complete delivery overwrites earlier deliveries and previous versions of itself.
    UNLESS_LATER = "offered_in >= load_no"
    # A partial delivery overwrites earlier deliveries, but only lower ratings within its own.
    IF_BETTER = "offered_in > load_no OR (offered_in = load_no AND offered > rating)"


def upsert_ratings_in_buckets(
    facts: DataFrame,
    updates: DataFrame,
    buckets: int,
    policy: OverwritePolicy = OverwritePolicy.ALWAYS,
) -> DataFrame:
    """Upsert ratings with a bucketed join. ``facts`` may include a ``load_no`` column.

    Facts stored with the same bucket count are neither shuffled nor sorted.
    """
    latest_updates = latest_offers(updates).toDF(*RATING_KEY, "offered", "offered_in")
    latest_updates = latest_updates.repartition(buckets, *RATING_KEY).hint(
        "shuffle_hash"
    )
    target = facts if "load_no" in facts.columns else facts_to_updates(facts)
    should_update = isnotnull("offered") & (isnull("load_no") | expr(policy.value))
    new_load_no = lit(None) if policy is OverwritePolicy.ALWAYS else col("offered_in")
    return (
        target.repartition(buckets, *RATING_KEY)
        .join(latest_updates, RATING_KEY, "full")
        .withColumns(
            {
                "rating": when(should_update, col("offered")).otherwise(col("rating")),
                "load_no": when(should_update, new_load_no).otherwise(col("load_no")),
            }
        )
        .select(*facts.columns)
    )


def compute_rating_changes(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each key's stored rating and highest rating per delivery, with ``previous_rating``.

    Updates are deduplicated first, so the window has at most one row per key and delivery.
    """
    deduplicated = updates.groupBy(*RATING_KEY, "load_no").agg(
        F.max("rating").alias("rating")
    )
    versions = facts_to_updates(facts).unionByName(deduplicated)
    return versions.withColumn(
        "previous_rating", lag("rating").over(load_order_window())
    )


def load_order_window() -> WindowSpec:
    """Return a window per rating key, ordered by ``load_no`` with the stored row first."""
    return Window.partitionBy(*RATING_KEY).orderBy(asc_nulls_first("load_no"))


def upsert_books(
    books: DataFrame, deliveries: DataFrame, from_files: bool = False
) -> DataFrame:
    """Upsert deliveries into the catalogue. ``book_id`` must be unique within each delivery.

    A book keeps the values of its earliest delivery. Only ``source_book_id`` comes from the latest,
    even if it is null. If ``books`` has the ``BOOK_ORIGINS`` columns, this holds across runs in any
    order. Files are renumbered on each run, so they are treated as later than all previous loads.
    """

    def stable_load_no(load_col: str) -> Column:
        return (lit(None) if from_files else col(load_col)).cast("long")

    missing_cols = {
        name: lit(None).cast("long")
        for name in BOOK_ORIGINS
        if name not in books.columns
    }
    target = books.withColumns(missing_cols)
    load_ranges = deliveries.groupBy("book_id").agg(
        max_by("source_book_id", "load_no").alias("latest_id"),
        F.min("load_no").alias("first_load"),
        F.max("load_no").alias("last_load"),
    )
    existing = target.select(
        "book_id", "source_book_id", *BOOK_ORIGINS, lit(True).alias("is_known")
    )
    is_earliest = coalesce(
        stable_load_no("first_load") <= col("inserted_by"), lit(False)
    )
    retained = target.join(load_ranges, "book_id", "left").filter(~is_earliest)
    inserted = (
        deliveries.drop("source_book_id")
        .join(load_ranges, "book_id")
        .filter(col("load_no") == col("first_load"))
        .join(existing, "book_id", "left")
        .filter(isnull("is_known") | is_earliest)
        .withColumn("inserted_by", stable_load_no("first_load"))
        .select(*retained.columns)
    )
    is_latest = coalesce(
        stable_load_no("last_load") >= col("updated_by"), isnotnull("last_load")
    )
    latest = {
        "source_book_id": col("latest_id"),
        "updated_by": stable_load_no("last_load"),
    }
    updated = {
        name: when(is_latest, new).otherwise(col(name)) for name, new in latest.items()
    }
    return retained.union(inserted).withColumns(updated).select(*books.columns)
