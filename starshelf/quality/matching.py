"""Referential integrity checks between ratings and the catalog. No foreign key is enforced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    posexplode,
    when,
)

from starshelf.functions.columns import coalesce_zero
from starshelf.functions.scores import cast_decimals_to_double
from starshelf.operators.totals import (
    compute_book_totals,
    join_book_totals,
    mean_rating,
)
from starshelf.sources.tables import DataFolder


def count_join_matches(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Return one row counting total ratings, join matches per catalog key and orphan ratings.

    Join cardinalities are computed by multiplying per-key counts, avoiding the row-level joins.
    """
    join_keys = books.select(
        posexplode(array("book_id", "source_book_id")).alias("which", "book_id")
    )
    key_counts = join_keys.groupBy("book_id").agg(
        count_if(col("which") == 0).alias("as_book_id"),
        count_if(col("which") == 1).alias("as_source_id"),
    )
    ratings_count = col("ratings_count")
    return (
        compute_book_totals(facts)
        .join(key_counts, "book_id", "left")
        .agg(
            F.sum(ratings_count).alias("total_ratings"),
            F.sum(ratings_count * col("as_book_id")).alias("matched_book_ids"),
            F.sum(ratings_count * col("as_source_id")).alias("matched_source_ids"),
            F.sum(when(coalesce_zero("as_source_id") == 0, ratings_count)).alias(
                "orphan_ratings"
            ),
        )
        .fillna(0)
    )


def get_most_rated_by_join_key(
    facts: DataFrame, books: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most-rated titles per ``join_key``. Only ``source_book_id`` is correct."""
    totals = compute_book_totals(facts)
    by_book_id, by_source_id = (
        join_book_totals(books, totals, key)
        .select(lit(key).alias("join_key"), "book_id", "title", "ratings_count")
        .orderBy(desc("ratings_count"), "book_id")
        .limit(k)
        for key in ("book_id", "source_book_id")
    )
    return by_book_id.unionByName(by_source_id)


def find_shared_source_ids(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Return books with a duplicate source ID and the number of ratings attributed to each."""
    duplicate_ids = (
        books.groupBy(col("source_book_id").alias("book_id"))
        .agg(count("*").alias("books_sharing"))
        .filter(col("books_sharing") > 1)
        .join(compute_book_totals(facts), "book_id", "left")
    )
    return join_book_totals(books, duplicate_ids).select(
        "book_id",
        "source_book_id",
        "title",
        "books_sharing",
        coalesce_zero("ratings_count").alias("ratings_affected"),
    )


def find_unmatched_book_ids(
    facts: DataFrame, books: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return rated book IDs missing from the catalog, with the first batch containing each."""
    catalog_ids = books.select(col("source_book_id").alias("book_id")).distinct()
    first_loads = batches.groupBy(col("id").alias("book_id")).agg(
        F.min("load_no").alias("first_load_no")
    )
    return (
        compute_book_totals(facts)
        .join(catalog_ids, "book_id", "left_anti")
        .join(first_loads, "book_id", "left")
        .select("book_id", "ratings_count", "first_load_no")
    )


def reconcile_book_stats(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Compare each book's catalog rating count and average with those from the fact table."""
    catalog = books.withColumnsRenamed(
        {"ratings_count": "catalog_count", "average_rating": "catalog_avg"}
    )
    status = (
        when(isnull("source_book_id"), "no_source_id")
        .when(isnull("ratings_count"), "unrated")
        .otherwise("rated")
    )
    return join_book_totals(catalog, compute_book_totals(facts), how="left").select(
        "book_id",
        "catalog_count",
        "catalog_avg",
        coalesce_zero("ratings_count").alias("fact_count"),
        mean_rating().alias("fact_avg"),
        (mean_rating() - col("catalog_avg")).alias("avg_gap"),
        status.alias("status"),
    )


def ratings_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches between stored ratings and books for each of the two catalog keys."""
    data = DataFolder(spark, data_dir)
    return count_join_matches(data.facts, data.books)


def ratings_busiest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated titles for each join key, as a smoke test of the join."""
    data = DataFolder(spark, data_dir)
    return get_most_rated_by_join_key(data.facts, data.books)


def source_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books that share a source ID. Reports attribute the same ratings to each of them."""
    data = DataFolder(spark, data_dir)
    return find_shared_source_ids(data.facts, data.books)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated book IDs missing from the catalog, with each ID's first pending batch, if any."""
    data = DataFolder(spark, data_dir)
    return find_unmatched_book_ids(data.facts, data.books, data.book_deliveries)


def catalog_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each book's catalog statistics against the stored ratings."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(reconcile_book_stats(data.facts, data.books))
