"""Approximate aggregations using bounded-size sketches, and deterministic sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    xxhash64,
)

from starshelf.functions.text import first_author
from starshelf.functions.validity import is_valid
from starshelf.operators.totals import join_book_totals, count_ratings_per_id
from starshelf.schemas import RATING_KEY
from starshelf.sources.running import MergeOnReadTable
from starshelf.sources.scratch import new_scratch_path
from starshelf.sources.tables import DataFolder

# 2**14 registers give a standard error of 0.8% in about 8 KB; small sets are nearly exact.
HLL_PRECISION = 14
PERCENTILES = (25, 50, 75, 90, 99)
# Relative rank error of at most 1 / 10,000.
PERCENTILE_ACCURACY = 10_000
# Enough counters to keep the frequency error below 0.03% of the total row count.
FREQUENT_IDS_TRACKED = 10_000

_SKETCH_COLUMNS = ("users", "books", "pairs")


def estimate_readers_per_author(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Estimate the number of distinct readers per first author.

    Pre-aggregates to one HLL sketch per book so the join does not shuffle individual ratings.
    """
    reader_sketches = facts.groupBy("book_id").agg(
        hll_sketch_agg("user_id", HLL_PRECISION).alias("readers")
    )
    book_authors = books.filter(isnotnull("authors")).select(
        "source_book_id", first_author(col("authors")).alias("main_author")
    )
    return (
        join_book_totals(book_authors, reader_sketches)
        .groupBy("main_author")
        .agg(hll_sketch_estimate(hll_union_agg("readers")).alias("approx_readers"))
    )


class LoadSketches:
    """Persisted HLL sketches of each batch's distinct users, books and (user, book) pairs."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "load_no int, users binary, books binary, pairs binary"
        self._table = MergeOnReadTable(spark, path, schema, self._merged)

    def add(self, batches: DataFrame) -> None:
        """Add each batch's valid rows to its sketches. This operation is idempotent."""
        input_cols = [col("user_id"), col("book_id"), xxhash64(*RATING_KEY)]
        sketch_aggs = [
            hll_sketch_agg(column, HLL_PRECISION).alias(name)
            for name, column in zip(_SKETCH_COLUMNS, input_cols)
        ]
        batch_sketches = batches.filter(is_valid()).groupBy("load_no").agg(*sketch_aggs)
        self._table.add(self._table.last_step() + 1, batch_sketches)

    def cardinalities(self) -> DataFrame:
        """Estimate per-batch and cumulative distinct counts using only the stored sketches."""
        # An unpartitioned window is fine here because there is only one row per batch.
        cumulative_window = Window.orderBy("load_no")
        batch_estimates = [
            hll_sketch_estimate(name).alias(f"approx_{name}")
            for name in _SKETCH_COLUMNS
        ]
        cumulative_estimates = [
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in _SKETCH_COLUMNS
        ]
        return self._table.read().select(
            "load_no", *batch_estimates, *cumulative_estimates
        )

    @staticmethod
    def _merged(sketches: DataFrame) -> DataFrame:
        union_aggs = [hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS]
        return sketches.groupBy("load_no").agg(*union_aggs)


def estimate_activity_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of the rating count per book and per user."""
    probabilities = [pct / 100 for pct in PERCENTILES]
    quantiles = percentile_approx("ratings", probabilities, PERCENTILE_ACCURACY)
    return (
        count_ratings_per_id(facts)
        .groupBy("subject")
        .agg(map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("by_pct"))
        .select("subject", explode("by_pct").alias("pct", "approx_ratings"))
    )


def find_heavy_hitters(batches: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find book and user IDs with a relative frequency of at least ``min_support`` in one scan.

    The threshold is 10% below ``min_support`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_support
    # At most 1 / threshold IDs can qualify, and null may occupy one more top-k entry.
    top_k = int(1 / threshold) + 2
    max_items_tracked = max(FREQUENT_IDS_TRACKED, 40 * top_k)
    summaries = [
        struct(
            lit(entity).alias("subject"),
            count(f"{entity}_id").alias("all_rows"),
            expr(f"approx_top_k({entity}_id, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
        for entity in ("book", "user")
    ]
    return (
        batches.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select(
            "subject", "all_rows", inline("frequent").alias("item_id", "approx_rows")
        )
        .filter(
            isnotnull("item_id") & (col("approx_rows") >= threshold * col("all_rows"))
        )
        .drop("all_rows")
    )


def sample_by_hash(facts: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample each rating with probability ``fraction``, based on a hash of its key.

    Selection depends only on the key and seed, so it needs no shuffle and is independent of row
    order and partitioning. All star values are sampled at the same rate, preserving their
    distribution.
    """
    normalized_hash = xxhash64(lit(seed), *RATING_KEY) / 2.0**64 + 0.5
    return facts.filter(normalized_hash < fraction)


def approx_author_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each first author's books."""
    data = DataFolder(spark, data_dir)
    return estimate_readers_per_author(data.facts, data.books)


def approx_load_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative counts of distinct users, books and (user, book) pairs."""
    sketches = LoadSketches(spark, new_scratch_path(spark, "load_sketches"))
    sketches.add(DataFolder(spark, data_dir).rating_deliveries)
    return sketches.cardinalities()


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating count percentiles to help choose vote thresholds and prior weights."""
    return estimate_activity_percentiles(DataFolder(spark, data_dir).facts)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books and users that account for roughly 0.5% or more of the pending ratings."""
    return find_heavy_hitters(DataFolder(spark, data_dir).rating_deliveries)


def sample_ratings_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 10% of the facts for experiments, preserving the star distribution."""
    return sample_by_hash(DataFolder(spark, data_dir).facts)
