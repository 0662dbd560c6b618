"""Bayesian rankings computed from the stored ratings.

Each book's mean is rounded to two decimal places before scoring, so every score can be reproduced
from the published columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from starshelf.functions.scores import (
    DEFAULT_PRIOR,
    Prior,
    bayesian_score,
    score_sort_order,
    cast_decimals_to_double,
)
from starshelf.operators.ranking import number_rows, top_per_group
from starshelf.operators.skew import broadcast_if_small
from starshelf.operators.totals import (
    compute_book_totals,
    join_book_totals,
    mean_rating,
)
from starshelf.operators.upsert import upsert_ratings, get_valid_updates
from starshelf.reports.leaderboards import BOOK_IDENTITY_COLUMNS
from starshelf.sources.tables import DataFolder

PRIORS_PER_GROUP = 100


def score_books(
    totals: DataFrame, books: DataFrame, prior: Prior = DEFAULT_PRIOR
) -> DataFrame:
    """Return the rated books with ``fact_avg_rating`` and ``bayesian_score`` added.

    ``totals`` is the output of ``compute_book_totals``.
    """
    score = prior.score(col("ratings_count"), col("fact_avg_rating"))
    return (
        join_book_totals(books, totals)
        .withColumn("fact_avg_rating", mean_rating())
        .withColumn("bayesian_score", score)
    )


def get_top_books_from_totals(
    totals: DataFrame, books: DataFrame, k: int = 100, prior: Prior = DEFAULT_PRIOR
) -> DataFrame:
    """Return the top ``k`` books by Bayesian score, given the output of ``compute_book_totals``."""
    return (
        score_books(totals, books, prior)
        .select(
            *BOOK_IDENTITY_COLUMNS, "ratings_count", "fact_avg_rating", "bayesian_score"
        )
        .orderBy(*score_sort_order())
        .limit(k)
    )


def get_top_books_from_facts(
    facts: DataFrame, books: DataFrame, k: int = 100, prior: Prior = DEFAULT_PRIOR
) -> DataFrame:
    """Return the top ``k`` books by Bayesian score, computed from the fact table."""
    return get_top_books_from_totals(compute_book_totals(facts), books, k, prior)


def get_top_books_per_prior(
    facts: DataFrame, books: DataFrame, priors: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` books for each prior in ``priors``.

    Priors are hashed into groups and every book is replicated once per group for the join. Each
    task emits only its local top ``k`` per prior.
    """
    rated_books = join_book_totals(books, compute_book_totals(facts)).select(
        "book_id", "ratings_count", mean_rating().alias("mean")
    )
    score = bayesian_score(
        *map(col, ["ratings_count", "mean", "prior_mean", "prior_weight"])
    )
    num_groups = priors.count() // PRIORS_PER_GROUP + 1
    grouped_priors = priors.withColumn(
        "lane", pmod(F.hash("prior_id"), lit(num_groups))
    )
    replicated_books = rated_books.withColumn(
        "lane", explode(sequence(lit(0), lit(num_groups - 1)))
    )
    scored = replicated_books.join(broadcast_if_small(grouped_priors), "lane").select(
        "prior_id", "book_id", "ratings_count", score.alias("bayesian_score")
    )
    return top_per_group(scored, ["prior_id"], score_sort_order(), k).select(
        "prior_id", "place", "book_id", "ratings_count", "bayesian_score"
    )


def compute_rank_changes(
    facts: DataFrame,
    books: DataFrame,
    deliveries: DataFrame,
    k: int = 100,
    prior: Prior = DEFAULT_PRIOR,
) -> DataFrame:
    """Return rank and score before and after upserting ``deliveries``.

    Only books in the top ``k`` of either ranking are included.
    """
    totals_before = compute_book_totals(facts).withColumn("is_after", lit(False))
    totals_after = compute_book_totals(
        upsert_ratings(facts, get_valid_updates(deliveries))
    )
    combined_totals = totals_before.unionByName(
        totals_after.withColumn("is_after", lit(True))
    )
    scored = score_books(combined_totals, books, prior).select(
        "is_after", "book_id", "ratings_count", "bayesian_score"
    )
    # Number both rankings in one sort; "after" positions are offset by the "before" row count.
    numbered = number_rows(scored, ["is_after", *score_sort_order()], "position")
    is_after = col("is_after")
    position = col("position")
    score = col("bayesian_score")
    rank_offset = numbered.agg(count_if(~is_after)).scalar()
    return (
        numbered.groupBy("book_id")
        .agg(
            F.max(when(~is_after, position)).alias("rank_before"),
            F.max(when(is_after, position)).alias("rank_after"),
            F.max(when(~is_after, score)).alias("score_before"),
            F.max(when(is_after, score)).alias("score_after"),
        )
        .withColumn("rank_after", col("rank_after") - rank_offset)
        .filter(least("rank_before", "rank_after") <= k)
    )


def fact_bayesian_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main ranking: the top 100 books by Bayesian score of their stored ratings."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(get_top_books_from_facts(data.facts, data.books))


def bayesian_prior_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main ranking for each prior in the priors table, for sensitivity analysis."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        get_top_books_per_prior(data.facts, data.books, data.priors)
    )


def leaderboard_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how books enter, leave or move within the main ranking once pending ratings load."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        compute_rank_changes(data.facts, data.books, data.rating_deliveries)
    )
