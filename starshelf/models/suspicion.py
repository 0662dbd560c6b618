"""Score accounts whose ratings look automated or manipulative, and rank the books without them.

Three signals are computed per account:

* ``uniformity``: the fraction of its ratings that have its most frequent star value.
* ``deviation``: its mean absolute deviation from the average rating of each book's other readers.
* ``busiest_day``: the maximum number of distinct books it rated in one day, from the deliveries.

The first two are shrunk toward zero to avoid flagging accounts on a small sample.
"""

from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from starshelf.functions.columns import coalesce_zero
from starshelf.functions.scores import cast_decimals_to_double
from starshelf.functions.validity import STARS, is_valid_event
from starshelf.operators.skew import KeySummary
from starshelf.operators.totals import compute_book_totals
from starshelf.operators.upsert import upsert_ratings, get_valid_updates
from starshelf.reports.rankings import get_top_books_from_facts
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import DataFolder

PRIOR_RATINGS = 2
MIN_OTHER_READERS = 5
FLAG_THRESHOLD = 0.5


@dataclass(frozen=True)
class Signal:
    """A metric considered normal up to ``ordinary`` and fully suspicious from ``extreme``."""

    column: str
    ordinary: float
    extreme: float

    def strength(self) -> Column:
        """Scale the metric linearly from ``ordinary`` (0) to ``extreme`` (1), clamped to [0, 1]."""
        scaled = (col(self.column) - self.ordinary) / (self.extreme - self.ordinary)
        return least(greatest(scaled, lit(0.0)), lit(1.0))


SIGNALS = (
    Signal("uniformity", ordinary=0.75, extreme=0.95),
    Signal("deviation", ordinary=1.6, extreme=2.8),
    Signal("busiest_day", ordinary=50, extreme=150),
)


def score_accounts(
    facts: DataFrame, deliveries: DataFrame, signals: tuple[Signal, ...] = SIGNALS
) -> DataFrame:
    """Return each account's signals, combined ``suspicion`` score from 0 to 1, and ``reasons``.

    Scores reflect the ratings after upserting the valid deliveries into ``facts``.
    """
    merged_ratings = upsert_ratings(facts, get_valid_updates(deliveries))
    suspicion = 1 - prod(1 - signal.strength() for signal in signals)
    reasons = [when(signal.strength() > 0, signal.column) for signal in signals]
    return (
        _compute_rating_signals(materialize(merged_ratings))
        .join(_compute_rating_velocity(deliveries), "user_id", "left")
        .withColumn("busiest_day", coalesce_zero("busiest_day"))
        .withColumn("suspicion", F.round(suspicion, 4))
        .withColumn("flagged", col("suspicion") >= FLAG_THRESHOLD)
        .withColumn("reasons", concat_ws(",", *reasons))
    )


def drop_flagged_accounts(facts: DataFrame, account_scores: DataFrame) -> DataFrame:
    """Filter out ratings from accounts flagged by ``score_accounts``."""
    flagged = account_scores.filter("flagged").select("user_id", "ratings_given")
    return KeySummary(flagged, ["user_id"], "ratings_given").attach(facts, "left_anti")


def _compute_rating_signals(ratings: DataFrame) -> DataFrame:
    rating = col("rating")
    other_count = col("ratings_count") - 1
    abs_diff = when(
        other_count >= MIN_OTHER_READERS,
        F.abs(rating - (col("rating_sum") - rating) / other_count),
    )
    mode_count = greatest(*[count_if(rating == value) for value in STARS])
    deviation = coalesce_zero(F.sum(abs_diff)) / (count(abs_diff) + PRIOR_RATINGS)
    return (
        KeySummary(compute_book_totals(ratings), ["book_id"], "ratings_count")
        .attach(ratings)
        .groupBy("user_id")
        .agg(
            count("*").alias("ratings_given"),
            F.round(mode_count / (count("*") + PRIOR_RATINGS), 4).alias("uniformity"),
            F.round(deviation, 4).alias("deviation"),
        )
    )


def _compute_rating_velocity(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.filter(is_valid_event())
        .groupBy("user_id", col("rated_at").cast("date"))
        .agg(count_distinct("book_id").alias("books"))
        .groupBy("user_id")
        .agg(F.max("books").alias("busiest_day"))
    )


def suspicious_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a suspicion score for every account from its stored and pending ratings."""
    data = DataFolder(spark, data_dir)
    return score_accounts(data.facts, data.rating_deliveries)


def trusted_bayesian_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main Bayesian ranking from stored ratings, excluding flagged accounts."""
    data = DataFolder(spark, data_dir)
    trusted = drop_flagged_accounts(
        data.facts, score_accounts(data.facts, data.rating_deliveries)
    )
    return cast_decimals_to_double(get_top_books_from_facts(trusted, data.books))
