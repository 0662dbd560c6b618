"""Item-item similarity: cosine similarity of ratings and Jaccard similarity of reader sets."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    log2,
    sqrt,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from starshelf.operators.co_ratings import PAIR, co_rated_pairs, join_book_stats
from starshelf.operators.ranking import top_per_group
from starshelf.operators.skew import KeySummary, tiled_join
from starshelf.schemas import RATING_KEY
from starshelf.sizing import use_tasks_for_rows
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import DataFolder

# A theta sketch is exact for up to 2**12 users and samples larger audiences.
SKETCH_PRECISION = 12
# How far below the threshold a sampled estimate may fall and still be reported.
SAMPLING_MARGIN = 0.03
# Number of prefix matches (shared users) a pair needs before it is joined to its sketches.
PROPOSERS = 2


def find_similar_books(facts: DataFrame, k: int = 10, min_common: int = 5) -> DataFrame:
    """Return each book's ``k`` nearest neighbours by exact cosine similarity of ratings."""
    norms = facts.groupBy("book_id").agg(
        count("*").alias("readers"),
        F.sum(col("rating") * col("rating")).cast("double").alias("squares"),
    )
    books = KeySummary(norms, ["book_id"], "readers")
    pairs = join_book_stats(co_rated_pairs(facts, books, min_common), books)
    cosine = col("rating_products") / sqrt(col("squares") * col("other_squares"))
    scored = pairs.withColumn("similarity", F.round(cosine, 6))
    sort_order = [desc("similarity"), asc("other_book_id")]
    return top_per_group(scored, ["book_id"], sort_order, k).select(
        *PAIR, "place", "common_readers", "similarity"
    )


def find_overlapping_audiences(
    facts: DataFrame, threshold: Fraction = Fraction(3, 10), min_readers: int = 10
) -> DataFrame:
    """Return book pairs whose audiences have a Jaccard similarity of at least ``threshold``.

    Candidates come from an exact prefix filter, which has no false negatives. Their similarity is
    then estimated from theta sketches, which are exact unless an audience has thousands of users.
    """
    audiences = facts.groupBy("book_id").agg(
        count("*").alias("readers"),
        theta_sketch_agg("user_id", SKETCH_PRECISION).alias("audience"),
    )
    with use_tasks_for_rows(facts.sparkSession, facts.count()):
        eligible = audiences.filter(col("readers") >= min_readers)
        sketches = KeySummary(eligible, ["book_id"], "readers")
        candidates = materialize(_overlap_candidates(facts, threshold, min_readers))
    size_cols = ["readers", "other_readers"]
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience", "other_audience")
    )
    jaccard = col("common") / (col("readers") + col("other_readers") - col("common"))
    margin = when(
        greatest(*size_cols) > 2**SKETCH_PRECISION, SAMPLING_MARGIN
    ).otherwise(0.0)
    return (
        join_book_stats(candidates, sketches)
        .withColumn("common", least(intersection_size, *size_cols))
        .filter(jaccard >= float(threshold) - margin)
        .select(
            least(*PAIR).alias("book_id"),
            greatest(*PAIR).alias("other_book_id"),
            jaccard.alias("approx_overlap"),
        )
    )


def _overlap_candidates(
    facts: DataFrame, threshold: Fraction, min_readers: int
) -> DataFrame:
    """Generate candidates by prefix and positional filtering (Xiao, Wang, Lin and Yu, WWW 2008).

    Each audience is ordered by ascending user activity. The intersection of two audiences lies at
    or after their first shared user, so a match counts only if both have enough users ``remaining``
    from that position. The most active users come last and generate no candidates. Activity is
    binned into levels, so the ordering needs a histogram per book instead of a sort.

    Most pairs with one prefix match share no other user. The prefixes are therefore extended to
    cover the first ``PROPOSERS`` shared users, and pairs with fewer matches are pruned unless those
    matches alone meet the threshold.
    """

    def can_meet_threshold(
        max_overlap: Column, readers: Column, other_readers: Column | int
    ) -> Column:
        min_ratio = threshold / (1 + threshold)
        return (
            max_overlap * min_ratio.denominator
            >= (readers + other_readers) * min_ratio.numerator
        )

    prefix_extension = PROPOSERS - 1
    max_overlap = col("remaining") + prefix_extension
    readers = col("readers")
    users = KeySummary(facts.groupBy("user_id").count(), ["user_id"], "count")
    activity_level = floor(4 * log2("count")).alias("level")
    binned_ratings = materialize(
        users.attach(facts).select(*RATING_KEY, activity_level)
    )
    book_window = Window.partitionBy("book_id")
    prefix_levels = (
        binned_ratings.groupBy("book_id", "level")
        .count()
        .withColumn(
            "remaining", F.sum("count").over(book_window.orderBy(desc("level")))
        )
        .withColumn("readers", F.sum("count").over(book_window))
        .filter(
            (readers >= min_readers)
            & can_meet_threshold(max_overlap, readers, min_readers)
        )
        .filter(max_overlap * threshold.denominator >= readers * threshold.numerator)
    )
    prefixes = KeySummary(prefix_levels, ["book_id", "level"], "count").attach(
        binned_ratings
    )
    prefixes = materialize(
        prefixes.select("user_id", "book_id", "readers", "remaining")
    )
    smaller = prefixes.filter(can_meet_threshold(max_overlap, readers, readers))
    larger = prefixes.toDF(
        "user_id", "other_book_id", "other_readers", "other_remaining"
    )
    min_remaining = least("remaining", "other_remaining")
    sizes = (readers, col("other_readers"))
    has_enough_matches = (count("*") >= PROPOSERS) | can_meet_threshold(
        count("*"), *map(F.max, sizes)
    )
    return (
        tiled_join(smaller, larger, ["user_id"])
        .filter(array("readers", "book_id") < array("other_readers", "other_book_id"))
        .filter(can_meet_threshold(min_remaining + prefix_extension, *sizes))
        .groupBy(*PAIR)
        .agg(
            (
                bool_or(can_meet_threshold(min_remaining, *sizes)) & has_enough_matches
            ).alias("is_candidate")
        )
        .filter("is_candidate")
        .select(*PAIR)
    )


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar books for each rated book, by cosine similarity."""
    return find_similar_books(DataFolder(spark, data_dir).facts)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book pairs with high reader overlap, such as the volumes of a series."""
    return find_overlapping_audiences(DataFolder(spark, data_dir).facts)
