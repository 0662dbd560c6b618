"""Exact distinct reader counts for book groups, such as an author's books or a work's editions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from starshelf.functions.columns import coalesce_zero
from starshelf.operators.skew import KeySummary
from starshelf.operators.totals import compute_book_totals
from starshelf.schemas import RATING_KEY
from starshelf.sizing import TEXT_ROW_WEIGHT, use_tasks_for_rows
from starshelf.sources.scratch import materialize, materialize_measuring

# A book id is hot if replicating its ratings to all of its groups would exceed both limits.
MAX_FAN_OUT = 8
MAX_COPIED_RATINGS = 1_000_000


def aggregate_ratings_by_group(
    facts: DataFrame, members: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute rating metrics per group. ``members`` has a ``source_book_id`` per group and book.

    ``books_count``, ``ratings_count`` and ``rating_sum`` include every member book. ``readers``
    counts distinct users, and ``best_rating_sum`` sums each reader's highest rating in the group.

    Counting readers requires replicating ratings to their groups. To limit the fan-out, a group
    starts from the precomputed totals of one anchor id and adds only the delta from its other ids.
    The anchor is the group's only rated id, or its most rated id if that id is hot.
    """
    link_cols = [
        struct(*group_cols).alias("group"),
        col("source_book_id").alias("book_id"),
    ]
    links = members.groupBy(*link_cols).agg(count("*").alias("copies"))
    fan_out = links.groupBy("book_id").agg(count("*").alias("fan_out"))
    is_hot = (col("fan_out") > MAX_FAN_OUT) & (
        col("ratings_count") > MAX_COPIED_RATINGS / col("fan_out")
    )
    totals = (
        compute_book_totals(facts)
        .join(fan_out, "book_id")
        .withColumn("crowded", is_hot)
    )
    input_rows = facts.count() + TEXT_ROW_WEIGHT * members.count()
    with use_tasks_for_rows(facts.sparkSession, input_rows):
        summary = KeySummary(totals, ["book_id"], "ratings_count")
        groups, hot_anchor_count = materialize_measuring(
            _group_totals(links.join(summary.rows, "book_id", "left")),
            count_if("anchor.crowded"),
        )
        non_anchor_links = materialize(
            links.join(groups.filter(col("rated_ids") > 1), "group")
            .filter(~col("book_id").eqNullSafe(col("anchor.book_id")))
            .select("group_no", "book_id", col("anchor.book_id").alias("anchor_id"))
        )

    max_ratings = (
        summary.join(facts, non_anchor_links)
        .groupBy("group_no", col("anchor_id").alias("book_id"), "user_id")
        .agg(F.max("rating").alias("best"))
    )
    if hot_anchor_count:
        anchor_ratings = summary.join(
            facts, summary.rows.filter("crowded"), "left_semi"
        )
        max_ratings = max_ratings.join(anchor_ratings, RATING_KEY, "left")
    else:
        max_ratings = max_ratings.withColumn("rating", lit(None).cast("smallint"))
    deltas = max_ratings.groupBy("group_no").agg(
        count_if(isnull("rating")).alias("more_readers"),
        F.sum(greatest("best", "rating") - coalesce_zero("rating")).alias("more_stars"),
    )
    metrics = groups.join(deltas, "group_no", "left").select(
        "group.*",
        "books_count",
        "ratings_count",
        "rating_sum",
        (coalesce_zero("anchor.ratings_count") + coalesce_zero("more_readers")).alias(
            "readers"
        ),
        (coalesce_zero("anchor.rating_sum") + coalesce_zero("more_stars")).alias(
            "best_rating_sum"
        ),
    )
    non_anchor_count = F.sum(
        col("distinct_ratings") - coalesce_zero("anchor.ratings_count")
    )
    (replicated_rows,) = groups.agg(coalesce_zero(non_anchor_count)).first()
    with use_tasks_for_rows(facts.sparkSession, max(replicated_rows, input_rows)):
        return materialize(metrics)


def _group_totals(links: DataFrame) -> DataFrame:
    copies = col("copies")
    most_rated = F.max(struct("ratings_count", "book_id", "rating_sum", "crowded"))
    rated_id_count = count("ratings_count")
    return (
        links.groupBy("group")
        .agg(
            F.sum(copies).alias("books_count"),
            coalesce_zero(F.sum(copies * col("ratings_count"))).alias("ratings_count"),
            coalesce_zero(F.sum(copies * col("rating_sum"))).alias("rating_sum"),
            rated_id_count.alias("rated_ids"),
            F.sum("ratings_count").alias("distinct_ratings"),
            when((rated_id_count == 1) | most_rated["crowded"], most_rated).alias(
                "anchor"
            ),
        )
        .withColumn("group_no", monotonically_increasing_id())
    )
