"""Rating distributions per book, per user and across the whole dataset."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
)

from starshelf.functions.scores import rounded_mean, cast_decimals_to_double
from starshelf.functions.validity import MIN_STARS, STARS
from starshelf.operators.skew import KeySummary
from starshelf.operators.totals import (
    compute_book_totals,
    count_ratings_per_id,
    compute_star_histogram,
)
from starshelf.sources.tables import DataFolder

DECILES = 10


def build_book_profiles(facts: DataFrame) -> DataFrame:
    """Compute the star histogram, median and population standard deviation of each rated book.

    Both statistics are derived exactly from the five histogram counts, which avoids sorting or
    collecting a book's ratings.
    """
    total = col("ratings_count")
    counts = {star: col(f"stars_{star}") for star in STARS}

    def get_rating_at(position: Column) -> Column:
        is_past_bin = [
            sum(counts[low] for low in STARS if low <= high) < position
            for high in STARS[:-1]
        ]
        return MIN_STARS + sum(flag.cast("int") for flag in is_past_bin)

    median = (
        get_rating_at(shiftright(total + 1, 1))
        + get_rating_at(shiftright(total, 1) + 1)
    ) / 2
    # Sum pairwise squared differences to avoid the catastrophic cancellation of E[x^2] - E[x]^2.
    squared_diff_sum = sum(
        counts[low].cast("double") * counts[high] * (high - low) ** 2
        for low in STARS
        for high in STARS
        if low < high
    )
    return compute_star_histogram(facts, "book_id").withColumns(
        {"median_rating": median, "stddev_rating": sqrt(squared_diff_sum) / total}
    )


def build_user_profiles(facts: DataFrame) -> DataFrame:
    """Aggregate each user's ratings and compare them with other readers' mean for each book."""
    facts_with_totals = KeySummary(
        compute_book_totals(facts), ["book_id"], "ratings_count"
    ).attach(facts)
    # Cross-multiply rating > (sum - rating) / (count - 1) to keep the comparison exact.
    scaled_diff = col("rating") * col("ratings_count") - col("rating_sum")
    is_only_rating = col("ratings_count") == 1
    return facts_with_totals.groupBy("user_id").agg(
        count("*").alias("ratings_given"),
        rounded_mean("rating").alias("avg_rating_given"),
        count_if(scaled_diff > 0).alias("above_others"),
        count_if(scaled_diff < 0).alias("below_others"),
        count_if((scaled_diff == 0) & ~is_only_rating).alias("equal_to_others"),
        count_if(is_only_rating).alias("sole_ratings"),
    )


def compute_popularity_deciles(facts: DataFrame) -> DataFrame:
    """Aggregate rating counts by book decile and by user decile, highest counts first.

    Ids with equal counts are interchangeable here, so they are not ranked individually. The
    windows run over the distinct counts (at most sqrt(2n) for n ratings), and each group of tied
    ids is split across the deciles it overlaps.
    """
    subject_window = Window.partitionBy("subject")
    tie_groups = (
        count_ratings_per_id(facts)
        .groupBy("subject", "ratings")
        .agg(count("*").alias("ids"))
        .withColumn(
            "run_end", F.sum("ids").over(subject_window.orderBy(desc("ratings")))
        )
        .withColumn("all_ids", F.sum("ids").over(subject_window))
    )

    def compute_decile_end(decile: Column) -> Column:
        return call_function("div", decile * col("all_ids") + DECILES - 1, lit(DECILES))

    overlap_end = least("run_end", compute_decile_end(col("decile")))
    overlap_start = greatest(
        col("run_end") - col("ids"), compute_decile_end(col("decile") - 1)
    )
    total_ratings = F.sum("ratings_count")
    return (
        tie_groups.withColumn("decile", explode(sequence(lit(1), lit(DECILES))))
        .withColumn("members", overlap_end - overlap_start)
        .filter(col("members") > 0)
        .groupBy("subject", "decile")
        .agg(
            F.sum("members").alias("members"),
            F.sum(col("members") * col("ratings")).alias("ratings_count"),
            F.min("ratings").alias("min_ratings"),
            F.max("ratings").alias("max_ratings"),
        )
        .withColumn(
            "cumulative_share",
            total_ratings.over(subject_window.orderBy("decile"))
            / total_ratings.over(subject_window),
        )
    )


def book_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each book's rating distribution, to help identify polarizing books."""
    return build_book_profiles(DataFolder(spark, data_dir).facts)


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's activity and how often they rate above or below other readers."""
    return cast_decimals_to_double(
        build_user_profiles(DataFolder(spark, data_dir).facts)
    )


def popularity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of ratings among the most-rated books and most active users."""
    return compute_popularity_deciles(DataFolder(spark, data_dir).facts)
