"""Cluster users by their star rating distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit

from starshelf.functions.validity import STARS
from starshelf.operators.totals import compute_star_histogram
from starshelf.sources.scratch import materialize, materialize_measuring
from starshelf.sources.tables import DataFolder

MAX_FIT_ATTEMPTS = 10


def segment_users(
    facts: DataFrame, num_segments: int = 5, min_ratings: int = 5
) -> DataFrame:
    """Assign each active user a k-means ``segment`` based on their rating distribution.

    Many users share a distribution, so the model is fit on the distinct ones, weighted by count.
    """
    star_shares = array(
        *[col(f"stars_{value}") / col("ratings_count") for value in STARS]
    )
    users = materialize(
        compute_star_histogram(facts, "user_id")
        .filter(col("ratings_count") >= min_ratings)
        .select(
            "user_id",
            col("ratings_count").alias("ratings_given"),
            star_shares.alias("shares"),
        )
    )
    profiles, num_profiles = materialize_measuring(
        users.groupBy("shares").count(), count("*")
    )
    if num_profiles < 2:
        return users.select("user_id", "ratings_given", lit(0).alias("segment"))
    model = _fit_kmeans(profiles, min(num_segments, num_profiles))
    return model.transform(_with_features(users)).select(
        "user_id", "ratings_given", "segment"
    )


def _fit_kmeans(profiles: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        initMode="random",
        maxIter=100,
        tol=1e-3,
    )
    for seed in range(MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(_with_features(profiles))
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"A segment stayed empty in each of {MAX_FIT_ATTEMPTS} attempts."
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("shares")))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into five segments, such as enthusiasts, critics and moderate raters."""
    return segment_users(DataFolder(spark, data_dir).facts)
