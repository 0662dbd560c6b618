"""Incremental sessionization of user ratings: new rows can extend or merge existing sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, window

from starshelf.functions.columns import sums

SESSIONS_SCHEMA = (
    "user_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    "ratings_given bigint, rating_sum bigint"
)


def build_partial_sessions(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate ratings per user and tumbling window of ``gap_minutes``.

    A user's ratings in one window always belong to the same session. The result has at most one
    row per user and window, regardless of how active the user is.
    """
    time_window = window("rated_at", f"{gap_minutes} minutes")
    return (
        events.groupBy("user_id", time_window)
        .agg(
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
            count("*").alias("ratings_given"),
            F.sum("rating").alias("rating_sum"),
        )
        .drop("window")
    )


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge full or partial sessions that overlap or are at most ``gap_minutes`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_at") > previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        sessions.withColumn("session_no", count_if(is_new_session).over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sums("ratings_given", "rating_sum"),
        )
        .drop("session_no")
    )
