"""Event-time aggregations over streaming ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, make_dt_interval

from starshelf.functions.columns import sums
from starshelf.functions.validity import is_valid_event
from starshelf.operators.sessions import (
    SESSIONS_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from starshelf.operators.skew import broadcast_if_small
from starshelf.schemas import RATING_DELIVERIES
from starshelf.sources.running import MergeOnReadTable
from starshelf.sources.versions import VersionStore
from starshelf.streaming.job import StreamJob


class DailyDistribution(StreamJob):
    """Counts ratings per day and star value, and routes late rows to a side output.

    A row is late if its event time is more than ``grace_days`` before the latest event time of all
    earlier deliveries, which must arrive first. A watermark would drop such rows silently and
    depend on batch boundaries; this rule retains them and is independent of batching.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 7):
        super().__init__(spark, folder)
        self._grace_days = grace_days
        self._newest = MergeOnReadTable(
            spark,
            f"{folder}/newest",
            "load_no int, rated_at timestamp_ntz",
            self._per_delivery,
        )
        self._late = VersionStore(spark, f"{folder}/late_rows", RATING_DELIVERIES)
        schema = "rated_on date, rating int, ratings_count bigint, late_count bigint"
        self._counts = MergeOnReadTable(
            spark, f"{folder}/daily_counts", schema, self._per_day
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_event())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._newest.add(batch_id, self._per_delivery(batch_df))
        # The unpartitioned window processes only one row per delivery.
        window = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
        cutoff = F.max("rated_at").over(window) - make_dt_interval(
            lit(self._grace_days)
        )
        cutoffs = self._newest.read().select("load_no", cutoff.alias("cutoff"))
        events = batch_df.join(broadcast_if_small(cutoffs), "load_no")
        is_late = isnotnull("cutoff") & (col("rated_at") < col("cutoff"))
        self._late.add(batch_id, events.filter(is_late))
        counts = events.groupBy(
            col("rated_at").cast("date").alias("rated_on"), "rating"
        ).agg(
            count_if(~is_late).alias("ratings_count"),
            count_if(is_late).alias("late_count"),
        )
        self._counts.add(batch_id, counts)

    def read(self) -> DataFrame:
        return self._counts.read()

    def late_rows(self) -> DataFrame:
        """Return the side output containing all late rows."""
        return self._late.read()

    @staticmethod
    def _per_delivery(df: DataFrame) -> DataFrame:
        return df.groupBy("load_no").agg(F.max("rated_at").alias("rated_at"))

    @staticmethod
    def _per_day(counts: DataFrame) -> DataFrame:
        return counts.groupBy("rated_on", "rating").agg(
            *sums("ratings_count", "late_count")
        )


class UserSessions(StreamJob):
    """Sessionizes each user's ratings, splitting on inactivity longer than ``gap_minutes``.

    A late row may extend or merge sessions of any age. ``session_window`` supports that only by
    emitting every session in every batch, so session state is stored in a table instead.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self._gap_minutes = gap_minutes
        self._sessions = MergeOnReadTable(
            spark, f"{folder}/sessions", SESSIONS_SCHEMA, self._joined, keys=["user_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_event()).select(
            "user_id", "rating", "rated_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sessions.add(
            batch_id, build_partial_sessions(batch_df, self._gap_minutes)
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        return merge_sessions(partial_sessions, self._gap_minutes)
