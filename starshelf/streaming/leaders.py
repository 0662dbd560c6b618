"""Live leaderboards over streaming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, asc, col, date_sub, desc, explode

from starshelf.functions.columns import sums
from starshelf.functions.scores import DEFAULT_PRIOR, Prior
from starshelf.functions.validity import is_valid_event
from starshelf.operators.ranking import top_per_group
from starshelf.operators.totals import (
    TOTALS_SCHEMA,
    join_book_totals,
    count_and_sum,
    mean_rating,
)
from starshelf.plans.incremental import BookStats
from starshelf.reports.rankings import get_top_books_from_totals
from starshelf.sources.running import MergeOnReadTable
from starshelf.sources.versions import SnapshotTable
from starshelf.streaming.job import StreamJob


class LiveRanking(StreamJob):
    """Publishes the top ``k`` books by Bayesian score after each micro-batch.

    A new rating replaces the user's previous rating of that book. ``BookStats`` holds the state:
    the current rating for each user-book pair, and totals updated incrementally from the pairs
    that a batch changes. Replaying a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        books: DataFrame,
        k: int = 100,
        prior: Prior = DEFAULT_PRIOR,
    ):
        super().__init__(spark, folder)
        self._books = books
        self._k = k
        self._prior = prior
        self._totals = BookStats(spark, folder)
        self._top = SnapshotTable(spark, f"{folder}/ranking", self._rank().schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.apply(batch_df)
        self._top.replace(self._rank())

    def read(self) -> DataFrame:
        return self._top.read()

    def _rank(self) -> DataFrame:
        return get_top_books_from_totals(
            self._totals.read(), self._books, self._k, self._prior
        )


class TrendingBooks(StreamJob):
    """Ranks the ``k`` most-rated books per ``days``-day window, sliding daily at midnight."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        books: DataFrame,
        days: int = 7,
        k: int = 10,
    ):
        super().__init__(spark, folder)
        self._books, self._days, self._k = books, days, k
        schema = f"period_start date, {TOTALS_SCHEMA}"
        self._counts = MergeOnReadTable(
            spark, f"{folder}/period_counts", schema, self._per_period
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        day = col("rated_at").cast("date").alias("day")
        return stream_df.filter(is_valid_event()).select(day, "book_id", "rating")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day so that daily totals, not raw rows, are exploded into each window.
        window_starts = array(
            *[date_sub("day", offset) for offset in range(self._days)]
        )
        daily_totals = batch_df.groupBy("day", "book_id").agg(*count_and_sum())
        windowed_totals = daily_totals.withColumn(
            "period_start", explode(window_starts)
        )
        self._counts.add(batch_id, self._per_period(windowed_totals))

    def read(self) -> DataFrame:
        # Books sharing a source id tie in every window, so only the first k can reach the top k.
        candidates = top_per_group(
            self._books, ["source_book_id"], [asc("book_id")], self._k
        )
        book_totals = join_book_totals(candidates, self._counts.read())
        order_by = [desc("ratings_count"), asc("book_id")]
        return top_per_group(book_totals, ["period_start"], order_by, self._k).select(
            "period_start",
            "place",
            "book_id",
            "title",
            "ratings_count",
            mean_rating().alias("avg_rating"),
        )

    @staticmethod
    def _per_period(counts: DataFrame) -> DataFrame:
        return counts.groupBy("period_start", "book_id").agg(
            *sums("ratings_count", "rating_sum")
        )
