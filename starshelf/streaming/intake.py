"""Ingestion metrics and a deduplicated event log for streaming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from starshelf.functions.columns import alias_columns, sums
from starshelf.functions.validity import cleaning_counters, is_valid_event
from starshelf.schemas import RATING_COLUMNS
from starshelf.sources.running import MergeOnReadTable
from starshelf.sources.versions import VersionStore
from starshelf.streaming.job import StreamJob, rebuild_state

_COUNTERS = [
    "rows_read",
    "dropped_nulls",
    "dropped_out_of_range",
    "staged_rows",
    "unknown_book_rows",
]
_EVENT_COLUMNS = [*RATING_COLUMNS, "rated_at"]


class LoadCounters(StreamJob):
    """Tracks per-delivery counts of rows read, dropped, staged and referencing unknown books."""

    def __init__(self, spark: SparkSession, folder: str, books: DataFrame):
        super().__init__(spark, folder)
        self._known = books.select("source_book_id").distinct()
        schema = ", ".join(["load_no int", *(f"{name} bigint" for name in _COUNTERS)])
        self._counters = MergeOnReadTable(
            spark, f"{folder}/counters", schema, self._per_delivery
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by book so that popular books do not skew the join with the catalogue.
        per_book = batch_df.groupBy("load_no", "book_id").agg(
            count("*").alias("rows_read"), *alias_columns(cleaning_counters())
        )
        unmatched_count = when(isnull("source_book_id"), col("staged_rows")).otherwise(
            0
        )
        joined = per_book.join(
            self._known, col("book_id") == col("source_book_id"), "left"
        )
        counts = joined.withColumn("unknown_book_rows", unmatched_count)
        self._counters.add(batch_id, self._per_delivery(counts))

    def read(self) -> DataFrame:
        return self._counters.read()

    @staticmethod
    def _per_delivery(counts: DataFrame) -> DataFrame:
        return counts.groupBy("load_no").agg(*sums(*_COUNTERS))


class EventLog(StreamJob):
    """Appends valid rating events to a log, dropping duplicates no matter how late they arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id bigint, book_id bigint, rating int, rated_at timestamp_ntz"
        self._log = VersionStore(spark, f"{folder}/log", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(is_valid_event()).select(*_EVENT_COLUMNS).dropDuplicates()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._log.add(batch_id, batch_df):
            rebuild_state(batch_df)

    def read(self) -> DataFrame:
        return self._log.read()
