"""Shared file source, checkpointing and query lifecycle for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starshelf.schemas import BOOK_DELIVERIES
from starshelf.session import settings

# These jobs accept arbitrarily late data, so state never expires and is kept on disk in RocksDB.
# Values set on the session override these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch and set(BOOK_DELIVERIES.names) <= set(schema.names):
        raise ValueError(
            "A catalogue delivery is checked whole, so its batches cannot be bounded."
        )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def rebuild_state(batch_df: DataFrame) -> None:
    """Force evaluation of a replayed micro-batch whose output is already stored.

    Spark commits streaming state only when the batch is evaluated.
    """
    batch_df.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """Base class for jobs that update the tables under ``folder`` from a stream.

    Spark's checkpoint records the files in each micro-batch, and the last batch is replayed after
    an interruption. ``store`` must be idempotent so that no input is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. Aggregations emit only changed rows (update mode)."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``transform``'s output to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last stored micro-batch."""

    def start(
        self, stream_df: DataFrame, partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``.

        ``partitions`` overrides the session's shuffle partition count. A stateful job keeps the
        count from its first run, so choose it based on the expected state size.
        """
        conf = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_SETTINGS.items()
        }
        if partitions:
            conf["spark.sql.shuffle.partitions"] = partitions
        with settings(self.spark, conf):
            return (
                self.transform(stream_df)
                .writeStream.outputMode("update")
                .foreachBatch(self.store)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, partitions, availableNow=True).awaitTermination()
