"""Hash-bucketed tables that can be joined and aggregated on the bucket key without a shuffle."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starshelf.sizing import use_task_count, compute_task_count
from starshelf.sources.folders import glob_paths, sql_location, touch
from starshelf.sources.versions import SnapshotTable, VersionStore

MIN_BUCKETS = 8

_MARKER = "_BUCKETS_"


def compute_bucket_count(*dfs: DataFrame) -> int:
    """Return a bucket count that lets one task hold a bucket of all inputs combined.

    The count is at least ``MIN_BUCKETS`` and one per input split, capped at Spark's bucket limit.
    """
    num_tasks = compute_task_count(sum(df.count() for df in dfs))
    target_buckets = max(
        MIN_BUCKETS, num_tasks, *(df.rdd.getNumPartitions() for df in dfs)
    )
    max_buckets = dfs[0].sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    return min(target_buckets, int(max_buckets))


def use_bucket_partitioning(
    spark: SparkSession, buckets: int
) -> AbstractContextManager[None]:
    """Temporarily set shuffle partitions so aggregations on the key align with the buckets."""
    return use_task_count(spark, buckets)


def write_buckets(
    rows: DataFrame, folder: str, keys: Sequence[str], buckets: int, sort: bool = False
) -> None:
    """Write ``rows`` to a new folder as bucketed Parquet.

    Input whose partitioning matches the bucketing produces one file per bucket.
    """
    writer = rows.write.bucketBy(buckets, *keys)
    with _temp_table_name(rows.sparkSession) as table_name:
        (writer.sortBy(*keys) if sort else writer).saveAsTable(
            table_name, "parquet", path=folder
        )
    touch(rows.sparkSession, f"{folder}/{_MARKER}{buckets}")


def read_buckets(versions: VersionStore, folder: str, keys: Sequence[str]) -> DataFrame:
    """Read a version folder, exposing its bucketing metadata to Spark if it is bucketed."""
    spark = versions.spark
    buckets = _read_bucket_count(versions.spark, folder)
    if buckets is None:
        return versions.read([folder])
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({versions.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS {sql_location(folder)}"
        )
        return spark.table(table_name)


class BucketedTable(SnapshotTable):
    """Snapshot table whose bucket count is stored per version and grows with the table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self._spark = spark
        self._keys = list(keys)

    def buckets_for(self, incoming: DataFrame) -> int:
        """Return the bucket count for the next version.

        Rebucketing requires a full shuffle, so the current count is kept until the table doubles.
        """
        folder = self.folder()
        target_buckets = compute_bucket_count(
            self.versions.read([folder]) if folder else self.read(), incoming
        )
        current_buckets = folder and _read_bucket_count(self._spark, folder)
        return (
            current_buckets
            if current_buckets and target_buckets <= 2 * current_buckets
            else target_buckets
        )

    @contextmanager
    def proposing(self, rows: DataFrame, buckets: int) -> Iterator[DataFrame]:
        """Stage ``rows`` as a bucketed version and yield it; publish unless the block raises."""
        with self.next_version() as folder:
            with use_bucket_partitioning(rows.sparkSession, buckets):
                write_buckets(
                    rows.to(self.versions.schema), folder, self._keys, buckets
                )
            yield self.read_version(folder)

    def read_version(self, folder: str) -> DataFrame:
        """Read the table version stored in ``folder``."""
        return read_buckets(self.versions, folder, self._keys)


def _read_bucket_count(spark: SparkSession, folder: str) -> int | None:
    markers = glob_paths(spark, f"{folder}/{_MARKER}*")
    return int(markers[0].rpartition("_")[2]) if markers else None


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    # Spark reads bucketing metadata only from the catalog. Dropping an external table keeps its files.
    table_name = f"starshelf_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
