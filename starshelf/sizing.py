"""Size tasks by row count, since a rating takes a few bytes on disk but ~100 in a hash table."""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import SparkSession

from starshelf.session import settings

ROWS_PER_TASK = 1_000_000
# A row with text columns, such as titles or names, counts as this many narrow rows.
TEXT_ROW_WEIGHT = 4


def compute_task_count(rows: int) -> int:
    """Return the number of tasks needed for ``rows`` narrow rows."""
    return ceil(rows / ROWS_PER_TASK)


def use_task_count(spark: SparkSession, num_tasks: int) -> AbstractContextManager[None]:
    """Temporarily set the number of shuffle partitions to ``num_tasks``.

    If that exceeds the default parallelism, also split file scans into about as many partitions
    and disable AQE coalescing, which would merge partitions that are small in bytes.
    """
    overrides = {"spark.sql.shuffle.partitions": num_tasks}
    if num_tasks > spark.sparkContext.defaultParallelism:
        overrides["spark.sql.files.minPartitionNum"] = num_tasks
        overrides["spark.sql.adaptive.coalescePartitions.enabled"] = False
    return settings(spark, overrides)


def use_tasks_for_rows(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Temporarily use enough tasks for ``rows`` rows, with at least one task per core."""
    return use_task_count(
        spark, max(compute_task_count(rows), spark.sparkContext.defaultParallelism)
    )
