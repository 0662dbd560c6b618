"""Top-k per group, global row numbers and running sums without a single-partition table sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starshelf.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``place``.

    Spark plans this filter as a ``WindowGroupLimit`` before the shuffle, so each task emits at
    most ``k`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must define a total order.

    Range partitions are sorted in parallel, then offset by the row counts of preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn(
            output_col, monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
        )
    )
    return _add_partition_offsets(partitioned, lit(1), output_col)


def running_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running sum of ``value_col``. ``order_by`` must define a total order."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    running_window = Window.partitionBy("_range").orderBy(*order_by)
    partial_sums = partitioned.withColumn(
        output_col, F.sum(value_col).over(running_window)
    )
    return _add_partition_offsets(partial_sums, col(value_col), output_col)


def _add_partition_offsets(
    partitioned: DataFrame, value: Column, output_col: str
) -> DataFrame:
    # One row per shuffle partition, so this is safe to broadcast at any data size.
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("_total"))
    preceding_total = F.sum("_total").over(Window.orderBy("_range")) - col("_total")
    offsets = totals.select("_range", preceding_total.alias("_offset"))
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_range", "_offset")
    )
