"""Skew-aware joins that distribute the rows of a hot key across many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starshelf.sources.scratch import materialize, materialize_measuring

HOT_FROM_ROWS = 50_000
ROWS_PER_SLICE = 10_000
MAX_SLICES = 100_000
MAX_HOT_KEYS = 200_000
ROWS_PER_TILE = 1_000
MAX_BROADCAST_ROWS = 1_000_000


class KeySummary:
    """A materialized per-key summary of a large table that can be joined back without skew.

    ``size`` names the column holding each key's row count, which determines its number of salts.
    Only the ``MAX_HOT_KEYS`` most frequent hot keys are salted, which bounds the broadcast key
    list; all others join unsalted. Spark decides by size whether to broadcast the summary itself.
    """

    def __init__(self, summary: DataFrame, keys: Sequence[str], size: str):
        self.rows, max_size = materialize_measuring(summary, F.max(size))
        self.is_empty = max_size is None
        self._keys = list(keys)
        self._slices = None
        if max_size and max_size > HOT_FROM_ROWS:
            hot_keys = self.rows.filter(col(size) > HOT_FROM_ROWS).orderBy(
                desc(size), *keys
            )
            num_salts = least(ceil(col(size) / ROWS_PER_SLICE), lit(MAX_SLICES))
            self._slices = materialize(
                hot_keys.limit(MAX_HOT_KEYS).select(*keys, num_salts.alias("_of"))
            )

    @property
    def join_keys(self) -> list[str]:
        """The join keys for the outputs of ``split`` and ``replicate``."""
        return self._keys if self._slices is None else [*self._keys, "_salt"]

    def attach(self, large_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the summary to the rows of the large table."""
        return self.join(large_df, self.rows, how)

    def join(
        self, large_df: DataFrame, other_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the large table to a table with few rows per key."""
        return (
            self.split(large_df)
            .join(self.replicate(other_df), self.join_keys, how)
            .drop("_salt")
        )

    def split(self, large_df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts by hashing the whole row."""
        return self._salted(large_df, _hash_salt(large_df, "_of"))

    def replicate(self, other_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._salted(other_df, _explode_salts("_of"))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._slices is None:
            return rows
        with_salt_counts = rows.join(broadcast(self._slices), self._keys, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_of")


def salted_join(
    large_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join a materialized, possibly skewed table to an unskewed one, salting hot keys."""
    hot_keys = large_df.groupBy(*keys).count().filter(col("count") > HOT_FROM_ROWS)
    return KeySummary(hot_keys, keys, "count").join(large_df, other_df)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``MAX_BROADCAST_ROWS``.

    This triggers a count and expects narrow, stored rows; larger inputs fall back to a shuffle
    join. Use it for join keys such as file numbers, which would skew a shuffle of the other side.
    """
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def task_count(df: DataFrame) -> int:
    """Return a partition count for shuffles Spark cannot resize: max(input splits, cores)."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def skew_join_condition(key: str, grouping_key: str) -> Column:
    """Build an integer equi-join condition between a possibly skewed table and an aggregate.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. Joining
    on the keys' bitwise complements forces Spark to reshuffle the small aggregate, unless it can
    broadcast one side.
    """
    return bitwise_not(key) == bitwise_not(grouping_key)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two materialized tables that may both be skewed.

    Hot keys are salted on both sides, splitting their matches into tiles of about
    ``ROWS_PER_TILE`` rows per side. Each tile has its own join key.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).unionByName(
        right.select(*keys, lit(False).alias("is_left"))
    )
    hot_keys, hot_key_count = materialize_measuring(
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if("is_left") / ROWS_PER_TILE).alias("_rows"),
            ceil(count_if(~col("is_left")) / ROWS_PER_TILE).alias("_columns"),
        )
        .filter(greatest("_rows", "_columns") > 1),
        count("*"),
    )
    if not hot_key_count:
        return left.join(right, keys)

    def assign_tiles(rows: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        return (
            rows.join(hot_keys, keys, "left")
            .withColumn(hash_col, _hash_salt(rows, hash_col))
            .withColumn(explode_col, _explode_salts(explode_col))
        )

    return (
        assign_tiles(left, "_rows", "_columns")
        .join(assign_tiles(right, "_columns", "_rows"), [*keys, "_rows", "_columns"])
        .drop("_rows", "_columns")
    )


def _hash_salt(rows: DataFrame, parts: str) -> Column:
    return pmod(xxhash64(*rows.columns), greatest(parts, lit(1)))


def _explode_salts(parts: str) -> Column:
    return explode(sequence(lit(0).cast("long"), greatest(parts, lit(1)) - 1))
