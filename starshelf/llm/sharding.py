"""Assign rows to size-balanced shards using longest-processing-time (LPT) scheduling.

Groups that must stay together are assigned, largest first, to the least-loaded shard in a min-heap.
A single pass over all groups would run in one task, so scheduling takes three passes: large groups
first, then small groups in parallel *lanes* that each fill their own share of every shard, and
finally the few groups that overflow their lane. No task handles more than about
``2 * sqrt(num_groups * num_shards)`` groups. As with single-pass LPT, shard sizes differ by at most
the size of the largest group.
"""

import heapq
from collections.abc import Sequence
from functools import partial
from math import ceil, inf, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from starshelf.llm.corpus import read_table, text_or_empty
from starshelf.llm.tasks import Batches, map_batches
from starshelf.operators.ranking import number_rows
from starshelf.operators.skew import KeySummary
from starshelf.sources.scratch import materialize

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group_key: Column,
    row_size: Column,
    order_by: Column,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return ``columns`` plus each row's ``shard`` and ``slot``, its 0-based index in the shard.

    Rows with the same ``group_key`` share a shard and get consecutive slots, sorted by
    ``order_by``. A null key is treated as an empty string, and a null or negative size as 0. Size
    ties are broken by a hash of the key, so the result is independent of input order. Duplicate
    rows each get a slot, and existing ``shard`` or ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    sized_df = materialize(
        df.select(
            struct(*columns).alias("row"),
            unhex(sha2(coalesce(group_key.cast("string"), lit("")), 256)).alias(
                "group"
            ),
            greatest(row_size, lit(0)).cast("long").alias("size"),
            order_by.alias("order"),
        )
    )
    totals_df = sized_df.groupBy("group").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    group_summary = KeySummary(totals_df, ["group"], "rows")
    assignments_df = _assign_groups(group_summary.rows, num_shards)

    sharded_df = group_summary.join(sized_df, assignments_df.select("group", "shard"))
    numbered_df = number_rows(sharded_df, ["shard", "group", "order"], "number")
    # One row per shard, so this is small enough to broadcast.
    offsets_df = numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    row = col("row").withField("shard", col("shard"))
    row = row.withField("slot", col("number") - col("first"))
    return (
        numbered_df.join(broadcast(offsets_df), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to ``NUM_SHARDS`` shards balanced by bytes, co-locating identical texts."""
    text = text_or_empty()
    row_size = octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    output_columns = [
        "doc_id",
        row_size.alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
    ]
    docs_df = read_table(spark, data_dir, "documents")
    sharded_df = assign_shards(
        docs_df, NUM_SHARDS, text, row_size, col("doc_id"), output_columns
    )
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def _assign_groups(groups_df: DataFrame, num_shards: int) -> DataFrame:
    num_groups, total_size = groups_df.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    num_lanes = max(1, ceil(sqrt(num_groups / num_shards)))
    is_large = col("size") > total_size / (2 * num_shards * num_lanes)

    large_df = _schedule(groups_df.filter(is_large), 1, [0] * num_shards)
    small_df = _schedule(
        groups_df.filter(~is_large),
        num_lanes,
        _get_shard_loads(large_df, num_shards),
        total_size / num_shards,
    )
    assigned_df = large_df.union(small_df.filter(col("shard").isNotNull()))
    return assigned_df.union(
        _schedule(
            small_df.filter(col("shard").isNull()),
            1,
            _get_shard_loads(assigned_df, num_shards),
        )
    )


def _get_shard_loads(assigned_df: DataFrame, num_shards: int) -> list[int]:
    loads = dict(assigned_df.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _schedule(
    groups_df: DataFrame, num_lanes: int, loads: list[int], limit: float = inf
) -> DataFrame:
    """Assign groups to shards with initial ``loads``; any overflowing ``limit`` get a null shard."""
    lanes_df = groups_df.select(
        "group", "size", pmod(xxhash64("group"), lit(num_lanes)).alias("lane")
    )
    lanes_df = lanes_df.withColumn(
        "lane_size", F.sum("size").over(Window.partitionBy("lane"))
    )
    sorted_df = lanes_df.sortWithinPartitions("lane", desc("size"), "group")
    fill_lanes = partial(_fill_lanes, loads=loads, limit=limit)
    return materialize(
        map_batches(sorted_df, fill_lanes, "group binary, size long, shard int")
    )


def _fill_lanes(batches: Batches, loads: list[int], limit: float) -> Batches:
    free_capacity = limit * len(loads) - sum(loads)
    current_lane, heap, lane_limit = None, [], limit
    for batch in batches:
        assignments = []
        for lane, lane_size, size in zip(
            *(batch[name].to_pylist() for name in ("lane", "lane_size", "size"))
        ):
            if lane != current_lane:
                lane_share = lane_size / free_capacity if 0 < free_capacity < inf else 1
                # Rotate the tiebreaker so that lanes prefer different shards when loads are equal.
                heap = sorted(
                    (load * lane_share, (shard + lane) % len(loads), shard)
                    for shard, load in enumerate(loads)
                )
                current_lane = lane
                lane_limit = limit * lane_share
            load, tiebreaker, shard = heap[0]
            fits = load + size <= lane_limit
            if fits:
                heapq.heapreplace(heap, (load + size, tiebreaker, shard))
            assignments.append(shard if fits else None)
        yield batch.select(["group", "size"]).append_column(
            "shard", pa.array(assignments, pa.int32())
        )
