import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from starshelf.llm.sharding import assign_shards, balanced_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_sorted


def shard_by_length(docs, num_shards):
    return assign_shards(docs, num_shards, col("text"), col("n_chars"), col("doc_id"))


def make_sized_documents(spark, rows, num_partitions=3):
    return documents(
        spark, [(n, text, None, None, size) for n, text, size in rows], num_partitions
    )


def assert_balanced(rows, num_shards):
    shard_sizes = [0] * num_shards
    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.n_chars or 0
        group_sizes[row.text or ""] += row.n_chars or 0
        shards_by_text[row.text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert max(shard_sizes) - min(shard_sizes) <= max(group_sizes.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes)


def test_assigns_largest_groups_first_to_least_loaded_shard(spark):
    rows = [(n, f"text {n}", size) for n, size in enumerate([5, 5, 4, 4, 3, 3, 3])]
    assert assert_balanced(
        shard_by_length(make_sized_documents(spark, rows), 3).collect(), 3
    ) == [8, 8, 11]


def test_distributes_equal_sizes_evenly_regardless_of_input_order(spark):
    rows = [(n, f"text {n}", 10) for n in range(2_000)]
    sharded_df = shard_by_length(make_sized_documents(spark, rows), 8)
    assert assert_balanced(sharded_df.collect(), 8) == [2_500] * 8
    assert collect_sorted(sharded_df) == collect_sorted(
        shard_by_length(make_sized_documents(spark, rows[::-1], 5), 8)
    )


def test_skewed_group_leaves_other_shards_balanced(spark):
    rng = random.Random(0)
    rows = [
        (n, f"text {n}" if n % 3 else "copy", rng.randint(1, 500)) for n in range(3_000)
    ]
    shard_sizes = assert_balanced(
        shard_by_length(make_sized_documents(spark, rows), 10).collect(), 10
    )
    assert shard_sizes[-2] - shard_sizes[0] <= 0.01 * shard_sizes[0]


def test_edge_case_rows_get_slots_and_round_trip_through_parquet(spark, tmp_path):
    rows = [(None, None, None), (1, "a", 3), (1, "a", 3), (1, "b", 0), (2, "", 1)]
    sharded_df = shard_by_length(
        with_conflicting_columns(make_sized_documents(spark, rows)), 4
    )
    assert_balanced(sharded_df.collect(), 4)
    assert collect_sorted(sharded_df, "group", "size", "row") == [("extra",) * 3] * 5
    write_shards(sharded_df, f"{tmp_path}/shards")
    columns = "shard", "slot", "doc_id", "text"
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted(written_df, *columns) == collect_sorted(sharded_df, *columns)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_report_sizes_and_checksums(spark, tmp_path, texts):
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_texts = [(text or "").encode() for text in texts]
    report = balanced_shards(spark, str(tmp_path))
    assert collect_sorted(
        report, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (n, len(text) + 16, zlib.crc32(text), "bytes", None)
        for n, text in enumerate(encoded_texts)
    ]
    assert report.dtypes[4:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
