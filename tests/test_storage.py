from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starshelf import schemas
from starshelf.functions.columns import sums
from starshelf.session import settings
from starshelf.sources.clustered import ClusteredFacts
from starshelf.sources.running import TINY_COUNT, MergeOnReadTable
from starshelf.sources.scratch import materialize, passing_storage, get_shared_folder
from starshelf.sources.tables import DataFolder
from starshelf.sources.versions import ConcurrentWriteError, SnapshotTable
from starshelf.sources.warehouse import Warehouse
from tests.support import make_df, get_physical_plan, collect_sorted

COUNTS_SCHEMA = "key bigint, amount bigint"


def add_up(rows):
    return rows.groupBy("key").agg(*sums("amount"))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert urlparse(file).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_scope_deletes_intermediate_files_and_keeps_result(spark):
    with passing_storage(spark) as keep:
        intermediate_df = materialize(spark.range(3, numPartitions=1))
        (file,), result = intermediate_df.inputFiles(), keep(intermediate_df)
    assert not Path(urlparse(file).path).exists()
    assert result.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_snapshot_table_can_be_overwritten_from_itself(spark, tmp_path):
    table = SnapshotTable(
        spark, str(tmp_path), COUNTS_SCHEMA, make_df(spark, [(1, 1)], COUNTS_SCHEMA)
    )
    for _ in range(4):
        table.replace(table.read().withColumn("amount", col("amount") * 2))
    assert collect_sorted(
        SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA).read()
    ) == [(1, 16)]
    assert len(list(tmp_path.iterdir())) == 2


def test_snapshots_from_previous_runs_are_retained(spark, tmp_path):
    for _ in range(4):
        SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA).replace(None)
    assert len(list(tmp_path.iterdir())) == 4


def test_failed_and_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.replace(make_df(spark, [(1, 1)], COUNTS_SCHEMA))
    with pytest.raises(InterruptedError), table.next_version() as version_dir:
        table.versions.write(make_df(spark, [(2, 2)], COUNTS_SCHEMA), version_dir)
        raise InterruptedError
    make_df(spark, [(3, 3)], COUNTS_SCHEMA).write.parquet(
        str(tmp_path / "00000001-unfinished")
    )
    assert collect_sorted(table.read()) == [(1, 1)]
    table.replace(make_df(spark, [(4, 4)], COUNTS_SCHEMA))
    assert collect_sorted(table.read()) == [(4, 4)]


def test_concurrent_write_rejects_second_commit(spark, tmp_path):
    slow_writer, fast_writer = (
        SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA) for _ in range(2)
    )
    with pytest.raises(ConcurrentWriteError), slow_writer.next_version():
        fast_writer.replace(make_df(spark, [(1, 1)], COUNTS_SCHEMA))
    assert collect_sorted(slow_writer.read()) == [(1, 1)]


def test_merge_on_read_table_ignores_replayed_batches(spark, tmp_path, eager_folds):
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        add_up,
        make_df(spark, [(1, 100)], COUNTS_SCHEMA),
    )
    for batch_id in (0, 0, 1, 1, 2, 3, 4, 2, 5, 6):
        table.add(batch_id, make_df(spark, [(1, 1), (2, batch_id)], COUNTS_SCHEMA))
    assert collect_sorted(
        MergeOnReadTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up).read()
    ) == [(1, 107), (2, 21)]


def test_tiny_deltas_are_compacted_only_at_count_threshold(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    for batch_id in range(TINY_COUNT):
        assert not list(tmp_path.glob("base/*"))
        table.add(batch_id, make_df(spark, [(1, 1)], COUNTS_SCHEMA))
    (base_dir,) = tmp_path.glob("base/*")
    assert collect_sorted(spark.read.parquet(str(base_dir))) == [(1, TINY_COUNT)]


def test_small_deltas_do_not_rewrite_large_base(spark, tmp_path, eager_folds):
    large_df = spark.range(50_000).select(
        col("id").alias("key"), F.hash("id").alias("amount")
    )
    table = MergeOnReadTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, large_df)
    for batch_id in range(6):
        table.add(batch_id, make_df(spark, [(-1, 1)], COUNTS_SCHEMA))
    assert len(list(tmp_path.glob("base/*"))) == 1
    assert collect_sorted(table.read().filter("key = -1")) == [(-1, 6)]


def test_keyed_merge_on_read_does_not_shuffle_base(spark, tmp_path):
    initial_df = make_df(spark, [(key, 1) for key in range(50)], COUNTS_SCHEMA)
    table = MergeOnReadTable(
        spark, str(tmp_path), COUNTS_SCHEMA, add_up, initial_df, ["key"]
    )
    table.add(0, make_df(spark, [(7, 2), (99, 1)], COUNTS_SCHEMA))
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(spark, large_table_conf):
        assert get_physical_plan(table.read()).count("Bucketed: true") == 2
    assert collect_sorted(table.read()) == [
        (key, 3 if key == 7 else 1) for key in [*range(50), 99]
    ]


def test_sql_tables_reflect_warehouse_writes_and_create_is_idempotent(spark, tmp_path):
    location = str(tmp_path / "it's here")
    warehouse = Warehouse(spark, location, "followed")
    warehouse.create()
    assert spark.table("followed.fact_rating").count() == 0
    warehouse.facts.replace(make_df(spark, [(1, 2, 3)], schemas.FACT_RATING))
    warehouse.books.append_few(
        make_df(spark, [("T", 7)], "title string, book_id bigint")
    )
    for _ in range(2):
        assert collect_sorted(spark.table("followed.fact_rating")) == [(1, 2, 3)]
        books = spark.table("followed.books")
        assert collect_sorted(books, "book_id", "title", "isbn") == [(7, "T", None)]
        Warehouse(spark, location, "followed").create()
    assert collect_sorted(DataFolder(spark, location).facts) == [(1, 2, 3)]


def test_warehouse_does_not_modify_namespace_owned_by_another(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "first"), "contested").create()
    second = Warehouse(spark, str(tmp_path / "second"), "contested")
    with pytest.raises(ValueError, match="another location"):
        second.create()
    second.facts.replace(make_df(spark, [(1, 2, 3)], schemas.FACT_RATING))
    assert spark.table("contested.fact_rating").isEmpty()


def test_clustered_facts_sort_files_split_hot_keys_and_prune_buckets(spark, tmp_path):
    rows = [(user, 1 if user % 2 else user % 300, 3) for user in range(6000)]
    by_book = ClusteredFacts(spark, str(tmp_path), "book_id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        by_book.write(make_df(spark, rows, schemas.FACT_RATING))

    ids_per_file = [
        pq.read_table(path)["book_id"].to_pylist()
        for path in Path(tmp_path).rglob("part-*")
    ]
    assert all(ids == sorted(ids) for ids in ids_per_file)
    assert sum(1 in ids for ids in ids_per_file) > 2
    assert collect_sorted(by_book.read()) == rows
    assert collect_sorted(by_book.lookup([8])) == [row for row in rows if row[1] == 8]
    plan = get_physical_plan(by_book.lookup([8]).groupBy("book_id").count())
    assert "SelectedBucketsCount: 1 out of" in plan
    assert "Exchange" not in plan
    assert "EqualTo(book_id,8)" in plan
