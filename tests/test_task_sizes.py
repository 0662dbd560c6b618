"""Task count must scale with row count so that rows per task stay bounded."""

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from starshelf import schemas, sizing
from starshelf.operators import readers
from starshelf.plans import book_loads, incremental, rating_loads, references
from starshelf.plans.runs import refresh
from starshelf.quality import stored as checks
from starshelf.reports import rollups
from starshelf.session import settings
from starshelf.sources.clustered import ClusteredFacts
from starshelf.sources.scratch import materialize
from starshelf.sources.warehouse import Warehouse
from starshelf.streaming.job import read_file_stream
from starshelf.streaming.upserts import RatingsUpsert
from tests.support import make_df, collect_sorted

ROWS_PER_TASK = 25
FACTS = [(user, book, 3) for user in range(40) for book in range(15)]
DELIVERED = [(user, book, 5, 1) for user in range(20, 60) for book in range(15)]
MERGED = sorted([row for row in FACTS if row[0] < 20] + [row[:3] for row in DELIVERED])


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Limit task size and default parallelism so the test data needs more tasks than cores."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)


@pytest.fixture
def facts(spark):
    return make_df(spark, FACTS, schemas.FACT_RATING)


@pytest.fixture
def warehouse(spark, tmp_path, facts):
    return Warehouse(spark, str(tmp_path / "dwh"), facts=facts)


def max_rows_per_file(df):
    return df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]


def assert_merged_in_small_buckets(warehouse):
    assert collect_sorted(warehouse.facts.read()) == MERGED
    assert max_rows_per_file(warehouse.facts.read()) <= 2 * ROWS_PER_TASK
    assert max_rows_per_file(warehouse.ratings_staging.read()) <= ROWS_PER_TASK


def test_bulk_export_load_sizes_buckets_by_row_count(warehouse, tmp_path):
    lines = [f"{user},{book},{rating}" for user, book, rating, _ in DELIVERED]
    (tmp_path / "export.csv").write_text("\n".join(["user_id,book_id,rating", *lines]))
    rating_loads.load_rating_export(warehouse, str(tmp_path / "export.csv"))
    assert_merged_in_small_buckets(warehouse)


def test_resumed_load_adds_buckets_as_row_count_grows(spark, tmp_path):
    initial_rows = [(*FACTS[0], -1)]
    for rows in initial_rows, initial_rows + [(*row, 0) for row in FACTS] + DELIVERED:
        warehouse = Warehouse(spark, str(tmp_path))
        deliveries = make_df(spark, rows, schemas.RATING_DELIVERIES)
        rating_loads.resume_rating_deliveries(warehouse, deliveries)
    assert_merged_in_small_buckets(warehouse)


def test_clustered_index_splits_hot_key_across_tasks(spark, tmp_path):
    rows = [(user, 1, 3) for user in range(1000)]
    index = ClusteredFacts(spark, str(tmp_path), "book_id")
    index.write(make_df(spark, rows, schemas.FACT_RATING))
    assert collect_sorted(index.lookup([1])) == rows
    assert max_rows_per_file(index.read()) <= 2 * ROWS_PER_TASK


def test_refresh_sizes_buckets_by_row_count(spark, warehouse):
    empty_books = make_df(spark, [], schemas.BOOK_DELIVERIES)
    refresh(
        warehouse, empty_books, make_df(spark, DELIVERED, schemas.RATING_DELIVERIES)
    )
    assert_merged_in_small_buckets(warehouse)


def spy_on_shuffle_partitions(target, method_name, spark, monkeypatch):
    """Record the shuffle partition count in effect at each call to a method."""
    partition_counts = []
    original = getattr(target, method_name)

    def spy(*args):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return original(*args)

    monkeypatch.setattr(target, method_name, spy)
    return partition_counts


def test_fact_checks_scale_partitions_with_row_count(spark, facts, monkeypatch):
    partition_counts = spy_on_shuffle_partitions(
        checks, "materialize", spark, monkeypatch
    )
    result = checks.check_facts(facts, make_df(spark, [], schemas.BOOKS))
    assert ("fact_rows", 0, len(FACTS)) in collect_sorted(result)
    assert partition_counts == [len(FACTS) / ROWS_PER_TASK] * 2


def test_refresh_checks_and_ranking_scale_partitions_with_row_count(
    spark, warehouse, monkeypatch
):
    partition_counts = spy_on_shuffle_partitions(
        warehouse, "save_result", spark, monkeypatch
    )
    books = [{"id": book, "book_id": book, "load_no": 1} for book in range(25)]
    empty_ratings = make_df(spark, [], schemas.RATING_DELIVERIES)
    run = refresh(
        warehouse, make_df(spark, books, schemas.BOOK_DELIVERIES), empty_ratings
    )
    assert collect_sorted(run.ranking, "book_id", "ratings_count") == [
        (book, 40) for book in range(15)
    ]
    assert partition_counts == [(len(FACTS) + 4 * len(books)) / ROWS_PER_TASK] * 3


def test_books_merge_scales_partitions_with_row_count(spark, tmp_path, monkeypatch):
    existing_books = make_df(
        spark, [(book, book) for book in range(100)], schemas.BOOKS
    )
    warehouse = Warehouse(spark, str(tmp_path), books=existing_books)
    partition_counts = spy_on_shuffle_partitions(
        warehouse.dated_books, "replace", spark, monkeypatch
    )
    books = [{"id": -book, "book_id": book, "load_no": 1} for book in range(75, 125)]
    book_loads.resume_book_deliveries(
        warehouse, make_df(spark, books, schemas.BOOK_DELIVERIES)
    )
    expected = [(book, book if book < 75 else -book) for book in range(125)]
    assert (
        collect_sorted(warehouse.books.read(), "book_id", "source_book_id") == expected
    )
    assert partition_counts == [4 * (100 + len(books)) / ROWS_PER_TASK]


def spy_on_materialize(module, monkeypatch):
    """Record each DataFrame ``module`` materializes and the shuffle partition count in effect."""
    calls = []

    def spy(df):
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        calls.append((materialize(df), num_partitions))
        return calls[-1][0]

    monkeypatch.setattr(module, "materialize", spy)
    return calls


def test_load_with_references_bounds_merge_task_size(spark, warehouse, monkeypatch):
    calls = spy_on_materialize(references, monkeypatch)
    books = [{"id": book, "book_id": book, "load_no": 1} for book in range(15)]
    references.load_with_references(
        warehouse,
        make_df(spark, DELIVERED, schemas.RATING_DELIVERIES),
        make_df(spark, books, schemas.BOOK_DELIVERIES),
    )
    (merged_df,) = [df for df, _ in calls if "rating" in df.columns]
    assert max_rows_per_file(merged_df) <= 2 * ROWS_PER_TASK
    assert_merged_in_small_buckets(warehouse)


def test_streaming_upsert_sizes_buckets_by_row_count(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    make_df(spark, DELIVERED, schemas.RATING_DELIVERIES).write.parquet(landing_dir)
    RatingsUpsert(warehouse).catch_up(
        read_file_stream(spark, landing_dir, schemas.RATING_DELIVERIES)
    )
    assert_merged_in_small_buckets(warehouse)


def test_subtotals_scale_partitions_with_rating_fanout(spark, facts, monkeypatch):
    calls = spy_on_materialize(readers, monkeypatch)
    books = make_df(spark, [(book, book) for book in range(15)], schemas.BOOKS)
    result = rollups.aggregate_by_language_and_decade(facts, books)
    assert collect_sorted(result, "ratings_count", "readers") == [(600, 40)] * 4
    assert calls[-1][1] == 4 * len(FACTS) / ROWS_PER_TASK


def test_author_rollup_scales_partitions_with_coauthor_fanout(
    spark, facts, monkeypatch
):
    calls = spy_on_materialize(readers, monkeypatch)
    books = [
        {"book_id": n, "source_book_id": n % 15, "authors": "A, B"} for n in range(30)
    ]
    result = rollups.aggregate_by_author(facts, make_df(spark, books, schemas.BOOKS))
    assert collect_sorted(result, "ratings_count", "readers") == [(1200, 40)] * 2
    assert calls[-1][1] == 2 * len(FACTS) / ROWS_PER_TASK


def test_author_rollup_scales_partitions_with_catalogue_size(spark, facts, monkeypatch):
    partition_counts = spy_on_shuffle_partitions(
        readers, "materialize_measuring", spark, monkeypatch
    )
    books = [
        {"book_id": n, "source_book_id": n, "authors": f"A{n}, B{n}"}
        for n in range(100)
    ]
    result = rollups.aggregate_by_author(
        facts.filter("user_id < 5"), make_df(spark, books, schemas.BOOKS)
    )
    assert (
        collect_sorted(result, "books_count", "readers")
        == [(1, 0)] * 170 + [(1, 5)] * 30
    )
    assert partition_counts == [(5 * 15 + 4 * 2 * len(books)) / ROWS_PER_TASK]
    assert max_rows_per_file(result) <= ROWS_PER_TASK


def test_book_stats_bound_task_size_when_reducing_delivery(
    spark, facts, tmp_path, monkeypatch
):
    calls = spy_on_materialize(incremental, monkeypatch)
    stats = incremental.BookStats(spark, str(tmp_path), facts)
    stats.apply(make_df(spark, DELIVERED, schemas.RATING_DELIVERIES))
    assert (
        collect_sorted(stats.read(), "ratings_count", "rating_sum") == [(60, 260)] * 15
    )
    assert max_rows_per_file(calls[0][0]) <= 2 * ROWS_PER_TASK


def test_large_delivery_is_not_limited_by_small_fact_table_bucket_count(
    spark, facts, tmp_path
):
    stats = incremental.BookStats(spark, str(tmp_path), facts.filter("user_id = 20"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        stats.apply(make_df(spark, DELIVERED, schemas.RATING_DELIVERIES))
    assert (
        collect_sorted(stats.read(), "ratings_count", "rating_sum") == [(40, 200)] * 15
    )
    (delta_dir,) = tmp_path.glob("ratings/changes/*")
    assert max_rows_per_file(spark.read.parquet(str(delta_dir))) <= 2 * ROWS_PER_TASK
