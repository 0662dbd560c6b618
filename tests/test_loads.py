"""Loader tests on small deliveries. Titles and malformed records are synthetic."""

import pytest

from starshelf import schemas
from starshelf.operators.constraints import ConstraintViolation, find_duplicate_keys
from starshelf.operators.upsert import upsert_ratings_in_buckets
from starshelf.plans import book_loads, rating_loads, runs
from starshelf.plans.changes import build_rating_history, get_versions_as_of
from starshelf.plans.deliveries import Deliveries, RunLog
from starshelf.plans.incremental import BookStats
from starshelf.plans.references import load_with_references
from starshelf.session import settings
from starshelf.sources import bucketed
from starshelf.sources.csv_files import read_csv_head, read_multi_line_csv
from starshelf.sources.running import MergeOnReadTable
from starshelf.sources.tables import DataFolder
from starshelf.sources.warehouse import Warehouse
from tests.awkward_data import BOOK_HEADER, make_book_record
from tests.support import (
    make_csv_input,
    make_df,
    get_physical_plan,
    collect_sorted,
    write_data_folder,
)

pytestmark = pytest.mark.usefixtures("eager_folds")

HEADER = "user_id,book_id,rating"
STORED_RATINGS = [(1, 1, 5), (2, 1, 3)]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        str(tmp_path / "dwh"),
        facts=make_df(spark, STORED_RATINGS, schemas.FACT_RATING),
    )


def ratings(spark, *rows):
    return make_df(spark, rows, schemas.RATING_DELIVERIES)


def read_catalog(warehouse):
    return collect_sorted(warehouse.books.read(), "book_id", "source_book_id", "title")


def test_keeps_highest_rating_within_file_and_latest_across_files(spark, warehouse):
    files = make_csv_input(
        spark,
        [HEADER, "3,1,2", "3,1,4", "3,1,6", "3,2,5", ",1,9", "4,1,"],
        [HEADER, "2,1,1", "2,1,four"],
        ["rating,book_id,user_id", "1,2,3", "2,1,1"],
    )
    for _ in range(2):
        report = rating_loads.load_rating_files(warehouse, files)
        assert collect_sorted(warehouse.facts.read()) == [
            (1, 1, 2),
            (2, 1, 3),
            (3, 1, 4),
            (3, 2, 1),
        ]
        assert warehouse.ratings_staging.read().count() == 5
    assert report.total_rows == 4
    assert report.counters == {
        "merged": 2,
        "refused": 1,
        "staged_rows": 5,
        "dropped_nulls": 2,
        "dropped_out_of_range": 1,
    }
    assert collect_sorted(report.refused, "load_no", "status") == [(2, "bad_record")]


def test_entire_export_is_rejected_when_one_file_is_invalid(warehouse, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(f"{HEADER}\n1,1,4\n")
    (export_dir / "b.csv").write_text("book_id,user_id,rating\n1,1,2\n7,2,2\n")
    rating_loads.load_rating_export(warehouse, str(export_dir))
    (export_dir / "c.csv").write_text(f"{HEADER}\n9,9,5\n")
    (export_dir / "d.csv").write_text("user_id,book_id,stars\n")
    report = rating_loads.load_rating_export(warehouse, str(export_dir))
    assert collect_sorted(report.refused, "status") == [("bad_header",)]
    assert collect_sorted(warehouse.facts.read()) == [(1, 1, 4), (2, 1, 3), (2, 7, 2)]
    assert warehouse.ratings_staging.read().isEmpty()
    assert report.total_rows == 3


def test_export_row_counts_are_collected_during_staging(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.delattr("starshelf.plans.deliveries.materialize")
    export_dir = tmp_path / "export"
    export_dir.mkdir()

    def load_export():
        return collect_sorted(
            rating_loads.load_rating_export(warehouse, str(export_dir)).verdicts
        )

    assert load_export() == []
    (export_dir / "a.csv").write_text(f"{HEADER}\n")
    assert load_export() == [(1, "merged", 0, 0, 0)]
    (export_dir / "b.csv").write_text(f"{HEADER}\n3,1,4\n3,1,6\n,1,2\n4,,2\n")
    assert load_export() == [(1, "merged", 1, 2, 1)]
    (export_dir / "c.csv").write_text(f"{HEADER}\n5,1,4\n6,1,four\n")
    assert load_export() == [(1, "bad_record", None, None, None)]
    assert collect_sorted(warehouse.facts.read()) == [*STORED_RATINGS, (3, 1, 4)]


@pytest.mark.parametrize(
    ("damaged_row", "violation"),
    [
        ((None, 1, 3), "null_user_id"),
        ((3, 1, None), "null_rating"),
        ((3, 1, 6), "out_of_range"),
        ((1, 1, 4), "duplicate_pairs"),
        ((1, 1, None), "duplicate_pairs"),
    ],
)
def test_constraint_violation_blocks_publish(spark, warehouse, damaged_row, violation):
    warehouse.facts.replace(
        make_df(spark, [*STORED_RATINGS, damaged_row], schemas.FACT_RATING)
    )
    original_path = warehouse.facts.folder()
    with pytest.raises(ConstraintViolation, match=violation):
        rating_loads.resume_rating_deliveries(warehouse, ratings(spark, (9, 9, 5, 1)))
    assert warehouse.facts.folder() == original_path
    assert RunLog(warehouse, "fact_rating").read().isEmpty()


def test_upsert_shuffles_only_staged_rows_until_table_needs_rebucketing(
    spark, warehouse
):
    rating_loads.resume_rating_deliveries(warehouse, ratings(spark, (1, 1, 2, 1)))
    staged_df = warehouse.ratings_staging.read()
    num_buckets = warehouse.facts.buckets_for(staged_df)
    with settings(spark, {"spark.sql.shuffle.partitions": num_buckets + 3}):
        with bucketed.use_bucket_partitioning(spark, num_buckets):
            plan = get_physical_plan(
                upsert_ratings_in_buckets(
                    warehouse.facts.read(), staged_df, num_buckets
                )
            )
        facts_df = DataFolder(spark, warehouse.location).facts
        assert "Exchange" not in get_physical_plan(
            find_duplicate_keys(facts_df, schemas.RATING_KEY)
        )
    assert "Bucketed: true" in plan
    assert plan.count(") Exchange") == 1
    assert ") Sort" not in plan

    new_rows = [(user, 7, 3, 2) for user in range(100)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bucketed, "MIN_BUCKETS", 3 * num_buckets)
        rating_loads.resume_rating_deliveries(warehouse, ratings(spark, *new_rows))
    assert len(warehouse.facts.read().inputFiles()) <= warehouse.facts.buckets_for(
        staged_df
    )
    assert warehouse.facts.buckets_for(staged_df) == 3 * num_buckets
    updated_rows = [(user, 7, 1) for user in range(100)]
    rating_loads.resume_rating_deliveries(
        warehouse, ratings(spark, *[(*r, 3) for r in updated_rows])
    )
    assert collect_sorted(warehouse.facts.read()) == sorted(
        [(1, 1, 2), (2, 1, 3), *updated_rows]
    )


def test_restart_discards_stale_staging_rows_and_skips_processed_deliveries(
    spark, warehouse
):
    rating_loads.resume_rating_deliveries(warehouse, ratings(spark, (1, 1, 2, 1)))
    rating_loads.stage_ratings(warehouse, ratings(spark, (8, 8, 5, 2)))
    restarted = Warehouse(spark, warehouse.location)
    assert collect_sorted(restarted.facts.read()) == [(1, 1, 2), (2, 1, 3)]

    incoming_df = ratings(spark, (1, 1, 2, 1), (7, 7, 1, 2))
    report = rating_loads.resume_rating_deliveries(restarted, incoming_df)

    assert collect_sorted(report.verdicts, "load_no") == [(2,)]
    assert collect_sorted(restarted.facts.read()) == [(1, 1, 2), (2, 1, 3), (7, 7, 1)]


def test_upsert_of_existing_book_updates_only_source_id_even_if_null(spark, warehouse):
    initial_csv = [
        BOOK_HEADER,
        make_book_record(1, id=10, title="Alpha"),
        make_book_record(2, id=20),
    ]
    update_csv = [
        BOOK_HEADER,
        make_book_record(1, id=11, title="Other"),
        make_book_record(2, title="Beta"),
    ]
    duplicate_key_csv = [
        BOOK_HEADER,
        make_book_record(1, id=12),
        make_book_record(3),
        make_book_record(3),
    ]
    book_loads.load_book_files(warehouse, make_csv_input(spark, initial_csv))
    report = book_loads.load_book_files(
        warehouse, make_csv_input(spark, update_csv, duplicate_key_csv)
    )
    assert read_catalog(warehouse) == [(1, 11, "Alpha"), (2, None, None)]
    assert collect_sorted(report.verdicts) == [(1, "merged", 2), (2, "bad_key", 3)]
    assert report.total_rows == 2


def test_sample_reads_only_first_records_and_cannot_be_appended_twice(spark, warehouse):
    head = [
        BOOK_HEADER,
        "",
        make_book_record(1, id="ignored", title="Alpha"),
        make_book_record(2),
    ]
    files = make_csv_input(
        spark,
        [*head, make_book_record("beyond the head")],
        [BOOK_HEADER, make_book_record(3)],
    )
    assert book_loads.append_book_sample(warehouse, files, count=2) == "merged"
    assert book_loads.append_book_sample(warehouse, files, count=2) == "bad_key"
    assert book_loads.append_book_sample(warehouse, files, count=3) == "bad_record"
    assert read_catalog(warehouse) == [(1, None, "Alpha"), (2, None, None)]


def test_refresh_is_idempotent(spark, warehouse):
    books_df = make_df(
        spark, [{"id": 1, "book_id": 901, "load_no": 1}], schemas.BOOK_DELIVERIES
    )
    first_run = runs.refresh(warehouse, books_df, ratings(spark, (3, 1, 5, 1)))
    published_paths = warehouse.books.folder(), warehouse.facts.folder()
    second_run = runs.refresh(warehouse, books_df, ratings(spark, (3, 1, 5, 1)))
    assert (warehouse.books.folder(), warehouse.facts.folder()) == published_paths
    assert collect_sorted(first_run.ranking) == collect_sorted(second_run.ranking)
    assert collect_sorted(second_run.ranking, "book_id", "ratings_count") == [(901, 3)]
    assert ("fact_rows", 0, 3) in collect_sorted(second_run.fact_checks)
    assert second_run.book_checks.first().missing_titles == 1


def test_corrected_extended_and_late_deliveries_match_full_reload(spark, warehouse):
    original_row = (5, 1, 5, 2)
    added_row = (6, 1, 2, 2)
    late_rows = [(5, 1, 1, 1), (7, 1, 4, 1)]
    for batch in [original_row], [original_row, added_row], late_rows:
        rating_loads.resume_rating_deliveries(warehouse, ratings(spark, *batch))
    assert collect_sorted(warehouse.facts.read()) == [
        *STORED_RATINGS,
        (5, 1, 5),
        (6, 1, 2),
        (7, 1, 4),
    ]

    for book_ids in [901, 901], [901, 902]:
        rows = [{"book_id": book_id, "load_no": 1} for book_id in book_ids]
        book_loads.resume_book_deliveries(
            warehouse, make_df(spark, rows, schemas.BOOK_DELIVERIES)
        )
    assert read_catalog(warehouse) == [(901, None, None), (902, None, None)]


def test_late_and_corrected_catalog_deliveries_match_in_order_load(spark, warehouse):
    def load_delivery(load_no, source_id, title):
        row = {"book_id": 901, "id": source_id, "title": title, "load_no": load_no}
        book_loads.resume_book_deliveries(
            warehouse, make_df(spark, [row], schemas.BOOK_DELIVERIES)
        )
        return read_catalog(warehouse)

    assert load_delivery(2, 20, "Second") == [(901, 20, "Second")]
    assert load_delivery(1, 10, "Frist") == [(901, 20, "Frist")]
    assert load_delivery(1, 10, "First") == [(901, 20, "First")]
    assert load_delivery(3, 30, "Third") == [(901, 30, "First")]
    book_loads.load_book_files(
        warehouse, make_csv_input(spark, [BOOK_HEADER, make_book_record(901, id=40)])
    )
    assert read_catalog(warehouse) == [(901, 40, "First")]
    assert warehouse.books.read().columns == schemas.BOOKS.names


def test_foreign_key_check_uses_latest_source_id_when_delivery_is_late(
    spark, warehouse
):
    def make_delivery(load_no):
        row = {"book_id": 901, "id": 3 - load_no, "load_no": load_no}
        return make_df(spark, [row], schemas.BOOK_DELIVERIES)

    book_loads.load_book_deliveries(warehouse, Deliveries(make_delivery(2)))
    load_with_references(warehouse, ratings(spark, (3, 2, 4, 1)), make_delivery(1))
    assert read_catalog(warehouse) == [(901, 1, None)]
    assert collect_sorted(warehouse.facts.read()) == STORED_RATINGS
    assert collect_sorted(warehouse.holding.read()) == [(3, 2, 4)]


def test_both_loaders_recover_from_failure_between_staging_and_merge(spark, warehouse):
    def simulate_failure(*_):
        raise InterruptedError

    books_df = make_df(
        spark, [{"id": 1, "book_id": 901, "load_no": 1}], schemas.BOOK_DELIVERIES
    )
    inputs_by_loader = {
        book_loads.resume_book_deliveries: books_df,
        rating_loads.resume_rating_deliveries: ratings(spark, (3, 1, 5, 1)),
    }
    for loader, input_df in inputs_by_loader.items():
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(book_loads, "upsert_books", simulate_failure)
            patch.setattr(rating_loads, "merge_staged_ratings", simulate_failure)
            loader(warehouse, input_df)
    assert (
        warehouse.books_staging.read().count()
        == warehouse.ratings_staging.read().count()
        == 1
    )
    assert (read_catalog(warehouse), collect_sorted(warehouse.facts.read())) == (
        [],
        STORED_RATINGS,
    )
    for loader, input_df in inputs_by_loader.items():
        loader(warehouse, input_df)
    assert read_catalog(warehouse) == [(901, 1, None)]
    assert collect_sorted(warehouse.facts.read()) == [*STORED_RATINGS, (3, 1, 5)]


def test_rejects_empty_files_and_files_with_unclosed_quotes(spark, warehouse, tmp_path):
    titles_by_file = {
        "a": {2: '"Open'},
        "b": {2: '"Open', 30: '"Shut"'},
        "c": {2: '"Two\nlines"'},
    }
    for name, title_overrides in titles_by_file.items():
        lines = [
            make_book_record(n, title=title_overrides.get(n, "Plain"))
            for n in range(40)
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join([BOOK_HEADER, *lines]))
    (tmp_path / "d.csv").touch()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        files = read_multi_line_csv(spark, f"{tmp_path}/*.csv")
    statuses_df = book_loads.load_book_files(warehouse, files).verdicts
    expected_statuses = ["bad_record", "bad_record", "merged", "bad_header"]
    assert collect_sorted(statuses_df, "load_no", "status") == list(
        enumerate(expected_statuses, start=1)
    )
    assert len(read_catalog(warehouse)) == 40

    for name, third_record in ("a", None), (
        "c",
        make_book_record(2, title='"Two\nlines"'),
    ):
        assert collect_sorted(
            read_csv_head(spark, f"{tmp_path}/{name}.csv", 3).records
        )[2:] == [(1, 3, third_record)]
    report = rating_loads.load_rating_export(warehouse, f"{tmp_path}/d.csv")
    assert collect_sorted(report.refused, "status") == [("bad_header",)]


def test_repeated_warehouse_creation_reuses_namespace(spark, tmp_path):
    for count in (1, 2):
        data_dir = tmp_path / str(count)
        data_dir.mkdir()
        runs.create_warehouse(
            spark, write_data_folder(data_dir, fact_rating=STORED_RATINGS[:count])
        )
        assert spark.table("dwh.fact_rating").count() == count


def test_history_returns_facts_as_of_any_delivery(spark, warehouse):
    deliveries_df = ratings(
        spark, (1, 1, 5, 1), (1, 1, 2, 2), (1, 1, 5, 3), (3, 1, 4, 2)
    )
    history_df = build_rating_history(warehouse.facts.read(), deliveries_df)
    assert collect_sorted(
        history_df.filter("user_id = 1"), "version_no", "from_load", "to_load"
    ) == [
        (1, None, 2),
        (2, 2, 3),
        (3, 3, None),
    ]
    assert (
        collect_sorted(get_versions_as_of(history_df, 1), *schemas.RATING_COLUMNS)
        == STORED_RATINGS
    )
    after_second_load = collect_sorted(
        get_versions_as_of(history_df, 2), *schemas.RATING_COLUMNS
    )
    assert after_second_load == [(1, 1, 2), (2, 1, 3), (3, 1, 4)]


def test_book_stats_update_incrementally_and_ignore_replayed_deliveries(
    spark, warehouse, tmp_path
):
    first_df = ratings(spark, (1, 1, 2, 1), (3, 2, 5, 1))
    second_df = ratings(spark, (3, 2, 1, 2))
    for delivery_df in (first_df, second_df, second_df, first_df):
        stats = BookStats(spark, str(tmp_path / "stats"), warehouse.facts.read())
        stats.apply(delivery_df)
    assert collect_sorted(stats.read()) == [(1, 2, 5, 2.5), (2, 1, 1, 1)]


def test_book_stats_recover_from_failure_between_writes(spark, warehouse, tmp_path):
    stats = BookStats(spark, str(tmp_path / "stats"), warehouse.facts.read())
    original_add = MergeOnReadTable.add

    def fail_before_writing_totals(table, step, changes):
        if step == 1 and "rating_sum" in changes.columns:
            raise InterruptedError
        original_add(table, step, changes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeOnReadTable, "add", fail_before_writing_totals)
        stats.apply(ratings(spark, (1, 1, 1, 1)))
    restarted = BookStats(spark, str(tmp_path / "stats"), warehouse.facts.read())
    assert collect_sorted(restarted.read()) == [(1, 2, 4, 2)]
