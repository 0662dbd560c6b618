"""Test that data quality checks detect defects that never occur in a valid warehouse."""

from starshelf import schemas
from starshelf.quality.incoming import CANDIDATES_SCHEMA, Findings, publish_accepted
from starshelf.quality.stored import check_books, check_facts
from starshelf.sources.versions import SnapshotTable
from tests.support import make_df, collect_sorted


def test_book_checks_count_duplicate_ids(spark):
    books_df = make_df(
        spark, [{"book_id": book_id} for book_id in (1, 1, 1, 2, 2, 3)], schemas.BOOKS
    )
    assert check_books(books_df).first().duplicate_ids == 2


def test_fact_checks_detect_nulls_duplicates_and_out_of_range_ratings(spark):
    rows = [(None, 1, 3), (1, None, 0), (1, 2, None), (2, 2, 6), (2, 2, 4), (2, 2, 4)]
    facts_df = make_df(spark, rows, schemas.FACT_RATING)
    books_df = make_df(spark, [(2,)], schemas.BOOKS)
    scalar_metrics_df = check_facts(facts_df, books_df).filter(
        "item = 0 AND check_name <> 'rating_count'"
    )
    assert dict(collect_sorted(scalar_metrics_df, "check_name", "figure")) == {
        "fact_rows": 6,
        "null_user_id": 1,
        "null_book_id": 1,
        "null_rating": 1,
        "min_rating": 0,
        "max_rating": 6,
        "out_of_range": 2,
        "duplicate_pairs": 1,
        "matched_book_ids": 4,
    }


def test_only_accepted_candidates_are_published(spark, tmp_path):
    facts_df = make_df(spark, [(1, 1, 9)], schemas.FACT_RATING)
    deliveries_df = make_df(
        spark, [(1, 1, 5, 1), (1, 1, 5, 2), (1, 1, 4, 2)], schemas.RATING_DELIVERIES
    )
    results_df = publish_accepted(facts_df, deliveries_df, str(tmp_path))
    assert collect_sorted(results_df.filter("accepted"), "candidate") == [("load_1",)]
    assert [path.name for path in tmp_path.glob("*/candidate=*")] == [
        "candidate=load_1"
    ]
    published_table = SnapshotTable(spark, str(tmp_path), CANDIDATES_SCHEMA)
    assert collect_sorted(published_table.read()) == [(1, 1, 5, "load_1")]


def test_findings_include_all_rows_and_a_limited_preview(spark, tmp_path):
    findings = Findings.of("numbers", spark.range(80), str(tmp_path))
    assert findings.rows.count() == 80
    assert findings.preview.distinct().count() == 50
