"""Test that approximate results match the exact values within their stated error bounds."""

from collections import Counter
from math import sqrt

import pytest
from pyspark.sql.functions import rand

from starshelf.functions.shared_sql import VALID_RATING_PREDICATE
from starshelf.reports import estimates
from starshelf.sources.tables import DataFolder
from tests.support import prepare_data_set, collect_sorted, collect_sql_rows


@pytest.fixture(scope="module", params=["sf0.1", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    return prepare_data_set(request.param, tmp_path_factory.mktemp("data"))


def test_author_readers(spark, data_dir):
    exact_sql = """
        SELECT string_split(authors, ',')[1], count(DISTINCT user_id)
        FROM books JOIN fact_rating AS f ON f.book_id = source_book_id
        WHERE authors IS NOT NULL GROUP BY 1"""
    approx_counts = dict(
        collect_sorted(estimates.approx_author_readers(spark, data_dir))
    )
    assert approx_counts == pytest.approx(
        dict(collect_sql_rows(exact_sql, data_dir)), rel=0.03
    )


def test_load_cardinalities_merge_across_runs_and_ignore_duplicates(
    spark, data_dir, tmp_path
):
    exact_sql = f"""
        SELECT load_no, count(DISTINCT user_id), count(DISTINCT book_id),
               count(DISTINCT (user_id, book_id)), max(users), max(books), max(pairs)
        FROM (
            SELECT *, count(DISTINCT user_id) OVER so_far AS users,
                   count(DISTINCT book_id) OVER so_far AS books,
                   count(DISTINCT (user_id, book_id)) OVER so_far AS pairs
            FROM ratings_raw WHERE {VALID_RATING_PREDICATE} WINDOW so_far AS (ORDER BY load_no)
        ) GROUP BY 1"""
    expected = [
        pytest.approx(row, rel=0.03) for row in collect_sql_rows(exact_sql, data_dir)
    ]
    assert (
        collect_sorted(estimates.approx_load_cardinalities(spark, data_dir)) == expected
    )

    raw_ratings_df = DataFolder(spark, data_dir).rating_deliveries
    for predicate in ("load_no >= 3", "load_no <= 3"):
        estimates.LoadSketches(spark, str(tmp_path)).add(
            raw_ratings_df.filter(predicate)
        )
    assert (
        collect_sorted(estimates.LoadSketches(spark, str(tmp_path)).cardinalities())
        == expected
    )


def test_activity_quantiles(spark, data_dir):
    actual = collect_sorted(estimates.approx_activity_quantiles(spark, data_dir))
    for entity in ("book", "user"):
        sql = f"SELECT count(*) FROM fact_rating GROUP BY {entity}_id"
        counts = [count for (count,) in collect_sql_rows(sql, data_dir)]
        quantiles = {pct: value for name, pct, value in actual if name == entity}
        assert list(quantiles) == ([25, 50, 75, 90, 99] if counts else [])
        for pct, value in quantiles.items():
            assert value in counts
            assert (
                sum(count < value for count in counts)
                <= (pct / 100 + 0.001) * len(counts) + 1
            )
            assert (
                sum(count <= value for count in counts)
                >= (pct / 100 - 0.001) * len(counts) - 1
            )


def test_heavy_hitters(spark, data_dir):
    actual = collect_sorted(estimates.approx_heavy_hitters(spark, data_dir))
    for entity in ("book", "user"):
        sql = f"SELECT {entity}_id AS id, count(*) FROM ratings_raw WHERE id NOT NULL GROUP BY 1"
        exact_counts = dict(collect_sql_rows(sql, data_dir))
        total = sum(exact_counts.values())
        approx_counts = {item: count for name, item, count in actual if name == entity}
        assert {
            item for item, count in exact_counts.items() if count >= 0.005 * total
        } <= set(approx_counts)
        for item, count in approx_counts.items():
            assert exact_counts[item] >= 0.004 * total
            assert abs(count - exact_counts[item]) <= 0.001 * total


def test_sample_preserves_rating_distribution_and_is_deterministic(spark, data_dir):
    sample = collect_sorted(estimates.sample_ratings_stratified(spark, data_dir))
    sample_counts = Counter(rating for *_, rating in sample)
    for rating, count in collect_sql_rows(
        "SELECT rating, count(*) FROM fact_rating GROUP BY 1", data_dir
    ):
        assert abs(sample_counts[rating] - count / 10) <= 1 + 1.5 * sqrt(count)
    shuffled_df = (
        DataFolder(spark, data_dir).facts.repartition(5).sortWithinPartitions(rand())
    )
    assert collect_sorted(estimates.sample_by_hash(shuffled_df)) == sample
