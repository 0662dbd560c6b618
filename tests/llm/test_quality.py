import random

import numpy as np
import pytest

from starshelf.llm.quality import (
    STATISTICS,
    document_quality,
    assess_quality,
    drop_low_quality,
)
from starshelf.llm.quality_sql import TEXT_STATISTICS_SQL
from starshelf.llm.robust import RobustModel, chi_square_quantile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql_on_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted, get_sample_data_dir

BASE_COLUMNS = ["doc_id", *STATISTICS, "base_failed"]


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.833, abs=1e-3)


def test_detects_outliers_at_one_third_contamination(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 1_000)
    # The outliers are within each feature's normal range but violate the correlation.
    points = np.vstack([inliers, rng.normal([1.5, -1.5], 0.1, (500, 2))])
    rows = [
        (stratum, n, (point * scale + scale).tolist())
        for stratum, scale in [("a", 1), ("b", 50)]
        for n, point in enumerate(points)
    ]
    rows = make_df(spark, rows, "stratum string, n int, features array<double>")
    scored_df = RobustModel(rows, [0.01, 0.01]).with_distance(rows)
    distances = np.array(
        [row[2] for row in collect_sorted(scored_df, "stratum", "n", "distance")]
    )
    expected = np.einsum("ni,ij,nj->n", inliers, np.linalg.inv(covariance), inliers)
    for actual in distances.reshape(2, -1):
        assert np.median(actual[:1_000] / expected) == pytest.approx(1, abs=0.2)
        assert actual[:1_000].max() < 25 < actual[1_000:].min()


def test_edge_case_statistics_match_sql_and_known_values(spark):
    rng = random.Random(0)
    texts = ["a b c d\n \na b c d\n \nx #é b c d", *EDGE_CASE_TEXTS, "a a a", "a a a a"]
    texts += [generate_text(0, 60_000)]
    texts += [" ".join(rng.choices("abcde|", k=10 * n)) for n in range(20)]
    rows = [
        *enumerate(texts),
        (None, generate_text(1, 49)),
        *[(3, generate_text(1, 50), "en")] * 2,
    ]
    docs = documents(spark, rows)
    actual = collect_sorted(
        assess_quality(with_conflicting_columns(docs)), *BASE_COLUMNS
    )
    assert actual == run_sql_on_rows(TEXT_STATISTICS_SQL, "documents", docs)
    assert actual[1] == (0, 13, 14, 1, 1, 11, True)


def test_detects_outliers_per_source(spark):
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 150).replace(" ", "|| ")

    good_rows = [(n, generate_text(n, 150), "en", "web") for n in range(200)]
    good_rows += [(n, make_table_text(n), "en", "tables") for n in range(200, 260)]
    good_rows += [
        (260, generate_text(260, 150), None, None),
        (261, generate_text(261, 150), "en", "tiny"),
    ]
    # Synthetic low-quality texts: a table in a prose source, all caps, too short, and null.
    bad_rows = [
        make_table_text(300),
        generate_text(301, 150).upper(),
        generate_text(302, 20),
        None,
    ]
    bad_rows = [(300 + n, text, "en", "web") for n, text in enumerate(bad_rows)] + [
        (310, make_table_text(310), "xx")
    ]
    docs = with_conflicting_columns(documents(spark, good_rows + bad_rows))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id") == [row[:1] for row in good_rows]


def test_repetition_threshold_depends_on_source(spark):
    # Synthetic repetition: 44% of the words are in a passage that occurs twice, or half the lines repeat.
    def make_repeated_passage_text(seed: int) -> str:
        return f"{generate_text(seed, 33)} {generate_text(seed + 1_000, 84)} {generate_text(seed, 33)}"

    def make_repeated_line_text(seed: int) -> str:
        return (
            generate_text(seed, 150, line=10).replace("\n", "\nkelo\n") + "\nkelo\nkelo"
        )

    good_rows = [(n, generate_text(n, 150), "en", "web") for n in range(300)]
    good_rows += [(n, generate_text(n, 150), "en", "songs") for n in range(300, 380)]
    good_rows += [
        (
            n,
            (make_repeated_passage_text, make_repeated_line_text)[n % 2](n),
            "en",
            "songs",
        )
        for n in range(380, 400)
    ]
    bad_rows = [
        (400, make_repeated_passage_text(400), "en", "web"),
        (401, make_repeated_line_text(401), "en", "web"),
    ]
    rejected_df = assess_quality(documents(spark, good_rows + bad_rows)).filter(
        "NOT kept"
    )
    assert collect_sorted(rejected_df, "doc_id", "base_failed") == [
        (400, False),
        (401, False),
    ]


def test_empty_table(spark):
    assert assess_quality(documents(spark, [])).count() == 0


def test_quality_filter_agrees_with_held_out_labels(spark):
    sample_dir = get_sample_data_dir("sf0.01")
    quality_df = document_quality(spark, sample_dir)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert collect_sorted(quality_df, *BASE_COLUMNS) == run_sql_on_rows(
        TEXT_STATISTICS_SQL, "documents", docs
    )
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_rows = (
        quality_df.filter("NOT base_failed").join(labels, "doc_id").collect()
    )
    assert np.mean([row.kept for row in labelled_rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in labelled_rows if not row.quality]) <= 0.05
