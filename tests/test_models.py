"""Test graph jobs against brute-force results and trained models for accuracy on held-out rows."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starshelf import schemas
from starshelf.functions.shared_sql import top_books_sql
from starshelf.models import (
    biases,
    catalog_prior,
    graph,
    recommendations,
    similarity,
    suspicion,
)
from starshelf.models.biases_sql import DEBIASED_BOOK_SCORES_SQL
from starshelf.models.evaluation import tune_hyperparameters
from starshelf.models.graph_sql import BOOK_GRAPH_RANK_SQL
from starshelf.models.segments import segment_users, user_segments
from starshelf.models.similarity_sql import SIMILAR_BOOKS_SQL
from starshelf.operators import skew
from starshelf.sources.tables import DataFolder
from tests.awkward_data import at
from tests.support import (
    assert_matches_sql,
    make_df,
    find_connected_components,
    get_physical_plan,
    collect_sorted,
    get_sample_data_dir,
    collect_sql_rows,
)


@pytest.fixture(scope="module")
def sample(spark):
    return DataFolder(spark, get_sample_data_dir("sf0.01"))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(graph.book_graph_rank, BOOK_GRAPH_RANK_SQL, id="page rank"),
        pytest.param(
            biases.debiased_book_scores, DEBIASED_BOOK_SCORES_SQL, id="debiased scores"
        ),
    ],
)
def test_iterative_jobs_match_sql_with_salted_nodes(spark, monkeypatch, job, sql):
    monkeypatch.setattr(skew, "HOT_FROM_ROWS", 20)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 20)
    assert_matches_sql(
        job(spark, get_sample_data_dir("sf0.001")), sql, get_sample_data_dir("sf0.001")
    )


def test_similar_books_match_sql_with_salted_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_FROM_ROWS", 20)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 20)
    data_dir = get_sample_data_dir("sf0.001")
    assert_matches_sql(
        similarity.similar_books(spark, data_dir), SIMILAR_BOOKS_SQL, data_dir
    )


def test_connected_components_match_brute_force(spark, data_dir):
    facts = collect_sql_rows("FROM fact_rating", data_dir)
    expected = []
    for nodes in find_connected_components(
        (("user", user), ("book", book)) for user, book, _ in facts
    ):
        books = {node_id for node_type, node_id in nodes if node_type == "book"}
        edge_count = sum(book in books for _, book, _ in facts)
        expected.append((min(books), len(nodes) - len(books), len(books), edge_count))
    assert collect_sorted(graph.rating_graph_components(spark, data_dir)) == sorted(
        expected
    )


def compute_exact_overlaps(data_dir):
    sql = """
        WITH f AS (
            SELECT *, count(*) OVER (PARTITION BY book_id) AS n FROM fact_rating QUALIFY n >= 10
        )
        SELECT a.book_id AS low, b.book_id AS high, count(*) / (a.n + b.n - count(*))
        FROM f AS a JOIN f AS b ON a.user_id = b.user_id AND a.book_id < b.book_id
        GROUP BY low, high, a.n, b.n"""
    return {
        (book, other): jaccard
        for book, other, jaccard in collect_sql_rows(sql, data_dir)
    }


def test_overlap_of_small_audiences_is_exact(spark, data_dir):
    expected = [
        (*pair, jaccard)
        for pair, jaccard in compute_exact_overlaps(data_dir).items()
        if jaccard >= 0.3
    ]
    assert (
        collect_sorted(similarity.approx_audience_overlap(spark, data_dir)) == expected
    )


def test_overlap_of_large_audiences_is_within_tolerance(spark):
    user_id_offsets = {1: 0, 2: 35_000, 3: 10_000, 4: 85_000}
    rows = [
        (offset + n, book, 3)
        for book, offset in user_id_offsets.items()
        for n in range(65_000)
    ]
    actual = collect_sorted(
        similarity.find_overlapping_audiences(make_df(spark, rows, schemas.FACT_RATING))
    )
    expected = [(1, 2, 30 / 100), (1, 3, 55 / 75), (2, 3, 40 / 90)]
    assert actual == [pytest.approx(row, abs=0.03) for row in expected]


def test_pairs_with_one_shared_reader_are_pruned_unless_threshold_is_reachable(spark):
    rows = [
        (user, book, 3)
        for book in range(6)
        for user in (-1, *range(9 * book, 9 * book + 9))
    ]
    # Give all other readers more ratings than the shared reader, so the shared reader sorts first.
    rows += [(user, 100 + 20 * user + n, 3) for user in range(54) for n in range(20)]
    facts_df = make_df(spark, rows, schemas.FACT_RATING)
    assert similarity._overlap_candidates(facts_df, Fraction(3, 10), 10).isEmpty()
    assert (
        similarity.find_overlapping_audiences(facts_df, Fraction(1, 20)).count() == 15
    )


def test_rating_model_beats_mean_baseline_without_label_leakage(sample):
    evaluation = biases.evaluate_rating_model(sample.facts)
    *_, actual, predicted = np.array(collect_sorted(evaluation.output)).T
    assert evaluation.model == pytest.approx(
        np.sqrt(np.mean((actual - predicted) ** 2))
    )
    assert evaluation.model <= 0.85 * min(actual.std(), evaluation.baseline)

    masked_rating = expr("IF((user_id + book_id) % 5 = 0, 1S, rating)")
    masked_evaluation = biases.evaluate_rating_model(
        sample.facts.withColumn("rating", masked_rating)
    )
    np.testing.assert_allclose(
        [row[-1] for row in collect_sorted(masked_evaluation.output)], predicted
    )


def test_every_held_out_rating_gets_a_prediction(spark, data_dir):
    predictions = collect_sorted(biases.predict_ratings(spark, data_dir))
    held_out_sql = "FROM fact_rating WHERE (user_id::HUGEINT + book_id) % 5 = 0"
    assert [row[:3] for row in predictions] == collect_sql_rows(held_out_sql, data_dir)
    assert all(1 <= row[3] <= 5 for row in predictions)


def test_average_model_beats_mean_baseline_without_label_leakage(sample):
    evaluation = catalog_prior.evaluate_average_model(sample.books)
    _, actual, predicted = np.array(collect_sorted(evaluation.output)).T
    assert evaluation.model == pytest.approx(
        np.sqrt(np.mean((actual - predicted) ** 2))
    )
    assert evaluation.model <= 0.85 * min(actual.std(), evaluation.baseline)

    masked_average = expr("IF(book_id % 5 = 0, 0 * average_rating, average_rating)")
    masked_df = sample.books.withColumn("average_rating", masked_average)
    masked_evaluation = catalog_prior.evaluate_average_model(masked_df)
    np.testing.assert_allclose(
        [row[-1] for row in collect_sorted(masked_evaluation.output)], predicted
    )


def test_every_held_out_book_gets_a_prediction(spark, data_dir):
    predictions = collect_sorted(catalog_prior.predict_catalog_rating(spark, data_dir))
    held_out_sql = """
        SELECT book_id, average_rating::DOUBLE FROM books
        WHERE average_rating IS NOT NULL AND ratings_count >= 100 AND book_id % 5 = 0"""
    assert [row[:2] for row in predictions] == collect_sql_rows(held_out_sql, data_dir)
    assert all(0 <= row[2] <= 5 for row in predictions)


def get_training_books_by_user(data_dir):
    books_by_user = defaultdict(set)
    for user, book, _ in collect_sql_rows("FROM fact_rating", data_dir):
        if (user + book) % 5:
            books_by_user[user].add(book)
    return books_by_user


def test_recommends_up_to_ten_unread_books_per_active_user(
    spark, monkeypatch, data_dir
):
    monkeypatch.setattr(recommendations, "RANKS_PER_ROW", 7)
    monkeypatch.setattr(recommendations, "BROADCAST_RANKS", 9)
    books_by_user = get_training_books_by_user(data_dir)
    training_books = set().union(*books_by_user.values())
    recs_by_user = defaultdict(dict)
    for user, rank, book in collect_sorted(
        recommendations.recommend_books(spark, data_dir)
    ):
        recs_by_user[user][rank] = book
    for user, rated_books in books_by_user.items():
        expected_count = (
            min(10, len(training_books - rated_books)) if len(rated_books) >= 5 else 0
        )
        assert list(recs_by_user[user]) == list(range(1, expected_count + 1))
        assert (
            len(set(recs_by_user[user].values()) & (training_books - rated_books))
            == expected_count
        )
    assert set(recs_by_user) == set(books_by_user)


def test_recommendations_beat_popularity_baseline(sample):
    books_by_user = get_training_books_by_user(sample.path)
    reader_counts = Counter(
        book for rated_books in books_by_user.values() for book in rated_books
    )
    popular_books = sorted(reader_counts, key=lambda book: (-reader_counts[book], book))
    baseline_recs = {
        (user, book)
        for user, rated_books in books_by_user.items()
        if len(rated_books) >= 5
        for book in [book for book in popular_books if book not in rated_books][:10]
    }
    liked_pairs = set(
        collect_sql_rows(
            "SELECT user_id, book_id FROM fact_rating WHERE rating >= 4", sample.path
        )
    )

    evaluation = recommendations.evaluate_recommender(sample.facts)

    assert evaluation.baseline == len(baseline_recs & liked_pairs)
    assert evaluation.model == len(
        set(collect_sorted(evaluation.output, "user_id", "book_id")) & liked_pairs
    )
    assert evaluation.model >= 1.5 * evaluation.baseline

    train_df = sample.facts.filter("(user_id + book_id) % 5 != 0")
    train_only_evaluation = recommendations.evaluate_recommender(train_df)
    assert collect_sorted(train_only_evaluation.output) == collect_sorted(
        evaluation.output
    )


def recommend_brute_force(rows, k, min_confidence):
    books_by_user = defaultdict(set)
    users_by_book = defaultdict(set)
    for user, book, _ in rows:
        books_by_user[user].add(book)
        users_by_book[book].add(user)
    like_counts = Counter(book for _, book, rating in rows if rating >= 4)
    popular_books = sorted(
        users_by_book, key=lambda book: (-len(users_by_book[book]), book)
    )
    for user in sorted(user for user in books_by_user if len(books_by_user[user]) >= 5):
        unread = [book for book in popular_books if book not in books_by_user[user]]
        scores = Counter({book: k - rank for rank, book in enumerate(unread[:k], 1)})
        for book, candidate in [
            (book, candidate) for book in books_by_user[user] for candidate in unread
        ]:
            co_rating_count = len(users_by_book[book] & users_by_book[candidate])
            confidence = co_rating_count / (len(users_by_book[book]) + 1)
            if co_rating_count >= 5 and confidence >= min_confidence:
                like_rate = (like_counts[candidate] + 0.5) / (
                    len(users_by_book[candidate]) + 1
                )
                scores[candidate] += ceil(confidence * like_rate * 10**9) + k
        top_k = sorted(scores, key=lambda book: (-scores[book], book))[:k]
        yield from [(user, rank, book) for rank, book in enumerate(top_k, 1)]


@pytest.mark.parametrize("all_shelved", [True, False])
def test_recommendations_and_hits_match_brute_force_with_and_without_window(
    spark, monkeypatch, all_shelved
):
    if not all_shelved:
        monkeypatch.setattr(recommendations, "BOOKS_PER_SHELF", 9)
        monkeypatch.setattr(recommendations, "TIES_PER_BOOK", 12)
    rng = random.Random(0)
    rows = [
        (user, book, rng.randint(1, 5))
        for user in range(60)
        for book in rng.sample(range(30), rng.randint(3, 11))
    ]
    liked_pairs = {(user, book) for user in range(60) for book in range(0, 30, 2)}
    expected = list(recommend_brute_force(rows, 10, 0.3))
    params = {"power": 1, "min_confidence": 0.3, "prior_readers": 1, "min_common": 5}

    recommender = recommendations.Recommender(make_df(spark, rows, schemas.FACT_RATING))
    recs_df = recommender.recommend(**params)
    count_hits = recommender.hit_counter(
        make_df(spark, liked_pairs, "user_id long, book_id long"), 0.1
    )

    assert collect_sorted(recs_df) == expected
    assert count_hits(**params) == len(
        {(user, book) for user, _, book in expected} & liked_pairs
    )
    assert ("Window" not in get_physical_plan(recs_df)) == all_shelved


def test_hyperparameters_are_tuned_sequentially_and_ties_keep_first_value():
    trials = []

    def objective(width, depth, idle):
        trials.append((width, depth, idle))
        return -abs(width - 2) - abs(depth - 20)

    best_params = tune_hyperparameters(
        {"width": [1, 2, 3], "depth": [10, 20], "idle": [0, 1]}, objective
    )

    assert best_params == {"width": 2, "depth": 20, "idle": 0}
    assert trials == [(1, 10, 0), (2, 10, 0), (3, 10, 0), (2, 20, 0), (2, 20, 1)]


def test_segments_have_low_variance_and_users_are_assigned_to_nearest_centroid(
    spark, sample
):
    rating_shares_sql = ", ".join(
        f"avg((rating = {rating})::INT)" for rating in range(1, 6)
    )
    sql = f"SELECT user_id, count(*) AS n, {rating_shares_sql} FROM fact_rating GROUP BY 1 HAVING n >= 5"
    users = np.array(collect_sql_rows(sql, sample.path))
    actual = collect_sorted(user_segments(spark, sample.path))
    profiles = users[:, 2:]
    segments = np.array(actual)[:, 2]
    assert (np.array(actual)[:, :2] == users[:, :2]).all()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((profiles - centroids[segments]) ** 2).mean() <= 0.35 * profiles.var(
        axis=0
    ).mean()


@pytest.mark.parametrize("profiles", [0, 1, 4, 5, 6])
def test_segment_count_equals_distinct_profile_count_up_to_five(spark, profiles):
    rows = [
        (10 * profile + size, book, 1 if book < profile * size else 5)
        for profile in range(profiles)
        for size in (1, 2)
        for book in range(5 * size)
    ]
    assignments = collect_sorted(
        segment_users(make_df(spark, rows, schemas.FACT_RATING))
    )
    assert len({segment for *_, segment in assignments}) == min(profiles, 5)
    assert len({(user // 10, segment) for user, _, segment in assignments}) == profiles


def test_flags_only_abusive_accounts(spark):
    # The three abusive accounts are synthetic.
    rng = random.Random(0)
    normal_rows = [
        (user, book, rng.choice([3, 4, 4, 5]))
        for user in range(200)
        for book in rng.sample(range(40), rng.randint(1, 30))
    ]
    five_star_rows = [(901, book, 5) for book in range(30)]
    low_rating_rows = [(902, book, 1 + (book % 3 == 0)) for book in range(30)]
    burst_rows = [
        (903, book, rng.choice([3, 4, 5]), 1, at(book / 60)) for book in range(200)
    ]
    duplicate_rows = [(1, 1, 4, 1, at())] * 500
    facts_df = make_df(
        spark, normal_rows + five_star_rows + low_rating_rows, schemas.FACT_RATING
    )

    accounts_df = suspicion.score_accounts(
        facts_df, make_df(spark, burst_rows + duplicate_rows, schemas.RATING_DELIVERIES)
    )

    assert collect_sorted(accounts_df.filter("flagged"), "user_id", "reasons") == [
        (901, "uniformity"),
        (902, "deviation"),
        (903, "busiest_day"),
    ]
    assert collect_sorted(
        suspicion.drop_flagged_accounts(facts_df, accounts_df)
    ) == sorted(normal_rows)


def test_every_account_gets_a_score(spark, data_dir):
    users_sql = """
        SELECT user_id FROM fact_rating UNION SELECT user_id FROM ratings_raw
        WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5"""
    scores = collect_sorted(
        suspicion.suspicious_raters(spark, data_dir), "user_id", "suspicion"
    )
    assert [(user,) for user, _ in scores] == collect_sql_rows(users_sql, data_dir)
    assert all(0 <= score <= 1 for _, score in scores)


def test_trusted_ranking_matches_main_ranking_without_flagged_accounts(spark, sample):
    accounts_df = suspicion.suspicious_raters(spark, sample.path)
    flagged_users = [
        user for (user,) in collect_sorted(accounts_df.filter("flagged"), "user_id")
    ]
    assert 0 < len(flagged_users) < 0.01 * accounts_df.count()
    sql = top_books_sql(f"(FROM fact_rating WHERE user_id NOT IN {flagged_users})")
    assert_matches_sql(
        suspicion.trusted_bayesian_top(spark, sample.path), sql, sample.path
    )
