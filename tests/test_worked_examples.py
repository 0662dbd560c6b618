"""Small test cases with hand-calculated results, using synthetic books and ratings."""

from decimal import Decimal

import pytest

from starshelf.jobs import JOBS
from tests.awkward_data import BOOK_HEADER
from tests.support import collect_sorted, write_data_folder

# Book 1 has the ratings 5, 4 and 3, book 2 has 2 and 5, and book 3 has a 1.
FACTS = [(1, 1, 5), (2, 1, 4), (3, 1, 3), (1, 2, 2), (2, 2, 5), (1, 3, 1)]
BOOKS = [(901, 1), (902, 2), (904, 4)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: collect_sorted(
        JOBS[job_name](spark, write_data_folder(tmp_path, **tables))
    )


def book(book_id, avg_rating=None, **columns):
    return {
        "book_id": book_id,
        "average_rating": avg_rating and Decimal(avg_rating),
        **columns,
    }


def test_yearly_trend_counts_null_averages_toward_five_book_minimum(run):
    year_ratings = [
        (-5, "4.00"),
        (-5, "4.01"),
        *[(-5, None)] * 3,
        *[(2000, "3.00")] * 4,
    ]
    books = [
        book(n, mean, original_publication_year=year)
        for n, (year, mean) in enumerate(year_ratings)
    ]
    assert run("yearly_trend", books=books) == [(-5, 4.01, 5)]


def test_full_ranking_derives_prior_from_rated_books(run):
    rating_stats = [("5.00", 5_000), ("2.00", 15_000), ("1.00", 0), (None, 9)]
    books = [
        book(n, mean, ratings_count=count)
        for n, (mean, count) in enumerate(rating_stats)
    ]
    assert run("bayesian_full_ranking", books=books) == [
        (0, 3.5, 4.25, 1),
        (1, 3.5, 2.375, 2),
    ]


def test_prior_sweep_returns_one_ranking_per_prior(run):
    priors = [(1, Decimal("1.00"), 0), (2, Decimal("5.00"), 2)]
    assert run(
        "bayesian_prior_sweep", books=BOOKS, fact_rating=FACTS, score_priors=priors
    ) == [
        (1, 1, 901, 3, 4.0),
        (1, 2, 902, 2, 3.5),
        (2, 1, 901, 3, 4.4),
        (2, 2, 902, 2, 4.25),
    ]


def test_newly_rated_book_moves_others_down_leaderboard(run):
    updates = [(user, 4, 5, 1) for user in range(3)]
    assert run(
        "leaderboard_movement", books=BOOKS, fact_rating=FACTS, ratings_raw=updates
    ) == [
        (901, 1, 2, 4.0, 4.0),
        (902, 2, 3, 4.0, 4.0),
        (904, None, 1, None, 4.001),
    ]


def test_three_ids_fall_into_first_fourth_and_seventh_deciles(run):
    assert run("popularity_deciles", fact_rating=FACTS) == [
        (subject, decile, 1, count, count, count, share)
        for subject in ("book", "user")
        for decile, count, share in [(1, 3, 3 / 6), (4, 2, 5 / 6), (7, 1, 1)]
    ]


def test_book_profiles(run):
    assert run("book_rating_profile", fact_rating=FACTS) == [
        (1, 3, 0, 0, 1, 1, 1, 4.0, pytest.approx((2 / 3) ** 0.5)),
        (2, 2, 0, 1, 0, 0, 1, 3.5, 1.5),
        (3, 1, 1, 0, 0, 0, 0, 1.0, 0.0),
    ]


def test_user_profile_excludes_own_rating_from_baseline(run):
    assert run("user_rating_profile", fact_rating=FACTS) == [
        (1, 3, 2.67, 1, 1, 0, 1),
        (2, 2, 4.5, 1, 0, 1, 0),
        (3, 1, 3.0, 0, 1, 0, 0),
    ]


def test_merge_summary_compares_each_delivery_with_previous_state(run):
    first_delivery = [(1, 1, 2, 1), (1, 1, 5, 1), (2, 1, 1, 1), (9, 9, 3, 1)]
    updates = [*first_delivery, (9, 9, 4, 2), (2, 1, 2, 2), (9, 9, 6, 3)]
    assert run("ratings_merge_summary", fact_rating=FACTS, ratings_raw=updates) == [
        (1, 1, 0, 1, 1, 7),
        (2, 0, 2, 0, 0, 7),
        (3, 0, 0, 0, 0, 7),
    ]


def test_ignored_changes_come_from_latest_valid_delivery(run):
    updates = [
        book(1, title="Early", load_no=1),
        book(1, "0.50", title="", id=9, load_no=2),
    ]
    updates += [book(2, load_no=2), *[book(1, title="Refused", load_no=3)] * 2]
    assert run("books_ignored_changes", books=[book(1, "4.00")], books_raw=updates) == [
        (1, "average_rating", 2, "4.00", "0.50"),
        (1, "title", 2, None, ""),
    ]


def test_header_drift(run):
    ratings = [(1, 0, 'z,"rating",User_id,z,book_id'), (2, 1, "1,2,3")]
    books = [(1, 0, BOOK_HEADER.replace(",isbn,", ",ISBN,"))]
    assert run("csv_header_drift", books_csv=books, ratings_csv=ratings) == [
        ("books", 1, "isbn", "ISBN"),
        ("ratings", 1, "user_id", "User_id,z"),
        ("ratings", 2, "book_id,rating,user_id", ""),
    ]


def test_pagerank_of_book_with_two_positive_ratings(run):
    # Every two iterations, the book's score s becomes 0.405 + 0.7225 * s.
    fixed_point = 0.405 / (1 - 0.7225)
    expected_score = fixed_point + (1 - fixed_point) * 0.7225**5
    assert run("book_graph_rank", fact_rating=FACTS[:3]) == [
        (1, 2, pytest.approx(expected_score))
    ]


def test_single_user_has_zero_bias(run):
    assert run("debiased_book_scores", fact_rating=[(1, 1, 5), (1, 2, 1)]) == [
        (1, 1, pytest.approx(3 + 2 / 26)),
        (2, 1, pytest.approx(3 - 2 / 26)),
    ]


def test_book_deliveries_release_and_quarantine_ratings(run):
    updates = [
        book(901, id=3, load_no=1),
        book(902, load_no=2),
        book(905, id=2, load_no=2),
    ]
    tables = {
        "books": BOOKS,
        "books_raw": updates,
        "ratings_raw": [(1, 3, 4, 1), (1, 8, 2, 1)],
    }
    assert run(
        "enforce_book_references", fact_rating=[FACTS[0], *FACTS[4:]], **tables
    ) == [
        (1, 1, 5, True, 1),
        (1, 3, 4, False, 1),
        (1, 8, 2, True, None),
        (2, 2, 5, False, None),
    ]
