"""Property tests: upserting many deliveries in one pass must match applying them sequentially."""

from hypothesis import given, settings
from hypothesis import strategies as st

from starshelf import schemas
from starshelf.operators.upsert import (
    upsert_books,
    upsert_ratings,
    upsert_ratings_in_buckets,
    get_valid_updates,
)
from tests.awkward_data import LARGEST, SMALLEST
from tests.support import make_df, collect_sorted

IDS = st.sampled_from([SMALLEST, 1, LARGEST])
LOAD_NUMBERS = st.sampled_from([SMALLEST, -1, 0, LARGEST - 1, LARGEST])
UPDATES = st.tuples(st.none() | IDS, IDS, st.none() | st.integers(0, 6), LOAD_NUMBERS)
CATALOGUES = st.dictionaries(
    IDS, st.tuples(st.none() | IDS, st.sampled_from([None, "a", "b"]))
)

few_examples = settings(max_examples=12, deadline=None, derandomize=True)


@few_examples
@given(
    stored=st.dictionaries(st.tuples(IDS, IDS), st.integers(1, 5)),
    delivered=st.lists(UPDATES, min_size=40, max_size=120),
)
def test_ratings_upsert_matches_sequential_loads(spark, stored, delivered):
    state = dict(stored)
    for load_no in sorted({row[3] for row in delivered}):
        max_ratings = {}
        for user, book, rating, row_load_no in delivered:
            if row_load_no == load_no and user is not None and rating in range(1, 6):
                max_ratings[user, book] = max(rating, max_ratings.get((user, book), 0))
        state |= max_ratings
    expected = sorted((*key, rating) for key, rating in state.items())

    facts = make_df(
        spark, [(*key, rating) for key, rating in stored.items()], schemas.FACT_RATING
    )
    updates_df = make_df(
        spark, delivered, "user_id bigint, book_id bigint, rating int, load_no bigint"
    )

    assert (
        collect_sorted(upsert_ratings(facts, get_valid_updates(updates_df))) == expected
    )
    assert (
        collect_sorted(
            upsert_ratings_in_buckets(facts, get_valid_updates(updates_df), 3)
        )
        == expected
    )


@few_examples
@given(stored=CATALOGUES, deliveries=st.lists(CATALOGUES, min_size=2, max_size=4))
def test_books_upsert_matches_sequential_loads(spark, stored, deliveries):
    state = dict(stored)
    for delivery in deliveries:
        for book, (source_id, title) in delivery.items():
            state[book] = (source_id, state[book][1] if book in state else title)

    def to_rows(catalogue, load_no=None):
        columns = ["book_id", "id", "source_book_id", "title", "load_no"]
        return [
            dict(zip(columns, [book, source_id, source_id, title, load_no]))
            for book, (source_id, title) in catalogue.items()
        ]

    updates = [
        row
        for load_no, delivery in enumerate(deliveries)
        for row in to_rows(delivery, load_no)
    ]
    merged_df = upsert_books(
        make_df(spark, to_rows(stored), schemas.BOOKS),
        make_df(spark, updates, schemas.BOOK_DELIVERIES).withColumnRenamed(
            "id", "source_book_id"
        ),
    )

    expected = sorted((book, *values) for book, values in state.items())
    assert collect_sorted(merged_df, "book_id", "source_book_id", "title") == expected
