"""Test operators against brute-force results, with thresholds lowered to cover every code path."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import pytest
from pyspark.sql.functions import col, count, desc, lit, when

from starshelf import schemas
from starshelf.operators import co_ratings, components, readers, skew
from starshelf.operators.ranking import number_rows, running_sum
from starshelf.session import settings
from tests.support import make_df, get_physical_plan, collect_sorted, sort_rows

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(skew, "HOT_FROM_ROWS", 10)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(skew, "ROWS_PER_TILE", 4)


def make_skewed_facts(num_heavy_users: int) -> list[tuple]:
    """Generate ratings where every user rates one hot book and heavy users rate most books."""
    rng = random.Random(num_heavy_users)
    pairs = {(rng.randrange(60), int(30 * rng.random() ** 2)) for _ in range(250)}
    pairs |= {(user, 0) for user in range(60)}
    for user in range(num_heavy_users):
        pairs |= {(user, book) for book in range(30) if rng.random() < 0.85}
    return [(user, book, rng.randint(1, 5)) for user, book in sorted(pairs)]


def test_row_numbers_and_running_sums_span_partitions(spark):
    values = [(key, 0 if key % 3 else key % 7) for key in range(2000)]
    df = make_df(
        spark, random.Random(0).sample(values, len(values)), "key bigint, value bigint"
    )
    with settings(spark, MANY_PARTITIONS):
        numbered = number_rows(df, [desc("value"), "key"], "place")
        summed = running_sum(df, ["key"], "value", "total")
    ordered = sorted(values, key=lambda row: (-row[1], row[0]))
    assert [key for _, key in collect_sorted(numbered, "place", "key")] == [
        key for key, _ in ordered
    ]
    assert collect_sorted(numbered, "place") == [
        (row_number,) for row_number in range(1, 2001)
    ]
    assert collect_sorted(summed, "key", "total") == list(
        enumerate(accumulate(v for _, v in values))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    facts = make_df(spark, [*make_skewed_facts(3), (1, None, 1)], schemas.FACT_RATING)
    counts = facts.filter("book_id <> 4").groupBy("book_id").count()
    salted = skew.KeySummary(counts, ["book_id"], "count").attach(facts, how)
    assert collect_sorted(salted) == collect_sorted(facts.join(counts, "book_id", how))


def test_salted_join_detects_and_salts_hot_keys(spark):
    facts = make_df(spark, make_skewed_facts(3), schemas.FACT_RATING)
    titles = make_df(
        spark, [(book, str(book)) for book in range(20)], "book_id long, title string"
    )
    salted = skew.salted_join(facts, titles, ["book_id"])
    assert "_salt" in get_physical_plan(salted)
    assert collect_sorted(salted) == collect_sorted(facts.join(titles, "book_id"))


def test_hot_key_is_split_across_salt_buckets(spark):
    facts = make_df(spark, [(user, 1, 5) for user in range(1000)], schemas.FACT_RATING)
    summary = skew.KeySummary(facts.groupBy("book_id").count(), ["book_id"], "count")
    assert (
        max(Counter(collect_sorted(summary.split(facts), *summary.join_keys)).values())
        < 30
    )


def test_tiled_join_matches_regular_join(spark):
    left_sizes = {1: 30, 2: 30, 3: 1, 4: 2, 5: 9}
    right_sizes = {1: 17, 2: 1, 3: 9, 4: 3, 6: 9}
    left, right = (
        make_df(
            spark,
            [(key, n) for key in sizes for n in range(sizes[key])],
            f"key int, {name} int",
        )
        for name, sizes in [("a", left_sizes), ("b", right_sizes)]
    )
    assert collect_sorted(skew.tiled_join(left, right, ["key"])) == collect_sorted(
        left.join(right, "key")
    )


@pytest.mark.parametrize(
    ("busy_users", "books_per_list"), [(0, 1000), (1, 12), (8, 12), (8, 3)]
)
def test_co_rated_pairs_are_exact(spark, monkeypatch, busy_users, books_per_list):
    monkeypatch.setattr(co_ratings, "BOOKS_PER_LIST", books_per_list)
    monkeypatch.setattr(co_ratings, "READERS_PER_TASK", 14)
    rows = make_skewed_facts(busy_users)
    products = defaultdict(list)
    for (user, book, rating), (other_user, other_book, other_rating) in permutations(
        rows, 2
    ):
        if user == other_user:
            products[book, other_book].append(rating * other_rating)
    expected = [
        (*pair, len(values), sum(values))
        for pair, values in products.items()
        if len(values) >= 5
    ]

    facts = make_df(spark, rows, schemas.FACT_RATING)
    reader_counts = facts.groupBy("book_id").agg(count("*").alias("readers"))
    pairs = co_ratings.co_rated_pairs(
        facts, skew.KeySummary(reader_counts, ["book_id"], "readers"), 5
    )

    assert len(expected) > 20
    assert collect_sorted(pairs) == sorted(expected)


def test_co_rated_pairs_are_exact_with_low_readers_per_row(spark, monkeypatch):
    monkeypatch.setattr(co_ratings, "READERS_PER_ROW", 10)
    test_co_rated_pairs_are_exact(spark, monkeypatch, busy_users=1, books_per_list=12)


def test_user_who_rated_every_book_does_not_cause_pair_explosion(spark):
    num_books = 100_000
    user_id = when(col("id") < num_books, -1).otherwise(col("id")).alias("user_id")
    facts = spark.range(5 * num_books).select(
        user_id,
        (col("id") % num_books).alias("book_id"),
        lit(3).cast("short").alias("rating"),
    )
    reader_counts = facts.groupBy("book_id").agg(count("*").alias("readers"))
    pairs = co_ratings.co_rated_pairs(
        facts, skew.KeySummary(reader_counts, ["book_id"], "readers"), 5
    )
    assert pairs.isEmpty()


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    star = [2**63 - 1, *range(200, 260)]
    cycle = [300, 301, 302, -(2**63)]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(cycle * 2, cycle[1:] + cycle),
        (999, 999),
    ]
    labels = components.connected_components(
        make_df(spark, edges, "node bigint, other bigint")
    )
    members = defaultdict(list)
    for node, component in collect_sorted(labels):
        members[component].append(node)
    assert sorted(members.values()) == sorted(map(sorted, [chain, star, cycle]))


@pytest.mark.parametrize("max_copied_ratings", [0, 100, 10**6])
def test_group_rating_aggregates_are_exact_with_and_without_anchors(
    spark, monkeypatch, max_copied_ratings
):
    monkeypatch.setattr(readers, "MAX_FAN_OUT", 1)
    monkeypatch.setattr(readers, "MAX_COPIED_RATINGS", max_copied_ratings)
    choice = random.Random(0).choice
    facts = make_skewed_facts(1)
    source_ids = [None, 99, *[0] * 9, *range(20)]
    members = [(choice([None, *range(25)]), choice(source_ids)) for _ in range(70)]
    expected = []
    for group in {group for group, _ in members}:
        books = [book for member_group, book in members if member_group == group]
        ratings = [
            (user, rating)
            for source_id in books
            for user, book, rating in facts
            if book == source_id
        ]
        max_by_user = dict(sorted(ratings))
        rating_sum = sum(rating for _, rating in ratings)
        expected.append(
            (
                group,
                len(books),
                len(ratings),
                rating_sum,
                len(max_by_user),
                sum(max_by_user.values()),
            )
        )

    actual = readers.aggregate_ratings_by_group(
        make_df(spark, facts, schemas.FACT_RATING),
        make_df(spark, members, "shelf int, source_book_id bigint"),
        ["shelf"],
    )

    assert collect_sorted(actual) == sort_rows(expected)
