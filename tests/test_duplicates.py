"""Test duplicate detection against brute force. Titles, misspellings and authors are synthetic."""

import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import base64, col, concat, lit, sha1, substring, unhex

from starshelf import schemas
from starshelf.operators import edit_distance, skew
from starshelf.quality.duplicates import (
    edition_clusters,
    near_duplicate_books,
    find_near_duplicates,
)
from starshelf.sources.tables import DataFolder
from tests.support import make_df, find_connected_components, collect_sorted


def bounded_edit_distance(a: str, b: str, limit: int) -> int:
    """Return the edit distance if it is at most ``limit``, otherwise some value above ``limit``."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or limit == 0:
        return max(len(a), len(b))
    suffix_pairs = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return 1 + min(bounded_edit_distance(x, y, limit - 1) for x, y in suffix_pairs)


def find_near_duplicates_brute_force(books, max_edits=2):
    def normalize(text):
        return re.sub(" +", " ", (text or "").lower()).strip(" ")

    rows = collect_sorted(books, "book_id", "authors", "title")
    normalized = [
        (id_, normalize((authors or "").split(",")[0]), normalize(title))
        for id_, authors, title in rows
    ]
    return [
        (id_, other_id, distance)
        for (id_, author, title), (other_id, other_author, other_title) in combinations(
            normalized, 2
        )
        if author and title and other_title and author == other_author
        if (distance := bounded_edit_distance(title, other_title, max_edits))
        <= max_edits
    ]


def make_misspelled_titles():
    rng = random.Random(0)
    titles = [
        "".join(chars) for size in range(1, 5) for chars in product("a😀", repeat=size)
    ]
    for original in [
        "ΟΔΟΣ İ  Straße",
        "collected works, volume 12",
        "abababab",
        "long " * 12,
    ]:
        for _ in range(25):
            title = original
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(title) + 1)
                inserted = rng.choice(["", "a", "É", "😀"])
                num_removed = rng.randrange(2)
                title = title[:pos] + inserted + title[pos + num_removed :]
            titles.append(title)
    return [*titles, *[f"ab{x}{y}{z}" for x, y, z in product("cdef", repeat=3)]]


def test_near_duplicates_match_brute_force(spark, data_dir):
    expected = find_near_duplicates_brute_force(DataFolder(spark, data_dir).books)
    assert collect_sorted(near_duplicate_books(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("max_edits", "min_crowd"), [(2, 1000), (2, 1), (1, 1), (3, 1)]
)
def test_finds_each_near_duplicate_pair_once(spark, monkeypatch, max_edits, min_crowd):
    monkeypatch.setattr(edit_distance, "MIN_CROWD", min_crowd)
    monkeypatch.setattr(skew, "ROWS_PER_TILE", 5)
    choice = random.Random(1).choice
    rows = [
        {
            "book_id": -i,
            "title": title,
            "authors": choice(["A  B", " a b, C", "a b", "c"]),
        }
        for i, title in enumerate(make_misspelled_titles())
    ]
    books = make_df(spark, rows, schemas.BOOKS)
    assert collect_sorted(
        find_near_duplicates(books, max_edits)
    ) == find_near_duplicates_brute_force(books, max_edits)


def test_long_titles_are_compared_without_truncation(spark):
    rows = [
        {"book_id": i, "authors": "a", "title": "x" * 9000 + suffix}
        for i, suffix in enumerate(["abc", "abd", "efg"])
    ]
    assert collect_sorted(
        find_near_duplicates(make_df(spark, rows, schemas.BOOKS))
    ) == [(0, 1, 1)]


def test_avoids_all_pairs_comparison_for_many_titles_with_common_prefix(spark):
    title = concat(lit("volume "), substring(base64(unhex(sha1(F.hex("id")))), 1, 11))
    books = spark.range(30_000).select(
        col("id").alias("book_id"), lit("a").alias("authors"), title.alias("title")
    )
    assert find_near_duplicates(books).isEmpty()


def test_edition_clusters_match_connected_components(spark, data_dir):
    books = DataFolder(spark, data_dir).books.collect()
    edges = [
        (a.book_id, b.book_id)
        for a, b in product(books, repeat=2)
        if a is b
        or a.best_book_id == b.book_id
        or (a.work_id is not None and a.work_id == b.work_id)
        or (a.isbn and a.isbn == b.isbn)
    ]
    expected = [
        (book_id, min(ids), len(ids))
        for ids in find_connected_components(edges)
        for book_id in ids
    ]
    assert collect_sorted(edition_clusters(spark, data_dir)) == sorted(expected)
