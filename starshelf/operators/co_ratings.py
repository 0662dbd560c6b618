"""Exact co-occurrence counts for book pairs with a minimum number of common readers.

This is a sparse matrix product, designed to avoid skew from both popular books and heavy (highly
active) users:

* Books with too few readers are filtered out first.
* Each pair is aggregated under its less popular book. Readers' arrays of more popular books are
  shuffled to that key instead of individual pairs, so the most popular book receives nothing.
* Most pairs involve long-tail books and occur once. They are counted and pruned with array
  functions in one row per book, so they never fill a hash table.
* A pair with at least ``m`` common readers still has one after each book defers ``m - 1`` readers.
  Each book defers its heaviest users, whose ratings are only looked up for candidate pairs
  generated by other readers. A user who rated everything therefore generates no candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    array_union,
    asc,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from starshelf.functions.columns import coalesce_zero, sums
from starshelf.functions.lists import make_entry, totals_by_key
from starshelf.operators.ranking import top_per_group
from starshelf.operators.skew import KeySummary
from starshelf.schemas import RATING_COLUMNS, RATING_KEY
from starshelf.sources.scratch import materialize

# Users with more books than this are heavy users: their ratings are deferred or split into chunks.
BOOKS_PER_LIST = 1_000
# Books with more readers than this are hot keys, too large to aggregate in one task.
READERS_PER_TASK = 20_000
# Books with at most this many readers have their pairs aggregated within one row.
READERS_PER_ROW = 1_000

PAIR = ["book_id", "other_book_id"]


def co_rated_pairs(facts: DataFrame, books: KeySummary, min_common: int) -> DataFrame:
    """Return both directions of each book pair with at least ``min_common`` common readers.

    ``books`` has the number of ``readers`` per ``book_id``. The result has ``common_readers`` and
    ``rating_products``, the dot product of the two books' ratings over those readers.
    """
    eligible = books.rows.filter(col("readers") >= min_common).select(
        "book_id", "readers"
    )
    ratings = books.join(facts.select(*RATING_COLUMNS), eligible)
    activity = facts.groupBy("user_id").agg(count("*").alias("activity"))
    heavy_users = KeySummary(
        activity.filter(col("activity") > BOOKS_PER_LIST), ["user_id"], "activity"
    )
    if heavy_users.is_empty:
        unchunked = ratings.withColumns({"chunks": lit(1), "set_aside": lit(0)})
        pairs = _count_pairs(unchunked, min_common)
    else:
        pairs = _count_pairs_with_heavy_users(ratings, heavy_users, min_common)
    return pairs.filter(col("common_readers") >= min_common).select(
        inline(_both_directions()), "common_readers", "rating_products"
    )


def join_book_stats(pairs: DataFrame, books: KeySummary) -> DataFrame:
    """Join ``books`` to both sides of each pair, prefixing the second's columns with ``other_``.

    A popular book appears in a large share of all pairs, so both joins are salted.
    """
    rename_map = {name: f"other_{name}" for name in books.rows.columns}
    keyed_by_other = pairs.withColumnRenamed("book_id", "own").withColumnRenamed(
        "other_book_id", "book_id"
    )
    with_other_stats = books.attach(keyed_by_other).withColumnsRenamed(rename_map)
    return books.attach(with_other_stats.withColumnRenamed("own", "book_id"))


def _count_pairs_with_heavy_users(
    ratings: DataFrame, heavy_users: KeySummary, min_common: int
) -> DataFrame:
    ratings = materialize(heavy_users.attach(ratings, "left"))
    heavy_user_ratings = ratings.filter(isnotnull("activity"))
    activity_order = [desc("activity"), asc("user_id")]
    deferred_users = KeySummary(
        top_per_group(heavy_user_ratings, ["book_id"], activity_order, min_common - 1)
        .groupBy("book_id")
        .agg(collect_list("user_id").alias("aside"), F.max("readers").alias("size")),
        ["book_id"],
        "size",
    )
    non_deferred_ratings = materialize(
        deferred_users.attach(ratings, "left")
        .filter(isnull("aside") | ~array_contains("aside", col("user_id")))
        .select(
            *RATING_COLUMNS,
            "readers",
            greatest(ceil(col("activity") / BOOKS_PER_LIST), lit(1)).alias("chunks"),
            coalesce_zero(array_size("aside")).alias("set_aside"),
        )
    )
    candidates = materialize(_count_pairs(non_deferred_ratings, min_common))
    other_deferred_users = deferred_users.rows.select("book_id", "aside").toDF(
        "other_book_id", "other_aside"
    )
    other_ratings = heavy_user_ratings.select(
        "user_id",
        col("book_id").alias("other_book_id"),
        col("rating").alias("other_rating"),
    )
    deferred_counts = (
        candidates.join(deferred_users.rows, "book_id")
        .join(other_deferred_users, "other_book_id")
        .select(*PAIR, explode(array_union("aside", "other_aside")).alias("user_id"))
        .join(heavy_user_ratings, RATING_KEY)
        .join(other_ratings, ["user_id", "other_book_id"])
        .select(
            *PAIR,
            lit(1).alias("common_readers"),
            (col("rating") * col("other_rating")).alias("rating_products"),
        )
    )
    return (
        candidates.drop("set_aside")
        .unionByName(deferred_counts)
        .groupBy(*PAIR)
        .agg(*sums("common_readers", "rating_products"))
    )


def _count_pairs(ratings: DataFrame, min_common: int) -> DataFrame:
    # A pair cannot gain more readers later than either of its books has deferred.
    min_count = min_common - col("set_aside")
    # Popular books only pair with other popular books. Pre-aggregate those few pairs map-side.
    is_popular = col("readers") > READERS_PER_TASK
    is_long_tail = col("readers") <= min(READERS_PER_ROW, READERS_PER_TASK)
    long_tail = (
        _build_partner_lists(ratings).filter(is_long_tail).repartition("book_id")
    )
    mid_tier = (
        _build_partner_lists(ratings.filter(~is_long_tail))
        .filter(~is_popular)
        .repartition("book_id")
    )
    pair_counts = _aggregate_pairs(mid_tier).unionByName(
        _aggregate_pairs(_build_partner_lists(ratings.filter(is_popular)))
    )
    candidates = pair_counts.filter(col("common_readers") >= min_count)
    return candidates.unionByName(_aggregate_pairs_in_arrays(long_tail, min_count))


def _build_partner_lists(ratings: DataFrame) -> DataFrame:
    """For each rating, collect the same user's more popular books into arrays of bounded size."""
    entry = struct("readers", "book_id", "rating", "set_aside")
    chunk_id = pmod(xxhash64("book_id"), col("chunks"))

    def collect_chunks(df: DataFrame) -> DataFrame:
        entries = sort_array(collect_list(entry)).alias("entries")
        partitioned = df.withColumn("chunk", chunk_id).repartition("user_id", "chunk")
        return partitioned.groupBy("user_id", "chunks", "chunk").agg(entries)

    following_entries = F.slice("entries", col("index") + 2, size("entries"))
    within_chunk = (
        collect_chunks(ratings)
        .select("entries", posexplode("entries").alias("index", "own"))
        .select("own.*", following_entries.alias("partners"))
    )
    chunked = collect_chunks(ratings.filter(col("chunks") > 1))
    other_chunks = chunked.select(
        "user_id", col("chunk").alias("other"), col("entries").alias("others")
    )
    cross_chunk = (
        chunked.withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
        .filter(col("other") != col("chunk"))
        .join(other_chunks, ["user_id", "other"])
        .select("others", explode("entries").alias("own"))
        .select(
            "own.*",
            F.filter("others", lambda other: other > col("own")).alias("partners"),
        )
    )
    return within_chunk.unionByName(cross_chunk).select(
        "readers",
        "book_id",
        "rating",
        "set_aside",
        col("partners.book_id").alias("partner_ids"),
        col("partners.rating").alias("partner_ratings"),
    )


def _aggregate_pairs(partner_lists: DataFrame) -> DataFrame:
    product = col("rating") * get("partner_ratings", "index")
    return (
        partner_lists.select(
            "*", posexplode("partner_ids").alias("index", "other_book_id")
        )
        .groupBy(*PAIR)
        .agg(
            count("*").alias("common_readers"),
            F.sum(product).alias("rating_products"),
            F.max("set_aside").alias("set_aside"),
        )
    )


def _aggregate_pairs_in_arrays(
    partner_lists: DataFrame, min_count: Column
) -> DataFrame:
    products = zip_with(
        "partner_ids",
        "partner_ratings",
        lambda book_id, rating: make_entry(book_id, col("rating") * rating),
    )
    return (
        partner_lists.groupBy("book_id", "set_aside")
        .agg(flatten(collect_list(products)).alias("products"))
        .select(
            "book_id", "set_aside", inline(totals_by_key(col("products"), min_count))
        )
        .toDF(
            "book_id", "set_aside", "other_book_id", "common_readers", "rating_products"
        )
    )


def _both_directions() -> Column:
    swapped = struct(col(PAIR[1]).alias(PAIR[0]), col(PAIR[0]).alias(PAIR[1]))
    return array(struct(*PAIR), swapped)
