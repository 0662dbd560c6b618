"""Recommend books with item-based collaborative filtering on co-occurrence counts.

A user's candidates are the books that share enough readers with a book they have read, so no user
is scored against the whole catalogue. Remaining slots are backfilled with popular books.

Each user's history and its book pairs are collected into one row and ranked with array functions,
which avoids shuffling individual candidates. Users whose arrays would be too large fall back to an
equivalent ranking with one row per candidate, which spreads the work over many tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    arrays_zip,
    asc,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starshelf.functions.columns import coalesce_zero
from starshelf.functions.lists import make_entry, totals_by_key
from starshelf.functions.validity import is_liked
from starshelf.models.evaluation import (
    Evaluation,
    train_test_split,
    tune_hyperparameters,
    validation_split,
)
from starshelf.operators.co_ratings import PAIR, co_rated_pairs, join_book_stats
from starshelf.operators.ranking import number_rows, top_per_group
from starshelf.operators.skew import KeySummary, broadcast_if_small
from starshelf.schemas import RATING_KEY
from starshelf.sizing import use_tasks_for_rows
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import DataFolder

# Minimum support for a pair. It also stops a book's four most active users from generating pairs.
MIN_COMMON_READERS = 5
# Hyperparameter search space for ``Recommender.recommend``, tuned on a validation split.
CHOICES = {
    "power": [1, 2],
    "min_confidence": [0.1, 0.2, 0.05],
    "prior_readers": [1, 10],
    "min_common": [MIN_COMMON_READERS, 2 * MIN_COMMON_READERS],
}
RANKS_PER_ROW = 10_000
# Broadcast the top ranks because every user joins to them. Few users need the rest.
BROADCAST_RANKS = 100_000
# Users with more books, or with a book that has more pairs, use the row-based fallback.
BOOKS_PER_SHELF = 1_000
TIES_PER_BOOK = 500

# Scale weights to integers so that their sums do not depend on the order of addition.
_WEIGHT_SCALE = 10**9

# Maps a book pair to its weight, or to null if the pair yields no candidate.
WeightFn = Callable[[Column], Column]


@dataclass(frozen=True)
class _FallbackUsers:
    """Users on the row-based fallback path, with one row per read book and per backfill book."""

    ids: DataFrame
    read: DataFrame
    most_read: DataFrame


class Recommender:
    """Ranks unread books for every user who has at least ``min_ratings`` ratings in ``facts``.

    ``audience`` limits recommendations to its ``user_id`` values; training still uses all ratings.
    ``pairs`` optionally supplies the precomputed ``co_rated_pairs`` of ``facts``.
    """

    def __init__(
        self,
        facts: DataFrame,
        k: int = 10,
        min_ratings: int = 5,
        audience: DataFrame | None = None,
        pairs: DataFrame | None = None,
    ):
        self._facts = facts
        self._k = k
        self._counted_pairs = pairs
        book_stats = facts.groupBy("book_id").agg(
            count("*").alias("readers"), count_if(is_liked()).alias("fans")
        )
        self._books = KeySummary(book_stats, ["book_id"], "readers")
        active_users = (
            facts.groupBy("user_id").count().filter(col("count") >= min_ratings)
        )
        if audience is not None:
            active_users = active_users.join(
                audience.select("user_id").distinct(), "user_id", "left_semi"
            )
        self._users = KeySummary(active_users, ["user_id"], "count")
        is_heavy_user = col("count") > BOOKS_PER_SHELF
        self._busy = self._users.rows.filter(is_heavy_user)
        by_user = self._users.join(
            facts, self._users.rows.filter(~is_heavy_user)
        ).groupBy("user_id")
        self._lists = materialize(by_user.agg(collect_list("book_id").alias("read")))

    @cached_property
    def most_read(self) -> DataFrame:
        """``user_id``, ``place`` and ``book_id`` of each user's ``k`` most popular unread books."""
        top_books = _explode_ranked_picks(self._lists, self._fillers)
        fallback = self._unshelved(self._busy)
        return (
            top_books if fallback is None else top_books.unionByName(fallback.most_read)
        )

    def recommend(
        self, power: float, min_confidence: float, prior_readers: float, min_common: int
    ) -> DataFrame:
        """Return ``user_id``, ``place`` and ``book_id`` for each user's top ``k`` unread books.

        Book A yields candidate B if they share at least ``min_common`` readers and the confidence
        (the fraction of A's readers who read B) is at least ``min_confidence``. The weight is the
        confidence raised to ``power``, times B's like rate. A higher power favours one strong
        association, such as a series, over many weak ones. Both rates are smoothed with
        ``prior_readers`` extra readers, half of whom count as liking the book.
        """
        pair = struct(*self._pairs.columns)
        weight = self._weight(pair, power, min_confidence, prior_readers, min_common)
        pairs = self._pairs.select(*PAIR, weight.alias("weight")).dropna(
            subset="weight"
        )
        user_arrays, fallback = self._shelve(pairs)
        weight_fn = itemgetter("weight")
        top_books = _explode_ranked_picks(user_arrays, self._best_on_shelf(weight_fn))
        return (
            top_books
            if fallback is None
            else top_books.unionByName(self._best_for(fallback, pairs, weight_fn))
        )

    def hit_counter(
        self, liked: DataFrame, confidence_floor: float
    ) -> Callable[..., int]:
        """Return a function that counts hits in ``liked`` for given ``recommend`` parameters.

        The per-user arrays are materialized once and reused, so every call's ``min_confidence``
        must be at least ``confidence_floor``.
        """
        pairs = self._pairs.filter(
            col("common_readers") / col("readers") >= confidence_floor
        )
        user_arrays, fallback = self._shelve(pairs)
        non_fallback_likes = (
            liked
            if fallback is None
            else liked.join(fallback.ids, "user_id", "left_anti")
        )
        likes_by_user = non_fallback_likes.groupBy("user_id").agg(
            collect_list("book_id").alias("liked")
        )
        user_arrays = materialize(user_arrays.join(likes_by_user, "user_id"))

        def count_hits(**params: float) -> int:
            if params["min_confidence"] < confidence_floor:
                raise ValueError(
                    f"The shelves hold no ties weaker than {confidence_floor}."
                )
            weight_fn = partial(self._weight, **params)
            user_hits = size(array_intersect(self._best_on_shelf(weight_fn), "liked"))
            (total_hits,) = (
                user_arrays.select(user_hits.alias("hits"))
                .agg(coalesce_zero(F.sum("hits")))
                .first()
            )
            if fallback is not None:
                total_hits += _count_hits(
                    self._best_for(fallback, pairs, weight_fn), liked
                )
            return total_hits

        return count_hits

    @cached_property
    def _pairs(self) -> DataFrame:
        """Co-occurrence counts with book stats, materialized once for all hyperparameters."""
        pairs = self._counted_pairs
        if pairs is None:
            pairs = co_rated_pairs(self._facts, self._books, MIN_COMMON_READERS)
        return materialize(
            join_book_stats(pairs.select(*PAIR, "common_readers"), self._books)
        )

    @cached_property
    def _fillers(self) -> Column:
        """The backfill: the ``k`` most popular books that are not in the ``read`` array."""
        top_books = self._books.rows.orderBy(*_popularity_sort_order()).take(
            BOOKS_PER_SHELF + self._k
        )
        popular_ids = lit([book.book_id for book in top_books]).cast("array<bigint>")
        unread = array_except(F.slice(popular_ids, 1, size("read") + self._k), "read")
        return F.slice(unread, 1, self._k)

    def _weight(
        self,
        pair: Column,
        power: float,
        min_confidence: float,
        prior_readers: float,
        min_common: int,
    ) -> Column:
        confidence = pair["common_readers"] / (pair["readers"] + prior_readers)
        like_rate = (pair["other_fans"] + prior_readers / 2) / (
            pair["other_readers"] + prior_readers
        )
        is_candidate = (confidence >= min_confidence) & (
            pair["common_readers"] >= min_common
        )
        return when(
            is_candidate, ceil(confidence**power * like_rate * _WEIGHT_SCALE) + self._k
        )

    def _shelve(self, pairs: DataFrame) -> tuple[DataFrame, _FallbackUsers | None]:
        """Return per-user ``read``, ``ties`` and ``fillers`` arrays, and any fallback users."""
        history = self._lists.select("user_id", explode("read").alias("book_id"))
        fallback_users = self._busy
        high_fanout_books = materialize(
            pairs.groupBy("book_id").count().filter(col("count") > TIES_PER_BOOK)
        )
        if not high_fanout_books.isEmpty():
            readers = (
                self._books.join(history, high_fanout_books, "left_semi")
                .select("user_id")
                .distinct()
            )
            fallback_users = materialize(
                fallback_users.union(self._users.rows.join(readers, "user_id"))
            )
            history = history.join(fallback_users, "user_id", "left_anti")
            pairs = self._books.join(pairs, high_fanout_books, "left_anti")
        # One array per column shuffles far fewer bytes than an array of structs.
        pair_cols = pairs.drop("book_id").columns
        pairs_by_book = (
            pairs.groupBy("book_id")
            .agg(collect_list(struct(*pair_cols)).alias("ties"))
            .select("book_id", *(col("ties")[name].alias(name) for name in pair_cols))
        )
        user_arrays = (
            self._books.join(history, pairs_by_book, "left")
            .repartition("user_id")
            .groupBy("user_id")
            .agg(
                collect_list("book_id").alias("read"),
                flatten(collect_list(arrays_zip(*pair_cols))).alias("ties"),
            )
        )
        return user_arrays.withColumn("fillers", self._fillers), self._unshelved(
            fallback_users
        )

    def _best_on_shelf(self, weight_fn: WeightFn) -> Column:
        weighted = transform(
            "ties", lambda pair: make_entry(pair["other_book_id"], weight_fn(pair))
        )
        candidates = F.filter(weighted, lambda entry: entry["value"].isNotNull())
        backfill = transform(
            "fillers", lambda book, index: make_entry(book, self._k - 1 - index)
        )
        sort_keys = transform(
            totals_by_key(concat(candidates, backfill)),
            lambda book: struct(
                (-book["total"]).alias("behind"), book["key"].alias("book_id")
            ),
        )
        return F.slice(
            array_except(sort_array(sort_keys)["book_id"], "read"), 1, self._k
        )

    def _best_for(
        self, users: _FallbackUsers, pairs: DataFrame, weight_fn: WeightFn
    ) -> DataFrame:
        weighted_pairs = pairs.select(
            *PAIR, weight_fn(struct(*pairs.columns)).alias("weight")
        )
        candidates = self._books.join(
            users.read, weighted_pairs.dropna(subset="weight")
        ).select("user_id", col("other_book_id").alias("book_id"), "weight")
        # Backfill weights are below k, so any co-occurrence candidate outranks them all.
        backfill = users.most_read.select(
            *RATING_KEY, (self._k - col("place")).alias("weight")
        )
        return self._best_unread(candidates.unionByName(backfill), users.read)

    def _unshelved(self, users: DataFrame) -> _FallbackUsers | None:
        if users.isEmpty():
            return None
        user_ids = broadcast_if_small(users.select("user_id"))
        history = materialize(
            self._facts.join(user_ids, "user_id", "left_semi").select(*RATING_KEY)
        )
        return _FallbackUsers(
            user_ids, history, materialize(self._most_read(users, history))
        )

    def _most_read(self, users: DataFrame, history: DataFrame) -> DataFrame:
        """Return each user's ``k`` most popular unread books.

        For a user who has read n books, only the top n + k need to be checked.
        """
        ranked = number_rows(self._books.rows, _popularity_sort_order(), "rank")
        max_rank = col("count") + self._k
        chunk_start = explode(
            sequence(lit(1).cast("long"), max_rank, lit(RANKS_PER_ROW))
        )
        chunk_end = least(col("first") + RANKS_PER_ROW - 1, max_rank)
        user_ranks = (
            users.withColumn("first", chunk_start)
            .repartition("user_id", "first")
            .select("user_id", explode(sequence("first", chunk_end)).alias("rank"))
        )
        ranked = materialize(ranked.select("rank", "book_id"))
        is_top_rank = col("rank") <= BROADCAST_RANKS
        top_candidates = user_ranks.join(broadcast(ranked.filter(is_top_rank)), "rank")
        candidates = top_candidates.unionByName(
            user_ranks.join(ranked.filter(~is_top_rank), "rank")
        )
        weight = (-col("rank")).alias("weight")
        return self._best_unread(candidates.select(*RATING_KEY, weight), history)

    def _best_unread(self, candidates: DataFrame, history: DataFrame) -> DataFrame:
        # Union in the read books with a null weight to avoid the extra shuffle of an anti join.
        unread = (
            candidates.unionByName(history, allowMissingColumns=True)
            .groupBy(*RATING_KEY)
            .agg(
                F.sum("weight").alias("weight"),
                bool_or(isnull("weight")).alias("is_read"),
            )
            .filter(~col("is_read"))
        )
        sort_order = [desc("weight"), asc("book_id")]
        top_books = top_per_group(unread, ["user_id"], sort_order, self._k)
        return top_books.select("user_id", "place", "book_id")


def evaluate_recommender(facts: DataFrame) -> Evaluation:
    """Tune and train on 80% of the ratings, then count hits on liked books in the held-out 20%."""
    train, test = train_test_split(facts, *RATING_KEY)
    tuning_train, validation = validation_split(train, *RATING_KEY)
    test_likes = test.filter(is_liked())
    validation_likes = validation.filter(is_liked())
    with use_tasks_for_rows(facts.sparkSession, facts.count()):
        tuning_pairs, train_pairs = _co_rated_pairs_for_split(tuning_train, validation)
        # Only users with a liked book in the validation set can have a hit, so tune on those users.
        tuning_model = Recommender(
            tuning_train, audience=validation_likes, pairs=tuning_pairs
        )
        recommender = Recommender(train, pairs=train_pairs)
        best_params = tune_hyperparameters(
            CHOICES,
            tuning_model.hit_counter(validation_likes, min(CHOICES["min_confidence"])),
        )
        recommendations = materialize(recommender.recommend(**best_params))
        hits = [
            _count_hits(df, test_likes)
            for df in (recommendations, recommender.most_read)
        ]
    return Evaluation(recommendations, "hits", *hits)


def recommend_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unread books per active user and log hits against a popularity baseline."""
    return evaluate_recommender(DataFolder(spark, data_dir).facts).reported()


def _co_rated_pairs_for_split(
    train: DataFrame, validation: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the co-rated pairs of ``train`` and of both splits combined, counting only once."""
    # With a 0/1 indicator as the rating, a pair's sum of products is its common readers in ``train``.
    tagged = train.withColumn("rating", lit(1).cast("byte")).unionByName(
        validation.withColumn("rating", lit(0).cast("byte"))
    )
    reader_counts = tagged.groupBy("book_id").agg(count("*").alias("readers"))
    books = KeySummary(reader_counts, ["book_id"], "readers")
    pairs = materialize(co_rated_pairs(tagged, books, MIN_COMMON_READERS))
    train_pairs = pairs.select(*PAIR, col("rating_products").alias("common_readers"))
    return train_pairs.filter(col("common_readers") >= MIN_COMMON_READERS), pairs


def _popularity_sort_order() -> list[Column]:
    return [desc("readers"), asc("book_id")]


def _explode_ranked_picks(users: DataFrame, ranked_books: Column) -> DataFrame:
    exploded = users.select(
        "user_id", posexplode(ranked_books).alias("index", "book_id")
    )
    return exploded.select("user_id", (col("index") + 1).alias("place"), "book_id")


def _count_hits(recommendations: DataFrame, liked: DataFrame) -> int:
    return recommendations.join(liked, RATING_KEY, "left_semi").count()
