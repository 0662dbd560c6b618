"""Load with foreign key enforcement: orphaned ratings are routed to a holding table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, isnull, lag, lit, when

from starshelf.operators.constraints import (
    ConstraintViolation,
    enforce_fact_constraints,
)
from starshelf.operators.skew import KeySummary
from starshelf.operators.upsert import upsert_books, upsert_ratings, get_valid_updates
from starshelf.plans.book_loads import validate_book_deliveries, load_book_deliveries
from starshelf.plans.deliveries import (
    Deliveries,
    LoadReport,
    is_merged,
    filter_by_deliveries,
)
from starshelf.plans.rating_loads import stage_ratings
from starshelf.schemas import RATING_COLUMNS, RATING_KEY
from starshelf.sizing import use_tasks_for_rows
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import DataFolder
from starshelf.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReferenceReport:
    """The result of a load with foreign key enforcement.

    ``moves`` counts the ratings ``released`` and ``newly_held`` by each catalogue delivery.
    ``rated`` has each rated id's ``held`` flag and the delivery that last moved it (``moved_by``).
    """

    book_load: LoadReport
    moves: DataFrame
    rated: KeySummary


def load_with_references(
    warehouse: Warehouse, rating_deliveries: DataFrame, book_deliveries: DataFrame
) -> ReferenceReport:
    """Load the ratings and then the catalogue, ensuring that every fact references a book.

    The catalogue is published last, so an interrupted run is safe to retry.
    """
    accepted = materialize(
        validate_book_deliveries(Deliveries(book_deliveries)).filter(is_merged())
    )
    delivered = filter_by_deliveries(book_deliveries, accepted).withColumnRenamed(
        "id", "source_book_id"
    )
    # A late-arriving delivery must not overwrite a source id set by a newer one.
    versions = warehouse.dated_books.read().select("book_id", "updated_by").dropna()
    is_current = isnull("updated_by") | (col("load_no") >= col("updated_by"))
    delivered = (
        delivered.join(versions, "book_id", "left")
        .filter(is_current)
        .drop("updated_by")
    )
    books = warehouse.books.read()
    facts = warehouse.facts.read()
    held = warehouse.holding.read()
    changes = materialize(find_reference_changes(books, delivered))

    stage_ratings(warehouse, rating_deliveries)
    existing = facts.unionByName(held.join(facts, RATING_KEY, "left_anti"))
    staged = warehouse.ratings_staging.read()
    final_state = changes.groupBy("book_id").agg(
        (count("*") % 2 == 0).alias("held"), F.max("load_no").alias("moved_by")
    )
    buckets = warehouse.facts.buckets_for(
        staged.unionByName(held, allowMissingColumns=True)
    )
    with use_tasks_for_rows(
        warehouse.spark, facts.count() + held.count() + staged.count()
    ):
        ratings = materialize(upsert_ratings(existing, get_valid_updates(staged)))
        rating_counts = (
            ratings.groupBy("book_id").count().join(final_state, "book_id", "left")
        )
        rated_books = KeySummary(
            rating_counts.fillna(True, "held"), ["book_id"], "count"
        )
        _publish(
            warehouse,
            rated_books.attach(ratings),
            upsert_books(books, delivered),
            buckets,
        )

    def count_moved(is_known: bool):
        return F.sum(when(col("is_known") == is_known, col("count")))

    totals = changes.join(rated_books.rows, "book_id").groupBy("load_no")
    totals = totals.agg(
        count_moved(True).alias("released"), count_moved(False).alias("newly_held")
    )
    moves = accepted.select("load_no").join(totals, "load_no", "left").fillna(0)
    moves = warehouse.save_result("reference_moves", moves)
    logger.info(
        "Released and newly held ratings are counted under %s/results",
        warehouse.location,
    )
    book_load = load_book_deliveries(warehouse, Deliveries(book_deliveries))
    return ReferenceReport(book_load, moves, rated_books)


def find_reference_changes(books: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return each ``load_no`` at which a source id enters or leaves the catalogue.

    The id is returned as ``book_id``. Ids of stored books start as known, with a null ``load_no``.
    """
    history = books.select("book_id", "source_book_id").unionByName(
        delivered.select("book_id", "source_book_id", "load_no"),
        allowMissingColumns=True,
    )
    window = Window.partitionBy("book_id").orderBy(asc_nulls_first("load_no"))
    history = history.withColumn("given_up", lag("source_book_id").over(window))
    deltas = history.selectExpr(
        "load_no", "stack(2, source_book_id, 1, given_up, -1) AS (book_id, n)"
    )
    net_deltas = (
        deltas.dropna(subset="book_id")
        .groupBy("book_id", "load_no")
        .agg(F.sum("n").alias("n"))
    )
    running_counts = net_deltas.withColumn("books", F.sum("n").over(window))
    is_known = col("books") > 0
    was_known = col("books") > col("n")
    return running_counts.filter(is_known != was_known).select(
        "book_id", "load_no", is_known.alias("is_known")
    )


def enforce_book_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch warehouse, holding back orphaned ratings; return the facts and held rows."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.trial(spark, data.books, data.facts)
    rated_books = load_with_references(
        warehouse, data.rating_deliveries, data.book_deliveries
    ).rated
    facts = warehouse.facts.read().withColumn("held", lit(False))
    all_ratings = facts.unionByName(
        warehouse.holding.read().withColumn("held", lit(True))
    )
    # Use a shuffle hash join, built on the one-row-per-book side, to avoid sorting all ratings.
    moved_by = rated_books.replicate(
        rated_books.rows.select("book_id", "moved_by")
    ).hint("shuffle_hash")
    all_ratings = rated_books.split(all_ratings).join(moved_by, rated_books.join_keys)
    return all_ratings.select(*RATING_COLUMNS, "held", "moved_by")


def _publish(
    warehouse: Warehouse, ratings: DataFrame, books: DataFrame, buckets: int
) -> None:
    # Keep released ratings in holding until the facts are published, so a failure loses no data.
    held = ratings.filter("held").select(*RATING_COLUMNS)
    released = warehouse.holding.read().join(held, RATING_KEY, "left_anti")
    warehouse.holding.replace(held.unionByName(released))

    facts = ratings.filter(~col("held")).repartition(buckets, *RATING_KEY)
    with warehouse.facts.proposing(facts, buckets) as candidate:
        enforce_fact_constraints(candidate)
        known_ids = books.select(col("source_book_id").alias("book_id")).distinct()
        if (
            not candidate.groupBy("book_id")
            .count()
            .join(known_ids, "book_id", "left_anti")
            .isEmpty()
        ):
            raise ConstraintViolation(
                "The new fact table has ratings of unknown books."
            )
    warehouse.holding.replace(held)
    warehouse.update_indexes()
