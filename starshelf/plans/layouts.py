"""Reports served from copies of the fact table clustered by book and by user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from starshelf.functions.validity import is_valid
from starshelf.operators.totals import compute_book_totals, join_book_totals
from starshelf.plans.rating_loads import resume_rating_deliveries
from starshelf.reports.leaderboards import get_most_active_users
from starshelf.sources.clustered import ClusteredFacts
from starshelf.sources.scratch import new_scratch_path
from starshelf.sources.tables import DataFolder
from starshelf.sources.warehouse import Warehouse


def get_most_active_user_ratings(by_user: ClusteredFacts, k: int = 10) -> DataFrame:
    """Look up all ratings of the ``k`` most active users."""
    users = get_most_active_users(by_user.read(), k).take(k)
    return by_user.lookup([user.user_id for user in users])


def cluster_facts_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the facts by book and compute each catalogued book's rating totals from that copy."""
    data = DataFolder(spark, data_dir)
    by_book = ClusteredFacts(spark, new_scratch_path(spark, "facts_by_book"), "book_id")
    by_book.write(data.facts)
    return join_book_totals(data.books, compute_book_totals(by_book.read())).select(
        "book_id", "source_book_id", "ratings_count", "rating_sum"
    )


def cluster_facts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the facts by user and look up the ten most active users' ratings in that copy."""
    by_user = ClusteredFacts(spark, new_scratch_path(spark, "facts_by_user"), "user_id")
    by_user.write(DataFolder(spark, data_dir).facts)
    return get_most_active_user_ratings(by_user)


def warehouse_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an indexed scratch warehouse, then look up the latest delivery's top books and users."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.trial(spark, facts=data.facts)
    deliveries = data.rating_deliveries
    warehouse.create_indexes()
    resume_rating_deliveries(warehouse, deliveries)
    (latest_load_no,) = deliveries.agg(F.max("load_no")).first()
    latest = deliveries.filter(is_valid() & (col("load_no") == lit(latest_load_no)))

    def lookup_top_keys(entity: str) -> DataFrame:
        key = f"{entity}_id"
        top_keys = latest.groupBy(key).count().orderBy(desc("count"), key).take(10)
        ratings = warehouse.lookup(key, [row[key] for row in top_keys])
        return ratings.select(lit(entity).alias("lookup"), "*")

    return lookup_top_keys("book").unionByName(lookup_top_keys("user"))
