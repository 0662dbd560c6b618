"""PageRank and connected components on the bipartite user-book rating graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starshelf.functions.columns import coalesce_zero
from starshelf.functions.validity import is_liked
from starshelf.operators.bipartite import rating_graph
from starshelf.operators.components import connected_components
from starshelf.operators.skew import KeySummary
from starshelf.operators.totals import compute_book_totals
from starshelf.schemas import RATING_KEY
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import DataFolder

_CHECKPOINT_INTERVAL = 5


def page_rank(
    facts: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each book's degree (``fans``) and PageRank ``score`` over four- and five-star ratings.

    All nodes start at 1 and update synchronously. Book scores depend only on the previous
    iteration's user scores and vice versa, so each iteration computes just one side of the graph.
    """
    likes = facts.filter(is_liked()).select(*RATING_KEY)
    source_cols = [
        RATING_KEY[(iterations - step + 1) % 2] for step in range(iterations + 1)
    ]
    with rating_graph(likes) as graph:
        nodes = graph.nodes(source_cols[0]).withColumn("score", lit(1.0))
        for step, source_col in enumerate(source_cols[:-1], start=1):
            contributions = graph.send(source_col, nodes, col("score") / col("degree"))
            nodes = contributions.withColumn(
                "score", 1 - damping + damping * col("total")
            )
            if step % _CHECKPOINT_INTERVAL == 0 or step == iterations:
                nodes = materialize(nodes.drop("total"))
    return nodes.select("book_id", col("degree").alias("fans"), "score")


def summarize_components(facts: DataFrame) -> DataFrame:
    """Return each connected component's lowest book id and its user, book and rating counts.

    Each user node is first contracted into its lowest-id book, leaving a book-only graph.
    """
    min_book_per_user = facts.groupBy("user_id").agg(
        F.min("book_id").alias("other"), count("*").alias("n")
    )
    user_summary = KeySummary(min_book_per_user, ["user_id"], "n")
    edges = user_summary.attach(facts).withColumnRenamed("book_id", "node")
    labels = connected_components(edges).withColumnRenamed("node", "book_id")
    user_counts = user_summary.rows.groupBy(col("other").alias("book_id")).agg(
        count("*").alias("users")
    )
    return (
        compute_book_totals(facts)
        .join(user_counts, "book_id", "left")
        .join(labels, "book_id", "left")
        .groupBy(coalesce("component", "book_id").alias("component"))
        .agg(
            F.min("book_id").alias("first_book_id"),
            F.sum(coalesce_zero("users")).alias("user_count"),
            count("*").alias("book_count"),
            F.sum("ratings_count").alias("ratings_count"),
        )
        .drop("component")
    )


def book_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score books by PageRank on the graph of users and the books they liked."""
    return page_rank(DataFolder(spark, data_dir).facts)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating graph's connected components. Scores are not comparable across them."""
    return summarize_components(DataFolder(spark, data_dir).facts)
