"""Detect near-duplicate catalogue entries and cluster editions of the same work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
)

from starshelf.functions.text import first_author, normalize_text
from starshelf.operators.components import connected_components, star_edges
from starshelf.operators.edit_distance import edit_distance_self_join
from starshelf.operators.skew import KeySummary, tiled_join
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import DataFolder


def find_near_duplicates(books: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all book pairs with the same first author and titles within ``max_edits`` edits.

    Case and spacing are ignored. Titles are deduplicated for matching, then joined back to books.
    """
    normalized = books.select(
        "book_id",
        normalize_text(first_author(col("authors"))).alias("block"),
        normalize_text(col("title")).alias("text"),
    )
    normalized = materialize(normalized).filter(
        (col("block") != "") & (col("text") != "")
    )
    distinct_titles = normalized.groupBy("block", "text").agg(
        F.min("book_id").alias("text_id"), count("*").alias("copies")
    )
    title_summary = KeySummary(distinct_titles, ["block", "text"], "copies")
    exact_matches = title_summary.rows.filter(col("copies") > 1).select(
        "text_id", col("text_id").alias("other_id"), lit(0).alias("distance")
    )
    matches = edit_distance_self_join(title_summary.rows, max_edits).unionByName(
        exact_matches
    )
    left_books = materialize(
        title_summary.attach(normalized).select("text_id", "book_id")
    )
    right_books = left_books.toDF("other_id", "other_book_id")
    id_cols = ["book_id", "other_book_id"]
    return (
        tiled_join(
            materialize(matches.join(left_books, "text_id")), right_books, ["other_id"]
        )
        .filter((col("distance") > 0) | (col("book_id") < col("other_book_id")))
        .select(
            least(*id_cols).alias(id_cols[0]),
            greatest(*id_cols).alias(id_cols[1]),
            "distance",
        )
    )


def cluster_editions(books: DataFrame) -> DataFrame:
    """Cluster books connected by shared work ids, shared ISBNs or preferred-edition links.

    ``cluster_id`` is the cluster's smallest ``book_id``; ``cluster_size`` is its number of books.
    """
    identifier = posexplode(array(col("work_id").cast("string"), "isbn")).alias(
        "kind", "id"
    )
    identifiers = books.select("book_id", identifier).filter(col("id") != "")
    preferred_edges = books.select(
        col("book_id").alias("node"), col("best_book_id").alias("other")
    )
    known_ids = books.select(col("book_id").alias("other"))
    edges = star_edges(identifiers, ["kind", "id"], "book_id").unionByName(
        preferred_edges.filter(col("node") != col("other")).join(
            known_ids, "other", "left_semi"
        )
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "book_id")
    )
    clusters = components.groupBy("component").agg(
        F.min("book_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    components = KeySummary(clusters, ["component"], "cluster_size").attach(components)
    return books.join(components, "book_id", "left").select(
        "book_id",
        coalesce("cluster_id", "book_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def near_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books with different ids, the same first author and identical or similar titles."""
    return find_near_duplicates(DataFolder(spark, data_dir).books)


def edition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalogue's editions and duplicates of each work by their shared identifiers."""
    return cluster_editions(DataFolder(spark, data_dir).books)
