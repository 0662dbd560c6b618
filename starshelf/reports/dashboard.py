"""Source tables and chart labels for the four dashboard panels."""

from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc, lit, row_number

from starshelf.functions.scores import cast_decimals_to_double
from starshelf.functions.text import book_label, value_label
from starshelf.reports.leaderboards import (
    BOOK_IDENTITY_COLUMNS,
    get_most_active_users,
    get_rated_books,
    count_ratings_by_star,
)
from starshelf.sources.exports import export_single_file
from starshelf.sources.scratch import new_scratch_path
from starshelf.sources.tables import DataFolder

PANELS = ["table_counts", "distribution", "active_users", "top_books"]
PANELS_SCHEMA = (
    "place int, label string, amount bigint, avg_rating double, panel string"
)


def table_counts(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Return the row count of each core table."""
    counts = [
        table.agg(lit(name).alias("table_name"), count("*").alias("table_rows"))
        for name, table in [("books", books), ("fact_rating", facts)]
    ]
    return reduce(DataFrame.unionByName, counts)


def build_top_books_chart(facts: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most-rated books with their bar chart labels."""
    return (
        get_rated_books(facts, books)
        .select(*BOOK_IDENTITY_COLUMNS, "ratings_count", "avg_rating")
        .orderBy(*_bar_order())
        .limit(k)
        .withColumn("label", book_label(col("title"), col("authors")))
        .withColumn("value_label", value_label(col("ratings_count"), col("avg_rating")))
    )


def build_distribution_chart(facts: DataFrame) -> DataFrame:
    """Return the rating count per star value, using that value as the label."""
    return count_ratings_by_star(facts).withColumn(
        "label", col("rating").cast("string")
    )


def build_active_users_chart(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most active users, labeled by user ID."""
    return get_most_active_users(facts, k).withColumn(
        "label", col("user_id").cast("string")
    )


def build_panels(facts: DataFrame, books: DataFrame) -> DataFrame:
    """Union all four panels into a common schema, with one row per ``panel`` and ``place``."""
    counts = table_counts(facts, books).withColumnRenamed("table_name", "label")
    panel_dfs = [
        _build_panel("table_counts", counts, "table_rows", [asc("label")]),
        _build_panel(
            "distribution",
            build_distribution_chart(facts),
            "ratings_count",
            [asc("rating")],
        ),
        _build_panel(
            "active_users",
            build_active_users_chart(facts),
            "ratings_given",
            [desc("ratings_given"), asc("user_id")],
            mean="avg_rating_given",
        ),
        _build_panel(
            "top_books",
            build_top_books_chart(facts, books),
            "ratings_count",
            _bar_order(),
            "avg_rating",
        ),
    ]
    return reduce(DataFrame.unionByName, panel_dfs)


def export_panels(facts: DataFrame, books: DataFrame, path: str) -> DataFrame:
    """Write each panel to a single file in ``<path>/panel=<name>`` and read the export back.

    File names are fixed, so each export overwrites the previous one, even for empty panels.
    """
    # Safe to collect to the driver: the panels total only a few dozen rows.
    arrow_table = build_panels(facts, books).toArrow()
    for name in PANELS:
        panel = arrow_table.filter(pc.field("panel") == name).drop_columns("panel")
        export_single_file(facts.sparkSession, panel, f"{path}/panel={name}")
    return read_export(facts.sparkSession, path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported panels from ``path``."""
    panels = spark.read.schema(PANELS_SCHEMA).parquet(path)
    return panels.select("panel", "place", "label", "amount", "avg_rating")


def _bar_order() -> list[Column]:
    return [
        desc("ratings_count"),
        desc("avg_rating"),
        asc_nulls_last("title"),
        asc("book_id"),
    ]


def _build_panel(
    name: str,
    chart_df: DataFrame,
    amount_col: str,
    order_by: list[Column],
    mean: str | None = None,
) -> DataFrame:
    # An unpartitioned window is fine here because each chart has only a few rows.
    return chart_df.select(
        lit(name).alias("panel"),
        row_number().over(Window.orderBy(*order_by)).alias("place"),
        "label",
        col(amount_col).alias("amount"),
        (col(mean) if mean else lit(None)).cast("double").alias("avg_rating"),
    )


def dashboard_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog and fact table row counts, as a sanity check after a load."""
    data = DataFolder(spark, data_dir)
    return table_counts(data.facts, data.books)


def dashboard_top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the top books bar chart."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(build_top_books_chart(data.facts, data.books))


def dashboard_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the rating distribution bar chart."""
    return build_distribution_chart(DataFolder(spark, data_dir).facts)


def dashboard_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the active users chart."""
    return cast_decimals_to_double(
        build_active_users_chart(DataFolder(spark, data_dir).facts)
    )


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four panels to a scratch directory and return them."""
    data = DataFolder(spark, data_dir)
    return export_panels(data.facts, data.books, new_scratch_path(spark, "dashboard"))
