"""Audit the stored tables: find the rows that fail quality checks and profile each column."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from starshelf.functions.columns import coalesce_zero
from starshelf.functions.text import is_missing
from starshelf.functions.validity import is_complete, is_rating_in_range
from starshelf.schemas import RATING_COLUMNS, RATING_KEY
from starshelf.sources.tables import DataFolder


def find_violations(books: DataFrame, facts: DataFrame) -> DataFrame:
    """Count failing rows by ``check_name`` and key. No table constraint is assumed to hold."""

    def count_violations(
        check_name: str, df: DataFrame, keys: list[str], min_count: int = 1
    ) -> DataFrame:
        counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
        return counts.filter(col("row_count") >= min_count).withColumn(
            "check_name", lit(check_name)
        )

    violations = [
        count_violations("duplicate_book", books, ["book_id"], min_count=2),
        count_violations(
            "missing_title", books.filter(is_missing(col("title"))), ["book_id"]
        ),
        count_violations(
            "missing_authors", books.filter(is_missing(col("authors"))), ["book_id"]
        ),
        count_violations("duplicate_pair", facts, RATING_KEY, min_count=2),
        count_violations("null_value", facts.filter(~is_complete()), RATING_COLUMNS),
        count_violations(
            "out_of_range", facts.filter(~is_rating_in_range()), RATING_COLUMNS
        ),
    ]
    all_violations = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), violations
    )
    return all_violations.select("check_name", *RATING_COLUMNS, "row_count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and distinct counts, min, max and mode for each string or numeric column."""

    def to_cell_struct(field: StructField) -> Column:
        numeric_value = (
            lit(None) if isinstance(field.dataType, StringType) else col(field.name)
        )
        return struct(
            lit(field.name).alias("column_name"),
            numeric_value.cast("decimal(21,2)").alias("number"),
            col(field.name).cast("string").alias("text"),
        )

    unpivoted = df.select(inline(array(*map(to_cell_struct, df.schema))))
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    is_not_null = isnotnull("text")
    count = col("count")
    value = when(is_not_null, struct("number", "text"))
    mode = F.min(when(is_not_null, struct(-count, "number", "text", count)))
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            coalesce_zero(F.sum(count)).alias("row_count"),
            coalesce_zero(F.sum(when(~is_not_null, count))).alias("null_count"),
            F.count("text").alias("distinct_count"),
            F.min(value)["text"].alias("min_value"),
            F.max(value)["text"].alias("max_value"),
            mode["text"].alias("top_value"),
            coalesce_zero(mode["count"]).alias("top_count"),
        )
    )


def stored_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored books and ratings that fail a quality check, so they can be corrected."""
    data = DataFolder(spark, data_dir)
    return find_violations(data.books, data.unchecked_facts)


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the catalogue and the fact table for exploratory analysis."""
    data = DataFolder(spark, data_dir)
    book_profile, fact_profile = (
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in [("books", data.books), ("fact_rating", data.facts)]
    )
    return book_profile.unionByName(fact_profile)
