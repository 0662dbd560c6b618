"""Read corpus tables and define the identity key used to join results back to documents.

A document is identified by its ``doc_id`` and a hash of its text. Rows that match on both are the
same document and get the same result. Rows that share only the id are different documents, ordered
by that hash. Null ids sort last.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from starshelf.sources.folders import get_size_bytes

IDENTITY_COLUMNS = ["id", "twin"]
NULL_ID = 2**63 - 1

# Spark's minimum file split size. Tables with less than one split per core would leave cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data folder, repartitioning small tables to use every core."""
    path = f"{data_dir}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df
        if get_size_bytes(spark, path) >= cores * _MIN_SPLIT_BYTES
        else df.repartition(cores)
    )


def identity_columns() -> list[Column]:
    """Derive the non-null ``IDENTITY_COLUMNS`` from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(NULL_ID)).alias("id"),
        xxhash64(text_or_empty(), doc_id.isNull()).alias("twin"),
    ]


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Return ``text_or_empty`` with malformed UTF-8 replaced, for code that decodes the text."""
    return make_valid_utf8(text_or_empty(column))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per identity key, to the documents.

    Result columns replace columns of the same name and are null for unmatched documents.
    """
    result_cols = [name for name in results.columns if name not in IDENTITY_COLUMNS]
    doc_struct = struct(*_columns_except(docs, result_cols)).alias("document")
    keyed_df = docs.select(doc_struct, *identity_columns())
    return keyed_df.join(results, IDENTITY_COLUMNS, "left").select(
        "document.*", *result_cols
    )


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti join the documents with ``excluded_df`` on the identity key, keeping all columns."""
    keyed_df = docs.select(struct("*").alias("document"), *identity_columns())
    return keyed_df.join(
        excluded_df.select(*IDENTITY_COLUMNS), IDENTITY_COLUMNS, "left_anti"
    ).select("document.*")


def _columns_except(df: DataFrame, names: list[str]) -> list[Column]:
    """Return all columns except ``names``, quoted to handle special characters."""
    return [
        col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]
