"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, sort_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id twin row document group size kept spans shard slot order node component word count ids "
    "start queue range position host stratum features distance part vector label grams a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\x0b\x0c ",
    "word",
    "  Two  spaces \nand\u0085 a\r\n\r\n  break \n",
    "It's DON'T we'll 1234 ... é é ́x ΟΔΟΣ İ ß 漢字 😀👩‍👩‍👧 \x00 \x1c end",
    "a  <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|>\n<|endoftext|>",
    "x" * 3_000,
]


def generate_text(seed: int, num_words: int, line: int = 40) -> str:
    """Generate random text from synthetic words, with ``line`` words per line."""
    rng = random.Random(seed)
    syllables = "an be co du el fi go hu in ja ke lo mu né or pü".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line]).capitalize() for i in range(0, num_words, line)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples, which may omit trailing columns."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def run_sql_on_rows(sql: str, table_name: str, df: DataFrame) -> list[tuple]:
    """Run ``sql`` in DuckDB with ``df`` registered as ``table_name`` and return sorted rows."""
    with duckdb.connect() as connection:
        connection.register(table_name, df.toArrow())
        return sort_rows(connection.sql(sql).fetchall())
