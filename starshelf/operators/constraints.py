"""The fact table's not-null, range and key constraints. Parquet enforces none, so jobs must."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull

from starshelf.functions.columns import alias_columns
from starshelf.functions.validity import is_rating_in_range
from starshelf.schemas import RATING_COLUMNS, RATING_KEY


class ConstraintViolation(ValueError):
    """Raised when rows about to be published violate a constraint."""


def violation_counts() -> dict[str, Column]:
    """Return aggregate expressions counting violations of each not-null and range constraint."""
    null_counts = {f"null_{name}": count_if(isnull(name)) for name in RATING_COLUMNS}
    return null_counts | {"out_of_range": count_if(~is_rating_in_range())}


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``dup_cnt``. Nulls are treated as equal."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("dup_cnt")).filter(col("dup_cnt") > 1)
    )


def enforce_fact_constraints(facts: DataFrame) -> int:
    """Raise ``ConstraintViolation`` if any check fails; otherwise return the row count.

    This takes one scan, with no shuffle if the facts are bucketed by their key. A duplicate key
    already violates uniqueness, so only its maximum rating is checked.
    """
    per_key = facts.groupBy(*RATING_KEY).agg(
        F.max("rating").alias("rating"), F.count("*").alias("n")
    )
    checks = violation_counts() | {"duplicate_pairs": count_if(col("n") > 1)}
    total_rows, *counts = per_key.agg(F.count("*"), *alias_columns(checks)).first()
    if violations := {name: count for name, count in zip(checks, counts) if count}:
        raise ConstraintViolation(
            f"The new fact table was not published because of {violations}."
        )
    return total_rows
