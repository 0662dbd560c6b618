"""Means and Bayesian scores with exact rounding.

Rankings sort by rounded values, so floating-point error at a rounding boundary would reorder them.
All arithmetic here uses integers and decimals; results are cast to double only on output.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
    when,
)
from pyspark.sql.types import DecimalType


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the quotient as a decimal rounded half away from zero, or null for a zero divisor.

    Decimal division would cause double rounding. Truncating one digit beyond ``places`` preserves
    the digit that determines the rounding direction.
    """
    digits = places + 1
    divisor = when(denominator != 0, denominator)
    truncated = call_function("div", numerator * 10**digits, divisor)
    quotient = truncated.cast(DecimalType(12, 0)) * Decimal(1).scaleb(-digits)
    return quotient.cast(DecimalType(12, places))


def rounded_mean(column: Column | str) -> Column:
    """Average the non-null values to two decimal places; null if there are none."""
    return rounded_ratio(F.sum(column), count(column))


def bayesian_score(
    votes: Column, mean: Column, prior_mean: Column, prior_weight: Column
) -> Column:
    """Shrink ``mean`` toward ``prior_mean`` by ``prior_weight`` pseudo-votes, to 3 decimals."""
    total_votes = votes.cast(DecimalType(20, 0)) + prior_weight
    return rounded_ratio(
        prior_weight * prior_mean + votes * mean, total_votes, places=3
    )


@dataclass(frozen=True)
class Prior:
    """Bayesian prior: the mean rating assumed for an unrated book and its weight in votes."""

    mean: Decimal = Decimal("4.00")
    weight: int = 5000

    def score(self, votes: Column, mean: Column) -> Column:
        """Compute the Bayesian score under this prior."""
        return bayesian_score(
            votes, mean, lit(Decimal(str(self.mean))), lit(self.weight)
        )


DEFAULT_PRIOR = Prior()


def score_sort_order() -> list[Column]:
    """Return the total ordering for Bayesian rankings. Null scores sort first for visibility."""
    return [desc_nulls_first("bayesian_score"), desc("ratings_count"), asc("book_id")]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type that charts and notebooks expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
