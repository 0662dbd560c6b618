from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from starshelf.functions.scores import Prior, rounded_ratio
from tests.support import make_df, collect_rows


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    magnitude = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(magnitude if value >= 0 else -magnitude).scaleb(-scale)


def test_every_possible_mean_is_rounded_exactly(spark):
    cases = [
        (total, count)
        for count in range(1, 201)
        for total in range(-count, 5 * count + 1)
    ]
    df = make_df(spark, cases, "total bigint, count bigint")
    means_df = df.withColumn("mean", rounded_ratio(col("total"), col("count")))
    for total, count, mean in collect_rows(means_df):
        assert mean == round_half_away_from_zero(Fraction(total, count), 2)


def test_score_is_exact_near_rounding_boundaries_and_for_large_vote_counts(spark):
    cases = [
        (votes, Decimal(mean))
        for votes in (0, 1, 262, 263, 264, 5000, 15000, 2**63 - 1)
        for mean in ("0.00", "3.75", "3.99", "4.01", "9.99")
    ]
    df = make_df(spark, cases, "votes bigint, mean decimal(3,2)")
    scores_df = df.withColumn("score", Prior().score(col("votes"), col("mean")))
    for votes, mean, score in collect_rows(scores_df):
        assert score == round_half_away_from_zero(
            (20000 + votes * Fraction(mean)) / (5000 + votes), 3
        )


def test_score_is_null_for_null_mean_or_zero_denominator(spark):
    df = make_df(
        spark, [(0, Decimal("4.50")), (7, None)], "votes bigint, mean decimal(3,2)"
    )
    score = Prior(weight=0).score(col("votes"), col("mean"))
    assert collect_rows(df.select(score)) == [(None,), (None,)]
