"""Predict a book's average rating from its metadata, as a better prior than a global constant.

Features are fitted sequentially on the remaining residuals, using a regularized mean per value.
The model is one table per feature, so it grows with the number of authors and is never collected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from starshelf.functions.columns import alias_columns, coalesce_zero
from starshelf.functions.scores import DEFAULT_PRIOR
from starshelf.functions.text import first_author, normalize_text
from starshelf.functions.validity import MAX_STARS
from starshelf.models.evaluation import (
    Evaluation,
    evaluate_against_baseline,
    train_test_split,
    select_by_mse,
    validation_split,
)
from starshelf.operators.skew import KeySummary
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import DataFolder

FEATURES = ["market", "author", "series"]
# Candidate prior weights: the book count at which a feature value's effect is shrunk by half.
SHRINKAGES = [30, 6, 1]

_SERIES_IN_TITLE = r"\(([^()]*), *#"


def describe(books: DataFrame) -> DataFrame:
    """Return ``book_id``, ``average_rating`` and hashed features. Missing is its own category."""
    author = normalize_text(first_author(col("authors")))
    series = normalize_text(regexp_extract("title", _SERIES_IN_TITLE, 1))
    decade = floor(col("original_publication_year") / 10)
    features = {
        "market": xxhash64(normalize_text(col("language_code")), decade),
        "author": xxhash64(author),
        "series": xxhash64(when(series != "", array(author, series))),
    }
    return books.select(
        "book_id", col("average_rating").cast("double"), *alias_columns(features)
    )


@dataclass(frozen=True)
class AverageModel:
    """Additive model of the training mean plus a table of per-value effects for each feature."""

    mean: float
    effects: dict[str, KeySummary]

    @classmethod
    def fit(cls, books: DataFrame) -> "AverageModel":
        """Fit the model on books with a known ``average_rating``."""
        df = materialize(describe(books))
        mean = coalesce(avg("average_rating"), lit(float(DEFAULT_PRIOR.mean)))
        model = cls(df.agg(mean).first()[0], {})
        df = df.withColumn("predicted_average", lit(model.mean))
        for feature in FEATURES:
            effects = _aggregate_residuals(df, feature).select(
                feature, "books", _estimate_effect(df, feature)
            )
            model.effects[feature] = KeySummary(effects, [feature], "books")
            df = model._add_effect(df, feature)
        return model

    def predict(self, books: DataFrame) -> DataFrame:
        """Return ``book_id``, ``average_rating`` and a ``predicted_average`` clipped to [0, 5]."""
        df = describe(books).withColumn("predicted_average", lit(self.mean))
        for feature in self.effects:
            df = self._add_effect(df, feature)
        clipped = least(greatest("predicted_average", lit(0)), lit(MAX_STARS))
        return df.select(
            "book_id", "average_rating", clipped.alias("predicted_average")
        )

    def _add_effect(self, df: DataFrame, feature: str) -> DataFrame:
        return (
            self.effects[feature]
            .attach(df, "left")
            .withColumn(
                "predicted_average", col("predicted_average") + coalesce_zero("effect")
            )
            .drop("effect", "books")
        )


def _aggregate_residuals(df: DataFrame, feature: str) -> DataFrame:
    residual_sum = F.sum(col("average_rating") - col("predicted_average")).alias(
        "total"
    )
    return df.groupBy(feature).agg(residual_sum, count("*").alias("books"))


def _estimate_effect(df: DataFrame, feature: str) -> Column:
    """Return the regularized mean residual, with shrinkage tuned on a validation split of ``df``."""
    fit_df, validation_df = validation_split(df, "book_id")
    matched_df = KeySummary(
        _aggregate_residuals(fit_df, feature), [feature], "books"
    ).attach(validation_df)

    def regularize(prior_weight: int) -> Column:
        return col("total") / (col("books") + prior_weight)

    residual = col("average_rating") - col("predicted_average")
    best_weight = select_by_mse(
        SHRINKAGES, lambda weight: matched_df.select(residual - regularize(weight))
    )
    return regularize(best_weight).alias("effect")


def evaluate_average_model(books: DataFrame, min_ratings: int = 100) -> Evaluation:
    """Evaluate on an 80/20 train/test split of the books with at least ``min_ratings`` ratings."""
    eligible_books = books.filter(
        isnotnull("average_rating") & (col("ratings_count") >= min_ratings)
    )
    train_df, test_df = train_test_split(eligible_books, "book_id")
    model = AverageModel.fit(train_df)
    predictions = model.predict(test_df)
    return evaluate_against_baseline(
        predictions, "average_rating", "predicted_average", model.mean
    )


def predict_catalog_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out catalog averages with their predictions, and log the RMSE."""
    return evaluate_average_model(DataFolder(spark, data_dir).books).reported()
