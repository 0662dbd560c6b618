"""Model a rating as the global mean plus a book bias and a user bias.

The biases are fitted by alternating least squares and shrunk toward zero, to avoid overrating
books that have lenient raters or few ratings.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit

from starshelf.functions.columns import coalesce_zero
from starshelf.functions.scores import DEFAULT_PRIOR
from starshelf.functions.validity import MAX_STARS, MIN_STARS
from starshelf.models.evaluation import (
    Evaluation,
    evaluate_against_baseline,
    train_test_split,
    select_by_mse,
    validation_split,
)
from starshelf.operators.bipartite import rating_graph
from starshelf.operators.skew import KeySummary
from starshelf.schemas import RATING_KEY
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import DataFolder

_CHECKPOINT_INTERVAL = 3


@dataclass(frozen=True)
class Shrinkage:
    """Regularization strength, as a pseudo-count of zero-bias ratings per book and per user."""

    book: float
    user: float


# Published scores use conservative shrinkage; predictions select it by validation error.
SCORING_SHRINKAGE = Shrinkage(book=25, user=10)
PREDICTION_SHRINKAGES = [
    SCORING_SHRINKAGE,
    Shrinkage(book=5, user=2),
    Shrinkage(book=1, user=0.4),
]


def global_mean_rating(facts: DataFrame) -> float:
    """Return the mean of all ratings, or the default prior mean if there are none."""
    return facts.agg(coalesce(avg("rating"), lit(float(DEFAULT_PRIOR.mean)))).first()[0]


def fit_book_biases(
    facts: DataFrame, mean: float, shrinkage: Shrinkage, iterations: int
) -> DataFrame:
    """Return each book's bias (``offset``) and rating count (``degree``). User biases start at 0."""
    residual = col("rating") - mean - col("offset")
    book_biases = _fit_biases(
        facts.withColumn("offset", lit(0.0)), "book_id", mean, shrinkage.book
    )
    with rating_graph(facts) as graph:
        for iteration in range(2, iterations + 1):
            user_biases = _apply_shrinkage(
                graph.send("book_id", book_biases, residual), shrinkage.user
            )
            book_biases = _apply_shrinkage(
                graph.send("user_id", user_biases, residual), shrinkage.book
            )
            if (iterations - iteration) % _CHECKPOINT_INTERVAL == 0:
                book_biases = materialize(book_biases)
    return book_biases


def debiased_scores(
    facts: DataFrame, shrinkage: Shrinkage = SCORING_SHRINKAGE, iterations: int = 10
) -> DataFrame:
    """Estimate the rating an average user would give each book."""
    mean = global_mean_rating(facts)
    return fit_book_biases(facts, mean, shrinkage, iterations).select(
        "book_id",
        col("degree").alias("ratings_count"),
        (col("offset") + mean).alias("debiased_score"),
    )


@dataclass(frozen=True)
class RatingModel:
    """Predicts how a user would rate a book. Unseen users and books have zero bias."""

    mean: float
    books: KeySummary
    users: KeySummary

    @classmethod
    def fit(cls, facts: DataFrame, shrinkage: Shrinkage) -> "RatingModel":
        """Fit biases for books, users, then books again; further passes barely reduce the error."""
        mean = global_mean_rating(facts)

        def fit_bias_table(
            key_col: str, ratings: DataFrame, prior_weight: float
        ) -> KeySummary:
            return KeySummary(
                _fit_biases(ratings, key_col, mean, prior_weight), [key_col], "degree"
            )

        book_biases = fit_bias_table(
            "book_id", facts.withColumn("offset", lit(0.0)), shrinkage.book
        )
        user_biases = fit_bias_table(
            "user_id", book_biases.attach(facts), shrinkage.user
        )
        book_biases = fit_bias_table(
            "book_id", user_biases.attach(facts), shrinkage.book
        )
        return cls(mean, book_biases, user_biases)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted_rating`` column to ``pairs``, clipped to the valid star range."""
        df = pairs.withColumn("predicted_rating", lit(self.mean))
        for biases in (self.books, self.users):
            df = (
                biases.attach(df, "left")
                .withColumn(
                    "predicted_rating",
                    col("predicted_rating") + coalesce_zero("offset"),
                )
                .drop("offset", "degree")
            )
        clipped = least(greatest("predicted_rating", lit(MIN_STARS)), lit(MAX_STARS))
        return df.select(*pairs.columns, clipped.alias("predicted_rating"))


def evaluate_rating_model(facts: DataFrame) -> Evaluation:
    """Evaluate the rating model on an 80/20 train/test split."""
    train_df, test_df = train_test_split(facts, *RATING_KEY)
    fit_df, validation_df = validation_split(train_df, *RATING_KEY)

    def compute_validation_errors(shrinkage: Shrinkage) -> DataFrame:
        predictions = RatingModel.fit(fit_df, shrinkage).predict(validation_df)
        return predictions.selectExpr("rating - predicted_rating")

    model = RatingModel.fit(
        train_df, select_by_mse(PREDICTION_SHRINKAGES, compute_validation_errors)
    )
    return evaluate_against_baseline(
        model.predict(test_df), "rating", "predicted_rating", model.mean
    )


def _fit_biases(
    ratings: DataFrame, key_col: str, mean: float, prior_weight: float
) -> DataFrame:
    """Fit a bias per ``key_col`` value, holding the other side's bias (``offset``) fixed."""
    residuals = ratings.groupBy(key_col).agg(
        F.sum(col("rating") - mean - col("offset")).alias("total"),
        count("*").alias("degree"),
    )
    return _apply_shrinkage(residuals, prior_weight)


def _apply_shrinkage(residuals: DataFrame, prior_weight: float) -> DataFrame:
    return residuals.withColumn(
        "offset", col("total") / (col("degree") + prior_weight)
    ).drop("total")


def debiased_book_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regularized mean rating for every rated book, corrected for user bias."""
    return debiased_scores(DataFolder(spark, data_dir).facts)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out ratings with their predictions, and log the model and baseline RMSE."""
    return evaluate_rating_model(DataFolder(spark, data_dir).facts).reported()
