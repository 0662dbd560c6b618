"""Train/test splits, hyperparameter tuning and model evaluation against a baseline."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, sqrt, xxhash64

from starshelf.sources.scratch import materialize

logger = logging.getLogger(__name__)

FOLDS = 5


@dataclass(frozen=True)
class Evaluation:
    """A model's output, with a metric on held-out rows for the model and for a naive baseline."""

    output: DataFrame
    metric: str
    model: float | None
    baseline: float | None

    def reported(self) -> DataFrame:
        """Log the model and baseline metrics and return the output."""
        logger.info(
            "Held-out %s: model %s, baseline %s", self.metric, self.model, self.baseline
        )
        return self.output


def train_test_split(df: DataFrame, *id_cols: str) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets. Test rows are those whose ids sum to a multiple of ``FOLDS``."""
    # Sum the remainders because summing the raw ids could overflow.
    is_test = sum(pmod(name, lit(FOLDS)) for name in id_cols) % FOLDS == 0
    return df.filter(~is_test), df.filter(is_test)


def validation_split(train_df: DataFrame, *id_cols: str) -> tuple[DataFrame, DataFrame]:
    """Split training data into fit and validation sets, so tuning does not use the test set."""
    is_validation = pmod(xxhash64(*id_cols), lit(FOLDS)) == 0
    return train_df.filter(~is_validation), train_df.filter(is_validation)


def select_by_mse[Setting](
    candidates: Sequence[Setting], error_fn: Callable[[Setting], DataFrame]
) -> Setting:
    """Return the first candidate with the lowest MSE. ``error_fn`` must return one error column."""

    def compute_mse(candidate: Setting) -> float:
        return round(
            error_fn(candidate).toDF("e").agg(avg(col("e") ** 2)).first()[0] or 0.0, 9
        )

    return min(candidates, key=compute_mse)


def tune_hyperparameters(
    param_grid: Mapping[str, Sequence[float]], score_fn: Callable[..., float]
) -> dict[str, float]:
    """Maximize ``score_fn`` by tuning one hyperparameter at a time, holding the others fixed.

    ``score_fn`` takes them as keyword arguments. Each starts at its first value, which wins ties.
    """
    best_params = {name: values[0] for name, values in param_grid.items()}
    best_score = score_fn(**best_params)
    for name, values in param_grid.items():
        for value in values[1:]:
            trial_params = best_params | {name: value}
            if (score := score_fn(**trial_params)) > best_score:
                best_params, best_score = trial_params, score
    return best_params


def evaluate_against_baseline(
    df: DataFrame, label_col: str, prediction_col: str, baseline: float
) -> Evaluation:
    """Compute the RMSE of the predictions and of a constant ``baseline`` prediction."""
    df = materialize(df)
    rmse_exprs = [
        sqrt(avg((col(label_col) - pred) ** 2))
        for pred in (col(prediction_col), baseline)
    ]
    return Evaluation(df, f"RMSE of {label_col}", *df.agg(*rmse_exprs).first())
