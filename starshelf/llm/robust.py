"""Minimum covariance determinant (MCD) estimation for many strata at once, in pure Spark SQL.

The estimate is the mean and covariance of the subset of rows whose covariance has the smallest
determinant, so outliers cannot distort it. As in FAST-MCD (Rousseeuw and Van Driessen, 1999),
several initializations get a few concentration steps, the best is iterated to convergence, and the
result is refitted on all inliers. Each step is one aggregation over all rows, in which a task
shuffles about a hundred rows per stratum and initialization.
"""

from collections.abc import Iterable, Sequence
from math import exp, lgamma, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starshelf.operators.ranking import top_per_group
from starshelf.operators.skew import KeySummary
from starshelf.sources.scratch import materialize, materialize_measuring

SUPPORT_FRACTION = 0.6
REFIT_QUANTILE = 0.975
RANDOM_STARTS = 8
TRIAL_STEPS = 2
# Stop iterating once no stratum's log-determinant decreases by at least this much.
TOLERANCE = 0.02
# Broadcast models with up to this many strata; above that, use a join that salts large strata.
MAX_BROADCAST_STRATA = 10_000

# Resolution of the log-scale bins used to rank distances; the boundary bin gets partial weight.
_BINS_PER_DOUBLING = 8
_NORMAL_QUARTILE_RANGE = 1.349
_NORMAL_99TH_PERCENTILE = 2.326


class RobustModel:
    """Robust mean and covariance of the ``features`` array for each ``stratum`` in ``rows``.

    ``floors`` sets each feature's minimum standard deviation, which keeps the covariance invertible
    when most rows share a feature value or are duplicates. Each stratum raises the floor to that of
    a normal distribution with the same median and 99th percentile, capped at ``ceilings``.
    """

    def __init__(
        self, rows: DataFrame, floors: Sequence[float], ceilings: Sequence[float] = ()
    ):
        self._floors = [f"f_{i}" for i in range(len(floors))]
        self._axes = range(len(floors))
        self._cells = [(i, j) for i in self._axes for j in range(i + 1)]
        rows = rows.select("stratum", "features")
        bounds = zip(floors, ceilings or floors)
        self._strata = KeySummary(self._quantiles(rows, bounds), ["stratum"], "size")
        self._has_few_strata = self._strata.rows.count() <= MAX_BROADCAST_STRATA

        # A model has one row per stratum and start: floor f_i, mean m_i, Cholesky factor l_i_j.
        model = self._from_quartiles().unionByName(
            self._from_few_rows(rows).drop("gain")
        )
        for _ in range(TRIAL_STEPS):
            model = self._concentrate(rows, materialize(model))
        model = top_per_group(model, ["stratum"], [asc("log_det"), asc("start")], 1)
        model, gain = materialize_measuring(model.drop("place"), F.max("gain"))
        while gain and gain >= TOLERANCE:
            model, gain = materialize_measuring(
                self._concentrate(rows, model), F.max("gain")
            )

        threshold = chi_square_quantile(REFIT_QUANTILE, len(floors))
        inliers = self._measure(rows, model).filter(col("distance") <= threshold)
        self._model = materialize(self._estimate(self._sums(inliers), REFIT_QUANTILE))

    def with_distance(self, rows: DataFrame) -> DataFrame:
        """Add each row's squared Mahalanobis ``distance`` from its stratum's robust mean."""
        nested = rows.select("stratum", "features", struct("*").alias("row"))
        return self._measure(nested, self._model).select("row.*", "distance")

    def _measure(self, rows: DataFrame, model: DataFrame) -> DataFrame:
        whitened = [
            f"(features[{i}] - m_{i}{''.join(f' - l_{i}_{j} * z_{j}' for j in range(i))})"
            f" / l_{i}_{i} AS z_{i}"
            for i in self._axes
        ]
        distance = " + ".join(f"z_{i} * z_{i}" for i in self._axes)
        if self._has_few_strata:
            joined = rows.join(broadcast(model), "stratum")
        else:
            joined = self._strata.join(rows, model)
        return joined.selectExpr("*", *whitened, f"{distance} AS distance")

    def _quantiles(
        self, rows: DataFrame, bounds: Iterable[tuple[float, float]]
    ) -> DataFrame:
        probs = "array(0.25, 0.5, 0.75, 0.99)"
        quantiles = [
            f"percentile_approx(features[{i}], {probs}, 1000) q_{i}" for i in self._axes
        ]
        floors = [
            f"least(greatest((q_{i}[3] - q_{i}[1]) / {_NORMAL_99TH_PERCENTILE}, {low}D), {high}D)"
            f" AS f_{i}"
            for i, (low, high) in enumerate(bounds)
        ]
        strata = rows.groupBy("stratum").agg(
            count("*").alias("size"), *map(expr, quantiles)
        )
        return strata.selectExpr("*", *floors)

    def _from_quartiles(self) -> DataFrame:
        stddevs = [
            f"hypot((q_{i}[2] - q_{i}[0]) / {_NORMAL_QUARTILE_RANGE}, {floor})"
            for i, floor in enumerate(self._floors)
        ]
        return self._strata.rows.selectExpr(
            "stratum",
            "0 AS start",
            "size",
            "double('inf') AS log_det",
            *self._floors,
            *(f"q_{i}[1] AS m_{i}" for i in self._axes),
            *(f"{stddevs[i] if i == j else '0D'} AS l_{i}_{j}" for i, j in self._cells),
        )

    def _from_few_rows(self, rows: DataFrame) -> DataFrame:
        starts = rows.withColumn("start", explode(sequence(lit(1), lit(RANDOM_STARTS))))
        row_hash = xxhash64("start", "features")
        # Sample the row with the lowest hash from each of (number of features + 1) buckets.
        bucket = pmod(F.hash(row_hash), lit(len(self._floors) + 1))
        sample = starts.groupBy("stratum", "start", bucket).agg(
            array(*(min_by(col("features")[i], row_hash) for i in self._axes)).alias(
                "features"
            )
        )
        joined = sample.join(
            self._strata.rows.select("stratum", "size", *self._floors), "stratum"
        )
        return self._estimate(
            self._sums(joined.withColumn("log_det", lit(0.0))), SUPPORT_FRACTION
        )

    def _sums(self, df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("stratum", "start", "size", "log_det", *keys).agg(
            count("*").alias("n"),
            lit(1.0).alias("part"),
            *(F.max(floor).alias(floor) for floor in self._floors),
            *(expr(f"sum(features[{i}]) AS s_{i}") for i in self._axes),
            *(
                expr(f"sum(features[{i}] * features[{j}]) AS s_{i}_{j}")
                for i, j in self._cells
            ),
        )

    def _concentrate(self, rows: DataFrame, model: DataFrame) -> DataFrame:
        """Run one C-step: refit on the closest rows, which never increases the determinant."""
        distance_bin = F.floor(log2(col("distance") + 0.01) * _BINS_PER_DOUBLING)
        bins = self._sums(
            self._measure(rows, model).withColumn("bin", distance_bin), "bin"
        )
        num_closer = F.sum("n").over(
            Window.partitionBy("stratum", "start").orderBy("bin")
        ) - col("n")
        weight = least(
            (ceil(col("size") * SUPPORT_FRACTION) - num_closer) / col("n"), lit(1.0)
        )
        return self._estimate(
            bins.withColumn("part", weight).filter("part > 0"), SUPPORT_FRACTION
        )

    def _estimate(self, sums: DataFrame, fraction: float) -> DataFrame:
        # Apply a consistency correction, since truncating a normal distribution lowers its variance.
        dimensions = len(self._floors)
        correction = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dimensions), dimensions + 2
        )

        def mean_expr(suffix: str) -> str:
            return f"sum(part * s_{suffix}) / sum(part * n)"

        def cholesky_expr(i: int, j: int) -> str:
            covariance = f"{correction}D * (e_{i}_{j} - m_{i} * m_{j})"
            residual = covariance + "".join(
                f" - l_{i}_{k} * l_{j}_{k}" for k in range(j)
            )
            return (
                f"sqrt({residual} + f_{i} * f_{i})"
                if i == j
                else f"({residual}) / l_{j}_{j}"
            )

        moments = sums.groupBy(
            "stratum", "start", "size", col("log_det").alias("before")
        ).agg(
            *(F.max(floor).alias(floor) for floor in self._floors),
            *(expr(f"{mean_expr(str(i))} AS m_{i}") for i in self._axes),
            *(expr(f"{mean_expr(f'{i}_{j}')} AS e_{i}_{j}") for i, j in self._cells),
        )
        return moments.selectExpr(
            "stratum",
            "start",
            "size",
            *self._floors,
            *(f"m_{i}" for i in self._axes),
            *(f"{cholesky_expr(i, j)} AS l_{i}_{j}" for i, j in self._cells),
            f"2 * ln({' * '.join(f'l_{i}_{i}' for i in self._axes)}) AS log_det",
            "before - log_det AS gain",
        )


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at a positive ``value``."""
    shape, x = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(exp((shape + n) * log(x) - x - lgamma(shape + n + 1)) for n in terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
