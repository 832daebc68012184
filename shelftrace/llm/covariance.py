"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

The estimate is the mean and covariance of the fixed-size subset of a group's points whose covariance has the smallest
determinant. It is found by concentration steps (C-steps), each refitting to the points nearest under the previous fit
(Rousseeuw and Van Driessen, 1999), from two fixed initial estimates. A small ridge is added to every covariance so that
it stays invertible even if most points tie in a coordinate (Boudt, Rousseeuw, Vanduffel and Verdonck, 2020).

Each step pre-aggregates moments into narrow distance buckets before the shuffle, so a task handles only a group's
buckets, however large the group is.
"""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.llm.corpus import join_by_lookup_size
from shelftrace.runtime import materialize_with_count, materialize_with_metrics

_RINGS_PER_DOUBLING = 32
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dimensions: int) -> float:
    """Return the probability mass of a normal distribution within the squared Mahalanobis distance `value`."""
    half = value / 2
    shapes = (dimensions / 2 + step for step in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Return the squared Mahalanobis distance that encloses `probability` of a normal distribution's mass."""
    low, high = 0.0, 100.0 + 10 * dimensions
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dimensions) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """MCD estimator for points with `dimensions` coordinates, fitted to each group's most concentrated `support` fraction.

    Iteration stops when no group's log determinant decreases by more than `tolerance`, or after `max_steps`. `ridge` is
    added to every variance, so it is the entire variance of a coordinate that is constant over the support points.
    """

    dimensions: int
    support: float = 0.55
    tolerance: float = 0.01
    max_steps: int = 20
    ridge: float = 0.01

    def distances(
        self, points: DataFrame, queries: DataFrame, noise: Column | None = None
    ) -> DataFrame:
        """Return `queries` with the squared Mahalanobis `distance` from the model fitted to their group in `points`.

        Both inputs need a non-null `group` and an array column `x`, and should be cheap to rescan. The distance is null
        for groups with no points. `noise` is an array with the sampling variance of each query coordinate. Where it
        exceeds the fitted variance, it replaces that variance for the query, leaving the correlations unchanged.
        """
        models, n_models = materialize_with_count(self._starts(points))
        model_bytes = n_models * 16 * (self.dimensions + 2) ** 2

        def with_distance(
            df: DataFrame, models: DataFrame, how: str = "inner"
        ) -> DataFrame:
            return join_by_lookup_size(
                df, models, ["group"], model_bytes, how
            ).withColumn("distance", self._distance())

        for _ in range(self.max_steps):
            models, metrics = materialize_with_metrics(
                self._concentrate(with_distance(points, models)), gain=F.max("gain")
            )
            if (metrics["gain"] or 0) < self.tolerance:
                break

        best_model = F.min(F.struct("log_det", "start", "centre", "precision")).alias(
            "best"
        )
        inliers = with_distance(
            points, models.groupBy("group").agg(best_model).select("group", "best.*")
        ).filter(
            F.col("distance")
            <= chi_square_quantile(_REWEIGHTING_QUANTILE, self.dimensions)
        )
        final_models = self._estimate(
            inliers.groupBy("group", "start", "log_det").agg(*self._sums()),
            _REWEIGHTING_QUANTILE,
        )
        model_columns = ("centre", "precision", "variance")
        joined = join_by_lookup_size(
            queries,
            final_models.select("group", *model_columns),
            ["group"],
            model_bytes,
            "left",
        )
        joined = joined.withColumn(
            "steadied", F.col("x") if noise is None else self._steadied(noise)
        )
        return joined.withColumn("distance", self._distance("steadied")).drop(
            "steadied", *model_columns
        )

    def _steadied(self, noise: Column) -> Column:
        """Shrink `x` toward the centre in each coordinate whose `noise` exceeds the fitted variance."""

        def shrink_coordinate(axis: int) -> Column:
            x, centre, variance = (
                F.col(name)[axis] for name in ("x", "centre", "variance")
            )
            return centre + (x - centre) * F.sqrt(
                variance / F.greatest(variance, noise[axis])
            )

        return F.array(*map(shrink_coordinate, range(self.dimensions)))

    def _starts(self, points: DataFrame) -> DataFrame:
        """Return two initial models per group: the classical estimate, and coordinate medians with identity covariance."""
        axes = range(self.dimensions)
        initial_log_det = F.lit(math.inf).alias("log_det")
        moments = points.groupBy("group").agg(
            *self._sums(), F.lit("mean").alias("start"), initial_log_det
        )
        median_models = points.groupBy("group").agg(
            F.lit("median").alias("start"),
            F.array(
                *(F.percentile_approx(F.col("x")[axis], 0.5, 200) for axis in axes)
            ).alias("centre"),
            F.lit([[float(row == column) for column in axes] for row in axes]).alias(
                "precision"
            ),
        )
        return (
            self._estimate(moments, 1.0)
            .select(median_models.columns)
            .union(median_models)
            .select("*", initial_log_det)
        )

    def _concentrate(self, scored_points: DataFrame) -> DataFrame:
        """Refit each model to its nearest points. The distance bucket at the support cutoff gets a fractional weight."""
        model_key = ["group", "start", "log_det"]
        distance_bucket = F.floor(
            F.log2(F.col("distance") + 1e-6) * _RINGS_PER_DOUBLING
        ).alias("ring")
        bucket_window = Window.partitionBy(*model_key).orderBy("ring")
        n_total = F.sum("n").over(
            bucket_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        n_preceding = F.sum("n").over(bucket_window) - F.col("n")
        bucket_weight = F.least(
            (F.ceil(n_total * self.support) - n_preceding) / F.col("n"), F.lit(1.0)
        )
        moments = (
            scored_points.groupBy(*model_key, distance_bucket)
            .agg(*self._sums())
            .withColumn("part", bucket_weight)
            .filter(F.col("part") > 0)
            .groupBy(*model_key)
            .agg(*(F.expr(f"sum(part * {name}) AS {name}") for name in self._terms()))
        )
        return self._estimate(moments, self.support)

    def _estimate(self, moments: DataFrame, fraction: float) -> DataFrame:
        """Build models from summed moments, with a consistency correction for using only the innermost `fraction`."""
        axes = range(self.dimensions)
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, self.dimensions), self.dimensions + 2
        )

        def covariance_sql(i: int, j: int) -> str:
            return f"{consistency_factor}D * (xx_{min(i, j)}_{max(i, j)} - x_{i} * x_{j} / n) / n + {self.ridge * (i == j)}D"

        matrix_rows = (
            f"array({', '.join(covariance_sql(i, j) for j in axes)})" for i in axes
        )
        return moments.withColumn(
            "inverted",
            _invert_matrix(F.expr(f"array({', '.join(matrix_rows)})"), self.dimensions),
        ).select(
            "group",
            "start",
            F.expr(f"array({', '.join(f'x_{axis} / n' for axis in axes)})").alias(
                "centre"
            ),
            F.col("inverted.matrix").alias("precision"),
            F.expr(
                f"array({', '.join(covariance_sql(axis, axis) for axis in axes)})"
            ).alias("variance"),
            F.col("inverted.log_det").alias("log_det"),
            (F.col("log_det") - F.col("inverted.log_det")).alias("gain"),
        )

    def _terms(self) -> dict[str, str]:
        axes = range(self.dimensions)
        products = {
            f"xx_{i}_{j}": f"x[{i}] * x[{j}]"
            for i, j in combinations_with_replacement(axes, 2)
        }
        return {"n": "1D"} | {f"x_{axis}": f"x[{axis}]" for axis in axes} | products

    def _sums(self) -> list[Column]:
        return [
            F.expr(f"sum({term}) AS {name}") for name, term in self._terms().items()
        ]

    def _distance(self, x: str = "x") -> Column:
        terms = (
            f"{1 + (i != j)} * precision[{i}][{j}] * ({x}[{i}] - centre[{i}]) * ({x}[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(range(self.dimensions), 2)
        )
        return F.expr(" + ".join(terms))


def _invert_matrix(matrix: Column, dimensions: int) -> Column:
    """Return the inverse `matrix` and `log_det` of a positive definite matrix, using in-place Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        pivot_row = state["matrix"][k]
        pivot = pivot_row[k]

        def update_row(row: Column, i: Column) -> Column:
            scaled = F.transform(
                row, lambda value, j: F.when(j == k, 1.0).otherwise(value) / pivot
            )
            reduced = F.transform(
                row,
                lambda value, j: F.when(j == k, -value / pivot).otherwise(
                    value - row[k] * pivot_row[j] / pivot
                ),
            )
            return F.when(i == k, scaled).otherwise(reduced)

        log_det = state["log_det"] + F.ln(pivot)
        return F.struct(
            F.transform(state["matrix"], update_row).alias("matrix"),
            log_det.alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("matrix"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.lit(list(range(dimensions))), initial_state, eliminate)
