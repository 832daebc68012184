"""Estimate how an item's features affect its odds of a shortfall, using logistic regression."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero
from shelftrace.model import RUN_KEY
from shelftrace.operators.joins import KeySet, lookup_join
from shelftrace.plans.orders import is_reported
from shelftrace.plans.shortfall import is_short, items
from shelftrace.plans.stock import get_valid_stock, shift_to_next_day
from shelftrace.runtime import materialize_with_metrics, create_small_df
from shelftrace.sources.warehouse import Warehouse

MODEL_TERMS = ["intercept", "log_ordered", "is_zlfs", "is_weekend", "no_opening_stock"]

_SATURDAY = 5
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 200


def fit_shortfall_model(warehouse: Warehouse) -> DataFrame:
    """Fit a logistic regression of shortfalls with a unit ridge penalty and return each `term`'s `coefficient`.

    Trains on reported items with a positive ordered quantity whose site has a snapshot for the previous day.
    """
    in_stock = (
        shift_to_next_day(get_valid_stock(warehouse))
        .filter(F.col("avail_st") > 0)
        .select(*RUN_KEY, "material")
        .distinct()
    )
    runs_with_opening_snapshot = KeySet.of(
        shift_to_next_day(warehouse["stock_bins"]), RUN_KEY
    )
    training_items = runs_with_opening_snapshot.inside(
        items(warehouse).filter(is_reported() & (F.col("ordered") > 0))
    )
    features = [
        F.lit(1),
        F.log("ordered"),
        F.col("dlv_ty") == "ZLFS",
        F.weekday("report_date") >= _SATURDAY,
        F.col("is_stocked").isNull(),
    ]
    # Aggregate items with identical features, so the fit scans a small table regardless of the item count.
    binomial_counts, metrics = materialize_with_metrics(
        lookup_join(
            training_items,
            in_stock.withColumn("is_stocked", F.lit(True)),
            [*RUN_KEY, "material"],
            "left",
        )
        .groupBy(
            *(
                feature.cast("double").alias(term)
                for term, feature in zip(MODEL_TERMS, features)
            )
        )
        .agg(F.count("*").alias("trials"), F.count_if(is_short()).alias("events")),
        n_items=null_to_zero(F.sum("trials")),
    )
    rows = [
        (term, weight, metrics["n_items"])
        for term, weight in zip(
            MODEL_TERMS, fit_ridge_logistic(binomial_counts, MODEL_TERMS)
        )
    ]
    return create_small_df(
        warehouse.spark, rows, "term string, coefficient double, n_items bigint"
    )


def fit_ridge_logistic(binomial_counts: DataFrame, terms: list[str]) -> list[float]:
    """Return the weights that minimise the log loss of `events` in `trials` plus half their squared L2 norm.

    Spark ML's estimator cannot penalise the intercept, so this uses Newton's method with step halving.
    """
    weights = np.zeros(len(terms))
    loss, step = _newton_step(binomial_counts, terms, weights)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _TOLERANCE:
            return (weights + step).tolist()
        next_loss, next_step = _newton_step(binomial_counts, terms, weights + step)
        if next_loss <= loss:
            weights = weights + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
    raise ArithmeticError(f"The logistic fit did not settle in {_MAX_ITERATIONS} steps")


def _newton_step(
    binomial_counts: DataFrame, terms: list[str], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the penalised loss and the Newton step at `weights` in a single aggregation."""
    # Pass the weights as one array so that codegen treats them as data and compiles only once.
    logit = sum(
        F.col(term) * F.col("weights")[index] for index, term in enumerate(terms)
    )
    scored = binomial_counts.withColumn(
        "weights", F.explode(F.lit([weights.tolist()]))
    ).withColumn("logit", logit)

    logit = F.col("logit")
    trials = F.col("trials")
    events = F.col("events")
    probability = 1 / (1 + F.exp(-logit))
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    residual = trials * probability - events
    curvature = trials * probability * (1 - probability)
    hessian_indices = list(combinations_with_replacement(range(len(terms)), 2))
    summands = [
        trials * softplus - events * logit,
        *(residual * F.col(term) for term in terms),
        *(
            curvature * F.col(terms[row]) * F.col(terms[column])
            for row, column in hessian_indices
        ),
    ]
    loss, *sums = (total or 0.0 for total in scored.agg(*map(F.sum, summands)).first())

    hessian = np.zeros((len(terms), len(terms)))
    for (row, column), value in zip(hessian_indices, sums[len(terms) :]):
        hessian[row, column] = hessian[column, row] = value
    gradient = np.array(sums[: len(terms)]) + weights
    return loss + weights @ weights / 2, -np.linalg.solve(
        hessian + np.eye(len(terms)), gradient
    )
