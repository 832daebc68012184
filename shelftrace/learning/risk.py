"""Predict, before picking starts, which ordered items will not be despatched in full."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero
from shelftrace.learning.holdout import get_test_start_date, write_scores
from shelftrace.model import ITEM_KEY, REPORTED_TYPES, RUN_KEY
from shelftrace.operators.joins import lookup_join, materialize_lookup, union_all
from shelftrace.plans.shortfall import is_short, items
from shelftrace.plans.stock import get_valid_stock, shift_to_next_day, get_snapshot_runs
from shelftrace.runtime import run_in_parallel, materialize, materialize_with_metrics
from shelftrace.sources.warehouse import Warehouse

# Smoothing prior: shrinks a rate toward a broader prior rate as if this many items had been observed at that rate.
_PRIOR_ITEMS = 10


def predict_short_items(warehouse: Warehouse, output: str) -> DataFrame:
    """Predict the shortfall `risk` of each test set item with a logistic regression trained on earlier days.

    The model is saved to `<output>/model` and reloaded for scoring. Its ROC AUC is written to `<output>/scores`,
    along with that of a baseline: the unsmoothed short rate of the item's site and material. If the training set
    does not contain both classes, no model is trained and every item gets the smoothed overall rate.
    """
    is_training = F.col("report_date") < get_test_start_date(warehouse)
    label = F.col("label")
    labelled, metrics = materialize_with_metrics(
        items(warehouse).select(
            *ITEM_KEY,
            "dlv_ty",
            "ship_to",
            "ordered",
            is_short().cast("double").alias("label"),
        ),
        n_training=F.count(F.when(is_training, 1)),
        n_short=null_to_zero(F.sum(F.when(is_training, label))),
        test_rate=F.avg(F.when(~is_training, label)),
    )
    overall_rate = (metrics["n_short"] + 1) / (metrics["n_training"] + 2)
    examples = materialize(
        _with_features(labelled, warehouse, is_training, overall_rate)
    )

    scored = examples.filter(~is_training).withColumn("risk", F.lit(overall_rate))
    if 0 < metrics["n_short"] < metrics["n_training"]:
        model = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=20).fit(
            _vectorize_features(examples.filter(is_training))
        )
        model.save(f"{output}/model")
        scored = LogisticRegressionModel.load(f"{output}/model").transform(
            _vectorize_features(scored)
        )
        scored = scored.withColumn("risk", vector_to_array("probability")[1])
    predictions = materialize(scored.select(*ITEM_KEY, label, "baseline", "risk"))
    aucs = [None, None]
    if metrics["test_rate"] not in (None, 0, 1):
        aucs = run_in_parallel(
            warehouse.spark,
            lambda: _compute_roc_auc(predictions, "risk"),
            lambda: _compute_roc_auc(predictions, "baseline"),
        )
    write_scores(
        warehouse.spark, output, "roc_area", dict(zip(("model", "baseline"), aucs))
    )
    return predictions.select(*ITEM_KEY, (label == 1).alias("is_short"), "risk")


def _build_feature_columns() -> list[Column]:
    opening_stock = F.when(
        F.col("has_snapshot"), null_to_zero("opening_stock").cast("double")
    )
    log_stock_cover = F.log1p(opening_stock) - F.log1p(
        F.greatest("day_demand", F.lit(0))
    )
    rates = map(F.col, ("store_rate", "material_rate", "week_rate", "eve_rate"))
    store_logit, material_logit, week_logit, prev_day_logit = (
        F.log(rate / (1 - rate)) for rate in rates
    )
    return [
        store_logit,
        material_logit,
        week_logit - material_logit,
        prev_day_logit - week_logit,
        *(F.col("dlv_ty") == dlv_ty for dlv_ty in REPORTED_TYPES),
        F.log1p(F.greatest("ordered", F.lit(0))),
        F.col("ordered") <= 0,
        opening_stock.isNull(),
        opening_stock.eqNullSafe(0),
        null_to_zero(log_stock_cover),
    ]


def _with_features(
    labelled: DataFrame, warehouse: Warehouse, is_training: Column, overall_rate: float
) -> DataFrame:
    """Add `features`, using same-day demand but only earlier days' labels and stock to avoid leakage."""
    material_key = ["material", "site"]
    label_aggs = [
        F.count("label").alias("n_items"),
        null_to_zero(F.sum("label")).alias("n_short"),
    ]
    opening_stock = (
        shift_to_next_day(get_valid_stock(warehouse))
        .filter(F.col("avail_st") > 0)
        .select(*RUN_KEY, "material", "avail_st")
    )

    def sum_over_training(column: str) -> Column:
        return F.sum(F.when(is_training, F.col(column))).over(
            Window.partitionBy(*material_key)
        )

    training_rate = F.try_divide(
        sum_over_training("n_short"), sum_over_training("n_items")
    )
    daily_material_features = (
        union_all(labelled, opening_stock)
        .groupBy(*material_key, "report_date")
        .agg(
            *label_aggs,
            F.sum("ordered").alias("day_demand"),
            F.sum("avail_st").alias("opening_stock"),
        )
        .withColumn("baseline", F.coalesce(training_rate, F.lit(overall_rate)))
        .withColumn(
            "material_rate", _historical_short_rate(material_key, F.lit(overall_rate))
        )
        .withColumn(
            "week_rate",
            _historical_short_rate(material_key, F.col("material_rate"), days=7),
        )
        .withColumn(
            "eve_rate", _historical_short_rate(material_key, F.col("week_rate"), days=1)
        )
        .filter(F.col("n_items") > 0)
        .drop("n_items", "n_short")
    )
    daily_store_features = (
        labelled.groupBy("ship_to", "report_date")
        .agg(*label_aggs)
        .select(
            "ship_to",
            "report_date",
            _historical_short_rate(["ship_to"], F.lit(overall_rate)).alias(
                "store_rate"
            ),
        )
    )
    runs_with_opening_snapshot = materialize_lookup(
        shift_to_next_day(get_snapshot_runs(warehouse)).withColumn(
            "has_snapshot", F.lit(True)
        )
    )

    # Join the narrow lookup first, so that the wide lookup's columns are never shuffled with the items.
    joined = lookup_join(
        labelled, daily_store_features.hint("shuffle_hash"), ["ship_to", "report_date"]
    )
    joined = lookup_join(
        joined,
        daily_material_features.hint("shuffle_hash"),
        [*material_key, "report_date"],
    )
    features = F.array(
        *(feature.cast("double") for feature in _build_feature_columns())
    )
    return joined.join(runs_with_opening_snapshot, RUN_KEY, "left").select(
        *ITEM_KEY, "label", "baseline", features.alias("features")
    )


def _historical_short_rate(
    partition_by: Sequence[str], prior_rate: Column, days: int | None = None
) -> Column:
    """Return the smoothed short rate over the preceding `days` days (default: all). Expects one row per key and day."""
    date_window = Window.partitionBy(*partition_by).orderBy(F.unix_date("report_date"))
    lookback_window = date_window.rangeBetween(
        -days if days else Window.unboundedPreceding, -1
    )
    n_short, n_items = (
        null_to_zero(F.sum(column).over(lookback_window))
        for column in ("n_short", "n_items")
    )
    return (n_short + _PRIOR_ITEMS * prior_rate) / (n_items + _PRIOR_ITEMS)


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def _compute_roc_auc(predictions: DataFrame, score_column: str) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
        predictions
    )
