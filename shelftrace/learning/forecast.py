"""Forecast a week of daily demand per site and material."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero
from shelftrace.learning.holdout import TEST_DAYS, get_test_start_date, write_scores
from shelftrace.operators.joins import materialize_lookup, union_all
from shelftrace.plans.orders import valid_demand
from shelftrace.runtime import materialize, materialize_with_metrics
from shelftrace.sources.warehouse import Warehouse

_SERIES_KEY = ["site", "material"]


def forecast_demand(
    warehouse: Warehouse, output: str, start_date: date | None = None
) -> DataFrame:
    """Return `forecast` and `actual` demand for the week from `start_date`, which defaults to the test week.

    Demand for most materials is intermittent and lumpy, so the forecast uses a median rather than a mean. It takes
    the median deseasonalized demand over all earlier days on which the site took orders, then reapplies the site's
    weekly seasonality. The total absolute errors of the forecast and of a seasonal naive baseline (repeating the
    previous week) are written to `<output>/scores`.
    """
    start_date = start_date or get_test_start_date(warehouse)
    day, demand = F.col("day"), F.col("demand")
    daily_demand = materialize(
        valid_demand(warehouse)
        .filter(F.col("report_date") < start_date + timedelta(days=TEST_DAYS))
        .groupBy(
            *_SERIES_KEY, F.datediff("report_date", F.lit(start_date)).alias("day")
        )
        .agg(F.sum("dlv_qty").alias("units"), F.count("*").alias("n_lines"))
    )
    history = daily_demand.filter(day < 0)
    seasonality = materialize_lookup(_compute_weekly_seasonality(history))

    demand_by_day = F.map_from_entries(F.collect_list(F.struct(day, "units"))).alias(
        "demand"
    )
    last_two_weeks = (
        daily_demand.filter(day >= -7).groupBy(*_SERIES_KEY).agg(demand_by_day)
    )
    forecasts = (
        _compute_median_levels(history.join(seasonality, "site"))
        .join(last_two_weeks, _SERIES_KEY, "left")
        .join(seasonality, "site")
        .withColumn("day", F.explode(F.lit(list(range(TEST_DAYS)))))
        .select(
            *_SERIES_KEY,
            F.date_add(F.lit(start_date), day).alias("report_date"),
            null_to_zero(demand[day]).alias("actual"),
            F.greatest(F.col("level") * F.col("weights")[day % 7], F.lit(0.0)).alias(
                "forecast"
            ),
            null_to_zero(demand[day - 7]).alias("baseline"),
        )
    )

    methods = ("forecast", "baseline")
    materialized, errors = materialize_with_metrics(
        forecasts,
        **{name: F.sum(F.abs(F.col(name) - F.col("actual"))) for name in methods},
    )
    write_scores(
        warehouse.spark,
        output,
        "total_absolute_error",
        {name: errors[name] for name in methods},
    )
    return materialized.drop("baseline")


def _compute_weekly_seasonality(history: DataFrame) -> DataFrame:
    """Return each site's number of days with orders (`open_days`) and mean line count per weekday (`weights`)."""
    return (
        history.groupBy("site", "day")
        .agg(F.sum("n_lines").alias("n_lines"))
        .groupBy("site", F.pmod("day", 7).alias("weekday"))
        .agg(F.count("*").alias("n_days"), F.avg("n_lines").alias("weight"))
        .groupBy("site")
        .agg(
            F.sum("n_days").alias("open_days"),
            F.map_from_entries(F.collect_list(F.struct("weekday", "weight"))).alias(
                "weights"
            ),
        )
    )


def _compute_median_levels(history: DataFrame) -> DataFrame:
    """Return each series' median `level`, weighted by day count. Open days without demand count as level 0."""
    level = (F.col("units") / F.col("weights")[F.pmod("day", 7)]).alias("level")
    zero_demand_days = (F.max("open_days") - F.count("*")).alias("n_days")
    levels = union_all(
        history.select(*_SERIES_KEY, level, F.lit(1).alias("n_days")),
        history.groupBy(*_SERIES_KEY).agg(F.lit(0.0).alias("level"), zero_demand_days),
    )
    return levels.groupBy(*_SERIES_KEY).agg(
        F.percentile("level", 0.5, F.col("n_days")).alias("level")
    )
