"""Learn the search order of storage areas from where stock decreased when short items were later despatched."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero
from shelftrace.learning.holdout import get_test_start_date, write_scores
from shelftrace.model import NO_STOCK, RUN_KEY
from shelftrace.operators.joins import KeySet, materialize_lookup
from shelftrace.plans.service import daily_orders
from shelftrace.plans.stock import aggregate_stock_by_area, shift_to_next_day
from shelftrace.runtime import materialize
from shelftrace.sources.warehouse import Warehouse

RECOVERY_DAYS = 7
# Smoothing prior: shrinks an area's score toward 0 as if this many additional cases had shown no effect.
_PRIOR_CASES = 20

_CASE_KEY = ["material", *RUN_KEY]


def learn_area_order(
    warehouse: Warehouse, output: str, recovery_days: int = RECOVERY_DAYS
) -> DataFrame:
    """Return a replacement for `storage_areas` with a learnt `area_rank` and its supporting statistics.

    A case is a day on which a site despatched units of an item that was short in the preceding `recovery_days`.
    Some areas lose stock every day regardless, so an area's `score` measures how much more often its stock
    decreased in such cases (`fall_rate`) than on other days (`usual_fall_rate`). Areas are ranked by score, then
    by their current rank; `NoStock` stays last.

    The test period is excluded from training. For both the learnt and the current order, the test-period excess
    fall rate of the top-ranked stocked area is written to `<output>/scores`.
    """
    is_training = F.col("report_date") < get_test_start_date(warehouse)
    is_case = F.col("is_case")
    stock_fell = F.col("fell")
    stock_changes = materialize(
        _compute_area_stock_changes(warehouse)
        .join(
            _find_recoveries(warehouse, recovery_days).withColumn(
                "is_case", F.lit(True)
            ),
            _CASE_KEY,
            "left",
        )
        .fillna(False, ["is_case"])
    )
    area_stats = (
        stock_changes.filter(is_training)
        .groupBy("str_area")
        .agg(
            F.count_if(is_case).alias("n_cases"),
            F.avg(F.when(is_case, stock_fell)).alias("fall_rate"),
            F.avg(F.when(~is_case, stock_fell)).alias("usual_fall_rate"),
        )
    )

    n_cases = null_to_zero("n_cases")
    score = (
        (null_to_zero("fall_rate") - null_to_zero("usual_fall_rate"))
        * n_cases
        / (n_cases + _PRIOR_CASES)
    )
    # The unpartitioned window is safe: it holds only one row per area in the rule table.
    area_rank = F.row_number().over(
        Window.orderBy(F.col("str_area") == NO_STOCK, F.desc("score"), "current_rank")
    )
    ranked_areas = materialize_lookup(
        warehouse["storage_areas"]
        .withColumnRenamed("area_rank", "current_rank")
        .join(area_stats, "str_area", "left")
        .withColumns({"n_cases": n_cases, "score": score})
        .withColumn("area_rank", area_rank.cast("long"))
    )

    excess_fall_rate = stock_fell - null_to_zero("usual_fall_rate")
    rank_columns = {"learnt": "area_rank", "current": "current_rank"}
    top_area_excess = (
        stock_changes.filter(is_case & ~is_training)
        .join(ranked_areas, "str_area")
        .groupBy(*_CASE_KEY)
        .agg(
            *(
                F.min_by(excess_fall_rate, rank).alias(name)
                for name, rank in rank_columns.items()
            )
        )
    )
    scores = (
        top_area_excess.agg(*(F.avg(name).alias(name) for name in rank_columns))
        .first()
        .asDict()
    )
    write_scores(warehouse.spark, output, "excess_fall_rate_of_first_area", scores)
    return ranked_areas.select(
        "str_area",
        "area_rank",
        "current_rank",
        "n_cases",
        "fall_rate",
        "usual_fall_rate",
        "score",
    )


def _find_recoveries(warehouse: Warehouse, lookback_days: int) -> DataFrame:
    """Return the runs and materials with a despatch of an item that was short in the preceding `lookback_days`."""
    date_window = Window.partitionBy("delivery", "material", "site").orderBy(
        F.unix_date("report_date")
    )
    was_short = F.bool_or(F.col("ordered") > null_to_zero("shipped")).over(
        date_window.rangeBetween(-lookback_days, -1)
    )
    flagged_orders = daily_orders(warehouse).withColumn("was_short", was_short)
    return (
        flagged_orders.filter(F.col("was_short") & (F.col("shipped") > 0))
        .select(*_CASE_KEY)
        .distinct()
    )


def _compute_area_stock_changes(warehouse: Warehouse) -> DataFrame:
    """Flag whether each area's opening stock of a material `fell` (1 or 0) during each run that has a snapshot."""
    date_window = Window.partitionBy("material", "site", "str_area").orderBy(
        F.unix_date("report_date")
    )
    closing_stock = null_to_zero(F.max("pool").over(date_window.rangeBetween(1, 1)))
    changes = aggregate_stock_by_area(warehouse).withColumn(
        "fell", (closing_stock < F.col("pool")).cast("double")
    )
    stocked_areas = shift_to_next_day(changes.filter(F.col("pool") > 0)).select(
        *_CASE_KEY, "str_area", "fell"
    )
    return KeySet.of(warehouse["stock_bins"], RUN_KEY).inside(stocked_areas)
