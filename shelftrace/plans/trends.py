"""Trends in undelivered units by warehouse area: time series, rollups and transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.dates import week_start
from shelftrace.functions.numbers import sum_quantity
from shelftrace.model import QUANTITY_TYPE, RUN_KEY
from shelftrace.operators.joins import KeySet
from shelftrace.plans.attribution import area_summary, assign_main_areas, trace
from shelftrace.plans.shortfall import is_short, material_shortfall
from shelftrace.sources.warehouse import Warehouse

CLEARED = "Cleared"


def daily_area_series(warehouse: Warehouse) -> DataFrame:
    """Return area totals for every day in each site's date range, with the daily change and a rolling 7-day sum."""
    series_key = ["site", "dlv_ty", "str_area"]
    site_window = Window.partitionBy("site")
    series_window = Window.partitionBy(*series_key).orderBy("reported_day")
    reported_day = F.col("reported_day")
    net = F.col("net")

    # Fill date gaps: each row generates the missing days after it, and a series' first row also those before it.
    start = F.when(
        F.lag(reported_day).over(series_window).isNull(), F.col("first_day")
    ).otherwise(reported_day)
    end = F.coalesce(F.lead(reported_day).over(series_window) - 1, "last_day")
    daily_totals = (
        area_summary(trace(warehouse), warehouse)
        .select(*series_key, F.unix_date("report_date").alias("reported_day"), net)
        .withColumns(
            {
                "first_day": F.min(reported_day).over(site_window),
                "last_day": F.max(reported_day).over(site_window),
            }
        )
        .withColumn("days", F.sequence(start, end))
        .withColumn("day", F.explode("days"))
        .withColumn(
            "net",
            F.when(F.col("day") == reported_day, net).otherwise(0).cast(QUANTITY_TYPE),
        )
    )

    daily_window = Window.partitionBy(*series_key).orderBy("day")
    return daily_totals.select(
        *series_key,
        F.date_from_unix_date("day").alias("report_date"),
        net,
        (net - F.lag(net).over(daily_window)).cast(QUANTITY_TYPE).alias("net_change"),
        F.sum(net)
        .over(daily_window.rowsBetween(-6, 0))
        .cast(QUANTITY_TYPE)
        .alias("net_7d"),
    )


def management_totals(warehouse: Warehouse) -> DataFrame:
    """Roll up attributed units and distinct materials by area, delivery type, site and week."""
    rollup_cols = ["str_area", "dlv_ty", "site", "week_start"]
    return (
        trace(warehouse)
        .filter(F.col("net") != 0)
        .withColumn("week_start", week_start("report_date"))
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id()))
            .cast("long")
            .alias("n_keys"),
            sum_quantity("net").alias("net"),
            F.count_distinct("material").alias("materials"),
        )
        .select("n_keys", *rollup_cols, "net", "materials")
    )


def area_transitions(warehouse: Warehouse) -> DataFrame:
    """Count next-day transitions from a short material's main area to the same area, another area or `Cleared`.

    A case is included only if its site has demand on the next day, since there is no report otherwise.
    """
    next_day_demand = warehouse["demand_lines"].withColumn(
        "report_date", F.date_sub("report_date", 1)
    )
    daily_window = Window.partitionBy("material", "site", "dlv_ty").orderBy(
        "report_date"
    )
    is_short_next_day = F.lead("report_date").over(daily_window) == F.date_add(
        "report_date", 1
    )
    transitions = assign_main_areas(
        material_shortfall(warehouse).filter(is_short()), warehouse
    ).withColumn(
        "to_area",
        F.when(is_short_next_day, F.lead("main_area").over(daily_window)).otherwise(
            CLEARED
        ),
    )

    origin_key = ["site", "dlv_ty", "from_area"]
    return (
        KeySet.of(next_day_demand, RUN_KEY)
        .inside(transitions.withColumnRenamed("main_area", "from_area"))
        .groupBy(*origin_key, "to_area")
        .agg(F.count("*").alias("n_cases"))
        .withColumn(
            "case_share",
            F.col("n_cases") / F.sum("n_cases").over(Window.partitionBy(*origin_key)),
        )
    )
