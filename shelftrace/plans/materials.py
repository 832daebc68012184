"""Shortfall analysis by material."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.conditions import first_matching_label
from shelftrace.model import REPORT_KEY, RUN_KEY
from shelftrace.operators.cooccurrence import find_frequent_pairs
from shelftrace.operators.joins import KeySet, lookup_join, materialize_lookup
from shelftrace.operators.running import with_running_totals
from shelftrace.plans.attribution import assign_main_areas
from shelftrace.plans.shortfall import is_short, material_shortfall, short_items
from shelftrace.runtime import materialize, materialize_with_metrics
from shelftrace.sources.warehouse import Warehouse


def worst_materials(warehouse: Warehouse, top_n: int = 10) -> DataFrame:
    """Return each report's `top_n` shortfalls, with the area holding most of each and the material's most frequent description."""
    rank_window = Window.partitionBy(*REPORT_KEY).orderBy(F.desc("diff"), "material")
    # Spark also applies the row number limit before the shuffle, so a large report does not skew one partition.
    top_shortfalls = materialize(
        material_shortfall(warehouse)
        .filter(is_short())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    stock = KeySet.of(top_shortfalls, ["material"]).inside(warehouse["stock_bins"])
    descriptions = (
        stock.filter(F.col("description").isNotNull())
        .groupBy("material", "description")
        .count()
        .groupBy("material")
        .agg(
            F.min(F.struct(-F.col("count"), "description"))["description"].alias(
                "description"
            )
        )
    )
    shortfalls_with_area = assign_main_areas(
        top_shortfalls, warehouse.having(stock_bins=stock)
    )
    return lookup_join(shortfalls_with_area, descriptions, ["material"], "left").select(
        *REPORT_KEY,
        F.col("place").cast("long"),
        "material",
        "diff",
        "main_area",
        "description"
    )


def pareto_classification(warehouse: Warehouse) -> DataFrame:
    """Rank materials by undelivered units and assign ABC classes: A (first 80% of units), B (next 15%) and C."""
    units = F.col("short_units")
    totals, metrics = materialize_with_metrics(
        material_shortfall(warehouse)
        .filter(is_short())
        .groupBy("material")
        .agg(F.sum("diff").alias("short_units")),
        grand_total=F.sum(units),
    )
    grand_total = F.lit(metrics["grand_total"]).cast("long")
    ranked = with_running_totals(
        totals, [], [units.desc(), "material"], place=F.lit(1), units_so_far=units
    )
    scaled_prior_units = (F.col("units_so_far") - units) * 100
    return ranked.select(
        "material",
        units,
        "place",
        (F.col("units_so_far") / grand_total).alias("running_share"),
        first_matching_label(
            A=scaled_prior_units < grand_total * 80,
            B=scaled_prior_units < grand_total * 95,
            otherwise="C",
        ).alias("abc_class"),
    )


def streaks(warehouse: Warehouse, min_days: int = 3) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which a material is short."""
    series_key = ["site", "dlv_ty", "material"]
    latest_dates = materialize_lookup(
        warehouse["demand_lines"]
        .groupBy("site")
        .agg(F.max("report_date").alias("latest_date"))
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    row_number = F.row_number().over(
        Window.partitionBy(*reversed(series_key)).orderBy("report_date")
    )
    return (
        material_shortfall(warehouse)
        .filter(is_short())
        .withColumn("streak", F.unix_date("report_date") - row_number)
        .groupBy(*series_key, "streak")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.sum("diff").alias("short_units"),
        )
        .filter(F.col("n_days") >= min_days)
        .join(latest_dates, "site")
        .withColumn("still_open", F.col("last_date") == F.col("latest_date"))
        .drop("streak", "latest_date")
    )


def short_material_pairs(warehouse: Warehouse, min_deliveries: int = 3) -> DataFrame:
    """Find pairs of materials that are short in the same delivery at least `min_deliveries` times."""
    pairs = find_frequent_pairs(
        short_items(warehouse), ["delivery", *RUN_KEY], "material", min_deliveries
    )
    return pairs.withColumnsRenamed(
        {"member_a": "material_a", "member_b": "material_b"}
    )
