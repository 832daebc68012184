"""Approximate metrics computed from sketches, whose size is bounded regardless of data volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.dates import seconds_between, week_start
from shelftrace.model import RUN_KEY
from shelftrace.plans.orders import is_reported, valid_demand, valid_movements
from shelftrace.plans.shortfall import short_items
from shelftrace.sources.warehouse import Warehouse

_AFFECTED_COLUMNS = {
    "stores": "ship_to",
    "materials": "material",
    "deliveries": "delivery",
}
# 2 ** 14 registers give a standard error below 1% in at most 16 KB.
_HLL_PRECISION_BITS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def build_affected_sketches(warehouse: Warehouse) -> DataFrame:
    """Count short items per run and build HyperLogLog sketches of the affected stores, materials and deliveries."""
    sketches = (
        F.hll_sketch_agg(F.xxhash64(column), _HLL_PRECISION_BITS).alias(name)
        for name, column in _AFFECTED_COLUMNS.items()
    )
    return (
        short_items(warehouse)
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("short_items"), *sketches)
    )


def estimate_weekly_affected(sketches: DataFrame) -> DataFrame:
    """Merge the output of `build_affected_sketches` into approximate distinct counts per site and week."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _AFFECTED_COLUMNS
    )
    grouped_sketches = sketches.groupBy(
        "site", week_start("report_date").alias("week_start")
    )
    return grouped_sketches.agg(F.sum("short_items").alias("short_items"), *estimates)


def despatch_delays(warehouse: Warehouse) -> DataFrame:
    """Estimate quantiles of the seconds from order creation to first goods issue, per site and delivery type."""
    order_key = ["delivery", "material", "site"]
    grouped_demand = (
        valid_demand(warehouse).filter(is_reported()).groupBy(*order_key, "dlv_ty")
    )
    grouped_issues = (
        valid_movements(warehouse).filter(F.col("quantity") < 0).groupBy(*order_key)
    )
    delay = seconds_between("created_at", "posted_at")
    return (
        grouped_demand.agg(F.min("created_at").alias("created_at"))
        .join(grouped_issues.agg(F.min("posted_at").alias("posted_at")), order_key)
        .filter(delay >= 0)
        .groupBy("site", "dlv_ty")
        .agg(
            F.count("*").alias("n_orders"),
            F.percentile_approx(
                delay, list(_QUANTILES.values()), _PERCENTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def frequent_short_materials(
    warehouse: Warehouse, min_share: float = 0.002
) -> DataFrame:
    """Find materials that account for at least `min_share` of a site's short items.

    Materials below half of `min_share` are never returned. A frequent-items sketch with k counters has an error
    of at most 3.5 / k of the total. The sketch is sized to keep that error under a quarter of `min_share`,
    and the filter threshold is midway between `min_share / 2` and `min_share`.
    """
    n_counters = int(16 / min_share)
    n_candidates = int(2 / min_share)
    top_by_site = (
        short_items(warehouse)
        .groupBy("site")
        .agg(
            F.count("*").alias("site_items"),
            F.call_function(
                "approx_top_k",
                F.col("material"),
                F.lit(n_candidates),
                F.lit(n_counters),
            ).alias("top"),
        )
    )
    estimates = top_by_site.select(
        "site", F.inline("top").alias("material", "est_items"), "site_items"
    )
    return estimates.filter(
        F.col("est_items") >= 0.75 * min_share * F.col("site_items")
    )
