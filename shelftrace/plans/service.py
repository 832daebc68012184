"""Store service-level metrics and shortfall recovery over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.dates import week_start
from shelftrace.functions.numbers import null_to_zero, fraction_where
from shelftrace.model import ITEM_KEY, REPORT_KEY, RUN_KEY
from shelftrace.operators.joins import lookup_join, union_all
from shelftrace.plans.orders import is_reported, valid_demand, valid_movements
from shelftrace.plans.shortfall import is_short, items
from shelftrace.sources.warehouse import Warehouse

# An order is an item tracked across days. A window partitioned by this key has one row per day.
_ORDER_KEY = ["delivery", "material", "site"]

# Prevents floating-point error from flagging a day when the spread is 0.
_RATE_TOLERANCE = 1e-9


def store_fill_rates(warehouse: Warehouse) -> DataFrame:
    """Compute the same-day fill rate and the counts of in-full and missed deliveries, per store and week.

    Filled quantity is capped at the ordered quantity, so excess on one item never offsets a shortfall on another.
    """
    ordered = F.col("ordered")
    filled = F.col("filled")
    deliveries = (
        items(warehouse)
        .filter(ordered > 0)
        .groupBy(*RUN_KEY, "delivery", "ship_to")
        .agg(
            F.sum(ordered).alias("ordered"),
            F.sum(F.greatest(F.least("shipped", ordered), F.lit(0))).alias("filled"),
        )
    )
    return deliveries.groupBy(
        "ship_to", week_start("report_date").alias("week_start")
    ).agg(
        F.sum(ordered).alias("ordered"),
        F.sum(filled).alias("filled"),
        (F.sum(filled) / F.sum(ordered)).alias("fill_rate"),
        F.count("*").alias("deliveries"),
        F.count_if(filled == ordered).alias("deliveries_in_full"),
        F.count_if(filled == 0).alias("deliveries_missed"),
    )


def unusual_days(warehouse: Warehouse, spreads: float = 5) -> DataFrame:
    """Compute each report's short-item rate and flag outliers more than `spreads` MADs above the median.

    The median and the median absolute deviation (MAD) are used so that one outlier does not mask another.
    """
    baseline_window = Window.partitionBy("site", "dlv_ty")
    deviation = F.col("short_rate") - F.col("usual_rate")
    return (
        items(warehouse)
        .filter(is_reported())
        .groupBy(*REPORT_KEY)
        .agg(fraction_where(is_short()).alias("short_rate"))
        .withColumn("usual_rate", F.median("short_rate").over(baseline_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(baseline_window))
        .withColumn(
            "is_unusual", deviation > spreads * F.col("spread") + _RATE_TOLERANCE
        )
    )


def daily_orders(warehouse: Warehouse) -> DataFrame:
    """Sum `ordered` and `shipped` per site, day, delivery and material; each is null on days with no source rows."""
    return (
        union_all(
            valid_demand(warehouse).select(*ITEM_KEY, "dlv_qty"),
            valid_movements(warehouse).select(*ITEM_KEY, "quantity"),
        )
        .groupBy(*ITEM_KEY)
        .agg(F.sum("dlv_qty").alias("ordered"), (-F.sum("quantity")).alias("shipped"))
    )


def late_recoveries(warehouse: Warehouse, days: int = 7) -> DataFrame:
    """Return each short item with the units `recovered` in the next `days` days and its `days_to_fill`."""
    epoch_day = F.unix_date("report_date")
    order_window = Window.partitionBy(*_ORDER_KEY).orderBy("day")
    cumulative_shipped = F.col("shipped_so_far")
    short_items = (
        daily_orders(warehouse)
        .withColumns(
            {"day": epoch_day, "diff": F.col("ordered") - null_to_zero("shipped")}
        )
        .withColumn("shipped_so_far", F.sum(null_to_zero("shipped")).over(order_window))
        .withColumn(
            "later",
            F.collect_list(F.struct("day", cumulative_shipped)).over(
                order_window.rangeBetween(1, days)
            ),
        )
        .filter(is_short())
    )
    filled_days = F.filter(
        "later",
        lambda entry: entry["shipped_so_far"] - cumulative_shipped >= F.col("diff"),
    )
    return short_items.select(
        *ITEM_KEY,
        "diff",
        null_to_zero(F.array_max("later")["shipped_so_far"] - cumulative_shipped).alias(
            "recovered"
        ),
        (F.array_min(filled_days)["day"] - epoch_day)
        .cast("long")
        .alias("days_to_fill"),
    )


def backlog(warehouse: Warehouse) -> DataFrame:
    """Compute the running backlog of undelivered units per site, material and day.

    An order is counted on the first day it appears, and its movements on the days they occur.
    The backlog is floored at 0, so excess despatch is not credited to later days.
    """
    ordered = F.col("ordered")
    shipped = F.col("shipped")
    first_order_date = F.min(F.when(ordered.isNotNull(), F.col("report_date"))).over(
        Window.partitionBy(*_ORDER_KEY)
    )
    daily_totals = (
        daily_orders(warehouse)
        .withColumn("first_listed", first_order_date)
        .withColumn(
            "ordered", F.when(F.col("report_date") == F.col("first_listed"), ordered)
        )
        .filter(
            F.col("first_listed").isNotNull()
            & (ordered.isNotNull() | shipped.isNotNull())
        )
        .groupBy("site", "material", "report_date")
        .agg(
            null_to_zero(F.sum(ordered)).alias("ordered"),
            null_to_zero(F.sum(shipped)).alias("shipped"),
        )
    )

    # A balance floored at 0 each day equals the running sum minus its running minimum, when that minimum is negative.
    cumulative_window = (
        Window.partitionBy("material", "site")
        .orderBy("report_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_totals.withColumn(
            "balance", F.sum(ordered - shipped).over(cumulative_window)
        )
        .withColumn(
            "backlog",
            F.col("balance")
            - F.least(F.min("balance").over(cumulative_window), F.lit(0)),
        )
        .drop("balance")
    )


def unserved_stores(
    warehouse: Warehouse, min_items: int = 10, min_excess: float = 0.5
) -> DataFrame:
    """Compare each store's short-item rate with that of peers that ordered the same material in the same run.

    `is_candidate` flags a store for the exclusion list if it has at least `min_items` items that peers also ordered
    and its short-item rate exceeds theirs by more than `min_excess`. Peer counts are a material's totals minus
    the store's own counts, which avoids a pairwise self-join.
    """
    material_key = ["material", *RUN_KEY]
    count_columns = ("n_items", "short_items")
    store_counts = (
        items(warehouse)
        .filter(F.col("ordered") > 0)
        .groupBy(*material_key, "ship_to")
        .agg(F.count("*").alias("n_items"), F.count_if(is_short()).alias("short_items"))
    )
    material_totals = store_counts.groupBy(*material_key).agg(
        *(F.sum(name).alias(f"all_{name}") for name in count_columns)
    )
    peer_items, peer_short_items = (
        F.col(f"all_{name}") - F.col(name) for name in count_columns
    )
    excess_share = (F.col("short_items") - F.col("expected_short")) / F.col("n_items")
    is_candidate = (F.col("n_items") >= min_items) & (
        excess_share > min_excess + _RATE_TOLERANCE
    )
    return (
        lookup_join(store_counts, material_totals, material_key)
        .filter(peer_items > 0)
        .groupBy("ship_to")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.sum(F.col("n_items") * (peer_short_items / peer_items)).alias(
                "expected_short"
            ),
        )
        .withColumns({"excess_share": excess_share, "is_candidate": is_candidate})
    )
