"""Attribute undelivered units to the warehouse storage areas that hold their stock."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero, percent, sum_quantity
from shelftrace.model import (
    NEED_KEY,
    NO_STOCK,
    QUANTITY_TYPE,
    REPORT_KEY,
    REPORTED_TYPES,
    RUN_KEY,
)
from shelftrace.operators.allocate import allocate
from shelftrace.operators.joins import lookup_join, materialize_lookup, union_all
from shelftrace.operators.running import with_row_numbers
from shelftrace.plans.orders import is_reported
from shelftrace.plans.shortfall import is_short, material_shortfall, short_items
from shelftrace.plans.stock import aggregate_stock_by_area
from shelftrace.sources.warehouse import Warehouse

ALLOCATION_FIELDS = ["diff", "avail_st", "merge_tag", "net"]


def with_area_rank(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the `area_rank` of each row's `str_area`."""
    return df.join(warehouse["storage_areas"], "str_area", "left")


def trace(
    warehouse: Warehouse,
    needs: DataFrame | None = None,
    stock: DataFrame | None = None,
    *,
    on: Sequence[str] = (*RUN_KEY, "material"),
    area_order: Column | None = None,
    negative: Literal["carry", "clamp"] = "carry",
) -> DataFrame:
    """Allocate `needs` to `stock`, which default to the warehouse's `material_shortfall` and `aggregate_stock_by_area`.

    Areas are prioritized by ascending `area_rank` unless `area_order` is given. Stock is attributed,
    not reserved: each delivery type is allocated independently against the full snapshot.
    """
    return allocate(
        material_shortfall(warehouse) if needs is None else needs,
        with_area_rank(
            aggregate_stock_by_area(warehouse) if stock is None else stock, warehouse
        ),
        on=on,
        need="diff",
        supply=F.coalesce(
            *(
                F.when(F.col("dlv_ty") == dlv_ty, F.col(dlv_ty))
                for dlv_ty in REPORTED_TYPES
            )
        ),
        bucket="str_area",
        priority=[
            F.asc_nulls_last("area_rank") if area_order is None else area_order,
            "str_area",
        ],
        negative=negative,
    ).withColumnRenamed("available", "avail_st")


def with_report_row_numbers(allocation: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Materialize the allocation and add a 0-based `row_no` within each report.

    Materials without stock sort first, followed by stocked areas, then remainders.
    """
    order = ["section", "material", F.asc_nulls_last("area_rank"), "str_area"]
    numbered = with_row_numbers(
        with_area_rank(allocation, warehouse), REPORT_KEY, order, "place"
    )
    return numbered.select(
        *NEED_KEY, "str_area", (F.col("place") - 1).alias("row_no"), *ALLOCATION_FIELDS
    )


def filter_outstanding(allocation: DataFrame) -> DataFrame:
    """Return the rows with a nonzero outstanding quantity."""
    return allocation.filter(F.col("diff") != 0)


def detail(allocation: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build the detail report by numbering all allocation rows, then filtering to the outstanding ones."""
    return filter_outstanding(with_report_row_numbers(allocation, warehouse))


def area_totals(allocation: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return total `net` (of any sign) and the count of `materials` with positive `net`, per report and area."""
    totals = allocation.groupBy(*REPORT_KEY, "str_area").agg(
        sum_quantity("net").alias("net"),
        F.count_if(F.col("net") > 0).alias("materials"),
    )
    return with_area_rank(totals, warehouse).select(
        *REPORT_KEY, "str_area", "area_rank", "net", "materials"
    )


def area_summary(allocation: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build the chart data: each report's positive area totals, with percentages and labels."""
    net = F.col("net")
    return (
        area_totals(allocation, warehouse)
        .filter(net > 0)
        .drop("materials")
        .withColumn(
            "pct", percent(net, F.sum(net).over(Window.partitionBy(*REPORT_KEY)))
        )
        .withColumn("pct_text", F.concat(F.col("pct").cast("string"), F.lit("%")))
        .withColumn(
            "label", F.concat_ws(" : ", "str_area", net.cast("long").cast("string"))
        )
    )


def assign_main_areas(needs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `main_area`, the area with the largest allocation for each need, breaking ties by lowest `area_rank`."""
    id_cols = [name for name in needs.columns if name != "diff"]
    allocation = with_area_rank(trace(warehouse, needs), warehouse)
    return allocation.groupBy(*id_cols).agg(
        F.sum("net").cast("long").alias("diff"),
        F.min_by("str_area", F.struct(-F.col("net"), "area_rank")).alias("main_area"),
    )


def with_main_area(
    lines: DataFrame, allocation: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Add the `main_area` of each line's need from `allocation`, or null if there is no matching need."""
    main_area = F.min_by("str_area", F.struct(-F.col("net"), "area_rank")).alias(
        "main_area"
    )
    return lookup_join(
        lines,
        with_area_rank(allocation, warehouse).groupBy(*NEED_KEY).agg(main_area),
        NEED_KEY,
        "left",
    )


def totals_on_latest_snapshot(warehouse: Warehouse) -> DataFrame:
    """Compute area totals. A run without a snapshot falls back to its site's latest earlier snapshot in full."""
    run_dates = union_all(
        warehouse["demand_lines"].select(*RUN_KEY),
        warehouse["stock_bins"].select(
            *RUN_KEY, F.col("report_date").alias("taken_on")
        ),
    )
    as_of_window = Window.partitionBy("site").orderBy("report_date")
    latest_snapshots = materialize_lookup(
        run_dates.groupBy(*RUN_KEY)
        .agg(F.max("taken_on").alias("taken_on"))
        .select(*RUN_KEY, F.max("taken_on").over(as_of_window).alias("snapshot_date"))
    )
    allocation = trace(
        warehouse,
        material_shortfall(warehouse).join(latest_snapshots, RUN_KEY),
        aggregate_stock_by_area(warehouse).withColumnRenamed(
            "report_date", "snapshot_date"
        ),
        on=["site", "snapshot_date", "material"],
    )
    return allocation.groupBy(*REPORT_KEY, "str_area", "snapshot_date").agg(
        sum_quantity("net").alias("net")
    )


def compare_area_orders(warehouse: Warehouse, **area_orders: Column) -> DataFrame:
    """Return totals per report and area, with one column for each named sort order in `area_orders`."""
    needs = material_shortfall(warehouse)
    stock = aggregate_stock_by_area(warehouse)
    return _pivot_area_totals(
        {
            name: trace(warehouse, needs, stock, area_order=order)
            for name, order in area_orders.items()
        }
    )


def compare_matching(warehouse: Warehouse) -> DataFrame:
    """Compare totals per report and area from line-level needs with those from net item-level shortfalls."""
    stock = aggregate_stock_by_area(warehouse)
    item_needs = (
        short_items(warehouse)
        .filter(is_reported())
        .groupBy(*NEED_KEY)
        .agg(F.sum("diff").alias("diff"))
    )
    totals = _pivot_area_totals(
        {
            "net_by_line": trace(warehouse, stock=stock),
            "net_by_item": trace(warehouse, item_needs, stock),
        }
    )
    return totals.withColumn(
        "overstated", (F.col("net_by_line") - F.col("net_by_item")).cast(QUANTITY_TYPE)
    )


def _pivot_area_totals(allocations: dict[str, DataFrame]) -> DataFrame:
    dfs = (
        df.select(*REPORT_KEY, "str_area", F.col("net").alias(name))
        for name, df in allocations.items()
    )
    return (
        union_all(*dfs)
        .groupBy(*REPORT_KEY, "str_area")
        .agg(*(sum_quantity(name).alias(name) for name in allocations))
    )


def shared_allocation(warehouse: Warehouse) -> DataFrame:
    """Allocate the positive needs of all delivery types from a shared stock pool to avoid double counting.

    The first type can use all of its eligible stock; each later type is also capped by the remaining pool.
    """
    material_key = ["material", *RUN_KEY]
    needs = (
        material_shortfall(warehouse)
        .filter(is_short())
        .groupBy(*material_key)
        .agg(
            *(
                F.sum(F.when(F.col("dlv_ty") == t, F.col("diff"))).alias(f"need_{t}")
                for t in REPORTED_TYPES
            )
        )
    )
    needs_with_stock = needs.join(
        with_area_rank(aggregate_stock_by_area(warehouse), warehouse), material_key
    )
    buckets = union_all(needs_with_stock, needs.withColumn("str_area", F.lit(NO_STOCK)))

    is_remainder = F.col("str_area") == NO_STOCK
    priority_window = Window.partitionBy(*material_key).orderBy(
        is_remainder, F.asc_nulls_last("area_rank"), "str_area"
    )
    preceding_window = priority_window.rowsBetween(Window.unboundedPreceding, -1)
    for index, dlv_ty in enumerate(REPORTED_TYPES):
        need = null_to_zero(f"need_{dlv_ty}")
        available = F.least(null_to_zero(dlv_ty), "pool") if index else F.col(dlv_ty)
        supply = F.when(is_remainder, need).otherwise(F.greatest(available, F.lit(0)))
        allocated = F.least(
            supply,
            F.greatest(
                need - null_to_zero(F.sum(supply).over(preceding_window)), F.lit(0)
            ),
        )
        buckets = buckets.withColumn(dlv_ty, allocated.cast(QUANTITY_TYPE)).withColumn(
            "pool", F.col("pool") - F.col(dlv_ty)
        )

    allocation_by_type = buckets.unpivot(
        [*material_key, "str_area"], list(REPORTED_TYPES), "dlv_ty", "net"
    )
    return allocation_by_type.filter(F.col("net") > 0).select(
        *NEED_KEY, "str_area", "net"
    )
