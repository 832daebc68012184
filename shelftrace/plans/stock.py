"""Clean, filter and aggregate raw bin snapshots into the usable stock for each report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.conditions import all_not_null
from shelftrace.functions.numbers import (
    null_to_zero,
    parse_stock_quantity,
    sum_quantity,
)
from shelftrace.model import NEED_KEY, QUANTITY_TYPE, REPORTED_TYPES, RUN_KEY
from shelftrace.sources.warehouse import Warehouse

STOCK_FIELDS = ["material", "sloc", "typ", "storage_bin", "avail_st", "lst_plcmnt"]


def get_snapshot_runs(warehouse: Warehouse) -> DataFrame:
    """Return the runs that have a stock snapshot, meaning at least one stock row."""
    return warehouse["stock_bins"].select(*RUN_KEY).distinct()


def shift_to_next_day(stock: DataFrame) -> DataFrame:
    """Add one day to `report_date`, so that each snapshot serves as the next day's opening stock.

    A snapshot is taken the morning after its own run.
    """
    return stock.withColumn("report_date", F.date_add("report_date", 1))


def parse_stock(warehouse: Warehouse) -> DataFrame:
    """Return all stock rows with `avail_st` parsed as a number (null if invalid) and an `is_complete` flag."""
    return warehouse["stock_bins"].withColumns(
        {
            "is_complete": all_not_null(STOCK_FIELDS),
            "avail_st": parse_stock_quantity(F.col("avail_st")),
        }
    )


def is_empty_bin() -> Column:
    """True where the quantity is zero. An unparseable quantity is treated as unknown, not zero."""
    return F.col("avail_st").eqNullSafe(0)


def get_valid_stock(warehouse: Warehouse) -> DataFrame:
    """Return complete stock rows for non-empty bins, keeping duplicates and negative quantities."""
    return (
        parse_stock(warehouse)
        .filter(F.col("is_complete") & ~is_empty_bin())
        .select(*RUN_KEY, *STOCK_FIELDS)
    )


def with_type_rules(stock: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `str_area` (null if unmapped) and `is_removed` from the storage type lookup table."""
    return stock.join(warehouse["storage_types"], "typ", "left").fillna(
        False, ["is_removed"]
    )


def with_bin_rules(stock: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add one bin exclusion flag per delivery type, for use by `is_bin_eligible`."""
    flags = (
        F.bool_or(F.col("dlv_ty") == dlv_ty).alias(f"excluded_for_{dlv_ty}")
        for dlv_ty in REPORTED_TYPES
    )
    return stock.join(
        warehouse["bin_exclusions"].groupBy("storage_bin").agg(*flags),
        "storage_bin",
        "left",
    )


def is_bin_eligible(dlv_ty: str) -> Column:
    """True where the row's bin is not excluded for `dlv_ty`. Requires the flags from `with_bin_rules`."""
    return ~F.col(f"excluded_for_{dlv_ty}").eqNullSafe(True)


def explode_by_delivery_type(stock: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Explode each row into one per reported `dlv_ty`, flagging eligible bins in `bin_counts`."""
    structs = (
        F.struct(
            F.lit(dlv_ty).alias("dlv_ty"), is_bin_eligible(dlv_ty).alias("bin_counts")
        )
        for dlv_ty in REPORTED_TYPES
    )
    return with_bin_rules(stock, warehouse).select(
        *stock.columns, F.inline(F.array(*structs))
    )


def get_mapped_stock(warehouse: Warehouse) -> DataFrame:
    """Return valid stock whose storage type is mapped to an area and not removed, ignoring bin exclusions."""
    enriched = with_type_rules(get_valid_stock(warehouse), warehouse)
    return enriched.filter(F.col("str_area").isNotNull() & ~F.col("is_removed")).drop(
        "is_removed"
    )


def usable_stock(warehouse: Warehouse) -> DataFrame:
    """Return the eligible stock rows for each delivery type. Unmapped storage types have a null `str_area`."""
    filtered = with_type_rules(get_valid_stock(warehouse), warehouse).filter(
        ~F.col("is_removed")
    )
    eligible = explode_by_delivery_type(filtered, warehouse).filter("bin_counts")
    return eligible.select(
        *NEED_KEY, "typ", "storage_bin", "str_area", "avail_st", "lst_plcmnt"
    )


def aggregate_stock_by_area(warehouse: Warehouse) -> DataFrame:
    """Sum stock per run, material and area into `pool` (all bins) and one column per delivery type.

    A type's column is null if no bin is eligible for it. The wide format shuffles each
    stock row once rather than once per type.
    """
    type_totals = (
        F.sum(F.when(is_bin_eligible(dlv_ty), null_to_zero("avail_st")))
        .cast(QUANTITY_TYPE)
        .alias(dlv_ty)
        for dlv_ty in REPORTED_TYPES
    )
    # A join infers not-null filters for its own keys only. Filtering here lets all uses in a plan reuse one shuffle.
    flagged = with_bin_rules(
        get_mapped_stock(warehouse).filter(all_not_null(RUN_KEY)), warehouse
    )
    return flagged.groupBy(*RUN_KEY, "material", "str_area").agg(
        sum_quantity("avail_st").alias("pool"), *type_totals
    )


def stock_position(warehouse: Warehouse) -> DataFrame:
    """Return total usable stock per report, material and area.

    Unparseable quantities count as 0. Zero and negative totals are kept.
    """
    structs = (
        F.struct(F.lit(dlv_ty).alias("dlv_ty"), F.col(dlv_ty).alias("avail_st"))
        for dlv_ty in REPORTED_TYPES
    )
    unpivoted = aggregate_stock_by_area(warehouse).select(
        *RUN_KEY, "material", "str_area", F.inline(F.array(*structs))
    )
    return unpivoted.filter(F.col("avail_st").isNotNull()).select(
        *NEED_KEY, "str_area", "avail_st"
    )
