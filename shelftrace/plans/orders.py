"""Validation and filtering of the order lines and goods movements used in reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.conditions import all_not_null, first_matching_label
from shelftrace.model import REPORTED_TYPES, RUN_KEY
from shelftrace.sources.warehouse import Warehouse

DEMAND_FIELDS = ["delivery", "dlv_ty", "ship_to", "material", "dlv_qty"]
DESPATCH_FIELDS = ["reference", "material", "quantity"]


def is_reported() -> Column:
    """Return a predicate matching rows whose delivery type is in `REPORTED_TYPES`."""
    return F.col("dlv_ty").isin(*REPORTED_TYPES)


def excluded_stores(warehouse: Warehouse) -> DataFrame:
    """Return the exclusion list's join keys: `ship_to`, plus the run key if exclusions are defined per run."""
    exclusions = warehouse["store_exclusions"]
    return exclusions.select(
        [name for name in (*RUN_KEY, "ship_to") if name in exclusions.columns]
    ).filter(all_not_null(["ship_to"]))


def valid_demand(warehouse: Warehouse) -> DataFrame:
    """Return complete order lines for stores that are not excluded, keeping duplicates."""
    exclusions = excluded_stores(warehouse)
    complete_lines = warehouse["demand_lines"].filter(
        all_not_null([*RUN_KEY, *DEMAND_FIELDS])
    )
    return complete_lines.join(exclusions, exclusions.columns, "left_anti")


def demand_with_rejection_reason(warehouse: Warehouse) -> DataFrame:
    """Return all order lines with a rejection `reason`, which is null for valid lines."""
    exclusions = excluded_stores(warehouse).distinct()
    flagged_lines = warehouse["demand_lines"].join(
        exclusions.withColumn("is_excluded", F.lit(True)), exclusions.columns, "left"
    )
    reason = first_matching_label(
        incomplete=~all_not_null(DEMAND_FIELDS), excluded_store=F.col("is_excluded")
    )
    return flagged_lines.withColumn("reason", reason).drop("is_excluded")


def valid_movements(warehouse: Warehouse) -> DataFrame:
    """Return complete goods movements, keeping duplicates and renaming `reference` to `delivery` to match order lines."""
    return (
        warehouse["despatch_lines"]
        .filter(all_not_null(DESPATCH_FIELDS))
        .withColumnRenamed("reference", "delivery")
    )


def distinct_despatch(warehouse: Warehouse) -> DataFrame:
    """Deduplicate complete goods movements within each run, recording the original row count as `copies`."""
    complete_movements = warehouse["despatch_lines"].filter(
        all_not_null(DESPATCH_FIELDS)
    )
    return complete_movements.groupBy(*RUN_KEY, *DESPATCH_FIELDS).agg(
        F.count("*").alias("copies")
    )
