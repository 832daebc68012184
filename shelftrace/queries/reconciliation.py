"""Queries that reconcile ordered and despatched quantities by line, by material and net per item."""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.model import RUN_KEY
from shelftrace.plans import shortfall
from shelftrace.plans.orders import is_reported
from shelftrace.queries.cleaning import CLEAN_DEMAND_SQL, MOVEMENTS_SQL
from shelftrace.runtime import run_in_parallel, materialize, scratch_folder
from shelftrace.sinks.csv import FileSortSpec, write_new_csv, write_sorted_csv
from shelftrace.sources.warehouse import (
    Warehouse,
    run_with_small_partitions,
    get_table_path,
)


def line_reconciliation_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every order line with its despatch and classify it as missing, short, exact or over."""
    return shortfall.line_outcomes(Warehouse.open(spark, data_dir))


LINE_RECONCILIATION_FULL_SQL = f"""
SELECT site, report_date, delivery, dlv_ty, ship_to, material, dlv_qty, quantity,
       dlv_qty + coalesce(quantity, 0) AS diff,
       CASE WHEN quantity IS NULL THEN 'missing' WHEN diff > 0 THEN 'short' WHEN diff < 0 THEN 'over'
            ELSE 'exact' END AS outcome
FROM ({CLEAN_DEMAND_SQL})
LEFT JOIN (SELECT DISTINCT site, report_date, delivery, material, quantity FROM ({MOVEMENTS_SQL}))
USING (site, report_date, delivery, material)
"""


def line_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export order lines with a despatch mismatch to CSV, both combined and partitioned by reported delivery type."""
    shortfall_df = materialize(
        shortfall.line_shortfall(Warehouse.open(spark, data_dir))
    )
    output_dir = scratch_folder(spark, "line_shortfall")
    run_in_parallel(
        spark,
        lambda: write_new_csv(shortfall_df, f"{output_dir}/all"),
        lambda: write_new_csv(
            shortfall_df.filter(is_reported()), f"{output_dir}/by_type", ["dlv_ty"]
        ),
    )
    return shortfall_df


LINE_SHORTFALL_SQL = f"""
SELECT * EXCLUDE (outcome), CASE WHEN quantity IS NULL THEN 'left_only' ELSE 'both' END AS merge_tag
FROM ({LINE_RECONCILIATION_FULL_SQL}) WHERE diff <> 0
"""


def material_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undelivered units per run, reported delivery type and material (the demand side of the report)."""
    return shortfall.material_shortfall(Warehouse.open(spark, data_dir))


MATERIAL_SHORTFALL_SQL = f"""
SELECT site, report_date, dlv_ty, material, sum(diff)::BIGINT AS diff
FROM ({LINE_SHORTFALL_SQL}) WHERE dlv_ty IN ('ZLFA', 'ZLFS') GROUP BY ALL
"""


def material_shortfall_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's shortfall for all delivery types to CSV, with separate under- and over-despatch columns."""
    shortfall_df = run_with_small_partitions(
        spark, data_dir, shortfall.shortfall_and_excess
    )
    return write_sorted_csv(
        shortfall_df,
        scratch_folder(spark, "all_types"),
        RUN_KEY,
        FileSortSpec(["dlv_ty", "material"]),
    )


MATERIAL_SHORTFALL_ALL_TYPES_SQL = f"""
SELECT site, report_date, dlv_ty, material, sum(diff)::BIGINT AS diff,
       sum(greatest(diff, 0))::BIGINT AS short_units, sum(greatest(-diff, 0))::BIGINT AS over_units
FROM ({LINE_SHORTFALL_SQL}) GROUP BY site, report_date, dlv_ty, material
"""


def net_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered and shipped totals per delivery and material, so that split and repeated lines net out."""
    return shortfall.items(Warehouse.open(spark, data_dir))


NET_RECONCILIATION_SQL = f"""
SELECT site, report_date, delivery, material, dlv_ty, ship_to, ordered,
       coalesce(issued, 0) AS shipped, ordered - coalesce(issued, 0) AS diff
FROM (SELECT site, report_date, delivery, material, min(dlv_ty) AS dlv_ty, min(ship_to) AS ship_to,
             sum(dlv_qty)::BIGINT AS ordered
      FROM ({CLEAN_DEMAND_SQL}) GROUP BY ALL)
LEFT JOIN (SELECT site, report_date, delivery, material, -sum(quantity)::BIGINT AS issued
           FROM ({MOVEMENTS_SQL}) GROUP BY ALL)
USING (site, report_date, delivery, material)
"""

SHORT_ITEMS_SQL = f"SELECT * FROM ({NET_RECONCILIATION_SQL}) WHERE diff > 0"


def reconcile_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order totals in `orders` with their `lineitem` rows, reusing the despatch reconciliation logic."""
    orders, order_lines = (
        spark.read.parquet(get_table_path(data_dir, name))
        for name in ("orders", "lineitem")
    )
    return shortfall.find_order_value_mismatches(orders, order_lines)


RECONCILE_ORDER_VALUES_SQL = """
SELECT o_orderkey, expected, actual, (expected - coalesce(actual, 0))::DECIMAL(18, 2) AS diff,
       CASE WHEN actual IS NULL THEN 'left_only' ELSE 'both' END AS merge_tag
FROM (SELECT o_orderkey, try_cast(o_totalprice AS DECIMAL(18, 2)) AS expected FROM orders
      WHERE abs(o_totalprice) < 1e12)
LEFT JOIN (SELECT l_orderkey AS o_orderkey, sum(l_extendedprice::DECIMAL(18, 2))::DECIMAL(18, 2) AS actual
           FROM lineitem WHERE abs(l_extendedprice) < 1e12 GROUP BY ALL)
USING (o_orderkey)
WHERE diff <> 0
"""
