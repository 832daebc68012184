"""Queries that clean the order lines, goods movements and stock used by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.model import RUN_KEY
from shelftrace.plans import orders, stock
from shelftrace.runtime import run_in_parallel, scratch_folder
from shelftrace.sinks.csv import write_new_csv
from shelftrace.sinks.tables import write_new_table
from shelftrace.sources.warehouse import Warehouse


def clean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid order lines to a table, and quarantine the rest with a rejection reason."""
    warehouse = Warehouse.open(spark, data_dir)
    output_dir = scratch_folder(spark, "clean_demand")
    valid_lines = orders.valid_demand(warehouse).select(*RUN_KEY, *orders.DEMAND_FIELDS)
    rejected_lines = orders.demand_with_rejection_reason(warehouse).filter(
        F.col("reason").isNotNull()
    )
    written_lines, _ = run_in_parallel(
        spark,
        lambda: write_new_table(valid_lines, f"{output_dir}/kept"),
        lambda: write_new_table(rejected_lines, f"{output_dir}/set_aside"),
    )
    return written_lines


CLEAN_DEMAND_SQL = """
SELECT site, report_date, delivery, dlv_ty, ship_to, material, dlv_qty
FROM demand_lines ANTI JOIN store_exclusions USING (ship_to)
WHERE delivery IS NOT NULL AND dlv_ty IS NOT NULL AND ship_to IS NOT NULL
  AND material IS NOT NULL AND dlv_qty IS NOT NULL
"""


def clean_despatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the complete goods movements and count the occurrences of each."""
    return orders.distinct_despatch(Warehouse.open(spark, data_dir))


MOVEMENTS_SQL = """
SELECT *, reference AS delivery FROM despatch_lines
WHERE reference IS NOT NULL AND material IS NOT NULL AND quantity IS NOT NULL
"""

CLEAN_DESPATCH_SQL = f"""
SELECT site, report_date, reference, material, quantity, count(*) AS copies FROM ({MOVEMENTS_SQL}) GROUP BY ALL
"""


def clean_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete, non-empty stock rows as CSV, with their quantities parsed as numbers."""
    return write_new_csv(
        stock.get_valid_stock(Warehouse.open(spark, data_dir)),
        scratch_folder(spark, "clean_stock"),
    )


PARSED_STOCK_SQL = r"""
SELECT * EXCLUDE (avail_st),
       material IS NOT NULL AND sloc IS NOT NULL AND typ IS NOT NULL AND storage_bin IS NOT NULL
           AND avail_st IS NOT NULL AND lst_plcmnt IS NOT NULL AS is_complete,
       CASE WHEN regexp_full_match(replace(avail_st, ',', ''), ' *-?[0-9]{1,15}(\.[0-9]{1,3})? *')
            THEN trim(replace(avail_st, ',', ''))::DECIMAL(18, 3) END AS avail_st
FROM stock_bins
"""

CLEAN_STOCK_SQL = f"""
SELECT site, report_date, material, sloc, typ, storage_bin, avail_st, lst_plcmnt
FROM ({PARSED_STOCK_SQL}) WHERE is_complete AND avail_st IS DISTINCT FROM 0
"""


def usable_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stock rows per delivery type, filtering out removed storage types and excluded bins."""
    eligible = stock.usable_stock(Warehouse.open(spark, data_dir))
    return write_new_csv(eligible, scratch_folder(spark, "usable_stock"), ["dlv_ty"])


USABLE_STOCK_SQL = f"""
SELECT site, report_date, dlv_ty, material, typ, storage_bin, str_area, avail_st, lst_plcmnt
FROM (SELECT *, unnest(['ZLFA', 'ZLFS']) AS dlv_ty FROM ({CLEAN_STOCK_SQL}))
LEFT JOIN storage_types USING (typ)
ANTI JOIN bin_exclusions USING (dlv_ty, storage_bin)
WHERE is_removed IS NOT TRUE
"""


def stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum usable stock per run, delivery type, material and area, as the supply side of the report."""
    return stock.stock_position(Warehouse.open(spark, data_dir))


STOCK_POSITION_SQL = f"""
SELECT site, report_date, dlv_ty, material, str_area, coalesce(sum(avail_st), 0)::DECIMAL(18, 3) AS avail_st
FROM ({USABLE_STOCK_SQL}) WHERE str_area IS NOT NULL GROUP BY ALL
"""

MAPPED_STOCK_SQL = f"""
SELECT * FROM ({CLEAN_STOCK_SQL}) JOIN storage_types USING (typ) WHERE str_area IS NOT NULL AND NOT is_removed
"""
