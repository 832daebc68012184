"""Inventory health and stock data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.plans import inventory
from shelftrace.queries.cleaning import (
    CLEAN_DEMAND_SQL,
    CLEAN_STOCK_SQL,
    MAPPED_STOCK_SQL,
    MOVEMENTS_SQL,
    PARSED_STOCK_SQL,
)
from shelftrace.queries.reconciliation import SHORT_ITEMS_SQL
from shelftrace.sources.warehouse import Warehouse


def hidden_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stock that each cleaning rule excludes from the report, per run and delivery type."""
    return inventory.hidden_stock(Warehouse.open(spark, data_dir))


HIDDEN_STOCK_SQL = f"""
SELECT site, report_date, dlv_ty,
       CASE WHEN NOT is_complete THEN 'incomplete' WHEN is_removed THEN 'removed_type'
            WHEN is_excluded THEN 'excluded_bin' WHEN str_area IS NULL THEN 'unmapped_type'
            WHEN avail_st IS NULL THEN 'junk_quantity' END AS reason,
       count(*) AS n_rows, coalesce(sum(avail_st), 0)::DECIMAL(18, 3) AS units
FROM (SELECT *, unnest(['ZLFA', 'ZLFS']) AS dlv_ty FROM ({PARSED_STOCK_SQL}) WHERE avail_st IS DISTINCT FROM 0)
LEFT JOIN storage_types USING (typ)
LEFT JOIN (SELECT DISTINCT *, true AS is_excluded FROM bin_exclusions) USING (dlv_ty, storage_bin)
WHERE reason IS NOT NULL GROUP BY ALL
"""


def unmapped_storage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find storage types with no area mapping, whose stock is dropped from the report and inflates `NoStock`."""
    return inventory.unmapped_types(Warehouse.open(spark, data_dir))


UNMAPPED_STORAGE_TYPES_SQL = f"""
SELECT site, typ, count(*) AS n_rows, count(DISTINCT material) AS materials, min(report_date) AS first_date, last_date,
       coalesce(sum(avail_st) FILTER (WHERE report_date = last_date), 0)::DECIMAL(18, 3) AS last_units
FROM (SELECT *, max(report_date) OVER (PARTITION BY site, typ) AS last_date
      FROM ({CLEAN_STOCK_SQL}) LEFT JOIN storage_types USING (typ) WHERE str_area IS NULL AND is_removed IS NOT TRUE)
GROUP BY site, typ, last_date
"""


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each area's stock by age band, to identify goods stuck in totes, chutes or goods-in."""
    return inventory.ageing(Warehouse.open(spark, data_dir))


PLACEMENT_DATE_SQL = r"""
CASE WHEN regexp_full_match(lst_plcmnt, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND lst_plcmnt NOT LIKE '%0000'
     THEN try_strptime(lst_plcmnt, '%d.%m.%Y')::DATE END
"""

STOCK_AGEING_SQL = f"""
SELECT site, report_date, str_area,
       CASE WHEN days IS NULL OR days < 0 THEN 'unknown' WHEN days <= 2 THEN '0-2' WHEN days <= 7 THEN '3-7'
            WHEN days <= 30 THEN '8-30' WHEN days <= 180 THEN '31-180' ELSE '181+' END AS age_band,
       count(*) AS n_rows, count(DISTINCT material) AS materials, sum(avail_st)::DECIMAL(18, 3) AS units
FROM (SELECT *, report_date + 1 - ({PLACEMENT_DATE_SQL}) AS days FROM ({MAPPED_STOCK_SQL}) WHERE avail_st > 0)
GROUP BY ALL
"""


def stock_movement_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile consecutive snapshots with the day's despatches to find implied receipts and unexplained losses."""
    return inventory.movement_balance(Warehouse.open(spark, data_dir))


STOCK_MOVEMENT_BALANCE_SQL = f"""
SELECT site, report_date, material, sum(at_start)::DECIMAL(18, 3) AS opening, sum(at_end)::DECIMAL(18, 3) AS closing,
       sum(issued)::BIGINT AS shipped, sum(at_end - at_start + issued)::DECIMAL(18, 3) AS unexplained
FROM (SELECT site, report_date + 1 AS report_date, material, coalesce(avail_st, 0) AS at_start, 0 AS at_end, 0 AS issued
      FROM ({CLEAN_STOCK_SQL})
      UNION ALL SELECT site, report_date, material, 0, coalesce(avail_st, 0), 0 FROM ({CLEAN_STOCK_SQL})
      UNION ALL SELECT site, report_date, material, 0, 0, -quantity FROM ({MOVEMENTS_SQL}))
SEMI JOIN (SELECT site, report_date FROM stock_bins INTERSECT SELECT site, report_date + 1 FROM stock_bins)
USING (site, report_date)
GROUP BY ALL
"""


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per site and material at recent demand, net of the day's undelivered units."""
    return inventory.days_of_cover(Warehouse.open(spark, data_dir))


STOCK_COVER_SQL = f"""
WITH runs AS (SELECT DISTINCT site, report_date FROM stock_bins),
held AS (SELECT site, report_date, material, sum(avail_st) AS units FROM ({MAPPED_STOCK_SQL}) GROUP BY ALL),
lacking AS (SELECT site, report_date, material, sum(diff) AS units FROM ({SHORT_ITEMS_SQL}) GROUP BY ALL),
recent AS (
    SELECT runs.site, runs.report_date, material, sum(dlv_qty) AS units
    FROM runs JOIN ({CLEAN_DEMAND_SQL}) d ON d.site = runs.site AND runs.report_date - d.report_date BETWEEN 0 AND 6
    GROUP BY ALL)
SELECT site, report_date, material, coalesce(held.units, 0)::DECIMAL(18, 3) AS on_hand,
       coalesce(lacking.units, 0)::BIGINT AS owed,
       coalesce(recent.units / least(7, report_date - first_day + 1), 0)::DOUBLE AS daily_demand,
       CASE WHEN daily_demand > 0 THEN greatest(on_hand - owed, 0)::DOUBLE / daily_demand END AS cover_days
FROM held FULL JOIN recent USING (site, report_date, material) LEFT JOIN lacking USING (site, report_date, material)
LEFT JOIN (SELECT site, min(report_date) AS first_day FROM demand_lines GROUP BY site) USING (site)
"""
