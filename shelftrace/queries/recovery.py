"""Shortfall recovery planning queries."""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.plans import recovery
from shelftrace.queries.allocation import ALLOCATION_CLAMPED_SQL
from shelftrace.queries.cleaning import (
    MAPPED_STOCK_SQL,
    STOCK_POSITION_SQL,
    USABLE_STOCK_SQL,
)
from shelftrace.queries.inventory import PLACEMENT_DATE_SQL
from shelftrace.queries.reconciliation import MATERIAL_SHORTFALL_SQL, SHORT_ITEMS_SQL
from shelftrace.sources.warehouse import Warehouse, run_with_small_partitions


def bin_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bin-level pick list for undelivered units, oldest stock first (FIFO)."""
    return recovery.pick_list(Warehouse.open(spark, data_dir))


BIN_PICK_LIST_SQL = f"""
SELECT site, report_date, dlv_ty, material, typ, storage_bin, str_area, placed_on,
       least(holding, net + holding - sum(holding) OVER visit)::DECIMAL(18, 3) AS pick_qty
FROM (SELECT site, report_date, dlv_ty, material, str_area, typ, storage_bin, sum(avail_st) AS holding,
             min({PLACEMENT_DATE_SQL}) AS placed_on
      FROM ({USABLE_STOCK_SQL}) WHERE avail_st > 0 GROUP BY ALL)
JOIN ({ALLOCATION_CLAMPED_SQL}) USING (site, report_date, dlv_ty, material, str_area)
WINDOW visit AS (PARTITION BY site, report_date, dlv_ty, material, str_area
                 ORDER BY placed_on NULLS LAST, typ, storage_bin)
QUALIFY pick_qty > 0
"""


def delivery_area_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each delivery's shortfall to areas, allocating the nearest areas to the lowest delivery numbers."""
    return recovery.delivery_areas(Warehouse.open(spark, data_dir))


DELIVERY_AREA_ATTRIBUTION_SQL = f"""
WITH takers AS (
    SELECT *, sum(diff) OVER (PARTITION BY site, report_date, dlv_ty, material ORDER BY delivery)::BIGINT AS asked
    FROM ({SHORT_ITEMS_SQL}) WHERE dlv_ty IN ('ZLFA', 'ZLFS')),
givers AS (
    SELECT *, sum(avail_st) OVER (PARTITION BY site, report_date, dlv_ty, material ORDER BY area_rank) AS offered
    FROM ({STOCK_POSITION_SQL}) JOIN storage_areas USING (str_area) WHERE avail_st > 0),
taken AS (
    SELECT site, report_date, delivery, material, str_area, dlv_ty, ship_to,
           (least(asked, offered) - greatest(asked - diff, offered - avail_st))::DECIMAL(18, 3) AS units
    FROM takers JOIN givers USING (site, report_date, dlv_ty, material) WHERE units > 0)
FROM taken
UNION ALL
SELECT site, report_date, delivery, material, 'NoStock', dlv_ty, ship_to,
       (diff - coalesce(sum(units), 0))::DECIMAL(18, 3)
FROM takers LEFT JOIN taken USING (site, report_date, delivery, material, dlv_ty, ship_to)
GROUP BY site, report_date, delivery, material, dlv_ty, ship_to, diff HAVING diff > coalesce(sum(units), 0)
"""


def site_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from sites with surplus stock to sites whose shortfall exceeds their own stock."""
    return recovery.site_transfers(Warehouse.open(spark, data_dir))


SITE_TRANSFER_PLAN_SQL = f"""
WITH balances AS (
    SELECT site, report_date, material, greatest(coalesce(held, 0), 0) - coalesce(needed, 0) AS spare
    FROM (SELECT site, report_date, material, sum(avail_st) AS held FROM ({MAPPED_STOCK_SQL}) GROUP BY ALL)
    FULL JOIN (SELECT site, report_date, material, sum(diff)::BIGINT AS needed
               FROM ({MATERIAL_SHORTFALL_SQL}) SEMI JOIN stock_bins USING (site, report_date)
               WHERE diff > 0 GROUP BY ALL)
    USING (site, report_date, material)),
queued AS (
    SELECT *, sum(abs(spare)) OVER (PARTITION BY report_date, material, spare > 0
                                    ORDER BY abs(spare) DESC, site) AS reach
    FROM balances)
SELECT report_date, material, giver.site AS from_site, taker.site AS to_site,
       (least(giver.reach, taker.reach)
        - greatest(giver.reach - giver.spare, taker.reach + taker.spare))::DECIMAL(18, 3) AS units
FROM queued giver JOIN queued taker USING (report_date, material)
WHERE giver.spare > 0 AND taker.spare < 0 AND units > 0
"""


def fair_share_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate limited stock evenly (max-min fairness) among stores with unfulfilled demand for a material."""
    return run_with_small_partitions(spark, data_dir, recovery.fair_shares)


FAIR_SHARE_ALLOCATION_SQL = f"""
WITH claimed_units AS (
    SELECT *, unnest(range(claim)) AS turn
    FROM (SELECT site, report_date, dlv_ty, material, ship_to, sum(diff)::BIGINT AS claim
          FROM ({SHORT_ITEMS_SQL}) WHERE dlv_ty IN ('ZLFA', 'ZLFS') GROUP BY ALL))
SELECT site, report_date, dlv_ty, material, ship_to, claim, count(*) FILTER (WHERE dealt <= supply) AS allotted
FROM (SELECT *, row_number() OVER (PARTITION BY site, report_date, dlv_ty, material ORDER BY turn, ship_to) AS dealt
      FROM claimed_units)
LEFT JOIN (SELECT site, report_date, dlv_ty, material, sum(avail_st) AS supply
           FROM ({STOCK_POSITION_SQL}) WHERE avail_st > 0 GROUP BY ALL)
USING (site, report_date, dlv_ty, material)
GROUP BY site, report_date, dlv_ty, material, ship_to, claim
"""


def complete_delivery_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which short deliveries opening stock can complete, allocating all-or-nothing, lowest number first."""
    return run_with_small_partitions(spark, data_dir, recovery.delivery_releases)


def recovery_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's short deliveries into independent waves, so that no two teams pick the same material."""
    return recovery.picking_waves(Warehouse.open(spark, data_dir))


RECOVERY_WAVES_SQL = f"""
WITH RECURSIVE lacking AS ({SHORT_ITEMS_SQL}),
links AS (
    SELECT DISTINCT site, report_date, one.delivery AS reached, other.delivery AS neighbour
    FROM lacking one JOIN lacking other USING (site, report_date, material)),
reach AS (
    SELECT site, report_date, reached AS origin, reached FROM links GROUP BY ALL HAVING min(neighbour) = reached
    UNION
    SELECT site, report_date, origin, neighbour FROM reach JOIN links USING (site, report_date, reached))
SELECT site, report_date, delivery, wave_id, count(*) OVER wave AS wave_deliveries,
       (sum(units) OVER wave)::BIGINT AS wave_units
FROM (SELECT site, report_date, reached AS delivery, min(origin) AS wave_id FROM reach GROUP BY ALL)
JOIN (SELECT site, report_date, delivery, sum(diff) AS units FROM lacking GROUP BY ALL)
USING (site, report_date, delivery)
WINDOW wave AS (PARTITION BY site, report_date, wave_id)
"""
