"""Queries that allocate shortfalls to warehouse areas under the standard and alternative rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.model import NEED_KEY, QUANTITY_TYPE, REPORT_KEY
from shelftrace.plans import attribution
from shelftrace.queries.cleaning import MAPPED_STOCK_SQL, STOCK_POSITION_SQL
from shelftrace.queries.reconciliation import MATERIAL_SHORTFALL_SQL, SHORT_ITEMS_SQL
from shelftrace.runtime import scratch_folder
from shelftrace.sinks.csv import FileSortSpec, write_sorted_csv
from shelftrace.sources.warehouse import Warehouse


def stock_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each material's shortfall to the areas that hold its stock, and any remainder to `NoStock`."""
    allocation = attribution.trace(Warehouse.open(spark, data_dir))
    return allocation.select(*NEED_KEY, "str_area", *attribution.ALLOCATION_FIELDS)


# Recursive CTE that allocates `needs` against `position` one area at a time, by ascending or descending rank.
AREA_WALK_SQL = """
WITH RECURSIVE needs AS ({needs}),
stops AS (
    SELECT *, row_number() OVER (PARTITION BY site, report_date, dlv_ty, material
                                 ORDER BY area_rank {direction}) AS stop
    FROM ({position}) JOIN storage_areas USING (str_area)),
walk AS (
    SELECT site, report_date, dlv_ty, material, 1::BIGINT AS stop, diff::DECIMAL(18, 3) AS diff FROM needs
    UNION ALL
    SELECT site, report_date, dlv_ty, material, stop + 1, (diff - least(diff, avail_st))::DECIMAL(18, 3)
    FROM walk JOIN stops USING (site, report_date, dlv_ty, material, stop))
SELECT site, report_date, dlv_ty, material, coalesce(str_area, 'NoStock') AS str_area, diff, avail_st,
       CASE WHEN avail_st IS NULL THEN 'left_only' ELSE 'both' END AS merge_tag, least(diff, avail_st) AS net
FROM walk LEFT JOIN stops USING (site, report_date, dlv_ty, material, stop)
WHERE avail_st IS NOT NULL OR stop = 1 OR diff > 0
"""

STOCK_ALLOCATION_SQL = AREA_WALK_SQL.format(
    needs=MATERIAL_SHORTFALL_SQL, position=STOCK_POSITION_SQL, direction="ASC"
)


def allocation_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail report as CSV per run and delivery type, and return the rows read back from the files."""
    warehouse = Warehouse.open(spark, data_dir)
    detail = attribution.detail(attribution.trace(warehouse), warehouse)
    return write_sorted_csv(
        detail,
        scratch_folder(spark, "detail"),
        REPORT_KEY,
        FileSortSpec(["row_no"], position="row_no"),
    )


ALLOCATION_DETAIL_SQL = f"""
SELECT site, report_date, dlv_ty, material, str_area,
       row_number() OVER (PARTITION BY site, report_date, dlv_ty
                          ORDER BY CASE WHEN merge_tag = 'both' THEN 1 WHEN n_rows = 1 THEN 0 ELSE 2 END,
                                   material, area_rank) - 1 AS row_no,
       diff, avail_st, merge_tag, net
FROM (SELECT *, count(*) OVER (PARTITION BY site, report_date, dlv_ty, material) AS n_rows
      FROM ({STOCK_ALLOCATION_SQL}))
LEFT JOIN storage_areas USING (str_area)
QUALIFY diff <> 0
"""


def area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each report's area totals as CSV, including the zero and negative totals omitted from the summary."""
    warehouse = Warehouse.open(spark, data_dir)
    totals = attribution.area_totals(attribution.trace(warehouse), warehouse)
    return write_sorted_csv(
        totals,
        scratch_folder(spark, "area_totals"),
        REPORT_KEY,
        FileSortSpec(["area_rank"], is_short=True),
    )


AREA_TOTALS_SQL = f"""
SELECT site, report_date, dlv_ty, str_area, area_rank, sum(net)::DECIMAL(18, 3) AS net,
       count(*) FILTER (WHERE net > 0) AS materials
FROM ({STOCK_ALLOCATION_SQL}) LEFT JOIN storage_areas USING (str_area) GROUP BY ALL
"""

MAIN_AREAS_SQL = f"""
SELECT site, report_date, dlv_ty, material, sum(net)::BIGINT AS diff,
       first(str_area ORDER BY net DESC, area_rank) AS main_area
FROM ({STOCK_ALLOCATION_SQL}) LEFT JOIN storage_areas USING (str_area) GROUP BY ALL HAVING sum(net) > 0
"""


def allocation_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate with negative shortfalls and stock clamped to 0, so booking errors do not inflate later areas."""
    allocation = attribution.trace(Warehouse.open(spark, data_dir), negative="clamp")
    return allocation.select(*NEED_KEY, "str_area", "diff", "avail_st", "net")


ALLOCATION_CLAMPED_SQL = "SELECT * EXCLUDE (merge_tag) FROM ({})".format(
    AREA_WALK_SQL.format(
        needs=f"SELECT * REPLACE (greatest(diff, 0) AS diff) FROM ({MATERIAL_SHORTFALL_SQL})",
        position=f"SELECT * REPLACE (greatest(avail_st, 0) AS avail_st) FROM ({STOCK_POSITION_SQL})",
        direction="ASC",
    )
)


def allocation_shared_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate both delivery types from a shared stock pool, ZLFA first, to avoid double counting."""
    return attribution.shared_allocation(Warehouse.open(spark, data_dir))


ALLOCATION_SHARED_STOCK_SQL = """
WITH first_served AS ({}), second_served AS ({})
SELECT site, report_date, dlv_ty, material, str_area, net
FROM (FROM first_served UNION ALL FROM second_served) WHERE net > 0
""".format(
    AREA_WALK_SQL.format(
        needs=f"SELECT * FROM ({MATERIAL_SHORTFALL_SQL}) WHERE dlv_ty = 'ZLFA' AND diff > 0",
        position=f"SELECT * REPLACE (greatest(avail_st, 0) AS avail_st) FROM ({STOCK_POSITION_SQL})",
        direction="ASC",
    ),
    AREA_WALK_SQL.format(
        needs=f"SELECT * FROM ({MATERIAL_SHORTFALL_SQL}) WHERE dlv_ty = 'ZLFS' AND diff > 0",
        position=f"""
            SELECT site, report_date, dlv_ty, material, str_area,
                   greatest(least(avail_st, pool - coalesce(net, 0)), 0)::DECIMAL(18, 3) AS avail_st
            FROM ({STOCK_POSITION_SQL})
            JOIN (SELECT site, report_date, material, str_area, coalesce(sum(avail_st), 0) AS pool
                  FROM ({MAPPED_STOCK_SQL}) GROUP BY ALL) USING (site, report_date, material, str_area)
            LEFT JOIN (SELECT site, report_date, material, str_area, net FROM first_served)
            USING (site, report_date, material, str_area)""",
        direction="ASC",
    ),
)


def allocation_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area totals, falling back to the site's latest earlier snapshot for runs without one."""
    return attribution.totals_on_latest_snapshot(Warehouse.open(spark, data_dir))


ALLOCATION_LATEST_SNAPSHOT_SQL = """
WITH latest AS (
    SELECT site, report_date,
           (SELECT max(report_date) FROM stock_bins s
            WHERE s.site = runs.site AND s.report_date <= runs.report_date) AS snapshot_date
    FROM (SELECT DISTINCT site, report_date FROM demand_lines) runs)
SELECT site, report_date, dlv_ty, str_area, snapshot_date, sum(net)::DECIMAL(18, 3) AS net
FROM ({}) JOIN latest USING (site, report_date) GROUP BY ALL
""".format(
    AREA_WALK_SQL.format(
        needs=MATERIAL_SHORTFALL_SQL,
        position=f"""
            FROM (SELECT * RENAME (report_date AS snapshot_date) FROM ({STOCK_POSITION_SQL}))
            JOIN latest USING (site, snapshot_date)""",
        direction="ASC",
    )
)


def area_order_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in area totals when the allocation order is reversed."""
    totals = attribution.compare_area_orders(
        Warehouse.open(spark, data_dir),
        net_standard=F.asc("area_rank"),
        net_reversed=F.desc("area_rank"),
    )
    return totals.withColumn(
        "net_shift", (F.col("net_reversed") - F.col("net_standard")).cast(QUANTITY_TYPE)
    )


AREA_ORDER_WHAT_IF_SQL = f"""
SELECT site, report_date, dlv_ty, str_area, sum(standard)::DECIMAL(18, 3) AS net_standard,
       sum(reversed)::DECIMAL(18, 3) AS net_reversed, sum(reversed - standard)::DECIMAL(18, 3) AS net_shift
FROM (SELECT *, net AS standard, 0 AS reversed FROM ({STOCK_ALLOCATION_SQL})
      UNION ALL
      SELECT *, 0, net
      FROM ({AREA_WALK_SQL.format(needs=MATERIAL_SHORTFALL_SQL, position=STOCK_POSITION_SQL, direction="DESC")}))
GROUP BY ALL
"""


def net_matching_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in each area's total caused by matching line by line instead of netting per item."""
    return attribution.compare_matching(Warehouse.open(spark, data_dir))


ITEM_NEEDS_SQL = f"""
SELECT site, report_date, dlv_ty, material, sum(diff)::BIGINT AS diff
FROM ({SHORT_ITEMS_SQL}) WHERE dlv_ty IN ('ZLFA', 'ZLFS') GROUP BY ALL
"""

NET_MATCHING_WHAT_IF_SQL = f"""
SELECT site, report_date, dlv_ty, str_area, sum(by_line)::DECIMAL(18, 3) AS net_by_line,
       sum(by_item)::DECIMAL(18, 3) AS net_by_item, sum(by_line - by_item)::DECIMAL(18, 3) AS overstated
FROM (SELECT *, net AS by_line, 0 AS by_item FROM ({STOCK_ALLOCATION_SQL})
      UNION ALL
      SELECT *, 0, net
      FROM ({AREA_WALK_SQL.format(needs=ITEM_NEEDS_SQL, position=STOCK_POSITION_SQL, direction="ASC")}))
GROUP BY ALL
"""
