"""Jobs that maintain published tables: the full report, backfill, late-arriving data merge and stock history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.jobs.backfill import Backfill
from shelftrace.jobs.late_merge import ShortfallTable, compare_versions
from shelftrace.jobs.position_history import PositionHistory
from shelftrace.jobs.table_report import publish_report
from shelftrace.queries.allocation import ALLOCATION_DETAIL_SQL, AREA_TOTALS_SQL
from shelftrace.queries.cleaning import STOCK_POSITION_SQL
from shelftrace.queries.reconciliation import MATERIAL_SHORTFALL_SQL
from shelftrace.runtime import scratch_folder
from shelftrace.sources.warehouse import Warehouse


def shortfall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report for all sites and days; return the undelivered units per area and delivery type."""
    return publish_report(spark, data_dir, scratch_folder(spark, "report"))[
        "summary"
    ].read()


SHORTFALL_REPORT_SQL = f"""
SELECT site, report_date, dlv_ty, str_area, area_rank, net,
       ((2000 * thousandths + total) // (2 * total) * 0.1)::DECIMAL(4, 1) AS pct,
       pct || '%' AS pct_text, str_area || ' : ' || (thousandths // 1000) AS label
FROM (SELECT *, (net::DECIMAL(30, 3) * 1000)::HUGEINT AS thousandths,
             sum(thousandths) OVER (PARTITION BY site, report_date, dlv_ty) AS total
      FROM ({AREA_TOTALS_SQL}) WHERE net > 0)
"""


def report_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report detail for the full history, stopping halfway and resuming; return totals per run."""
    warehouse = Warehouse.open(spark, data_dir)
    output_dir = scratch_folder(spark, "backfill")
    Backfill(warehouse, output_dir).run(steps=2, stop_after=1)
    resumed_backfill = Backfill(warehouse, output_dir)
    resumed_backfill.run()
    return resumed_backfill.published_totals()


REPORT_BACKFILL_RESUME_SQL = f"""
SELECT site, report_date, count(material) AS detail_rows, count(DISTINCT material) AS materials,
       coalesce(sum(net), 0)::DECIMAL(18, 3) AS net,
       coalesce(sum(net) FILTER (WHERE str_area = 'NoStock'), 0)::DECIMAL(18, 3) AS nostock_net
FROM (SELECT DISTINCT site, report_date FROM demand_lines)
LEFT JOIN ({ALLOCATION_DETAIL_SQL}) USING (site, report_date) GROUP BY site, report_date
"""


def shortfall_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the material shortfall from on-time rows, merge late-arriving rows and compare the two versions."""
    shortfall_table = ShortfallTable(
        Warehouse.open(spark, data_dir), scratch_folder(spark, "late_merge")
    )
    initial_df = shortfall_table.publish_on_time()
    shortfall_table.merge_late_rows()
    return compare_versions(initial_df, shortfall_table.table.read())


SHORTFALL_LATE_MERGE_SQL = f"""
WITH on_time_demand AS (FROM demand_lines WHERE epoch(loaded_at) < epoch(report_date) + 30 * 3600),
on_time_despatch AS (FROM despatch_lines WHERE epoch(loaded_at) < epoch(report_date) + 30 * 3600),
morning AS (
    WITH demand_lines AS (FROM on_time_demand), despatch_lines AS (FROM on_time_despatch) {MATERIAL_SHORTFALL_SQL})
SELECT site, report_date, dlv_ty, material, morning.diff AS first_diff, corrected.diff AS final_diff,
       CASE WHEN first_diff IS NULL THEN 'inserted' WHEN final_diff IS NULL THEN 'deleted'
            WHEN first_diff <> final_diff THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM morning FULL JOIN ({MATERIAL_SHORTFALL_SQL}) corrected USING (site, report_date, dlv_ty, material)
"""


def stock_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of stock positions before the latest date, then merge that date's snapshots."""
    warehouse = Warehouse.open(spark, data_dir)
    history = PositionHistory(spark, scratch_folder(spark, "position_history"))
    latest_date = warehouse["stock_bins"].agg(F.max("report_date")).first()[0]
    if latest_date is not None:
        history.create(
            warehouse.narrowed(lambda df: df.filter(F.col("report_date") < latest_date))
        )
        history.merge(warehouse, latest_date)
    return history.read()


STOCK_POSITION_HISTORY_SQL = f"""
WITH seen AS ({STOCK_POSITION_SQL}),
changes AS (
    SELECT * FROM (SELECT DISTINCT site, dlv_ty, material, str_area FROM seen)
    JOIN (SELECT DISTINCT site, report_date FROM stock_bins) USING (site)
    LEFT JOIN seen USING (site, dlv_ty, material, str_area, report_date)
    QUALIFY avail_st IS DISTINCT FROM
            lag(avail_st) OVER (PARTITION BY site, dlv_ty, material, str_area ORDER BY report_date))
SELECT site, dlv_ty, material, str_area, report_date AS valid_from,
       lead(report_date) OVER (PARTITION BY site, dlv_ty, material, str_area ORDER BY report_date) AS valid_to, avail_st
FROM changes QUALIFY avail_st IS NOT NULL
"""
