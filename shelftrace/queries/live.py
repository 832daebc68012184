"""Queries that replay the stored history in arrival order and return each streaming job's final output."""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.queries.cleaning import MOVEMENTS_SQL, STOCK_POSITION_SQL
from shelftrace.queries.publishing import SHORTFALL_REPORT_SQL
from shelftrace.queries.reconciliation import SHORT_ITEMS_SQL
from shelftrace.runtime import scratch_folder
from shelftrace.sources.warehouse import Warehouse
from shelftrace.streaming.despatch import (
    DespatchBursts,
    DistinctDespatch,
    HourlyDespatch,
    OverdueDeliveries,
)
from shelftrace.streaming.intake import ExportIntake
from shelftrace.streaming.job import StreamJob
from shelftrace.streaming.replay import replay
from shelftrace.streaming.reports import AreaReport, CurrentStock, OpenShortfall


def stream_export_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports as they arrive. A newer valid file replaces the earlier one for the same run."""
    return _replay_job(ExportIntake, spark, data_dir)


def stream_distinct_despatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate goods movements and quarantine rows that arrive after their run has closed."""
    return _replay_job(DistinctDespatch, spark, data_dir)


STREAM_DISTINCT_DESPATCH_SQL = f"""
SELECT DISTINCT site, report_date, reference, material, quantity
FROM ({MOVEMENTS_SQL}) WHERE epoch(loaded_at) < epoch(report_date) + 72 * 3600
"""


def stream_open_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of open shortfalls, removing items as they are despatched."""
    return _replay_job(OpenShortfall, spark, data_dir)


STREAM_OPEN_SHORTFALL_SQL = (
    f"SELECT * EXCLUDE (dlv_ty, ship_to) FROM ({SHORT_ITEMS_SQL})"
)


def stream_hourly_despatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly throughput per site by scan time, handling out-of-order events."""
    return _replay_job(HourlyDespatch, spark, data_dir)


TIMELY_SCANS_SQL = f"FROM ({MOVEMENTS_SQL}) WHERE loaded_at BETWEEN posted_at AND posted_at + INTERVAL 24 HOURS"

STREAM_HOURLY_DESPATCH_SQL = f"""
SELECT site, date_trunc('hour', make_timestamp(epoch_us(posted_at))) AS hour_start, count(*) AS movements,
       sum(greatest(-quantity, 0))::BIGINT AS issued, sum(greatest(quantity, 0))::BIGINT AS reversed
FROM ({TIMELY_SCANS_SQL}) GROUP BY ALL
"""


def stream_overdue_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each delivery with no despatch within six hours of its creation."""
    return _replay_job(OverdueDeliveries, spark, data_dir)


STREAM_OVERDUE_DELIVERIES_SQL = f"""
SELECT DISTINCT site, delivery, make_timestamp(epoch_us(d.created_at)) AS created_at,
       make_timestamp(epoch_us(d.created_at)) + INTERVAL 6 HOURS AS due_at
FROM demand_lines d ANTI JOIN store_exclusions USING (ship_to)
WHERE delivery IS NOT NULL AND dlv_ty IS NOT NULL AND ship_to IS NOT NULL AND material IS NOT NULL
  AND dlv_qty IS NOT NULL AND loaded_at BETWEEN d.created_at AND d.created_at + INTERVAL 48 HOURS
  AND NOT EXISTS (FROM ({MOVEMENTS_SQL}) m
                  WHERE m.site = d.site AND m.delivery = d.delivery AND quantity < 0
                    AND m.loaded_at BETWEEN posted_at AND posted_at + INTERVAL 48 HOURS
                    AND posted_at BETWEEN d.created_at AND d.created_at + INTERVAL 6 HOURS)
"""


def stream_despatch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each delivery's scans into loading bursts to identify deliveries shipped in multiple loads."""
    return _replay_job(DespatchBursts, spark, data_dir)


STREAM_DESPATCH_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY site, reference ORDER BY posted_at)
                          + INTERVAL 30 MINUTES AS begins
    FROM ({TIMELY_SCANS_SQL}))
SELECT site, reference, make_timestamp(epoch_us(min(posted_at))) AS first_scan,
       make_timestamp(epoch_us(max(posted_at))) AS last_scan, count(*) AS movements, -sum(quantity)::BIGINT AS shipped
FROM (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY site, reference ORDER BY posted_at) AS burst
      FROM marked)
GROUP BY site, reference, burst
"""


def stream_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each site's current stock position from its latest snapshot."""
    return _replay_job(CurrentStock, spark, data_dir)


STREAM_CURRENT_STOCK_SQL = f"""
SELECT site, dlv_ty, material, str_area, report_date, avail_st
FROM ({STOCK_POSITION_SQL})
JOIN (SELECT site, max(report_date) AS report_date FROM stock_bins GROUP BY site) USING (site, report_date)
"""


def stream_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the area report incrementally from all three feeds, recomputing runs that receive late rows."""
    return _replay_job(AreaReport, spark, data_dir)


STREAM_AREA_REPORT_SQL = f"SELECT site, report_date, dlv_ty, str_area, net, pct FROM ({SHORTFALL_REPORT_SQL})"


def _replay_job(job: type[StreamJob], spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(
        job, Warehouse.open(spark, data_dir), scratch_folder(spark, job.__name__)
    )
