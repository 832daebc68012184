"""Store service-level queries covering same-day and late fulfilment."""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.plans import service
from shelftrace.queries.cleaning import CLEAN_DEMAND_SQL, MOVEMENTS_SQL
from shelftrace.queries.reconciliation import NET_RECONCILIATION_SQL, SHORT_ITEMS_SQL
from shelftrace.sources.warehouse import Warehouse


def store_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-day unit fill rate and the number of deliveries despatched in full, per store and week."""
    return service.store_fill_rates(Warehouse.open(spark, data_dir))


STORE_FILL_RATE_SQL = f"""
SELECT ship_to, date_trunc('week', report_date)::DATE AS week_start, sum(asked)::BIGINT AS ordered,
       sum(given)::BIGINT AS filled, sum(given) / sum(asked) AS fill_rate, count(*) AS deliveries,
       count(*) FILTER (WHERE in_full) AS deliveries_in_full, count(*) FILTER (WHERE given = 0) AS deliveries_missed
FROM (SELECT site, report_date, delivery, ship_to, sum(ordered) AS asked,
             sum(greatest(least(shipped, ordered), 0)) AS given, bool_and(shipped >= ordered) AS in_full
      FROM ({NET_RECONCILIATION_SQL}) WHERE ordered > 0 GROUP BY ALL)
GROUP BY ALL
"""


def unusual_shortfall_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's short-item rate and flag outliers far above the site's median."""
    return service.unusual_days(Warehouse.open(spark, data_dir))


UNUSUAL_SHORTFALL_DAYS_SQL = f"""
WITH rates AS (
    SELECT site, report_date, dlv_ty, count(*) FILTER (WHERE diff > 0) / count(*) AS short_rate
    FROM ({NET_RECONCILIATION_SQL}) WHERE dlv_ty IN ('ZLFA', 'ZLFS') GROUP BY ALL)
SELECT *, short_rate - usual_rate > 5 * spread + 1e-9 AS is_unusual
FROM rates
JOIN (SELECT site, dlv_ty, median(short_rate) AS usual_rate, mad(short_rate) AS spread FROM rates GROUP BY ALL)
USING (site, dlv_ty)
"""


def late_despatch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each shortfall to the next seven days of despatches and return the units recovered and days to fill."""
    return service.late_recoveries(Warehouse.open(spark, data_dir))


LATE_DESPATCH_RECOVERY_SQL = f"""
WITH progress AS (
    SELECT i.site, i.report_date, i.delivery, i.material, diff, waited, coalesce(-sum(quantity), 0)::BIGINT AS made_good
    FROM (SELECT *, unnest(range(1, 8)) AS waited FROM ({SHORT_ITEMS_SQL})) i
    LEFT JOIN ({MOVEMENTS_SQL}) m ON m.site = i.site AND m.delivery = i.delivery AND m.material = i.material
                                 AND m.report_date - i.report_date BETWEEN 1 AND waited
    GROUP BY ALL)
SELECT site, report_date, delivery, material, diff, max(made_good) FILTER (WHERE waited = 7) AS recovered,
       min(waited) FILTER (WHERE made_good >= diff) AS days_to_fill
FROM progress GROUP BY site, report_date, delivery, material, diff
"""


def backlog_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog per site and material, carrying units forward until late despatches clear them."""
    return service.backlog(Warehouse.open(spark, data_dir))


BACKLOG_CARRY_FORWARD_SQL = f"""
WITH RECURSIVE kept AS ({CLEAN_DEMAND_SQL}),
daily AS (
    SELECT site, material, report_date, sum(asked)::BIGINT AS ordered, sum(issued)::BIGINT AS shipped,
           row_number() OVER (PARTITION BY site, material ORDER BY report_date) AS step
    FROM (SELECT site, material, report_date, dlv_qty AS asked, 0 AS issued FROM kept
          QUALIFY report_date = min(report_date) OVER (PARTITION BY site, delivery, material)
          UNION ALL
          SELECT site, material, report_date, 0, -quantity
          FROM ({MOVEMENTS_SQL}) SEMI JOIN kept USING (site, delivery, material))
    GROUP BY site, material, report_date),
carried AS (
    SELECT site, material, step, 0::BIGINT AS brought FROM daily WHERE step = 1
    UNION ALL
    SELECT site, material, step + 1, greatest(brought + ordered - shipped, 0)
    FROM carried JOIN daily USING (site, material, step))
SELECT site, material, report_date, ordered, shipped, greatest(brought + ordered - shipped, 0) AS backlog
FROM daily JOIN carried USING (site, material, step)
"""
