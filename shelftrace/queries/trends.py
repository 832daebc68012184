"""Shortfall trend queries: material rankings and per-area changes over time."""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.plans import materials, trends
from shelftrace.queries.allocation import MAIN_AREAS_SQL, STOCK_ALLOCATION_SQL
from shelftrace.queries.publishing import SHORTFALL_REPORT_SQL
from shelftrace.queries.reconciliation import MATERIAL_SHORTFALL_SQL, SHORT_ITEMS_SQL
from shelftrace.sources.warehouse import Warehouse


def top_short_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's top ten materials by shortfall, with descriptions and the area with the largest share."""
    return materials.worst_materials(Warehouse.open(spark, data_dir))


TOP_SHORT_MATERIALS_SQL = f"""
WITH titles AS (
    SELECT material, first(description ORDER BY n_rows DESC, description) AS description
    FROM (SELECT material, description, count(*) AS n_rows FROM stock_bins WHERE description IS NOT NULL GROUP BY ALL)
    GROUP BY material)
SELECT site, report_date, dlv_ty,
       row_number() OVER (PARTITION BY site, report_date, dlv_ty ORDER BY diff DESC, material) AS place,
       material, diff, main_area, description
FROM ({MAIN_AREAS_SQL}) LEFT JOIN titles USING (material) QUALIFY place <= 10
"""


def shortfall_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all materials by undelivered units over the full history and assign ABC classes."""
    return materials.pareto_classification(Warehouse.open(spark, data_dir))


SHORTFALL_PARETO_SQL = f"""
SELECT material, short_units, place, so_far / total AS running_share,
       CASE WHEN (so_far - short_units) * 100 < total * 80 THEN 'A'
            WHEN (so_far - short_units) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER ranking AS place, sum(short_units) OVER ranking AS so_far,
             sum(short_units) OVER () AS total
      FROM (SELECT material, sum(diff)::BIGINT AS short_units
            FROM ({MATERIAL_SHORTFALL_SQL}) WHERE diff > 0 GROUP BY material)
      WINDOW ranking AS (ORDER BY short_units DESC, material))
"""


def shortfall_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chronic shortages: materials that are short for three or more consecutive days."""
    return materials.streaks(Warehouse.open(spark, data_dir))


SHORTFALL_STREAKS_SQL = f"""
WITH marked AS (
    SELECT *, lag(report_date) OVER (PARTITION BY site, dlv_ty, material ORDER BY report_date)
              IS DISTINCT FROM report_date - 1 AS begins
    FROM ({MATERIAL_SHORTFALL_SQL}) WHERE diff > 0)
SELECT site, dlv_ty, material, first_date, max(report_date) AS last_date, count(*) AS n_days,
       sum(diff)::BIGINT AS short_units, max(report_date) = max(latest) AS still_open
FROM (SELECT *, max(report_date) FILTER (WHERE begins)
                OVER (PARTITION BY site, dlv_ty, material ORDER BY report_date) AS first_date FROM marked)
JOIN (SELECT site, max(report_date) AS latest FROM demand_lines GROUP BY site) USING (site)
GROUP BY ALL HAVING count(*) >= 3
"""


def materials_short_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material pairs whose shortfalls co-occur in the same deliveries, suggesting a shared cause."""
    return materials.short_material_pairs(Warehouse.open(spark, data_dir))


MATERIALS_SHORT_TOGETHER_SQL = f"""
WITH lacking AS (SELECT *, count(*) OVER (PARTITION BY material) AS baskets FROM ({SHORT_ITEMS_SQL}))
SELECT a.material AS material_a, b.material AS material_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (site, report_date, delivery)) FROM lacking) / (a.baskets * b.baskets) AS lift
FROM lacking a JOIN lacking b USING (site, report_date, delivery)
WHERE a.material < b.material
GROUP BY a.material, b.material, a.baskets, b.baskets HAVING count(*) >= 3
"""


def area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily undelivered units per area, with the day-over-day change and a rolling 7-day total."""
    return trends.daily_area_series(Warehouse.open(spark, data_dir))


AREA_TREND_SQL = f"""
WITH reported AS ({SHORTFALL_REPORT_SQL}),
series AS (
    SELECT site, dlv_ty, str_area, report_date, coalesce(net, 0)::DECIMAL(18, 3) AS net
    FROM (SELECT DISTINCT site, dlv_ty, str_area FROM reported)
    JOIN (SELECT site, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
          FROM reported GROUP BY site) USING (site)
    LEFT JOIN reported USING (site, dlv_ty, str_area, report_date))
SELECT *, (net - lag(net) OVER by_day)::DECIMAL(18, 3) AS net_change,
       (sum(net) OVER (by_day ROWS 6 PRECEDING))::DECIMAL(18, 3) AS net_7d
FROM series WINDOW by_day AS (PARTITION BY site, dlv_ty, str_area ORDER BY report_date)
"""


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attributed shortfall by area, delivery type, site and week, with subtotals and a grand total."""
    return trends.management_totals(Warehouse.open(spark, data_dir))


AREA_ROLLUP_SQL = f"""
SELECT (4 - bit_count(grouping(str_area, dlv_ty, site, week_start)))::BIGINT AS n_keys,
       str_area, dlv_ty, site, week_start, sum(net)::DECIMAL(18, 3) AS net, count(DISTINCT material) AS materials
FROM (SELECT *, date_trunc('week', report_date)::DATE AS week_start FROM ({STOCK_ALLOCATION_SQL}) WHERE net <> 0)
GROUP BY ROLLUP (str_area, dlv_ty, site, week_start) HAVING count(*) > 0
"""


def shortfall_area_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count day-over-day transitions of short materials: changed area, stayed in the same area or cleared."""
    return trends.area_transitions(Warehouse.open(spark, data_dir))


SHORTFALL_AREA_MOVES_SQL = f"""
WITH cases AS ({MAIN_AREAS_SQL})
SELECT *, n_cases / sum(n_cases) OVER (PARTITION BY site, dlv_ty, from_area) AS case_share
FROM (SELECT site, dlv_ty, today.main_area AS from_area, coalesce(tomorrow.main_area, 'Cleared') AS to_area,
             count(*) AS n_cases
      FROM (SELECT * REPLACE (report_date + 1 AS report_date) FROM cases) today
      SEMI JOIN demand_lines USING (site, report_date)
      LEFT JOIN cases tomorrow USING (site, report_date, dlv_ty, material)
      GROUP BY ALL)
"""
