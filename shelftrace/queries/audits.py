"""Audit queries that explain dropped rows, exclusions and discrepancies in the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.plans import audits, service
from shelftrace.queries.allocation import ALLOCATION_DETAIL_SQL, STOCK_ALLOCATION_SQL
from shelftrace.queries.cleaning import (
    CLEAN_DEMAND_SQL,
    CLEAN_DESPATCH_SQL,
    CLEAN_STOCK_SQL,
    MOVEMENTS_SQL,
    PARSED_STOCK_SQL,
    STOCK_POSITION_SQL,
    USABLE_STOCK_SQL,
)
from shelftrace.queries.publishing import SHORTFALL_REPORT_SQL
from shelftrace.queries.reconciliation import (
    LINE_SHORTFALL_SQL,
    MATERIAL_SHORTFALL_SQL,
    NET_RECONCILIATION_SQL,
)
from shelftrace.runtime import materialize, scratch_folder
from shelftrace.sinks.tables import write_new_table
from shelftrace.sources.warehouse import Warehouse


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's row counts after every read and cleaning step to an audit table."""
    return write_new_table(
        audits.stage_counts(Warehouse.open(spark, data_dir)),
        scratch_folder(spark, "stage_counts"),
    )


STAGE_COUNTS_SQL = f"""
WITH staged AS (
    SELECT site, report_date, 'demand_read' AS stage FROM demand_lines
    UNION ALL SELECT site, report_date, 'despatch_read' FROM despatch_lines
    UNION ALL SELECT site, report_date, 'stock_read' FROM stock_bins
    UNION ALL SELECT site, report_date, 'demand_kept' FROM ({CLEAN_DEMAND_SQL})
    UNION ALL SELECT site, report_date, 'despatch_distinct' FROM ({CLEAN_DESPATCH_SQL})
    UNION ALL SELECT site, report_date, 'stock_nonzero' FROM ({CLEAN_STOCK_SQL})
    UNION ALL SELECT site, report_date, 'stock_unmapped' FROM ({CLEAN_STOCK_SQL}) LEFT JOIN storage_types USING (typ)
              WHERE str_area IS NULL AND is_removed IS NOT TRUE
    UNION ALL SELECT site, report_date, 'stock_' || lower(dlv_ty) FROM ({USABLE_STOCK_SQL})
    UNION ALL SELECT site, report_date, 'shortfall_' || lower(dlv_ty) FROM ({MATERIAL_SHORTFALL_SQL}))
SELECT site, report_date, stage, count(staged.stage) AS n_rows
FROM (SELECT *, unnest(['demand_read', 'despatch_read', 'stock_read', 'demand_kept', 'despatch_distinct',
                        'stock_nonzero', 'stock_unmapped', 'stock_zlfa', 'stock_zlfs', 'shortfall_zlfa',
                        'shortfall_zlfs']) AS stage
      FROM (SELECT DISTINCT site, report_date FROM staged))
LEFT JOIN staged USING (site, report_date, stage) GROUP BY ALL
"""


def excluded_store_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the demand filtered out for each excluded store, and whether it still receives goods."""
    return audits.exclusion_impact(Warehouse.open(spark, data_dir))


EXCLUDED_STORE_IMPACT_SQL = f"""
SELECT ship_to, count(delivery) AS n_lines, coalesce(sum(dlv_qty), 0)::BIGINT AS ordered,
       count(is_served) AS served_lines, max(report_date) AS last_date
FROM (SELECT DISTINCT ship_to FROM store_exclusions WHERE ship_to IS NOT NULL)
LEFT JOIN (FROM demand_lines
           WHERE delivery IS NOT NULL AND dlv_ty IS NOT NULL AND material IS NOT NULL AND dlv_qty IS NOT NULL)
USING (ship_to)
LEFT JOIN (SELECT DISTINCT site, report_date, delivery, material, true AS is_served
           FROM ({MOVEMENTS_SQL}) WHERE quantity < 0)
USING (site, report_date, delivery, material)
GROUP BY ship_to
"""


def exclusion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores left unserved while others receive the same goods, and write them as a proposed exclusion list."""
    stores = materialize(service.unserved_stores(Warehouse.open(spark, data_dir)))
    reason_template = "short of %d of %d items where %.1f were expected"
    candidates = stores.filter("is_candidate").select(
        "ship_to",
        F.format_string(reason_template, "short_items", "n_items", "expected_short"),
    )
    candidates.orderBy("ship_to").write.csv(
        scratch_folder(spark, "proposed_exclusions")
    )
    return stores


EXCLUSION_CANDIDATES_SQL = f"""
WITH used AS (FROM ({NET_RECONCILIATION_SQL}) WHERE ordered > 0),
compared AS (
    SELECT own.ship_to, own.diff, avg((peer.diff > 0)::INT) AS peer_share
    FROM used own JOIN used peer USING (site, report_date, material) WHERE peer.ship_to <> own.ship_to
    GROUP BY site, report_date, material, own.delivery, own.ship_to, own.diff)
SELECT ship_to, count(*) AS n_items, count(*) FILTER (WHERE diff > 0) AS short_items, sum(peer_share) AS expected_short,
       (short_items - expected_short) / n_items AS excess_share,
       n_items >= 10 AND excess_share > 0.500000001 AS is_candidate
FROM compared GROUP BY ship_to
"""


def material_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistently formatted material codes, which fail to join and cause false shortfalls."""
    return audits.material_spellings(Warehouse.open(spark, data_dir))


NORMAL_FORM_SQL = r"""
ltrim(regexp_replace(translate(replace(replace(material, ' ', ''), '-', ''),
                               'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '\.0$', ''), '0')
"""

MATERIAL_KEY_VARIANTS_SQL = f"""
WITH spellings AS (
    SELECT material, count(*) AS all_rows,
           count(*) FILTER (WHERE feed = 'demand') AS demand_rows,
           count(*) FILTER (WHERE feed = 'despatch') AS despatch_rows,
           count(*) FILTER (WHERE feed = 'stock') AS stock_rows,
           {NORMAL_FORM_SQL} AS normal_form
    FROM (SELECT material, 'demand' AS feed FROM demand_lines
          UNION ALL SELECT material, 'despatch' FROM despatch_lines
          UNION ALL SELECT material, 'stock' FROM stock_bins)
    WHERE material IS NOT NULL GROUP BY material)
SELECT material, normal_form,
       first(material) OVER (PARTITION BY normal_form ORDER BY all_rows DESC, material) AS usual_spelling,
       demand_rows, despatch_rows, stock_rows
FROM spellings QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
"""


def misspelling_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report's shortfall and `NoStock` totals before and after normalizing material codes."""
    return audits.misspelling_impact(Warehouse.open(spark, data_dir))


REPORT_TOTALS_SQL = f"""
SELECT site, report_date, dlv_ty, sum(net) AS total, sum(net) FILTER (WHERE str_area = 'NoStock') AS unfound
FROM ({STOCK_ALLOCATION_SQL}) GROUP BY ALL
"""

MISSPELLING_IMPACT_SQL = f"""
WITH respelt_demand AS (SELECT * REPLACE ({NORMAL_FORM_SQL} AS material) FROM demand_lines),
respelt_despatch AS (SELECT * REPLACE ({NORMAL_FORM_SQL} AS material) FROM despatch_lines),
respelt_stock AS (SELECT * REPLACE ({NORMAL_FORM_SQL} AS material) FROM stock_bins),
respelt AS (
    WITH demand_lines AS (FROM respelt_demand), despatch_lines AS (FROM respelt_despatch),
    stock_bins AS (FROM respelt_stock) {REPORT_TOTALS_SQL})
SELECT site, report_date, dlv_ty, coalesce(given.total, 0)::DECIMAL(18, 3) AS shortfall,
       coalesce(respelt.total, 0)::DECIMAL(18, 3) AS shortfall_respelt,
       coalesce(given.unfound, 0)::DECIMAL(18, 3) AS nostock,
       coalesce(respelt.unfound, 0)::DECIMAL(18, 3) AS nostock_respelt
FROM ({REPORT_TOTALS_SQL}) given FULL JOIN respelt USING (site, report_date, dlv_ty)
"""


def despatch_without_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List goods movements that the report ignores because no order line matches, with the likely reason."""
    return audits.unmatched_despatch(Warehouse.open(spark, data_dir))


DESPATCH_WITHOUT_DEMAND_SQL = f"""
WITH kept AS ({CLEAN_DEMAND_SQL}),
moved AS (
    SELECT site, report_date, reference, material, count(*) AS n_rows, -sum(quantity)::BIGINT AS shipped
    FROM ({MOVEMENTS_SQL}) ANTI JOIN kept USING (site, report_date, delivery, material) GROUP BY ALL)
SELECT *, CASE
    WHEN EXISTS (FROM demand_lines d WHERE d.site = m.site AND d.report_date = m.report_date
                 AND d.delivery = m.reference AND d.material = m.material) THEN 'dropped_demand'
    WHEN EXISTS (FROM kept d WHERE d.site = m.site AND d.delivery = m.reference
                 AND d.material = m.material) THEN 'other_day'
    WHEN EXISTS (FROM kept d WHERE d.site = m.site AND d.report_date = m.report_date
                 AND d.delivery = m.reference) THEN 'other_material'
    ELSE 'unknown' END AS reason
FROM moved m
"""


def split_despatch_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose line-level shortfall differs from the net shortfall because of split or duplicate lines."""
    return audits.split_distortion(Warehouse.open(spark, data_dir))


SPLIT_DESPATCH_DISTORTION_SQL = f"""
SELECT site, report_date, delivery, material, coalesce(reported, 0) AS reported_diff, diff AS net_diff,
       reported_diff - diff AS overstated, demand_rows, coalesce(n_moved, 0) AS despatch_rows
FROM ({NET_RECONCILIATION_SQL})
JOIN (SELECT site, report_date, delivery, material, count(*) AS demand_rows FROM ({CLEAN_DEMAND_SQL}) GROUP BY ALL)
USING (site, report_date, delivery, material)
LEFT JOIN (SELECT site, report_date, delivery, material, count(*) AS n_moved FROM ({MOVEMENTS_SQL}) GROUP BY ALL)
USING (site, report_date, delivery, material)
LEFT JOIN (SELECT site, report_date, delivery, material, sum(diff)::BIGINT AS reported
           FROM ({LINE_SHORTFALL_SQL}) GROUP BY ALL)
USING (site, report_date, delivery, material)
WHERE overstated <> 0
"""


def nostock_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify `NoStock` by cause: no snapshot, or stock that is insufficient, filtered out, off-site or absent."""
    return audits.nostock_reasons(Warehouse.open(spark, data_dir))


NOSTOCK_REASONS_SQL = f"""
WITH supplies AS ({STOCK_POSITION_SQL}), bins AS ({PARSED_STOCK_SQL})
SELECT site, report_date, dlv_ty, material, net, CASE
    WHEN NOT EXISTS (FROM bins s WHERE s.site = a.site AND s.report_date = a.report_date) THEN 'no_snapshot'
    WHEN EXISTS (FROM supplies s WHERE s.site = a.site AND s.report_date = a.report_date
                 AND s.dlv_ty = a.dlv_ty AND s.material = a.material) THEN 'too_little'
    WHEN EXISTS (FROM bins s WHERE s.site = a.site AND s.report_date = a.report_date
                 AND s.material = a.material AND s.avail_st > 0) THEN 'filtered_out'
    WHEN EXISTS (FROM supplies s WHERE s.site <> a.site AND s.report_date = a.report_date
                 AND s.dlv_ty = a.dlv_ty AND s.material = a.material AND s.avail_st > 0) THEN 'other_site'
    ELSE 'none_anywhere' END AS reason
FROM ({STOCK_ALLOCATION_SQL}) a WHERE str_area = 'NoStock' AND net > 0
"""


def report_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals that explain differences between a report's shortfall, detail and summary."""
    return audits.report_balance(Warehouse.open(spark, data_dir))


REPORT_BALANCE_CHECK_SQL = f"""
SELECT site, report_date, dlv_ty, shortfall, allocated::DECIMAL(18, 3) AS allocated,
       coalesce(detailed, 0)::DECIMAL(18, 3) AS in_detail, coalesce(summarized, 0)::DECIMAL(18, 3) AS in_summary,
       negative_needs, negative_supplies
FROM (SELECT site, report_date, dlv_ty, sum(diff)::BIGINT AS shortfall,
             count(*) FILTER (WHERE diff < 0) AS negative_needs FROM ({MATERIAL_SHORTFALL_SQL}) GROUP BY ALL)
JOIN (SELECT site, report_date, dlv_ty, sum(net) AS allocated,
             count(*) FILTER (WHERE avail_st < 0) AS negative_supplies FROM ({STOCK_ALLOCATION_SQL}) GROUP BY ALL)
USING (site, report_date, dlv_ty)
LEFT JOIN (SELECT site, report_date, dlv_ty, sum(net) AS detailed FROM ({ALLOCATION_DETAIL_SQL}) GROUP BY ALL)
USING (site, report_date, dlv_ty)
LEFT JOIN (SELECT site, report_date, dlv_ty, sum(net) AS summarized FROM ({SHORTFALL_REPORT_SQL}) GROUP BY ALL)
USING (site, report_date, dlv_ty)
"""
