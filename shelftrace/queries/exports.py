"""Queries that load, validate and report on the raw export files in the `export_files` table."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.jobs import export_report
from shelftrace.jobs.depot_report import write_depot_reports
from shelftrace.jobs.ingest import load_exports, load_feeds
from shelftrace.jobs.table_report import publish_report
from shelftrace.model import REPORTED_TYPES, RUN_KEY
from shelftrace.operators.joins import union_all
from shelftrace.plans import export_checks
from shelftrace.plans.attribution import ALLOCATION_FIELDS, with_main_area
from shelftrace.runtime import materialize, scratch_folder
from shelftrace.sinks.csv import write_new_csv
from shelftrace.sources.drops import ExportArchive, DropFolders
from shelftrace.sources.exports import export_lines, summarize_files
from shelftrace.sources.layouts import (
    DEMAND_LAYOUT,
    DESPATCH_LAYOUT,
    STOCK_LAYOUT,
    ExportLayout,
)
from shelftrace.sources.warehouse import Warehouse


def compare_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw exports and write each run's undelivered units per delivery type and material as CSV."""
    drop_folders = _unpack_drop_folders(
        spark, data_dir, layouts=[DEMAND_LAYOUT, DESPATCH_LAYOUT]
    )
    return export_report.compare(
        drop_folders, scratch_folder(spark, "output")
    ).shortfall.read()


def attribute_zlfa_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare and attribute raw exports, write the ZLFA detail and chart data as CSV, and return the detail."""
    return _compare_and_attribute(spark, data_dir, "ZLFA")


def attribute_zlfs_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare and attribute raw exports, write the ZLFS detail and chart data as CSV, and return the detail."""
    return _compare_and_attribute(spark, data_dir, "ZLFS")


def report_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full daily CSV report for both delivery types from raw exports, and return the summary."""
    drop_folders = _unpack_drop_folders(spark, data_dir)
    rules = Warehouse.open(spark, data_dir)
    return export_report.report(
        drop_folders, scratch_folder(spark, "output"), rules
    ).summary.read()


def depot_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report in undated depot folders, and list each output that was written or rejected."""
    return write_depot_reports(
        _unpack_drop_folders(spark, data_dir, dated=False),
        Warehouse.open(spark, data_dir),
    )


def export_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare and attribute raw exports, writing line-level and stage files, and return the recorded row counts."""
    drop_folders = _unpack_drop_folders(spark, data_dir)
    output_dir = scratch_folder(spark, "output")
    export_report.compare(drop_folders, output_dir, with_stages=True)
    files = export_report.attribute(
        drop_folders,
        output_dir,
        REPORTED_TYPES,
        Warehouse.open(spark, data_dir),
        with_stages=True,
    )
    steps = {"compare": "compare"} | {
        dlv_ty.lower(): f"attribute_{dlv_ty}" for dlv_ty in REPORTED_TYPES
    }
    counts = union_all(
        *(
            files.counts(name).read().withColumn("step", F.lit(step))
            for step, name in steps.items()
        )
    )
    return counts.select(*RUN_KEY, "step", "stage", "n_rows")


def load_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into feed tables, publish the report from them, and return its lines with their main area."""
    feeds_dir = scratch_folder(spark, "feeds")
    rules = Warehouse.open(spark, data_dir)
    load_feeds(_unpack_drop_folders(spark, data_dir, with_arrivals=True), feeds_dir)
    tables = publish_report(
        spark, feeds_dir, scratch_folder(spark, "report"), rules=rules
    )
    lines = tables["line_shortfall"].read()
    return with_main_area(lines, tables["detail"].read(), rules).select(
        *lines.columns, "main_area"
    )


def read_demand_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the demand exports into a table of typed order lines, and list the rejected files."""
    return _load(spark, data_dir, DEMAND_LAYOUT)


def read_despatch_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the despatch exports into a table of typed goods movements, and list the rejected files."""
    return _load(spark, data_dir, DESPATCH_LAYOUT)


def read_stock_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stock exports into a table of typed bin-level stock rows, and list the rejected files."""
    return _load(spark, data_dir, STOCK_LAYOUT)


def read_exclusion_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores on each run's optional, manually maintained exclusion list."""
    return _unpack_drop_folders(spark, data_dir, layouts=[]).excluded_stores()


def export_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each of a run's folders contains exactly one valid export, and write the failures as CSV."""
    archive = _open_archive(spark, data_dir)
    checks = materialize(
        export_checks.folder_checks(
            archive.files, summarize_files(export_lines(archive))
        )
    )
    write_new_csv(export_checks.faults(checks), scratch_folder(spark, "faults"))
    return checks.drop("missing_columns")


def export_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every line of every export to identify the lines that the report silently drops."""
    return export_checks.line_audit(
        summarize_files(export_lines(_open_archive(spark, data_dir)))
    )


def despatch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each despatch export with its footer total, since missing lines cause false shortfalls."""
    return export_checks.control_totals(
        summarize_files(export_lines(_open_archive(spark, data_dir), [DESPATCH_LAYOUT]))
    )


def stale_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exports that duplicate an earlier day's file, which the report would treat as new data."""
    return export_checks.resent_files(Warehouse.open(spark, data_dir)["export_files"])


STALE_EXPORTS_SQL = """
SELECT file_id, site, report_date, folder, first(file_id) OVER copies AS first_file_id,
       first(report_date) OVER copies AS first_report_date
FROM export_files WHERE folder IN ('Demand', 'Despatch', 'Stock_LX03') AND octet_length(file_bytes) > 0
WINDOW copies AS (PARTITION BY site, folder, file_bytes ORDER BY report_date, file_id)
QUALIFY first_report_date < report_date
"""


def _open_archive(spark: SparkSession, data_dir: str) -> ExportArchive:
    return ExportArchive(Warehouse.open(spark, data_dir)["export_files"])


def _unpack_drop_folders(
    spark: SparkSession, data_dir: str, **choices: Any
) -> DropFolders:
    return _open_archive(spark, data_dir).unpack(
        scratch_folder(spark, "drops"), **choices
    )


def _load(spark: SparkSession, data_dir: str, layout: ExportLayout) -> DataFrame:
    drop_folders = _unpack_drop_folders(
        spark, data_dir, layouts=[layout], with_lists=False
    )
    table, _ = load_exports(drop_folders, layout, scratch_folder(spark, "output"))
    return table.read()


def _compare_and_attribute(
    spark: SparkSession, data_dir: str, dlv_ty: str
) -> DataFrame:
    drop_folders = _unpack_drop_folders(spark, data_dir)
    output_dir = scratch_folder(spark, "output")
    export_report.compare(drop_folders, output_dir)
    files = export_report.attribute(
        drop_folders, output_dir, [dlv_ty], Warehouse.open(spark, data_dir)
    )
    return files.detail.read().select(
        *RUN_KEY, "material", "str_area", "row_no", *ALLOCATION_FIELDS
    )
