"""Build the shortfall report from the warehouse tables for any number of sites and dates in one job."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.model import NEED_KEY, RUN_KEY
from shelftrace.plans.attribution import (
    area_summary,
    with_report_row_numbers,
    filter_outstanding,
    trace,
)
from shelftrace.plans.orders import is_reported
from shelftrace.plans.shortfall import line_shortfall
from shelftrace.runtime import run_in_parallel, materialize
from shelftrace.sinks.tables import REPORT_PARTITION_COLUMNS, ParquetTable
from shelftrace.sources.warehouse import (
    REPORT_INPUTS,
    RULE_TABLES,
    Warehouse,
    build_run_filter,
)


def publish_report(
    spark: SparkSession,
    source: str,
    output: str,
    sites: Collection[str] | None = None,
    dates: Collection[date] | None = None,
    rules: Warehouse | None = None,
) -> dict[str, ParquetTable]:
    """Publish the `line_shortfall`, `material_shortfall`, `detail` and `summary` tables under `output`.

    Processes the runs matching `sites` and `dates`, or all runs by default. Their existing output is overwritten, or
    cleared if `source` no longer has demand for them; other runs are left untouched. Rule tables are read from
    `source` unless `rules` is provided.

    Raises:
        InputError: if an input table is missing, or has a missing or wrongly typed column.
    """
    rule_overrides = {name: rules[name] for name in RULE_TABLES} if rules else {}
    run_filter = build_run_filter(sites, dates)
    source_warehouse = Warehouse.open(
        spark,
        source,
        [name for name in REPORT_INPUTS if name not in rule_overrides],
        needed=run_filter,
    )
    warehouse = source_warehouse.having(**rule_overrides).only(sites, dates)
    n_runs = warehouse["demand_lines"].select(*RUN_KEY).distinct().count()
    tables = {}

    def publish_table(name: str, df: DataFrame) -> None:
        tables[name] = ParquetTable(
            spark, f"{output}/{name}", df.schema, REPORT_PARTITION_COLUMNS
        )
        tables[name].replace_where(df, run_filter, n_runs)

    def publish_attribution(shortfall_df: DataFrame) -> None:
        allocation = with_report_row_numbers(trace(warehouse, shortfall_df), warehouse)
        run_in_parallel(
            spark,
            lambda: publish_table("detail", filter_outstanding(allocation)),
            lambda: publish_table("summary", area_summary(allocation, warehouse)),
        )

    publish_table("line_shortfall", line_shortfall(warehouse, "loaded_at"))
    lines_df = (
        tables["line_shortfall"]
        .read(sorted(set(dates)) if dates else None)
        .filter(run_filter & is_reported())
    )
    shortfall_df = materialize(
        lines_df.groupBy(*NEED_KEY).agg(F.sum("diff").alias("diff"))
    )
    run_in_parallel(
        spark,
        lambda: publish_attribution(shortfall_df),
        lambda: publish_table("material_shortfall", shortfall_df),
    )
    return tables
