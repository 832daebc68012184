"""Load raw exports into tables partitioned by run. Reloading a run overwrites only that run's rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.jobs.vetting import admit, fault_listing
from shelftrace.model import RUN_KEY
from shelftrace.operators.joins import KeySet, materialize_lookup, union_all
from shelftrace.runtime import run_in_parallel, create_small_df
from shelftrace.sinks.csv import CsvTable, FileSortSpec
from shelftrace.sinks.tables import RUN_PARTITION_COLUMNS, ParquetTable
from shelftrace.sources.drops import DropFolders
from shelftrace.sources.exports import parse_exports
from shelftrace.sources.layouts import LAYOUTS, ExportLayout
from shelftrace.sources.warehouse import (
    RUN_EXCLUSIONS_SCHEMA,
    SCHEMAS,
    Warehouse,
    get_table_path,
)


def load_feeds(drops: DropFolders, output: str) -> CsvTable:
    """Load the exports and exclusion lists into the warehouse tables in `output`, for use by the table report.

    Only runs whose three folders all pass validation are loaded; other runs end up with no rows. Each row takes
    `loaded_at` from its source file, and columns missing from the exports are null.

    Returns:
        The table of rejected runs and their validation errors.
    """
    spark = drops.spark
    rejected_table = fault_listing(drops.spark, output, "load")
    with admit(drops, LAYOUTS, Warehouse.standard(spark), output) as validated:

        def write_table(name: str, schema: str, df: DataFrame) -> None:
            table = ParquetTable(
                spark, get_table_path(output, name), schema, RUN_PARTITION_COLUMNS
            )
            table.replace(
                union_all(create_small_df(spark, [], schema), df), validated.runs
            )

        def write_feed(layout: ExportLayout) -> None:
            files = validated.accepted.inside(
                drops.files.filter(F.col("folder") == layout.folder)
            )
            df = validated.warehouse[layout.table].join(
                materialize_lookup(files.select(*RUN_KEY, "loaded_at")), RUN_KEY
            )
            write_table(layout.table, SCHEMAS[layout.table], df)

        exclusions = validated.accepted.inside(validated.warehouse["store_exclusions"])
        run_in_parallel(
            spark,
            *(partial(write_feed, layout) for layout in LAYOUTS),
            partial(write_table, "store_exclusions", RUN_EXCLUSIONS_SCHEMA, exclusions),
            partial(rejected_table.replace, validated.refusals, validated.runs),
        )
    return rejected_table


def load_exports(
    drops: DropFolders, layout: ExportLayout, output: str
) -> tuple[ParquetTable, CsvTable]:
    """Load every valid file in the layout's folder into a typed table, even if a run has multiple files.

    Invalid files are rejected in full.

    Returns:
        The typed table and the table of rejected files with their validation errors, both under `output`.
    """
    spark = drops.spark
    with parse_exports(drops, [layout]) as exports:
        is_valid = F.col("fault").isNull()
        runs, valid_files = run_in_parallel(
            spark,
            lambda: drops.runs,
            lambda: KeySet.of(exports.files.filter(is_valid), ["file_id"]),
        )
        typed_df = exports.typed_rows(layout, valid_files)
        invalid_files = (
            exports.files.filter(~is_valid)
            .join(drops.files.select("file_id", "file_name"), "file_id")
            .select(*RUN_KEY, "file_name", "fault", "missing_columns")
        )

        table = ParquetTable(
            spark,
            f"{output}/{layout.table}",
            layout.typed_schema,
            RUN_PARTITION_COLUMNS,
        )
        sort_spec = FileSortSpec(["site", "file_name"], is_short=True)
        rejected_table = CsvTable(
            spark,
            f"{output}/rejected/{layout.table}",
            invalid_files.schema,
            ["report_date"],
            sort_spec,
        )
        run_in_parallel(
            spark,
            lambda: table.replace(typed_df, runs),
            lambda: rejected_table.replace(invalid_files, runs),
        )
    return table, rejected_table
