"""Run the daily report in each depot's own folder, reading exports from `Data` and writing results to `Output`.

Depot folders can be at arbitrary paths, which a partitioned write cannot target. Both steps therefore write all runs
to a staging folder, and tasks then copy each finished report to its depot as `Output/<output>_<delivery type>.csv`.
"""

import shutil
from collections.abc import Iterator
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftrace.functions.numbers import null_to_zero, sum_quantity
from shelftrace.jobs.export_report import ReportFiles, attribute, compare
from shelftrace.model import QUANTITY_TYPE, REPORT_KEY, REPORTED_TYPES, RUN_KEY
from shelftrace.operators.joins import union_all
from shelftrace.runtime import materialize, scratch_folder, compute_num_tasks
from shelftrace.sinks.csv import CsvTable, decode_csv_files
from shelftrace.sinks.run_folders import read_files
from shelftrace.sources.drops import DropFolders
from shelftrace.sources.layouts import LAYOUTS
from shelftrace.sources.warehouse import Warehouse
from shelftrace.task_files import Record, flat_map_rows, resolve_arrow_path, replacing

STATUS_WRITTEN = "written"

# Maps each output to the CSV header of its units column.
_UNITS_COLUMN_BY_OUTPUT = {"shortfall": "Diff", "detail": "Net", "summary": "Net"}


def write_depot_reports(depots: DropFolders, rules: Warehouse) -> DataFrame:
    """Write each depot's reports and return each report's `status` with the `n_rows` and `units` in its file.

    The shortfall requires valid demand and despatch exports; detail and summary also require the stock export. A report
    that cannot be built gets the first `fault_folder` and its error as the status, and any existing file is truncated.
    """
    spark = depots.spark
    staging = scratch_folder(depots.spark, "depot_reports")
    compare(depots, staging)
    report_files = attribute(depots, staging, REPORTED_TYPES, rules)
    tables = {
        output: getattr(report_files, output) for output in _UNITS_COLUMN_BY_OUTPUT
    }

    part_files = union_all(
        *(
            table.files().withColumn("output", F.lit(output))
            for output, table in tables.items()
        )
    )
    part_files = part_files.groupBy(*REPORT_KEY, "output").agg(
        F.sort_array(F.collect_list("file")).alias("parts")
    )
    expected_reports = _list_expected_reports(depots, report_files).join(
        part_files, [*REPORT_KEY, "output"], "left"
    )

    headers = {
        output: ",".join(table.headers.values()).encode() + b"\n"
        for output, table in tables.items()
    }
    publish_file = partial(
        _publish_report_file,
        *resolve_arrow_path(spark, staging),
        depots.filesystem,
        headers,
    )
    repartitioned = expected_reports.repartition(
        compute_num_tasks(spark, depots.runs.size, per_task=2000), *RUN_KEY
    )
    passthrough_columns = [*REPORT_KEY, "output", "fault_folder", "path"]
    reports = materialize(
        flat_map_rows(
            repartitioned,
            passthrough_columns,
            "status string, size bigint",
            publish_file,
        )
    )

    is_written = F.col("status") == STATUS_WRITTEN
    totals = union_all(
        *(
            _read_output_totals(reports.filter(is_written), depots, *item)
            for item in tables.items()
        )
    )
    return reports.join(totals, [*REPORT_KEY, "output"], "left").select(
        *REPORT_KEY,
        "output",
        "status",
        "fault_folder",
        F.when(is_written, null_to_zero("n_rows")).alias("n_rows"),
        F.when(is_written, null_to_zero("units")).cast(QUANTITY_TYPE).alias("units"),
    )


def _list_expected_reports(depots: DropFolders, report_files: ReportFiles) -> DataFrame:
    """Return one row per depot report, with its `path` and the first validation error that blocks it, if any."""
    folder_position = F.array_position(
        F.lit([layout.folder for layout in LAYOUTS]), F.col("folder")
    )
    stock_outputs = F.lit(
        [output for output in _UNITS_COLUMN_BY_OUTPUT if output != "shortfall"]
    )
    errors = union_all(
        report_files.refused("compare")
        .read()
        .withColumn("output", F.explode(F.lit(list(_UNITS_COLUMN_BY_OUTPUT)))),
        report_files.refused(f"attribute_{REPORTED_TYPES[0]}")
        .read()
        .withColumn("output", F.explode(stock_outputs)),
    )
    first_errors = (
        errors.filter(folder_position > 0)
        .groupBy(*RUN_KEY, "output")
        .agg(
            F.min_by("folder", folder_position).alias("fault_folder"),
            F.min_by("fault", folder_position).alias("fault"),
        )
    )
    return (
        depots.run_folders.withColumn("dlv_ty", F.explode(F.lit(list(REPORTED_TYPES))))
        .withColumn("output", F.explode(F.lit(list(_UNITS_COLUMN_BY_OUTPUT))))
        .withColumn(
            "path", F.format_string("%s/Output/%s_%s.csv", "path", "output", "dlv_ty")
        )
        .join(first_errors, [*RUN_KEY, "output"], "left")
    )


def _publish_report_file(
    source: fs.FileSystem,
    staging: str,
    target: fs.FileSystem,
    headers: dict[str, bytes],
    report: Record,
) -> Iterator[Record]:
    header = b"" if report["fault"] else headers[report["output"]]
    size = 0
    try:
        if header or target.get_file_info(report["path"]).is_file:
            with replacing(target, report["path"]) as output_file:
                output_file.write(header)
                for part_name in report["parts"] or ():
                    with source.open_input_file(
                        f"{staging}/{report['output']}/{part_name}"
                    ) as part_file:
                        part_file.seek(len(header))
                        shutil.copyfileobj(part_file, output_file)
                size = output_file.tell()
    except (PermissionError, FileExistsError, IsADirectoryError, NotADirectoryError):
        yield {"status": report["fault"] or "unwritable"}
    else:
        yield {"status": report["fault"] or STATUS_WRITTEN, "size": size}


def _read_output_totals(
    written_reports: DataFrame, depots: DropFolders, output: str, table: CsvTable
) -> DataFrame:
    """Return `n_rows` and `units` for each file of `output` that has data rows."""
    files = written_reports.filter(F.col("output") == output).select(
        *REPORT_KEY, "output", "path", "size"
    )
    df = read_files(
        files,
        depots.filesystem,
        StructType([table.file_schema[_UNITS_COLUMN_BY_OUTPUT[output]]]),
        decode_csv_files,
    )
    aggregates = F.count("*").alias("n_rows"), sum_quantity(
        _UNITS_COLUMN_BY_OUTPUT[output]
    ).alias("units")
    return df.groupBy(*REPORT_KEY, "output").agg(*aggregates)
