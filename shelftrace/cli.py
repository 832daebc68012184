"""Trace what was ordered but not despatched to the warehouse areas that hold the stock."""

import argparse
import csv
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelftrace.jobs import export_report
from shelftrace.jobs.backfill import Backfill
from shelftrace.jobs.depot_report import write_depot_reports
from shelftrace.jobs.ingest import load_exports, load_feeds
from shelftrace.jobs.late_merge import ShortfallTable
from shelftrace.jobs.position_history import PositionHistory
from shelftrace.jobs.table_report import publish_report
from shelftrace.model import REPORT_KEY, REPORTED_TYPES, RUN_KEY, InputError
from shelftrace.queries.catalog import get_all_queries, get_query_description
from shelftrace.runtime import exists, qualify_path, create_small_df
from shelftrace.session import build_session
from shelftrace.sinks.csv import CsvTable
from shelftrace.sinks.tables import write_new_table
from shelftrace.sources.drops import DropFolders
from shelftrace.sources.layouts import DATA_FOLDER, LAYOUTS
from shelftrace.sources.warehouse import (
    REPORT_INPUTS,
    RULE_TABLES,
    Warehouse,
    get_table_path,
)
from shelftrace.streaming.despatch import (
    DespatchBursts,
    DistinctDespatch,
    HourlyDespatch,
    OverdueDeliveries,
)
from shelftrace.streaming.intake import DropFolderIngestionJob, ExportIntake
from shelftrace.streaming.job import BATCH_BYTES
from shelftrace.streaming.reports import AreaReport, CurrentStock, OpenShortfall

STREAMING_JOBS = {
    "export-intake": ExportIntake,
    "drop-folders": DropFolderIngestionJob,
    "distinct-despatch": DistinctDespatch,
    "hourly-despatch": HourlyDespatch,
    "despatch-bursts": DespatchBursts,
    "overdue-deliveries": OverdueDeliveries,
    "open-shortfall": OpenShortfall,
    "current-stock": CurrentStock,
    "area-report": AreaReport,
}

_DEPOT_LIST_SCHEMA = "path string, site string, report_date date"

CommandHandler = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 0 on success, or 1 if an input is missing or malformed."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except InputError as error:
        print(f"shelftrace: {error}", file=sys.stderr)
        return 1
    return 0


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the shortfall, detail and summary CSV files from folders of raw exports."""
    drops = _resolve_drop_folders(spark, options)
    _warn_on_export_errors(
        export_report.report(
            drops, options.output, _load_rule_tables(spark, options)
        ).refused("report"),
        drops,
    )


def _run_compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run step one only: build the shortfall CSV files from the demand and despatch exports."""
    drops = _resolve_drop_folders(spark, options)
    _warn_on_export_errors(
        export_report.compare(drops, options.output, options.stages).refused("compare"),
        drops,
    )


def _run_attribute(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run step two only: build the detail and summary CSV files from step one's output and the stock exports."""
    drops = _resolve_drop_folders(spark, options)
    report_files = export_report.attribute(
        drops,
        options.output,
        options.type,
        _load_rule_tables(spark, options),
        options.stages,
    )
    _warn_on_export_errors(report_files.refused(f"attribute_{options.type[0]}"), drops)


def _run_depot_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full report in each depot's folder, reading exports from Data and writing CSV files to Output."""
    depots = (
        _read_depot_list(spark, options.input)
        if options.list
        else _resolve_single_depot(spark, options)
    )
    if depots.files.filter(
        F.col("folder").isin([layout.folder for layout in LAYOUTS])
    ).isEmpty():
        raise InputError(
            f"No run was found: there are no exports in the Data folders of {options.input}"
        )
    reports = write_depot_reports(depots, _load_rule_tables(spark, options))
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(reports.columns)
    writer.writerows(reports.orderBy(*REPORT_KEY, "output").toLocalIterator())


def _run_parse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse every valid raw export file into typed Parquet tables, including files from incomplete runs."""
    drops = _resolve_drop_folders(spark, options)
    for layout in LAYOUTS:
        _, rejected = load_exports(drops, layout, options.output)
        _warn_on_export_errors(rejected, drops)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load folders of raw exports into the warehouse tables that the other commands read."""
    drops = _resolve_drop_folders(spark, options)
    _warn_on_export_errors(load_feeds(drops, options.output), drops)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the line, material, detail and summary tables from the warehouse tables."""
    has_own_rules = any(
        exists(spark, get_table_path(options.input, name)) for name in RULE_TABLES
    )
    rules = (
        None
        if has_own_rules and not options.rules
        else _load_rule_tables(spark, options)
    )
    publish_report(
        spark, options.input, options.output, options.site, options.date, rules
    )


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the detail table for every unfinished run."""
    job = Backfill(
        Warehouse.open(spark, options.input, check=REPORT_INPUTS), options.output
    )
    print(f"Published {job.run(options.steps, options.stop_after)} runs")


def _run_late_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the material shortfall table with rows that arrived after the morning report."""
    warehouse = Warehouse.open(
        spark,
        options.input,
        check=("demand_lines", "despatch_lines", "store_exclusions"),
    )
    shortfall_table = ShortfallTable(
        warehouse, options.output, options.site, options.date
    )
    if options.morning:
        shortfall_table.publish_on_time()
    else:
        print(f"Corrected {shortfall_table.merge_late_rows()} runs")


def _run_position_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the versioned stock history from all snapshots, or merge one day's snapshots into it."""
    warehouse = Warehouse.open(
        spark, options.input, check=("stock_bins", "storage_types", "bin_exclusions")
    )
    history = PositionHistory(spark, options.output)
    if options.merge:
        print(f"Merged {history.merge(warehouse, options.merge)} snapshots")
    else:
        history.create(warehouse)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    warehouse = Warehouse.open(spark, options.input)
    job = STREAMING_JOBS[options.job](
        warehouse, options.inbox or options.input, options.output, options.batch_bytes
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
        if options.finish:
            job.finish()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over the warehouse tables and write the result to a new Parquet table."""
    write_new_table(
        get_all_queries()[options.name](spark, options.input), options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelftrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: CommandHandler, input_help: str, by_run: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="folder to write to")
        if by_run:
            subparser.add_argument(
                "--site", action="append", help="only this site; may be repeated"
            )
            subparser.add_argument(
                "--date",
                action="append",
                type=date.fromisoformat,
                help="only this day; may be repeated",
            )
        return subparser

    exports_help = "folder of <site>/<yyyy-mm-dd>/ drop folders, or the one plain folder of --site and --date"
    tables_help = "folder of the warehouse's Parquet tables"
    report = add_command("report", _report, exports_help, by_run=True)
    compare = add_command("compare", _run_compare, exports_help, by_run=True)
    attribute = add_command("attribute", _run_attribute, exports_help, by_run=True)
    attribute.add_argument(
        "--type",
        required=True,
        action="append",
        choices=REPORTED_TYPES,
        help="may be repeated",
    )
    for subparser in (compare, attribute):
        subparser.add_argument(
            "--stages",
            action="store_true",
            help="also write the rows of each stage as CSV",
        )

    depot = subparsers.add_parser(
        "depot", help=_run_depot_report.__doc__, description=_run_depot_report.__doc__
    )
    depot.set_defaults(command=_run_depot_report)
    depot.add_argument(
        "input",
        help="a depot's folder, or with --list a CSV file headed folder,site,report_date",
    )
    depot.add_argument(
        "--list",
        action="store_true",
        help="the input lists folders, absolute or relative to itself",
    )
    depot.add_argument("--site", action="append", help="the site of the one folder")
    depot.add_argument(
        "--date",
        action="append",
        type=date.fromisoformat,
        help="the day of its exports",
    )

    add_command("parse", _run_parse, exports_help, by_run=True)
    add_command("load", _load, exports_help, by_run=True)
    publish = add_command("publish", _publish, tables_help, by_run=True)
    for subparser in (report, attribute, depot, publish):
        subparser.add_argument(
            "--rules",
            help="folder of rule tables to use instead of the input's or the standard rules",
        )

    backfill = add_command("backfill", _run_backfill, tables_help)
    backfill.add_argument(
        "--steps",
        type=int,
        default=1,
        help="number of parts; progress is saved after each",
    )
    backfill.add_argument("--stop-after", type=int, help="stop after this many parts")

    correct = add_command("correct", _run_late_merge, tables_help, by_run=True)
    correct.add_argument(
        "--morning",
        action="store_true",
        help="store the morning's version instead of correcting it",
    )
    history = add_command("history", _run_position_history, tables_help)
    history.add_argument(
        "--merge",
        type=date.fromisoformat,
        metavar="DATE",
        help="the day whose snapshots to merge",
    )

    stream = add_command("stream", _run_stream, tables_help)
    stream.add_argument("--job", required=True, choices=STREAMING_JOBS)
    stream.add_argument(
        "--inbox",
        help="folder in which the feeds' files arrive, if not the input folder",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="size of the files per feed and batch",
    )
    mode = stream.add_mutually_exclusive_group()
    mode.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    mode.add_argument(
        "--finish",
        action="store_true",
        help="the feeds have ended: settle all that is still waiting",
    )

    queries = get_all_queries()
    query = add_command("query", _run_query, tables_help)
    query.add_argument(
        "--name",
        required=True,
        choices=queries,
        metavar="NAME",
        help="one of the queries below",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {get_query_description(query_fn)}"
        for name, query_fn in queries.items()
    )
    return parser


def _resolve_drop_folders(
    spark: SparkSession, options: argparse.Namespace
) -> DropFolders:
    if any(
        exists(spark, f"{options.input}/{DATA_FOLDER}/{layout.folder}")
        for layout in LAYOUTS
    ):
        return _resolve_single_depot(spark, options)
    drops = DropFolders.under(spark, options.input, options.site, options.date)
    if drops.n_misnamed:
        example = "/".join(drops.misnamed.select("site", "run_folder").first())
        print(
            f"shelftrace: {drops.n_misnamed} folders such as {example} are not named yyyy-mm-dd",
            file=sys.stderr,
        )
    if not drops.runs.size:
        raise InputError(f"No run was found in {options.input}")
    return drops


def _resolve_single_depot(
    spark: SparkSession, options: argparse.Namespace
) -> DropFolders:
    if len(options.site or ()) != 1 or len(options.date or ()) != 1:
        raise InputError(
            f"Give one --site and one --date for the plain folder {options.input}"
        )
    run_df = create_small_df(
        spark, [(".", *options.site, *options.date)], _DEPOT_LIST_SCHEMA
    )
    return DropFolders(options.input, run_df)


def _read_depot_list(spark: SparkSession, list_path: str) -> DropFolders:
    if not exists(spark, list_path):
        raise InputError(f"The list {list_path} does not exist")
    depots = spark.read.csv(
        list_path, _DEPOT_LIST_SCHEMA, header=True, escape='"'
    ).distinct()
    if (
        depots.count()
        != depots.dropna().dropDuplicates(RUN_KEY).dropDuplicates(["path"]).count()
    ):
        raise InputError(
            f"Each line of {list_path} needs a folder, a site and a yyyy-mm-dd date, and no run two folders"
        )
    return DropFolders(qualify_path(spark, list_path).rpartition("/")[0], depots)


def _load_rule_tables(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return (
        Warehouse.open(spark, options.rules, check=RULE_TABLES)
        if options.rules
        else Warehouse.standard(spark)
    )


def _warn_on_export_errors(error_table: CsvTable, drops: DropFolders) -> None:
    if n_errors := drops.runs.inside(error_table.read(drops.runs.days)).count():
        print(
            f"shelftrace: {n_errors} faults in the exports are listed in {error_table.path}",
            file=sys.stderr,
        )
