"""Report input tables and their declared schemas."""

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftrace.functions.conditions import all_of
from shelftrace.model import RUN_KEY, InputError
from shelftrace.runtime import (
    escape_glob,
    exists,
    rebind_to_session,
    run_in_parallel,
    limit_listing_parallelism,
    materialize,
    read_narrow_table,
    get_small_partition_session,
    create_small_df,
    get_size_bytes,
)
from shelftrace.sinks.run_folders import RUN_PARTITION_COLUMNS, RunFolders, read_files
from shelftrace.sinks.tables import decode_parquet, restore_empty_partition_values
from shelftrace.sources.rules import DEFAULT_RULES

_COMMON_FEED_SCHEMA = "site string, report_date date, loaded_at timestamp"

SCHEMAS = {
    "demand_lines": f"{_COMMON_FEED_SCHEMA}, delivery bigint, dlv_ty string, ship_to bigint, material string, "
    "dlv_qty bigint, created_at timestamp",
    "despatch_lines": f"{_COMMON_FEED_SCHEMA}, reference bigint, material string, quantity bigint, posted_at timestamp",
    "stock_bins": f"{_COMMON_FEED_SCHEMA}, material string, description string, sloc string, typ string, "
    "storage_bin string, avail_st string, lst_plcmnt string",
    "export_files": f"{_COMMON_FEED_SCHEMA}, file_id bigint, folder string, file_name string, file_bytes binary",
    "store_exclusions": "ship_to bigint",
    "storage_types": "typ string, str_area string, is_removed boolean",
    "storage_areas": "str_area string, area_rank bigint",
    "bin_exclusions": "dlv_ty string, storage_bin string",
}

# When exclusions are partitioned by run, each applies only to its own run.
RUN_EXCLUSIONS_SCHEMA = "site string, report_date date, ship_to bigint"

FEEDS = ("demand_lines", "despatch_lines", "stock_bins")
RULE_TABLES = tuple(DEFAULT_RULES)
REPORT_INPUTS = (*FEEDS, "store_exclusions", *RULE_TABLES)

# Stored types that Spark can read losslessly as the declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "timestamp": ("timestamp_ntz",),
}


def get_table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`, which may be a single Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def build_run_filter(
    sites: Collection[str] | None, dates: Collection[date] | None
) -> Column:
    """Build a predicate that selects runs by site and date. An empty or None argument matches all values."""
    return all_of(
        F.col(name).isin(*values)
        for name, values in zip(RUN_KEY, (sites, dates))
        if values
    )


class Warehouse:
    """Catalog of report input tables, accessed by name, e.g. `warehouse["demand_lines"]`.

    Tables are loaded lazily on first access, so a job requires only the tables it reads.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = cache(loader)

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        check: Iterable[str] = (),
        needed: Column | None = None,
    ) -> "Warehouse":
        """Open the Parquet tables in `folder`, validating the schemas of those listed in `check`.

        `needed` is an optional predicate on site and date. Partitions of runs that do not match it may be pruned.
        """
        run_in_parallel(
            spark,
            *(partial(_validate_table_schema, spark, folder, name) for name in check),
        )
        return cls(spark, partial(_read_table, spark, folder, needed))

    @classmethod
    def standard(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse with the default storage rules and all other tables empty."""
        return cls(
            spark,
            lambda name: create_small_df(
                spark, DEFAULT_RULES.get(name, []), SCHEMAS[name]
            ),
        )

    def having(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy of this warehouse with the given tables overridden."""
        return Warehouse(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Warehouse":
        """Return a copy of this warehouse with `filter_fn` applied to the demand, despatch and stock tables."""
        return Warehouse(
            self.spark,
            lambda name: filter_fn(self[name]) if name in FEEDS else self[name],
        )

    def only(
        self,
        sites: Collection[str] | None = None,
        dates: Collection[date] | None = None,
    ) -> "Warehouse":
        """Return a copy with the feeds filtered by site and date. An empty or None argument matches all values."""
        return self.narrowed(lambda df: df.filter(build_run_filter(sites, dates)))


def run_with_small_partitions(
    spark: SparkSession, folder: str, plan: Callable[[Warehouse], DataFrame]
) -> DataFrame:
    """Run `plan` on the tables in `folder`, tuned for high-cardinality aggregations (nearly one group per row).

    Larger feeds produce more tasks instead of larger ones, even if the caller has configured few shuffle partitions.
    """
    # Skip tables with very many runs, since computing their size would list every file on the driver.
    feed_paths = (
        get_table_path(folder, feed)
        for feed in FEEDS
        if not _many_runs(spark, folder, feed)
    )
    session = get_small_partition_session(
        spark, sum(get_size_bytes(spark, path) for path in feed_paths)
    )
    result_df = plan(Warehouse.open(session, folder))
    return (
        result_df
        if session is spark
        else rebind_to_session(spark, materialize(result_df))
    )


def _read_table(
    spark: SparkSession, folder: str, needed: Column | None, name: str
) -> DataFrame:
    if run_folders := _many_runs(spark, folder, name):
        schema = StructType.fromDDL(
            RUN_EXCLUSIONS_SCHEMA if name == "store_exclusions" else SCHEMAS[name]
        )
        data_schema = StructType(
            [field for field in schema if field.name not in RUN_KEY]
        )
        df = read_files(
            run_folders.files(spark, chosen=needed),
            run_folders.filesystem,
            data_schema,
            decode_parquet,
        )
        return df.select(*data_schema.names, *RUN_PARTITION_COLUMNS)
    with limit_listing_parallelism(spark):
        df = read_narrow_table(spark, SCHEMAS[name], get_table_path(folder, name))
        if name == "store_exclusions" and set(RUN_KEY) < set(df.columns):
            df = spark.read.schema(RUN_EXCLUSIONS_SCHEMA).parquet(
                get_table_path(folder, name)
            )
    # Spark places partition columns last in the schema.
    return (
        restore_empty_partition_values(df, ["site"]) if "site" in df.columns[1:] else df
    )


def _many_runs(spark: SparkSession, folder: str, name: str) -> RunFolders | None:
    """Return a loaded table's run folders if it has very many runs and is partitioned only by run, else None."""
    run_folders = (
        RunFolders.if_many(spark, get_table_path(folder, name), RUN_PARTITION_COLUMNS)
        if name in (*FEEDS, "store_exclusions")
        else None
    )
    return run_folders if run_folders and run_folders.sample_file() else None


def _validate_table_schema(spark: SparkSession, folder: str, name: str) -> None:
    path = get_table_path(folder, name)
    if not exists(spark, path):
        raise InputError(f"Table {name} is missing: there is nothing at {path}")
    # Spark infers the schema from a single file anyway, so avoid a full listing when there are very many.
    run_folders = _many_runs(spark, folder, name)
    sample_path = (
        f"{path}/{escape_glob(run_folders.sample_file())}" if run_folders else path
    )
    try:
        dtypes = dict(
            spark.read.options(**({"basePath": path} if run_folders else {}))
            .parquet(sample_path)
            .dtypes
        )
    except AnalysisException as error:
        # An empty partitioned table has no files to validate.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected_type = field.dataType.simpleString()
        if field.name not in dtypes:
            raise InputError(f"Table {name} lacks the column {field.name}")
        is_compatible = dtypes[field.name] in (
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        )
        # A column that exists only in partition paths has an inferred type, and is read as the declared type anyway.
        if (
            not is_compatible
            and field.name
            in spark.read.parquet(sample_path, recursiveFileLookup=True).columns
        ):
            raise InputError(
                f"Column {field.name} of table {name} is {dtypes[field.name]}, not {expected_type}"
            )
