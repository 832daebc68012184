"""Partitioned tables that support overwriting selected runs without affecting the others."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftrace.operators.joins import KeySet, union_all
from shelftrace.runtime import (
    exists,
    run_in_parallel,
    limit_listing_parallelism,
    materialize,
    materialize_with_metrics,
    create_small_df,
    compute_num_tasks,
)
from shelftrace.sinks.run_folders import (
    RUN_PARTITION_COLUMNS,
    Encoder,
    DecodedBatch,
    RunFolders,
    read_files,
)

REPORT_PARTITION_COLUMNS = [*RUN_PARTITION_COLUMNS, "dlv_ty"]

# Partitions with up to this many rows fit in a single task's memory.
SMALL_FOLDER_ROWS = 100_000

# Estimated cost of creating a file, as the number of rows that could be written in the same time.
_FILE_OPEN_COST_ROWS = 200


class PartitionedTable(ABC):
    """A table partitioned by `partition_by` and updated with Spark's dynamic partition overwrite.

    Writes are idempotent and touch only the affected partitions, which makes reruns and restarts safe.
    A partition whose rows are all deleted is left with a zero-row file.

    For tables partitioned by run or report that have a large number of runs, executor tasks list and read the files
    and write small partitions directly.
    """

    suffix: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.partition_by = list(partition_by)

    @property
    def content_schema(self) -> StructType:
        """The table schema without the partition columns."""
        return StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return exists(self.spark, self.path)

    def read(
        self,
        dates: Sequence[date] | None = None,
        partition_filter: Column | None = None,
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has not been written yet.

        If the first partition column is a date, `dates` prunes the other date partitions before
        file listing. `partition_filter` is a predicate on the partition columns; only files in
        matching partitions are opened.
        """
        partition_filter = F.lit(True) if partition_filter is None else partition_filter
        if run_folders := self._many_runs():
            return self._read_in_tasks(
                run_folders,
                run_folders.files(self.spark, dates).filter(partition_filter),
            ).select(self.schema.names)
        return self._stored(dates).filter(partition_filter).select(self.schema.names)

    def files(self, dates: Sequence[date] | None = None) -> DataFrame:
        """List each file's partition columns and table-relative path (`file`). Zero-row files may be omitted."""
        if run_folders := self._many_runs():
            files_df = run_folders.files(self.spark, dates)
        else:
            path = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
            files_df = (
                self._stored(dates)
                .select(*self.partition_by, "_file")
                .distinct()
                .withColumn("path", path)
            )
        relative_path = F.substring_index("path", "/", -len(self.partition_by) - 1)
        return files_df.select(*self.partition_by, relative_path.alias("file"))

    def overwrite(
        self, rows: DataFrame, folders: DataFrame | None = None, n_runs: int = 0
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any other partitions listed in `folders`.

        `n_runs` is an optional estimate of the number of affected runs, used only to choose the faster write strategy.
        """
        rows = rows.select(self.schema.names)
        if run_folders := self._many_runs(n_runs):
            self._overwrite_many(
                run_folders,
                materialize(rows),
                rows.limit(0) if folders is None else folders,
            )
        else:
            self._overwrite_few(rows, folders)

    def replace(
        self, rows: DataFrame, scope: KeySet, folders: DataFrame | None = None
    ) -> None:
        """Replace all rows whose key is in `scope` with `rows`, applying inserts, updates and deletes in one step.

        Rows outside the scope are preserved. See `overwrite` for `folders`.
        """
        if self.exists():
            dates = self._days_of(scope)
            is_partition_aligned = set(scope.keys.columns) <= set(self.partition_by)
            runs_df = (
                scope.keys
                if set(RUN_PARTITION_COLUMNS) <= set(scope.keys.columns)
                else None
            )
            stored_df = (
                self._occupied(dates, runs_df)
                if is_partition_aligned
                else self.read(dates)
            )
            affected_partitions_df = scope.inside(stored_df).select(self.partition_by)
            folders = (
                affected_partitions_df
                if folders is None
                else union_all(affected_partitions_df, folders)
            )
            if not is_partition_aligned:
                # The scope may cover only part of a partition, so the rewrite must include its out-of-scope rows.
                rows = materialize(rows.select(self.schema.names))
                target_partitions = KeySet.of(
                    union_all(folders, rows), self.partition_by
                )
                rows = union_all(
                    rows, scope.outside(target_partitions.inside(stored_df))
                )
                folders = target_partitions.keys
        self.overwrite(
            rows,
            folders,
            (
                scope.size
                if set(scope.keys.columns) <= set(REPORT_PARTITION_COLUMNS)
                else 0
            ),
        )

    def replace_where(
        self, rows: DataFrame, partition_filter: Column, n_runs: int = 0
    ) -> None:
        """Replace the contents of the partitions matching `partition_filter` with `rows`."""
        self.overwrite(
            rows,
            self._occupied().filter(partition_filter) if self.exists() else None,
            n_runs,
        )

    def _many_runs(self, n_new_runs: int = 0) -> RunFolders | None:
        if self.partition_by not in (RUN_PARTITION_COLUMNS, REPORT_PARTITION_COLUMNS):
            return None
        return RunFolders.if_many(self.spark, self.path, self.partition_by, n_new_runs)

    def _occupied(
        self, dates: Sequence[date] | None = None, runs_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the keys of the partitions in use, covering at least those in `runs_df`. May contain duplicates."""
        run_folders = self._many_runs()
        return (
            run_folders.files(self.spark, dates, among=runs_df)
            if run_folders
            else self.read(dates)
        ).select(self.partition_by)

    def _overwrite_few(self, rows: DataFrame, folders: DataFrame | None) -> None:
        if folders is None:
            self._write(rows)
            return
        rows = materialize(rows)
        populated_partitions_df = rows.select(self.partition_by).distinct()
        empty_partitions = KeySet.of(
            folders.select(self.partition_by)
            .distinct()
            .subtract(populated_partitions_df),
            self.partition_by,
        )
        self._write(rows)
        if empty_partitions.size:
            self._write_empty(empty_partitions)

    def _overwrite_many(
        self, run_folders: RunFolders, rows: DataFrame, folders: DataFrame
    ) -> None:
        """Write small partitions directly from tasks, using Spark's writer for large or multi-file partitions."""
        partition_by = self.partition_by
        is_row = F.col("_is_row")
        placeholders_df = folders.select(partition_by).withColumn(
            "_is_row", F.lit(False)
        )
        flagged_df = union_all(
            rows.withColumn("_is_row", F.lit(True)),
            materialize(placeholders_df) if self.exists() else placeholders_df,
        )
        sizes_df = flagged_df.groupBy(partition_by).agg(
            F.count_if(is_row).alias("n_rows"), self._is_large().alias("is_large")
        )
        sizes_df, metrics = materialize_with_metrics(
            sizes_df,
            work=F.sum(F.col("n_rows") + _FILE_OPEN_COST_ROWS),
            n_large=F.count(F.when(F.col("is_large"), 1)),
            days=F.collect_set("report_date"),
        )
        if metrics["n_large"] or self.exists():
            multi_file_df = (
                run_folders.files(self.spark, metrics["days"], among=sizes_df)
                .groupBy(partition_by)
                .count()
                .filter(F.col("count") > 1)
            )
            large_partitions = KeySet.of(
                union_all(
                    sizes_df.filter("is_large"),
                    sizes_df.join(multi_file_df, partition_by, "left_semi"),
                ),
                partition_by,
            )
            if large_partitions.size:
                self._overwrite_few(
                    large_partitions.inside(rows),
                    large_partitions.keys if self.exists() else None,
                )
                flagged_df = large_partitions.outside(flagged_df)
        repartitioned_df = flagged_df.repartition(
            compute_num_tasks(self.spark, metrics["work"] or 0), *RUN_PARTITION_COLUMNS
        )
        run_folders.write(*self._encodable(repartitioned_df), self.suffix)

    def _is_large(self) -> Column:
        """Return an aggregate expression that checks whether a partition is too large for a task to write as one file."""
        return F.count_if("_is_row") > SMALL_FOLDER_ROWS

    def _stored(self, dates: Sequence[date] | None) -> DataFrame:
        first_key = self.partition_by[0]
        prune_by_date = (
            dates is not None and self.schema[first_key].dataType.typeName() == "date"
        )
        candidate_paths = (
            [f"{self.path}/{first_key}={day.isoformat()}" for day in dates]
            if prune_by_date
            else [self.path]
        )
        folders = [folder for folder in candidate_paths if exists(self.spark, folder)]
        if not folders:
            return create_small_df(self.spark, [], self.schema).withColumn(
                "_file", F.lit("")
            )
        with limit_listing_parallelism(self.spark):
            return restore_empty_partition_values(
                self._scan(folders), self.partition_by
            )

    def _days_of(self, keys: KeySet) -> list[date] | None:
        return keys.days if keys.day_column == self.partition_by[0] else None

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # The initial write has nothing to overwrite and commits faster without per-partition renames.
        mode = "overwrite" if self.exists() else "errorifexists"
        return (
            rows.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_by)
        )

    @abstractmethod
    def _write(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`."""

    @abstractmethod
    def _write_empty(self, folders: KeySet) -> None:
        """Truncate the given partitions."""

    @abstractmethod
    def _scan(self, folders: list[str]) -> DataFrame:
        """Read the given paths with Spark's reader, including the partition columns and `_file`."""

    @abstractmethod
    def _read_in_tasks(self, run_folders: RunFolders, files: DataFrame) -> DataFrame:
        """Read the given files directly in tasks, including the partition columns."""

    @abstractmethod
    def _encodable(self, rows: DataFrame) -> tuple[DataFrame, Encoder]:
        """Return `rows` sorted within each task and prepared for `RunFolders.write`, along with the file encoder."""


class ParquetTable(PartitionedTable):
    """A `PartitionedTable` stored as Parquet. Adaptive query execution splits skewed partitions."""

    suffix = ".parquet"

    def _write(self, rows: DataFrame) -> None:
        self._writer(rows.hint("rebalance", *self.partition_by)).parquet(self.path)

    def _write_empty(self, folders: KeySet) -> None:
        # A partitioned write only touches partitions that receive rows, so truncate each with a separate write.
        partition_dir = F.regexp_replace("file", "/[^/]*$", "")
        existing_dirs = (
            folders.inside(self.files(self._days_of(folders)))
            .select(partition_dir)
            .distinct()
            .collect()
        )
        empty_df = create_small_df(self.spark, [], self.schema).drop(*self.partition_by)
        writes = (
            partial(empty_df.write.parquet, f"{self.path}/{name}", "overwrite")
            for (name,) in existing_dirs
        )
        run_in_parallel(self.spark, *writes)

    def _scan(self, folders: list[str]) -> DataFrame:
        stored_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return stored_df.withColumn("_file", F.col("_metadata.file_path"))

    def _read_in_tasks(self, run_folders: RunFolders, files: DataFrame) -> DataFrame:
        return read_files(
            files, run_folders.filesystem, self.content_schema, decode_parquet
        )

    def _encodable(self, rows: DataFrame) -> tuple[DataFrame, Encoder]:
        return rows.sortWithinPartitions(*self.partition_by), _encode_parquet


def decode_parquet(
    files: Iterable[pa.NativeFile], schema: pa.Schema
) -> Iterator[DecodedBatch]:
    """Read Parquet files into `schema`. As in Spark, names match case-insensitively and missing columns are null."""
    for file_index, file in enumerate(files):
        parquet_file = pq.ParquetFile(
            file, pre_buffer=False, coerce_int96_timestamp_unit="us"
        )
        for batch in parquet_file.iter_batches(use_threads=False):
            if batch.schema != schema:
                columns_by_name = {
                    name.lower(): column
                    for name, column in zip(batch.schema.names, batch.columns)
                }
                columns = [
                    columns_by_name.get(field.name.lower(), pa.nulls(len(batch))).cast(
                        field.type
                    )
                    for field in schema
                ]
                batch = pa.RecordBatch.from_arrays(columns, schema=schema)
            yield np.full(len(batch), file_index), batch


def _encode_parquet(rows: pa.Table) -> pa.Buffer:
    stream = pa.BufferOutputStream()
    pq.write_table(
        rows, stream, use_dictionary=False, write_statistics=False, store_schema=False
    )
    return stream.getvalue()


class ProgressLog:
    """A small table that is append-only, so an interrupted job cannot lose existing records."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def add(self, rows: DataFrame) -> None:
        """Append `rows` to the log."""
        rows.write.mode("append").parquet(self._path)

    def read(self) -> DataFrame:
        """Return all logged rows, which may include duplicates."""
        if not exists(self._spark, self._path):
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path)


def restore_empty_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Restore empty-string partition values, which Spark writes to the default partition and reads back as null."""
    string_columns = [
        name for name, dtype in df.dtypes if name in partition_by and dtype == "string"
    ]
    return df.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in string_columns}
    )


def write_new_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to a new path without a shuffle, and return a DataFrame backed by the written files."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
