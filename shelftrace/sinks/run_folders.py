"""Executor-side file listing, reading and writing for tables with a large number of runs.

Spark's built-in readers and writers route every file path through the driver and add many milliseconds per file,
which dominates the runtime when most files are small. This module uses the same directory and file layout as Spark,
so each can read the other's output.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftrace.runtime import (
    materialize_with_metrics,
    create_small_df,
    compute_num_tasks,
)
from shelftrace.task_files import Record, flat_map_rows, resolve_arrow_path, replacing

RUN_PARTITION_COLUMNS = ["report_date", "site"]
MANY_RUNS_THRESHOLD = 200

# The source file index of each row, paired with the record batch.
DecodedBatch = tuple[np.ndarray, pa.RecordBatch]
# A decoder reads files into batches with a given schema; an encoder serializes a table to file content.
Decoder = Callable[[Iterable[pa.NativeFile], pa.Schema], Iterable[DecodedBatch]]
Encoder = Callable[[pa.Table], bytes | pa.Buffer]

_BYTES_PER_TASK = 32 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be decoded in the same time.
_FILE_OPEN_COST_BYTES = 4096
_BATCH_ROWS = 20_000

# Match Spark's encoding of partition values in directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True)
class RunFolders:
    """The directories under `base`, partitioned by `keys`: report date, site and any additional string columns."""

    filesystem: fs.FileSystem
    base: str
    keys: Sequence[str]

    @classmethod
    def if_many(
        cls, spark: SparkSession, path: str, keys: Sequence[str], n_new_runs: int = 0
    ) -> "RunFolders | None":
        """Return an instance if Arrow can access `path` and its run count or `n_new_runs` exceeds `MANY_RUNS_THRESHOLD`."""
        try:
            folders = cls(*resolve_arrow_path(spark, path), keys)
        except (OSError, pa.ArrowException):
            return None
        return (
            folders
            if n_new_runs > MANY_RUNS_THRESHOLD
            or any(islice(folders.run_paths(), MANY_RUNS_THRESHOLD, None))
            else None
        )

    def run_paths(self) -> Iterator[str]:
        """Yield the directory of each run, listing date partitions lazily."""
        for date_dir in self._subfolders(self.base, "report_date"):
            yield from self._subfolders(date_dir, "site")

    def sample_file(self) -> str | None:
        """Return the table-relative path of a data file directly under one of the first run directories, if any."""
        files = (
            file
            for run_dir in islice(self.run_paths(), MANY_RUNS_THRESHOLD + 1)
            for file in self._data_files(run_dir)
        )
        return next((file.removeprefix(f"{self.base}/") for file in files), None)

    def files(
        self,
        spark: SparkSession,
        dates: Sequence[date] | None = None,
        chosen: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """List each data file's partition keys, `path` and `size`, optionally filtering runs by `dates` and `chosen`.

        If `among` is given, only the directories of the runs it contains are scanned.
        """

        def list_runs(date_dir: Record) -> Iterator[Record]:
            return (
                {"site": _parse_partition_value(path), "path": path}
                for path in self._subfolders(date_dir["path"], "site")
            )

        def list_run_files(run: Record) -> Iterator[Record]:
            for entry in self.filesystem.get_file_info(
                fs.FileSelector(run["path"], recursive=True)
            ):
                parts = entry.path[len(run["path"]) + 1 :].split("/")
                if entry.is_file and not any(map(_is_hidden, parts)):
                    yield dict(
                        zip(self.keys[2:], map(_parse_partition_value, parts))
                    ) | {"path": entry.path, "size": entry.size}

        date_dirs = [
            (_parse_partition_date(path), path)
            for path in self._subfolders(self.base, "report_date")
        ]
        selected_dirs = [
            (report_date, path)
            for report_date, path in date_dirs
            if dates is None or report_date in dates
        ]
        date_dirs_df = create_small_df(
            spark, selected_dirs, "report_date date, path string"
        )
        runs_df = flat_map_rows(
            date_dirs_df, ["report_date"], "site string, path string", list_runs
        )
        if among is not None:
            run_keys_df = among.fillna("", ["site"]).select(
                F.struct(*RUN_PARTITION_COLUMNS).alias("_run")
            )
            runs_df = runs_df.join(
                run_keys_df.hint("merge"),
                F.struct(*RUN_PARTITION_COLUMNS) == F.col("_run"),
                "left_semi",
            )
        runs_df = (runs_df if chosen is None else runs_df.where(chosen)).repartition(
            spark.sparkContext.defaultParallelism
        )
        schema = ", ".join(
            [*(f"{key} string" for key in self.keys[2:]), "path string", "size bigint"]
        )
        return flat_map_rows(runs_df, RUN_PARTITION_COLUMNS, schema, list_run_files)

    def write(self, df: DataFrame, encode: Encoder, suffix: str) -> None:
        """Overwrite each partition in `df` with a single file. Target partitions must have at most one existing file.

        `df` contains the partition keys, the input columns for `encode`, and `_is_row`, which is false for
        placeholder rows that only identify a partition. Each partition's rows must be contiguous within one task.
        Files are replaced atomically, so tasks are safe to retry.
        """
        keys = list(self.keys)
        file_name = f"part-00000-{uuid.uuid4()}{suffix}"

        def write_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for batch in batches
                for chunk in _split_batch_by_keys(batch, keys)
            )
            for values, group in groupby(chunks, itemgetter(0)):
                folder = "/".join(
                    [self.base, *map(_format_partition_dir, keys, values)]
                )
                self._put(
                    folder,
                    file_name,
                    encode(pa.Table.from_batches([chunk for _, chunk in group])),
                )
            return iter(())

        # Create the table directory even if there are no rows to write.
        self.filesystem.create_dir(self.base)
        string_keyed_df = df.withColumns(
            {key: F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys}
        )
        string_keyed_df.mapInArrow(write_partitions, "folder string").write.format(
            "noop"
        ).mode("append").save()

    def _put(self, folder: str, name: str, content: bytes | pa.Buffer) -> None:
        path = f"{folder}/{name}"
        current_path = next(self._data_files(folder), path)
        with replacing(self.filesystem, current_path) as file:
            file.write(content)
        # Rename the file so it is not validated against a stale Hadoop checksum file.
        if current_path != path:
            self.filesystem.move(current_path, path)

    def _entries(self, folder: str) -> list[fs.FileInfo]:
        if self.filesystem.get_file_info(folder).type != fs.FileType.Directory:
            return []
        return self.filesystem.get_file_info(fs.FileSelector(folder))

    def _data_files(self, folder: str) -> Iterator[str]:
        return (
            entry.path
            for entry in self._entries(folder)
            if entry.is_file and not _is_hidden(entry.base_name)
        )

    def _subfolders(self, folder: str, key: str) -> list[str]:
        return [
            entry.path
            for entry in self._entries(folder)
            if entry.base_name.startswith(f"{key}=")
        ]


def read_files(
    files_df: DataFrame, filesystem: fs.FileSystem, schema: StructType, decode: Decoder
) -> DataFrame:
    """Read the files listed by `path` and `size` in `files_df`, adding the listing's other columns to each row."""
    spark = files_df.sparkSession
    passthrough_schema = files_df.drop("path", "size").schema
    output_schema = StructType(passthrough_schema.fields + schema.fields).toNullable()
    arrow_file_schema = to_arrow_schema(schema.toNullable())
    arrow_output_schema = to_arrow_schema(output_schema)

    def build_output_batches(
        listing: pa.RecordBatch, decoded_batches: list[DecodedBatch]
    ) -> list[pa.RecordBatch]:
        file_indices, data_batches = zip(*decoded_batches)
        passthrough = listing.select(passthrough_schema.names).take(
            np.concatenate(file_indices)
        )
        columns = [
            *passthrough.columns,
            *pa.Table.from_batches(data_batches).combine_chunks().columns,
        ]
        return pa.Table.from_arrays(columns, schema=arrow_output_schema).to_batches()

    def open_files(listing: pa.RecordBatch) -> Iterator[pa.NativeFile]:
        for path in listing["path"].to_pylist():
            with filesystem.open_input_file(path) as file:
                yield file

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listing in batches:
            decoded_batches, n_rows = [], 0
            for file_indices, batch in decode(open_files(listing), arrow_file_schema):
                decoded_batches.append((file_indices, batch))
                n_rows += len(batch)
                if n_rows >= _BATCH_ROWS:
                    yield from build_output_batches(listing, decoded_batches)
                    decoded_batches, n_rows = [], 0
            if n_rows:
                yield from build_output_batches(listing, decoded_batches)

    files_df, metrics = materialize_with_metrics(
        files_df, work=F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
    )
    repartitioned_df = files_df.repartition(
        compute_num_tasks(spark, metrics["work"] or 0, _BYTES_PER_TASK)
    )
    # Go through an RDD to drop size statistics. Otherwise Spark would estimate the output size from the file listing
    # and might broadcast the result.
    return spark.createDataFrame(
        repartitioned_df.rdd, repartitioned_df.schema, verifySchema=False
    ).mapInArrow(read_partition, output_schema)


def _split_batch_by_keys(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple[str, ...], pa.RecordBatch]]:
    """Group consecutive rows by `keys` and yield each group's key values and data columns, without placeholder rows."""
    key_changed = np.any(
        [pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(False) for key in keys],
        axis=0,
    )
    group_starts = np.append(0, np.flatnonzero(key_changed) + 1)
    data_batch = batch.drop_columns([*keys, "_is_row"]).filter(batch["_is_row"])
    row_offsets = np.append(0, np.cumsum(batch["_is_row"].to_numpy(False)))
    group_keys = zip(*(batch[key].take(group_starts).to_pylist() for key in keys))
    for values, (start, end) in zip(
        group_keys, pairwise([*row_offsets[group_starts].tolist(), len(data_batch)])
    ):
        yield values, data_batch.slice(start, end - start)


def _format_partition_dir(key: str, value: str) -> str:
    escaped = _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{key}={escaped or _HIVE_DEFAULT_PARTITION}"


def _parse_partition_value(folder: str) -> str:
    value = folder.rpartition("/")[2].partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def _parse_partition_date(folder: str) -> date | None:
    return (
        date.fromisoformat(value) if (value := _parse_partition_value(folder)) else None
    )


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_")) or name.endswith("._COPYING_")
