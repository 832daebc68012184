"""Read and write human-readable, spreadsheet-friendly UTF-8 CSV files with a header and a lossless round trip."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelftrace.functions.numbers import integer_divide
from shelftrace.operators.joins import KeySet
from shelftrace.operators.running import with_row_numbers
from shelftrace.runtime import limit_listing_parallelism, compute_num_tasks
from shelftrace.sinks.run_folders import Encoder, DecodedBatch, RunFolders, read_files
from shelftrace.sinks.tables import PartitionedTable, restore_empty_partition_values

# Maximum rows per file, just below the spreadsheet row limit.
FILE_ROWS = 1_000_000

_BLOCK_BYTES = 4 * 1024 * 1024
# Files below this size are concatenated and parsed in batches of roughly this size.
_CONCAT_BYTES = 256 * 1024

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class FileSortSpec:
    """Sort order within each table partition, which is split into one file per `FILE_ROWS` row positions.

    File name order matches row order, and each partition's files are independent of other partitions' rows.

    Attributes:
        columns: the sort columns.
        position: an existing column with the zero-based row position within each partition, in sort order; gaps
            are allowed. If set, the input is scanned twice instead of computing row numbers.
        is_short: whether partitions are inherently small (e.g. one row per area), so row numbering can be skipped.
    """

    columns: Sequence[str]
    position: str | None = None
    is_short: bool = False

    def arrange(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Assign each partition's files to consecutive tasks from a hashed offset, then sort within each task."""
        file_index = F.lit(0)
        max_file_index = 0
        n_rows = 0
        if not self.is_short:
            df = (
                df
                if self.position
                else with_row_numbers(df, partition_by, self.columns, "_place")
            )
            file_index = integer_divide(
                F.col(self.position) if self.position else F.col("_place") - 1,
                F.lit(FILE_ROWS),
            )
            max_file_index, n_rows = df.agg(F.max(file_index), F.count("*")).first()
        n_buckets = compute_num_tasks(df.sparkSession, n_rows)
        task_id = (
            F.pmod(F.xxhash64(*partition_by), F.lit(n_buckets)) + file_index
        ).cast("int")
        repartitioned_df = df.repartitionById(
            n_buckets + (max_file_index or 0), task_id
        )
        return repartitioned_df.sortWithinPartitions(*partition_by, *self.columns).drop(
            "_place"
        )


def create_csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Create a reader for the CSV files written by this module.

    Nulls are written as empty fields and empty strings as "". Spark distinguishes them only when `nullValue` is
    set to something else, so use a random sentinel that cannot match any stored string.
    """
    reader = spark.read.schema(schema.toNullable())
    return reader.options(
        **_CSV_OPTIONS,
        header=True,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )


def decode_csv(
    file: pa.NativeFile, schema: pa.Schema, block_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Read the `schema` columns from a CSV file written by this module, block by block within a task."""
    convert_options = csv.ConvertOptions(
        column_types=schema,
        include_columns=schema.names,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    header = b""
    parse_options = csv.ParseOptions(newlines_in_values=True)
    for block in _iter_row_aligned_blocks(file, block_bytes):
        read_options = csv.ReadOptions(
            use_threads=False, block_size=len(header) + len(block) + 1
        )
        yield from csv.read_csv(
            pa.BufferReader(header + block),
            read_options,
            parse_options,
            convert_options,
        ).to_batches()
        header = header or block[: block.find(b"\n") + 1]


def decode_csv_files(
    files: Iterable[pa.NativeFile], schema: pa.Schema
) -> Iterator[DecodedBatch]:
    """Decode multiple files with `decode_csv`, batching small files to amortize the parser's startup cost."""
    header, buffer, file_indices = b"", bytearray(), []

    def parse_buffer() -> Iterator[DecodedBatch]:
        if file_indices:
            content = header + b"\n" + buffer
            yield np.array(file_indices), pa.concat_batches(
                decode_csv(pa.BufferReader(content), schema, len(content))
            )

    for file_index, file in enumerate(files):
        content = file.read() if file.size() < _CONCAT_BYTES else b""
        if (n_rows := _count_rows(content)) is None:
            file.seek(0)
            yield from (
                (np.full(len(batch), file_index), batch)
                for batch in decode_csv(file, schema)
            )
            continue
        file_header, _, body = content.partition(b"\n")
        if file_header != header or len(buffer) >= _CONCAT_BYTES:
            yield from parse_buffer()
            header, buffer, file_indices = file_header, bytearray(), []
        buffer += body
        file_indices += [file_index] * n_rows
    yield from parse_buffer()


def _count_rows(content: bytes) -> int | None:
    """Count the data rows, or return None if that requires a full parse (e.g. blank lines or non-LF line endings)."""
    parts = content.split(b'"')
    unquoted = b'"'.join(parts[::2])
    is_simple_csv = (
        len(parts) % 2
        and unquoted.endswith(b"\n")
        and b"\r" not in unquoted
        and b"\n\n" not in b"\n" + unquoted
    )
    return unquoted.count(b"\n") - 1 if is_simple_csv else None


def _iter_row_aligned_blocks(file: pa.NativeFile, block_bytes: int) -> Iterator[bytes]:
    """Yield blocks that end on a row boundary, i.e. a newline preceded by an even number of quotes."""
    size, buffer = file.size(), b""
    for start in range(0, size, block_bytes):
        buffer += file.read(min(block_bytes, size - start))
        if start + block_bytes < size:
            end = buffer.rfind(b"\n") + 1
            while buffer.count(b'"', 0, end) % 2:
                end = buffer.rfind(b"\n", 0, buffer.rfind(b'"', 0, end)) + 1
            if end:
                yield buffer[:end]
                buffer = buffer[end:]
    if buffer:
        yield buffer


def _encode_csv(header: str, lines: pa.Table) -> bytes:
    return "\n".join([header, *lines["_line"].to_pylist(), ""]).encode()


def write_new_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as CSV to a new path without a shuffle, and return a DataFrame backed by the written files."""
    df.write.options(**_CSV_OPTIONS, header=True).partitionBy(*partition_by).csv(path)
    with limit_listing_parallelism(df.sparkSession):
        stored_df = create_csv_reader(df.sparkSession, df.schema).csv(path)
    return restore_empty_partition_values(stored_df, partition_by).select(df.columns)


def write_sorted_csv(
    df: DataFrame, path: str, partition_by: Sequence[str], order: FileSortSpec
) -> DataFrame:
    """Sort each partition by `order` and write the result with `write_new_csv`."""
    return write_new_csv(order.arrange(df, partition_by), path, partition_by)


class CsvTable(PartitionedTable):
    """A `PartitionedTable` of sorted CSV reports. An empty report is written as a header-only file.

    Args:
        headers: a mapping of output columns to their CSV header names. Defaults to all non-partition columns.
    """

    suffix = ".csv"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        order: FileSortSpec,
        headers: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.order = order
        self.headers = headers or {
            name: name for name in self.schema.names if name not in partition_by
        }

    @property
    def file_schema(self) -> StructType:
        """The schema of the CSV files, using header names as field names."""
        return StructType(
            [
                StructField(header, self.schema[name].dataType)
                for name, header in self.headers.items()
            ]
        )

    def _write(self, rows: DataFrame) -> None:
        columns = (F.col(name).alias(header) for name, header in self.headers.items())
        output_df = self.order.arrange(rows, self.partition_by).select(
            *self.partition_by, *columns
        )
        self._writer(output_df).options(**_CSV_OPTIONS, header=True).csv(self.path)

    def _write_empty(self, folders: KeySet) -> None:
        partitions_df = folders.keys.repartition(
            compute_num_tasks(self.spark, folders.size), *self.partition_by
        )
        headers_df = partitions_df.withColumns(
            {header: F.lit(header) for header in self.headers.values()}
        )
        self._writer(headers_df).options(**_CSV_OPTIONS, header=False).csv(self.path)

    def _scan(self, folders: list[str]) -> DataFrame:
        read_schema = StructType(
            self.file_schema.fields + [self.schema[name] for name in self.partition_by]
        )
        stored_df = (
            create_csv_reader(self.spark, read_schema)
            .option("basePath", self.path)
            .csv(folders)
        )
        columns = (
            F.col(header).alias(name)
            for name, header in self.headers.items()
            if name not in self.partition_by
        )
        return stored_df.select(
            *self.partition_by, *columns, F.col("_metadata.file_path").alias("_file")
        )

    def _is_large(self) -> Column:
        n_positions = (
            F.max(self.order.position) + 1
            if self.order.position
            else F.count_if("_is_row")
        )
        return super()._is_large() | (n_positions > FILE_ROWS)

    def _read_in_tasks(self, run_folders: RunFolders, files: DataFrame) -> DataFrame:
        names = self.content_schema.names
        schema = StructType([self.file_schema[self.headers[name]] for name in names])
        return read_files(files, run_folders.filesystem, schema, decode_csv_files).toDF(
            *self.partition_by, *names
        )

    def _encodable(self, rows: DataFrame) -> tuple[DataFrame, Encoder]:
        line = F.coalesce(F.to_csv(F.struct(*self.headers), _CSV_OPTIONS), F.lit(""))
        sorted_df = rows.sortWithinPartitions(*self.partition_by, *self.order.columns)
        lines_df = sorted_df.select(*self.partition_by, line.alias("_line"), "_is_row")
        return lines_df, partial(_encode_csv, ",".join(self.headers.values()))
