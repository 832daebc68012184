"""Executor-side file I/O for the few cases that Spark's built-in readers and writers do not cover."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from tempfile import SpooledTemporaryFile
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftrace.runtime import qualify_path

Record = dict[str, Any]

_MAX_BATCH_CHARS = 8 * 1024 * 1024
_MAX_BATCH_RECORDS = 10_000
_CONVERSION_BATCH_RECORDS = 250
# Keep chunks small so that a full Arrow batch of them uses little memory.
_CHUNK_BYTES = 8 * 1024
_SPILL_THRESHOLD_BYTES = 8 * 1024 * 1024


def resolve_arrow_path(spark: SparkSession, location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and path. Both can be serialized and sent to tasks."""
    scheme, host, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", qualify_path(spark, location)
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )


def escape_name(name: str) -> str:
    """Percent-encode the ASCII characters in `name` that may have special meaning in a path."""
    return re.sub(
        r"(?![\w .-])[\x00-\x7f]", lambda match: f"%{ord(match[0]):02X}", name
    )


@contextmanager
def replacing(
    filesystem: fs.FileSystem, path: str, drafts: str | None = None
) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that replaces `path` in one step once the write succeeds.

    The file is staged in the `drafts` directory, which defaults to the parent of `path`.
    """
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{drafts or parent_dir}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, path)


def flat_map_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    schema: str,
    func: Callable[[Record], Iterable[Record]],
) -> DataFrame:
    """Flat-map `func` over the rows of `df`, returning `keep_cols` followed by the columns in `schema`.

    Intended for rows that each represent a directory, file or file block. Do not use it for individual lines.
    """
    return _flat_map_in_arrow(df, keep_cols, schema, func, iter)


def flat_map_files(
    files_df: DataFrame,
    keep_cols: Sequence[str],
    schema: str,
    func: Callable[[Record], Iterable[Record]],
) -> DataFrame:
    """Like `flat_map_rows`, but pass each row's `file_bytes` to `func` as an open file under the `file` key.

    Content is streamed to Python in small chunks, and large files spill to the task's local disk to limit memory use.
    """

    def split_content(content: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            has_more = F.length(content) - start > _CHUNK_BYTES
            return F.struct(
                F.substring(content, start + 1, _CHUNK_BYTES).alias("_piece"),
                has_more.alias("_has_more"),
            )

        last_offset = F.greatest(F.length(content) - 1, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last_offset, F.lit(_CHUNK_BYTES)), build_chunk
        )

    # Wrap the content in an array so it is read once per row; a direct column reference would copy it for every chunk.
    chunks = F.inline(F.transform(F.array("file_bytes"), split_content)[0])
    return _flat_map_in_arrow(
        files_df.select(*files_df.drop("file_bytes").columns, chunks),
        keep_cols,
        schema,
        func,
        _reassemble_files,
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    """Yield rows as dicts, converting small slices to avoid holding two copies of a batch in memory."""
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_RECORDS):
            yield from batch.slice(start, _CONVERSION_BATCH_RECORDS).to_pylist()


def _reassemble_files(pieces: Iterator[Record]) -> Iterator[Record]:
    for chunk in pieces:
        if not chunk["_has_more"]:
            yield chunk | {"file": pa.BufferReader(chunk["_piece"] or b"")}
            continue
        with SpooledTemporaryFile(_SPILL_THRESHOLD_BYTES) as spool:
            spool.write(chunk["_piece"])
            while chunk["_has_more"]:
                chunk = next(pieces)
                spool.write(chunk["_piece"])
            spool.seek(0)
            yield chunk | {"file": pa.PythonFile(spool, "r")}


def _flat_map_in_arrow(
    df: DataFrame,
    keep_cols: Sequence[str],
    schema: str,
    func: Callable[[Record], Iterable[Record]],
    preprocess: Callable[[Iterator[Record]], Iterator[Record]],
) -> DataFrame:
    output_schema = StructType(
        df.select(*keep_cols).schema.fields + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records, n_chars = [], 0
        for row in preprocess(_iter_records(batches)):
            for record in func(row):
                records.append({name: row[name] for name in keep_cols} | record)
                n_chars += sum(
                    len(value) for value in record.values() if isinstance(value, str)
                )
                if n_chars > _MAX_BATCH_CHARS or len(records) == _MAX_BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, n_chars = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)
