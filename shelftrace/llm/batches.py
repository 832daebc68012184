"""Helpers for processing text within tasks in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous, balanced index ranges, each with a total size of at most `limit` plus one item."""
    if not len(sizes):
        return iter(())
    start_offsets = np.cumsum(sizes) - sizes
    total = int(sizes.sum()) + 1
    target_size = -(-total // -(-total // limit))
    boundaries = np.flatnonzero(np.diff(start_offsets // target_size)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batches` with up to about `limit` bytes or list items in `column`. Rows are never split."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for start, stop in split_ranges_by_size(
            length_func(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def map_columns(
    df: DataFrame, columns: Sequence[str], schema: str, func: Callable[..., Sequence]
) -> DataFrame:
    """Replace `columns` with the columns in `schema`, computed by applying `func` to their values in each row.

    The first of `columns` is used to size the batches, so it should be the largest and must not contain nulls.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, columns[0]):
            results = map(func, *(batch[column].to_pylist() for column in columns))
            output_batch = batch.drop_columns(columns)
            for field, values in zip(arrow_schema, zip(*results), strict=True):
                output_batch = output_batch.append_column(
                    field, pa.array(values, field.type)
                )
            yield output_batch

    return df.mapInArrow(
        map_batches, StructType(df.drop(*columns).schema.fields + result_schema.fields)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
