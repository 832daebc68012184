"""Compact binary encodings of numeric arrays, for rows that each represent many tokens."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from shelftrace.llm.batches import lengths_to_offsets


def compress(values: np.ndarray) -> bytes:
    """Byte-shuffle `values` and compress them with Zstandard. Shuffling helps because high-order bytes vary little."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress(compressed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    """Restore an array from the output of `compress`."""
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_py()), np.uint8
    ).reshape(np.dtype(dtype).itemsize, -1)
    return np.frombuffer(byte_planes.T.tobytes(), dtype)


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split the bytes of `data` into one binary value per pair of consecutive `offsets`, without copying."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def join_bytes(values: pa.ChunkedArray) -> np.ndarray:
    """Concatenate all binary `values` into one byte array."""
    list_array = pa.ListArray.from_arrays([0, len(values)], values.combine_chunks())
    return np.frombuffer(pc.binary_join(list_array, b"")[0].as_buffer(), np.uint8)


def encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode `counts` as base-128 varints, one binary value per pair of consecutive `offsets`. Most take one byte."""
    sizes = np.searchsorted(128 ** np.arange(1, 9), counts, side="right") + 1
    starts = lengths_to_offsets(sizes)
    shifted = np.repeat(counts, sizes) >> 7 * _positions_within_segments(starts)
    return split_bytes(
        (shifted & 127 | (shifted > 127) << 7).astype(np.uint8), starts[offsets]
    )


def decode_varints(values: pa.ChunkedArray) -> np.ndarray:
    """Decode `values` produced by `encode_varints` into one flat array of counts."""
    encoded = join_bytes(values)
    starts = np.append(0, np.flatnonzero(encoded < 128) + 1)
    return np.add.reduceat(
        (encoded & 127).astype(np.int64) << 7 * _positions_within_segments(starts),
        starts[:-1],
    )


def _positions_within_segments(starts: np.ndarray) -> np.ndarray:
    return np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
