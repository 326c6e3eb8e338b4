"""Conversions between Arrow batches and NumPy matrices, for kernels that run inside tasks."""

import io
from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def stack_columns(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack columns into a float64 matrix, one contiguous row per column; nulls become NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.float64
    )


def stack_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack lists into a matrix, one row each. Requires one or more lists of equal length."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def compress_array(array: np.ndarray) -> bytes:
    """Serialize an array with its shape and dtype, and compress it losslessly for a shuffle."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return pa.Codec("zstd", compression_level=3).compress(
        buffer.getbuffer(), asbytes=True
    )


def decompress_array(compressed: bytes) -> np.ndarray:
    """Restore an array serialized by :func:`compress_array`."""
    return np.load(io.BytesIO(pa.input_stream(pa.py_buffer(compressed), "zstd").read()))
