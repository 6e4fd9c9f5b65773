"""Group numeric columns in memory within a task, and serialize them to binary values for Spark."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Arrays = Sequence[np.ndarray]


def pack_arrays(arrays: Arrays) -> bytes:
    """Serialize arrays with zstd, splitting them into byte planes so that small values compress well."""
    header = [
        len(arrays),
        *(field for array in arrays for field in (ord(array.dtype.char), len(array))),
    ]
    planes = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        for array in arrays
    )
    compressed = pa.compress(
        b"".join(plane.tobytes() for plane in planes), "zstd", asbytes=True
    )
    return np.array(header, "<i8").tobytes() + compressed


def unpack_arrays(blob: bytes) -> list[np.ndarray]:
    num_arrays = int.from_bytes(blob[:8], "little")
    header = np.frombuffer(blob, "<i8", 2 * num_arrays, 8).reshape(-1, 2).tolist()
    arrays = [np.empty(length, chr(dtype_code)) for dtype_code, length in header]
    nbytes = sum(array.nbytes for array in arrays)
    planes = np.frombuffer(
        pa.decompress(memoryview(blob)[8 + 16 * num_arrays :], nbytes, "zstd"), np.uint8
    )
    for array in arrays:
        for byte_offset in range(array.itemsize):
            array.view(np.uint8)[byte_offset :: array.itemsize] = planes[: len(array)]
            planes = planes[len(array) :]
    return arrays


def concat_columns(batches: Iterable[Arrays]) -> list[np.ndarray]:
    """Concatenate one or more batches, column by column."""
    return [np.concatenate(column) for column in zip(*batches)]


def split_by(
    codes: np.ndarray, columns: Arrays
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each distinct code with its rows, preserving row order within each group."""
    order = np.argsort(
        codes.astype(np.min_scalar_type(codes.max(initial=0))), kind="stable"
    )
    codes, columns = codes.take(order).astype(np.int64), [
        column.take(order) for column in columns
    ]
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(codes, prepend=-1)).tolist(), len(codes)]
    ):
        yield int(codes[start]), [column[start:end] for column in columns]


def aggregate_by_keys(keys: Arrays, **aggregations: np.ndarray) -> list[np.ndarray]:
    """Group by ``keys`` and return the key columns followed by the aggregated columns.

    Each keyword names the Arrow aggregate function to apply to its array.
    """
    key_cols = [f"key{i}" for i in range(len(keys))]
    table = pa.table({**dict(zip(key_cols, keys)), **aggregations})
    result = table.group_by(key_cols, use_threads=False).aggregate(
        [(name, name) for name in aggregations]
    )
    return [
        result[name].to_numpy()
        for name in (*key_cols, *(f"{name}_{name}" for name in aggregations))
    ]
