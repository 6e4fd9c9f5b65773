"""Process Spark sequence columns with NumPy.

Spark's string functions cost tens of nanoseconds per character and do not support sliding windows.
Generators that process every base therefore receive a batch of rows as one flat byte array. Their
results are returned as lists and exploded in Spark, so key columns cross the Python boundary once
per sequence rather than once per item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

# Characters per slice. Small enough for the working arrays to fit in the CPU cache.
SLICE_CHARS = 1 << 17
# Maximum items per list returned to Spark, so that long sequences do not produce oversized rows.
_LIST_ITEMS = 1 << 12


class SequenceBuffer:
    """A batch of newline-terminated sequences stored in one byte array.

    No alphabet includes the newline, so a valid window never spans two sequences.
    ``starts`` holds the start offset of each sequence, followed by the end offset of the buffer.
    """

    def __init__(self, sequences: pa.Array | pa.ChunkedArray):
        if isinstance(sequences, pa.ChunkedArray):
            sequences = sequences.combine_chunks()
        strings = pc.fill_null(sequences.cast(pa.string()), "")
        if not pc.all(pc.string_is_ascii(strings), min_count=0).as_py():
            strings = pc.replace_substring_regex(strings, r"[^\x00-\x7f]", "\x7f")
        lines = pc.binary_join_element_wise(strings, "", "\n")
        _, offsets, data = lines.buffers()
        self.starts = np.frombuffer(offsets, np.int32, len(lines) + 1).astype(np.int64)
        self.text = np.frombuffer(data, np.uint8, self.starts[-1])

    @classmethod
    def of_text(cls, lengths: np.ndarray, text: np.ndarray) -> SequenceBuffer:
        """Rebuild a buffer from its ``lengths`` and ``text`` arrays."""
        buffer = cls.__new__(cls)
        buffer.starts, buffer.text = (
            np.append(0, np.cumsum(lengths + 1, dtype=np.int64)),
            text,
        )
        return buffer

    def take(self, sequences: np.ndarray) -> SequenceBuffer:
        """Return a buffer of the sequences at the given indices."""
        sizes = self.starts[sequences + 1] - self.starts[sequences]
        return self.of_text(
            sizes - 1, self.text.take(concat_ranges(self.starts[sequences], sizes))
        )

    def distinct(self, sequences: np.ndarray) -> tuple[SequenceBuffer, np.ndarray]:
        """Deduplicate the given indices and return their sequences along with the inverse indices."""
        unique_indices, inverse = np.unique(sequences, return_inverse=True)
        return self.take(unique_indices), inverse

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts) - 1

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the buffer positions in each sequence. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.starts))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Map ascending buffer positions to their sequence indices."""
        return np.repeat(np.arange(len(self)), self.count(positions))

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert ascending buffer positions to 0-based offsets within their sequences."""
        return positions - np.repeat(self.starts[:-1], self.count(positions))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges ``start, start + step, ...``, each with its corresponding length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - step * offsets, lengths) + np.arange(
        0, step * lengths.sum(), step
    )


def byte_windows(values: np.ndarray, width: int) -> np.ndarray:
    """View each sliding window of ``width`` bytes as one element, so NumPy can fetch it in one step."""
    return sliding_window_view(values, width).view(f"V{width}")[:, 0]


def as_strings(text: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split flat ASCII bytes into an Arrow string array."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    data = pa.py_buffer(np.ascontiguousarray(text).ravel())
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), data)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def value_changes(column: pa.Array) -> np.ndarray:
    """Return whether each row after the first differs from the previous row."""
    return pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)


def slice_batch(
    batch: pa.RecordBatch, group_cols: Sequence[str] = (), letters: int = SLICE_CHARS
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``letters`` characters, also splitting where ``group_cols`` values change."""
    # Freeing a block this large makes the C allocator retain the slices' working memory for reuse.
    # Otherwise it releases that memory to the OS each time, which accounts for a third of the runtime.
    np.empty(30 * 2**20, np.uint8)
    sizes = (
        pc.fill_null(pc.binary_length(batch["seq"]), 0).to_numpy().astype(np.int64) + 8
    )
    is_slice_start = np.diff((np.cumsum(sizes) - sizes) // letters, prepend=-1) != 0
    for name in group_cols:
        is_slice_start[1:] |= value_changes(batch[name])
    for start, end in pairwise([*np.flatnonzero(is_slice_start).tolist(), len(sizes)]):
        yield batch.slice(start, end - start)


Generator = Callable[
    [SequenceBuffer], tuple[np.ndarray, Sequence[np.ndarray | pa.Array]]
]


def flat_map_sequences(
    df: DataFrame,
    fields: Mapping[str, str],
    generator: Generator,
    letters: int = SLICE_CHARS,
) -> DataFrame:
    """Replace ``seq`` with the items that ``generator`` produces from it, one row per item.

    The generator receives about ``letters`` characters per call. It returns the item count per sequence
    and one array per entry of ``fields`` (name to SQL type), with the items in sequence order.
    All other columns are passed through.
    """
    passthrough = [(name, dtype) for name, dtype in df.dtypes if name != "seq"]
    field_names = list(fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch, letters=letters):
                counts, values = generator(SequenceBuffer(batch_slice["seq"]))
                ends = np.cumsum(counts)
                if ends[-1] == 0:
                    continue
                offsets = np.union1d(ends, np.arange(0, ends[-1], _LIST_ITEMS)).astype(
                    np.int32
                )
                row_ids = np.searchsorted(ends, offsets[:-1], side="right")
                items = pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays(values, field_names)
                )
                keys = {
                    name: batch_slice[name].take(row_ids) for name, _ in passthrough
                }
                yield pa.record_batch({**keys, "items": items})

    item_type = ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
    schema = [f"{name} {dtype}" for name, dtype in passthrough] + [
        f"items array<struct<{item_type}>>"
    ]
    nested_df = df.mapInArrow(map_batches, ", ".join(schema))
    return nested_df.selectExpr(*(name for name, _ in passthrough), "inline(items)")


def dictionary_encode_sorted(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a column's sorted distinct values and each row's index into them (-1 for null)."""
    dictionary = pc.unique(column).drop_null().sort()
    return dictionary, pc.fill_null(
        pc.index_in(column, dictionary), -1
    ).to_numpy().astype(np.int64)


class RowIndex:
    """An inverted index from 0-based codes to row indices."""

    def __init__(self, codes: np.ndarray, count: int):
        self.sizes = np.bincount(codes, minlength=count)
        self._firsts = np.cumsum(self.sizes) - self.sizes
        self._order = np.argsort(codes, kind="stable")

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        return self._order[concat_ranges(self._firsts[codes], self.sizes[codes])]
