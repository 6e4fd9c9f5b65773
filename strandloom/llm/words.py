"""Vectorized tokenization of text batches into NumPy arrays, for steps that process every word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables marking which bytes belong to words. Both include all non-ASCII characters.
ALPHANUMERIC = bytes(code >= 0x80 or chr(code).isalnum() for code in range(256))
NON_SPACE = bytes(code not in b" \t\n\v\f\r" for code in range(256))

# Per-row overhead that :func:`chunks` adds to the text size, so that chunks of empty rows are bounded too.
ROW_BYTES = 64
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``chunk_bytes`` bytes of ``column``, to bound memory use."""
    # Once the C allocator has freed a block this large, it keeps smaller ones for reuse.
    np.empty(30 * 2**20, np.uint8)
    for batch in batches:
        row_sizes = (
            pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        chunk_starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // chunk_bytes, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts.tolist(), len(row_sizes)]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine the ``ngram_size`` consecutive hashes at each of ``starts`` into one n-gram hash."""
    combined = hashes.take(starts)
    for offset in range(1, ngram_size):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset:].take(starts)
    return mix64(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values.take(starts), np.diff(starts, append=len(sorted_values))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group flat values into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_blobs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Like :func:`to_list_array`, but pack each list as binary, which Spark moves without per-element work."""
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_blobs` back into flat values and list sizes."""
    values = np.frombuffer(b"".join(blobs.to_pylist()), dtype)
    return (
        values,
        pc.binary_length(blobs).to_numpy().astype(np.int64) // values.itemsize,
    )


class TokenizedTexts:
    """The words in a batch of texts, in order. Null texts are treated as empty.

    ``counts`` holds the word count per text; ``starts`` and ``sizes`` give each word's byte range in ``text``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes, lower: bool = True):
        raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
        joined = b"\n".join([b"", *raw.to_pylist(), b"\n" * 8])
        if lower:
            joined = joined.lower()
        is_word_byte = np.frombuffer(joined.translate(word_bytes), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._edges += 1
        self._eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
        self.text = np.frombuffer(joined, np.uint8)
        self.starts = self._edges[::2].copy()
        self.sizes = self._edges[1::2] - self.starts
        self.firsts = np.searchsorted(
            self.starts, counts_to_offsets(pc.binary_length(raw).to_numpy() + 1)
        )
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def bytes_at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes of ``text`` at each start offset as a single uint64."""
        return self._eights[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = mix64(
            self.bytes_at(self.starts, self.sizes)
            + self.sizes.view(np.uint64) * HASH_MULTIPLIER
        )
        pending = np.flatnonzero(self.sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = self.sizes.take(pending) - offset
            hashes[pending] = mix64(
                hashes.take(pending)
                + self.bytes_at(self.starts.take(pending) + offset, bytes_left)
            )
            pending = pending[bytes_left > 8]
        long_words = self.spellings(pending).to_pylist()
        hashes[pending] = np.frombuffer(
            b"".join(blake2b(w, digest_size=8).digest() for w in long_words), "<u8"
        )
        return hashes

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        offsets = self._edges if len(self) else np.zeros(1, np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.text)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
            2 * indices
        )


class HashIndexer:
    """Linear-probing hash table that maps up to ``capacity`` word hashes to 0-based ids in insertion order."""

    def __init__(self, capacity: int):
        self._mask = (1 << (2 * capacity - 1).bit_length()) - 1
        self._hashes = np.zeros(self._mask + 1, np.uint64)
        self._numbers = np.full(self._mask + 1, -1, np.int32)
        self.size = 0

    @classmethod
    def of(cls, hashes: np.ndarray) -> HashIndexer:
        indexer = cls(2 * len(hashes) + 1)
        indexer.add(hashes)
        return indexer

    def add(self, hashes: np.ndarray) -> None:
        """Insert the hashes, which must be distinct and not already present."""
        ids = np.arange(len(hashes)) + self.size
        slots = hashes.view(np.int64) & self._mask
        self.size += len(hashes)
        while len(hashes):
            is_free = self._numbers.take(slots) < 0
            self._numbers[slots[is_free]] = ids[is_free]
            inserted = self._numbers.take(slots) == ids
            self._hashes[slots[inserted]] = hashes[inserted]
            hashes = hashes[~inserted]
            ids = ids[~inserted]
            slots = slots[~inserted] + 1 & self._mask

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of each hash, or -1 if it is not present."""
        slots = hashes.view(np.int64) & self._mask
        ids = self._numbers.take(slots)
        pending = np.flatnonzero((self._hashes.take(slots) != hashes) & (ids >= 0))
        slots = slots.take(pending)
        while len(pending):
            slots = slots + 1 & self._mask
            ids[pending] = slot_ids = self._numbers.take(slots)
            is_collision = (self._hashes.take(slots) != hashes.take(pending)) & (
                slot_ids >= 0
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return ids
