"""Bounded-size Bloom filters and hash tables for looking up integer keys within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from strandloom.functions.letters import concat_ranges

_PATTERNS = 1 << 12
_KEY_BATCH_SIZE = 1 << 16
_MATCH_BATCH_SIZE = 1 << 19


def _fast_divmod(keys: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``divmod`` without modulo, which in NumPy is much slower than division by a constant."""
    keys = keys.view(np.uint64) if keys.itemsize == 8 else keys.astype(np.uint64)
    quotients = keys // divisor
    remainders = quotients * divisor
    return quotients.view(np.int64), np.subtract(keys, remainders, out=remainders).view(
        np.int64
    )


class BloomFilter:
    """A blocked Bloom filter: false positives are possible, but false negatives are not.

    All bits for a key are in the word at ``key % size``, so a lookup needs one memory access
    (Putze et al. 2007) and ranges of words can be built independently.
    """

    def __init__(self, keys: int, max_bytes: int = 2**40):
        """Size the filter for a false positive rate of about 0.5%, or higher if capped by ``max_bytes``."""
        self.size = max(min(keys // 4, max_bytes // 8 - 1), 0) | 1
        self.bits_per_key = 64 * self.size / max(keys, 1)
        bits_per_pattern = np.clip(round(0.6 * self.bits_per_key), 1, 5)
        # Filters are persisted, so use RandomState, whose output is stable across NumPy releases.
        bit_indices = np.random.RandomState(0).randint(
            64, size=(_PATTERNS, bits_per_pattern), dtype=np.int64
        )
        self._patterns = np.bitwise_or.reduce(1 << bit_indices, axis=1)
        self.words = np.zeros(0, np.int64)

    def words_for(self, keys: np.ndarray, start: int, num_words: int) -> np.ndarray:
        """Build up to ``num_words`` filter words from index ``start``, given all keys that map to them."""
        words = np.zeros(min(num_words, self.size - start), np.int64)
        for offset in range(0, len(keys), _KEY_BATCH_SIZE):
            quotients, word_indices = _fast_divmod(
                keys[offset : offset + _KEY_BATCH_SIZE], self.size
            )
            np.bitwise_or.at(
                words,
                word_indices - start,
                self._patterns.take(quotients & _PATTERNS - 1),
            )
        return words

    def fill(self, keys: np.ndarray) -> BloomFilter:
        self.words = self.words_for(keys, 0, self.size)
        return self

    def passes(self, keys: np.ndarray) -> np.ndarray:
        quotients, word_indices = _fast_divmod(keys, self.size)
        patterns = self._patterns.take(quotients & _PATTERNS - 1)
        return (self.words.take(word_indices) & patterns) == patterns


class LookupTable:
    """A hash table from keys to entries, probed by tasks in a broadcast join. Allows duplicate keys."""

    def __init__(self, keys: np.ndarray, entries: np.ndarray):
        self._slots = len(keys) | 1
        self._firsts = np.zeros(self._slots + 1, np.int32)
        order = np.arange(len(keys))
        for offset in range(0, len(keys), _KEY_BATCH_SIZE):
            _, slots = _fast_divmod(
                keys[offset : offset + _KEY_BATCH_SIZE], self._slots
            )
            order[offset : offset + _KEY_BATCH_SIZE] |= slots << 32
            np.add.at(self._firsts, slots + 1, np.int32(1))
        order.sort()
        order &= 0xFFFFFFFF
        np.cumsum(self._firsts, dtype=np.int32, out=self._firsts)
        self._keys = keys.take(order)
        self._entries = entries.take(order)

    def arrays(self) -> list[np.ndarray]:
        """Return the slot sizes, followed by the keys and entries in slot order."""
        return [np.diff(self._firsts), self._keys, self._entries]

    @classmethod
    def restored(
        cls, slot_sizes: np.ndarray, keys: np.ndarray, entries: np.ndarray
    ) -> LookupTable:
        """Rebuild a table from the output of :meth:`arrays`."""
        table = cls.__new__(cls)
        table._slots, table._keys, table._entries = len(slot_sizes), keys, entries
        table._firsts = np.append(np.int32(0), np.cumsum(slot_sizes, dtype=np.int32))
        return table

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches as arrays of key indices and entries, in the order of ``keys``.

        Matches are batched because duplicate keys on both sides cause fan-out. Yields at least one batch.
        """
        _, slots = _fast_divmod(keys, self._slots)
        slot_starts = self._firsts.take(slots)
        sizes = self._firsts[1:].take(slots) - slot_starts
        splits = np.searchsorted(
            np.cumsum(sizes),
            np.arange(_MATCH_BATCH_SIZE, sizes.sum(), _MATCH_BATCH_SIZE),
        )
        for start, end in pairwise([0, *splits, len(keys)]):
            probe_indices = np.repeat(np.arange(start, end), sizes[start:end])
            entry_indices = concat_ranges(slot_starts[start:end], sizes[start:end])
            matches = np.flatnonzero(
                self._keys.take(entry_indices) == keys.take(probe_indices)
            )
            yield probe_indices.take(matches), self._entries.take(
                entry_indices.take(matches)
            )


class BloomFilteredTable:
    """A :class:`LookupTable` prefiltered by a :class:`BloomFilter`, loaded directly from stored arrays.

    ``context`` holds any additional arrays referenced by the entries.
    """

    def __init__(
        self,
        words: np.ndarray,
        slot_sizes: np.ndarray,
        keys: np.ndarray,
        entries: np.ndarray,
        *context: np.ndarray,
    ):
        self._sieve = BloomFilter(len(keys))
        self._table = LookupTable.restored(slot_sizes, keys, entries)
        self._sieve.words, self._size, self.context = words, len(keys), context

    @staticmethod
    def arrays_of(
        keys: np.ndarray, entries: np.ndarray, *context: np.ndarray
    ) -> list[np.ndarray]:
        return [
            BloomFilter(len(keys)).fill(keys).words,
            *LookupTable(keys, entries).arrays(),
            *context,
        ]

    def __len__(self) -> int:
        return self._size

    def find(
        self, keys: np.ndarray, valid: np.ndarray | bool = True
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Like :meth:`LookupTable.find`, but only for keys selected by the ``valid`` mask."""
        candidate_indices = np.flatnonzero(valid & self._sieve.passes(keys))
        for probe_indices, entries in self._table.find(keys[candidate_indices]):
            yield candidate_indices[probe_indices], entries


def count_values(batches: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts across one or more arrays, loading one at a time."""
    partial_counts = [np.unique(batch, return_counts=True) for batch in batches]
    if len(partial_counts) == 1:
        return partial_counts[0]
    values, counts = map(np.concatenate, zip(*partial_counts))
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)
