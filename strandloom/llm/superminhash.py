"""Compute shingle sets and their SuperMinHash signatures (Ertl 2017) for batches of texts.

Each element has its own random permutation of the signature positions and produces the candidate value
``rank + fraction`` at each. Because an element uses each rank once, the positions are negatively
correlated and estimate Jaccard similarity with lower variance than standard MinHash.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from strandloom.functions.letters import concat_ranges
from strandloom.llm.words import (
    NON_SPACE,
    HASH_MULTIPLIER,
    TokenizedTexts,
    mix64,
    counts_to_offsets,
    hash_ngrams,
)

SIGNATURE_SIZE = 256
_NUM_PERMUTATIONS = 1024


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit ``hashes`` of each text's shingles, and the sets' ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        words = TokenizedTexts(texts, NON_SPACE)
        padding = shingle_words - 1
        # Right-pad each text with zeros so that one with too few words still produces a full shingle.
        padded_offsets = counts_to_offsets(words.counts + padding)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        shingle_counts = np.maximum(words.counts - padding, words.counts > 0)
        hashes = hash_ngrams(
            padded, concat_ranges(padded_offsets[:-1], shingle_counts), shingle_words
        )
        offsets = counts_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return cls(
            hashes.take(unique_indices),
            np.diff(np.searchsorted(unique_indices, offsets)),
        )

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set, which together identify identical sets."""
        digests = np.zeros((len(self.sizes), 2), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        for column, values in enumerate((self.hashes, mix64(self.hashes))):
            digests[non_empty, column] = np.add.reduceat(
                values, counts_to_offsets(self.sizes)[non_empty]
            )
        return digests


class SuperMinHash:
    """Vectorized SuperMinHash. Each element uses a randomly rotated permutation from a fixed table.
    This needs no per-element state, so each rank is processed for all elements of a batch at once.
    """

    def __init__(self):
        random_keys = mix64(
            np.arange(1, SIGNATURE_SIZE * _NUM_PERMUTATIONS + 1, dtype=np.uint64)
            * HASH_MULTIPLIER
        )
        self._positions = np.argsort(
            random_keys.reshape(SIGNATURE_SIZE, _NUM_PERMUTATIONS), axis=0
        ).astype(np.uint8)
        self._multipliers = mix64(random_keys[:SIGNATURE_SIZE]) | 1

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature row per set. Values hold the rank in the top byte and the fraction in the rest."""
        unset = np.iinfo(np.uint64).max
        signatures = np.full((len(sets.sizes), SIGNATURE_SIZE), unset, np.uint64)
        active = np.flatnonzero(sets.sizes)
        elements = sets.hashes
        for rank in range(SIGNATURE_SIZE):
            if not len(active):
                break
            sizes = sets.sizes[active]
            positions = self._positions[rank].take(
                (elements >> 8).view(np.int64) & _NUM_PERMUTATIONS - 1
            )
            positions += elements.astype(np.uint8)
            values = elements * self._multipliers[rank] >> 8 | np.uint64(rank << 56)
            np.minimum.at(
                signatures.ravel(),
                np.repeat(active * SIGNATURE_SIZE, sizes) + positions,
                values,
            )
            # Early stopping: once a position is set, no later rank can produce a smaller value.
            unfinished = (signatures[active] == unset).any(axis=1)
            if not unfinished.all():
                active = active[unfinished]
                elements = elements[np.repeat(unfinished, sizes)]
        return signatures


def rows_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate <= ``miss_rate`` at ``threshold``, or 1."""
    for band_size in range(SIGNATURE_SIZE, 1, -1):
        if (1 - threshold**band_size) ** (SIGNATURE_SIZE // band_size) <= miss_rate:
            return band_size
    return 1


def band_buckets(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket."""
    bands = np.arange(SIGNATURE_SIZE // band_size)
    starts = SIGNATURE_SIZE * np.arange(len(signatures))[:, None] + band_size * bands
    return hash_ngrams(signatures.ravel(), starts, band_size).view(np.int64) ^ bands
