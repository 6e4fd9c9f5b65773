"""DNA k-mer windows over whole sequences, or over the packed pieces that are shuffled to index shards.

A window's minimizer determines its shard, and adjacent windows usually share a minimizer. A piece packs such
a run of windows into one integer: a sentinel 1 bit, followed by two bits for each of up to 31 bases.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np

from strandloom.functions.alphabets import (
    BASE_CODES,
    pack_windows,
    recode,
    valid_window_mask,
)
from strandloom.functions.kmers import (
    MAX_PACKED_K,
    MINIMIZER_BASES,
    canonical_kmers,
    minimizers,
)
from strandloom.functions.letters import SequenceBuffer, concat_ranges

# Bit flags for a flanking A, C, G, T or missing base: forward-strand windows first, then reverse-strand.
_PREV_BASE_BITS = np.array([1, 2, 4, 8, 0, 128, 64, 32, 16, 0], np.uint8)
_NEXT_BASE_BITS = np.array([16, 32, 64, 128, 0, 8, 4, 2, 1, 0], np.uint8)


def _padded_bases(letters: SequenceBuffer) -> np.ndarray:
    return np.pad(
        recode(letters.text, BASE_CODES), (0, MAX_PACKED_K + 1), constant_values=4
    )


def packed_pieces(
    letters: SequenceBuffer, k: int, shards: int, word: int = MINIMIZER_BASES
) -> list[np.ndarray]:
    """Return each piece's sequence index, offset, packed value and shard. ``shards`` must be a power of two."""
    bases = _padded_bases(letters)
    max_windows = MAX_PACKED_K - k + 1
    no_shard = np.uint32(0)
    shard_ids = (
        (minimizers(bases, k, word=word) & shards - 1) + 1
    ) * valid_window_mask(bases < 4, k)
    boundaries = np.flatnonzero(
        np.diff(shard_ids, prepend=no_shard, append=no_shard) != 0
    )
    valid_runs = np.flatnonzero(shard_ids[boundaries[:-1]])
    run_starts = boundaries[valid_runs]
    run_ends = boundaries[valid_runs + 1]
    piece_counts = (run_ends - run_starts + max_windows - 1) // max_windows
    starts = concat_ranges(run_starts, piece_counts, max_windows)
    unused_bases = max_windows - np.minimum(
        np.repeat(run_ends, piece_counts) - starts, max_windows
    )
    half_words = pack_windows(bases & 3, 16, 4)
    packed = (
        1 << 62
        | half_words[starts].astype(np.int64) << 30
        | half_words[starts + 16] >> 2
    )
    offsets = letters.offsets(starts).astype(np.int32)
    return [
        letters.owners(starts),
        offsets,
        packed >> 2 * unused_bases,
        shard_ids[starts] - 1,
    ]


def _piece_sizes(pieces: np.ndarray) -> np.ndarray:
    return (np.frexp(pieces.astype(float))[1].astype(np.int64) - 1) // 2


def _payload_bit_mask(headers: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the bits to serialize from each 64-bit piece, least significant first."""
    num_bases = (headers >> 1) + np.where(headers & 1, 0, k - 1)
    return (
        (np.arange(64) < 2 * np.arange(MAX_PACKED_K + 1)[:, None])
        .take(num_bases, axis=0)
        .ravel()
    )


def encode_pieces(
    owners: np.ndarray, offsets: np.ndarray, pieces: np.ndarray, k: int
) -> list[np.ndarray]:
    """Encode pieces for a shuffle as sequence index deltas, offset gaps, headers and bit-packed bases.

    A piece that continues a full-length piece omits the overlapping bases. Each header is twice the number
    of windows, plus one if the piece is a continuation.
    """
    num_windows = _piece_sizes(pieces) - k + 1
    overlap_mask = (1 << 2 * (k - 1)) - 1
    overlaps = (pieces[1:] >> 2 * num_windows[1:] ^ pieces[:-1]) & overlap_mask == 0
    is_continuation = np.append(False, overlaps & (num_windows[:-1] > MAX_PACKED_K - k))
    headers = (2 * num_windows + is_continuation).astype(np.uint8)
    seq_deltas = np.diff(owners, prepend=0)
    gaps = offsets - np.append(0, (offsets + num_windows)[:-1]) * (seq_deltas == 0)
    bits = np.unpackbits(pieces.astype("<i8").view(np.uint8), bitorder="little")
    return [seq_deltas, gaps, headers, np.packbits(bits[_payload_bit_mask(headers, k)])]


def decode_pieces(
    seq_deltas: np.ndarray,
    gaps: np.ndarray,
    headers: np.ndarray,
    payload: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Decode the output of :func:`encode_pieces` into sequence indices, offsets and pieces."""
    payload_mask = _payload_bit_mask(headers, k)
    num_windows = (headers >> 1).astype(np.int64)
    bits = np.zeros(len(payload_mask), np.uint8)
    bits[payload_mask] = np.unpackbits(payload, count=np.count_nonzero(payload_mask))
    pieces = np.packbits(bits, bitorder="little").view("<i8") | 1 << 2 * (
        num_windows + k - 1
    )
    continuations = np.flatnonzero(headers & 1)
    overlap_mask = (1 << 2 * (k - 1)) - 1
    for _ in range(0, k - 1, MAX_PACKED_K - k + 1):
        pieces[continuations] |= (
            pieces[continuations - 1] & overlap_mask
        ) << 2 * num_windows[continuations]
    positions = np.cumsum(gaps + num_windows) - num_windows
    first_indices = np.maximum.accumulate(
        np.arange(len(seq_deltas)) * (seq_deltas != 0)
    )
    return [
        np.cumsum(seq_deltas),
        positions - (positions - gaps)[first_indices],
        pieces,
    ]


class Windows(ABC):
    """Canonical ``kmers``, with masks marking which are on the ``forward`` strand and which are ``valid``.

    Methods take indices of valid windows, in ascending order.
    """

    kmers: np.ndarray
    forward: np.ndarray
    valid: np.ndarray | bool = True

    @abstractmethod
    def places(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's sequence index and its 0-based offset in that sequence."""

    @abstractmethod
    def _neighbours(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes of the bases before and after each window, or 4 where the base is unknown."""

    def flanks(self, indices: np.ndarray) -> np.ndarray:
        """Return flanking-base bitmasks. Two sites whose masks intersect also match in an adjacent window."""
        (before, after), strand_offset = (
            self._neighbours(indices),
            5 * ~self.forward[indices],
        )
        return (
            _PREV_BASE_BITS[before + strand_offset]
            | _NEXT_BASE_BITS[after + strand_offset]
        )


class SequenceWindows(Windows):
    def __init__(self, letters: SequenceBuffer, k: int):
        self._letters = letters
        self._bases = _padded_bases(letters)
        self._k = k
        self.kmers, self.forward, self.valid = canonical_kmers(self._bases, k)

    def places(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._letters.owners(indices), self._letters.offsets(indices)

    def _neighbours(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._bases[indices - 1], self._bases[indices + self._k]


class PieceWindows(Windows):
    def __init__(
        self, owners: np.ndarray, offsets: np.ndarray, pieces: np.ndarray, k: int
    ):
        lengths = _piece_sizes(pieces)
        counts, mask = lengths - k + 1, (1 << 2 * k) - 1
        self._owners = owners
        self._offsets = offsets
        self._pieces = pieces
        self._k = k
        self._piece = np.repeat(np.arange(len(pieces)), counts)
        self._earlier = concat_ranges(np.zeros_like(counts), counts)
        self._later = concat_ranges(counts - 1, counts, -1)
        revcomp = (~pieces).view(np.uint64).byteswap()
        for shift, low_mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333)):
            revcomp = (revcomp & low_mask) << shift | revcomp >> shift & low_mask
        revcomp = (revcomp >> (64 - 2 * lengths).view(np.uint64)).view(np.int64)
        forward_kmers = np.repeat(pieces, counts) >> 2 * self._later & mask
        reverse_kmers = np.repeat(revcomp, counts) >> 2 * self._earlier & mask
        self.kmers = np.minimum(forward_kmers, reverse_kmers)
        self.forward = forward_kmers <= reverse_kmers

    def places(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        piece_ids = self._piece[indices]
        return (
            self._owners[piece_ids],
            self._offsets[piece_ids] + self._earlier[indices],
        )

    def _neighbours(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pieces = self._pieces[self._piece[indices]]
        remaining = self._later[indices]
        before = pieces >> 2 * (remaining + self._k) & 3
        after = pieces >> 2 * np.maximum(remaining - 1, 0) & 3
        return np.where(self._earlier[indices] > 0, before, 4), np.where(
            remaining > 0, after, 4
        )
