"""Vectorized mismatch counting and ungapped alignment scoring for batches of sequence pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.functions.alphabets import (
    AMINO_ACIDS,
    BASE_CODES,
    build_code_table,
    recode,
)
from strandloom.functions.blobs import split_by
from strandloom.functions.letters import SequenceBuffer, byte_windows, concat_ranges
from strandloom.functions.pieces import pack_dna, unpack_dna
from strandloom.functions.sql import double_literal

# BLOSUM62 (Henikoff and Henikoff 1992), lower triangle, in the order of AMINO_ACIDS.
_BLOSUM62 = """
 4
-1  5
-2  0  6
-2 -2  1  6
 0 -3 -3 -3  9
-1  1  0  0 -3  5
-1  0  0  2 -4  2  5
 0 -2  0 -1 -3 -2 -2  6
-2  0  1 -1 -3  0  0 -2  8
-1 -3 -3 -3 -1 -3 -3 -4 -3  4
-1 -2 -3 -4 -1 -2 -3 -4 -3  2  4
-1  2  0 -1 -3  1  1 -2 -1 -3 -2  5
-1 -1 -2 -3 -1  0 -2 -3 -2  1  2 -1  5
-2 -3 -3 -3 -2 -3 -3 -3 -1  0  0 -3  0  6
-1 -2 -2 -1 -3 -1 -1 -2 -2 -3 -3 -1 -2 -4  7
 1 -1  1  0 -1  0  0  0 -1 -2 -2  0 -1 -2 -1  4
 0 -1  0 -1 -1 -1 -1 -2 -2 -1 -1 -1 -1 -2 -1  1  5
-3 -3 -4 -4 -2 -2 -3 -2 -2 -3 -2 -3 -1  1 -4 -3 -2 11
-2 -2 -2 -3 -2 -1 -2 -3  2 -1 -1 -2 -1  3 -3 -2 -2  2  7
 0 -3 -3 -3 -1 -2 -2 -3 -3  3  1 -2  1 -1 -2 -2  0 -3 -1  4
"""


def _substitution_scores() -> np.ndarray:
    """Build the full BLOSUM62 matrix, with a final row and column of -1 for X and unknown residues."""
    size = len(AMINO_ACIDS)
    scores = np.full((size + 1, size + 1), -1, np.int64)
    rows, columns = np.tril_indices(size)
    scores[rows, columns] = scores[columns, rows] = [
        int(value) for value in _BLOSUM62.split()
    ]
    return scores


RESIDUE_CODES = build_code_table(AMINO_ACIDS)
SUBSTITUTION_SCORES = _substitution_scores()
# A gap of n residues costs GAP_OPEN + n * GAP_EXTEND, the standard penalties for BLOSUM62.
GAP_OPEN = 11
GAP_EXTEND = 1
# Number of residues per diagonal to fetch and score at a time.
_STEPS = 32
_READ_BATCH_SIZE = 1_024
# Reduced alphabet for upper bounds: 16 classes (the last is a catch-all), so that a pair fits in one byte.
_CLASS_CODES = build_code_table(("IV", "LM", "KR", "QE", "FY", *"ANDCGHPSTW"))
# Upper bounds sum whole four-residue blocks. Rounding a segment end to a block boundary loses at most this score.
_END_LOSS = max(
    min(k * SUBSTITUTION_SCORES.max(), (k - 4) * SUBSTITUTION_SCORES.min())
    for k in range(4)
)
# The largest bound to which another block can be added without overflowing int8.
_MAX_BOUNDED_SCORE = 127 - 4 * SUBSTITUTION_SCORES.max()
# Batch sizes, in residue pairs, for score lookups and for summing blocks.
_CELLS_LOOKED_UP, _CELLS_ADDED = 1 << 16, 1 << 22


def _class_scores() -> np.ndarray:
    """Return the maximum substitution score for each pair of residue classes, indexed by its packed byte."""
    classes = _CLASS_CODES[list(f"{AMINO_ACIDS}X".encode())]
    scores = np.full(256, -128, np.int8)
    np.maximum.at(
        scores, classes[:, None] << 4 | classes, SUBSTITUTION_SCORES.astype(np.int8)
    )
    return scores


def _block_sums(
    queries: np.ndarray, targets: np.ndarray, dimer_scores: np.ndarray
) -> np.ndarray:
    """Sum the class scores of equal-width query and target windows, by block and diagonal."""
    dimer_codes = queries.view(np.uint16) | targets.view(np.uint16)
    half_sums = dimer_scores.take(dimer_codes, mode="wrap").view("<u2")
    # Add each low byte to its high byte.
    half_sums *= 0x101
    return half_sums.view(np.int8)[1::2].reshape(len(queries), -1).T


def _max_subarray_sums(rows: np.ndarray) -> np.ndarray:
    """Return the maximum subarray sum of each column, floored at 0 (Kadane's algorithm)."""
    current, best, zeros = np.zeros((3, rows.shape[1]), rows.dtype)
    for row in rows:
        current += row
        np.maximum(best, np.maximum(current, zeros, out=current), out=best)
    return best


@dataclass(frozen=True)
class ScoreStatistics:
    """Parameters for converting raw scores to bit scores (Karlin and Altschul 1990)."""

    decay: float
    scale: float

    def bitscore(self, score: str) -> str:
        log_scale = double_literal(math.log(self.scale))
        log_two = double_literal(math.log(2))
        return f"(({double_literal(self.decay)} * {score} - ({log_scale})) / {log_two})"

    def score_needed(self, search_space: np.ndarray, max_evalue: float) -> np.ndarray:
        """Return, for each search space, a raw score threshold below which the e-value exceeds ``max_evalue``."""
        return np.floor(
            np.log(self.scale * np.maximum(search_space, 1) / max_evalue) / self.decay
        )


UNGAPPED = ScoreStatistics(decay=0.3176, scale=0.134)
GAPPED = ScoreStatistics(decay=0.267, scale=0.041)


def packed_dna(seq: str) -> Column:
    """Pack a DNA string into the binary target format expected by :func:`mismatch_count`."""

    def pack(sequences: pa.Array) -> pa.Array:
        return pa.array(
            (pack_dna(sequence.as_py()) for sequence in sequences), pa.binary()
        )

    return F.arrow_udf(pack, "binary")(seq)


def mismatch_count(read: str, target: str, offset: str) -> Column:
    """Count the mismatches between a read and a packed ``target``, starting at the 0-based target ``offset``.

    The comparison is case-insensitive, and N always counts as a mismatch.
    """

    def count_batch(reads: pa.Array, targets: pa.Array, offsets: pa.Array) -> pa.Array:
        query = SequenceBuffer(reads)
        encoded = targets.dictionary_encode()
        ref = SequenceBuffer(
            pa.array(map(unpack_dna, encoded.dictionary.to_pylist()), pa.string())
        )
        positions = concat_ranges(
            ref.starts[encoded.indices.to_numpy()] + offsets.to_numpy(),
            query.lengths + 1,
        )
        query_bases = recode(query.text, BASE_CODES)
        ref_bases = recode(ref.text.take(positions, mode="clip"), BASE_CODES)
        matches = np.add.reduceat(
            (query_bases == ref_bases) & (query_bases < 4), query.starts[:-1], dtype=int
        )
        return pa.array(query.lengths - matches)

    def count_mismatches(
        reads: pa.Array, targets: pa.Array, offsets: pa.Array
    ) -> pa.Array:
        batches = (
            slice(start, start + _READ_BATCH_SIZE)
            for start in range(0, len(reads), _READ_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                count_batch(reads[batch], targets[batch], offsets[batch])
                for batch in batches
            ]
        )

    return F.arrow_udf(count_mismatches, "bigint")(read, target, offset)


class Diagonals:
    """A batch of query and target protein pairs, aligned without gaps at the given ``shifts``.

    A shift is the offset in the target minus the offset in the query.
    """

    def __init__(
        self,
        q: SequenceBuffer,
        q_ids: np.ndarray,
        t: SequenceBuffer,
        t_ids: np.ndarray,
        shifts: np.ndarray,
    ):
        self.q_skip = np.maximum(-shifts, 0)
        t_skip = np.maximum(shifts, 0)
        self._q_text, self._q_from = q.text, q.starts[q_ids] + self.q_skip
        self._t_text = t.text
        self._t_from = t.starts[t_ids] + t_skip
        remaining = np.minimum(
            q.starts[q_ids + 1] - self._q_from, t.starts[t_ids + 1] - self._t_from
        )
        self._sizes = remaining - 1

    def _score_rows(self, order: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the scores of the diagonals still active at each position. ``order`` must be longest first."""
        query, target = (
            sliding_window_view(
                np.pad(recode(text, RESIDUE_CODES), (0, _STEPS)), _STEPS
            )
            for text in (self._q_text, self._t_text)
        )
        q_starts = self._q_from[order]
        t_starts = self._t_from[order]
        lengths = self._sizes[order]
        active_counts = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0))
        ).tolist()
        scores = SUBSTITUTION_SCORES.astype(np.int8)
        for offset in range(0, len(active_counts), _STEPS):
            num_active = active_counts[offset]
            pair_codes = np.multiply(
                query[q_starts[:num_active] + offset], len(scores), dtype=np.uint16
            )
            pair_codes += target[t_starts[:num_active] + offset]
            block = np.ascontiguousarray(scores.take(pair_codes).T)
            yield from (
                row[:count]
                for row, count in zip(block, active_counts[offset : offset + _STEPS])
            )

    def may_reach(self, min_scores: np.ndarray) -> np.ndarray:
        """Return a mask of the diagonals whose best segment may reach ``min_scores``.

        This prefilter uses an upper bound, so it has no false negatives and few false positives.
        It is much faster than :meth:`best_scores`.
        """
        widths = (self._sizes.clip(1) + 15) & -16
        class_scores = _class_scores()
        query, target = (
            np.pad(recode(text, codes), (0, 16))
            for text, codes in (
                (self._q_text, _CLASS_CODES << 4),
                (self._t_text, _CLASS_CODES),
            )
        )
        bounds = np.zeros(len(widths), np.int8)
        dimer_scores = np.add.outer(class_scores, class_scores).ravel()
        for width, (indices,) in split_by(widths, [np.arange(len(widths))]):
            queries = byte_windows(query, width)
            targets = byte_windows(target, width)
            chunk_size, batch_size = (
                _CELLS_LOOKED_UP // width + 1,
                _CELLS_ADDED // width + 1,
            )
            for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
                q_starts = self._q_from.take(batch)
                t_starts = self._t_from.take(batch)
                sums = np.empty((width // 4, len(batch)), np.int8)
                for chunk in (
                    slice(start, start + chunk_size)
                    for start in range(0, len(batch), chunk_size)
                ):
                    sums[:, chunk] = _block_sums(
                        queries[q_starts[chunk]], targets[t_starts[chunk]], dimer_scores
                    )
                bounds[batch] = _max_subarray_sums(sums)
        return (bounds >= min_scores - 2 * _END_LOSS) | (bounds > _MAX_BOUNDED_SCORE)

    def best_scores(self) -> np.ndarray:
        """Return the highest ungapped segment score on each diagonal, floored at 0."""
        order = np.argsort(-self._sizes)
        current, best = np.zeros((2, len(order)), np.int32)
        for row in self._score_rows(order):
            current = np.maximum(current[: len(row)] + row, 0)
            np.maximum(best[: len(row)], current, out=best[: len(row)])
        best[order] = best.copy()
        return best

    def best_segments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score, start offset and length of the highest-scoring segment on each diagonal.

        Each segment is packed into one integer with three bit fields: score, inverted start and inverted
        end. Taking the maximum therefore breaks ties by earliest start, then by shortest length.
        """
        mask = (1 << 20) - 1
        order = np.argsort(-self._sizes)
        current, best = np.full((2, len(order)), -1 << 62)
        for offset, row in enumerate(self._score_rows(order)):
            current = np.maximum(current[: len(row)], (mask - offset) << 20 | mask) + (
                row.astype(int) << 40
            )
            np.maximum(best[: len(row)], current - offset, out=best[: len(row)])
        best[order] = best.copy()
        start = mask - (best >> 20 & mask)
        end = mask - (best & mask)
        return best >> 40, start, end - start + 1

    def identical(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Count the identical residues in the given segment of each diagonal."""
        query = self._q_text[concat_ranges(self._q_from + start, length)]
        matches = query == self._t_text[concat_ranges(self._t_from + start, length)]
        return np.add.reduceat(matches, np.cumsum(length) - length, dtype=int)


def best_segment(query: str, target: str, diagonal: str) -> Column:
    """Find the best ungapped segment of two proteins on ``diagonal`` (target minus query offset).

    Returns a struct of ``score``, 1-based ``qstart``, ``aln_length`` and the count of ``identical`` residues.
    """
    field_names = ("score", "qstart", "aln_length", "identical")

    def align(queries: pa.Array, targets: pa.Array, shifts: pa.Array) -> pa.Array:
        row_ids = np.arange(len(shifts))
        diagonals = Diagonals(
            SequenceBuffer(queries),
            row_ids,
            SequenceBuffer(targets),
            row_ids,
            shifts.to_numpy(),
        )
        score, start, length = diagonals.best_segments()
        values = (
            score,
            diagonals.q_skip + start + 1,
            length,
            diagonals.identical(start, length),
        )
        return pa.StructArray.from_arrays(
            [value.astype(np.int32) for value in values], field_names
        )

    return_type = f"struct<{', '.join(f'{name}: int' for name in field_names)}>"
    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return F.arrow_udf(align, return_type).asNondeterministic()(query, target, diagonal)
