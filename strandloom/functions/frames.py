"""Open reading frames (ORFs) and 4-mer counts of DNA sequences."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from strandloom.functions.alphabets import (
    BASE_CODES,
    BASE_LETTERS,
    BASES,
    CODON_LETTERS,
    codon_index,
    codons,
    reverse_complement_codes,
    pack_windows,
    recode,
    valid_window_mask,
)
from strandloom.functions.letters import (
    SequenceBuffer,
    as_lists,
    as_strings,
    flat_map_sequences,
    concat_ranges,
)


def _canonical(word: str) -> str:
    return min(word, word[::-1].translate(str.maketrans(BASES, BASES[::-1])))


_WORDS = ["".join(word) for word in product(BASES, repeat=4)]
# The 136 canonical 4-mers: a 4-mer and its reverse complement are treated as equivalent.
TETRAMERS = sorted({_canonical(word) for word in _WORDS})
_TETRAMER_OF_WORD = np.array(
    [TETRAMERS.index(_canonical(word)) for word in _WORDS], np.uint8
)

GENE_LOCATION_FIELDS = {
    "gene_no": "bigint",
    "start_pos": "bigint",
    "end_pos": "bigint",
    "forward": "boolean",
}


class BothStrands:
    """A buffer of sequences followed by their reverse complements, for a single-pass six-frame scan."""

    def __init__(self, letters: SequenceBuffer):
        forward = recode(letters.text, BASE_CODES)
        self._letters = letters
        self._half = len(forward)
        self.bases = np.concatenate(
            (forward, reverse_complement_codes(forward), forward[-1:])
        )
        self.codons = codons(self.bases)
        self.residues = recode(self.codons, CODON_LETTERS)

    def open_frames(self, start_codons: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each start codon with an in-frame stop, and the position after that stop.

        ORFs that share a stop codon are adjacent and ordered by start position.
        """
        start_marker = 1
        stop_marker = 2
        boundary_marker = 3
        marker_table = np.where(CODON_LETTERS == ord("*"), stop_marker, 0).astype(
            np.uint8
        )
        marker_table[[codon_index(codon) for codon in start_codons]] = start_marker
        markers = recode(self.codons, marker_table).copy()
        seq_starts = self._letters.starts
        separators = np.concatenate(
            (seq_starts[1:] - 1, 2 * self._half - seq_starts[:-1])
        )
        for offset in range(3):
            markers[separators - offset] = boundary_marker

        positions = np.concatenate(
            [3 * np.flatnonzero(markers[frame::3] != 0) + frame for frame in range(3)]
        )
        is_start = markers[positions] == start_marker
        terminators = positions[~is_start]
        next_terminators = terminators[np.cumsum(~is_start)[is_start]]
        has_stop = markers[next_terminators] == stop_marker
        return positions[is_start][has_stop], next_terminators[has_stop] + 3

    def sequence_at(self) -> np.ndarray:
        """Return the sequence index for each buffer position."""
        forward = np.repeat(np.arange(len(self._letters)), self._letters.lengths + 1)
        return np.concatenate((forward, forward[::-1], [0]))

    def base_counts(self) -> list[np.ndarray]:
        """Return the unambiguous (A, C, G, T) base count and the GC count of each sequence."""
        bases = self.bases[: self._half]
        starts = self._letters.starts[:-1]
        masks = (bases < 4, (bases == 1) | (bases == 2))
        return [np.add.reduceat(mask, starts, dtype=np.int64) for mask in masks]

    def left_edges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Map intervals on either strand to their leftmost positions in the forward-strand buffer."""
        return np.where(starts < self._half, starts, 2 * self._half - ends)

    def locate(self, starts: np.ndarray, ends: np.ndarray):
        """Convert buffer intervals to coordinates on the input sequences.

        Returns the indices that sort the intervals by position, the count per sequence, and, in sorted
        order, the 1-based inclusive start and end positions and a forward-strand flag.
        """
        is_forward = starts < self._half
        forward_starts = self.left_edges(starts, ends)
        order = np.lexsort((~is_forward, ends - starts, forward_starts))
        start_pos = self._letters.offsets(forward_starts[order]) + 1
        end_pos = start_pos + (ends - starts)[order] - 1
        return (
            order,
            self._letters.count(forward_starts[order]),
            [start_pos, end_pos, is_forward[order]],
        )

    def longest_frames(self, min_bases: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest ATG-initiated ORF per stop codon, if it has at least ``min_bases`` bases."""
        starts, ends = self.open_frames(["ATG"])
        mask = (np.diff(ends, prepend=-1) != 0) & (ends - starts >= min_bases)
        return starts[mask], ends[mask]


def explode_orfs(
    df: DataFrame, min_bases: int, sequence_cols: Sequence[str]
) -> DataFrame:
    """Return a row for the longest ATG-initiated ORF per stop codon, if at least ``min_bases`` long.

    Outputs ``gene_no`` (1-based, left to right), ``start_pos``, ``end_pos`` and ``forward``, plus
    whichever of ``protein`` and ``dna`` are listed in ``sequence_cols``.
    """

    def extract_orfs(letters: SequenceBuffer):
        strands = BothStrands(letters)
        starts, ends = strands.longest_frames(min_bases)
        order, counts, locations = strands.locate(starts, ends)
        starts, lengths = starts[order], (ends - starts)[order]
        values = [concat_ranges(np.ones_like(counts), counts), *locations]
        for name in sequence_cols:
            if name == "protein":
                aa_lengths = lengths // 3 - 1
                values.append(
                    as_strings(
                        strands.residues[concat_ranges(starts, aa_lengths, 3)],
                        aa_lengths,
                    )
                )
            else:
                bases = strands.bases[concat_ranges(starts, lengths)]
                values.append(as_strings(recode(bases, BASE_LETTERS), lengths))
        return counts, values

    return flat_map_sequences(
        df,
        {**GENE_LOCATION_FIELDS, **dict.fromkeys(sequence_cols, "string")},
        extract_orfs,
    )


def gene_content(df: DataFrame, min_bases: int) -> DataFrame:
    """Replace ``seq`` with its base counts and totals over the genes from :func:`explode_orfs`.

    ``gene_bases`` sums the gene lengths; ``coding_bases`` counts bases in overlapping genes once.
    """

    def compute_gene_stats(letters: SequenceBuffer):
        strands = BothStrands(letters)
        _, gene_counts, (start_pos, end_pos, _) = strands.locate(
            *strands.longest_frames(min_bases)
        )
        seq_ids = np.repeat(np.arange(len(letters)), gene_counts)
        starts = letters.starts[seq_ids] + start_pos - 1
        ends = letters.starts[seq_ids] + end_pos
        running_max_end = np.maximum.accumulate(np.concatenate(([0], ends)))
        newly_covered = running_max_end[1:] - np.maximum(starts, running_max_end[:-1])
        return np.ones(len(letters), int), [
            *strands.base_counts(),
            gene_counts,
            *(
                np.bincount(seq_ids, n, len(letters)).astype(np.int64)
                for n in (ends - starts, newly_covered)
            ),
        ]

    output_cols = ("known_bases", "gc_bases", "genes", "gene_bases", "coding_bases")
    return flat_map_sequences(
        df, dict.fromkeys(output_cols, "bigint"), compute_gene_stats
    )


def count_tetramers(df: DataFrame) -> DataFrame:
    """Replace ``seq`` with ``tetramers`` (4-mer counts in ``TETRAMERS`` order) and ``windows``
    (their sum)."""

    def compute_counts(letters: SequenceBuffer):
        bases = recode(letters.text, BASE_CODES)
        tetramer_ids = recode(pack_windows(bases, 4, 4), _TETRAMER_OF_WORD)
        flat_indices = np.repeat(
            np.arange(len(letters)) * len(TETRAMERS), letters.lengths + 1
        )
        flat_indices = (flat_indices[: len(tetramer_ids)] + tetramer_ids)[
            valid_window_mask(bases < 4, 4)
        ]
        counts = np.bincount(flat_indices, minlength=len(letters) * len(TETRAMERS))
        counts = counts.reshape(len(letters), -1)
        return np.ones(len(letters), int), [
            as_lists(counts.astype(np.int32)),
            counts.sum(axis=1),
        ]

    return flat_map_sequences(
        df, {"tetramers": "array<int>", "windows": "bigint"}, compute_counts
    )
