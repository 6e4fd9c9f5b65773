"""Extract k-mers and peptides from the ``seq`` column.

DNA k-mers are always canonical: the smaller of a window and its reverse complement. Extraction is
case-insensitive and skips windows with a letter outside the alphabet. K-mers are packed into bigints,
which are several times cheaper to sort and join than strings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from strandloom.functions.alphabets import (
    AMINO_ACIDS,
    BASE_CODES,
    BASE_LETTERS,
    CODON_LETTERS,
    build_code_table,
    codons,
    reverse_complement_codes,
    pack_windows,
    recode,
    sliding_reduce,
    valid_window_mask,
)
from strandloom.functions.letters import SequenceBuffer, as_strings, flat_map_sequences

MAX_PACKED_K = 31
MINIMIZER_BASES, _FEWEST_MINIMIZER_BASES = 13, 8
_ROW_SHIFT = 48

# Returns the key count per sequence and the keys, after applying an optional broadcast Bloom filter.
KeyExtractor = Callable[
    [SequenceBuffer, Broadcast | None], tuple[np.ndarray, list[np.ndarray]]
]


def tile_sequences(df: DataFrame, k: int, step: int = 32_000) -> DataFrame:
    """Split sequences into tiles so that a chromosome can be processed by many tasks in parallel.

    Each k-mer window falls in exactly one tile. Adds ``tile_start``, the tile's 0-based offset. Slicing
    binary data takes constant time, whereas slicing a string would rescan it from the start for every tile.
    """
    passthrough_cols = [name for name in df.columns if name != "seq"]
    ascii_seq_expr = r"if(length(seq) = octet_length(seq), seq, regexp_replace(seq, r'[^\x00-\x7f]', 'N'))"
    return (
        df.selectExpr(*passthrough_cols, f"CAST({ascii_seq_expr} AS binary) AS letters")
        .selectExpr(
            "*", f"explode(sequence(0L, length(letters), {step})) AS tile_start"
        )
        .selectExpr(
            *passthrough_cols,
            "tile_start",
            f"CAST(substring(letters, tile_start + 1, {step + k - 1}) AS string) AS seq",
        )
    )


def canonical_kmers(
    bases: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the canonical k-mer, forward-strand flag and validity flag of each window."""
    forward = pack_windows(bases, k, 4)
    reverse = pack_windows(reverse_complement_codes(bases), k, 4)[::-1].copy()
    kmers = np.minimum(forward, reverse, dtype=np.uint64).view(np.int64)
    return kmers, forward <= reverse, valid_window_mask(bases < 4, k)


def canonical_strings(windows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the canonical string and orientation of each row of base codes.

    The orientation is 1 for forward, -1 for reverse-complemented and 0 for palindromic.
    """
    forward = recode(windows, BASE_LETTERS)
    reverse = recode(reverse_complement_codes(windows), BASE_LETTERS)
    forward_seqs, reverse_seqs = (
        strand.view(f"S{windows.shape[1]}").ravel() for strand in (forward, reverse)
    )
    orientation = (forward_seqs < reverse_seqs).astype(np.int8) - (
        forward_seqs > reverse_seqs
    )
    canonical = np.where(orientation < 0, reverse_seqs, forward_seqs).view(np.uint8)
    return as_strings(canonical, np.full(len(windows), windows.shape[1])), orientation


def canonical_window_strings(
    letters: SequenceBuffer, k: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the buffer position, canonical string and orientation of each valid window, for any k."""
    bases = np.append(recode(letters.text, BASE_CODES), np.full(k, 4, np.uint8))
    positions = np.flatnonzero(valid_window_mask(bases < 4, k))
    return positions, *canonical_strings(sliding_window_view(bases, k)[positions])


def decode_kmers(kmers: np.ndarray, k: int) -> pa.Array:
    """Decode packed DNA k-mers into strings."""
    byte_to_letters = BASE_LETTERS[
        np.arange(256)[:, None] >> np.array([6, 4, 2, 0]) & 3
    ]
    letters = byte_to_letters.view(np.uint32).take(kmers.astype(">i8").view(np.uint8))
    return as_strings(
        letters.view(np.uint8).reshape(-1, 32)[:, -k:], np.full(len(kmers), k)
    )


def hash_kmers(kmers: np.ndarray) -> np.ndarray:
    """Hash packed k-mers to uniformly distributed, non-negative integers with the SplitMix64 mixer."""
    hashes = kmers.view(np.uint64) + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return ((hashes ^ hashes >> 31) >> 1).view(np.int64)


def min_minimizer_length(k: int, num_buckets: int) -> int:
    """Return the shortest minimizer length that distributes k-mers evenly over ``num_buckets``.

    Shorter minimizers give longer runs of consecutive k-mers with the same minimizer.
    """
    lengths = range(_FEWEST_MINIMIZER_BASES, MINIMIZER_BASES)
    return next(
        (length for length in lengths if 4**length >= 16 * k * num_buckets),
        MINIMIZER_BASES,
    )


def minimizers(
    bases: np.ndarray, k: int, salt: int = 0, word: int = MINIMIZER_BASES
) -> np.ndarray:
    """Return each window's minimizer: the smallest hash among its substrings of length ``word``.

    The minimizer is strand-independent and usually shared by adjacent windows.
    """
    word = min(word, k)
    reverse = pack_windows(reverse_complement_codes(bases), word, 4)[::-1].copy()
    hashes = np.minimum(pack_windows(bases, word, 4), reverse, dtype=np.uint32)
    hashes += (salt + 1) * 0x9E3779B9 % 2**32
    for multiplier in (0x85EBCA6B, 0xC2B2AE35):
        hashes *= multiplier
        hashes ^= hashes >> 15
    return sliding_reduce(np.minimum, hashes, k - word + 1)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _bloom_filter_indices(
    keys: np.ndarray, valid: np.ndarray, sieve: Broadcast | None
) -> np.ndarray:
    return np.flatnonzero(valid & sieve.value.passes(keys) if sieve else valid)


def _distinct_per_row(keys: np.ndarray, row_ids: np.ndarray, num_rows: int):
    if len(keys) and keys.max() >> _ROW_SHIFT:
        raise ValueError(
            f"distinct k-mers must fit {_ROW_SHIFT} bits; choose a smaller k"
        )
    composite_keys = sorted_distinct(row_ids << _ROW_SHIFT | keys)
    counts = np.diff(
        np.searchsorted(composite_keys, np.arange(num_rows + 1) << _ROW_SHIFT)
    )
    return counts, [composite_keys & ((1 << _ROW_SHIFT) - 1)]


def dna_kmer_extractor(
    k: int, distinct: bool = False, hashed: bool = False
) -> KeyExtractor:
    """Build an extractor for DNA k-mers, optionally hashed or deduplicated per sequence."""

    def extract(letters: SequenceBuffer, sieve: Broadcast | None):
        kmers, _, valid = canonical_kmers(recode(letters.text, BASE_CODES), k)
        if hashed:
            kmers = hash_kmers(kmers)
        positions = _bloom_filter_indices(kmers, valid, sieve)
        counts = letters.count(positions)
        if not distinct:
            return counts, [kmers[positions]]
        row_ids = np.repeat(np.arange(len(letters)), counts)
        return _distinct_per_row(kmers[positions], row_ids, len(letters))

    return extract


def translated_peptide_extractor(k: int) -> KeyExtractor:
    """Build an extractor for the distinct peptides in the six-frame translation of a DNA sequence.

    Windows containing a stop codon are skipped. Packing matches the default of :func:`explode_peptides`.
    """
    codon_to_residue = build_code_table(AMINO_ACIDS)[CODON_LETTERS]
    radix = len(AMINO_ACIDS)

    def extract(letters: SequenceBuffer, sieve: Broadcast | None):
        bases = recode(letters.text, BASE_CODES)
        pos_to_row = np.repeat(
            np.arange(len(letters), dtype=np.int32), letters.lengths + 1
        )
        keys, row_ids = [], []
        for strand, strand_rows in (
            (bases, pos_to_row),
            (reverse_complement_codes(bases), pos_to_row[::-1]),
        ):
            residues = recode(codons(strand), codon_to_residue)
            for frame in range(3):
                codes = residues[frame::3].copy()
                peptides = pack_windows(codes, k, radix)
                positions = _bloom_filter_indices(
                    peptides, valid_window_mask(codes < radix, k), sieve
                )
                keys.append(peptides[positions].astype(np.int64))
                row_ids.append(strand_rows[frame + 3 * positions].astype(np.int64))
        return _distinct_per_row(
            np.concatenate(keys), np.concatenate(row_ids), len(letters)
        )

    return extract


def explode_kmers(
    df: DataFrame, extractor: KeyExtractor, sieve: Broadcast | None = None
) -> DataFrame:
    """Return one row with a packed ``kmer`` for each key produced by ``extractor``."""
    return flat_map_sequences(
        df, {"kmer": "bigint"}, lambda letters: extractor(letters, sieve)
    )


def explode_kmer_sites(
    df: DataFrame, k: int, sieve: Broadcast | None = None
) -> DataFrame:
    """Return one row per window with its ``kmer``, 0-based ``offset`` and ``forward`` strand flag."""

    def extract(letters: SequenceBuffer):
        kmers, is_forward, valid = canonical_kmers(recode(letters.text, BASE_CODES), k)
        positions = _bloom_filter_indices(kmers, valid, sieve)
        return letters.count(positions), [
            kmers[positions],
            letters.offsets(positions),
            is_forward[positions],
        ]

    return flat_map_sequences(
        df, {"kmer": "bigint", "offset": "bigint", "forward": "boolean"}, extract
    )


def explode_kmer_strings(df: DataFrame, k: int) -> DataFrame:
    """Like :func:`explode_kmer_sites`, but return ``kmer`` as a string to support any k."""

    def extract(letters: SequenceBuffer):
        positions, kmers, orientation = canonical_window_strings(letters, k)
        return letters.count(positions), [
            kmers,
            letters.offsets(positions),
            orientation >= 0,
        ]

    return flat_map_sequences(
        df, {"kmer": "string", "offset": "bigint", "forward": "boolean"}, extract
    )


def peptide_windows(
    letters: SequenceBuffer,
    k: int,
    alphabet: Sequence[str],
    sieve: Broadcast | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buffer position, packed peptide and preceding residue code of each protein window.

    Each entry of ``alphabet`` is a group of residues treated as equivalent. The preceding code is -1
    if the window does not directly follow a letter in the alphabet.
    """
    codes = recode(letters.text, build_code_table(alphabet))
    radix = len(alphabet)
    peptides = pack_windows(codes, k, radix)
    positions = _bloom_filter_indices(
        peptides, valid_window_mask(codes < radix, k), sieve
    )
    prev_codes = codes[positions - 1].astype(np.int32)
    return (
        positions,
        peptides[positions].astype(np.int64),
        np.where(prev_codes == radix, -1, prev_codes),
    )


def distinct_peptide_extractor(k: int) -> KeyExtractor:
    """Build an extractor for the distinct peptides of a protein.

    Packing matches :func:`translated_peptide_extractor`.
    """

    def extract(letters: SequenceBuffer, sieve: Broadcast | None):
        positions, peptides, _ = peptide_windows(letters, k, AMINO_ACIDS, sieve)
        return _distinct_per_row(peptides, letters.owners(positions), len(letters))

    return extract


def explode_peptides(
    proteins_df: DataFrame,
    k: int,
    alphabet: Sequence[str] = AMINO_ACIDS,
    sieve: Broadcast | None = None,
) -> DataFrame:
    """Explode :func:`peptide_windows` into rows with ``kmer``, 0-based ``offset`` and ``before``."""

    def extract(letters: SequenceBuffer):
        positions, peptides, prev_codes = peptide_windows(letters, k, alphabet, sieve)
        return letters.count(positions), [
            peptides,
            letters.offsets(positions),
            prev_codes,
        ]

    return flat_map_sequences(
        proteins_df, {"kmer": "bigint", "offset": "bigint", "before": "int"}, extract
    )
