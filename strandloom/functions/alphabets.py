"""Integer encodings for DNA and protein alphabets, and sliding-window packing."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_uppercase

import numpy as np

BASES = "ACGT"
AMINO_ACIDS = "ARNDCQEGHILKMFPSTWYV"
RESIDUE_LETTERS = ascii_uppercase.replace("X", "")
# The standard genetic code for the codons AAA, AAC, AAG, AAT, ACA ... TTT, with * for a stop codon.
GENETIC_CODE = "KNKNTTTTRSRSIIMIQHQHPPPPRRRRLLLLEDEDAAAAGGGGVVVV*Y*YSSSS*CWCLFLF"
# Sentinel index for codons that contain a letter other than A, C, G or T.
UNKNOWN_CODON = len(GENETIC_CODE)


def build_code_table(groups: Sequence[str]) -> np.ndarray:
    """Build a case-insensitive byte-to-group-index lookup table; unknown bytes map to ``len(groups)``."""
    table = np.full(256, len(groups), np.uint8)
    for code, letters in enumerate(groups):
        table[list((letters + letters.lower()).encode())] = code
    return table


def _to_byte_array(text: str) -> np.ndarray:
    return np.array(list(text.encode()), np.uint8)


BASE_CODES = build_code_table(BASES)
BASE_LETTERS = _to_byte_array(BASES + "N")
CODON_LETTERS = _to_byte_array(GENETIC_CODE + "X")


def recode(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[values]`` for bytes with ``bytes.translate``, which is several times faster."""
    recoded = values.tobytes().translate(table.tobytes().ljust(256, b"\0"))
    return np.frombuffer(recoded, np.uint8).reshape(values.shape)


def reverse_complement_codes(bases: np.ndarray) -> np.ndarray:
    """Return the reverse complement of encoded bases along the last axis."""
    return recode(bases[..., ::-1].copy(), np.array([3, 2, 1, 0, 4], np.uint8))


def pack_windows(codes: np.ndarray, width: int, radix: int) -> np.ndarray:
    """Pack each sliding window of ``width`` codes into an integer, preserving lexicographic order.

    Windows double in width at each step and use the smallest integer dtype that fits.
    """
    if radix**width > 2**63:
        raise ValueError(f"windows of {width} letters do not fit a 64-bit integer")

    def concat_windows(
        left: np.ndarray, left_width: int, right: np.ndarray, right_width: int
    ):
        dtype = np.min_scalar_type(radix ** (left_width + right_width) - 1)
        combined = np.multiply(left[:-right_width], radix**right_width, dtype=dtype)
        combined += right[left_width:]
        return combined, left_width + right_width

    packed, packed_width = codes, 1
    for bit in f"{width:b}"[1:]:
        packed, packed_width = concat_windows(
            packed, packed_width, packed, packed_width
        )
        if bit == "1":
            packed, packed_width = concat_windows(packed, packed_width, codes, 1)
    return packed


def sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with an idempotent ufunc, such as minimum."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values


def valid_window_mask(valid: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the sliding windows in which all ``width`` positions are valid."""
    return sliding_reduce(np.logical_and, valid, width)


def codons(bases: np.ndarray) -> np.ndarray:
    """Return the ``GENETIC_CODE`` index of the codon starting at each position."""
    indices = np.full(len(bases), UNKNOWN_CODON, np.uint8)
    np.copyto(
        indices[:-2], pack_windows(bases, 3, 4), where=valid_window_mask(bases < 4, 3)
    )
    return indices


def codon_index(codon: str) -> int:
    return sum(
        BASES.index(base) * 4**power for power, base in enumerate(reversed(codon))
    )
