"""SQL expressions for DNA sequences and base quality scores."""

from __future__ import annotations

# A base's Phred score is the ASCII code of its quality character minus this offset.
PHRED_OFFSET = 33


def normalize_dna(seq: str) -> str:
    """Convert DNA to uppercase and replace anything other than A, C, G or T with N."""
    normalized = f"upper(regexp_replace({seq}, '[^ACGTacgt]', 'N'))"
    return rf"if({seq} RLIKE r'\A[ACGT]*+\z', {seq}, {normalized})"


def reverse_complement(seq: str) -> str:
    """Compute the reverse complement of uppercase DNA."""
    return f"reverse(translate({seq}, 'ACGT', 'TGCA'))"


def decode_kmer(kmer: str, k: int) -> str:
    """Decode a packed k-mer into a string of bases."""
    return f"translate(lpad(conv({kmer}, 10, 4), {k}, '0'), '0123', 'ACGT')"


def count_letters(seq: str, letters: str) -> str:
    """Count occurrences of the given ASCII letters in ``seq``."""
    remaining = seq
    for letter in letters:
        remaining = f"replace({remaining}, '{letter}')"
    return f"(octet_length({seq}) - octet_length({remaining}))"


def count_low_quality_bases(qual: str, min_quality: int) -> str:
    """Count bases with a Phred score below ``min_quality``."""
    max_char_code = min_quality + PHRED_OFFSET - 1
    return rf"length(regexp_replace({qual}, r'[^\x00-\x{max_char_code:02x}]+', ''))"
