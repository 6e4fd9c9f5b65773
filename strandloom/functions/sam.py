"""SQL expressions over the flag and CIGAR fields of SAM records (Li et al. 2009)."""

from __future__ import annotations

PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_MATE = 64
SECOND_MATE = 128
SECONDARY = 256
QC_FAILED = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048

_VALID_CIGAR_PATTERN = r"r'\A(?:[0-9]{1,15}+[MIDNSHP=X])++\z'"
# Fast path: most CIGARs are a single match operation and need no iteration.
_SINGLE_MATCH_PATTERN = r"r'\A[0-9]{1,15}M\z'"


def has_flags(mask: int) -> str:
    return f"((flag & {mask}) = {mask})"


def lacks_flags(mask: int) -> str:
    return f"((flag & {mask}) = 0)"


def _match_length(cigar: str) -> str:
    return f"CAST(substring_index({cigar}, 'M', 1) AS bigint)"


def covered_blocks(cigar: str, pos: str) -> str:
    """Return SQL for the half-open, 0-based reference intervals that a record covers.

    M, = and X cover bases; D and N skip them. A missing or malformed CIGAR yields null.
    """

    def block_expr(start: str, length: str) -> str:
        return f"named_struct('block_start', {start}, 'block_end', {start} + {length})"

    op_length = "CAST(left(step, length(step) - 1) AS bigint)"
    empty_blocks = (
        "CAST(array() AS array<struct<block_start: bigint, block_end: bigint>>)"
    )
    return f"""CASE
        WHEN {cigar} RLIKE {_SINGLE_MATCH_PATTERN} THEN array({block_expr(f"{pos} - 1", _match_length(cigar))})
        WHEN {cigar} RLIKE {_VALID_CIGAR_PATTERN} THEN aggregate(
            regexp_extract_all({cigar}, '[0-9]+[MDN=X]', 0),
            named_struct('reached', {pos} - 1, 'blocks', {empty_blocks}),
            (walk, step) -> named_struct(
                'reached', walk.reached + {op_length},
                'blocks', if(right(step, 1) IN ('D', 'N'), walk.blocks,
                             concat(walk.blocks, array({block_expr("walk.reached", op_length)})))),
            walk -> walk.blocks)
        END"""


def alignment_columns(cigar: str) -> str:
    """Return SQL for the total of matched, inserted and deleted bases, the denominator of alignment identity."""
    return f"""CASE
        WHEN {cigar} RLIKE {_SINGLE_MATCH_PATTERN} THEN {_match_length(cigar)}
        WHEN {cigar} RLIKE {_VALID_CIGAR_PATTERN} THEN aggregate(
            regexp_extract_all({cigar}, '([0-9]+)[MID=X]', 1),
            0L,
            (total, bases) -> total + CAST(bases AS bigint))
        END"""
