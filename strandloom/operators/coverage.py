"""Read depth along contigs, computed without exploding to one row per base.

Each aligned block contributes +1 at its start and -1 at its end. These deltas are aggregated per
position before the shuffle, so the running sum over a contig processes at most one row per base,
regardless of read depth.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from strandloom.functions import sam
from strandloom.functions.sql import exprs
from strandloom.schemas import CONTIG


def extract_aligned_blocks(alignments: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode alignments into covered intervals (``block_start``, ``block_end``), retaining ``keep_cols``."""
    return alignments.selectExpr(
        *keep_cols, f"inline({sam.covered_blocks('cigar', 'pos')})"
    )


def compute_pileup(
    blocks: DataFrame, by: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Compute maximal constant-depth intervals from ``run_start`` to ``run_end``.

    ``weights`` maps each depth column to one block's contribution to it. Uncovered intervals are omitted.
    """
    boundaries_expr = "inline(array(struct(block_start AS edge, 1 AS sign), struct(block_end AS edge, -1 AS sign)))"
    window_prefix = f"OVER (PARTITION BY {', '.join(by)} ORDER BY edge"
    return (
        blocks.selectExpr("*", boundaries_expr)
        .groupBy(*by, "edge")
        .agg(
            *exprs(
                *(f"sum(sign * {weight}) AS {name}" for name, weight in weights.items())
            )
        )
        .filter(" OR ".join(f"{name} != 0" for name in weights))
        .selectExpr(
            *by,
            "edge AS run_start",
            f"lead(edge) {window_prefix}) AS run_end",
            *(
                f"sum({name}) {window_prefix} ROWS UNBOUNDED PRECEDING) AS {name}"
                for name in weights
            ),
        )
        .filter(" OR ".join(f"{name} > 0" for name in weights))
    )


def count_covered_bases(
    blocks: DataFrame, by: Sequence[str], sequence_key: Sequence[str] = ()
) -> DataFrame:
    """Count the bases covered by any block per group. ``sequence_key`` identifies sequences within a group."""
    runs = compute_pileup(blocks, [*by, *sequence_key], {"depth": "1"})
    return runs.groupBy(*by).agg(*exprs("sum(run_end - run_start) AS covered_bases"))


def _filter_coverage_alignments(alignments: DataFrame) -> DataFrame:
    filtered = alignments.filter(sam.lacks_flags(sam.UNMAPPED | sam.SECONDARY))
    return filtered.withColumnRenamed("rname", "contig_id")


def compute_depth_runs(alignments: DataFrame) -> DataFrame:
    """Compute half-open, 0-based intervals of constant ``depth`` from mapped, non-secondary alignments."""
    return compute_pileup(
        extract_aligned_blocks(_filter_coverage_alignments(alignments), *CONTIG),
        CONTIG,
        {"depth": "1"},
    )


def compute_contig_depth(
    alignments: DataFrame,
    lengths: DataFrame,
    end_trim: int = 75,
    min_identity_pct: int = 97,
) -> DataFrame:
    """Compute the mean depth of each contig in ``lengths``, plus the mean and variance from high-identity reads.

    ``end_trim`` bases at each end are excluded because reads map poorly there. Uncovered bases count
    as zero. A statistic is null when too few bases remain to compute it.
    """
    meets_min_identity = (
        f"100L * nm <= {100 - min_identity_pct} * {sam.alignment_columns('cigar')}"
    )
    records = _filter_coverage_alignments(alignments).selectExpr(
        "*", f"if({meets_min_identity}, 1, 0) AS is_strict"
    )
    blocks = extract_aligned_blocks(records, *CONTIG, "is_strict")
    runs = compute_pileup(blocks, CONTIG, {"depth": "1", "strict": "is_strict"})

    trimmed_run_length = (
        f"least(run_end, contig_len - {end_trim}) - greatest(run_start, {end_trim})"
    )
    variance_numerator = (
        "CAST(n * squares - CAST(strict AS decimal(19)) * strict AS double)"
    )
    return (
        lengths.join(runs, CONTIG, "left")
        .selectExpr("*", f"greatest({trimmed_run_length}, 0) AS bases")
        .groupBy(*CONTIG, "contig_len")
        .agg(
            *exprs(
                "coalesce(sum(bases * depth), 0) AS depth",
                "coalesce(sum(bases * strict), 0) AS strict",
                "coalesce(sum(CAST(bases * strict AS decimal(19)) * strict), 0) AS squares",
            )
        )
        .selectExpr("*", f"greatest(contig_len - {2 * end_trim}, 0) AS n")
        .selectExpr(
            *CONTIG,
            "contig_len",
            "try_divide(depth, n) AS mean_depth",
            "try_divide(strict, n) AS strict_mean",
            f"try_divide({variance_numerator}, n * (n - 1)) AS strict_variance",
        )
    )
