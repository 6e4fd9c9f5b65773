"""Evaluate assemblies against reference genomes for genome recovery and assembly errors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandloom.functions.dna import normalize_dna
from strandloom.functions.sql import exprs
from strandloom.operators.coverage import count_covered_bases
from strandloom.operators.mapping import with_mismatches
from strandloom.operators.site_index import SiteIndex
from strandloom.runtime.scratch import materialize
from strandloom.schemas import CONTIG

_RECOVERY_KEY = ["sample_name", "ref_id", "genome_len"]


def find_aligned_blocks(
    contigs: DataFrame,
    genomes: DataFrame,
    k: int = 31,
    min_anchors: int = 100,
    max_shift: int = 1_000,
) -> DataFrame:
    """Find ungapped alignment blocks between contigs and genomes, and count the ``mismatches`` in each.

    An anchor is a ``k``-mer that is unique across all genomes. A block spans the first to the last of at
    least ``min_anchors`` anchors with the same genome, strand and offset. It covers the 0-based, half-open
    genome interval from ``block_start`` to ``block_end``, and begins at ``contig_start`` on the contig.

    All blocks of a contig are flagged ``misjoined`` if any two differ in genome or strand, or if their
    offsets are more than ``max_shift`` apart in both directions, treating the genome as circular.
    """
    index = SiteIndex(
        genomes.selectExpr("ref_id", "bigint(length(seq)) AS genome_len", "seq"), k, 1
    )
    blocks = materialize(
        index.placements(contigs.select(*CONTIG, "seq"), min_anchors).selectExpr(
            *CONTIG,
            "target",
            "ref_id",
            "genome_len",
            "strand",
            "pos AS origin",
            "first_seed AS contig_start",
            f"last_seed - first_seed + {k} AS block_len",
            f"pos + if(strand = '+', first_seed, read_len - {k} - last_seed) AS pos",
        )
    )
    block_sequences = (
        blocks.join(contigs.select(*CONTIG, "seq"), CONTIG)
        .selectExpr(*blocks.columns, "substr(seq, contig_start + 1, block_len) AS seq")
        .selectExpr(*blocks.columns, f"{normalize_dna('seq')} AS seq")
    )
    shift_sql = "pmod(a.origin - b.origin, genome_len)"
    exceeds_max_shift = f"least({shift_sql}, genome_len - {shift_sql}) > {max_shift}"
    is_discordant = (
        f"a.ref_id != b.ref_id OR a.strand != b.strand OR {exceeds_max_shift}"
    )
    layouts_sql = f"collect_set((ref_id, strand, origin)) OVER (PARTITION BY {', '.join(CONTIG)}) AS layouts"
    return (
        with_mismatches(block_sequences, index.targets, ["target"])
        .selectExpr("*", layouts_sql)
        .selectExpr(
            *CONTIG,
            "contig_start",
            "ref_id",
            "genome_len",
            "strand",
            "pos - 1 AS block_start",
            "pos - 1 + block_len AS block_end",
            "mismatches",
            f"exists(layouts, a -> exists(layouts, b -> {is_discordant})) AS misjoined",
        )
    )


def compute_genome_recovery(blocks: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_aligned_blocks` per sample and genome. Pass a materialized DataFrame.

    ``nga50`` is the block length at which the running total, longest first, reaches half the genome length.
    """
    blocks_with_len = blocks.selectExpr("*", "block_end - block_start AS block_len")
    totals = blocks_with_len.groupBy(_RECOVERY_KEY).agg(
        *exprs(
            "count(DISTINCT contig_id) AS contigs",
            "count(DISTINCT contig_id) FILTER (WHERE misjoined) AS misjoined_contigs",
            "sum(block_len) AS aligned_bases",
            "sum(mismatches) AS mismatches",
        )
    )
    running_total_sql = f"sum(block_len * count) OVER (PARTITION BY {', '.join(_RECOVERY_KEY)} ORDER BY block_len DESC)"
    nga50 = (
        blocks_with_len.groupBy(*_RECOVERY_KEY, "block_len")
        .count()
        .selectExpr(
            *_RECOVERY_KEY,
            f"if(2 * {running_total_sql} >= genome_len, block_len, NULL) AS reaching",
        )
        .groupBy(_RECOVERY_KEY)
        .agg(*exprs("max(reaching) AS nga50"))
    )
    return (
        totals.join(count_covered_bases(blocks, _RECOVERY_KEY), _RECOVERY_KEY)
        .selectExpr("*", "100 * covered_bases / genome_len AS pct_covered")
        .join(nga50, _RECOVERY_KEY)
        .drop("genome_len")
    )
