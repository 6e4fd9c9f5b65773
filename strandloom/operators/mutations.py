"""Call point mutations from reads aligned to resistance alleles and annotate their effects."""

from __future__ import annotations

from itertools import product
from math import ceil

from pyspark.sql import DataFrame

from strandloom.functions.alphabets import BASES, GENETIC_CODE
from strandloom.functions.dna import PHRED_OFFSET, normalize_dna, reverse_complement
from strandloom.functions.sql import exprs
from strandloom.operators.reads import split_mates
from strandloom.runtime.limits import TASK_ROWS, apply_join_hint
from strandloom.runtime.scratch import materialize_with_count, materialize_with_weight
from strandloom.schemas import READ

_POSITION_KEY = ["sample_name", "ref_id", "pos"]
_STOP_CODONS = "|".join(
    "".join(codon)
    for codon, residue in zip(product(BASES, repeat=3), GENETIC_CODE)
    if residue == "*"
)
_EFFECT = """CASE
    WHEN codon_no IS NULL THEN 'noncoding'
    WHEN ref_residue = alt_residue THEN 'silent'
    WHEN alt_residue = '*' THEN 'stop_gained'
    WHEN ref_residue = '*' THEN 'stop_lost'
    ELSE 'missense' END"""


def _translate_codon_sql(codon: str) -> str:
    codon_index = f"int(conv(translate({codon}, '{BASES}', '0123'), 4, 10))"
    return f"if(contains({codon}, 'N'), 'X', substr('{GENETIC_CODE}', {codon_index} + 1, 1))"


def base_counts(
    alignments: DataFrame, pairs: DataFrame, min_quality: int = 20
) -> DataFrame:
    """Count high-quality ``A``, ``C``, ``G`` and ``T`` read bases per sample, ``ref_id`` and 1-based ``pos``.

    Reads are range-partitioned by position into bounded partitions and partially aggregated before the
    shuffle. This tolerates any skew in reads per gene and keeps the number of positions per task small.
    """
    read_positions = apply_join_hint(
        *materialize_with_weight(alignments.select(*READ, "target_id", "strand", "pos"))
    )
    ascii_qual = r"regexp_replace(qual, r'[^\x00-\x7f]', '~')"
    oriented_reads = (
        split_mates(pairs)
        .join(read_positions, READ)
        .selectExpr(
            "sample_name",
            "target_id AS ref_id",
            "pos AS leftmost",
            f"binary(if(strand = '+', seq, {reverse_complement('seq')})) AS bases",
            f"binary(if(strand = '+', {ascii_qual}, reverse({ascii_qual}))) AS qualities",
            "hash(read_id, mate) AS tie_break",
        )
    )
    reads, total_bases = materialize_with_count(oriented_reads, "sum(length(bases))")
    num_partitions = max(ceil(total_bases / (2 * TASK_ROWS.of(reads))), 1)
    return (
        reads.repartitionByRange(
            num_partitions, "sample_name", "ref_id", "leftmost", "tie_break"
        )
        .selectExpr("*", "explode(sequence(1, length(bases))) AS place")
        .filter(f"substr(qualities, place, 1) >= X'{min_quality + PHRED_OFFSET:02x}'")
        .selectExpr(
            "*",
            "leftmost + place - 1 AS pos",
            "string(substr(bases, place, 1)) AS base",
        )
        .groupBy(*_POSITION_KEY)
        .agg(*exprs(*(f"count_if(base = '{base}') AS {base}" for base in BASES)))
    )


def call_mutations(
    counts: DataFrame,
    alleles: DataFrame,
    ontology: DataFrame,
    min_reads: int = 3,
    min_frequency_pct: int = 10,
) -> DataFrame:
    """Call non-reference bases in :func:`base_counts` that meet the read count and frequency thresholds.

    An allele's coding region runs from its first base through its first stop codon, or its last complete
    codon if it has no stop. ``effect`` classifies each substitution on its own as ``silent``, ``missense``,
    ``stop_gained`` or ``stop_lost``. Outside that region it is ``noncoding`` and the codon columns are null.
    """
    coding_length = f"length(regexp_extract(ref_seq, '^(?:(?!{_STOP_CODONS})...)*+(?:...)?', 0)) AS coding_bases"
    genes = alleles.selectExpr(
        "ref_id", "aro_id", f"{normalize_dna('seq')} AS ref_seq"
    ).selectExpr("*", coding_length)
    annotated_genes = genes.join(
        ontology.select("aro_id", "aro_name"), "aro_id", "left"
    )
    stack_args = ", ".join(f"'{base}', {base}" for base in BASES)
    return (
        counts.selectExpr(
            *_POSITION_KEY,
            f"{' + '.join(BASES)} AS depth",
            f"stack(4, {stack_args}) AS (alt_base, alt_reads)",
        )
        .filter(
            f"alt_reads >= {min_reads} AND 100 * alt_reads >= {min_frequency_pct} * depth AND pos > 0"
        )
        .join(apply_join_hint(*materialize_with_weight(annotated_genes)), "ref_id")
        .selectExpr(
            "*",
            "substr(ref_seq, pos, 1) AS ref_base",
            "if(pos <= coding_bases, int((pos + 2) DIV 3), NULL) AS codon_no",
            "substr(ref_seq, 3 * codon_no - 2, 3) AS ref_codon",
            "overlay(ref_codon, alt_base, int((pos - 1) % 3 + 1)) AS alt_codon",
        )
        .filter("ref_base NOT IN ('', 'N', alt_base)")
        .selectExpr(
            *_POSITION_KEY,
            "alt_base",
            "ref_base",
            "depth",
            "alt_reads",
            "alt_reads / depth AS alt_share",
            "codon_no",
            f"{_translate_codon_sql('ref_codon')} AS ref_residue",
            f"{_translate_codon_sql('alt_codon')} AS alt_residue",
            f"{_EFFECT} AS effect",
            "aro_id",
            "aro_name",
        )
    )
