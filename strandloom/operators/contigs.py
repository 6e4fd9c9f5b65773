"""Assembly size statistics and the contig overlap graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.functions.dna import reverse_complement
from strandloom.functions.identifiers import (
    parse_contig_overlap,
    parse_header_length,
    record_id,
)
from strandloom.functions.sql import exprs
from strandloom.operators.components import find_linked_components
from strandloom.operators.joins import join_in_blocks
from strandloom.runtime.scratch import materialize
from strandloom.schemas import BIN, CONTIG, SAMPLE
from strandloom.settings import DEFAULTS

CONTIG_LEN = "CAST(length(seq) AS bigint) AS contig_len"


def get_contig_lengths(contigs: DataFrame) -> DataFrame:
    return contigs.selectExpr(*CONTIG, CONTIG_LEN)


def parse_contig_headers(records: DataFrame) -> DataFrame:
    """Parse the contig id, declared length and k-mer size from the assembler's FASTA headers."""
    return records.selectExpr("sample_name", "header_line", "seq").selectExpr(
        "sample_name",
        f"{record_id('header_line')} AS contig_id",
        f"{parse_header_length('header_line')} AS header_len",
        f"{parse_contig_overlap('contig_id')} AS kmer_size",
        "CAST(length(seq) AS bigint) AS seq_len",
        "seq",
    )


def compute_size_stats(
    lengths: DataFrame, by: Sequence[str], min_length: int = 0
) -> DataFrame:
    """Compute ``contigs``, ``bases``, ``longest`` and ``n50`` per group, and count the excluded ``short`` contigs.

    N50 is the greatest length such that contigs at least that long contain half of all bases. The running
    sum is over distinct lengths, of which there are fewer than ``sqrt(2n)`` for n bases.
    """
    partition_clause = f"PARTITION BY {', '.join(by)}"
    meets_min_length = f"contig_len >= {min_length}"
    return (
        lengths.groupBy(*by, "contig_len")
        .agg(
            *exprs(
                "count(*) AS copies",
                f"sum(if({meets_min_length}, contig_len, 0)) AS held",
            )
        )
        .selectExpr(
            "*",
            f"sum(held) OVER ({partition_clause} ORDER BY contig_len DESC) AS reached",
            f"sum(held) OVER ({partition_clause}) AS total",
        )
        .groupBy(*by)
        .agg(
            *exprs(
                f"sum(if({meets_min_length}, 0, copies)) AS short",
                f"sum(if({meets_min_length}, copies, 0)) AS contigs",
                "sum(held) AS bases",
                f"max(if({meets_min_length}, contig_len, NULL)) AS longest",
                f"max(if({meets_min_length} AND 2 * reached >= total, contig_len, NULL)) AS n50",
            )
        )
    )


def assembly_stats(
    contigs: DataFrame, min_length: int = DEFAULTS.min_contig_length
) -> DataFrame:
    """Compute each sample's count, total, max, integer mean and N50 of contig lengths of at least ``min_length``."""
    return compute_size_stats(
        get_contig_lengths(contigs), SAMPLE, min_length
    ).selectExpr(
        "sample_name",
        "short AS short_contigs",
        "contigs",
        "bases AS assembly_size",
        "longest AS longest_contig",
        "bases DIV nullif(contigs, 0) AS average_contig",
        "n50",
    )


def filter_by_size(bin_contigs: DataFrame, min_bin_size: int) -> DataFrame:
    """Keep contigs whose bin has at least ``min_bin_size`` bases, and add a ``bin_size`` column."""
    bin_sizes = bin_contigs.groupBy(*BIN).agg(*exprs("sum(contig_len) AS bin_size"))
    return bin_contigs.join(bin_sizes.filter(f"bin_size >= {min_bin_size}"), BIN)


def extract_contig_ends(contigs: DataFrame) -> DataFrame:
    """Extract both ends of every contig that can overlap another by the k-mer size in its id.

    An end is the last k bases of one ``strand``. ``junction`` is its canonical k-mer, the smaller of the end
    and its reverse complement. ``side`` is 1 for the former, -1 for the latter, or 0 if they are equal.
    Two ends overlap when they have the same junction and their sides sum to zero.
    """
    suffix_expr = "upper(right(seq, k))"
    prefix_expr = "upper(left(seq, k))"
    strands_expr = (
        "stack(2, '+', tail, tail_back, '-', head_back, head) AS (strand, word, back)"
    )
    return (
        contigs.selectExpr(
            *CONTIG, CONTIG_LEN, "seq", f"{parse_contig_overlap('contig_id')} AS k"
        )
        .filter("k > 0 AND contig_len > k")
        .selectExpr(
            *CONTIG, "contig_len", f"{prefix_expr} AS head", f"{suffix_expr} AS tail"
        )
        .selectExpr(
            "*",
            *(f"{reverse_complement(end)} AS {end}_back" for end in ("head", "tail")),
        )
        .selectExpr(*CONTIG, "contig_len", strands_expr)
        .filter("word NOT RLIKE '[^ACGT]'")
        .selectExpr(
            *CONTIG,
            "contig_len",
            "strand",
            "least(word, back) AS junction",
            "CASE WHEN word < back THEN 1 WHEN word > back THEN -1 ELSE 0 END AS side",
        )
    )


def find_overlapping_ends(ends: DataFrame) -> DataFrame:
    """Return the contig ends that overlap at least one end, including ends of the same contig."""
    junction_key = ["sample_name", "junction"]
    junctions = ends.groupBy(*junction_key).agg(
        *exprs("min(side) + max(side) = 0 AS crossed")
    )
    return ends.join(junctions.filter("crossed"), junction_key, "left_semi")


def build_contig_overlap_graph(contigs: DataFrame) -> DataFrame:
    """Build an edge wherever the k-base suffix of one oriented contig equals the prefix of another."""
    ends = materialize(extract_contig_ends(contigs))
    junction_key = ["sample_name", "junction"]
    sources = ends.selectExpr(
        *junction_key, "side", "contig_id AS src_contig_id", "strand AS src_strand"
    )
    targets = ends.selectExpr(
        *junction_key,
        "-side AS side",
        "contig_id AS dst_contig_id",
        "if(strand = '+', '-', '+') AS dst_strand",
    )
    return join_in_blocks(sources, targets, [*junction_key, "side"]).selectExpr(
        "* EXCEPT (junction, side)", "length(junction) AS overlap_len"
    )


def find_assembly_graph_components(contigs: DataFrame) -> DataFrame:
    """Return each contig's connected component in the overlap graph, the component's size, and whether
    the contig is circular. The full edge list is never built."""
    ends = materialize(extract_contig_ends(contigs))
    is_circular = "count(*) = 2 AND min(junction) = max(junction) AND sum(side) = 0"
    circular_contigs = (
        ends.groupBy(*CONTIG).agg(*exprs(f"{is_circular} AS closes")).filter("closes")
    )
    labelled = materialize(
        get_contig_lengths(contigs)
        .join(
            find_linked_components(
                find_overlapping_ends(ends), "contig_id", "junction"
            ),
            CONTIG,
            "left",
        )
        .join(circular_contigs, CONTIG, "left")
        .selectExpr(
            "* EXCEPT (component)", "coalesce(component, contig_id) AS component_id"
        )
    )
    component_sizes = labelled.groupBy("sample_name", "component_id").agg(
        *exprs("count(*) AS component_contigs", "sum(contig_len) AS component_bases")
    )
    return labelled.join(component_sizes, ["sample_name", "component_id"]).selectExpr(
        *CONTIG,
        "component_id",
        "component_contigs",
        "component_bases",
        "coalesce(closes, false) AS is_circular",
    )
