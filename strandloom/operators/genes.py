"""Gene calling on contigs, marker gene annotation, and marker-based detection of plasmids and viruses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.functions.frames import GENE_LOCATION_FIELDS, explode_orfs
from strandloom.functions.identifiers import parse_contig_id
from strandloom.functions.sql import exprs
from strandloom.runtime.parallel import ensure_parallelism
from strandloom.schemas import CONTIG, QUERY

MIN_GENE_BASES = 90


def frames_to_genes(frames: DataFrame) -> DataFrame:
    """Convert numbered reading frames to gene records with a ``gene_id`` and a ``strand`` of + or -."""
    return frames.selectExpr(
        "sample_name",
        "concat(contig_id, '_', gene_no) AS gene_id",
        "contig_id",
        "start_pos",
        "end_pos",
        "if(forward, '+', '-') AS strand",
        f"* EXCEPT ({', '.join([*CONTIG, *GENE_LOCATION_FIELDS])})",
    )


def call_orfs(
    contigs: DataFrame,
    min_bases: int = MIN_GENE_BASES,
    sequences: Sequence[str] = ("protein",),
) -> DataFrame:
    """Call genes as the longest ATG-to-stop ORF for each stop codon, in all six reading frames.

    Positions are 1-based and inclusive on the stored strand, and include the stop codon. Ids are
    ``<contig>_<n>``, numbered left to right. ``sequences`` selects which of ``protein`` and ``dna`` to output.
    """
    return frames_to_genes(
        explode_orfs(
            ensure_parallelism(contigs.select(*CONTIG, "seq")), min_bases, sequences
        )
    )


def find_marker_genes(marker_hits: DataFrame, ref_seqs: DataFrame) -> DataFrame:
    """Return each gene's first marker hit and its marker set, dropping genes whose first hit has no set."""
    marker_sets = ref_seqs.filter("marker_set IS NOT NULL").selectExpr(
        "ref_id AS marker_id", "marker_set"
    )
    return (
        marker_hits.groupBy(*QUERY)
        .agg(*exprs("min_by(target_id, line_no) AS marker_id"))
        .join(marker_sets, "marker_id")
        .selectExpr(
            "sample_name",
            "query_id AS gene_id",
            f"{parse_contig_id('query_id')} AS contig_id",
            "marker_id",
            "marker_set",
        )
    )


def classify_contigs_by_markers(markers: DataFrame) -> DataFrame:
    """Classify contigs as plasmid, virus or chromosome by their most frequent marker type, dropping ties."""
    element_type_expr = """CASE
        WHEN plasmid > greatest(virus, chromosome) THEN 'plasmid'
        WHEN virus > greatest(plasmid, chromosome) THEN 'virus'
        WHEN chromosome > greatest(plasmid, virus) THEN 'chromosome' END"""
    return (
        markers.groupBy(*CONTIG)
        .agg(
            *exprs(
                "count_if(marker_set = 'plasmid') AS plasmid",
                "count_if(marker_set = 'virus') AS virus",
                "count_if(marker_set NOT IN ('plasmid', 'virus')) AS chromosome",
            )
        )
        .selectExpr(
            *CONTIG,
            f"{element_type_expr} AS element_type",
            "plasmid + virus + chromosome AS marker_count",
            "greatest(plasmid, virus, chromosome) / marker_count AS marker_share",
        )
        .filter("element_type IS NOT NULL")
    )


def select_mobile_contigs(contigs: DataFrame, markers: DataFrame) -> DataFrame:
    """Filter ``contigs`` to plasmids and viruses, adding the marker classification columns."""
    return contigs.join(
        classify_contigs_by_markers(markers).filter("element_type != 'chromosome'"),
        CONTIG,
    )


def summarize_mobile_elements(contigs: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the length, gene count and marker support of each plasmid and virus."""
    mobile_contigs = select_mobile_contigs(contigs, markers)
    gene_counts = (
        call_orfs(mobile_contigs, sequences=())
        .groupBy(*CONTIG)
        .agg(*exprs("count(*) AS genes"))
    )
    return mobile_contigs.join(gene_counts, CONTIG, "left").selectExpr(
        *CONTIG,
        "element_type",
        "CAST(length(seq) AS bigint) AS contig_len",
        "coalesce(genes, 0) AS genes",
        "marker_count",
        "marker_share",
    )
