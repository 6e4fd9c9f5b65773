"""Import candidate genome bins and compute their binner agreement, abundance and purity.

A *members* table has one row per sample, ``bin_id`` and ``contig_id``, with ``contig_len``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from strandloom.functions.sql import double_literal, exprs
from strandloom.operators.alignments import IS_MAPPED, IS_PRIMARY
from strandloom.operators.contigs import get_contig_lengths
from strandloom.operators.ordering import first_row_per_group
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.scratch import materialize_with_weight
from strandloom.schemas import BIN, CONTIG
from strandloom.settings import DEFAULTS, MagCriteria
from strandloom.sources import reports

MEMBER_COLUMNS = ["sample_name", "bin_id", "contig_id", "binner", "contig_len"]


def label_bin_lines(bin_lines: DataFrame, contigs: DataFrame) -> DataFrame:
    """Label each line of binner output with its contig and bin, or with a rejection ``reason``.

    MetaBAT writes one contig per line to ``bin.<n>``. MetaCoAG writes the full contig header,
    a comma and the bin label.
    """
    label_sql = r"""CASE binner
        WHEN 'metabat' THEN concat('bin_', nullif(regexp_extract(file_name, r'^bin\.(\d+)\z'), ''))
        WHEN 'metacoag' THEN nullif(regexp_extract(line, r'(?:^|\s)len=\d+,(\S+)\s*\z'), '') END"""
    reason_sql = """CASE
        WHEN binner NOT IN ('metabat', 'metacoag') THEN 'unknown_binner'
        WHEN line = '' THEN 'blank_line'
        WHEN bin_id IS NULL THEN if(binner = 'metabat', 'bad_file_name', 'bad_line')
        WHEN contig_len IS NULL THEN 'unknown_contig' END"""
    return (
        bin_lines.distinct()
        .selectExpr("*", r"btrim(line_text, ' \t') AS line")
        .selectExpr(
            "*",
            r"if(binner = 'metabat', line, regexp_extract(line, r'\S+', 0)) AS contig_id",
            f"concat(binner, '_', {label_sql}) AS bin_id",
        )
        .join(get_contig_lengths(contigs), CONTIG, "left")
        .selectExpr("* EXCEPT (line)", f"{reason_sql} AS reason")
    )


def select_accepted_members(labelled_lines: DataFrame) -> DataFrame:
    """Build the deduplicated members table from the accepted lines."""
    return (
        labelled_lines.filter("reason IS NULL").selectExpr(*MEMBER_COLUMNS).distinct()
    )


def union_binnings(**members_by_binner: DataFrame) -> DataFrame:
    """Union the bins of several binners into one table of candidates. A binner may have no bins."""
    tagged_members = (
        members.selectExpr("*", f"'{binner}' AS binner").selectExpr(*MEMBER_COLUMNS)
        for binner, members in members_by_binner.items()
    )
    return reduce(DataFrame.union, tagged_members)


def is_mag(criteria: MagCriteria = DEFAULTS.mags) -> str:
    """Return a SQL predicate for the MAG completeness and contamination thresholds. Null metrics fail."""
    return (
        f"coalesce(completeness >= {double_literal(criteria.min_completeness)} "
        f"AND contamination <= {double_literal(criteria.max_contamination)}, false)"
    )


def select_mags(bins: DataFrame) -> DataFrame:
    return bins.filter("is_mag")


def bin_summary(
    scores: DataFrame,
    quality: DataFrame,
    taxonomy: DataFrame,
    criteria: MagCriteria = DEFAULTS.mags,
) -> DataFrame:
    """Return one row for each bin that appears in any of the score, quality or taxonomy reports."""
    return (
        scores.join(quality, BIN, "full")
        .join(taxonomy, BIN, "full")
        .selectExpr(
            *BIN,
            "completeness",
            "contamination",
            "bin_score",
            "contigs",
            "genome_size",
            "contig_n50",
            "gc_content",
            "classification",
            "closest_genome_reference",
            f"{is_mag(criteria)} AS is_mag",
        )
    )


def summarize_bin_reports(
    tool_reports: DataFrame, criteria: MagCriteria = DEFAULTS.mags
) -> DataFrame:
    """Parse report files from external tools and summarize them with :func:`bin_summary`."""
    return bin_summary(
        reports.parse_bin_score_reports(tool_reports),
        reports.parse_bin_quality_reports(tool_reports),
        reports.parse_bin_taxonomy_reports(tool_reports),
        criteria,
    )


def get_bin_sequences(
    contigs: DataFrame, members: DataFrame, bins: DataFrame
) -> DataFrame:
    """Return the header and sequence of each contig in ``bins``, with the bin's ``is_mag`` flag."""
    selected_members = members.select(*BIN, "contig_id").join(
        bins.select(*BIN, "is_mag"), BIN
    )
    return apply_join_hint(*materialize_with_weight(selected_members)).join(
        contigs, CONTIG
    )


def compute_binner_agreement(
    members: DataFrame, min_bin_size: int = DEFAULTS.binning.min_bin_size
) -> DataFrame:
    """For each bin, find the bin from another binner with which it shares the most bases."""
    bin_sizes = members.groupBy(*BIN).agg(*exprs("sum(contig_len) AS bin_size"))
    partner_members = members.selectExpr(
        *CONTIG, "bin_id AS partner_bin_id", "binner AS partner_binner"
    )
    overlaps = (
        members.join(partner_members, CONTIG)
        .filter("binner != partner_binner")
        .groupBy(*BIN, "partner_bin_id")
        .agg(*exprs("sum(contig_len) AS shared"))
    )
    best_matches = first_row_per_group(
        overlaps, BIN, "shared DESC, partner_bin_id"
    ).join(
        bin_sizes.toDF("sample_name", "partner_bin_id", "partner_size"),
        ["sample_name", "partner_bin_id"],
    )
    return bin_sizes.join(best_matches, BIN, "left").selectExpr(
        *BIN,
        "bin_size",
        f"bin_size >= {min_bin_size} AS large_enough",
        "partner_bin_id",
        "coalesce(shared, 0) AS shared_bases",
        "coalesce(try_divide(shared, bin_size + partner_size - shared), 0) AS jaccard",
    )


def compute_bin_abundance(
    members: DataFrame, alignments: DataFrame, depth: DataFrame
) -> DataFrame:
    """Compute each bin's mapped read count, percentage of the sample's reads, and length-weighted mean depth."""
    contig_counts = (
        alignments.filter(IS_PRIMARY)
        .groupBy(*exprs("sample_name", "rname AS contig_id"))
        .agg(*exprs("count(*) AS records", f"count_if({IS_MAPPED}) AS mapped"))
    )
    sample_totals = contig_counts.groupBy("sample_name").agg(
        *exprs("sum(records) AS all_records")
    )
    bases_with_depth_sql = "sum(if(mean_depth IS NULL, 0, contig_len))"
    return (
        members.join(contig_counts, CONTIG, "left")
        .join(depth.select(*CONTIG, "mean_depth"), CONTIG, "left")
        .groupBy(*BIN)
        .agg(
            *exprs(
                "coalesce(sum(mapped), 0) AS mapped_reads",
                f"try_divide(sum(mean_depth * contig_len), {bases_with_depth_sql}) AS mean_depth",
            )
        )
        .join(sample_totals, "sample_name", "left")
        .selectExpr(
            *BIN,
            "mapped_reads",
            "100 * mapped_reads / all_records AS pct_reads",
            "mean_depth",
        )
    )


def compute_bin_taxon_purity(members: DataFrame, genera: DataFrame) -> DataFrame:
    """Compute each bin's dominant genus and that genus's fraction of the bin's classified bases."""
    genus_order_sql = "(taxid IS NULL, -bases, name IS NULL, name)"
    return (
        members.join(genera, CONTIG, "left")
        .groupBy(*exprs(*BIN, "taxon.taxid AS taxid", "taxon.name AS name"))
        .agg(*exprs("sum(if(taxon IS NULL, 0, contig_len)) AS bases"))
        .groupBy(*BIN)
        .agg(
            *exprs(
                "sum(bases) AS classified_bases",
                "count(taxid) AS genera",
                f"min_by(name, {genus_order_sql}) AS top_genus",
                "try_divide(max(bases), sum(bases)) AS purity",
            )
        )
    )
