"""Community diversity, dissimilarity and prevalence metrics from ``compute_taxon_abundance`` output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs
from strandloom.operators.ordering import build_sample_pairs
from strandloom.runtime.scratch import materialize


def _get_read_counts(abundance: DataFrame, rank: str) -> DataFrame:
    """Return read counts per sample and taxon at ``rank``, with each sample's ``total`` at that rank."""
    taxa = abundance.filter(
        f"seq_kind = 'read' AND taxon_rank = '{rank}' AND row_kind = 'taxon'"
    )
    total_expr = (
        "sum(calls) OVER (PARTITION BY sample_name, seq_kind, taxon_rank) AS total"
    )
    return taxa.selectExpr("sample_name", "taxid", "taxon_name", "calls", total_expr)


def compute_species_diversity(abundance: DataFrame) -> DataFrame:
    """Compute richness, Shannon and Simpson indexes and the most abundant species from each sample's reads."""
    return (
        _get_read_counts(abundance, "species")
        .selectExpr("*", "calls / total AS share")
        .groupBy("sample_name")
        .agg(
            *exprs(
                "sum(calls) AS assigned_reads",
                "count(*) AS richness",
                "count_if(calls = 1) AS singletons",
                "0 - sum(share * ln(share)) AS shannon",
                "1 - sum(share * share) AS simpson",
                "min_by(taxon_name, (-calls, taxon_name IS NULL, taxon_name)) AS top_species",
            )
        )
    )


def compute_sample_dissimilarity(abundance: DataFrame) -> DataFrame:
    """Compute the Bray-Curtis dissimilarity of genus relative abundances for every pair of samples.

    This equals one minus the sum of each genus's lower relative abundance, so only genera present in both
    samples need to be joined. Counts are summed before dividing so that identical communities score exactly 0.
    """
    counts = materialize(_get_read_counts(abundance, "genus").drop("taxon_name"))
    counts_a, counts_b = (
        counts.selectExpr(
            "taxid",
            f"sample_name AS sample_{side}",
            f"calls AS {side}",
            f"calls / total AS share_{side}",
        )
        for side in "ab"
    )
    shared_genera = (
        counts_a.join(counts_b, "taxid")
        .filter("sample_a < sample_b")
        .groupBy("sample_a", "sample_b")
        .agg(
            *exprs(
                "count(*) AS genera",
                "sum(if(share_a <= share_b, a, 0)) AS smaller_in_a",
                "sum(if(share_a <= share_b, 0, b)) AS smaller_in_b",
            )
        )
    )
    overlap_expr = "coalesce(smaller_in_a / total_a + smaller_in_b / total_b, 0)"
    return (
        build_sample_pairs(counts.select("sample_name", "total").distinct())
        .join(shared_genera, ["sample_a", "sample_b"], "left")
        .selectExpr(
            "sample_a",
            "sample_b",
            "coalesce(genera, 0) AS shared_genera",
            f"greatest(1 - {overlap_expr}, 0) AS bray_curtis",
        )
    )


def compute_taxon_prevalence(abundance: DataFrame) -> DataFrame:
    """Count the samples in which reads, contigs or both were assigned to each taxon."""
    taxon_cols = ["taxid", "taxon_rank", "taxon_name"]
    return (
        abundance.filter("row_kind = 'taxon'")
        .groupBy(*taxon_cols, "sample_name")
        .agg(
            *exprs(
                "sum(if(seq_kind = 'read', calls, 0)) AS reads",
                "max(if(seq_kind = 'read', pct_calls, NULL)) AS pct_reads",
                "bool_or(seq_kind = 'contig') AS assembled",
            )
        )
        .groupBy(*taxon_cols)
        .agg(
            *exprs(
                "count_if(reads > 0) AS read_samples",
                "count_if(assembled) AS contig_samples",
                "count_if(reads > 0 AND assembled) AS both_samples",
                "sum(reads) AS read_calls",
                "max(pct_reads) AS max_pct_reads",
            )
        )
    )
