"""Summarize resistance gene abundance and distribution across organisms, genomes and mobile elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.identifiers import parse_contig_id
from strandloom.functions.sql import double_literal, exprs
from strandloom.operators.ordering import number_rows
from strandloom.operators.resistance_counts import explode_drug_classes
from strandloom.operators.resistance_reads import MIN_COVERAGE_PCT
from strandloom.runtime.scratch import materialize_with_count
from strandloom.schemas import BIN, CONTIG, SAMPLE


def count_resistance_by_organism(calls: DataFrame, organisms: DataFrame) -> DataFrame:
    """Count calls, contigs and distinct genes per sample, organism and drug class.

    Calls on contigs without an organism are kept as ``unclassified``.
    """
    return (
        explode_drug_classes(calls.join(organisms, CONTIG, "left"))
        .groupBy(
            *exprs(
                "sample_name",
                "taxon.taxid AS taxid",
                "drug_class",
                "coalesce(taxon.rank, 'unclassified') AS taxon_level",
                "taxon.name AS organism",
            )
        )
        .agg(
            *exprs(
                "count(*) AS args",
                "count(DISTINCT contig_id) AS contigs",
                "count(DISTINCT aro_id) AS distinct_genes",
            )
        )
    )


def find_mobile_resistance_genes(
    calls: DataFrame, mobile_elements: DataFrame, contig_taxa: DataFrame
) -> DataFrame:
    """Return the calls on plasmids and viruses, with each element's call count and organism."""
    element_stats = (
        calls.groupBy(*CONTIG)
        .agg(*exprs("count(*) AS element_args"))
        .join(mobile_elements.select(*CONTIG, "element_type"), CONTIG)
        .join(contig_taxa.select(*CONTIG, "classification"), CONTIG, "left")
    )
    return calls.join(element_stats, CONTIG).selectExpr(
        "sample_name",
        "query_id",
        "contig_id",
        "element_type",
        "aro_id",
        "aro_name",
        "classes",
        "element_args",
        "classification",
    )


def summarize_mag_resistome(
    mags: DataFrame, members: DataFrame, calls: DataFrame
) -> DataFrame:
    """Summarize each MAG's call count, distinct gene count and drug classes."""
    genes = (
        members.join(mags, BIN, "left_semi")
        .join(calls, CONTIG)
        .groupBy(*BIN, "aro_id", "classes")
        .agg(*exprs("count(*) AS copies"))
    )
    counts = genes.groupBy(*BIN).agg(*exprs("sum(copies) AS args", "count(*) AS genes"))
    classes = (
        explode_drug_classes(genes)
        .groupBy(*BIN)
        .agg(*exprs("collect_set(drug_class) AS found"))
    )
    return (
        mags.select(*BIN, "classification")
        .join(counts, BIN, "left")
        .join(classes, BIN, "left")
        .selectExpr(
            *BIN,
            "classification",
            "coalesce(args, 0) AS args",
            "coalesce(genes, 0) AS distinct_genes",
            "coalesce(array_size(found), 0L) AS class_count",
            "coalesce(array_join(sort_array(found), '; '), '') AS drug_classes",
        )
    )


def estimate_copies_per_genome(
    calls: DataFrame, markers: DataFrame, depth: DataFrame, num_bacterial_markers: int
) -> DataFrame:
    """Estimate each drug class's gene copies per bacterial genome from read depth.

    Bacterial markers are single-copy genes, so their mean depth estimates the number of genomes.
    """
    total_depth = "coalesce(sum(mean_depth), 0)"
    genome_depth = (
        markers.filter("marker_set = 'bacteria'")
        .join(depth, CONTIG)
        .groupBy("sample_name")
        .agg(*exprs(f"try_divide({total_depth}, {num_bacterial_markers}) AS genomes"))
    )
    return (
        explode_drug_classes(calls.join(depth, CONTIG, "left"))
        .groupBy("sample_name", "drug_class")
        .agg(*exprs("count(*) AS args", f"{total_depth} AS class_depth"))
        .join(genome_depth, "sample_name", "left")
        .selectExpr(
            "* EXCEPT (genomes)",
            "coalesce(genomes, 0) AS genome_depth",
            "try_divide(class_depth, genomes) AS copies_per_genome",
        )
    )


def compute_gene_cooccurrence(calls: DataFrame) -> DataFrame:
    """Find gene pairs that co-occur on a contig, with their observed-to-expected ratio (``lift``).

    Contigs are first aggregated by gene set, so only the distinct sets are expanded into pairs.
    A set holds ontology ids, so its size does not grow with the number of gene copies on a contig.
    """
    gene_sets, total_contigs = materialize_with_count(
        calls.groupBy(*CONTIG)
        .agg(*exprs("sort_array(collect_set(aro_id)) AS genes"))
        .groupBy("sample_name", "genes")
        .agg(*exprs("count(*) AS contigs")),
        "sum(contigs)",
    )
    exploded_genes = gene_sets.selectExpr("*", "posexplode(genes) AS (place, aro_id_a)")
    contigs_per_gene = exploded_genes.groupBy("aro_id_a").agg(
        *exprs("sum(contigs) AS with_a")
    )
    return (
        exploded_genes.selectExpr(
            "*", "explode(slice(genes, place + 2, size(genes))) AS aro_id_b"
        )
        .groupBy("aro_id_a", "aro_id_b")
        .agg(
            *exprs("sum(contigs) AS contigs", "count(DISTINCT sample_name) AS samples")
        )
        .join(contigs_per_gene, "aro_id_a")
        .join(contigs_per_gene.toDF("aro_id_b", "with_b"), "aro_id_b")
        .selectExpr(
            "aro_id_a",
            "aro_id_b",
            "contigs",
            "samples",
            f"contigs * {double_literal(total_contigs)} / (1D * with_a * with_b) AS lift",
        )
    )


def compute_gene_prevalence(
    calls: DataFrame, read_summary: DataFrame, genera: DataFrame, ontology: DataFrame
) -> DataFrame:
    """Per gene, count the samples with evidence from assemblies, reads or both, and the genera carrying it."""
    evidence = (
        calls.join(genera, CONTIG, "left")
        .selectExpr(
            "aro_id", "sample_name", "taxon.taxid AS genus", "true AS assembled"
        )
        .union(read_summary.selectExpr("aro_id", "sample_name", "NULL", "false"))
    )
    prevalence = evidence.groupBy("aro_id").agg(
        *exprs(
            "count(DISTINCT if(assembled, sample_name, NULL)) AS assembly_samples",
            "count_if(NOT assembled) AS read_samples",
            "count(DISTINCT sample_name) AS any_samples",
            "count_if(assembled) AS args",
            "count(DISTINCT genus) AS genera",
        )
    )
    return prevalence.join(ontology, "aro_id", "left").selectExpr(
        "aro_id",
        "aro_name",
        "assembly_samples",
        "read_samples",
        "assembly_samples + read_samples - any_samples AS both_samples",
        "args",
        "genera",
    )


def summarize_orf_args(
    orfs: DataFrame, min_coverage_pct: float = MIN_COVERAGE_PCT
) -> DataFrame:
    """Return reported genes covering more than ``min_coverage_pct`` of their reference, ranked per sample."""
    order = [
        F.asc_nulls_last("cut_off"),
        F.desc_nulls_last("pct_identity"),
        F.desc_nulls_last("pct_ref_length"),
        "orf_id",
    ]
    filtered_orfs = orfs.filter(f"pct_ref_length > {double_literal(min_coverage_pct)}")
    return number_rows(filtered_orfs, SAMPLE, order, "report_rank")


def find_mag_args(orfs: DataFrame, members: DataFrame, mags: DataFrame) -> DataFrame:
    """Return the reported genes in each MAG, ranked per sample."""
    gene_id = "substring_index(orf_id, ' ', 1)"
    orfs_with_contig = orfs.selectExpr("*", f"{parse_contig_id(gene_id)} AS contig_id")
    mag_orfs = orfs_with_contig.join(
        members.join(mags, BIN, "left_semi").select(*BIN, "contig_id"), CONTIG
    )
    order = [
        F.asc_nulls_last("cut_off"),
        F.desc_nulls_last("bitscore"),
        "bin_id",
        "orf_id",
    ]
    return number_rows(mag_orfs, SAMPLE, order, "report_rank")
