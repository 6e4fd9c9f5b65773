"""Jobs that count antibiotic-resistance genes and relate them to organisms and genomes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import (
    bins,
    genes,
    resistance_calls,
    resistance_reads,
    resistome,
    taxonomy,
)
from strandloom.operators import resistance_counts as counts
from strandloom.operators.alleles import (
    build_equivalence_classes,
    aggregate_gene_abundance,
    estimate_allele_abundance,
)
from strandloom.operators.bin_scores import marker_set_sizes
from strandloom.operators.mapping import place_on_references
from strandloom.operators.mutations import base_counts, call_mutations
from strandloom.plans import inputs
from strandloom.runtime.scratch import frees_scratch, materialize
from strandloom.schemas import BIN, CONTIG
from strandloom.settings import DEFAULTS, Settings
from strandloom.sinks import resistance_files
from strandloom.sinks.outputs import write_outputs
from strandloom.sinks.tables import write_table
from strandloom.sources import result_files
from strandloom.sources.reports import parse_orf_resistance_reports
from strandloom.sources.stored_index import select_index_databases
from strandloom.sources.study import Study, filter_by_database


def _build_contig_counts(
    study: Study, term_kind: str, out_dir: str | None
) -> tuple[DataFrame, list[str]]:
    profiles = materialize(
        counts.contig_profiles(inputs.resistance_calls(study), term_kind)
    )
    terms = counts.list_possible_terms(study.ontology, term_kind)
    write = partial(resistance_files.write_contig_counts, profiles, terms)
    write_outputs(study.spark, out_dir, {f"{term_kind}_counts": write})
    return profiles, terms


@frees_scratch
def drug_class_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count calls per contig and drug class, zero-filling absent classes. Writes a wide CSV per sample."""
    cells = counts.build_class_cells(
        *_build_contig_counts(Study(spark, data_dir), "drug_class", out_dir)
    )
    return cells.select(*CONTIG, "drug_class", "args", "class_args")


@frees_scratch
def resistance_gene_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count gene copies per contig and gene name. Writes a wide CSV per sample."""
    profiles, _ = _build_contig_counts(Study(spark, data_dir), "gene", out_dir)
    return counts.build_gene_cells(profiles).select(
        *CONTIG, "aro_name", "args", "copies"
    )


def _build_matrix(study: Study, term_kind: str, out_dir: str | None) -> DataFrame:
    profiles = counts.contig_profiles(inputs.resistance_calls(study), term_kind)
    matrix = materialize(counts.join_contig_taxa(profiles, inputs.contig_taxa(study)))
    write_outputs(
        study.spark,
        out_dir,
        resistance_files.build_matrix_outputs(matrix, study.ontology, term_kind),
    )
    return matrix


@frees_scratch
def drug_class_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a study's main result: drug class counts per contig, joined to the contig's taxon.

    Writes two wide matrices: one with all classes and one with only the observed classes.
    """
    matrix = _build_matrix(Study(spark, data_dir), "drug_class", out_dir)
    cells = counts.build_class_cells(matrix, counts.list_present_terms(matrix))
    return cells.selectExpr(
        *CONTIG, "drug_class", *counts.TAXON_COLUMNS, "args", "class_args"
    )


@frees_scratch
def resistance_gene_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return resistance gene counts per contig, joined to the contig's taxon.

    Writes two wide matrices: one with all genes and one with only the observed genes.
    """
    cells = counts.build_gene_cells(
        _build_matrix(Study(spark, data_dir), "gene", out_dir)
    )
    return cells.selectExpr(
        *CONTIG, "aro_name", *counts.TAXON_COLUMNS, "args", "copies"
    )


@frees_scratch
def resistance_filter_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genes by call filter outcome for each of five rescue windows."""
    return resistance_calls.count_filter_outcomes(
        inputs.load_resistance_hits(Study(spark, data_dir))
    )


@frees_scratch
def best_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gene's top hit, labelled as resistance gene, wild type or background protein."""
    return resistance_calls.select_best_hits(
        inputs.load_resistance_hits(Study(spark, data_dir))
    )


@frees_scratch
def arg_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits evaluated for each candidate resistance gene, as evidence for reviewing calls."""
    return resistance_calls.select_arg_candidates(
        inputs.load_resistance_hits(Study(spark, data_dir))
    )


@frees_scratch
def rescue_near_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that were not a gene's top hit, with the metrics of the hit they replaced."""
    return resistance_calls.rescue_near_best(
        inputs.load_resistance_hits(Study(spark, data_dir))
    )


@frees_scratch
def map_reads_to_resistance_genes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Map host-free reads to resistance genes and report coverage. Also writes the result as TSV."""
    study = Study(spark, data_dir, index_dir)
    pairs = inputs.host_free_pairs(study, settings)
    mapping = materialize(resistance_reads.map_to_resistance_genes(pairs, study))
    write_outputs(
        spark,
        out_dir,
        {"gene_mapping": partial(resistance_files.write_gene_mapping, mapping)},
    )
    metric_cols = ["mapped_reads", "refs_hit", "mean_covered_bases", "mean_pct_covered"]
    return mapping.selectExpr(
        "sample_name", "aro_id", "aro_name", "classes", *metric_cols
    )


@frees_scratch
def resistance_allele_abundance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Estimate host-free read pairs per resistance allele, allocating multi-mapped pairs by likelihood.

    Writes two TSVs per sample: allele abundance and totals by gene.
    """
    study = Study(spark, data_dir, index_dir)
    pairs = inputs.host_free_pairs(study, settings)
    alleles = filter_by_database(study.ref_seqs, "arg_dna")
    abundance = materialize(
        estimate_allele_abundance(build_equivalence_classes(pairs, alleles), alleles)
    )
    write = partial(write_table, sep="\t", one_file=True, samples=pairs)
    outputs = {
        "allele_abundance": partial(write, abundance, order=["ref_id"]),
        "gene_abundance": partial(
            write, aggregate_gene_abundance(abundance), order=["aro_id"]
        ),
    }
    write_outputs(spark, out_dir, outputs)
    return abundance


@frees_scratch
def resistance_gene_mutations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Call resistance allele substitutions with at least 10% read support in a sample, with their effects.

    Writes a TSV per sample, sorted by allele and position.
    """
    study = Study(spark, data_dir, index_dir)
    pairs = inputs.host_free_pairs(study, settings)
    alleles = filter_by_database(study.ref_seqs, "arg_dna")
    placements = place_on_references(
        pairs, alleles, select_index_databases(study.kmer_index, "arg_dna")
    )
    mutations = materialize(
        call_mutations(base_counts(placements, pairs), alleles, study.ontology)
    )
    sort_cols = ["ref_id", "pos", "alt_base"]
    write = partial(
        write_table, mutations, sep="\t", order=sort_cols, one_file=True, samples=pairs
    )
    write_outputs(spark, out_dir, {"resistance_mutations": write})
    return mutations


@frees_scratch
def rank_read_resistance_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank genes with over 15% coverage in an external tool's read-level reports, listing their pathogens.

    Writes a CSV per sample in rank order.
    """
    reports = Study(spark, data_dir).result_files
    ranked = materialize(
        resistance_reads.rank_report_lines(
            result_files.parse_gene_mapping_lines(reports)
        )
    )
    write = partial(
        resistance_files.write_read_resistance,
        ranked,
        samples=reports.filter("report_kind = 'gene_mapping'"),
    )
    write_outputs(spark, out_dir, {"read_resistance": write})
    metric_cols = [
        "mapped_reads",
        "mean_pct_covered AS pct_covered",
        "mean_covered_bases AS covered_bases",
    ]
    detail_cols = [
        "ref_length",
        "mean_mapq",
        "pathogens",
        "gene_family",
        "classes",
        "mechanism",
    ]
    return ranked.selectExpr(
        "sample_name",
        "report_rank",
        "file_path",
        "aro_id",
        "aro_name",
        *metric_cols,
        *detail_cols,
    )


@frees_scratch
def merge_count_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge per-sample count files from any ontology release and return the non-zero cells.

    Writes drug class and gene matrices for the classified contigs, using the union of all files' features.
    """
    study = Study(spark, data_dir)
    profiles = result_files.parse_count_profiles(study.result_files)
    matrix = materialize(counts.join_contig_taxa(profiles, inputs.contig_taxa(study)))
    outputs = {}
    for report_kind, name in result_files.COUNT_KINDS.items():
        kind_filter = f"report_kind = '{report_kind}'"
        features = result_files.parse_count_features(study.result_files).filter(
            kind_filter
        )
        outputs |= resistance_files.build_wide_outputs(
            matrix.filter(kind_filter),
            name,
            partial(counts.sorted_terms, features, "features"),
        )
    write_outputs(spark, out_dir, outputs)
    return matrix.selectExpr(
        "*", "explode(counts) AS (feature, feature_args)"
    ).selectExpr(
        *CONTIG,
        "replace(report_kind, '_counts') AS feature_kind",
        "feature",
        *counts.TAXON_COLUMNS,
        "args",
        "feature_args",
    )


def _summarize_covered_genes(study: Study) -> DataFrame:
    alignments = filter_by_database(study.alignments, "arg_dna")
    mapping = resistance_reads.gene_mapping(alignments, study.ref_seqs, study.ontology)
    return resistance_reads.read_arg_summary(mapping)


@frees_scratch
def read_resistance_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank genes with over 15% coverage in existing read alignments. Also writes the result as CSV."""
    ranked = materialize(_summarize_covered_genes(Study(spark, data_dir)))
    write = partial(resistance_files.write_read_resistance, ranked)
    write_outputs(spark, out_dir, {"read_resistance": write})
    metric_cols = [
        "mapped_reads",
        "mean_pct_covered",
        "mean_covered_bases",
        "ref_length",
        "mean_mapq",
    ]
    annotation_cols = ["aro_name", "gene_family", "classes", "mechanism"]
    return ranked.selectExpr(
        "sample_name", "aro_id", "report_rank", *metric_cols, *annotation_cols
    )


@frees_scratch
def orf_resistance_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank well-covered genes from gene-level resistance reports. Also writes the result as CSV."""
    ranked = resistome.summarize_orf_args(
        parse_orf_resistance_reports(Study(spark, data_dir).tool_reports)
    )
    write = partial(resistance_files.write_orf_resistance, ranked)
    write_outputs(spark, out_dir, {"orf_resistance": write})
    gene_cols = [
        "sample_name",
        "orf_id",
        "report_rank",
        "cut_off",
        "aro_id",
        "aro_name",
    ]
    return ranked.selectExpr(
        *gene_cols, "pct_identity", "pct_ref_length", "bitscore", "classes", "evalue"
    )


@frees_scratch
def mag_orf_resistance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each MAG's genes from gene-level resistance reports. Also writes the result as CSV."""
    study = Study(spark, data_dir)
    mags = bins.select_mags(bins.summarize_bin_reports(study.tool_reports))
    orfs = parse_orf_resistance_reports(study.tool_reports)
    ranked = resistome.find_mag_args(orfs, inputs.candidate_bins(study), mags)
    write = partial(resistance_files.write_orf_resistance, ranked)
    write_outputs(spark, out_dir, {"mag_resistance": write})
    gene_cols = ["contig_id", "cut_off", "aro_id", "aro_name", "bitscore", "evalue"]
    return ranked.selectExpr(*BIN, "orf_id", "report_rank", *gene_cols)


@frees_scratch
def mag_resistome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each MAG's resistance profile to identify multidrug-resistant organisms."""
    study = Study(spark, data_dir)
    mags = materialize(bins.select_mags(bins.summarize_bin_reports(study.tool_reports)))
    return resistome.summarize_mag_resistome(
        mags, inputs.candidate_bins(study), inputs.resistance_calls(study)
    )


@frees_scratch
def resistance_by_organism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per sample, organism and drug class, including strains and unclassified contigs."""
    study = Study(spark, data_dir)
    paths = taxonomy.taxon_paths(study.taxonomy)
    organisms = taxonomy.assign_contig_organisms(
        study.taxon_calls, paths, ["species", "genus"]
    )
    return resistome.count_resistance_by_organism(
        inputs.resistance_calls(study), organisms
    )


@frees_scratch
def mobile_resistance_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resistance genes on plasmids or viruses, which can spread by horizontal gene transfer."""
    study = Study(spark, data_dir)
    mobile_contigs = genes.select_mobile_contigs(study.contigs, inputs.markers(study))
    calls = materialize(inputs.resistance_calls(study))
    return resistome.find_mobile_resistance_genes(
        calls, mobile_contigs, inputs.contig_taxa(study)
    )


@frees_scratch
def resistance_copies_per_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gene copies per bacterial genome for each drug class, for comparison across samples."""
    study = Study(spark, data_dir)
    return resistome.estimate_copies_per_genome(
        inputs.resistance_calls(study),
        inputs.markers(study),
        materialize(inputs.load_contig_depth(study).select(*CONTIG, "mean_depth")),
        marker_set_sizes(study.ref_seqs)["bacteria"],
    )


@frees_scratch
def resistance_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of resistance genes that co-occur on the same contig."""
    hits = inputs.load_resistance_hits(Study(spark, data_dir))
    return resistome.compute_gene_cooccurrence(resistance_calls.select_calls(hits))


@frees_scratch
def resistance_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gene's prevalence across samples and genera, and whether reads and assemblies agree."""
    study = Study(spark, data_dir)
    calls = inputs.resistance_calls(study)
    genera = inputs.contig_genera(study)
    return resistome.compute_gene_prevalence(
        calls, _summarize_covered_genes(study), genera, study.ontology
    )
