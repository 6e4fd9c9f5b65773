"""Jobs for contig binning, bin selection and bin quality assessment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import (
    bin_scores,
    bins,
    composition,
    consensus,
    genomes,
    graph_binning,
    tracking,
)
from strandloom.operators.placement import place_bins
from strandloom.operators.reference_index import compute_index_profile
from strandloom.operators.taxonomy import taxon_paths
from strandloom.plans import inputs
from strandloom.runtime.parallel import run_concurrently
from strandloom.runtime.scratch import frees_scratch, materialize, resolve_output_folder
from strandloom.schemas import CONTIG
from strandloom.settings import DEFAULTS, Settings
from strandloom.sinks import bin_files
from strandloom.sinks.outputs import write_outputs
from strandloom.sinks.summary_files import write_genome_matrix, write_overview
from strandloom.sinks.tables import write_table
from strandloom.sources.reports import parse_bin_taxonomy_reports
from strandloom.sources.sequences import scan_bin_fasta
from strandloom.sources.stored_index import StoredIndex, select_index_databases
from strandloom.sources.study import Study, filter_by_database
from strandloom.workflows.indexing import extend_index


@frees_scratch
def import_binnings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the bin assignments from external binners and return them as a single table.

    Writes a contig-to-bin TSV per sample and binner, and the rejected lines with their rejection reasons.
    """
    study = Study(spark, data_dir)
    labeled_lines = materialize(bins.label_bin_lines(study.bin_lines, study.contigs))
    members = bins.select_accepted_members(labeled_lines)
    rejected_lines = labeled_lines.filter("reason IS NOT NULL").select(
        *study.bin_lines.columns, "reason"
    )
    outputs = {
        "contig_to_bin": partial(
            bin_files.write_contig_to_bin, members, by=["sample_name", "binner"]
        ),
        "rejected_lines": partial(write_table, rejected_lines, by=()),
    }
    write_outputs(spark, out_dir, outputs)
    return members


@frees_scratch
def bin_by_composition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster contigs into bins by 4-mer composition and depth. Writes TSV output."""
    study = Study(spark, data_dir)
    members = composition.bin_by_composition(
        study.contigs, inputs.load_contig_depth(study), settings.binning
    )
    write_outputs(
        spark,
        out_dir,
        {"contig_to_bin": partial(bin_files.write_contig_to_bin, members)},
    )
    return members.select(*CONTIG, "bin_id", "bin_size")


@frees_scratch
def bin_by_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Seed bins from a single-copy marker and expand them along the assembly graph. Writes TSV output."""
    study = Study(spark, data_dir)
    depth, markers, set_sizes = run_concurrently(
        spark,
        lambda: materialize(inputs.load_contig_depth(study)),
        lambda: materialize(inputs.markers(study)),
        lambda: bin_scores.marker_set_sizes(study.ref_seqs),
    )
    members = materialize(
        graph_binning.bin_by_graph(
            study.contigs, depth, markers, set_sizes, settings.binning
        )
    )
    write_outputs(
        spark,
        out_dir,
        {"contig_to_bin": partial(bin_files.write_contig_to_bin, members)},
    )
    return members.select(*CONTIG, "bin_id", "joined_round", "bin_size")


@frees_scratch
def score_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the single-copy marker score of each candidate bin."""
    return bin_scores.score_bins(*inputs.load_bins_with_markers(Study(spark, data_dir)))


@frees_scratch
def consensus_bins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the best non-overlapping bins from the candidates.

    Writes a contig-to-bin TSV and a summary of the selected bins per sample.
    """
    candidates, markers, set_sizes = inputs.load_bins_with_markers(
        Study(spark, data_dir)
    )
    selected_bins = materialize(
        consensus.consensus_bins(candidates, markers, set_sizes)
    )
    scores = bin_scores.score_bins(selected_bins, markers, set_sizes)
    write_outputs(
        spark, out_dir, bin_files.build_consensus_outputs(selected_bins, scores)
    )
    return selected_bins.drop("contig_len")


@frees_scratch
def binner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely the other binner reproduces each candidate bin."""
    return bins.compute_binner_agreement(inputs.candidate_bins(Study(spark, data_dir)))


@frees_scratch
def bin_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute completeness, contamination and genome statistics per candidate bin. Writes TSV output."""
    study = Study(spark, data_dir)
    members, markers, set_sizes = inputs.load_bins_with_markers(study)
    quality = materialize(
        bin_scores.bin_quality(members, study.contigs, markers, set_sizes)
    )
    write_outputs(
        spark,
        out_dir,
        {"bin_quality": partial(write_table, quality, sep="\t", one_file=True)},
    )
    return quality


@frees_scratch
def classify_bins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Find each candidate bin's nearest reference genome and species. Writes TSV output."""
    study = Study(spark, data_dir, index_dir)
    refs = filter_by_database(study.ref_seqs, "genome")
    index = select_index_databases(study.kmer_index, "genome")
    members = inputs.candidate_bins(study)
    nearest_genomes = genomes.nearest_genome(
        members, study.contigs, refs, study.taxonomy, stored=index
    )
    classified_bins = materialize(nearest_genomes.drop("ani_radius"))
    write_outputs(
        spark,
        out_dir,
        {
            "bin_classification": partial(
                write_table, classified_bins, sep="\t", one_file=True
            )
        },
    )
    return classified_bins


@frees_scratch
def place_bins_in_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each candidate bin against a catalog of draft genomes.

    Assigns a species where possible, falling back to genus or a higher rank. Writes one TSV per sample with
    each bin's lineage.
    """
    study = Study(spark, data_dir)
    members, paths = run_concurrently(
        spark,
        partial(inputs.candidate_bins, study),
        partial(taxon_paths, study.taxonomy),
    )
    bin_taxa = materialize(
        place_bins(members, study.contigs, study.genome_catalog, paths)
    )
    writer = partial(
        write_table,
        bin_taxa,
        sep="\t",
        order=["bin_id"],
        one_file=True,
        samples=study.contigs,
    )
    write_outputs(spark, out_dir, {"bin_classification": writer})
    return bin_taxa.drop("lineage")


@frees_scratch
def dereplicate_genomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster the MAGs from all samples into species groups, each represented by its best genome.

    Writes the group assignments and one gzip FASTA file per representative.
    """
    study = Study(spark, data_dir)
    members = inputs.candidate_bins(study)
    groups = inputs.materialize_genome_groups(study, members, settings)
    rep_bins = groups.selectExpr(
        "rep_sample_name AS sample_name", "rep_bin_id AS bin_id", "true AS is_mag"
    )
    outputs = {
        "genome_groups": partial(write_overview, groups),
        "representatives": partial(
            bin_files.write_bin_fasta,
            bins.get_bin_sequences(study.contigs, members, rep_bins.distinct()),
        ),
    }
    write_outputs(spark, out_dir, outputs)
    return groups


@frees_scratch
def track_genomes_across_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Compute the proportion of each sample's reads that map to each representative genome.

    Includes samples in which the genome was not assembled. Writes the genome-by-sample abundance matrix.
    """
    study = Study(spark, data_dir, index_dir)
    pairs, rep_contigs = run_concurrently(
        spark,
        lambda: inputs.host_free_pairs(study, settings),
        lambda: inputs.materialize_representatives(
            study, inputs.candidate_bins(study), settings
        ),
    )
    abundance = materialize(tracking.track_genomes(pairs, rep_contigs))
    writer = partial(write_genome_matrix, abundance, rep_contigs, study.raw_reads)
    write_outputs(spark, out_dir, {"genome_matrix": writer})
    return abundance


@frees_scratch
def match_bins_to_representatives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each candidate bin to the study's nearest species representative, including non-MAG bins."""
    study = Study(spark, data_dir)
    members = inputs.candidate_bins(study)
    rep_contigs = inputs.materialize_representatives(study, members, settings)
    return tracking.closest_representatives(members, study.contigs, rep_contigs)


@frees_scratch
def index_representative_genomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Add the study's representatives to the genome index and return the index's updated repeat profile.

    The update is incremental: only the representatives are indexed. :func:`classify_bins` can then match
    them as ``<sample>/<bin>``. If ``index_dir`` is not given, a new ``kmer_index`` is first built from the
    reference genomes.
    """
    study = Study(spark, data_dir, index_dir)

    def ensure_index() -> StoredIndex:
        empty_index = StoredIndex.at(
            spark, f"{resolve_output_folder(spark, out_dir)}/kmer_index"
        )
        return study.kmer_index or extend_index(
            empty_index, filter_by_database(study.ref_seqs, "genome")
        )

    index, rep_contigs = run_concurrently(
        spark,
        ensure_index,
        lambda: inputs.materialize_representatives(
            study, inputs.candidate_bins(study), settings
        ),
    )
    updated_index = extend_index(index, tracking.as_references(rep_contigs))
    return compute_index_profile(
        select_index_databases(updated_index, "genome").current_sites()
    )


@frees_scratch
def bin_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative abundance of each candidate bin within its sample."""
    study = Study(spark, data_dir)
    members = inputs.candidate_bins(study)
    return bins.compute_bin_abundance(
        members, inputs.load_assembly_alignments(study), inputs.load_contig_depth(study)
    )


@frees_scratch
def bin_taxon_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genus-level purity of each candidate bin's contigs to detect mixed bins."""
    study = Study(spark, data_dir)
    members, genera = run_concurrently(
        spark,
        partial(inputs.candidate_bins, study),
        partial(inputs.contig_genera, study),
    )
    return bins.compute_bin_taxon_purity(members, genera)


@frees_scratch
def bin_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the genome classification reports listed in the manifests. Writes CSV output."""
    reports = Study(spark, data_dir).tool_reports
    taxonomy = materialize(parse_bin_taxonomy_reports(reports))
    writer = partial(bin_files.write_bin_taxonomy, taxonomy, samples=reports)
    write_outputs(spark, out_dir, {"bin_taxonomy": writer})
    return taxonomy


@frees_scratch
def bin_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the score, quality and taxonomy reports into one row per bin. Writes bin and MAG summaries."""
    reports = Study(spark, data_dir).tool_reports
    summary = materialize(bins.summarize_bin_reports(reports))
    write_outputs(
        spark, out_dir, bin_files.build_bin_summary_outputs(summary, samples=reports)
    )
    return summary


@frees_scratch
def select_mags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reported bins that meet the MAG completeness and contamination thresholds."""
    reported_bins = bins.summarize_bin_reports(
        Study(spark, data_dir).tool_reports, settings.mags
    )
    return bins.select_mags(reported_bins).drop("is_mag")


@frees_scratch
def export_bin_fasta(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each reported bin as gzip FASTA, with MAGs stored separately, and read the files back."""
    study = Study(spark, data_dir)
    reported_bins = bins.summarize_bin_reports(study.tool_reports)
    sequences = bins.get_bin_sequences(
        study.contigs, inputs.candidate_bins(study), reported_bins
    )
    output_folder = write_outputs(
        spark, out_dir, {"genomes": partial(bin_files.write_bin_fasta, sequences)}
    )
    return scan_bin_fasta(spark, f"{output_folder}/genomes")
