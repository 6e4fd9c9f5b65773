"""Jobs that assemble reads, or profile and compare existing assemblies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import (
    assembly,
    bins,
    composition,
    contigs,
    sketches,
    summaries,
)
from strandloom.operators.assembly_checks import (
    find_aligned_blocks,
    compute_genome_recovery,
)
from strandloom.operators.hosts import HostIndex, host_contigs
from strandloom.plans import inputs
from strandloom.runtime.scratch import frees_scratch, materialize
from strandloom.settings import DEFAULTS, Settings
from strandloom.sinks.outputs import write_outputs
from strandloom.sinks.sequences import write_fasta
from strandloom.sinks.summary_files import (
    build_assembly_summary_outputs,
    write_overview,
)
from strandloom.sinks.tables import write_lines, write_table
from strandloom.sources.logs import scan_assembly_logs, scan_mapped_counts
from strandloom.sources.sequences import scan_fasta
from strandloom.sources.study import Study, filter_by_database


def _write_assembly(contigs_df: DataFrame, out_dir: str | None) -> DataFrame:
    outputs = {
        "assemblies": partial(write_fasta, contigs_df),
        "assembly_stats": partial(
            write_overview, contigs.assembly_stats(contigs_df, min_length=0)
        ),
    }
    write_outputs(contigs_df.sparkSession, out_dir, outputs)
    return contigs_df.drop("header_line")


@frees_scratch
def assemble_contigs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Assemble each sample's host-depleted reads with 31-mers. Writes gzip FASTA and assembly statistics."""
    pairs = inputs.host_free_pairs(Study(spark, data_dir, index_dir), settings)
    return _write_assembly(
        assembly.assemble_unitigs(pairs, min_length=settings.min_contig_length), out_dir
    )


@frees_scratch
def assemble_multi_k(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Assemble longer contigs using increasing k-mer sizes and graph cleaning.

    Writes gzip FASTA and assembly statistics.
    """
    pairs = inputs.host_free_pairs(Study(spark, data_dir, index_dir), settings)
    return _write_assembly(
        assembly.assemble_multi_k(pairs, min_length=settings.min_contig_length), out_dir
    )


@frees_scratch
def assemble_controls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run multi-k assembly on the deeply sequenced control mixtures for run-level QC.

    Writes gzip FASTA and assembly statistics.
    """
    return _write_assembly(
        assembly.assemble_multi_k(Study(spark, data_dir).control_reads), out_dir
    )


@frees_scratch
def ingest_fasta(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the assemblies as gzip FASTA and return the written records with parsed header fields.

    Also writes the header lines as a separate output.
    """
    outputs = {"assemblies": partial(write_fasta, Study(spark, data_dir).contigs)}
    output_folder = write_outputs(spark, out_dir, outputs)
    records = scan_fasta(spark, f"{output_folder}/assemblies")
    write_lines(
        records.select("sample_name", "header_line"),
        f"{output_folder}/headers",
        "header_line",
    )
    return contigs.parse_contig_headers(records)


@frees_scratch
def assembly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each assembly's contig count, total, maximum and mean length, and N50 from its sequences."""
    return contigs.assembly_stats(Study(spark, data_dir).contigs)


@frees_scratch
def assembly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each assembly from a previous run's logs. Writes a CSV and a display-formatted copy."""
    study = Study(spark, data_dir)
    logs = study.run_logs
    summary = materialize(
        summaries.assembly_summary(
            summaries.logged_read_counts(logs),
            scan_assembly_logs(logs),
            scan_mapped_counts(logs),
            bins.summarize_bin_reports(study.tool_reports),
        )
    )
    write_outputs(spark, out_dir, build_assembly_summary_outputs(summary))
    return summary


@frees_scratch
def contig_overlap_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the assembly graph from exact overlaps between contig ends. Writes one TSV per sample."""
    edges = contigs.build_contig_overlap_graph(Study(spark, data_dir).contigs)
    write_outputs(
        spark, out_dir, {"assembly_graph": partial(write_table, edges, sep="\t")}
    )
    return edges


@frees_scratch
def assembly_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contig to its connected component in the assembly graph and flag circular contigs."""
    return contigs.find_assembly_graph_components(Study(spark, data_dir).contigs)


@frees_scratch
def tetramer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 4-mer composition of every contig that is long enough for binning."""
    return composition.tetramer_profile(
        composition.contig_profiles(Study(spark, data_dir).contigs)
    )


@frees_scratch
def approx_composition_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each long contig's five approximate nearest neighbors by composition within its sample."""
    profiles = composition.contig_profiles(Study(spark, data_dir).contigs)
    return composition.composition_neighbors(profiles)


@frees_scratch
def approx_sample_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sequence shared by each pair of assemblies to detect sample swaps or contamination."""
    return sketches.sample_similarity(Study(spark, data_dir).contigs)


@frees_scratch
def approx_genome_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each assembly for reference genomes with at least 20% containment."""
    study = Study(spark, data_dir)
    return sketches.screen_genomes(
        study.contigs, filter_by_database(study.ref_seqs, "genome")
    )


def _evaluate_assembly(
    study: Study, contigs_df: DataFrame, out_dir: str | None
) -> DataFrame:
    blocks = materialize(
        find_aligned_blocks(contigs_df, filter_by_database(study.ref_seqs, "genome"))
    )
    misjoined = blocks.filter("misjoined").drop("misjoined")
    sort_columns = ["contig_id", "contig_start"]
    writer = partial(
        write_table, misjoined, sep="\t", order=sort_columns, samples=contigs_df
    )
    write_outputs(study.spark, out_dir, {"misjoined_contigs": writer})
    return compute_genome_recovery(blocks)


@frees_scratch
def evaluate_assemblies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each assembly's genome fraction, contiguity and errors against each reference genome.

    Writes one TSV per sample with the aligned blocks of its misjoined contigs.
    """
    study = Study(spark, data_dir)
    return _evaluate_assembly(study, study.contigs, out_dir)


@frees_scratch
def evaluate_control_assemblies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Benchmark the built-in multi-k assembler on the control mixtures.

    Produces the same outputs as :func:`evaluate_assemblies`. Real differences between a control strain and
    its reference genome also count against the assembly.
    """
    study = Study(spark, data_dir)
    return _evaluate_assembly(
        study, assembly.assemble_multi_k(study.control_reads), out_dir
    )


@frees_scratch
def find_host_contigs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Find contigs containing human or animal sequence, which public archives reject. Writes TSV output."""
    study = Study(spark, data_dir, index_dir)
    host_matches = materialize(
        host_contigs(study.contigs, HostIndex.of(study, settings.hosts))
    )
    writer = partial(write_table, host_matches, sep="\t", samples=study.contigs)
    write_outputs(spark, out_dir, {"host_contigs": writer})
    return host_matches
