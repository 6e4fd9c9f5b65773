"""Jobs that align reads, or derive reads, counts and depth from existing alignments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.sql import exprs
from strandloom.operators import alignments, coverage, mapping
from strandloom.operators.contigs import get_contig_lengths
from strandloom.operators.reads import pair_mates
from strandloom.operators.resistance_reads import placed_gene_mapping
from strandloom.plans import inputs
from strandloom.runtime.parallel import run_concurrently
from strandloom.runtime.scratch import frees_scratch, materialize
from strandloom.schemas import CONTIG, READ, SAMPLE
from strandloom.settings import DEFAULTS, Settings
from strandloom.sinks.outputs import write_outputs
from strandloom.sinks.resistance_files import write_gene_mapping
from strandloom.sinks.sequences import write_fastq, write_sam
from strandloom.sinks.summary_files import build_depth_outputs, write_overview
from strandloom.sources.stored_index import select_index_databases
from strandloom.sources.study import Study, filter_by_database


@frees_scratch
def map_reads_to_assembly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Map each host-free read to its own sample's contigs.

    Writes coordinate-sorted gzip SAM and the number of mapped reads per sample.
    """
    study = Study(spark, data_dir, index_dir)
    mapped = materialize(
        mapping.map_reads(inputs.host_free_pairs(study, settings), study.contigs)
    )
    records = mapping.as_alignments(mapped)
    references = get_contig_lengths(study.contigs).toDF(
        "sample_name", "rname", "ref_length"
    )
    write_sorted = partial(
        write_sam, by=SAMPLE, coordinate_order=alignments.COORDINATE_ORDER, gzip=True
    )
    outputs = {
        "alignments": partial(write_sorted, records, references=references),
        "mapped_reads": partial(write_overview, alignments.mapped_read_count(records)),
    }
    write_outputs(spark, out_dir, outputs)
    return mapped.selectExpr(
        *READ, "flag", "contig_id", "strand", "pos", "seeds", "mismatches"
    )


@frees_scratch
def read_mapping_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Compute each host-free read's mapping quality against its sample's contigs and the resistance alleles.

    Writes sorted SAM per sample and database, and a TSV per sample with each gene's completely mapped
    reads and their mean quality.
    """
    study = Study(spark, data_dir, index_dir)
    pairs = inputs.host_free_pairs(study, settings)
    alleles = filter_by_database(study.ref_seqs, "arg_dna")
    allele_index = select_index_databases(study.kmer_index, "arg_dna")
    is_mapped = "contig_id IS NOT NULL"
    contig_mappings, allele_mappings = run_concurrently(
        spark,
        lambda: materialize(mapping.map_reads(pairs, study.contigs).filter(is_mapped)),
        lambda: materialize(
            mapping.map_to_references(pairs, alleles, allele_index).filter(is_mapped)
        ),
    )
    placements = allele_mappings.selectExpr(
        "*", "contig_id AS target_id", "length(seq) AS read_len"
    )
    gene_mapping = materialize(placed_gene_mapping(placements, alleles, study.ontology))
    allele_targets = alleles.withColumnRenamed("ref_id", "contig_id")
    matched_alleles = (
        allele_mappings.select(CONTIG).distinct().join(allele_targets, "contig_id")
    )
    contig_targets = study.contigs.selectExpr(*CONTIG, "'assembly' AS db_name", "seq")
    references = contig_targets.union(
        matched_alleles.select(contig_targets.columns)
    ).selectExpr(
        "sample_name", "db_name", "contig_id AS rname", "length(seq) AS ref_length"
    )
    records = mapping.as_alignments(contig_mappings).union(
        mapping.as_alignments(allele_mappings, "arg_dna")
    )
    outputs = {
        "alignments": partial(
            write_sam,
            records,
            coordinate_order=alignments.COORDINATE_ORDER,
            references=references,
        ),
        "gene_mapping": partial(write_gene_mapping, gene_mapping, samples=pairs),
    }
    write_outputs(spark, out_dir, outputs)
    assembly_mapq = mapping.mapping_quality(contig_mappings, "assembly")
    return assembly_mapq.union(mapping.mapping_quality(allele_mappings, "arg_dna"))


@frees_scratch
def extract_unmapped_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract reads from existing host and human alignments where both the read and its mate are unmapped.

    Writes the complete pairs as gzip FASTQ per sample and database, along with the pair counts.
    """
    records = filter_by_database(Study(spark, data_dir).alignments, "host", "human")
    reads = materialize(alignments.unmapped_pairs(records))
    group_keys = ["sample_name", "db_name"]
    pairs = pair_mates(reads.filter("has_mate"), key=[*group_keys, "read_id"])
    pair_counts = reads.groupBy(*group_keys).agg(
        *exprs("count_if(has_mate AND mate = 1) AS pairs")
    )
    outputs = {
        "unmapped_reads": partial(write_fastq, pairs, by=group_keys),
        "pairs_written": partial(write_overview, pair_counts),
    }
    write_outputs(spark, out_dir, outputs)
    return reads


@frees_scratch
def mapped_read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mapped alignment records per sample and database."""
    return alignments.mapped_read_count(Study(spark, data_dir).alignments)


@frees_scratch
def approx_insert_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each library's fragment lengths."""
    return alignments.insert_sizes(
        inputs.load_assembly_alignments(Study(spark, data_dir))
    )


@frees_scratch
def depth_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intervals of constant read depth along each contig."""
    return coverage.compute_depth_runs(
        inputs.load_assembly_alignments(Study(spark, data_dir))
    )


@frees_scratch
def contig_depth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the mean and variance of each contig's depth, and write depth tables for binning tools."""
    depth = materialize(inputs.load_contig_depth(Study(spark, data_dir)))
    write_outputs(spark, out_dir, build_depth_outputs(depth))
    return depth
