"""Batch jobs that ingest raw text files from sequencers, users and external tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import alignments, reads, samples, taxonomy
from strandloom.operators.resistance_calls import annotate_args
from strandloom.runtime.scratch import frees_scratch, materialize
from strandloom.schemas import READ
from strandloom.settings import DEFAULTS
from strandloom.sinks.outputs import write_outputs
from strandloom.sinks.resistance_files import write_resistance_calls
from strandloom.sinks.sequences import write_sam
from strandloom.sinks.summary_files import write_overview
from strandloom.sinks.tables import write_parquet
from strandloom.sinks.taxon_files import write_abundance
from strandloom.sources.catalogs import scan_ontology, scan_samples, scan_taxonomy
from strandloom.sources.fastq import scan_fastq
from strandloom.sources.results import scan_hits, scan_taxon_calls
from strandloom.sources.sequences import scan_alignments, scan_sam_references
from strandloom.sources.text import Paths


@frees_scratch
def check_sample_sheet(
    sheet_file: str, raw_reads: DataFrame, out_dir: str
) -> DataFrame:
    """Reconcile a sample sheet with the delivered reads and write the rejected rows with their reasons."""
    sheet = scan_samples(raw_reads.sparkSession, sheet_file)
    write_overview(samples.rejected_rows(sheet), f"{out_dir}/rejected_samples")
    return samples.compare_with_delivery(sheet, raw_reads)


@frees_scratch
def ingest_fastq_files(manifest: DataFrame, out_dir: str) -> DataFrame:
    """Write valid FASTQ reads to Parquet, quarantine invalid records, and return counts of both."""
    records = materialize(reads.validate_records(scan_fastq(manifest)))
    valid_df = records.filter("defect IS NULL").select(*READ, "seq", "qual")
    invalid_df = records.filter("defect IS NOT NULL").withColumnRenamed(
        "defect", "reason"
    )
    outputs = {
        "raw_reads.parquet": partial(write_parquet, valid_df),
        "quarantine": partial(write_parquet, invalid_df, by=["reason"]),
    }
    write_outputs(manifest.sparkSession, out_dir, outputs)
    return reads.build_delivery_report(records)


@frees_scratch
def sort_sam_files(spark: SparkSession, sam_files: Paths, out_dir: str) -> DataFrame:
    """Write coordinate-sorted copies of SAM files under ``<sample>/<database>/``; return the numbered records."""
    numbered = alignments.sort_alignments(scan_alignments(spark, sam_files))
    references = materialize(scan_sam_references(spark, sam_files))
    write_sam(
        numbered,
        f"{out_dir}/sorted_alignments",
        coordinate_order=["record_no"],
        references=references,
    )
    return numbered


@frees_scratch
def call_resistance_from_files(
    spark: SparkSession,
    hit_files: Paths,
    ontology_file: str,
    out_dir: str,
    window: float = DEFAULTS.rescue_window,
) -> DataFrame:
    """Call resistance genes from protein search results under ``<sample>/`` and write a CSV per sample."""
    hits = scan_hits(spark, hit_files)
    ontology = scan_ontology(spark, ontology_file)
    calls = materialize(annotate_args(hits, ontology, window))
    write_resistance_calls(calls, f"{out_dir}/resistance_calls")
    return calls


@frees_scratch
def store_lineages(
    spark: SparkSession, nodes: Paths, names: Paths, out_dir: str
) -> DataFrame:
    """Build each taxon's lineage from the taxonomy dump files and write it to Parquet for reuse."""
    lineage = taxonomy.explode_taxon_lineage(
        taxonomy.taxon_paths(materialize(scan_taxonomy(spark, nodes, names)))
    )
    write_parquet(lineage, f"{out_dir}/taxon_lineage", by=())
    return spark.read.schema(lineage.schema).parquet(f"{out_dir}/taxon_lineage")


@frees_scratch
def abundance_from_files(call_files: Paths, tree: DataFrame, out_dir: str) -> DataFrame:
    """Compute taxon abundance from classifier output under ``<sample>/<kind>/`` and write a TSV per rank."""
    calls = scan_taxon_calls(tree.sparkSession, call_files)
    abundance = materialize(
        taxonomy.compute_taxon_abundance(calls, taxonomy.taxon_paths(tree))
    )
    write_abundance(abundance, f"{out_dir}/taxon_abundance")
    return abundance
