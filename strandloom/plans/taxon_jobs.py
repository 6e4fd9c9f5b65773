"""Jobs for taxonomic classification and community profiling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import classification, community, taxonomy
from strandloom.plans import inputs
from strandloom.runtime.parallel import run_concurrently
from strandloom.runtime.scratch import frees_scratch, materialize
from strandloom.settings import DEFAULTS, Settings
from strandloom.sinks import taxon_files
from strandloom.sinks.outputs import write_outputs
from strandloom.sources.stored_index import select_index_databases
from strandloom.sources.study import Study, filter_by_database

_CALL = ["call_status", "taxid", "matches"]


def _load_peptide_index(study: Study) -> classification.PeptideIndex:
    proteins = filter_by_database(study.ref_seqs, "taxon_protein")
    stored_index = select_index_databases(study.kmer_index, "taxon_protein")
    return classification.PeptideIndex(proteins, study.taxonomy, stored=stored_index)


@frees_scratch
def classify_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Assign a taxon to each host-free pair. Writes the calls, six abundance tables and lineage counts."""
    study = Study(spark, data_dir, index_dir)
    pairs, index, paths = run_concurrently(
        spark,
        partial(inputs.host_free_pairs, study, settings),
        partial(_load_peptide_index, study),
        partial(taxonomy.taxon_paths, study.taxonomy),
    )
    calls = materialize(classification.classify_reads(pairs, index, paths))
    outputs = {
        "read_calls": partial(taxon_files.write_taxon_calls, calls),
        **taxon_files.profile_files(calls, paths),
    }
    write_outputs(spark, out_dir, outputs)
    return calls.selectExpr("sample_name", "seq_id AS read_id", *_CALL)


@frees_scratch
def classify_contigs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Assign a taxon to each contig. Writes the calls and the species and genus abundance tables."""
    study = Study(spark, data_dir, index_dir)
    index, paths = run_concurrently(
        spark,
        partial(_load_peptide_index, study),
        partial(taxonomy.taxon_paths, study.taxonomy),
    )
    calls = materialize(classification.classify_contigs(study.contigs, index, paths))
    abundance = taxonomy.compute_taxon_abundance(calls, paths, ["species", "genus"])
    outputs = {
        "contig_calls": partial(taxon_files.write_taxon_calls, calls, gzip=True),
        "taxon_abundance": partial(taxon_files.write_abundance, abundance),
    }
    write_outputs(spark, out_dir, outputs)
    return calls.selectExpr("sample_name", "seq_id AS contig_id", *_CALL)


@frees_scratch
def classify_catalog_proteins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Classify an earlier study's gene catalog proteins, whose contigs are unavailable. Writes the calls."""
    study = Study(spark, data_dir, index_dir)
    index, paths = run_concurrently(
        spark,
        partial(_load_peptide_index, study),
        partial(taxonomy.taxon_paths, study.taxonomy),
    )
    calls = materialize(
        classification.classify_proteins(study.catalog_proteins, index, paths)
    )
    write_outputs(
        spark,
        out_dir,
        {"protein_calls": partial(taxon_files.write_taxon_calls, calls, gzip=True)},
    )
    return calls.selectExpr("sample_name", "bigint(seq_id) AS protein_id", *_CALL)


@frees_scratch
def lineage_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count calls per root-to-taxon lineage. Also writes the counts as text for taxonomy charts."""
    study = Study(spark, data_dir)
    paths = taxonomy.taxon_paths(study.taxonomy)
    counts = materialize(taxonomy.count_calls_by_lineage(study.taxon_calls, paths))
    write_outputs(
        spark, out_dir, {"lineages": partial(taxon_files.write_lineage_counts, counts)}
    )
    return counts.drop("names")


@frees_scratch
def contig_taxa(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return contigs classified to a species or genus, with taxon name and length. Also writes CSV."""
    study = Study(spark, data_dir)
    classified_contigs = materialize(inputs.contig_taxa(study))
    write = partial(
        taxon_files.write_contig_taxa, classified_contigs, samples=study.contigs
    )
    write_outputs(spark, out_dir, {"classified_contigs": write})
    return classified_contigs


def _abundance(study: Study, *ranks: str) -> DataFrame:
    return taxonomy.compute_taxon_abundance(
        study.taxon_calls, taxonomy.taxon_paths(study.taxonomy), ranks
    )


@frees_scratch
def species_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species richness and evenness from each sample's read calls."""
    return community.compute_species_diversity(
        _abundance(Study(spark, data_dir), "species")
    )


@frees_scratch
def sample_dissimilarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sample dissimilarity from genus composition."""
    return community.compute_sample_dissimilarity(
        _abundance(Study(spark, data_dir), "genus")
    )


@frees_scratch
def taxon_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prevalence of each species and genus, and where assembly confirms the read calls."""
    return community.compute_taxon_prevalence(
        _abundance(Study(spark, data_dir), "species", "genus")
    )
