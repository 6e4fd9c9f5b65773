"""Intermediate study results used as inputs by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandloom.operators import bins, coverage, genes, hosts, reads, taxonomy
from strandloom.operators.bin_scores import SetSizes, marker_set_sizes
from strandloom.operators.contigs import get_contig_lengths
from strandloom.operators.dereplication import dereplicate
from strandloom.operators.resistance_calls import annotate_args
from strandloom.operators.tracking import representative_contigs
from strandloom.runtime.parallel import run_concurrently
from strandloom.runtime.scratch import frees_scratch, materialize
from strandloom.settings import DEFAULTS, Settings
from strandloom.sources.study import Study, filter_by_database


def load_pair_fates(study: Study, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the cleaned read pairs with their host-filtering outcome in the ``fate`` column."""
    cleaned_pairs, host_index = run_concurrently(
        study.spark,
        lambda: materialize(reads.clean_pairs(study.raw_reads, settings.reads)),
        lambda: hosts.HostIndex.of(study, settings.hosts),
    )
    return hosts.deplete_hosts(cleaned_pairs, host_index)


@frees_scratch
def host_free_pairs(study: Study, settings: Settings = DEFAULTS) -> DataFrame:
    """Materialize the pairs that pass all filters so downstream scans do not recompute the host join."""
    return materialize(hosts.host_free(load_pair_fates(study, settings)))


def load_assembly_alignments(study: Study) -> DataFrame:
    return filter_by_database(study.alignments, "assembly")


def load_contig_depth(study: Study) -> DataFrame:
    return coverage.compute_contig_depth(
        load_assembly_alignments(study), get_contig_lengths(study.contigs)
    )


def markers(study: Study) -> DataFrame:
    return genes.find_marker_genes(
        filter_by_database(study.protein_hits, "marker"), study.ref_seqs
    )


def candidate_bins(study: Study) -> DataFrame:
    """Materialize the membership table of the bins proposed by external binners."""
    return materialize(
        bins.select_accepted_members(
            bins.label_bin_lines(study.bin_lines, study.contigs)
        )
    )


def load_bins_with_markers(study: Study) -> tuple[DataFrame, DataFrame, SetSizes]:
    """Load the inputs for bin scoring: candidate bins, marker genes and marker set sizes."""
    members, marker_genes, set_sizes = run_concurrently(
        study.spark,
        lambda: candidate_bins(study),
        lambda: materialize(markers(study)),
        lambda: marker_set_sizes(study.ref_seqs),
    )
    return members, marker_genes, set_sizes


def materialize_genome_groups(
    study: Study, members: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Materialize the mapping from each candidate bin reported as a MAG to its representative."""
    mags = bins.select_mags(
        bins.summarize_bin_reports(study.tool_reports, settings.mags)
    )
    return materialize(dereplicate(mags, members, study.contigs))


def materialize_representatives(
    study: Study, members: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Materialize the contigs of the representative genome for each species in the study."""
    groups = materialize_genome_groups(study, members, settings)
    return materialize(representative_contigs(groups, members, study.contigs))


def load_resistance_hits(study: Study) -> DataFrame:
    return filter_by_database(study.protein_hits, "arg_protein").drop("db_name")


def resistance_calls(study: Study) -> DataFrame:
    return annotate_args(load_resistance_hits(study), study.ontology)


def contig_taxa(study: Study) -> DataFrame:
    paths = taxonomy.taxon_paths(study.taxonomy)
    return taxonomy.contig_taxa(study.taxon_calls, paths, study.contigs)


def contig_genera(study: Study) -> DataFrame:
    paths = taxonomy.taxon_paths(study.taxonomy)
    return taxonomy.assign_contig_organisms(study.taxon_calls, paths, ["genus"])
