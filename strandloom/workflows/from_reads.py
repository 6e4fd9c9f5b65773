"""The whole analysis, from a sample sheet and raw reads to every final table and sequence folder.

Each stage handles all samples in one job. Branches that do not depend on each other run side by side.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs
from strandloom.operators import (
    alignments,
    genes,
    hosts,
    mapping,
    read_quality,
    reads,
    summaries,
)
from strandloom.operators.assembly import assemble_multi_k, assemble_unitigs
from strandloom.operators.classification import classify_reads
from strandloom.operators.contigs import assembly_stats, get_contig_lengths
from strandloom.operators.coverage import compute_contig_depth
from strandloom.operators.resistance_reads import (
    map_to_resistance_genes,
    read_arg_summary,
)
from strandloom.operators.summaries import per_sample, with_counts
from strandloom.runtime.parallel import run_concurrently
from strandloom.schemas import BIN, CONTIG, PAIR
from strandloom.sinks import resistance_files, summary_files, taxon_files
from strandloom.sinks.bin_files import build_mobile_element_outputs
from strandloom.sinks.sequences import build_gene_outputs, write_fasta, write_fastq
from strandloom.sources.study import References
from strandloom.workflows.from_contigs import (
    Classifier,
    annotate_contigs,
    gene_stage,
    search_stage,
)
from strandloom.workflows.genome_recovery import recover_genomes
from strandloom.workflows.project import Project
from strandloom.workflows.steps import admit_samples, of_samples


def _filter_reads(
    project: Project, raw_reads: DataFrame, references: References
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The host-free pairs, the read statistics and the quality summary."""
    settings = project.settings

    def judge() -> DataFrame:
        measured = read_quality.measure_reads(
            reads.evaluate_reads(raw_reads, settings.reads)
        )
        return reads.evaluate_pairs(
            measured, ["seq", "qual", *read_quality.READ_MEASURES]
        )

    judged = project.stage("judged_pairs", judge)
    cleaned = reads.filter_read_pairs(judged).select(
        *PAIR, "seq1", "qual1", "seq2", "qual2"
    )
    fates, stats = project.stages(
        pair_fates=lambda: hosts.deplete_hosts(
            cleaned, hosts.HostIndex.of(references, settings.hosts)
        ),
        read_stats=lambda: read_quality.read_stats(judged),
    )
    counts = summaries.measured_read_counts(
        stats, fates, bool(set(settings.hosts) - {"human"})
    )
    return (
        hosts.host_free(fates),
        stats,
        project.stage("qc_summary", lambda: summaries.qc_summary(counts)),
    )


def _analyze_reads(
    project: Project,
    pairs: DataFrame,
    references: References,
    samples: DataFrame,
    classifier: Classifier,
) -> DataFrame:
    """What needs no assembly. Returns the taxon calls of the read pairs."""
    calls, covered = project.stages(
        read_calls=lambda: classify_reads(
            pairs, classifier.index(), classifier.paths()
        ),
        gene_mapping=lambda: map_to_resistance_genes(pairs, references),
    )
    project.export(
        {
            "filtered_reads": partial(write_fastq, pairs),
            "gene_mapping": partial(
                resistance_files.write_gene_mapping, covered, samples=samples
            ),
            "read_resistance": partial(
                resistance_files.write_read_resistance,
                read_arg_summary(covered),
                samples=samples,
            ),
        }
    )
    return calls


def _bin_assembly(
    project: Project,
    pairs: DataFrame,
    contigs: DataFrame,
    found: DataFrame,
    references: References,
    samples: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Genomes and mobile elements. Returns the bins and the reads assembled per sample."""
    ref_seqs = references.ref_seqs
    records, markers = project.stages(
        alignments=lambda: mapping.as_alignments(
            mapping.map_reads(pairs, contigs)
        ).drop("seq", "qual"),
        marker_genes=lambda: genes.find_marker_genes(
            search_stage(project, found, references, "marker"), ref_seqs
        ),
    )
    depth, mobile = project.stages(
        contig_depth=lambda: compute_contig_depth(records, get_contig_lengths(contigs)),
        mobile_elements=lambda: genes.summarize_mobile_elements(contigs, markers),
    )
    bins, _ = run_concurrently(
        project.spark,
        lambda: recover_genomes(project, contigs, depth, markers, references, samples),
        lambda: project.export(build_mobile_element_outputs(mobile, samples)),
    )
    mapped = alignments.mapped_read_count(records)
    return bins, mapped.selectExpr("sample_name", "mapped_records AS assembled_reads")


def _analyze_assembly(
    project: Project,
    pairs: DataFrame,
    qc: DataFrame,
    references: References,
    samples: DataFrame,
    classifier: Classifier,
) -> tuple[DataFrame, list[DataFrame]]:
    """What starts from the assembly. Returns the contigs' taxon calls and per-sample counts."""
    min_length = project.settings.min_contig_length
    assemble = (
        assemble_multi_k
        if project.settings.methods.multi_k_assembly
        else assemble_unitigs
    )
    contigs = project.stage("contigs", lambda: assemble(pairs, min_length=min_length))
    found, sizes = run_concurrently(
        project.spark,
        lambda: gene_stage(project, contigs, with_dna=True),
        lambda: project.stage(
            "assembly_stats", lambda: assembly_stats(contigs, min_length)
        ),
    )
    annotated, (bins, mapped) = run_concurrently(
        project.spark,
        lambda: annotate_contigs(project, contigs, references, samples, classifier),
        lambda: _bin_assembly(project, pairs, contigs, found, references, samples),
    )
    summary = project.stage(
        "assembly_summary", lambda: summaries.assembly_summary(qc, sizes, mapped, bins)
    )
    project.export(
        {
            "assemblies": partial(write_fasta, contigs),
            "contig_calls": partial(
                taxon_files.write_taxon_calls, annotated.taxon_calls, gzip=True
            ),
            **build_gene_outputs(found),
            **summary_files.build_assembly_summary_outputs(summary),
        }
    )
    return annotated.taxon_calls, [
        sizes.select("sample_name", "contigs", "assembly_size"),
        per_sample(found, "count(*) AS genes"),
        per_sample(annotated.resistance_calls, "count(*) AS args"),
        per_sample(annotated.contig_taxa, "count(*) AS classified_contigs"),
        summaries.bin_counts(bins),
    ]


def analyze_project(
    project: Project, sheet: DataFrame, raw_reads: DataFrame, references: References
) -> DataFrame:
    """Analyze the sheet's usable samples, and return what each stage found in each of them."""
    samples = admit_samples(project, sheet)
    pairs, stats, qc = _filter_reads(
        project, of_samples(raw_reads, samples), references
    )
    classifier = Classifier(project, references)
    quality_files = {
        "qc_reports": partial(summary_files.write_qc_reports, stats),
        **summary_files.build_qc_summary_outputs(qc),
    }
    read_calls, (contig_calls, assembly_counts), _ = run_concurrently(
        project.spark,
        lambda: _analyze_reads(project, pairs, references, samples, classifier),
        lambda: _analyze_assembly(project, pairs, qc, references, samples, classifier),
        lambda: project.export(quality_files),
    )
    project.export(
        taxon_files.profile_files(
            read_calls.unionByName(contig_calls), classifier.paths()
        )
    )
    read_counts = qc.select(
        "sample_name", "reads_raw", "reads_after_qc", "reads_after_filtering"
    )
    return with_counts(samples, read_counts, *assembly_counts)


def build_annotated_assembly(project: Project) -> DataFrame:
    """One row per contig of a finished analysis, with its genes, resistance calls, organism and bin."""
    stored = partial(Project.stored, project.spark, project.folder)

    def listed(stage: str, count: str, column: str) -> DataFrame:
        items = f"array_join(sort_array(collect_list({column})), ';') AS {column}s"
        return stored(stage).groupBy(*CONTIG).agg(*exprs(f"count(*) AS {count}", items))

    facts = (
        listed("genes", "genes", "protein"),
        listed("resistance_calls", "args", "aro_id"),
        stored("contig_taxa"),
        stored("consensus_bins")
        .join(stored("bin_quality"), BIN)
        .select(*CONTIG, "bin_id", "is_mag"),
    )
    return reduce(
        lambda rows, more: rows.join(more, CONTIG, "left"), facts, stored("contigs")
    ).selectExpr(
        "sample_name",
        "seq",
        "contig_id",
        "coalesce(genes, 0) AS genes",
        "coalesce(proteins, '') AS proteins",
        "coalesce(args, 0) AS args",
        "coalesce(aro_ids, '') AS aro_ids",
        "taxon_level",
        "classification",
        "bin_id",
        "is_mag",
    )
