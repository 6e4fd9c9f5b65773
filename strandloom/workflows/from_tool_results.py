"""Build a study's output tables from external tool results, without processing raw reads."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from strandloom.operators import resistance_counts as counts
from strandloom.operators import summaries, taxonomy
from strandloom.operators.bins import summarize_bin_reports
from strandloom.operators.resistance_calls import annotate_args
from strandloom.operators.summaries import per_sample, with_counts
from strandloom.runtime.parallel import run_concurrently
from strandloom.schemas import CONTIG, SAMPLE
from strandloom.sinks import bin_files, summary_files
from strandloom.sinks.taxon_files import write_abundance
from strandloom.sources.logs import scan_assembly_logs, scan_mapped_counts
from strandloom.sources.reports import parse_bin_taxonomy_reports
from strandloom.sources.study import Study, filter_by_database
from strandloom.workflows.project import Project
from strandloom.workflows.steps import admit_samples, of_samples, report_resistance


def summarize_runs(
    project: Project, logs: DataFrame, reports: DataFrame, samples: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write summaries of the run logs and bin reports. Return the QC summary and the bin summary."""
    qc, bins, bin_taxonomy = project.stages(
        qc_summary=lambda: summaries.qc_summary(summaries.logged_read_counts(logs)),
        bin_summary=lambda: summarize_bin_reports(reports, project.settings.mags),
        bin_taxonomy=lambda: parse_bin_taxonomy_reports(reports),
    )
    assembly_summary = project.stage(
        "assembly_summary",
        lambda: summaries.assembly_summary(
            qc, scan_assembly_logs(logs), scan_mapped_counts(logs), bins
        ),
    )
    project.export(
        {
            "bin_taxonomy": partial(
                bin_files.write_bin_taxonomy, bin_taxonomy, samples=samples
            ),
            **bin_files.build_bin_summary_outputs(bins, samples),
            **summary_files.build_qc_summary_outputs(qc),
            **summary_files.build_assembly_summary_outputs(assembly_summary),
        }
    )
    return qc, bins


def _summarize_calls(
    project: Project, study: Study, samples: DataFrame
) -> list[DataFrame]:
    """Write summaries of the taxon calls and protein hits. Return per-sample counts."""
    paths = project.stage("taxon_paths", lambda: taxonomy.taxon_paths(study.taxonomy))
    taxon_calls = of_samples(study.taxon_calls, samples)
    hits = of_samples(filter_by_database(study.protein_hits, "arg_protein"), samples)
    abundance, contig_taxa, calls = project.stages(
        taxon_abundance=lambda: taxonomy.compute_taxon_abundance(taxon_calls, paths),
        contig_taxa=lambda: taxonomy.contig_taxa(taxon_calls, paths, study.contigs),
        resistance_calls=lambda: annotate_args(
            hits, study.ontology, project.settings.rescue_window
        ),
    )
    matrix, _ = run_concurrently(
        project.spark,
        lambda: report_resistance(project, calls, contig_taxa, study.ontology, samples),
        lambda: project.export(
            {"taxon_abundance": partial(write_abundance, abundance)}
        ),
    )
    classified_reads_filter = (
        "seq_kind = 'read' AND taxon_rank = 'species' AND row_kind != 'unclassified'"
    )
    return [
        per_sample(
            abundance.filter(classified_reads_filter), "sum(calls) AS classified_reads"
        ),
        per_sample(contig_taxa, "count(*) AS classified_contigs"),
        per_sample(calls, "count(*) AS args"),
        per_sample(matrix, "count(*) AS matrix_contigs"),
    ]


def summarize_tool_results(project: Project, study: Study) -> DataFrame:
    """Write all summaries and matrices for the sample sheet's valid samples, and return per-sample counts."""
    samples = admit_samples(project, study.sample_sheet)
    logs = of_samples(study.run_logs, samples)
    reports = of_samples(study.tool_reports, samples)
    (qc, bins), call_counts = run_concurrently(
        project.spark,
        lambda: summarize_runs(project, logs, reports, samples),
        lambda: _summarize_calls(project, study, samples),
    )
    read_counts = samples.join(
        qc.select("sample_name", "reads_after_filtering"), "sample_name", "left"
    )
    return with_counts(read_counts, *call_counts, summaries.bin_counts(bins))


def store_class_matrix(project: Project, study: Study) -> DataFrame:
    """Write the drug class matrix and its three upstream tables, each partitioned by sample.

    Stages completed by a previous run are skipped. Returns, per stage and sample,
    the stored row count and whether the stage was reused.
    """

    def call_resistance_genes() -> DataFrame:
        hits = filter_by_database(study.protein_hits, "arg_protein")
        return annotate_args(hits, study.ontology, project.settings.rescue_window)

    def classify_contigs() -> DataFrame:
        paths = taxonomy.taxon_paths(study.taxonomy)
        return taxonomy.contig_taxa(study.taxon_calls, paths, study.contigs)

    def count_drug_classes() -> DataFrame:
        classes = counts.list_possible_terms(study.ontology, "drug_class")
        return counts.build_class_cells(
            counts.contig_profiles(calls, "drug_class"), classes
        )

    calls, contig_taxa = project.stages(
        SAMPLE,
        call_resistance_genes=call_resistance_genes,
        contig_taxa=classify_contigs,
    )
    class_counts = project.stage("drug_class_counts", count_drug_classes, SAMPLE)
    matrix = project.stage(
        "drug_class_matrix",
        lambda: counts.drop_absent_classes(class_counts.join(contig_taxa, CONTIG)),
        SAMPLE,
    )
    stage_dfs = {
        "call_resistance_genes": calls,
        "contig_taxa": contig_taxa,
        "drug_class_counts": class_counts,
        "drug_class_matrix": matrix,
    }
    row_counts = (
        per_sample(df, "count(*) AS stored_rows").selectExpr(
            f"'{stage}' AS stage", "*", f"{project.reused.get(stage, True)} AS reused"
        )
        for stage, df in stage_dfs.items()
    )
    return reduce(DataFrame.union, row_counts)
