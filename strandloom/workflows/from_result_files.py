"""Build a study's output tables from a folder of external tool outputs, without the tools' databases."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from strandloom.functions.identifiers import record_id
from strandloom.functions.sql import exprs, quoted_list
from strandloom.operators import bins
from strandloom.operators.taxonomy import contig_taxa_from_abundance
from strandloom.runtime.parallel import run_concurrently
from strandloom.schemas import BIN, CALL_FIELDS, CONTIG
from strandloom.sinks.summary_files import write_overview
from strandloom.sources import results_folder
from strandloom.sources.catalogs import scan_ontology
from strandloom.sources.result_files import (
    KEYED_KINDS,
    add_skip_reasons,
    parse_record_lines,
    parse_result_lines,
)
from strandloom.sources.text import compute_folder_fingerprint, cast_fields_sql
from strandloom.workflows.from_tool_results import summarize_runs
from strandloom.workflows.project import Project
from strandloom.workflows.steps import report_resistance

_SKIPPED_LINE_COLUMNS = ["sample_name", "kind", "file_path", "line", "reason"]


class _ImportedStudy:
    """The contents of a results folder, conformed to the study table schemas."""

    def __init__(self, project: Project, folder: str):
        reports, lines, records = project.stages(
            imported_reports=lambda: results_folder.scan_reports_and_logs(
                project.spark, folder
            ),
            imported_lines=lambda: results_folder.scan_contig_lines(
                project.spark, folder
            ),
            imported_records=lambda: results_folder.scan_table_records(
                project.spark, folder
            ),
        )
        self.files = reports.union(lines).union(records.drop("line_no"))
        self._records = records.withColumnRenamed("kind", "report_kind")
        readable_reports, self._lines = (
            df.filter("value IS NOT NULL") for df in (reports, lines)
        )
        self.reports = readable_reports.toDF(
            "report_kind", "sample_name", "file_path", "file_text"
        )
        self.logs = self.reports.withColumnRenamed("report_kind", "log_kind")
        self.headers = (
            self._lines.filter("kind = 'contigs'")
            .groupBy(*exprs("sample_name", f"{record_id('value')} AS contig_id"))
            .agg(*exprs("min(value) AS header_line"))
        )
        self.taxon_calls = self._lines.filter(
            "kind = 'contig_calls' AND value != ''"
        ).selectExpr(
            "*",
            "'contig' AS seq_kind",
            *cast_fields_sql(r"split(value, '\t')", CALL_FIELDS),
        )
        self.samples, self.bin_lines, *keyed_dfs = project.stages(
            samples=lambda: self.files.select("sample_name").distinct(),
            bin_lines=self._label_bin_lines,
            **{
                f"{kind}_lines": partial(self._keyed_lines, kind)
                for kind in KEYED_KINDS
            },
        )
        self._keyed = dict(zip(KEYED_KINDS, keyed_dfs))

    def _keyed_lines(self, kind: str) -> DataFrame:
        columns, _ = KEYED_KINDS[kind]
        if kind in results_folder.TABLE_KINDS:
            return add_skip_reasons(
                parse_record_lines(self._records, kind, columns), kind
            )
        return add_skip_reasons(parse_result_lines(self.reports, kind, columns), kind)

    def _label_bin_lines(self) -> DataFrame:
        lines = self._lines.filter(
            f"kind IN ({quoted_list(results_folder.BINNERS)})"
        ).selectExpr(
            "sample_name",
            "kind AS binner",
            "substring_index(file_path, '/', -1) AS file_name",
            "value AS line_text",
        )
        return bins.label_bin_lines(
            lines, self.headers.selectExpr(*CONTIG, "'' AS seq")
        )

    def accepted(self, kind: str) -> DataFrame:
        return self._keyed[kind].filter("reason IS NULL")

    def skipped_lines(self) -> DataFrame:
        """Return the skipped lines. ``line`` holds the line number for reports and the line text otherwise."""
        skip_reason_expr = "if(seq_id IS NULL OR taxid IS NULL, 'bad_line', NULL)"
        line_dfs = [
            self.bin_lines.select(
                "sample_name", "binner", "file_name", "line_text", "reason"
            ),
            self.taxon_calls.selectExpr(
                "sample_name", "kind", "file_path", "value", skip_reason_expr
            ),
            *(
                lines.selectExpr(
                    "sample_name",
                    "report_kind",
                    "file_path",
                    "string(line_no)",
                    "reason",
                )
                for lines in self._keyed.values()
            ),
        ]
        return (
            reduce(DataFrame.union, line_dfs)
            .toDF(*_SKIPPED_LINE_COLUMNS)
            .filter("reason IS NOT NULL")
        )


def import_study_files(project: Project, folder: str) -> DataFrame:
    """Write all summaries and matrices from a results folder, and return annotations per classified contig.

    The folder contains ``ontology.json`` and the file kinds in :mod:`strandloom.sources.results_folder`,
    any of which may be missing. Unreadable files and skipped lines are reported and do not fail the import.
    """
    project.require_unchanged(
        "inputs", compute_folder_fingerprint(project.spark, folder)
    )
    study = _ImportedStudy(project, folder)
    calls = study.accepted("arg_calls")
    abundance = (
        study.accepted("species_abundance")
        .union(study.accepted("genus_abundance"))
        .selectExpr("*", "replace(report_kind, '_abundance') AS taxon_rank")
    )
    contig_taxa = project.stage(
        "contig_taxa",
        lambda: contig_taxa_from_abundance(study.taxon_calls, abundance, study.headers),
    )
    # Calls made with another release of the ontology may have terms that this one lacks.
    term_columns = ["aro_name", "classes", "antibiotics"]
    ontology_terms = scan_ontology(project.spark, f"{folder}/ontology.json").select(
        term_columns
    )
    vocabulary = ontology_terms.union(calls.select(term_columns))
    unreadable = study.files.filter("value IS NULL").selectExpr(
        *_SKIPPED_LINE_COLUMNS[:3], "'unreadable_file' AS reason"
    )
    error_outputs = {
        "skipped_lines": partial(write_overview, study.skipped_lines()),
        "unreadable_files": partial(write_overview, unreadable),
    }
    (_, bin_summary), *_ = run_concurrently(
        project.spark,
        lambda: summarize_runs(project, study.logs, study.reports, study.samples),
        lambda: report_resistance(
            project, calls, contig_taxa, vocabulary, study.samples
        ),
        lambda: project.export(error_outputs),
    )
    mag_contigs = bins.select_accepted_members(study.bin_lines).join(
        bins.select_mags(bin_summary), BIN, "left_semi"
    )
    annotation_dfs = (
        study.accepted("depth").selectExpr(*CONTIG, "strict_mean AS mean_depth"),
        calls.groupBy(*CONTIG).count(),
        mag_contigs.groupBy(*CONTIG).agg(*exprs("min(bin_id) AS mag_id")),
    )
    annotated_contigs = reduce(
        lambda acc, df: acc.join(df, CONTIG, "left"), annotation_dfs, contig_taxa
    )
    return annotated_contigs.selectExpr(
        *contig_taxa.columns, "mean_depth", "coalesce(count, 0) AS args", "mag_id"
    )
