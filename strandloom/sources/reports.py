"""Parse reports from external tools, given as a ``tool_reports`` table with one row per file.

Each file covers one batch of a sample's bins, so rows stay small as the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.identifiers import parent_dir
from strandloom.functions.sql import (
    exprs,
    from_json_strict,
    split_lines,
    try_parse,
    quoted,
)
from strandloom.operators.ordering import first_row_per_group
from strandloom.schemas import BIN
from strandloom.sources.text import (
    HeaderColumns,
    header_positions_sql,
    extract_fields_sql,
)

# Column mappings for each report type: output column -> (source header, data type).
_BIN_SCORE_COLUMNS = {
    "bin_id": ("bin", "string"),
    "bin_score": ("bin_score", "double"),
    "contigs": ("contigs", "bigint"),
}
_BIN_QUALITY_COLUMNS = {
    "bin_id": ("Name", "string"),
    "completeness": ("Completeness", "double"),
    "contamination": ("Contamination", "double"),
    "genome_size": ("Genome_Size", "bigint"),
    "contig_n50": ("Contig_N50", "bigint"),
    "gc_content": ("GC_Content", "double"),
}
_GENOME_CALL_COLUMNS = {
    "bin_id": ("user_genome", "string"),
    "classification": ("classification", "string"),
    "closest_genome_reference": ("closest_genome_reference", "string"),
    "closest_genome_reference_radius": ("closest_genome_reference_radius", "double"),
    "closest_genome_ani": ("closest_genome_ani", "double"),
    "closest_genome_af": ("closest_genome_af", "double"),
    "classification_method": ("classification_method", "string"),
}
_ORF_ARG_COLUMNS = {
    "orf_id": ("ORF_ID", "string"),
    "hit_id": ("ID", "string"),
    "cut_off": ("Cut_Off", "string"),
    "aro_id": ("ARO", "string"),
    "aro_name": ("Best_Hit_ARO", "string"),
    "pct_identity": ("Best_Identities", "double"),
    "pct_ref_length": ("Percentage Length of Reference Sequence", "double"),
    "pass_bitscore": ("Pass_Bitscore", "double"),
    "bitscore": ("Best_Hit_Bitscore", "double"),
    "gene_family": ("AMR Gene Family", "string"),
    "classes": ("Drug Class", "string"),
    "mechanism": ("Resistance Mechanism", "string"),
    "antibiotics": ("Antibiotic", "string"),
}
_MANIFEST_SCHEMA = (
    "steps array<struct<name: string, output_files: map<string, array<string>>>>"
)
_ORF_DETAILS_SCHEMA = "map<string, map<string, struct<evalue: string>>>"


def parse_report_lines(
    reports: DataFrame, report_kind: str, columns: HeaderColumns
) -> DataFrame:
    """Parse the data rows of TSV reports, resolving column positions from each file's header."""
    file_keys = ["sample_name", "file_path"]
    return (
        reports.filter(f"report_kind = {quoted(report_kind)}")
        .selectExpr(*file_keys, f"{split_lines('file_text')} AS lines")
        .selectExpr("*", r"split(lines[0], '\t') AS header")
        .selectExpr(
            *file_keys, "lines", f"{header_positions_sql('header', columns)} AS places"
        )
        .selectExpr(*file_keys, "places", "posexplode(lines) AS (line_no, line)")
        .filter("line_no > 0")
        .selectExpr(*file_keys, "line_no", "places", r"split(line, '\t') AS fields")
        .selectExpr(
            *file_keys, "line_no", *extract_fields_sql("fields", "places", columns)
        )
    )


def _deduplicate_by_key(lines: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    valid_lines = lines.filter(f"{key_cols[-1]} != ''")
    return first_row_per_group(valid_lines, key_cols, "file_path, line_no").drop(
        "line_no"
    )


def parse_bin_score_reports(reports: DataFrame) -> DataFrame:
    """Return each bin's marker score and contig count."""
    return _deduplicate_by_key(
        parse_report_lines(reports, "bin_scores", _BIN_SCORE_COLUMNS), BIN
    ).drop("file_path")


def parse_bin_quality_reports(reports: DataFrame) -> DataFrame:
    """Return each bin's completeness, contamination and genome statistics. Reports identify bins by filename."""
    lines = parse_report_lines(reports, "bin_quality", _BIN_QUALITY_COLUMNS)
    normalized = lines.withColumn(
        "bin_id", F.expr(r"regexp_replace(bin_id, r'^(.*?)\.fa', '$1')")
    )
    return _deduplicate_by_key(normalized, BIN).drop("file_path")


def list_manifest_summaries(reports: DataFrame) -> DataFrame:
    """Return the per-domain summary files listed in each manifest's first ``classify`` step."""
    steps_expr = f"({from_json_strict('file_text', _MANIFEST_SCHEMA)}).steps"
    output_files_expr = (
        f"get(filter({steps_expr}, step -> step.name = 'classify'), 0).output_files"
    )
    return (
        reports.filter("report_kind = 'genome_manifest'")
        .selectExpr("sample_name", f"explode({output_files_expr}) AS (domain, paths)")
        .selectExpr("sample_name", "domain", "explode(paths) AS file_path")
        .filter("endswith(file_path, concat('.', domain, '.summary.tsv'))")
    )


def parse_bin_taxonomy_reports(reports: DataFrame) -> DataFrame:
    """Return the combined bacterial and archaeal classifications, ignoring stale files from earlier attempts."""
    lines = parse_report_lines(reports, "genome_calls", _GENOME_CALL_COLUMNS)
    current_lines = lines.join(
        list_manifest_summaries(reports), ["sample_name", "file_path"], "left_semi"
    )
    return _deduplicate_by_key(current_lines, BIN).drop("file_path")


def parse_orf_resistance_reports(reports: DataFrame) -> DataFrame:
    """Return the reported resistance genes, joined to e-values from the JSON details in the same directory."""
    folder_expr = f"{parent_dir('file_path')} AS folder"
    join_keys = ["folder", "orf_id", "hit_id"]
    evalues = (
        reports.filter("report_kind = 'orf_details'")
        .selectExpr(
            "file_path",
            f"explode({from_json_strict('file_text', _ORF_DETAILS_SCHEMA)}) AS (orf_id, hits)",
        )
        .selectExpr(
            "file_path", folder_expr, "orf_id", "explode(hits) AS (hit_id, detail)"
        )
        .groupBy(*join_keys)
        .agg(
            *exprs(
                f"min_by({try_parse('detail.evalue', 'double')}, file_path) AS evalue"
            )
        )
    )
    lines = parse_report_lines(reports, "orf_args", _ORF_ARG_COLUMNS)
    return (
        _deduplicate_by_key(lines, ["sample_name", "orf_id"])
        .selectExpr("*", folder_expr)
        .join(evalues, join_keys, "left")
        .selectExpr("sample_name", *_ORF_ARG_COLUMNS, "evalue")
    )
