"""Parse metrics from a previous run's logs, given as a ``run_logs`` table with one row per file.

Each parser returns one row per sample that has a log of the relevant type. A metric is null if the log
is empty, is truncated or does not contain it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs, from_json_strict, split_lines, try_parse

# Read metrics as strings so that one malformed value does not null out the others.
_QC_STAGE_SCHEMA = "struct<total_reads: string, total_bases: string, q30_rate: string>"
_QC_REPORT_SCHEMA = f"summary struct<before_filtering: {_QC_STAGE_SCHEMA}, after_filtering: {_QC_STAGE_SCHEMA}>"

# Regex for the assembler's totals line, and the column name for each capture group.
_TOTALS_PATTERN = r"(\d+) contigs, total (\d+) bp, min \d+ bp, max (\d+) bp, avg (\d+) bp, N50 (\d+) bp$"
_TOTALS_COLUMNS = (
    "contigs",
    "assembly_size",
    "longest_contig",
    "average_contig",
    "n50",
)

_LINES = split_lines("file_text")


def _extract_log_excerpts(
    run_logs: DataFrame, log_kind: str, excerpt_expr: str
) -> DataFrame:
    """Evaluate ``excerpt_expr`` on each sample's log. If there are several, use the first in path order."""
    return (
        run_logs.filter(f"log_kind = '{log_kind}'")
        .selectExpr("sample_name", "file_path", f"{excerpt_expr} AS excerpt")
        .groupBy("sample_name")
        .agg(*exprs("min_by(excerpt, file_path) AS excerpt"))
    )


def scan_qc_reports(run_logs: DataFrame) -> DataFrame:
    """Parse read counts before and after QC, plus the post-QC base count and Q30 rate."""
    before_qc = "excerpt.summary.before_filtering"
    after_qc = "excerpt.summary.after_filtering"
    return _extract_log_excerpts(
        run_logs, "qc_json", from_json_strict("file_text", _QC_REPORT_SCHEMA)
    ).selectExpr(
        "sample_name",
        f"{try_parse(f'{before_qc}.total_reads', 'bigint')} AS reads_raw",
        f"{try_parse(f'{after_qc}.total_reads', 'bigint')} AS reads_after_qc",
        f"{try_parse(f'{after_qc}.total_bases', 'bigint')} AS bases_after_qc",
        f"{try_parse(f'{after_qc}.q30_rate', 'double')} AS q30_rate",
    )


def scan_filter_logs(run_logs: DataFrame, filter_name: str) -> DataFrame:
    """Parse ``reads_left`` after the ``host`` or ``human`` filter, doubling the logged pair count."""
    line_expr = f"get(filter({_LINES}, line -> contains(line, 'processed')), 0)"
    pair_count_expr = r"get(regexp_extract_all(excerpt, r'\S+', 0), 2)"
    return _extract_log_excerpts(
        run_logs, f"{filter_name}_filter", line_expr
    ).selectExpr(
        "sample_name", f"2 * {try_parse(pair_count_expr, 'bigint')} AS reads_left"
    )


def scan_assembly_logs(run_logs: DataFrame) -> DataFrame:
    """Parse the assembler's totals. A restarted run logs them again, so use the last matching line."""
    line_expr = (
        f"try_element_at(filter({_LINES}, line -> line RLIKE r'{_TOTALS_PATTERN}'), -1)"
    )
    total_exprs = (
        f"try_cast(regexp_extract(excerpt, r'{_TOTALS_PATTERN}', {group}) AS bigint) AS {name}"
        for group, name in enumerate(_TOTALS_COLUMNS, start=1)
    )
    return _extract_log_excerpts(run_logs, "assembly", line_expr).selectExpr(
        "sample_name", *total_exprs
    )


def scan_mapped_counts(run_logs: DataFrame) -> DataFrame:
    """Parse ``assembled_reads``, the number of alignment records that mapped to the assembly."""
    return _extract_log_excerpts(run_logs, "mapped_count", f"{_LINES}[0]").selectExpr(
        "sample_name", f"{try_parse('excerpt', 'bigint')} AS assembled_reads"
    )


def scan_run_logs(run_logs: DataFrame) -> DataFrame:
    """Return all log metrics in long format: ``sample_name``, ``metric`` and ``value``."""
    tables = [
        scan_qc_reports(run_logs),
        scan_assembly_logs(run_logs),
        scan_mapped_counts(run_logs),
    ]
    tables += (
        scan_filter_logs(run_logs, filter_name).toDF(
            "sample_name", f"reads_after_{filter_name}"
        )
        for filter_name in ("host", "human")
    )

    def unpivot_metrics(table: DataFrame) -> DataFrame:
        map_args = ", ".join(f"'{name}', double({name})" for name in table.columns[1:])
        return table.selectExpr(
            "sample_name", f"explode(map({map_args})) AS (metric, value)"
        )

    return reduce(DataFrame.union, map(unpivot_metrics, tables))
