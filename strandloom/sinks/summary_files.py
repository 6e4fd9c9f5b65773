"""Writers for quality control and assembly outputs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from strandloom.functions.sql import display_count, display_percent, exprs
from strandloom.schemas import MAX_SAMPLES, REPRESENTATIVE, SAMPLE
from strandloom.sinks.named_files import safe_name, write_named_files
from strandloom.sinks.outputs import Outputs
from strandloom.sinks.tables import write_table, write_wide

# Column headers for the two project-wide summaries.
QC_HEADERS = {
    "sample_name": "sample",
    "reads_raw": "#reads",
    "reads_after_qc": "#reads_afterQC",
    "pct_lost_quality": "%reads_filtered_by_quality",
    "bases_after_qc": "#bp_afterQC",
    "pct_q30": "%Q30_reads_afterQC",
    "host_reads": "#host_reads",
    "pct_host": "%host",
    "human_reads": "#human_reads",
    "pct_human": "%human",
    "reads_after_filtering": "#reads_after_filtering",
    "pct_lost_total": "%reads_filtered_total",
}
ASSEMBLY_HEADERS = {
    "sample_name": "sample",
    "reads_after_filtering": "#reads_after_filtering",
    "contigs": "#contigs",
    "assembly_size": "assembly_size(bp)",
    "assembled_reads": "#assembled_reads",
    "pct_assembled": "%assembled_reads",
    "longest_contig": "longest_contig(bp)",
    "average_contig": "average_contig_size(bp)",
    "n50": "N50(bp)",
    "bins": "#bins",
    "mags": "#MAGs",
}


def format_report(summary: DataFrame) -> DataFrame:
    """Format a summary for display, with counts like ``1,234,567`` and percentages like ``12.30%``."""
    formatters = {"bigint": display_count, "double": display_percent, "string": str}
    return summary.selectExpr(
        *(f"{formatters[dtype](name)} AS {name}" for name, dtype in summary.dtypes)
    )


def write_overview(
    rows: DataFrame, path: str, titles: Mapping[str, str] | None = None
) -> None:
    """Write a project-wide table as CSV, sorted by its first column."""
    write_table(rows, path, titles, by=(), order=rows.columns[:1])


def _with_display_copy(
    name: str, summary: DataFrame, titles: Mapping[str, str]
) -> Outputs:
    return {
        name: partial(write_overview, summary, titles=titles),
        f"{name}_display": partial(
            write_overview, format_report(summary), titles=titles
        ),
    }


def build_qc_summary_outputs(summary: DataFrame) -> Outputs:
    return _with_display_copy("quality_summary", summary, QC_HEADERS)


def build_assembly_summary_outputs(summary: DataFrame) -> Outputs:
    return _with_display_copy("assembly_summary", summary, ASSEMBLY_HEADERS)


def write_qc_reports(read_stats: DataFrame, path: str) -> None:
    """Write ``<sample>/qc.json`` in the format expected by ``scan_qc_reports``."""
    metrics_expr = "struct(total_reads, total_bases, q30_rate, gc_share AS gc_content)"
    stage_exprs = (
        f"max(if(stage = '{stage}', {metrics_expr}, NULL)) AS {stage}_filtering"
        for stage in ("before", "after")
    )
    reports = read_stats.groupBy(*SAMPLE).agg(
        *exprs(f"struct({', '.join(stage_exprs)}) AS summary")
    )
    filename_expr = f"concat({safe_name('sample_name')}, '/qc.json')"
    write_named_files(reports, path, filename_expr, "to_json(struct(summary))")


def write_genome_matrix(
    tracked: DataFrame, genomes: DataFrame, samples: DataFrame, path: str
) -> None:
    """Write ``pct_reads`` with one row per genome and one column per sample, using 0 where no reads mapped."""
    sample_names = [
        name
        for (name,) in samples.select(SAMPLE)
        .distinct()
        .orderBy(SAMPLE)
        .take(MAX_SAMPLES + 1)
    ]
    if len(sample_names) > MAX_SAMPLES:
        raise ValueError(f"a study can have at most {MAX_SAMPLES} samples")
    pct_map_expr = "map_from_entries(collect_list(struct(sample_name, pct_reads)) FILTER (WHERE pct_reads > 0))"
    profiles = (
        genomes.select(REPRESENTATIVE)
        .distinct()
        .join(tracked, REPRESENTATIVE, "left")
        .groupBy(REPRESENTATIVE)
        .agg(*exprs(f"{pct_map_expr} AS counts"))
    )
    write_wide(
        profiles,
        path,
        dict(zip(REPRESENTATIVE, REPRESENTATIVE)),
        sample_names,
        (),
        REPRESENTATIVE,
    )


def build_depth_outputs(depth: DataFrame) -> Outputs:
    """Return writers for the abundance inputs of graph-based and composition-based binners."""
    strict_headers = {
        "contig_id": "contigName",
        "contig_len": "contigLen",
        "strict_mean": "totalAvgDepth",
        "strict_mean + 0": "depth",
        "strict_variance": "depth-var",
    }
    mean_cols = ["contig_id", "mean_depth"]
    return {
        "mean_depth": partial(
            write_table, depth, columns=mean_cols, sep="\t", header=False
        ),
        "strict_depth": partial(write_table, depth, columns=strict_headers, sep="\t"),
    }
