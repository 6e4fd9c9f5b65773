"""Jobs that clean reads, remove host reads and report on read quality."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strandloom.operators import (
    hosts,
    kmer_counts,
    read_quality,
    reads,
    sketches,
    summaries,
)
from strandloom.plans import inputs
from strandloom.runtime.parallel import run_concurrently
from strandloom.runtime.scratch import frees_scratch, materialize
from strandloom.schemas import PAIR, READ
from strandloom.settings import DEFAULTS, ReadFilter, Settings
from strandloom.sinks.outputs import write_outputs
from strandloom.sinks.sequences import write_fastq
from strandloom.sinks.summary_files import (
    build_qc_summary_outputs,
    write_overview,
    write_qc_reports,
)
from strandloom.sources.logs import scan_run_logs
from strandloom.sources.study import Study


def _load_evaluated_reads(
    spark: SparkSession, data_dir: str, rules: ReadFilter = DEFAULTS.reads
) -> DataFrame:
    return reads.evaluate_reads(Study(spark, data_dir).raw_reads, rules)


@frees_scratch
def clean_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Trim adapters and poly-G tails, and keep the pairs whose mates both pass the filters.

    Writes the pairs as gzip FASTQ and a JSON report per sample.
    """
    read_metrics = read_quality.measure_reads(
        _load_evaluated_reads(spark, data_dir, settings.reads)
    )
    pairs = materialize(
        reads.evaluate_pairs(read_metrics, ["seq", "qual", *read_quality.READ_MEASURES])
    )
    cleaned_pairs = reads.filter_read_pairs(pairs).select(
        *PAIR, "seq1", "qual1", "seq2", "qual2"
    )
    outputs = {
        "cleaned_reads": partial(write_fastq, cleaned_pairs),
        "qc_reports": partial(write_qc_reports, read_quality.read_stats(pairs)),
    }
    write_outputs(spark, out_dir, outputs)
    return cleaned_pairs


@frees_scratch
def trim_adapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all valid reads, including unpaired reads, and flag whether each passes the filters."""
    passes_expr = f"verdict = {reads.PASSED} AS passes"
    return (
        _load_evaluated_reads(spark, data_dir)
        .selectExpr(*READ, "seq", "qual", passes_expr)
        .distinct()
    )


@frees_scratch
def deplete_hosts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Label each cleaned pair with its first matching host in ``settings.hosts``, or ``kept`` if none match.

    Writes the retained pairs as gzip FASTQ, and the number of pairs remaining after each filter.
    """
    labeled_pairs = inputs.load_pair_fates(Study(spark, data_dir, index_dir), settings)
    outputs = {
        "filtered_reads": partial(write_fastq, hosts.host_free(labeled_pairs)),
        "surviving_pairs": partial(
            write_overview, hosts.surviving_pairs(labeled_pairs, settings.hosts)
        ),
    }
    write_outputs(spark, out_dir, outputs)
    return labeled_pairs.select(*PAIR, "fate")


@frees_scratch
def qc_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Count the reads dropped per sample at each step from raw to host-depleted. Writes CSV output."""
    study = Study(spark, data_dir, index_dir)
    pairs, host_index = run_concurrently(
        spark,
        lambda: materialize(
            reads.evaluate_pairs(
                reads.evaluate_reads(study.raw_reads, settings.reads), ["seq"]
            )
        ),
        lambda: hosts.HostIndex.of(study, settings.hosts),
    )
    host_pairs = hosts.find_host_pairs(reads.filter_read_pairs(pairs), host_index)
    funnel = materialize(summaries.qc_funnel(pairs, host_pairs))
    write_outputs(spark, out_dir, {"qc_funnel": partial(write_overview, funnel)})
    return funnel


@frees_scratch
def qc_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the QC funnel from a previous run's logs. Writes a CSV and a display-formatted copy."""
    read_counts = summaries.logged_read_counts(Study(spark, data_dir).run_logs)
    summary = materialize(summaries.qc_summary(read_counts))
    write_outputs(spark, out_dir, build_qc_summary_outputs(summary))
    return summary


@frees_scratch
def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics from a previous run's logs in long format. Metrics missing from a log are null."""
    return scan_run_logs(Study(spark, data_dir).run_logs)


@frees_scratch
def read_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's read count, base count, Q30 rate and GC content before and after cleaning."""
    read_metrics = read_quality.measure_reads(_load_evaluated_reads(spark, data_dir))
    return read_quality.read_stats(
        reads.evaluate_pairs(read_metrics, read_quality.READ_MEASURES)
    )


@frees_scratch
def position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-position quality, base composition and adapter content before and after cleaning."""
    return read_quality.position_profile(_load_evaluated_reads(spark, data_dir))


@frees_scratch
def read_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of length, GC percentage and mean quality for the cleaned reads."""
    return read_quality.read_histograms(_load_evaluated_reads(spark, data_dir))


@frees_scratch
def duplication_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sequence duplication levels for each sample's cleaned reads."""
    return read_quality.duplication_levels(_load_evaluated_reads(spark, data_dir))


@frees_scratch
def overrepresented_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences that make up more than 0.1% of the cleaned reads for a sample and mate."""
    return read_quality.overrepresented_sequences(
        _load_evaluated_reads(spark, data_dir)
    )


@frees_scratch
def cohort_qc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the cohort's read retention and duplication using normalized names. Writes CSV output."""
    overview = materialize(
        read_quality.cohort_qc(_load_evaluated_reads(spark, data_dir))
    )
    write_outputs(spark, out_dir, {"cohort_qc": partial(write_overview, overview)})
    return overview


@frees_scratch
def kmer_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct 31-mers at each multiplicity in the cleaned reads."""
    pairs = reads.evaluate_pairs(_load_evaluated_reads(spark, data_dir), ["seq"])
    return kmer_counts.kmer_spectrum(reads.filter_read_pairs(pairs))


@frees_scratch
def approx_distinct_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct 31-mers per sample to size its assembly before running it."""
    untrimmed_reads = (
        reads.valid_reads(Study(spark, data_dir).raw_reads)
        .select(*READ, "seq")
        .distinct()
    )
    return sketches.estimate_distinct_kmers(untrimmed_reads)
