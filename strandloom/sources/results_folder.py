"""Readers for a folder of external tool outputs, plain or gzip, laid out as ``<kind>/<sample>/<file>``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.sql import quoted_list, string_array
from strandloom.runtime import files
from strandloom.runtime.scratch import materialize
from strandloom.sources.damage import around_damaged_files
from strandloom.sources.records import assemble_csv_records
from strandloom.sources.result_files import CSV_KINDS
from strandloom.sources.text import scan_text, percent_decode_sql

LOG_KINDS = ("qc_json", "host_filter", "human_filter", "assembly", "mapped_count")
ABUNDANCE_KINDS = ("species_abundance", "genus_abundance")
REPORT_KINDS = (
    "bin_scores",
    "bin_quality",
    "genome_calls",
    "genome_manifest",
    *ABUNDANCE_KINDS,
)
# Tables with a header and one line per contig or gene, so their size scales with the sample.
TABLE_KINDS = ("depth", "arg_calls")
BINNERS = ("metabat", "metacoag")


def _select_path_and_value(scanned: DataFrame) -> DataFrame:
    return scanned.select("file_path", "value")


def _scan(
    spark: SparkSession,
    folder: str,
    kinds: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = _select_path_and_value,
    **options: str | bool,
) -> DataFrame:
    """Materialize a scan with ``kind``, ``sample_name``, ``file_path`` and the columns from ``transform``.

    A corrupt file yields one row with a null ``value``. ``file_path`` is relative to the sample's folder
    and omits ``.gz``; manifests must reference the file by this path.
    """
    root = files.qualify_path(spark, folder)
    input_paths = [
        f"{root}/{kind}"
        for kind in files.list_visible_names(spark, root)
        if kind in kinds
    ]
    path_parts = f"split(substr(file_path, {len(root) + 2}), '/', 3)"

    def scan_files(corrupt_paths: list[str]) -> DataFrame:
        readable = scan_text(spark, input_paths, **options).filter(
            f"NOT array_contains({string_array(corrupt_paths)}, file_path)"
        )
        placeholders = spark.range(1).selectExpr(
            f"explode({string_array(corrupt_paths)}) AS file_path"
        )
        return materialize(
            transform(readable.selectExpr("*", f"{path_parts}[0] AS kind"))
            .unionByName(placeholders, allowMissingColumns=True)
            .selectExpr(f"{path_parts} AS place", "* EXCEPT (file_path)")
            .selectExpr(
                "place[0] AS kind",
                f"{percent_decode_sql('place[1]')} AS sample_name",
                rf"regexp_replace({percent_decode_sql('get(place, 2)')}, r'\.gz\z', '') AS file_path",
                "* EXCEPT (place)",
            )
        )

    return around_damaged_files(spark, input_paths, scan_files)


def scan_reports_and_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``LOG_KINDS`` and ``REPORT_KINDS`` as one row per file."""
    return _scan(spark, folder, LOG_KINDS + REPORT_KINDS, wholetext=True)


def scan_table_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``TABLE_KINDS`` records with their ``line_no``. Large uncompressed files are split across tasks."""
    is_csv = f"kind IN ({quoted_list(CSV_KINDS)})"
    return _scan(
        spark,
        folder,
        TABLE_KINDS,
        lambda lines: assemble_csv_records(lines, is_csv),
        lineSep="\n",
    )


def scan_contig_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines of ``contig_calls`` and binner outputs, and only the header lines of ``contigs``."""
    kinds = ("contigs", "contig_calls", *BINNERS)
    predicate = "kind != 'contigs' OR startswith(value, '>')"
    return _scan(
        spark,
        folder,
        kinds,
        lambda lines: _select_path_and_value(lines.filter(predicate)),
    )
