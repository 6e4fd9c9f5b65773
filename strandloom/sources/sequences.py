"""Readers for FASTA and SAM files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.identifiers import record_id
from strandloom.schemas import SAM_FIELDS
from strandloom.sources.text import (
    Paths,
    scan_text,
    cast_fields_sql,
    percent_decode_sql,
)


def scan_fasta(
    spark: SparkSession, paths: Paths, keys: Sequence[str] = ("sample_name",)
) -> DataFrame:
    """Read DNA or protein FASTA records as ``seq_id``, ``header_line`` and the concatenated ``seq``."""
    # Splitting on "\n>" strips the ">" from all but the first record of a file, so restore it.
    record = r"if(startswith(value, '>'), value, concat('>', value))"
    return (
        scan_text(spark, paths, keys, lineSep="\n>")
        .filter(r"value RLIKE r'\S'")
        .selectExpr(
            *keys, "file_path", rf"split(replace({record}, '\r'), '\n', 2) AS parts"
        )
        .selectExpr(
            *keys,
            "file_path",
            f"{record_id('parts[0]')} AS seq_id",
            "parts[0] AS header_line",
            r"replace(coalesce(get(parts, 1), ''), '\n') AS seq",
        )
    )


def scan_bin_fasta(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the contigs of bins stored as ``<sample>/<folder>/<bin>.fa``, plain or gzip."""
    stem = r"regexp_extract(file_path, r'([^/]*)\.fa(\.gz)?\z', 1)"
    return scan_fasta(spark, paths, ["sample_name", "folder"]).selectExpr(
        f"{percent_decode_sql('sample_name')} AS sample_name",
        f"{percent_decode_sql(stem)} AS bin_id",
        "seq_id AS contig_id",
        "folder",
        "seq",
    )


def scan_alignments(
    spark: SparkSession, paths: Paths, keys: Sequence[str] = ("sample_name", "db_name")
) -> DataFrame:
    """Read SAM records with the 11 mandatory fields, the edit distance ``nm`` and all optional ``tags``."""
    tags = f"get(fields, {len(SAM_FIELDS)})"
    return (
        scan_text(spark, paths, keys)
        .filter(
            r"value != '' AND NOT (startswith(value, '@') AND value RLIKE r'^@[A-Z]{2}(\t|$)')"
        )
        .selectExpr(*keys, rf"split(value, '\t', {len(SAM_FIELDS) + 1}) AS fields")
        .selectExpr(
            *keys,
            *cast_fields_sql("fields", SAM_FIELDS),
            rf"try_cast(regexp_extract({tags}, r'(?:^|\t)NM:i:(-?\d+)', 1) AS int) AS nm",
            f"{tags} AS tags",
        )
    )


def scan_sam_references(
    spark: SparkSession, paths: Paths, keys: Sequence[str] = ("sample_name", "db_name")
) -> DataFrame:
    """Read the distinct ``rname`` and ``ref_length`` pairs from the ``@SQ`` header lines of SAM files."""
    return (
        scan_text(spark, paths, keys)
        .filter(r"startswith(value, '@SQ\t')")
        .selectExpr(
            *keys,
            r"regexp_extract(value, r'\tSN:([^\t]*)', 1) AS rname",
            r"regexp_extract(value, r'\tLN:(\d+)', 1) AS ref_length",
        )
        .distinct()
    )
