"""Validate, trim, pair and filter reads.

All per-read work happens in the scan stage. One aggregation then deduplicates the reads and pairs
the mates, so cleaning costs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions.dna import (
    count_low_quality_bases,
    count_letters,
    normalize_dna,
)
from strandloom.functions.sql import exprs, quoted
from strandloom.schemas import PAIR, READ
from strandloom.settings import DEFAULTS, ReadFilter

# QC verdicts for a read, in the order the checks are applied. A pair takes the lower verdict
# of its mates.
ORPHAN, TOO_SHORT, LOW_QUALITY, TOO_MANY_N, PASSED = range(5)
# The reason a scanned FASTQ record fails validation, or null if it is valid.
DEFECT = """CASE
    WHEN NOT well_formed THEN 'malformed'
    WHEN coalesce(seq, '') = '' OR coalesce(qual, '') = '' THEN 'empty'
    WHEN length(seq) != length(qual) THEN 'length_mismatch' END AS defect"""


def valid_reads(raw_reads: DataFrame) -> DataFrame:
    """Keep records with non-empty sequence and quality strings of equal length. Does not deduplicate."""
    return raw_reads.filter("seq != '' AND length(seq) = length(qual)")


def validate_records(records: DataFrame) -> DataFrame:
    """Deduplicate FASTQ records to one row per read, with its number of ``copies`` and any ``defect``."""
    return (
        records.groupBy(*READ)
        .agg(
            *exprs(
                "count(*) AS copies", "max(struct(well_formed, seq, qual)) AS record"
            )
        )
        .selectExpr(*READ, "copies", "record.*")
        .selectExpr(*READ, "seq", "qual", "copies", DEFECT)
    )


def build_delivery_report(validated_records: DataFrame) -> DataFrame:
    """Summarize validation results per sample and mate. Malformed records count as empty."""
    valid_mates = "count_if(defect IS NULL) OVER (PARTITION BY sample_name, read_id)"
    return (
        validated_records.selectExpr(*READ, "copies", "defect", "length(seq) AS bases")
        .selectExpr("*", f"{valid_mates} AS valid_mates")
        .groupBy("sample_name", "mate")
        .agg(
            *exprs(
                "sum(copies) AS records",
                "sum(copies - 1) AS repeated",
                "count_if(defect IN ('empty', 'malformed')) AS empty_records",
                "count_if(defect = 'length_mismatch') AS length_mismatches",
                "count_if(defect IS NULL) AS valid_reads",
                "sum(if(defect IS NULL, bases, 0)) AS bases",
                "count_if(defect IS NULL AND valid_mates < 2) AS orphans",
            )
        )
    )


def _trim_front_adapter(reads: DataFrame, adapter: str) -> DataFrame:
    adapter_pos = f"instr(seq, {quoted(adapter)})"
    start = f"if({adapter_pos} > 0, {adapter_pos} + {len(adapter)}, 1)"
    return reads.withColumns(
        {name: F.expr(f"substr({name}, {start})") for name in ("seq", "qual")}
    )


def trim_adapters(reads: DataFrame, config: ReadFilter = DEFAULTS.reads) -> DataFrame:
    """Trim the adapter and then any poly-G tail from the upper-case ``seq`` and from ``qual``.

    Trimming starts at the adapter's first occurrence, or else at the longest adapter prefix that ends
    the read. If a front adapter is configured, it is removed along with everything before it.
    """
    if config.front_adapter:
        reads = _trim_front_adapter(reads, config.front_adapter)
    adapter = quoted(config.adapter)
    partial_match_cases = " ".join(
        f"WHEN endswith(seq, {quoted(config.adapter[:overlap])}) THEN left(seq, length(seq) - {overlap})"
        for overlap in range(
            len(config.adapter) - 1, config.min_adapter_overlap - 1, -1
        )
    )
    adapter_trimmed = (
        f"CASE WHEN contains(seq, {adapter}) THEN substring_index(seq, {adapter}, 1) "
        f"{partial_match_cases} ELSE seq END"
    )
    poly_g_trimmed = f"if(endswith(seq, '{'G' * config.min_poly_g}'), trim(TRAILING 'G' FROM seq), seq)"
    return (
        reads.withColumn("seq", F.expr(adapter_trimmed))
        .withColumn("seq", F.expr(poly_g_trimmed))
        .withColumn("qual", F.expr("left(qual, octet_length(seq))"))
    )


def evaluate_reads(
    raw_reads: DataFrame, config: ReadFilter = DEFAULTS.reads
) -> DataFrame:
    """Normalize and trim the valid reads, and assign each a QC ``verdict``.

    ``raw_seq`` and ``raw_qual`` hold the normalized read before trimming.
    """
    low_quality_count = count_low_quality_bases("qual", config.min_quality)
    verdict = f"""CASE
        WHEN octet_length(seq) < {config.min_length} THEN {TOO_SHORT}
        WHEN 100 * {low_quality_count} > {config.max_low_quality_pct} * octet_length(seq)
            THEN {LOW_QUALITY}
        WHEN {count_letters("seq", "N")} > {config.max_n} THEN {TOO_MANY_N}
        ELSE {PASSED} END AS verdict"""
    untrimmed = (
        valid_reads(raw_reads)
        .selectExpr(*READ, f"{normalize_dna('seq')} AS seq", "qual")
        .selectExpr("*", "seq AS raw_seq", "qual AS raw_qual")
    )
    return trim_adapters(untrimmed, config).selectExpr("*", verdict)


def pair_mates(
    reads: DataFrame,
    columns: Sequence[str] = ("seq", "qual"),
    key: Sequence[str] = PAIR,
) -> DataFrame:
    """Pivot to one row per pair, with columns suffixed by mate (``seq1``, ``seq2``) and null for a missing mate.

    If a read has conflicting duplicates, all of its values are taken from the same record.
    """
    read_struct = f"struct({', '.join(columns)})"
    return (
        reads.groupBy(*key)
        .agg(
            *exprs(
                *(
                    f"max(if(mate = {mate}, {read_struct}, NULL)) AS mate{mate}"
                    for mate in (1, 2)
                )
            )
        )
        .selectExpr(
            *key,
            *(
                f"mate{mate}.{name} AS {name}{mate}"
                for mate in (1, 2)
                for name in columns
            ),
        )
    )


def split_mates(
    pairs: DataFrame,
    columns: Sequence[str] = ("seq", "qual"),
    key: Sequence[str] = PAIR,
) -> DataFrame:
    """Unpivot pairs to one row per mate; the inverse of :func:`pair_mates`."""
    mate_structs = (
        f"struct({mate} AS mate, {', '.join(f'{name}{mate} AS {name}' for name in columns)})"
        for mate in (1, 2)
    )
    return pairs.selectExpr(*key, f"inline(array({', '.join(mate_structs)}))")


def evaluate_pairs(
    evaluated_reads: DataFrame, columns: Sequence[str] = ("seq", "qual")
) -> DataFrame:
    """Pair evaluated reads and assign each pair a QC ``verdict``. Only ``columns`` are shuffled."""
    verdict = (
        f"least(coalesce(verdict1, {ORPHAN}), coalesce(verdict2, {ORPHAN})) AS verdict"
    )
    pairs = pair_mates(evaluated_reads, [*columns, "verdict"])
    return pairs.selectExpr("* EXCEPT (verdict1, verdict2)", verdict)


def filter_read_pairs(evaluated_pairs: DataFrame) -> DataFrame:
    """Keep the pairs in which both mates pass QC."""
    return evaluated_pairs.filter(f"verdict = {PASSED}").drop("verdict")


def clean_pairs(raw_reads: DataFrame, config: ReadFilter = DEFAULTS.reads) -> DataFrame:
    """Return ``seq1``, ``qual1``, ``seq2`` and ``qual2`` for every pair that passes QC after trimming."""
    return filter_read_pairs(evaluate_pairs(evaluate_reads(raw_reads, config)))
