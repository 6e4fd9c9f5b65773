"""Parsers for external tool results, read from a whole-file ``result_files`` table or a record table.

Columns are resolved from each file's header. ``NA``, ``N/A``, empty and unparseable values become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs, split_lines, quoted_list, parse_count
from strandloom.operators.ordering import first_row_per_group
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.scratch import materialize_with_weight
from strandloom.schemas import CONTIG
from strandloom.sources.results import (
    ABUNDANCE,
    ABUNDANCE_TOTALS,
    ARG_CALLS,
    GENE_MAPPING,
    STRICT_DEPTH,
)
from strandloom.sources.text import (
    HeaderColumns,
    header_positions_sql,
    extract_fields_sql,
)

# Maps each count file kind to the term type of its features.
COUNT_KINDS = {"class_counts": "drug_class", "gene_counts": "gene"}
# Maps each report kind with keyed lines to its column definitions and key column.
KEYED_KINDS = {
    "species_abundance": (ABUNDANCE, "taxid"),
    "genus_abundance": (ABUNDANCE, "taxid"),
    "depth": (STRICT_DEPTH, "contig_id"),
    "arg_calls": (ARG_CALLS, "query_id"),
}
CSV_KINDS = ("arg_calls", *COUNT_KINDS)

_NULL_VALUES = ("", "NA", "N/A")
_FILE_KEY = ["sample_name", "report_kind", "file_path"]
_IS_NOT_BLANK = r"RLIKE r'\S'"
# Header names of the non-feature columns in a count file.
_CONTIG_TITLE, _TOTAL_TITLE = "contig", "#ARGs"


def _split_fields_sql(line: str, kind: str) -> str:
    if kind not in CSV_KINDS:
        return rf"split({line}, '\t')"
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]++|"")*+"|[^,]*),')"""
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(contains({line}, '"'), transform({raw_fields}, field -> {unquoted}), split({line}, ','))"""


def _split_file_lines(result_files: DataFrame, *kinds: str) -> DataFrame:
    """Split each file into ``lines`` and parse its ``header``, preserving newlines in quoted CSV fields."""
    csv_records = r"""regexp_extract_all(file_text || '\n', r'((?:(?<![^,\n"])"[^"]*+"|[^\r\n])*+)\r?\n')"""
    lines = csv_records if kinds[0] in CSV_KINDS else split_lines("file_text")
    return (
        result_files.filter(f"report_kind IN ({quoted_list(kinds)})")
        .selectExpr(*_FILE_KEY, f"{lines} AS lines")
        .selectExpr("*", f"{_split_fields_sql('lines[0]', kinds[0])} AS header")
    )


def _split_data_lines(files: DataFrame, kind: str) -> DataFrame:
    """Split each non-blank line after the header into ``fields``. The header counts as line 1."""
    return (
        files.selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (before, line)")
        .filter(f"before > 0 AND line {_IS_NOT_BLANK}")
        .selectExpr(
            "*", "before + 1 AS line_no", f"{_split_fields_sql('line', kind)} AS fields"
        )
    )


def parse_result_lines(
    result_files: DataFrame, kind: str, columns: HeaderColumns
) -> DataFrame:
    """Parse the data lines of one report kind. ``is_total`` flags an abundance table's trailing totals."""
    non_blank_indices = f"array_compact(transform(lines, (line, before) -> if(line {_IS_NOT_BLANK}, before, NULL)))"
    totals_start = "size(lines)"
    if kind.endswith("_abundance"):
        totals_start = (
            f"coalesce(try_element_at({non_blank_indices}, -{ABUNDANCE_TOTALS}), 0)"
        )
    files = _split_file_lines(result_files, kind).selectExpr(
        *_FILE_KEY,
        "lines",
        f"{header_positions_sql('header', columns)} AS places",
        f"{totals_start} AS totals_from",
    )
    return _split_data_lines(files, kind).selectExpr(
        *_FILE_KEY,
        "line_no",
        "before >= totals_from AS is_total",
        *extract_fields_sql("fields", "places", columns, _NULL_VALUES),
    )


def parse_record_lines(
    records: DataFrame, kind: str, columns: HeaderColumns
) -> DataFrame:
    """Parse data lines from materialized ``value`` and ``line_no`` records, joining each to its file's header."""
    split_records = records.filter(f"report_kind = '{kind}'").selectExpr(
        "*", f"{_split_fields_sql('value', kind)} AS fields"
    )
    headers = split_records.filter("line_no = 1").selectExpr(
        *_FILE_KEY, f"{header_positions_sql('fields', columns)} AS places"
    )
    layouts = materialize_with_weight(
        headers.groupBy(_FILE_KEY).agg(*exprs("min(places) AS places"))
    )
    field_exprs = extract_fields_sql("fields", "places", columns, _NULL_VALUES)
    return (
        split_records.filter(f"line_no > 1 AND value {_IS_NOT_BLANK}")
        .join(apply_join_hint(*layouts), _FILE_KEY)
        .selectExpr(*_FILE_KEY, "line_no", "false AS is_total", *field_exprs)
    )


def add_skip_reasons(lines: DataFrame, kind: str) -> DataFrame:
    """Drop total rows and add a nullable skip ``reason`` to the data lines of one of ``KEYED_KINDS``.

    For duplicate keys within a sample, only the first line by file path and line number is valid.
    """
    _, key = KEYED_KINDS[kind]
    partition_keys = f"sample_name, {key}, if({key} IS NULL, file_path, '')"
    reason = f"""CASE
        WHEN {key} IS NULL THEN 'missing_key'
        WHEN row_number() OVER (PARTITION BY {partition_keys} ORDER BY file_path, line_no) > 1 THEN 'repeated_key'
        END AS reason"""
    return lines.filter("NOT is_total").selectExpr("* EXCEPT (is_total)", reason)


def parse_gene_mapping_lines(result_files: DataFrame) -> DataFrame:
    """Parse all data lines of the read-level resistance reports."""
    lines = parse_result_lines(result_files, "gene_mapping", GENE_MAPPING)
    return lines.selectExpr(
        "* EXCEPT (mapped_reads)", f"{parse_count('mapped_reads')} AS mapped_reads"
    )


def parse_count_features(result_files: DataFrame) -> DataFrame:
    """Return each count file's ``report_kind`` and ``features``, named exactly as in its header."""
    features = (
        f"array_except(header, array('{_CONTIG_TITLE}', '{_TOTAL_TITLE}')) AS features"
    )
    return _split_file_lines(result_files, *COUNT_KINDS).selectExpr(
        "report_kind", features
    )


def parse_count_profiles(result_files: DataFrame) -> DataFrame:
    """Return ``args`` and a map of non-zero ``counts`` from the first line per ``report_kind`` and contig.

    Missing or non-integer cells count as 0. Features are map keys rather than columns, so they can
    differ between files.
    """

    def field_sql(header_name: str) -> str:
        return f"get(fields, int(array_position(header, '{header_name}')) - 1)"

    entry = f"named_struct('key', get(header, place), 'value', {parse_count('field')})"
    is_first_occurrence = "array_position(header, get(header, place)) = place + 1"
    entries = f"transform(fields, (field, place) -> if(field != '0' AND {is_first_occurrence}, {entry}, NULL))"
    is_feature = f"cell.key NOT IN ('{_CONTIG_TITLE}', '{_TOTAL_TITLE}')"
    nonzero_entries = f"filter({entries}, cell -> cell.value != 0 AND {is_feature})"
    lines = _split_data_lines(
        _split_file_lines(result_files, *COUNT_KINDS), "class_counts"
    ).selectExpr(
        *_FILE_KEY,
        "line_no",
        f"{field_sql(_CONTIG_TITLE)} AS contig_id",
        f"coalesce({parse_count(field_sql(_TOTAL_TITLE))}, 0) AS args",
        f"map_from_entries({nonzero_entries}) AS counts",
    )
    deduplicated = first_row_per_group(
        lines.filter("contig_id != ''"), ["report_kind", *CONTIG], "file_path, line_no"
    )
    return deduplicated.drop("file_path", "line_no")
