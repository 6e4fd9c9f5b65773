"""Readers for plain or gzip text files whose directory path identifies the sample.

``keys`` names the directory levels directly above the files, outermost first. A level may be a bare
value (``ww1/hits.tsv``) or a Spark partition (``sample_name=ww1/part-0.csv``). Values remain strings.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.letters import value_changes
from strandloom.functions.sql import try_parse, quoted, quoted_list
from strandloom.operators.ordering import number_chunked_rows

Paths = str | Sequence[str]
# Maps each output column to its name in the file header and its data type.
HeaderColumns = Mapping[str, tuple[str, str]]

# Columns that identify an input split, the byte range of a file read by one task.
SPLIT_KEYS = ["file_path", "split_start"]


def percent_decode_sql(text: str) -> str:
    """Return SQL that percent-decodes a URI or a partition directory name."""
    decoded = f"coalesce(try_url_decode(replace({text}, '+', '%2B')), {text})"
    return f"if(contains({text}, '%'), {decoded}, {text})"


def scan_text(
    spark: SparkSession, paths: Paths, keys: Sequence[str] = (), **options: str | bool
) -> DataFrame:
    """Read text records with ``value``, ``file_path``, ``file_name``, ``split_start`` and the key columns."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    records = spark.read.text(paths, recursiveFileLookup=True, **options).selectExpr(
        "value",
        f"{percent_decode_sql('_metadata.file_path')} AS file_path",
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
    )
    folder_exprs = [
        f"substring_index(substring_index(file_path, '/', {level - len(keys) - 1}), '/', 1) AS {key}"
        for level, key in enumerate(keys)
    ]
    key_exprs = [
        f"if(startswith({key}, '{key}='), {percent_decode_sql(f'substr({key}, {len(key) + 2})')}, {key})"
        f" AS {key}"
        for key in keys
    ]
    return records.selectExpr("*", *folder_exprs).selectExpr(
        *records.columns, *key_exprs
    )


def group_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group a text scan task's record batches by ``SPLIT_KEYS``, preserving line order."""

    def slice_by_split() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_boundary = np.any(
                [value_changes(batch[name]) for name in SPLIT_KEYS], axis=0
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
            ):
                yield batch[start:end]

    return groupby(
        slice_by_split(), lambda batch: tuple(batch[name][0] for name in SPLIT_KEYS)
    )


def compute_folder_fingerprint(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return a folder's file count and a hash of its file paths, sizes and modification times."""
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    hash_expr = "bit_xor(xxhash64(path, length, modificationTime)) AS hash"
    return listing.selectExpr("count(*) AS files", hash_expr).first().asDict()


def add_line_numbers(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``line_no`` to a text scan, numbering consecutively across each group's files in path order."""
    chunk_keys = [name for name in ("file_path", "split_start") if name not in by]
    return number_chunked_rows(lines, by, chunk_keys, "line_no")


def cast_fields_sql(array: str, fields: Mapping[str, str]) -> list[str]:
    """Return SQL that casts and aliases an array's leading elements. Missing or unparseable ones are null."""
    return [
        f"{try_parse(f'get({array}, {index})', data_type)} AS {name}"
        for index, (name, data_type) in enumerate(fields.items())
    ]


def header_positions_sql(header: str, columns: HeaderColumns) -> str:
    """Return SQL for each column's zero-based position in the header array, or -1 if it is missing."""
    positions = (
        f"int(array_position({header}, {quoted(header_name)})) - 1"
        for header_name, _ in columns.values()
    )
    return f"array({', '.join(positions)})"


def extract_fields_sql(
    array: str,
    positions: str,
    columns: HeaderColumns,
    null_values: Sequence[str] = ("", "N/A"),
) -> list[str]:
    """Return SQL that extracts columns at ``positions``. Unparseable values and ``null_values`` become null."""

    def nullable_field_sql(index: int) -> str:
        field = f"get({array}, {positions}[{index}])"
        return f"if({field} IN ({quoted_list(null_values)}), NULL, {field})"

    return [
        f"{try_parse(nullable_field_sql(index), data_type)} AS {name}"
        for index, (name, (_, data_type)) in enumerate(columns.items())
    ]


def scan_whole_files(
    spark: SparkSession, paths_by_kind: Mapping[str, Paths], kind_column: str
) -> DataFrame:
    """Read logs or reports as one row per file, with the columns of ``run_logs`` or ``tool_reports``."""
    combined_df, *remaining_dfs = (
        scan_text(spark, paths, ["sample_name"], wholetext=True).selectExpr(
            "file_path",
            "sample_name",
            f"'{kind}' AS {kind_column}",
            "value AS file_text",
        )
        for kind, paths in paths_by_kind.items()
    )
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df)
    return combined_df
