"""Helpers for comparing results regardless of row order and for reading output files."""

import csv
import gzip
import math
from pathlib import Path

import duckdb


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(one, other):
    if isinstance(one, float) and other is not None:
        return math.isclose(
            one, other, rel_tol=1e-9, abs_tol=0 if one and other else 1e-12
        )
    return one == other


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with a tolerance for floats.

    ``actual`` is a DataFrame or tuples; ``expected`` is tuples, or dicts keyed by the columns to compare.
    """
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        actual, expected = actual.select(*expected[0]), [
            tuple(row.values()) for row in expected
        ]
    rows = actual.collect() if hasattr(actual, "collect") else actual
    actual_rows = sorted(map(tuple, rows), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df, sql, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def list_data_files(folder):
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return sorted(path for path in files if not path.name.startswith((".", "_")))


def read_file_lines(path):
    with (gzip.open if path.suffix == ".gz" else open)(
        path, "rt", encoding="utf-8"
    ) as stream:
        return stream.read().splitlines()


def read_folder_lines(folder):
    return [line for path in list_data_files(folder) for line in read_file_lines(path)]


def read_csv_rows(folder, delimiter=","):
    """Return the shared header and the combined data rows of all CSV part files."""
    parts = [
        list(csv.reader(read_file_lines(path), delimiter=delimiter))
        for path in list_data_files(folder)
    ]
    assert all(part[0] == parts[0][0] for part in parts)
    return parts[0][0], [row for part in parts for row in part[1:]]
