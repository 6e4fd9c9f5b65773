"""Write tables as directories of part files, partitioned by sample or another key.

A large sample is written by multiple tasks as several part files. When a sort order is given, the
data is range-partitioned, so reading the files in filename order preserves it.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from strandloom.functions.sql import csv_field, exprs, quoted, string_array
from strandloom.runtime.files import COMPACT, NO_CHECKSUM_FILES

PER_SAMPLE = ("sample_name",)

_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On DNA data, zlib's default level is several times slower and only makes files about 10% smaller.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def repartition_for_write(
    rows: DataFrame, by: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Shuffle rows into evenly sized partitions so that each task writes to few directories."""
    if not order:
        return rows.hint("rebalance", *by)
    sort_keys = exprs(*by, *order)
    return rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _build_writer(
    rows: DataFrame, by: Sequence[str], gzip: bool = False
) -> DataFrameWriter:
    return rows.write.partitionBy(*by).options(
        **NO_CHECKSUM_FILES, **(_GZIP_OPTIONS if gzip else {})
    )


def write_parquet(rows: DataFrame, path: str, by: Sequence[str] = PER_SAMPLE) -> None:
    _build_writer(repartition_for_write(rows, by) if by else rows, by).options(
        **COMPACT
    ).parquet(path)


def write_table(
    rows: DataFrame,
    path: str,
    columns: Mapping[str, str] | Sequence[str] | None = None,
    *,
    by: Sequence[str] = PER_SAMPLE,
    order: Sequence[str] = (),
    sep: str = ",",
    header: bool = True,
    gzip: bool = False,
    one_file: bool = False,
    samples: DataFrame | None = None,
) -> None:
    """Write CSV or TSV. ``columns`` is a list of expressions or a mapping from expressions to headers.

    ``one_file`` writes a single file, and so a single header, per partition directory. Use it for small
    tables, such as those with one row per bin or gene family. Any sample in ``samples`` with no rows gets
    a header-only file, to distinguish an empty result from a sample that was never processed.
    """
    if columns is None:
        columns = [name for name in rows.columns if name not in by]
    titles = list(columns.values() if isinstance(columns, Mapping) else columns)
    if one_file:
        partitioned = rows.repartition(*by).sortWithinPartitions(*exprs(*by, *order))
    else:
        partitioned = repartition_for_write(rows, by, order)
    renamed = partitioned.selectExpr(*by, *columns).toDF(*by, *titles)
    # TSV readers treat quotes as literal characters, so don't escape them in TSV output.
    _build_writer(renamed, by, gzip).options(**_CSV_OPTIONS).csv(
        path, sep=sep, header=header, escapeQuotes=sep != "\t"
    )
    if samples is not None:
        empty_samples = (
            samples.select(*by)
            .distinct()
            .join(rows.select(*by).distinct(), list(by), "left_anti")
        )
        _build_writer(
            empty_samples.selectExpr(*by, quoted(format_header_line(titles, sep))),
            by,
            gzip,
        ).mode("append").text(path)


def format_header_line(titles: Iterable[str], sep: str = ",") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=sep, lineterminator="").writerow(titles)
    return buffer.getvalue()


def write_prepartitioned_lines(
    rows: DataFrame,
    path: str,
    line_expr: str,
    by: Sequence[str],
    *,
    first_line: str | None = None,
    gzip: bool = False,
) -> None:
    """Write ``line_expr`` as text for each row. The input must already be partitioned and sorted."""
    lines = rows.selectExpr(*by, line_expr).toDF(*by, first_line or "value")
    if first_line is None:
        _build_writer(lines, by, gzip).text(path)
    else:
        # Only the CSV writer adds a header to every file, so use first_line as the single column's name.
        raw_text_options = {
            **_CSV_OPTIONS,
            "sep": "\x01",
            "quote": "",
            "escapeQuotes": "false",
            "comment": "\x01",
        }
        _build_writer(lines, by, gzip).options(**raw_text_options).csv(
            path, header=True
        )


def write_lines(
    rows: DataFrame,
    path: str,
    line_expr: str,
    *,
    by: Sequence[str] = PER_SAMPLE,
    order: Sequence[str] = (),
    first_line: str | None = None,
    gzip: bool = False,
) -> None:
    """Write ``line_expr`` as text for each row, starting every file with ``first_line`` if given."""
    write_prepartitioned_lines(
        repartition_for_write(rows, by, order),
        path,
        line_expr,
        by,
        first_line=first_line,
        gzip=gzip,
    )


def write_wide(
    profiles: DataFrame,
    path: str,
    titles: Mapping[str, str],
    terms: Sequence[str],
    by: Sequence[str],
    order: Sequence[str],
) -> None:
    """Write a wide CSV, expanding the ``counts`` map into one zero-filled column per term.

    Each line is built as a string from the row's sparse counts. Pivoting would give
    Spark thousands of columns to plan, some with names that differ only in case.
    """
    position_expr = f"int(array_position({string_array(terms)}, cell.key))"
    counts_expr = f"""aggregate(
        sort_array(transform(map_entries(counts), cell -> struct({position_expr} AS place, cell.value))),
        struct(0 AS place, '' AS text),
        (done, cell) -> struct(
            cell.place,
            concat(done.text, repeat(',0', cell.place - done.place - 1), ',', cell.value) AS text),
        done -> concat(done.text, repeat(',0', {len(terms)} - done.place)))"""
    line_expr = (
        f"concat(concat_ws(',', {', '.join(map(csv_field, titles))}), {counts_expr})"
    )
    write_lines(
        profiles,
        path,
        line_expr,
        by=by,
        order=order,
        first_line=format_header_line([*titles.values(), *terms]),
    )
