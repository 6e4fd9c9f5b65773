"""Top-N selection and row numbering per group, with support for heavily skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.sql import exprs
from strandloom.runtime.limits import TASK_ROWS, apply_join_hint
from strandloom.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_count,
    materialize_with_weight,
)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: str, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group in SQL ``order``, numbered from 1 in ``output_col``.

    Spark also applies the limit before the shuffle, so a large group is never sent in full to one task.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order})"
    return df.selectExpr("*", f"{rank} AS {output_col}").filter(f"{output_col} <= {n}")


def first_row_per_group(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group in SQL ``order``."""
    return top_n_per_group(df, by, order, 1, "place").drop("place")


def number_chunked_rows(
    df: DataFrame, by: Sequence[str], chunk_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in scan order.

    ``chunk_cols`` identify and order the chunks, each a contiguous run of a group's rows within a
    task. The window sums only the chunk sizes, so it does not shuffle the rows themselves.
    """
    materialized = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS serial")
    )
    preceding_rows = f"sum(size) OVER (PARTITION BY {', '.join(by)} ORDER BY {', '.join(chunk_cols)}) - size"
    offsets = (
        materialized.groupBy(*by, *chunk_cols)
        .agg(*exprs("count(*) AS size", "min(serial) AS first_serial"))
        .selectExpr(*by, *chunk_cols, f"{preceding_rows} - first_serial + 1 AS shift")
    )
    with_offsets = materialized.join(
        apply_join_hint(*materialize_with_weight(offsets)), [*by, *chunk_cols]
    )
    return with_offsets.selectExpr(*df.columns, f"serial + shift AS {output_col}")


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a bigint ``row_number`` per group, distributing the sort of large groups across tasks."""
    materialized, row_count = materialize_with_count(df)
    if row_count <= TASK_ROWS.of(df):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return materialized.withColumn(output_col, rank.cast("bigint"))
    range_partitioned = (
        materialized.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .selectExpr("*", "spark_partition_id() AS key_range")
    )
    numbered = number_chunked_rows(
        range_partitioned, by, ["key_range"], output_col
    ).drop("key_range")
    drop_scratch_tables(materialized)
    return numbered


def build_sample_pairs(samples: DataFrame) -> DataFrame:
    """Build all unordered pairs of distinct samples from one row per sample.

    ``sample_a`` sorts before ``sample_b``; other columns appear twice, as ``*_a`` and ``*_b``.
    """
    numbered = number_rows(
        samples.selectExpr("*", "0 AS study"), ["study"], ["sample_name"], "n"
    )
    value_cols = [name for name in samples.columns if name != "sample_name"]

    def alias_columns(suffix: str) -> list[str]:
        return [
            f"sample_name AS sample_{suffix}",
            *(f"{c} AS {c}_{suffix}" for c in value_cols),
        ]

    right = numbered.filter("n > 1").selectExpr(
        *alias_columns("b"), "explode(sequence(1, n - 1)) AS n"
    )
    return numbered.selectExpr(*alias_columns("a"), "n").join(right, "n").drop("n")
