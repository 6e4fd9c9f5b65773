"""Helpers for corpus tables, document keys and scratch tables.

A *document* is a distinct pair of ``doc_id`` and ``text``, either of which may be null. Rows with the
same pair count as one document and share its result. Operators select the columns they need and pass
the rest through in a struct, so input column names cannot collide with internal ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.scratch import materialize, materialize_with_count

DOC_KEY_EXPR = "named_struct('id', CAST(doc_id AS bigint), 'digest', xxhash64(CAST(text AS string))) AS doc"
DOC_TYPE = "struct<id: bigint, digest: bigint>"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the document key ``doc``, which sorts by id."""
    return docs.selectExpr(DOC_KEY_EXPR, "CAST(text AS string) AS text")


def wrap_rows(df: DataFrame, *derived_exprs: str) -> DataFrame:
    """Nest all input columns in the struct ``original`` and select ``derived_exprs`` alongside it."""
    return df.selectExpr("struct(*) AS original", *derived_exprs)


def unwrap_rows(
    df: DataFrame, result_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Undo :func:`wrap_rows` and add result columns, overwriting existing columns with the same name."""
    original = F.col("original")
    for name, expression in (result_exprs or {}).items():
        original = original.withField(name, F.expr(expression))
    return df.select(original.alias("original")).select("original.*")


def exclude_documents(
    docs: DataFrame, report: DataFrame, once: bool = False
) -> DataFrame:
    """Anti-join ``docs`` with ``report`` on the document key. If ``once`` is set, also deduplicate by that key."""
    excluded_keys = report.selectExpr(
        "named_struct('id', doc_id, 'digest', text_digest) AS doc"
    )
    # Matching the key types exactly lets the deduplication reuse the join's partitioning.
    keyed = wrap_rows(docs, DOC_KEY_EXPR).withColumn("doc", F.col("doc").cast(DOC_TYPE))
    remaining = keyed.join(excluded_keys.hint("shuffle_hash"), "doc", "left_anti")
    return unwrap_rows(remaining.dropDuplicates(["doc"]) if once else remaining)


def as_report(df: DataFrame, *columns: str) -> DataFrame:
    """Project results keyed by ``doc`` to the public schema: ``doc_id``, the given columns, ``text_digest``."""
    return df.selectExpr("doc.id AS doc_id", *columns, "doc.digest AS text_digest")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which are not needed once a table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and read it back."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def store_with_metric(
    df: DataFrame, metric_expr: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Like :func:`store`, but also return an aggregate metric collected during the write."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_with_count(df, metric_expr)


def deduplicate_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are identical. Unique rows need no shuffle.

    ``df`` is scanned multiple times.
    """
    dup_keys, count = store_with_metric(
        df.groupBy(key_cols).count().filter("count > 1").select(key_cols)
    )
    if not count:
        return df
    unique, duplicates = (
        df.join(apply_join_hint(dup_keys, count), key_cols, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(duplicates.dropDuplicates(key_cols))
