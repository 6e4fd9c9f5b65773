"""Scratch tables for reusing intermediate results and checkpointing loop iterations.

They are Parquet tables under ``spark.checkpoint.dir``. A materialized table survives executor loss,
truncates lineage, allows column pruning in later scans, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import weakref
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strandloom.runtime.files import (
    COMPACT,
    NO_CHECKSUM_FILES,
    OwnedFolder,
    on_one_machine,
    require_shared_folder,
    unique_name,
)
from strandloom.runtime.limits import row_weight_sql

_lock = threading.Lock()
_folders: weakref.WeakKeyDictionary[DataFrame, OwnedFolder] = (
    weakref.WeakKeyDictionary()
)
_validated_folders: weakref.WeakKeyDictionary[SparkContext, str] = (
    weakref.WeakKeyDictionary()
)
_scope_folders: ContextVar[list[OwnedFolder]] = ContextVar("scratch_scope")
_scope_cleanups: ContextVar[ExitStack] = ContextVar("scope_releases")
_Arguments = ParamSpec("_Arguments")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    with _lock:
        if configured_dir:
            if _validated_folders.get(sc) != configured_dir:
                require_shared_folder(spark, configured_dir)
                _validated_folders[sc] = configured_dir
            return configured_dir
        if sc.getCheckpointDir() is None:
            if not on_one_machine(spark):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="strandloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/{unique_name('results')}"


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. ``options`` are passed to the writer."""
    spark = df.sparkSession
    folder = OwnedFolder(spark, get_shared_folder(spark), "scratch")
    _scope_folders.get([]).append(folder)
    df.write.options(**NO_CHECKSUM_FILES, **COMPACT, **(options or {})).parquet(
        folder.path
    )
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _folders[materialized_df] = folder
    return materialized_df


def materialize_with_count(
    df: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the value of ``agg_expr`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr(f"{agg_expr} AS total"))
    )
    return materialized_df, observation.get["total"] or 0


def materialize_with_weight(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the weight used to decide whether to broadcast the table."""
    return materialize_with_count(df, row_weight_sql(df))


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        folder = _folders.pop(table, None)
        if folder is not None:
            folder.remove()


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run ``callback`` when the current :func:`scratch_scope` exits. This is a no-op outside a scope."""
    _scope_cleanups.get(ExitStack()).callback(callback)


@contextmanager
def scratch_scope() -> Iterator[list[OwnedFolder]]:
    """Delete the scratch tables created inside the block on exit.

    Write or collect results inside the block: DataFrames built there may read those tables.
    """
    folders: list[OwnedFolder] = []
    with ExitStack() as cleanups:
        cleanups.callback(_scope_folders.reset, _scope_folders.set(folders))
        cleanups.callback(_scope_cleanups.reset, _scope_cleanups.set(cleanups))
        try:
            yield folders
        finally:
            for folder in folders:
                folder.remove()


def frees_scratch(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a job to delete its scratch tables on return, except those its result depends on."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        outer_folders = _scope_folders.get([])
        with scratch_scope() as folders:
            result = job(*args, **kwargs)
            referenced_names = (
                {file.split("/")[-2] for file in result.inputFiles()}
                if folders
                else set()
            )
            outer_folders += (
                folder for folder in folders if folder.name in referenced_names
            )
            folders[:] = (
                folder for folder in folders if folder.name not in referenced_names
            )
        return result

    return wrapper
