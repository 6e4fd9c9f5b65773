"""Utilities for repartitioning, broadcasting lookup data and running actions concurrently."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from strandloom.runtime.scratch import register_cleanup

_SCAN_SPLIT_BYTES = 128 * 2**20
_SMALL_FILE_BYTES = 4 * 2**20


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-base processing.

    An input with at least one scan split or sizeable file per core is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size_bytes >= cores * _SCAN_SPLIT_BYTES:
        return df
    has_enough_files = (
        size_bytes >= cores * _SMALL_FILE_BYTES and len(df.inputFiles()) >= cores
    )
    return df if has_enough_files else df.repartition(cores)


def repartition_finely(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by key into at least four partitions per core to limit stragglers from expensive groups."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism), *by
    )


class _PickleByValue:
    """Wrapper that unpickles as its value. Broadcasts would otherwise pickle the value's class by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package. The caller must have checked or bounded its size.

    The broadcast is unpersisted when the scratch scope ends; executors refetch it if a later task needs it.
    """
    broadcast = spark.sparkContext.broadcast(_PickleByValue(value))

    def unpersist_broadcast() -> None:
        if broadcast._jbroadcast.isValid():
            broadcast.unpersist()

    register_cleanup(unpersist_broadcast)
    return broadcast


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
