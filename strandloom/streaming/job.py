"""Base class for streaming jobs, providing the file source, checkpointing and micro-batch handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strandloom.runtime.scratch import drop_scratch_tables, materialize
from strandloom.sinks.versioned import VersionedTable

# Deduplication state would outgrow the heap, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Number of full result snapshots that stay readable after newer ones have been committed.
_RETAINED_VERSIONS = 8


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so restoring them is safe."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StreamingJob(ABC):
    """A job that streams files with ``schema`` from ``inbox`` and stores state and results in ``folder``."""

    schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", kept_copies=_RETAINED_VERSIONS
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing evaluates the batch exactly once and also commits its operators' state.
        materialized_df = materialize(batch_df)
        try:
            self.store(materialized_df, batch_id)
        finally:
            drop_scratch_tables(materialized_df)

    def start(
        self,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process the available input and stop, or keep running given a ``trigger_interval`` like "1 minute".

        ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
        """
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.transform(reader.parquet(self.inbox))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with _override_session_settings(self.spark, settings):
            return writer.start()
