"""Bucketed Parquet folders that avoid a shuffle when joined or grouped on the bucket key.

Spark tracks bucketing only in its catalog, so each folder is registered as an external table.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.sql import quoted
from strandloom.runtime import files

_catalog_lock = Lock()
# Writer options that enable delta encoding for sorted numbers and strings.
_SORTED_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet folder partitioned by ``partitions``, then bucketed and sorted by ``key``."""

    spark: SparkSession
    path: str
    partitions: tuple[str, ...]
    key: str
    buckets: int

    def write(self, df: DataFrame, partition_value: str) -> None:
        """Write ``df`` as a new top-level partition for ``partition_value``.

        Partition ``df`` by the key into a multiple of the bucket count, so each task writes one bucket.
        """
        folder = files.qualify_path(
            self.spark, f"{self.path}/{self.partitions[0]}={partition_value}"
        )
        if files.exists(self.spark, folder):
            raise FileExistsError(folder)
        table_name = files.unique_name("strandloom").replace("-", "_")
        (
            df.write.options(**_SORTED_WRITE_OPTIONS)
            .partitionBy(*self.partitions[1:])
            .bucketBy(self.buckets, self.key)
            .sortBy(self.key)
            .saveAsTable(table_name, format="parquet", path=folder)
        )
        self.spark.sql(f"DROP TABLE {table_name}")

    def read(self, schema: str) -> DataFrame:
        """Read the folder through a catalog table whose name is derived from its path."""
        location = files.qualify_path(self.spark, self.path)
        table_name = (
            f"strandloom_{sha256(location.encode()).hexdigest()[:16]}_{self.buckets}"
        )
        with _catalog_lock:
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet
                PARTITIONED BY ({", ".join(self.partitions)})
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS
                LOCATION {quoted(location)}"""
            )
            self.spark.catalog.recoverPartitions(table_name)
            return self.spark.table(table_name)
