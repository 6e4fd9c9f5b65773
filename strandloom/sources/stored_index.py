"""Persistent index of the reference databases, built from append-only segments.

A segment is an immutable set of references that were added together. Its tables are stored under
``<table>/segment=<name>/db_name=<database>``. A segment is committed once a manifest under ``segments/``
names it, so readers ignore partial output from interrupted runs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strandloom import schemas
from strandloom.functions.sql import exprs, string_array
from strandloom.runtime import files
from strandloom.runtime.buckets import BucketedFolder
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.parallel import run_concurrently

# A k-mer with more sites than this in its database is masked.
MAX_OCCURRENCES = 50


@dataclass(frozen=True)
class StoredIndex:
    """A snapshot of the committed ``segments`` under ``path``, optionally restricted to ``databases``."""

    spark: SparkSession
    path: str
    segments: tuple[str, ...] = ()
    buckets: int | None = None
    databases: tuple[str, ...] | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> StoredIndex:
        """Load the current snapshot. A missing folder yields an index with no segments."""
        names = files.list_visible_names(spark, f"{path}/segments")
        manifests = [
            json.loads(files.read_text(spark, f"{path}/segments/{name}"))
            for name in names
        ]
        return cls(
            spark,
            path,
            tuple(m["name"] for m in manifests),
            manifests[0]["buckets"] if manifests else None,
        )

    def _site_folder(self, buckets: int) -> BucketedFolder:
        return BucketedFolder(
            self.spark, f"{self.path}/sites", ("segment", "db_name"), "packed", buckets
        )

    def table(self, name: str) -> DataFrame:
        """Read one of ``schemas.INDEX_TABLES``. ``sites`` is bucketed by ``packed``."""
        schema = f"{schemas.INDEX_TABLES[name]}, segment string"
        if name == "sites":
            df = self._site_folder(self.buckets).read(schema)
        else:
            df = self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        for column, values in (("segment", self.segments), ("db_name", self.databases)):
            if values is not None:
                df = df.filter(f"array_contains({string_array(values)}, {column})")
        return df.drop("segment")

    def current_sites(self) -> DataFrame:
        """Return the sites with ``occurrences`` and ``masked`` updated from later segments' deltas."""
        sites = self.table("sites")
        join_keys = ["db_name", "packed"]
        if len(self.segments) == 1:
            return sites
        latest_counts = (
            self.table("deltas")
            .groupBy(join_keys)
            .agg(*exprs("max(earlier + added) AS latest"))
        )
        return (
            sites.join(
                apply_join_hint(latest_counts, self.table("deltas").count()),
                join_keys,
                "left",
            )
            .withColumn("occurrences", *exprs("coalesce(latest, occurrences)"))
            .withColumn("masked", *exprs(f"occurrences > {MAX_OCCURRENCES}"))
            .select(sites.columns)
        )

    def add_segment(self, tables: Mapping[str, DataFrame], buckets: int) -> StoredIndex:
        """Write and commit ``tables`` as a new segment. The first segment fixes the number of ``buckets``."""
        segment_name, buckets = files.unique_name("added"), self.buckets or buckets

        def write_table(table: str) -> None:
            if table == "sites":
                self._site_folder(buckets).write(tables[table], segment_name)
            else:
                writer = (
                    tables[table]
                    .write.options(**files.LARGE_ROWS)
                    .partitionBy("db_name")
                )
                writer.parquet(f"{self.path}/{table}/segment={segment_name}")

        run_concurrently(
            self.spark, *(partial(write_table, table) for table in schemas.INDEX_TABLES)
        )
        manifest = json.dumps({"name": segment_name, "buckets": buckets})
        files.write_text(
            self.spark, f"{self.path}/segments/{len(self.segments):06d}", manifest
        )
        return replace(self, segments=(*self.segments, segment_name), buckets=buckets)


def select_index_databases(
    index: StoredIndex | None, *databases: str
) -> StoredIndex | None:
    """Restrict the index to the given databases, or return None if there is no index."""
    return index and replace(index, databases=databases)
