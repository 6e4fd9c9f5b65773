"""A versioned Parquet table with atomic commits, for jobs that may be interrupted at any time.

Each change is written to a new directory and becomes visible only when a small commit file
references that directory. Readers follow the commit log, so they never see partial writes, and data
files are immutable. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strandloom.runtime import files
from strandloom.sinks.tables import write_parquet

# Maximum number of upserts to merge on read before the table is compacted into a new full snapshot.
_MAX_UPSERTS = 16


@dataclass(frozen=True)
class Commit:
    """A commit log entry. ``key`` lists the upsert key columns, or is None for a full snapshot."""

    version: int
    folder: str
    schema: list[list[str]]
    key: list[str] | None


class VersionedTable:
    """A Parquet table backed by a commit log. Writing an already committed ``version`` is a no-op,
    so replaying a streaming batch is idempotent.

    Long-running writers should set ``kept_copies``. The instance then deletes data it wrote once that
    many newer full snapshots exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Sequence[str] = (),
        kept_copies: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._by = by
        self._kept_copies = kept_copies
        self._own_generations: list[list[files.OwnedFolder]] = []

    def _commit_names(self) -> list[str]:
        return files.list_visible_names(self._spark, f"{self._path}/commits")

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table has no commits."""
        names = self._commit_names()
        return int(names[-1].removesuffix(".json")) if names else -1

    def exists(self) -> bool:
        return self.version >= 0

    def _live_commits(self) -> list[Commit]:
        """Return the commits for the latest full snapshot and all subsequent upserts."""
        commits = []
        for name in reversed(self._commit_names()):
            commit_json = files.read_text(self._spark, f"{self._path}/commits/{name}")
            commits.insert(0, Commit(**json.loads(commit_json)))
            if commits[0].key is None:
                break
        return commits

    def _scan(self, commit: Commit) -> DataFrame:
        column_defs = [f"{name} {dtype}" for name, dtype in commit.schema]
        reader = self._spark.read.schema(
            ", ".join([*column_defs, "clears_key boolean"])
        )
        column_names = (name for name, _ in commit.schema)
        return reader.parquet(f"{self._path}/{commit.folder}").selectExpr(
            *column_names, "clears_key", f"{commit.version}L AS written_in"
        )

    def read(self) -> DataFrame:
        """Read the table as of its latest commit. Later commits do not affect the returned DataFrame."""
        commits = self._live_commits()
        if not commits:
            raise FileNotFoundError(f"no committed table at {self._path}")
        scans = [self._scan(commit) for commit in commits]
        rows = reduce(DataFrame.unionByName, scans)
        if len(commits) > 1:
            key_cols = commits[-1].key
            latest_tombstones = (
                reduce(DataFrame.unionByName, scans[1:])
                .filter("clears_key")
                .groupBy(*key_cols)
                .max("written_in")
                .toDF(*key_cols, "cleared_in")
            )
            rows = (
                rows.filter("clears_key IS NULL")
                .join(latest_tombstones, key_cols, "left")
                .filter("cleared_in IS NULL OR written_in = cleared_in")
            )
        return rows.selectExpr(*(name for name, _ in commits[0].schema))

    def _commit(
        self, rows: DataFrame, keys: DataFrame | None, version: int | None
    ) -> None:
        latest_version = self.version
        if version is None:
            version = latest_version + 1
        if version <= latest_version:
            return
        key_cols = None if keys is None else keys.columns
        folder = files.OwnedFolder(self._spark, self._path, f"v{version}")
        commit = Commit(version, folder.name, rows.dtypes, key_cols)
        if keys is not None:
            tombstones = keys.selectExpr("*", "true AS clears_key")
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        write_parquet(rows, folder.path, self._by)
        commit_file = f"{self._path}/commits/{version:012d}.json"
        files.write_text(self._spark, commit_file, json.dumps(asdict(commit)))
        if self._kept_copies:
            self._free_superseded(folder, is_full_copy=key_cols is None)

    def _free_superseded(
        self, latest_folder: files.OwnedFolder, is_full_copy: bool
    ) -> None:
        if is_full_copy or not self._own_generations:
            self._own_generations.append([])
        self._own_generations[-1].append(latest_folder)
        if len(self._own_generations) > self._kept_copies:
            for folder in self._own_generations.pop(0):
                folder.remove()

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, None, version)

    def upsert(
        self, rows: DataFrame, keys: DataFrame, version: int | None = None
    ) -> None:
        """Atomically delete existing rows that match ``keys`` and insert ``rows``.

        Every new row's key must be in ``keys``. A key with no new rows is treated as a delete.
        """
        commits = self._live_commits()
        if not commits:
            self.replace(rows, version)
        elif len(commits) > _MAX_UPSERTS or commits[-1].key not in (None, keys.columns):
            unchanged_rows = self.read().join(keys, keys.columns, "left_anti")
            self.replace(rows.unionByName(unchanged_rows), version)
        else:
            self._commit(rows, keys, version)
