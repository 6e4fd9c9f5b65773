"""A project folder that checkpoints stages so that an interrupted run can resume.

``stages/<name>`` holds each stage's table, which is visible only once committed, and
``results/<name>`` holds the outputs for users and downstream tools, which appear only once complete.
Partial writes from an interrupted run are ignored and never deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strandloom.runtime import files
from strandloom.runtime.parallel import run_concurrently
from strandloom.runtime.scratch import scratch_scope
from strandloom.settings import DEFAULTS, Settings
from strandloom.sinks.outputs import Outputs, write_outputs
from strandloom.sinks.versioned import VersionedTable


class Project:
    """A single attempt of a resumable run in ``folder``.

    ``supplied`` maps stage names to precomputed DataFrames that override those stages, such as
    ``contigs`` from another assembler. ``reused`` records which stages were already complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        supplied: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.reused: dict[str, bool] = {}
        self._supplied = supplied or {}
        self.require_unchanged("settings", asdict(settings))

    def require_unchanged(self, name: str, value: object) -> None:
        """Record a value the stages depend on, or raise ``ValueError`` if it differs from the recorded one."""
        path = f"{self.folder}/{name}.json"
        serialized = json.dumps(value, indent=2, sort_keys=True)
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, serialized)
        elif files.read_text(self.spark, path) != serialized:
            raise ValueError(
                f"{self.folder} was started with other {name}; use a new folder"
            )

    def stage(
        self, name: str, build: Callable[[], DataFrame], by: Sequence[str] = ()
    ) -> DataFrame:
        """Return a stage's stored table, calling ``build`` only if the stage is not yet complete.

        Scratch tables created by ``build`` are released as soon as the stage is committed.
        """
        if name in self._supplied:
            return self._supplied[name]
        table = VersionedTable(self.spark, f"{self.folder}/stages/{name}", by)
        is_complete = table.exists()
        self.reused.setdefault(name, is_complete)
        if not is_complete:
            with scratch_scope():
                table.replace(build())
        return table.read()

    @staticmethod
    def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
        """Read a completed stage of the project in ``folder``."""
        return VersionedTable(spark, f"{folder}/stages/{name}").read()

    def stages(
        self, by: Sequence[str] = (), /, **builders: Callable[[], DataFrame]
    ) -> list[DataFrame]:
        """Run independent stages concurrently and return their tables."""
        stage_fns = (
            partial(self.stage, name, build, by) for name, build in builders.items()
        )
        return run_concurrently(self.spark, *stage_fns)

    def export(self, outputs: Outputs) -> None:
        """Write the outputs, skipping any that already exist."""
        idempotent_writers = {
            name: partial(files.write_once, self.spark, write=write)
            for name, write in outputs.items()
        }
        write_outputs(self.spark, f"{self.folder}/results", idempotent_writers)
