"""Write a job's outputs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from strandloom.runtime.parallel import run_concurrently
from strandloom.runtime.scratch import resolve_output_folder

# Maps each output's directory name to a function that writes the output to a given path.
Outputs = dict[str, Callable[[str], None]]


def write_outputs(spark: SparkSession, out_dir: str | None, outputs: Outputs) -> str:
    """Write each output to a subdirectory of ``out_dir`` (default: a new directory) and return the base path."""
    base_dir = resolve_output_folder(spark, out_dir)
    run_concurrently(
        spark,
        *(partial(write, f"{base_dir}/{name}") for name, write in outputs.items()),
    )
    return base_dir
