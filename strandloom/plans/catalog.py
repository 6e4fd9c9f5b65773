"""Registry of jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from strandloom.plans import (
    alignment_jobs,
    assembly_jobs,
    bin_jobs,
    gene_jobs,
    learning_jobs,
    project_jobs,
    read_jobs,
    resistance_jobs,
    taxon_jobs,
)

_MODULES = (
    project_jobs,
    read_jobs,
    assembly_jobs,
    alignment_jobs,
    gene_jobs,
    taxon_jobs,
    bin_jobs,
    resistance_jobs,
    learning_jobs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
