"""Helpers for measuring an operator's data movement through its physical plans and scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

from strandloom.runtime import scratch


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_input_bytes(df):
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


def track_scratch_tables(monkeypatch):
    """Return a live dict keyed by the scratch tables created after this call and not yet discarded."""
    monkeypatch.setattr(scratch, "_folders", tables := {})
    return tables
