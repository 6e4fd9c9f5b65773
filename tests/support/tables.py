"""Utilities for building small test DataFrames and spying on an operator's helper calls."""

import pyarrow as pa

from strandloom.runtime.scratch import materialize


def table(spark, rows, columns):
    return materialize(
        spark.createDataFrame(pa.table(list(map(list, zip(*rows))), columns.split()))
    )


def spy_on(monkeypatch, module, function_name):
    """Wrap a module's function in a pass-through spy and return the list of recorded call arguments."""
    calls = []
    original = getattr(module, function_name)

    def record_call(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(module, function_name, record_call)
    return calls
