"""Read CSV records in parallel, even when quoted fields contain newlines.

A task cannot know whether its split starts inside quotes, so it speculatively parses from both initial
states (Ge et al. 2019). The end states are summarized in one row per split, and scanning those rows in
order resolves each split's actual initial state. Only the summaries and multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.letters import as_lists
from strandloom.functions.sql import exprs
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.scratch import materialize, materialize_with_weight
from strandloom.sources.text import SPLIT_KEYS, group_batches_by_split

# Matches a line with balanced quotes. A quote in the middle of an unquoted field is treated as a literal.
_BALANCED_QUOTES_PATTERN = r"""r'\A(?:(?<![^,"])"[^"]*+"|(?<=[^,"])"++|[^"]++)*+\z'"""
_SPLIT_SCHEMA = "file_path string, split_start bigint"
_LINE_STATE_SCHEMA = f"{_SPLIT_SCHEMA}, value string, place bigint, inside array<bigint>, opened array<bigint>"
_SPLIT_STATE_SCHEMA = f"{_SPLIT_SCHEMA}, true_case bigint, earlier bigint, carried bigint, unclosed bigint"


def _track_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each line's position in its split (``place``) and its quote state for both initial states.

    For each initial state, ``inside`` indicates whether the line ends inside quotes, and ``opened`` is the
    position of its record's first line, or 0 if the record starts in an earlier split.
    """
    for _, split_batches in group_batches_by_split(batches):
        in_quotes = np.array([[0], [1]])
        record_starts = np.zeros((2, 1), int)
        offset = 0
        for batch in split_batches:
            from_outside, from_inside = (
                batch[name].to_numpy() for name in ("from_outside", "from_inside")
            )
            line_idx = np.arange(len(batch))
            toggle_counts = np.cumsum(from_outside > from_inside)
            last_reset_idx = np.maximum.accumulate(
                np.where(from_outside == from_inside, line_idx, -1)
            )
            base_state = np.where(
                last_reset_idx >= 0,
                (from_outside - toggle_counts)[last_reset_idx],
                in_quotes[:, -1:],
            )
            in_quotes = np.hstack([in_quotes[:, -1:], (base_state + toggle_counts) % 2])
            record_starts = np.maximum.accumulate(
                np.where(
                    in_quotes[:, :-1], record_starts[:, -1:], offset + line_idx + 1
                ),
                axis=1,
            )
            state_cols = {
                "inside": as_lists(in_quotes[:, 1:].T),
                "opened": as_lists(record_starts.T),
            }
            passthrough_cols = {name: batch[name] for name in (*SPLIT_KEYS, "value")}
            yield pa.record_batch(
                {**passthrough_cols, "place": offset + line_idx + 1, **state_cols}
            )
            offset += len(batch)


def _resolve_split_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each split's initial quote state (``true_case``) from the last lines of preceding splits.

    ``earlier`` is the number of preceding lines, and ``carried`` is the starting line number of the record
    carried over from earlier splits. ``unclosed`` is the starting line number of the file's last record if
    it has an unterminated quote, or 0 otherwise.
    """
    summaries = (row for batch in batches for row in batch.to_pylist())
    for _, splits in groupby(summaries, itemgetter("file_path")):
        rows, state, offset, record_start = [], 0, 0, 0
        for split in splits:
            last_line = split.pop("last")
            rows.append(
                {
                    **split,
                    "true_case": state,
                    "earlier": offset,
                    "carried": record_start,
                }
            )
            record_start = (
                offset + last_line["opened"][state]
                if last_line["opened"][state]
                else record_start
            )
            state, offset = last_line["inside"][state], offset + last_line["place"]
        yield pa.RecordBatch.from_pylist(
            [{**row, "unclosed": record_start * state} for row in rows]
        )


def assemble_csv_records(
    lines: DataFrame, quoting_condition: str = "true"
) -> DataFrame:
    r"""Assemble lines split on \n into CSV records with ``file_path``, ``value`` and the starting ``line_no``.

    Where the SQL predicate ``quoting_condition`` is false, each line is a separate record. The same applies
    to all lines from an unterminated quote onward.
    """
    has_quotes_expr = f"""({quoting_condition}) AND contains(value, '"')"""
    transitions = lines.selectExpr(
        *SPLIT_KEYS,
        "value",
        f"int({has_quotes_expr} AND value NOT RLIKE {_BALANCED_QUOTES_PATTERN}) AS from_outside",
        f"""int(NOT ({has_quotes_expr}) OR ('"' || value) NOT RLIKE {_BALANCED_QUOTES_PATTERN}) AS from_inside""",
    )
    line_states = materialize(
        transitions.mapInArrow(_track_quote_states, _LINE_STATE_SCHEMA)
    )
    split_states = (
        line_states.groupBy(SPLIT_KEYS)
        .agg(*exprs("max((place, inside, opened)) AS last"))
        .repartition("file_path")
        .sortWithinPartitions(SPLIT_KEYS)
        .mapInArrow(_resolve_split_states, _SPLIT_STATE_SCHEMA)
    )
    numbered_lines = line_states.join(
        apply_join_hint(*materialize_with_weight(split_states)), SPLIT_KEYS
    ).selectExpr(
        "file_path",
        "value",
        "earlier + place AS line_no",
        "if(opened[int(true_case)] > 0, earlier + opened[int(true_case)], carried) AS record_no",
        "record_no = unclosed OR record_no = line_no AND inside[int(true_case)] = 0 AS is_whole",
    )
    multiline_records = (
        numbered_lines.filter("NOT is_whole")
        .groupBy("file_path", "record_no")
        .agg(
            *exprs(
                r"array_join(sort_array(collect_list((line_no, value))).value, '\n')"
            )
        )
    )
    records = (
        numbered_lines.filter("is_whole")
        .select("file_path", "line_no", "value")
        .union(multiline_records)
    )
    return records.selectExpr(
        "file_path", r"trim(TRAILING '\r' FROM value) AS value", "line_no"
    )
