"""Sequence lookups against a sharded index whose shards are stored ready to query.

Each shard is one row of packed arrays, so lookups never regroup or re-sort it. A small index is
broadcast, which avoids any shuffle. For a large index, each task batches a few million characters into a
*block* and sends each shard one packed request for the whole block. A second shuffle groups the replies
with the block's key columns. The row count therefore scales with blocks times shards, and no part of the
index passes through the driver.

To handle skew, a hot shard is replicated across as many *lanes* (salt buckets) as its request volume
requires, so a single sequence or repeat can make up any fraction of the input.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strandloom.functions.blobs import (
    Arrays,
    concat_columns,
    pack_arrays,
    unpack_arrays,
)
from strandloom.functions.letters import (
    SLICE_CHARS,
    SequenceBuffer,
    flat_map_sequences,
    slice_batch,
)
from strandloom.functions.lookups import BloomFilteredTable
from strandloom.functions.sql import exprs
from strandloom.runtime.files import LARGE_ROWS
from strandloom.runtime.limits import BROADCAST_ROWS, TASK_BASES, apply_join_hint
from strandloom.runtime.parallel import repartition_finely, share
from strandloom.runtime.scratch import materialize, materialize_with_count

# Sentinel shard IDs for results that need no index lookup, and for a block's key columns.
NO_SHARD, _KEYS = -1, -2
# Lane counts are estimated from a 1-in-N sample of the sequences. Sampling does not affect results.
_SAMPLING = 32
# Request bytes per lane, as a multiple of ``taskBases``.
_LANE_BYTES = 16
_PLACE = ["shard", "part", "lane"]

# The (database name, table) pairs that a task queries together.
Tables = Sequence[tuple[str, BloomFilteredTable]]


class Lookup(ABC):
    """Executor-side lookup logic for one type of index.

    Results are integer columns: the sequence index, followed by ``fields``.
    """

    fields: Sequence[str]
    # Clustering columns: sequences with equal values need the same shards and are batched together.
    alike: Sequence[str] = ()

    def load(self, rows: Iterable[dict]) -> Tables:
        """Load one shard's tables from its shuffled rows."""
        return list(map(_load, rows))

    @abstractmethod
    def probe(self, tables: Tables, letters: SequenceBuffer) -> Iterator[Arrays]:
        """Look up complete sequences in the full index, yielding partial results."""

    @abstractmethod
    def ask(self, block: pa.RecordBatch, shards: int) -> Iterator[tuple[int, Arrays]]:
        """Yield ``(shard, request)`` pairs for the shards that a block of sequences needs."""

    @abstractmethod
    def answer(self, tables: Tables, request: Arrays) -> Iterator[Arrays]:
        """Run a request against one shard, yielding partial results."""

    @abstractmethod
    def merge(self, *results: np.ndarray) -> Arrays:
        """Aggregate results into fewer rows. Called repeatedly as more results arrive."""

    def wanted(self, *results: np.ndarray) -> np.ndarray:
        """Return a mask of the rows to output, given the merged results for complete sequences."""
        return np.ones(len(results[0]), bool)


def compute_shard_count(entries: int, max_per_shard: int) -> int:
    """Return a power-of-two shard count, so a smaller index's shard maps to whole shards of a larger one."""
    return 1 << max(ceil(entries / max_per_shard) - 1, 0).bit_length()


def build_shard_row(
    group: pa.Table | pa.RecordBatch, shards: int, entries: int, arrays: Arrays
) -> pa.RecordBatch:
    """Build a ``schemas.INDEX_SHARDS`` row for a group's ``db_name``, ``shard`` and ``part``."""
    shard_key = {
        name: [group[name][0].as_py()] for name in ("db_name", "shard", "part")
    }
    return pa.record_batch(
        {
            **shard_key,
            "shards": [shards],
            "entries": [entries],
            "data": [pack_arrays(arrays)],
        }
    )


def find_in_slices(
    block: pa.RecordBatch, find: Callable[[SequenceBuffer], Arrays]
) -> list[np.ndarray]:
    """Apply ``find`` to a block slice by slice. The first output column indexes the block's sequences."""
    results, row_offset = [], 0
    for chunk in slice_batch(block):
        seq_indices, *values = find(SequenceBuffer(chunk["seq"]))
        results.append([(seq_indices + row_offset).astype(np.int32), *values])
        row_offset += len(chunk)
    return concat_columns(results)


def blocks(batches: Iterator[pa.RecordBatch], letters: int) -> Iterator[pa.RecordBatch]:
    """Rebatch the input into blocks of about ``letters`` sequence characters, without splitting rows."""
    buffer, buffered_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
        buffer.append(chunk)
        buffered_bytes += chunk["seq"].nbytes
        if buffered_bytes >= letters:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _merge_partial_results(
    lookup: Lookup, partial_results: Iterator[Arrays]
) -> list[np.ndarray]:
    """Merge partial results incrementally, keeping memory use close to the size of the output."""
    buffer = [[np.zeros(0, np.int64)] * (1 + len(lookup.fields))]
    pending_rows = 0
    for partial_result in partial_results:
        buffer.append(partial_result)
        pending_rows += len(partial_result[0])
        if pending_rows > len(buffer[0][0]):
            buffer = [lookup.merge(*concat_columns(buffer))]
            pending_rows = 0
    merged = lookup.merge(*concat_columns(buffer)) if pending_rows else buffer[0]
    return [column.astype(np.int64, copy=False) for column in merged]


def _finalize_results(
    lookup: Lookup, partial_results: Iterator[Arrays]
) -> list[np.ndarray]:
    merged = _merge_partial_results(lookup, partial_results)
    selected = np.flatnonzero(lookup.wanted(*merged))
    order = selected[np.argsort(merged[0][selected], kind="stable")]
    return [column[order] for column in merged]


def _load(row: dict) -> tuple[str, BloomFilteredTable]:
    return row["db_name"], BloomFilteredTable(*unpack_arrays(row["data"]))


def _build_message(shard: int, block: int, data: bytes) -> pa.RecordBatch:
    return pa.record_batch({"shard": [shard], "block": [block], "data": [data]})


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over large rows one at a time to avoid copying the whole batch."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _pack_reply(owners: np.ndarray, *values: np.ndarray) -> bytes:
    """Serialize results sorted by sequence index (``owners``), delta-encoding the indices."""
    order = np.argsort(owners, kind="stable")
    return pack_arrays(
        [np.diff(owners[order], prepend=0), *(column[order] for column in values)]
    )


def _unpack_reply(data: bytes) -> Arrays:
    deltas, *values = unpack_arrays(data)
    return [np.cumsum(deltas), *values]


def _requests(sequences: DataFrame, lookup: Lookup, shards: int) -> DataFrame:
    block_size = TASK_BASES.of(sequences) // 2

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for block_id, block in enumerate(
            blocks(batches, block_size), TaskContext.get().partitionId() << 32
        ):
            keys = block.drop_columns("seq")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, keys.schema, options=write_options) as stream:
                stream.write_batch(keys)
            yield _build_message(_KEYS, block_id, sink.getvalue().to_pybytes())
            for shard, request in lookup.ask(block, shards):
                yield _build_message(shard, block_id, pack_arrays(request))

    # Sort deterministically so a retried task assigns the same sequence indices regardless of input order.
    sorted_sequences = sequences.sortWithinPartitions(
        *lookup.alike, *exprs(f"xxhash64({', '.join(sequences.columns)})")
    )
    return sorted_sequences.mapInArrow(
        build_requests, "shard bigint, block bigint, data binary"
    )


def _replies(messages: DataFrame, lookup: Lookup) -> DataFrame:
    """Process each lane by loading its shard's tables, which sort first, then streaming its requests."""

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard, *_), lane_rows in groupby(_iter_rows(batches), itemgetter(*_PLACE)):
            tables = []
            for is_index, rows in groupby(lane_rows, lambda row: row["block"] is None):
                if is_index:
                    tables = lookup.load(rows)
                elif shard < 0:
                    yield from (
                        _build_message(shard, row["block"], row["data"]) for row in rows
                    )
                else:
                    for row in rows:
                        results = _merge_partial_results(
                            lookup, lookup.answer(tables, unpack_arrays(row["data"]))
                        )
                        if len(results[0]):
                            yield _build_message(
                                shard, row["block"], _pack_reply(*results)
                            )

    partitioned = repartition_finely(messages, _PLACE).sortWithinPartitions(
        *_PLACE, "block"
    )
    return partitioned.mapInArrow(
        process_requests, "shard bigint, block bigint, data binary"
    )


class ShardedIndex:
    """An index backed by ``tables``, a DataFrame with the ``schemas.INDEX_SHARDS`` schema.

    If the tables are not materialized yet, pass ``size``, an upper bound on their entry count. One task
    queries all tables with the same shard and ``part``, and a shard's requests fan out to all its parts.
    """

    def __init__(self, tables: DataFrame, size: int | None = None):
        num_entries = (
            (tables.selectExpr("sum(entries)").first()[0] or 0)
            if size is None
            else size
        )
        self._whole = None
        if num_entries <= BROADCAST_ROWS.of(tables):
            self._whole = share(
                tables.sparkSession, list(map(_load, tables.toArrow().to_pylist()))
            )
            return
        materialized = tables if size is None else materialize(tables, LARGE_ROWS)
        self._shards = materialized.selectExpr("max(shards)").first()[0] or 1
        shard_expr = f"explode(sequence(shard, {self._shards - 1}, shards)) AS shard"
        self._tables = materialized.selectExpr(shard_expr, "part", "db_name", "data")
        self._parts = self._tables.groupBy("shard").agg(
            *exprs("max(part) + 1 AS parts")
        )

    @classmethod
    def unbuilt(
        cls, shard_data: DataFrame, shards: DataFrame, count: int
    ) -> ShardedIndex:
        """Create an unmaterialized index whose lookup builds each ``shard`` from ``data`` in ``shard_data``.

        ``shards`` lists every shard, and ``count`` is the number of shards.
        """
        index = cls.__new__(cls)
        index._whole, index._shards = None, max(count, 1)
        index._tables = shard_data.selectExpr("shard", "0L AS part", "data")
        index._parts = shards.selectExpr("shard", "1L AS parts")
        return index

    def look_up(
        self, sequences: DataFrame, lookup: Lookup, slice_chars: int = SLICE_CHARS
    ) -> DataFrame:
        """Replace each ``seq`` with one row per lookup result, preserving the other columns.

        A small index is probed about ``slice_chars`` characters at a time. A large one scans the input twice.
        """
        if (broadcast_tables := self._whole) is None:
            return self._exchange(sequences, lookup)

        def probe_index(letters: SequenceBuffer):
            seq_indices, *values = _finalize_results(
                lookup, lookup.probe(broadcast_tables.value, letters)
            )
            return np.bincount(seq_indices, minlength=len(letters)), values

        return flat_map_sequences(
            sequences, dict.fromkeys(lookup.fields, "bigint"), probe_index, slice_chars
        )

    def _plan(self, sequences: DataFrame, lookup: Lookup) -> DataFrame:
        """Compute the number of ``parts`` and ``lanes`` for each shard that has tables."""
        sampled_requests = _requests(
            sequences.sample(fraction=1 / _SAMPLING, seed=0), lookup, self._shards
        )
        demand_expr = f"ceil({_SAMPLING} * sum(length(data)) / {_LANE_BYTES * TASK_BASES.of(sequences)}) AS demand"
        cores_per_shard = ceil(
            sequences.sparkSession.sparkContext.defaultParallelism / self._shards
        )
        shard_demand = self._parts.join(
            sampled_requests.groupBy("shard").agg(*exprs(demand_expr)), "shard", "left"
        )
        plan = shard_demand.selectExpr(
            "shard",
            "parts",
            f"greatest(demand, ceil({cores_per_shard} / parts)) AS lanes",
        )
        return apply_join_hint(*materialize_with_count(plan))

    def _exchange(self, sequences: DataFrame, lookup: Lookup) -> DataFrame:
        plan = self._plan(sequences, lookup)
        replicated_tables = self._tables.join(plan, "shard").selectExpr(
            *self._tables.columns, "explode(sequence(0, lanes - 1)) AS lane"
        )
        salted_requests = (
            _requests(sequences, lookup, self._shards)
            .join(plan, "shard", "left")
            .filter("shard < 0 OR parts IS NOT NULL")
            .selectExpr(
                "shard",
                "block",
                "data",
                "coalesce(pmod(xxhash64(block), lanes), block) AS lane",
                "explode(sequence(0, coalesce(parts, 1) - 1)) AS part",
            )
        )

        def merge_replies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys = []

            def iter_results() -> Iterator[Arrays]:
                for row in _iter_rows(batches):
                    if row["shard"] == _KEYS:
                        keys.append(pa.ipc.open_stream(row["data"]).read_next_batch())
                    else:
                        yield (
                            unpack_arrays if row["shard"] == NO_SHARD else _unpack_reply
                        )(row["data"])

            seq_indices, *values = _finalize_results(lookup, iter_results())
            result_keys = keys[0].take(seq_indices)
            yield pa.record_batch(
                [*result_keys.columns, *values],
                [*result_keys.schema.names, *lookup.fields],
            )

        key_fields = [
            f"{name} {dtype}" for name, dtype in sequences.dtypes if name != "seq"
        ]
        schema = ", ".join([*key_fields, *(f"{name} bigint" for name in lookup.fields)])
        replies = _replies(
            replicated_tables.unionByName(salted_requests, allowMissingColumns=True),
            lookup,
        )
        return replies.groupBy("block").applyInArrow(merge_replies, schema)
