"""Shard records using a fixed number of virtual slots.

Each record hashes to one of thousands of slots, and a small, versioned map assigns each slot to a shard.
Rebalancing updates the map, so only records in reassigned slots have to move. Records are processed
entirely in Spark SQL; the map is computed from per-slot byte totals.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.functions.sql import exprs
from strandloom.llm.corpus import store, store_with_metric, unwrap_rows, wrap_rows
from strandloom.operators.ordering import number_chunked_rows
from strandloom.runtime import files
from strandloom.runtime.scratch import scratch_scope

# Record size in bytes: the text plus a 64-bit id.
_SIZE_EXPR = "coalesce(octet_length(CAST(text AS string)), 0) + 8L AS size"
_TEXT_GROUP_EXPR = "xxhash64(CAST(text AS string)) AS text_group"
_ID_EXPR = "CAST(doc_id AS bigint) AS id"


def _slot_expr(slots: int, split_groups: Sequence[int]) -> str:
    is_split = (
        f"text_group IN ({', '.join(map(str, split_groups))})"
        if split_groups
        else "false"
    )
    return (
        f"int(pmod(if({is_split}, xxhash64(id), text_group), {slots})) AS virtual_slot"
    )


@dataclass(frozen=True)
class SlotMap:
    """``owners`` maps slots to shards. ``split_groups`` holds hashes of texts too frequent for one shard."""

    version: int
    shards: int
    owners: tuple[int, ...]
    split_groups: tuple[int, ...] = ()

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``. Fails if another writer has already saved the same version."""
        files.write_text(
            spark, f"{map_dir}/{self.version:08d}.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version, or by default the latest (None if ``map_dir`` has no versions)."""
        filenames = (
            files.list_visible_names(spark, map_dir)
            if version is None
            else [f"{version:08d}.json"]
        )
        if not filenames:
            return None
        data = json.loads(files.read_text(spark, f"{map_dir}/{filenames[-1]}"))
        return cls(
            data["version"],
            data["shards"],
            tuple(data["owners"]),
            tuple(data["split_groups"]),
        )


def _slot_bytes(
    docs: DataFrame, slots: int, shards: int
) -> tuple[list[int], tuple[int, ...]]:
    """Return the bytes per slot and the text groups (fewer than ``shards``) above the mean shard size."""
    with scratch_scope():
        records_df, total_bytes = store_with_metric(
            docs.selectExpr(_ID_EXPR, _TEXT_GROUP_EXPR, _SIZE_EXPR), "sum(size)"
        )
        groups_df = records_df.groupBy("text_group").agg(*exprs("sum(size) AS size"))
        split_groups = tuple(
            sorted(
                row.text_group
                for row in groups_df.filter(f"size > {total_bytes // shards}").collect()
            )
        )
        bytes_by_slot = dict(
            records_df.groupBy(F.expr(_slot_expr(slots, split_groups)))
            .sum("size")
            .collect()
        )
    return [bytes_by_slot.get(slot, 0) for slot in range(slots)], split_groups


def _assign_free_slots(
    owners: list[int | None], sizes: Sequence[int], shards: int
) -> None:
    """Assign free slots to the least-loaded shard, largest first. Round-robin empty slots for future records."""
    loads = [[0, shard] for shard in range(shards)]
    for slot, owner in enumerate(owners):
        if owner is not None:
            loads[owner][0] += sizes[slot]
    heapq.heapify(loads)
    free_slots = (slot for slot, owner in enumerate(owners) if owner is None)
    for slot in sorted(free_slots, key=lambda slot: -sizes[slot]):
        load, least_loaded = loads[0]
        owners[slot] = least_loaded if sizes[slot] else slot % shards
        heapq.heapreplace(loads, [load + sizes[slot], least_loaded])


def _balance_shards(
    owners: list[int], sizes: Sequence[int], shards: int, tolerance: float
) -> None:
    """Move slots to the least-loaded shard until all are within ``tolerance`` of the mean or no move helps."""
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for size, slot in sorted((size, slot) for slot, size in enumerate(sizes) if size):
        shard_slots[owners[slot]].append((size, slot))
    loads = [sum(size for size, _ in slots) for slots in shard_slots]
    mean = sum(loads) / shards
    while max(max(loads) - mean, mean - min(loads)) > tolerance * mean:
        target = loads.index(min(loads))
        candidates = [
            shard
            for shard in range(shards)
            if shard_slots[shard]
            and shard_slots[shard][0][0] < loads[shard] - loads[target]
        ]
        if not candidates:
            return
        source = max(candidates, key=loads.__getitem__)
        ideal_size = min(loads[source] - mean, mean - loads[target])
        size, slot = shard_slots[source].pop(
            max(bisect_left(shard_slots[source], (ideal_size,)) - 1, 0)
        )
        insort(shard_slots[target], (size, slot))
        owners[slot] = target
        loads[source] -= size
        loads[target] += size


def rebalance(
    docs: DataFrame,
    map_dir: str,
    shards: int,
    slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Update the slot map in ``map_dir`` so that the shards of ``docs`` have roughly equal byte sizes.

    The first version fixes the number of ``slots``. Later calls reassign slots only if their shard was
    removed or a shard's relative deviation from the mean exceeds ``tolerance``. A new version is saved
    only if the map changed.

    Identical texts share a slot. A text whose duplicates exceed the mean shard size is distributed by
    ``doc_id`` instead. For empty input, free slots are assigned round-robin.
    """
    spark = docs.sparkSession
    current_map = SlotMap.load(spark, map_dir) or SlotMap(0, shards, (shards,) * slots)
    if not 0 < shards <= len(current_map.owners):
        raise ValueError(
            f"the number of shards must be from 1 to {len(current_map.owners)}"
        )
    sizes, split_groups = _slot_bytes(docs, len(current_map.owners), shards)
    owners = [owner if owner < shards else None for owner in current_map.owners]
    _assign_free_slots(owners, sizes, shards)
    _balance_shards(owners, sizes, shards, tolerance)
    updated_map = SlotMap(current_map.version, shards, tuple(owners), split_groups)
    if updated_map != current_map:
        updated_map = replace(updated_map, version=current_map.version + 1)
        updated_map.save(spark, map_dir)
    return updated_map


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``size``, ``virtual_slot`` and ``shard`` to every row, without a shuffle.

    These replace input columns of the same names. A null text has the same size as an empty one, null
    ids are hashed like any other, and duplicate rows are all kept and assigned to the same shard.
    """
    owners_expr = f"from_json('{json.dumps(slot_map.owners)}', 'array<int>')"
    slot_expr = _slot_expr(len(slot_map.owners), slot_map.split_groups)
    slotted_df = wrap_rows(docs, _ID_EXPR, _TEXT_GROUP_EXPR, _SIZE_EXPR).selectExpr(
        "*", slot_expr
    )
    output_columns = {
        "size": "size",
        "virtual_slot": "virtual_slot",
        "shard": f"{owners_expr}[virtual_slot]",
    }
    return unwrap_rows(slotted_df, output_columns)


def add_shard_positions(sharded_df: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``position`` within each shard, ordered by slot, ``doc_id`` and row hash.

    Duplicate rows get consecutive positions. Rows are evenly range-partitioned on the full sort key, so
    even a heavily skewed slot is spread across tasks.
    """
    sort_keys = ["shard", "virtual_slot", "id", "row_hash", "copy"]
    key_exprs = (
        _ID_EXPR,
        "xxhash64(to_json(struct(*))) AS row_hash",
        "monotonically_increasing_id() AS copy",
    )
    keyed_df = store(wrap_rows(sharded_df, "shard", "virtual_slot", *key_exprs))
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned_df = sorted_df.selectExpr(
        "original", "shard", "spark_partition_id() AS key_range"
    )
    numbered_df = number_chunked_rows(partitioned_df, ["shard"], ["key_range"], "place")
    return unwrap_rows(numbered_df, {"position": "place - 1"})


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write Parquet partitioned by shard. Files are sorted by slot to limit reads when moving a slot."""
    sharded_df = assign_shards(docs, slot_map).hint("rebalance", "shard")
    sharded_df.sortWithinPartitions(
        "shard", "virtual_slot", "doc_id"
    ).write.partitionBy("shard").parquet(path)
