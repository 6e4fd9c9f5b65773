"""Test virtual-slot sharding: load balance, data movement on rebalance, and slot map versioning."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from strandloom.llm import queries
from strandloom.llm.sharding import (
    SlotMap,
    assign_shards,
    add_shard_positions,
    rebalance,
    write_shards,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_corpus,
    many_partitions,
    make_edge_case_rows,
    random_text,
    uses_python_udf,
)
from tests.support.compare import assert_same_rows


def compute_shard_loads(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def assert_contiguous_positions(rows, column):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalance_limits_data_movement_and_saves_only_on_change(spark, tmp_path):
    rng, map_dir = random.Random(1), str(tmp_path)
    texts = [random_text(rng, rng.randrange(60)) for _ in range(1_500)]
    docs = make_corpus(
        spark, list(enumerate(texts + texts[:500] + [random_text(rng, 30)] * 1_000))
    )
    assignments = {}
    for num_shards, version in ((8, 1), (8, 1), (9, 2), (7, 3)):
        slot_map = rebalance(docs, map_dir, num_shards)
        assignments[num_shards] = sorted(assign_shards(docs, slot_map).collect())
        loads = compute_shard_loads(assignments[num_shards])
        assert slot_map.version == version and slot_map == SlotMap.load(spark, map_dir)
        assert len(loads) == num_shards and max(loads.values()) <= 1.02 * min(
            loads.values()
        )
    moved = [
        new
        for old, new in zip(assignments[8], assignments[9])
        if old.shard != new.shard
    ]
    assert {row.shard for row in moved} == {8}
    assert all(
        old.shard == new.shard
        for old, new in zip(assignments[9], assignments[7])
        if old.shard < 7
    )
    assert all(
        original.shard == duplicate.shard
        for original, duplicate in zip(assignments[8], assignments[8][1_500:2_000])
    )
    with pytest.raises(FileExistsError):
        SlotMap.load(spark, map_dir, version=1).save(spark, map_dir)


def test_edge_case_rows_are_assigned_positions_and_written(spark, tmp_path):
    rows = make_edge_case_rows(0)
    docs = make_corpus(spark, rows).selectExpr("*", "'old' AS shard")
    slot_map = rebalance(docs, str(tmp_path / "map"), shards=3, slots=16)
    numbered_df = add_shard_positions(assign_shards(docs, slot_map))
    actual = numbered_df.collect()
    expected = [(doc_id, text, len((text or "").encode()) + 8) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.text, row.size) for row in actual], expected)
    assert_contiguous_positions(actual, "position")
    assert all(
        row[name] == "kept" for row in actual for name in CONFLICTING_COLUMNS
    ) and not uses_python_udf(numbered_df)
    write_shards(docs, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert_same_rows(written_df, [(row.doc_id, row.shard) for row in actual])


def test_empty_input_produces_balanced_slot_map(spark, tmp_path):
    docs = make_corpus(spark, [])
    slot_map = rebalance(docs, str(tmp_path), shards=4, slots=8)
    assert slot_map.owners == (0, 1, 2, 3) * 2
    assert add_shard_positions(assign_shards(docs, slot_map)).collect() == []


def test_query_balances_load_across_24_shards(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.shard_assignments(spark, data_dir).collect()
    expected = [(doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()]
    assert_same_rows([(row.doc_id, row.text_crc32) for row in actual], expected)
    assert_contiguous_positions(actual, "slot")
    assert sorted(compute_shard_loads(actual)) == list(range(24))
    assert max(compute_shard_loads(actual).values()) < 1.01 * min(
        compute_shard_loads(actual).values()
    )


def test_skewed_slot_is_numbered_across_multiple_tasks(spark):
    assigned_df = spark.range(3_000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id",
        "if(id % 10 < 9, 7, id % 30) AS virtual_slot",
        "virtual_slot % 3 AS shard",
    )
    with many_partitions(spark, 8):
        numbered_df = add_shard_positions(assigned_df)
        rows = sorted(numbered_df.collect(), key=lambda row: (row.shard, row.position))
    expected = sorted(
        assigned_df.collect(),
        key=lambda row: (row.shard, row.virtual_slot, row.doc_id or -1),
    )
    assert [row[:3] for row in rows] == list(map(tuple, expected))
    assert [row.position for row in rows] == [*range(100), *range(2_800), *range(100)]
    files = (file.removeprefix("file:") for file in numbered_df.inputFiles())
    rows_per_task = [pq.read_metadata(file).num_rows for file in files]
    assert max(rows_per_task) < 700
