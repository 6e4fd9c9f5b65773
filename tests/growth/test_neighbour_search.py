"""Tests that neighbour search is exact and shuffles few matches that miss the merged top-k lists."""

import random

import numpy as np
import pyarrow as pa
import pytest

from strandloom.functions.blobs import concat_columns, pack_arrays, unpack_arrays
from strandloom.llm import bm25
from strandloom.llm.bm25 import InvertedIndex, Queries, index_shards, build_postings
from strandloom.llm.neighbours import Seeds, find_top_neighbours, decode_scores
from tests.llm.support import words
from tests.llm.test_packing import brute_force_bm25_scores
from tests.support.tables import spy_on

SHARD_SIZE = 40


def build_indexed_texts(spark, shards):
    """Return random texts, each shard's serialized index, and the first shard's texts as queries."""
    rng = random.Random(7)
    texts = [
        words(rng, rng.randint(20, 60) if n % 17 else 0)
        for n in range(shards * SHARD_SIZE)
    ]
    table = pa.table({"text": list(map(" ".join, texts))})
    rows = [
        {"shard": n, **build_postings(table.slice(n * SHARD_SIZE, SHARD_SIZE))}
        for n in range(shards)
    ]
    index_df = index_shards(spark.createDataFrame(pa.Table.from_pylist(rows)))
    indexes = [bytes(index) for _, index in sorted(index_df.collect())]
    return (
        texts,
        indexes,
        Queries.of(*InvertedIndex.load(indexes[0]).terms_of(np.arange(SHARD_SIZE))),
    )


def collect_matches(df):
    return concat_columns(unpack_arrays(row.matches) for row in sorted(df.collect()))


def test_colocated_shards_shuffle_fewer_matches_with_same_results(spark, monkeypatch):
    texts, indexes, queries = build_indexed_texts(spark, 16)
    tokens = np.full(SHARD_SIZE, 9)
    rows = [
        (shard, index, pack_arrays([tokens, tokens]), SHARD_SIZE)
        for shard, index in enumerate(indexes)
    ]
    pool = spark.createDataFrame(
        rows, "shard int, index binary, left binary, unused bigint"
    )
    seeds = Seeds(np.arange(SHARD_SIZE), tokens, queries).pack()
    block = spark.createDataFrame([(True, seeds)], "is_open boolean, seeds binary")
    group_by_calls = spy_on(monkeypatch, type(pool), "groupBy")

    layouts = pool.repartitionById(16, "shard"), pool.coalesce(1)
    partitioned, coalesced = (
        collect_matches(find_top_neighbours(layout, 16, block, depth=8))
        for layout in layouts
    )
    np.testing.assert_array_equal(coalesced, partitioned)
    num_shuffled_partitioned, num_shuffled_coalesced = (
        len(collect_matches(call[0])[0]) for call in group_by_calls
    )
    assert num_shuffled_coalesced < 0.6 * num_shuffled_partitioned

    query_ids, score_keys, neighbour_ids, _ = coalesced
    for seed, scores in enumerate(brute_force_bm25_scores(texts)[:SHARD_SIZE]):
        mask = (query_ids == seed) & (neighbour_ids != seed)
        doc_indices = (neighbour_ids[mask] >> 32) * SHARD_SIZE + (
            neighbour_ids[mask] & 0xFFFFFFFF
        )
        assert len(doc_indices) >= 5
        assert decode_scores(score_keys[mask]) == pytest.approx(
            scores[doc_indices], rel=1e-5
        )
        assert scores[doc_indices] == pytest.approx(
            np.sort(np.delete(scores, seed))[::-1][: len(doc_indices)], rel=1e-5
        )


@pytest.mark.parametrize("most_dense", [0, 3, 512])
def test_padded_lists_and_batched_products_match_brute_force_scores(
    spark, monkeypatch, most_dense
):
    texts, indexes, queries = build_indexed_texts(spark, 2)
    doc_mask = np.arange(SHARD_SIZE) % 4 > 0
    width = max(np.count_nonzero(doc_mask), most_dense)
    monkeypatch.setattr(bm25, "_MOST_DENSE", most_dense)
    monkeypatch.setattr(bm25, "_SCORES_PER_PRODUCT", 17 * width)
    monkeypatch.setattr(bm25, "_SCORES_AT_ONCE", 4 * width)
    actual = np.concatenate(
        list(InvertedIndex.load(indexes[1]).scores(queries, doc_mask))
    )
    assert actual == pytest.approx(
        brute_force_bm25_scores(texts)[:SHARD_SIZE, SHARD_SIZE:][:, doc_mask], rel=1e-5
    )
