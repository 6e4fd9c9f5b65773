"""Tests for top-k vector search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from strandloom.llm import definitions, queries, vector_search
from strandloom.llm.vector_search import compute_segment_statistics, top_k_search
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_same_rows


def vectors(spark, rows, element_type):
    ids, values = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(values, pa.list_(element_type)),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns))
    ).selectExpr("*", "0 AS score")


def brute_force_top_k(query_rows, corpus, k, score_fn):
    for query_id, query in query_rows:
        ranked = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_smaller_segments_give_tighter_distance_bounds():
    left, right = np.random.default_rng(1).normal(size=(2, 200, 45))
    bounds = [
        np.square(
            compute_segment_statistics(left, size)
            - compute_segment_statistics(right, size)
        ).sum(axis=1)
        for size in (32, 8, 2)
    ]
    assert (
        np.diff([*bounds, np.square(left - right).sum(axis=1)], axis=0) >= -1e-9
    ).all()


def test_prunes_most_pairs_of_smooth_vectors(monkeypatch):
    random_walks = np.random.default_rng(2).normal(size=(4_000, 64)).cumsum(axis=1)
    rows = pa.table({"vec_id": np.arange(4_000), "vector": list(random_walks)})
    pair_counts = []
    original_exact_scores = vector_search._TileSearch._exact_scores

    def spy_exact_scores(self, queries, query_indices, *args):
        pair_counts.append(len(query_indices))
        return original_exact_scores(self, queries, query_indices, *args)

    monkeypatch.setattr(vector_search._TileSearch, "_exact_scores", spy_exact_scores)
    matches = vector_search._TileSearch(5, 64, True, False).best_matches(
        rows[:20], rows
    )
    expected = np.argsort(
        np.square(random_walks[:20, None] - random_walks).sum(axis=2)
    )[:, :5]
    assert (
        matches["vec_id"].to_pylist() == expected.ravel().tolist()
        and sum(pair_counts) < 0.05 * 20 * 4_000
    )


def test_integer_dot_product_handles_ties_duplicates_and_nulls_across_blocks(spark):
    rng = np.random.default_rng(3)
    corpus = [
        (n, rng.integers(-2, 3, 9).tolist() if n % 3 else [1] * 9) for n in range(150)
    ]
    corpus += [(150, []), (151, [2**30, 5]), (152, [0] * 9)]
    edge_cases = [corpus[1], (None, [9] * 9), (153, None), (154, [1, None])]
    query_rows = corpus[::10] + corpus[-2:]
    matches_df = top_k_search(
        vectors(spark, query_rows + edge_cases[1:], pa.int64()),
        vectors(spark, corpus + edge_cases, pa.int64()),
        4,
        block_values=90,
    )
    assert_same_rows(
        matches_df,
        brute_force_top_k(
            query_rows, corpus, 4, lambda a, b: sum(x * y for x, y in zip(a, b))
        ),
    )


def test_distance_search_skips_non_finite_vectors_and_may_return_fewer_than_k(spark):
    corpus = list(enumerate(np.random.default_rng(4).normal(size=(6, 3)).tolist()))
    vectors_df = vectors(
        spark,
        [*corpus, (7, [0, float("nan"), 0]), (8, [float("-inf"), 0, 0])],
        pa.float64(),
    )
    expected = brute_force_top_k(
        corpus, corpus, 10, lambda a, b: -sum((x - y) ** 2 for x, y in zip(a, b))
    )
    assert_same_rows(top_k_search(vectors_df, vectors_df, metric="distance"), expected)


@pytest.mark.parametrize("empty_side", [0, 1])
def test_returns_no_rows_when_either_input_is_empty(spark, empty_side):
    input_dfs = [
        vectors(spark, [] if side == empty_side else [(1, [1.0])], pa.float64())
        for side in (0, 1)
    ]
    assert top_k_search(*input_dfs).collect() == []


def test_query_matches_sql_definition(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        definitions.NEAREST_EMBEDDINGS_SQL,
        data_dir,
    )
