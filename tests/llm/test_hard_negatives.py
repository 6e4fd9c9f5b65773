"""Test lookup-table inner products against matrix multiplication, and mined triples against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandloom.llm import definitions, queries
from strandloom.llm.hard_negatives import SubsetSums, bit_planes, mine_hard_negatives
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_same_rows

ANCHOR_FILTER = "vec_id % 5 = 0"


def vectors(spark, rows, element_type="bigint"):
    df = spark.createDataFrame(
        rows, f"vec_id bigint, label int, embedding array<{element_type}>"
    )
    return with_conflicting_columns(df).selectExpr(
        "*", "0 AS vector", "0 AS cell", "0 AS is_anchor"
    )


def brute_force_hard_negatives(rows, max_positives=5, max_negatives=3):
    for anchor_id, anchor_label, anchor_vector in (
        row for row in rows if row[0] % 5 == 0
    ):
        scores = {
            vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
            for vec_id, _, vector in rows
        }
        ranked = sorted(rows, key=lambda row: (-scores[row[0]], row[0]))
        for positive_id in [
            n for n, label, _ in ranked if label == anchor_label and n != anchor_id
        ][:max_positives]:
            low, high = 50 * scores[positive_id], 95 * scores[positive_id]
            negative_ids = [
                n
                for n, label, _ in ranked
                if label != anchor_label and low <= 100 * scores[n] <= high
            ]
            for rank, negative_id in enumerate(negative_ids[:max_negatives], 1):
                yield anchor_id, positive_id, rank, negative_id, scores[
                    positive_id
                ], scores[negative_id]


@pytest.mark.parametrize("bits", [1, 2, 5, 9, 13, 17, 28])
def test_lookups_give_exact_inner_products(bits):
    rng = np.random.default_rng(bits)
    bound = 1 << bits - 1
    anchors = rng.integers(-bound, bound, (7, 24))
    candidates = rng.integers(-bound, bound, (600, 24))
    anchors[0], candidates[0], candidates[1] = -bound, -bound, bound - 1
    actual = SubsetSums(anchors).inner_products(bit_planes(candidates, bits))
    assert np.array_equal(actual, anchors @ candidates.T)


def test_skewed_data_and_edge_cases_match_brute_force_across_blocks(spark):
    rng = random.Random(1)
    hot_vector = [rng.randint(-9, 9) for _ in range(11)]
    rows = [
        (
            n,
            rng.randrange(6) if n % 2 else 0,
            [rng.randint(-9, 9) for _ in range(11)] if n % 3 else hot_vector,
        )
        for n in range(-10, 150)
    ]
    rows += [
        (200, 1, []),
        (205, 2, [40, -3]),
        (210, 99, hot_vector),
        (211, 3, [2] * 300),
    ]
    invalid_rows = [
        (None, 1, hot_vector),
        (300, None, hot_vector),
        (305, 1, None),
        (310, 1, [5, None]),
    ]
    duplicate_rows = [rows[0], rows[0], (5, 7, hot_vector)]
    input_df = vectors(spark, rows + invalid_rows + duplicate_rows)
    actual = mine_hard_negatives(input_df, F.expr(ANCHOR_FILTER), block_values=304 * 25)
    assert_same_rows(actual, brute_force_hard_negatives(rows))


def test_score_range_is_inclusive_and_empty_below_zero(spark):
    rows = [(0, 1, [1]), (1, 1, [100]), (2, 1, [-100])]
    rows += [
        (n, 2, [score])
        for n, score in ((11, 49), (12, 50), (13, 95), (14, 96), (16, -70))
    ]
    actual = mine_hard_negatives(vectors(spark, rows), F.expr(ANCHOR_FILTER))
    assert sorted(map(tuple, actual.collect())) == [
        (0, 1, 1, 13, 100, 95),
        (0, 1, 2, 12, 100, 50),
    ]


def test_handles_empty_input_and_rejects_float_embeddings(spark):
    assert mine_hard_negatives(vectors(spark, []), F.lit(True)).collect() == []
    with pytest.raises(TypeError):
        mine_hard_negatives(vectors(spark, [], "float"), F.lit(True))


def test_drops_non_finite_vectors_before_quantization(spark):
    rows = [
        (0, 1, [1.0]),
        (1, 1, [1.0]),
        (2, 2, [0.75]),
        (3, 1, [float("inf")]),
        (4, 2, [0.9, float("nan")]),
    ]
    actual = queries.training_triples(vectors(spark, rows, "float"))
    assert_same_rows(actual, [(0, 1, 1, 2, 256 * 256, 256 * 192)])


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.hard_negatives(spark, data_dir),
        definitions.HARD_NEGATIVES_SQL,
        data_dir,
    )
