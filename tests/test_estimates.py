"""Test sketches, heuristics and trained models against synthetic ground truth or held-out rows."""

import math
import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from strandloom.learning.contig_labels import learn_contig_labels, build_model_inputs
from strandloom.learning.discriminant import CompositionModel
from strandloom.operators import genes, sketches
from tests.support.accuracy import CHECKS
from tests.support.compare import assert_same_rows
from tests.support.sequences import encode, random_dna, rc
from tests.support.tables import table

CONTIG_COLUMNS = ["sample_name", "contig_id", "seq"]
APPROX_CHECKS = [name for name in CHECKS if name.startswith("approx")]
CONTROL_CHECKS = [name for name in CHECKS if "control" in name]


def test_saturated_sketches_are_accurate_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    seqs = [random_dna(rng, 20_020) for _ in range(20)]
    rows = [("a", "", seq) for seq in seqs[:15] * 2] + [
        ("b", "", rc(seq)) for seq in seqs[10:]
    ]
    contigs_df = spark.createDataFrame(rows, CONTIG_COLUMNS)
    (pair,) = sketches.sample_similarity(contigs_df).collect()
    assert pair.jaccard == pytest.approx(0.25, abs=0.015)
    counts = sorted(sketches.estimate_distinct_kmers(contigs_df, k=21).collect())
    assert [row.distinct_kmers for row in counts] == pytest.approx(
        [300_000, 200_000], rel=0.03
    )
    assert_same_rows(
        sketches.estimate_distinct_kmers(contigs_df.repartition(7), k=21), counts
    )


@pytest.fixture(scope="module")
def two_kinds(spark):
    rng = random.Random(3)
    rows = [
        ("s", str(n), random_dna(rng, 1_500 + n, gc=0.35 + 0.3 * (n % 2)))
        for n in range(60)
    ]
    return spark.createDataFrame([*rows, ("s", "blank", "N" * 1_501)], CONTIG_COLUMNS)


def test_held_out_labels_do_not_leak_into_training(spark, two_kinds, tmp_path):
    def train(corrupt_holdout):
        rows = [
            ("s", str(n), "wrong" if corrupt_holdout and n % 5 == 0 else f"kind{n % 2}")
            for n in range(50)
        ]
        return learn_contig_labels(
            two_kinds, spark.createDataFrame(rows, [*CONTIG_COLUMNS[:2], "label"])
        )

    model, predictions_df = train(corrupt_holdout=False)
    expected = [
        row.asDict()
        for row in predictions_df.select(
            "contig_id", "predicted", "confidence"
        ).collect()
    ]
    assert len(expected) == 61
    assert all(
        r["predicted"] == f"kind{int(r['contig_id']) % 2}"
        for r in expected
        if r["contig_id"] != "blank"
    )
    assert_same_rows(train(corrupt_holdout=True)[1], expected)
    model.save(spark, str(tmp_path / "model"))
    assert_same_rows(
        CompositionModel.load(spark, str(tmp_path / "model")).predict(
            build_model_inputs(two_kinds)
        ),
        expected,
    )


def test_predictions_are_null_without_labels(spark, two_kinds):
    labels_df = spark.createDataFrame(
        [], "sample_name string, contig_id string, label string"
    )
    _, predictions_df = learn_contig_labels(two_kinds, labels_df)
    assert_same_rows(
        predictions_df.select("predicted", "confidence"), [(None, None)] * 61
    )
