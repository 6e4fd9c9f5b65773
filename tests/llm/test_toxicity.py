"""Tests for positive-unlabelled toxicity classification. The "toxic" words are made-up nonsense."""

import random
import zlib
from statistics import mean

import numpy as np
import pytest

from strandloom.llm import queries
from strandloom.llm.toxicity import SparseRows, non_negative_risk, train_toxicity
from tests.llm.support import make_corpus, make_edge_case_rows, random_text, table


def random_toxic_text(rng):
    return " ".join(
        rng.choice(["grux", "zorb"]) + random_text(rng, 1) for _ in range(4)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (
            n,
            random_text(rng, rng.randrange(20, 200))
            + f" {random_toxic_text(rng)}" * (n % 10 == 0),
        )
        for n in range(1_500)
    ]


def test_detects_unlabelled_and_unseen_toxic_texts(spark, rows):
    confirmed_df = make_corpus(spark, rows[::30] * 2)
    unlabelled_df = make_corpus(spark, rows + make_edge_case_rows(2_000))
    model = train_toxicity(
        confirmed_df, unlabelled_df, prior=0.1, max_examples=40, bag_bytes=1_000_000
    )
    rng = random.Random(2)
    toxic_suffix_doc = (
        5_000,
        f"{random_text(rng, 100_000)} {random_toxic_text(rng).upper()}",
    )
    scored = model.score(
        make_corpus(spark, [*rows, *make_edge_case_rows(2_001), toxic_suffix_doc])
    ).collect()
    assert {row.doc_id for row in scored if row.toxic} == {*range(0, 1_500, 10), 5_000}
    assert len(scored) == 1_509 and all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if row.doc_id in (2_001, 2_002)} == {
        min(row.score for row in scored)
    }
    retrained_model = train_toxicity(
        confirmed_df.repartition(2),
        unlabelled_df.repartition(5),
        0.1,
        max_examples=40,
        bag_bytes=1_000_000,
    )
    assert np.array_equal(model.weights, retrained_model.weights)


@pytest.mark.parametrize(("confirmed", "unlabelled"), [(0, 20), (20, 0)])
def test_scores_equal_prior_when_either_training_set_is_empty(
    spark, rows, confirmed, unlabelled
):
    model = train_toxicity(
        make_corpus(spark, rows[:confirmed]),
        make_corpus(spark, rows[:unlabelled]),
        prior=0.2,
    )
    assert [
        row.score for row in model.score(make_corpus(spark, rows[:3])).collect()
    ] == pytest.approx([0.2] * 3)
    assert model.score(make_corpus(spark, [])).collect() == []


def test_flags_nothing_when_positive_examples_have_no_words(spark, rows):
    model = train_toxicity(
        make_corpus(spark, [(1, None), (None, "")]),
        make_corpus(spark, rows[:50]),
        prior=0.2,
    )
    assert not any(
        row.toxic for row in model.score(make_corpus(spark, rows[:50])).collect()
    )


def test_duplicate_toxic_texts_do_not_change_scores(spark, rows, tmp_path):
    rng = random.Random(3)
    duplicate_text = f"{random_text(rng, 2_500)} {random_toxic_text(rng)}"

    def score_with_duplicates(num_copies):
        docs = rows + [(10_000 + 10 * n, duplicate_text) for n in range(num_copies)]
        data_dir = tmp_path / str(num_copies)
        labels_df = table(
            spark,
            [(n, int(n % 10 == 0)) for n, _ in docs],
            "doc_id bigint, toxic bigint",
        )
        labels_df.write.parquet(f"{data_dir}/labels.parquet")
        make_corpus(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
        return sorted(
            queries.toxicity_scores(spark, str(data_dir))
            .filter("doc_id < 10000")
            .collect()
        )

    scored = score_with_duplicates(len(rows) // 2)
    assert (
        mean(row.predicted for row in scored if row.held_out and row.doc_id % 10 == 0)
        >= 0.9
    )
    assert (
        mean(row.predicted for row in scored if row.held_out and row.doc_id % 10)
        <= 0.02
    )
    assert scored == score_with_duplicates(3)


def test_near_duplicates_do_not_dominate_training(spark, rows):
    rng = random.Random(4)
    base_text = f"{random_text(rng, 2_500)} {random_toxic_text(rng)}"
    near_duplicates = [(10_000 + n, f"{base_text} extra{n}") for n in range(500)]
    training, held_out = rows[:1_000], rows[1_000:]
    model = train_toxicity(
        make_corpus(spark, training[::20] + near_duplicates[:200]),
        make_corpus(spark, training + near_duplicates),
        0.1,
    )
    scored = model.score(make_corpus(spark, held_out)).collect()
    assert mean(row.toxic for row in scored if row.doc_id % 10 == 0) >= 0.9
    assert mean(row.toxic for row in scored if row.doc_id % 10) <= 0.02


@pytest.mark.parametrize(("prior", "overfitted"), [(0.05, False), (0.9, True)])
def test_risk_and_gradient_match_dense_reference(prior, overfitted):
    rng = np.random.default_rng(5)
    toxic = rng.poisson(0.9, (20, 6)).astype(float)
    unlabelled = rng.poisson(0.2, (50, 6)).astype(float)
    weights = np.append(rng.random(6), -2.0)

    def compute_risks(weights):
        margins = (x @ weights[:-1] + weights[-1] for x in (toxic, unlabelled))
        toxic_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-margin))) for margin in margins
        )
        return np.array(
            [prior * (1 - toxic_mean), unlabelled_mean - prior * toxic_mean]
        )

    sparse_inputs = (
        SparseRows(len(x), *np.nonzero(x), x[x > 0]) for x in (toxic, unlabelled)
    )
    risk, gradient = non_negative_risk(*sparse_inputs, prior, weights)
    numeric_grads = (
        np.array(
            [
                compute_risks(weights + step) - compute_risks(weights - step)
                for step in 1e-6 * np.eye(7)
            ]
        )
        / 2e-6
    )
    assert (compute_risks(weights)[1] < 0) == overfitted and risk == pytest.approx(
        compute_risks(weights).clip(0).sum()
    )
    assert gradient == pytest.approx(
        -numeric_grads[:, 1] if overfitted else numeric_grads.sum(axis=1), abs=1e-8
    )


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = (
        queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert mean(row.predicted for row in scored if row.held_out and row.toxic) >= 0.9
    assert (
        mean(row.predicted for row in scored if row.held_out and not row.toxic) <= 0.02
    )
