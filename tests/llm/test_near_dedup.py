"""Test near-duplicate groups against an all-pairs comparison, and check SuperMinHash signature statistics."""

import random
from itertools import combinations

import numpy as np
import pytest

from strandloom.llm import definitions, queries
from strandloom.llm.corpus import store
from strandloom.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from strandloom.llm.superminhash import SIGNATURE_SIZE, ShingleSets, SuperMinHash
from strandloom.llm.words import mix64
from tests.llm.support import make_corpus, make_edge_case_rows, words
from tests.support.compare import assert_matches_sql, assert_same_rows


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_dedup(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets.keys() - {None}, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component.items()
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(1, 400 * 60 + 1, dtype=np.uint64)).reshape(400, 60)
    left, right = (
        SuperMinHash().signatures(ShingleSets(subset.ravel(), np.full(400, 45)))
        for subset in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / SIGNATURE_SIZE


def test_early_termination_matches_minimum_over_all_elements_and_ranks():
    elements = mix64(np.arange(1, 301, dtype=np.uint64))
    hasher = SuperMinHash()
    per_element = hasher.signatures(ShingleSets(elements, np.ones(300, int)))
    assert (np.sort(per_element >> 56, axis=1) == np.arange(SIGNATURE_SIZE)).all()
    assert (
        hasher.signatures(ShingleSets(elements, np.array([300])))[0]
        == per_element.min(axis=0)
    ).all()


def test_large_cluster_matches_brute_force_with_small_blocks(spark):
    rng = random.Random(1)
    texts = [words(rng, 150)]
    while len(texts) < 200:
        edited = list(rng.choice([texts[0], texts[0], rng.choice(texts)]))
        for _ in range(rng.randrange(5)):
            edited[rng.randrange(150)] = f"edit{len(texts)}"
        texts.append(edited)
    rows = list(
        zip(rng.sample(range(1_000), 300), map(" ".join, texts + texts[7:8] * 100))
    )
    expected = brute_force_near_dedup(rows, 85)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    actual = near_duplicate_groups(
        make_corpus(spark, rows), threshold=0.85, block_shingles=12 * 1_024
    )
    assert_same_rows(actual.drop("text_digest"), expected)


def test_threshold_boundary_short_texts_and_edge_cases(spark):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    edge_case_rows = make_edge_case_rows(20)
    texts = [
        make_numbered_text("a", 104),
        make_numbered_text("a", 84),
        make_numbered_text("b", 104),
        make_numbered_text("b", 83),
        "One two",
        "one\x0bTWO ",
    ]
    texts += [
        "two one",
        "É",
        "é",
        "",
        None,
        "z " * 9,
        "z " * 5,
        "z " * 4,
        f"{edge_case_rows[3][1]} more",
    ]
    rows = list(enumerate(texts)) + edge_case_rows
    actual = (
        near_duplicate_groups(make_corpus(spark, rows)).drop("text_digest").collect()
    )
    assert_same_rows(actual, brute_force_near_dedup(rows, 80))
    assert {row.doc_id for row in actual if not row.kept} == {1, 5, 12, 23}


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    actual = queries.near_duplicates(spark, data_dir)
    assert not actual.filter("NOT kept").isEmpty()
    assert_matches_sql(actual, definitions.NEAR_DUPLICATES_SQL, data_dir)


def test_drop_near_duplicates_shuffles_texts_once(spark):
    deduped_df = drop_near_duplicates(
        store(make_corpus(spark, [(2, "a b"), (1, "A b"), (1, "A b"), (3, "c")]))
    )
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
