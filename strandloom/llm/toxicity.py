"""Train a toxicity classifier with non-negative positive-unlabelled (PU) learning (Kiryo et al. 2017).

No negative examples are needed. Unlabelled text is a mixture with a known class prior of toxic documents,
so the negative-class risk is the risk on all text minus the prior-weighted risk on confirmed positives.
That difference is constrained to be non-negative to prevent overfitting.

The features are the words in the positive examples, plus their prefixes and suffixes. Weights are
non-negative, so surrounding text cannot mask a toxic passage, and any other word would get zero weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.blobs import concat_columns
from strandloom.functions.sql import exprs
from strandloom.llm.corpus import (
    DOC_TYPE,
    as_report,
    select_keyed_texts,
    store,
    store_with_metric,
)
from strandloom.llm.crowds import DIGEST_EXPR, select_representative_digests
from strandloom.llm.words import (
    ALPHANUMERIC,
    ROW_BYTES,
    HashIndexer,
    TokenizedTexts,
    chunks,
    mix64,
    value_counts,
)
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.parallel import share
from strandloom.runtime.scratch import scratch_scope

# Lengths of affix features in bytes: positive for prefixes, negative for suffixes.
_AFFIXES = (4, 6, 8, -4)
_STEPS, _STEP_SIZE = 600, 0.1
# Steps between active set updates, which check every feature for whether it would lower the risk.
_STEPS_PER_CHECK = 100
# The minimum L1 and the L2 regularization strengths, in units of one positive example's loss.
_SPARSITY, _SHRINKAGE = 0.05, 0.01


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for whole words and for affixes, which cover unseen word forms."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    text_indices = words.owners()
    yield text_indices, words.hashes()
    for affix in _AFFIXES:
        long_words = np.flatnonzero(words.sizes > abs(affix))
        starts = words.starts.take(long_words) + (
            words.sizes.take(long_words) + affix if affix < 0 else 0
        )
        yield text_indices.take(long_words), mix64(
            words.bytes_at(starts, abs(affix)) ^ np.uint64(affix % 2**64)
        )


@dataclass(frozen=True)
class SparseRows:
    """A sparse (COO) feature matrix for ``count`` documents, with sublinear term frequency scaling."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch], indexer: HashIndexer) -> SparseRows:
        blocks = [
            (np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))
        ]
        count = 0
        for chunk in chunks(batches):
            packed_coords = []
            for text_indices, hashes in _extract_features(chunk["text"]):
                feature_indices = indexer.find(hashes)
                in_vocab = np.flatnonzero(feature_indices >= 0)
                packed_coords.append(
                    count + text_indices.take(in_vocab) << 32
                    | feature_indices.take(in_vocab)
                )
            coords, term_counts = value_counts(np.concatenate(packed_coords))
            values = np.log2(1 + term_counts, dtype=np.float32)
            blocks.append(
                ((coords >> 32).astype(np.int32), coords.astype(np.int32), values)
            )
            count += len(chunk)
        return cls(count, *concat_columns(blocks))

    def only(self, feature_mask: np.ndarray) -> SparseRows:
        """Select the features in ``feature_mask`` and reindex them from 0."""
        selected = np.flatnonzero(feature_mask[self.columns])
        columns = (np.cumsum(feature_mask) - 1)[self.columns[selected]]
        return SparseRows(
            self.count, self.rows[selected].astype(int), columns, self.values[selected]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each document's sigmoid score, from 0 to 1. The last weight is the intercept."""
        sums = np.bincount(self.rows, self.values * weights[self.columns], self.count)
        return 0.5 + 0.5 * np.tanh((sums + weights[-1]) / 2)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient with respect to ``weights``."""
        scores = self.scores(weights)
        derivatives = scores * (1 - scores)
        sums = np.bincount(
            self.columns, self.values * derivatives[self.rows], len(weights) - 1
        )
        return scores.mean(), np.append(sums, derivatives.sum()) / self.count


def non_negative_risk(
    toxic: SparseRows, unlabelled: SparseRows, prior: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and the gradient to descend.

    While the estimated risk on clean text is negative, the gradient only drives that term back towards zero.
    """
    (toxic_mean, toxic_grad), (unlabelled_mean, unlabelled_grad) = toxic.mean_score(
        weights
    ), unlabelled.mean_score(weights)
    clean_risk = unlabelled_mean - prior * toxic_mean
    clean_grad = unlabelled_grad - prior * toxic_grad
    gradient = clean_grad - prior * toxic_grad if clean_risk >= 0 else -clean_grad
    return prior * (1 - toxic_mean) + max(clean_risk, 0), gradient


def _adaptive_lasso_penalties(
    toxic: SparseRows, unlabelled: SparseRows, num_features: int
) -> np.ndarray:
    """Return the L1 penalty coefficient for each weight (adaptive lasso, Zou 2006).

    It grows with the number of features that would be as frequent in the positive examples by chance alone.
    """
    observed, background = (
        np.bincount(matrix.columns, matrix.values, num_features)
        for matrix in (toxic, unlabelled)
    )
    expected = (background + 0.5) * (observed.sum() + 1) / (background.sum() + 1)
    clipped = np.maximum(observed, expected)
    log_likelihood_ratio = clipped * np.log(clipped / expected) - (clipped - expected)
    return np.append(
        _SPARSITY * (1 + np.sqrt(num_features * np.exp(-log_likelihood_ratio))), 0
    )


def _fit(
    toxic: SparseRows, unlabelled: SparseRows, prior: float, num_features: int
) -> np.ndarray:
    """Minimize the regularized risk with Adam.

    The non-negativity constraint holds most weights at zero, so only the active set is updated between checks.
    """
    l1_penalties = _adaptive_lasso_penalties(toxic, unlabelled, num_features)

    def compute_penalty_grad(
        weights: np.ndarray, l1_penalties: np.ndarray
    ) -> np.ndarray:
        return prior / toxic.count * (_SHRINKAGE * weights + l1_penalties)

    state = np.zeros((3, num_features + 1))
    state[0, -1] = np.log(prior / (1 - prior))
    for completed_steps in range(0, _STEPS, _STEPS_PER_CHECK):
        neg_risk_grad = (
            2 * prior * toxic.mean_score(state[0])[1]
            - unlabelled.mean_score(state[0])[1]
        )
        active = (state[0] > 0) | (
            neg_risk_grad > compute_penalty_grad(state[0], l1_penalties)
        )
        active[-1] = True
        matrices = (toxic.only(active), unlabelled.only(active))
        active_l1 = l1_penalties[active]
        weights, first_moment, second_moment = state[:, active]
        for step in range(completed_steps + 1, completed_steps + _STEPS_PER_CHECK + 1):
            gradient = non_negative_risk(*matrices, prior, weights)[
                1
            ] + compute_penalty_grad(weights, active_l1)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= (
                _STEP_SIZE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
            )
            np.maximum(weights[:-1], 0, out=weights[:-1])
        state[:, active] = weights, first_moment, second_moment
    return state[0]


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return deduplicated ``digest`` and ``text`` rows and their total bytes. Only duplicated texts are shuffled."""
    texts = select_keyed_texts(docs).fillna("", "text").selectExpr(DIGEST_EXPR, "text")
    counts_df, (total_bytes, num_duplicate_digests) = store_with_metric(
        texts.groupBy("digest")
        .agg(
            *exprs(
                "count(*) AS copies", f"max(octet_length(text)) + {ROW_BYTES}L AS size"
            )
        )
        .join(
            select_representative_digests(texts).selectExpr("*", "true AS speaks"),
            "digest",
            "left",
        )
        .selectExpr("*", "copies > 1 OR speaks IS NULL AS in_crowd"),
        "array(coalesce(sum(if(speaks, size, 0)), 0), count_if(in_crowd))",
    )
    duplicates_df = apply_join_hint(counts_df.filter("in_crowd"), num_duplicate_digests)
    representatives_df = texts.join(
        duplicates_df.filter("speaks"), "digest", "left_semi"
    ).distinct()
    return (
        texts.join(duplicates_df, "digest", "left_anti").union(representatives_df),
        total_bytes,
    )


def _sample_examples(
    confirmed: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    texts = store(
        select_keyed_texts(confirmed)
        .fillna("", "text")
        .selectExpr(DIGEST_EXPR, "text")
        .distinct()
    )
    examples_df = texts.join(
        store(select_representative_digests(texts)), "digest", "left_semi"
    )
    sizes = (
        examples_df.selectExpr("digest", "octet_length(text) AS size")
        .orderBy("digest")
        .limit(max_examples)
    )
    digests, sizes = sizes.toArrow().columns
    sample_size = min(np.cumsum(sizes).searchsorted(max_bytes) + 1, len(sizes))
    sampled_df = (
        examples_df.filter(examples_df.digest <= digests[sample_size - 1].as_py())
        if sample_size
        else examples_df.limit(0)
    )
    return sampled_df.toArrow().sort_by("digest")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: hashes of the ``features`` with nonzero weight, and their ``weights``, intercept last."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``toxic`` (score >= 0.5) and ``text_digest`` for each row.

        The score depends only on the text, which is processed in full by one task, regardless of length.
        Null and empty texts get the lowest score. Null ids and duplicate rows are scored like any other,
        and empty input returns an empty DataFrame.
        """

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            indexer = HashIndexer.of(self.features)
            for chunk in chunks(batches):
                scores = SparseRows.of([chunk], indexer).scores(self.weights)
                yield pa.record_batch({"doc": chunk["doc"], "score": scores})

        scored_df = select_keyed_texts(docs).mapInArrow(
            score_partition, f"doc {DOC_TYPE}, score double"
        )
        return as_report(scored_df, "score", "score >= 0.5 AS toxic")


def _fit_bagged_model(
    examples: pa.Table, texts: DataFrame, num_bags: int, prior: float
) -> ToxicityModel:
    """Fit one classifier per bag of unlabelled texts and average their weights."""
    feature_hashes = (
        hashes
        for chunk in chunks(examples.to_batches())
        for _, hashes in _extract_features(chunk["text"])
    )
    features = value_counts(np.concatenate(list(feature_hashes)))[0]
    indexer = HashIndexer.of(features)
    broadcast = share(
        texts.sparkSession, (indexer, SparseRows.of(examples.to_batches(), indexer))
    )

    def fit_bag(bag: pa.Table) -> pa.Table:
        vocab, toxic = broadcast.value
        weights = _fit(
            toxic,
            SparseRows.of(bag.sort_by("digest").to_batches(), vocab),
            prior,
            vocab.size,
        )
        active_indices = np.append(np.flatnonzero(weights[:-1]), vocab.size)
        return pa.table({"number": active_indices, "weight": weights[active_indices]})

    # Sum as decimals so the result does not depend on aggregation order.
    weight_sums_df = (
        texts.selectExpr("*", f"int(pmod(digest, {num_bags})) AS bag")
        .repartitionById(num_bags, "bag")
        .groupBy("bag")
        .applyInArrow(fit_bag, "number bigint, weight double")
        .groupBy("number")
        .agg(
            *exprs(
                "double(sum(CAST(weight AS decimal(18, 9)))) AS total",
                "count(*) AS bags",
            )
        )
    )
    feature_indices, totals, bag_counts = map(
        np.asarray, store(weight_sums_df).toArrow().sort_by("number").columns
    )
    broadcast.destroy()
    return ToxicityModel(features[feature_indices[:-1]], totals / bag_counts[-1])


def train_toxicity(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = 10_000,
    max_example_bytes: int = 1 << 23,
    bag_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train on ``confirmed`` toxic documents and ``unlabelled`` ones, of which a fraction ``prior`` is toxic.

    Whole confirmed documents are sampled by hash until ``max_examples`` or ``max_example_bytes`` is reached,
    and their feature vectors are broadcast. All unlabelled documents are used: they are hash-partitioned
    into bags of about ``bag_bytes``, one task fits a classifier for each bag, and the weights are averaged.

    Only ``doc_id`` and ``text`` are read. Null texts are treated as empty. Exact and near duplicates are
    removed from each input, so ``prior`` should be the toxic fraction after deduplication. If either input
    is empty, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    with scratch_scope():
        examples = _sample_examples(confirmed, max_examples, max_example_bytes)
        texts, total_bytes = _deduplicate_texts(unlabelled)
        if not (len(examples) and total_bytes):
            return ToxicityModel(np.zeros(0, np.uint64), np.log([prior / (1 - prior)]))
        return _fit_bagged_model(examples, texts, ceil(total_bytes / bag_bytes), prior)
