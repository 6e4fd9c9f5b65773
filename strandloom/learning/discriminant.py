"""Classify contigs by 4-mer composition using linear discriminant analysis (LDA).

Training needs only per-label feature sums and one Gram matrix, which Spark aggregates in a single
pass. On composition data, LDA is as accurate as logistic regression, which scans the data dozens
of times and slows down with each additional label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.frames import TETRAMERS
from strandloom.functions.letters import as_lists, as_matrix
from strandloom.functions.sql import exprs
from strandloom.operators.vector_blocks import frequencies
from strandloom.sinks.tables import write_parquet

# The model is broadcast to every task, so the number of labels is capped.
MAX_LABELS = 100_000
_NUM_FEATURES = len(TETRAMERS)
_SCORES_AT_ONCE = 1 << 22


def _features(profiles: pa.RecordBatch) -> np.ndarray:
    """Return square-root frequencies, which stabilize the variance across rare and common 4-mers."""
    return np.sqrt(frequencies(profiles))


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each label's feature sums followed by its count, and the flattened Gram matrix under a null label."""
    for batch in batches:
        features = _features(batch)
        labels = batch["label"].dictionary_encode()
        sums = np.zeros((len(labels.dictionary), _NUM_FEATURES + 1))
        np.add.at(
            sums,
            labels.indices.to_numpy(),
            np.pad(features, ((0, 0), (0, 1)), constant_values=1),
        )
        yield pa.record_batch({"label": labels.dictionary, "sums": as_lists(sums)})
        gram_matrix = as_lists((features.T @ features).reshape(1, -1))
        yield pa.record_batch({"label": pa.nulls(1, pa.string()), "sums": gram_matrix})


@dataclass(frozen=True)
class CompositionModel:
    """A linear classifier with one score per label. A model fitted on empty data has no labels and predicts null."""

    labels: list[str]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, profiles: DataFrame, balanced: bool, shrinkage: float = 0.3
    ) -> CompositionModel:
        """Train on profiles with a string ``label``. If ``balanced`` is set, use uniform class priors."""
        totals = (
            profiles.select("label", "tetramers", "windows")
            .mapInArrow(_partial_sums, "label string, sums array<double>")
            .selectExpr("label", "posexplode(sums) AS (place, part)")
            .groupBy("label", "place")
            .agg(*exprs("sum(part) AS total"))
            .groupBy("label")
            .agg(*exprs("sort_array(collect_list(struct(place, total))).total AS sums"))
            .orderBy("label")
            .limit(MAX_LABELS + 2)
            .toArrow()
        )
        if totals.num_rows > MAX_LABELS + 1:
            raise ValueError(f"a model may have at most {MAX_LABELS} labels")
        if not totals.num_rows:
            return cls([], np.zeros((0, _NUM_FEATURES)), np.zeros(0))

        gram_matrix = (
            pc.list_flatten(totals["sums"][:1])
            .to_numpy()
            .reshape(_NUM_FEATURES, _NUM_FEATURES)
        )
        sums, counts = np.hsplit(
            as_matrix(totals["sums"][1:], _NUM_FEATURES + 1), [_NUM_FEATURES]
        )
        means = sums / counts
        scatter = (gram_matrix - means.T @ sums) / counts.sum()
        covariance = (1 - shrinkage) * scatter + np.diag(
            shrinkage * np.diag(scatter) + 1e-9
        )
        weights = np.linalg.solve(covariance, means.T).T
        log_priors = 0 if balanced else np.log(counts.ravel())
        return cls(
            totals["label"][1:].to_pylist(),
            weights,
            log_priors - (weights * means).sum(axis=1) / 2,
        )

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Replace the profile columns with the ``predicted`` label and its probability, ``confidence``."""
        passthrough = profiles.drop("tetramers", "windows")
        if not self.labels:
            return passthrough.selectExpr(
                "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
            )
        broadcast_model = profiles.sparkSession.sparkContext.broadcast(
            (self.labels, self.weights, self.biases)
        )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            label_names, weights, biases = broadcast_model.value
            labels = pa.array(label_names)
            chunk_size = _SCORES_AT_ONCE // len(label_names)
            for chunk in (
                batch.slice(i, chunk_size)
                for batch in batches
                for i in range(0, batch.num_rows, chunk_size)
            ):
                scores = _features(chunk) @ weights.T + biases
                exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
                yield (
                    chunk.drop_columns(["tetramers", "windows"])
                    .append_column("predicted", labels.take(scores.argmax(axis=1)))
                    .append_column("confidence", pa.array(1 / exp_scores.sum(axis=1)))
                )

        passthrough_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in passthrough.dtypes
        )
        return profiles.mapInArrow(
            predict_batches,
            f"{passthrough_schema}, predicted string, confidence double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        labels = pa.array(self.labels, pa.string())
        table = pa.table(
            {"label": labels, "weights": as_lists(self.weights), "bias": self.biases}
        )
        write_parquet(spark.createDataFrame(table).coalesce(1), path, by=())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CompositionModel:
        table = spark.read.parquet(path).toArrow().sort_by("label")
        weights = as_matrix(table["weights"], _NUM_FEATURES)
        return cls(table["label"].to_pylist(), weights, table["bias"].to_numpy())
