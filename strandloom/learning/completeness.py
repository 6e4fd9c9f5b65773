"""Estimate bin completeness from marker and size features, calibrated on reported values."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs
from strandloom.operators.bin_scores import SetSizes, marker_quality
from strandloom.operators.contigs import compute_size_stats
from strandloom.schemas import BIN

_FEATURES = {
    "found": "coalesce(completeness, 0) / 100",
    "found_squared": "found * found",
    "surplus": "ln(1 + coalesce(contamination, 0) / 100)",
    "log_size": "ln(1 + bases)",
    "log_contigs": "ln(contigs)",
    "log_n50": "ln(1 + n50)",
}


def bin_features(
    members: DataFrame, markers: DataFrame, set_sizes: SetSizes
) -> DataFrame:
    """Compute the model features and the ``held_out`` flag for each bin."""
    bin_stats = marker_quality(members, markers, set_sizes).join(
        compute_size_stats(members, BIN), BIN
    )
    feature_exprs = (
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    )
    return bin_stats.selectExpr(*BIN, "bases % 5 = 0 AS held_out", *feature_exprs)


def fit_completeness(examples: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on the bins that have a ``reported_completeness`` and are not held out.

    The solver needs a single pass over the data. Returns None if there are no training bins.
    """
    training = examples.filter(
        "abs(reported_completeness) < double('inf') AND NOT held_out"
    )
    if training.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    ridge = LinearRegression(
        labelCol="reported_completeness", solver="normal", regParam=0.1
    )
    return Pipeline(stages=[assembler, ridge]).fit(training)


def predict_completeness(model: PipelineModel | None, bins: DataFrame) -> DataFrame:
    """Replace the feature columns with ``predicted_completeness``, clamped to [0, 100]."""
    passthrough_cols = [name for name in bins.columns if name not in _FEATURES]
    if model is None:
        return bins.selectExpr(
            *passthrough_cols, "double(NULL) AS predicted_completeness"
        )
    clamped_prediction = "least(greatest(prediction, 0), 100) AS predicted_completeness"
    return model.transform(bins).selectExpr(*passthrough_cols, clamped_prediction)


def completeness_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error separately for the held-out and training bins."""
    mae_expr = "avg(abs(predicted_completeness - reported_completeness)) AS mean_absolute_error"
    labelled = predictions.filter("reported_completeness IS NOT NULL")
    return labelled.groupBy("held_out").agg(*exprs("count(*) AS bins", mae_expr))
