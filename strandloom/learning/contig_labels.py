"""Predict labels, such as a genus or "plasmid", for all long contigs from a labelled subset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandloom.functions.frames import TETRAMERS, count_tetramers
from strandloom.functions.sql import exprs
from strandloom.learning.discriminant import CompositionModel
from strandloom.runtime.parallel import ensure_parallelism
from strandloom.runtime.scratch import materialize
from strandloom.schemas import CONTIG
from strandloom.settings import DEFAULTS


def build_model_inputs(
    contigs: DataFrame, min_length: int = DEFAULTS.binning.min_composition_contig
) -> DataFrame:
    """Compute the 4-mer profile and ``held_out`` flag for each contig of at least ``min_length`` bases.

    A contig with no valid 4-mers gets a uniform profile, so that it still receives a prediction.
    """
    long_contigs = contigs.filter(f"length(seq) >= {min_length}")
    with_holdout = long_contigs.selectExpr(
        *CONTIG, "length(seq) % 5 = 0 AS held_out", "seq"
    )
    return count_tetramers(ensure_parallelism(with_holdout)).selectExpr(
        *CONTIG,
        "held_out",
        f"if(windows = 0, array_repeat(1, {len(TETRAMERS)}), tetramers) AS tetramers",
        f"if(windows = 0, {len(TETRAMERS)}, windows) AS windows",
    )


def learn_contig_labels(
    contigs: DataFrame, labels: DataFrame, balanced: bool = False
) -> tuple[CompositionModel, DataFrame]:
    """Train on the labelled contigs that are not held out, and predict a label for every long contig.

    ``labels`` has a string ``label`` for a subset of the contigs. Returns the model and its predictions,
    which include ``label``, ``held_out``, ``predicted`` and ``confidence``.
    """
    examples = materialize(build_model_inputs(contigs).join(labels, CONTIG, "left"))
    model = CompositionModel.fit(
        examples.filter("label IS NOT NULL AND NOT held_out"), balanced
    )
    return model, model.predict(examples)


def held_out_recall(predictions: DataFrame) -> DataFrame:
    """Compute recall on the held-out contigs for each label, plus an overall row labelled ``all``."""
    return (
        predictions.filter("held_out AND label IS NOT NULL")
        .selectExpr("label", "label <=> predicted AS correct")
        .rollup("label")
        .agg(
            *exprs(
                "count(*) AS contigs", "count_if(correct) / count(*) AS share_correct"
            )
        )
        .fillna({"label": "all"})
    )
