"""Classify document quality by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandloom.functions.sql import double_literal, exprs
from strandloom.llm.corpus import (
    DOC_KEY_EXPR,
    as_report,
    select_keyed_texts,
    store,
    store_with_metric,
)
from strandloom.llm.crowds import select_representative_digests
from strandloom.llm.groups import GroupTable
from strandloom.llm.kneser_ney import TrigramModel
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.scratch import drop_scratch_tables, frees_scratch

# Quantiles use quantized entropies, so each language needs only a few thousand counters at any corpus size.
_STEPS_PER_NAT = 1000


@frees_scratch
def _score_fold(
    texts: DataFrame, trusted: DataFrame, half: int, **model_options: int
) -> DataFrame:
    """Compute cross-entropies for one fold, using a model trained on the other fold's trusted texts."""
    in_fold = f"pmod(xxhash64(text), 2) = {half}"
    other_fold_df = texts.filter(f"NOT {in_fold}").selectExpr("doc.id", "text")
    training_df = store(
        other_fold_df.join(trusted, "id", "left_semi").select("text").distinct()
    )
    model = TrigramModel(training_df, **model_options)
    drop_scratch_tables(training_df)
    return store(model.cross_entropy(texts.filter(in_fold)))


def _entropy_threshold(quantile: float, margin: float) -> str:
    """Build a SQL aggregate for the maximum accepted entropy; null without calibration (``witness``) rows."""
    quantized = f"if(witness, ceil(entropy * {_STEPS_PER_NAT}), NULL)"
    median, upper = (
        f"percentile({quantized}, {double_literal(level)}) / {_STEPS_PER_NAT}"
        for level in (0.5, quantile)
    )
    return f"{upper} + {double_literal(margin)} * ({upper} - {median})"


@frees_scratch
def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    margin: float = 0.5,
    pooling: int = 10,
    **model_options: int,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold``, ``keep`` and ``text_digest`` per document.

    A :class:`TrigramModel` is trained with ``model_options`` on the documents whose ``doc_id`` is in
    ``trusted_ids``. Texts are split into two folds by hash, and each fold is scored by a model trained on the
    other, so trusted texts are scored out of sample and can be used to calibrate the thresholds.

    A language's threshold is the ``quantile`` of all its trusted documents' perplexities, raised by
    ``margin`` times its distance from their median on the log scale. Documents at or below the threshold are
    kept, so a clean corpus loses almost nothing. Each cluster of duplicates or near-duplicates counts once.
    Each threshold is shrunk towards the global threshold with a weight of ``pooling`` documents, which
    stabilizes it for rare languages. If there are no trusted documents, no threshold applies.

    Null texts and texts without words get a null perplexity and are not kept. Each text is read in full by one
    task, regardless of length. A null ``lang`` is treated as a separate language, and a null id is never
    trusted. Duplicate rows collapse to one with the minimum ``lang``. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0.5 <= quantile <= 1 or pooling < 1:
        raise ValueError("quantile must lie between 0.5 and 1, and pooling be positive")
    ids = trusted_ids.selectExpr("CAST(doc_id AS bigint) AS id").distinct()
    trusted = apply_join_hint(*store_with_metric(ids))
    fold0_df, fold1_df = (
        _score_fold(select_keyed_texts(docs), trusted, fold, **model_options)
        for fold in (0, 1)
    )
    scored_df = store(
        docs.selectExpr(
            DOC_KEY_EXPR, "struct(CAST(lang AS string) AS lang) AS language"
        )
        .groupBy("doc")
        .agg(*exprs("min(language) AS language", "doc.id AS id"))
        .join(fold0_df.union(fold1_df), "doc", "left")
    )
    representatives = select_representative_digests(
        select_keyed_texts(docs)
        .selectExpr("doc.id", "text")
        .join(trusted, "id", "left_semi")
    )
    calibration_df = store(
        scored_df.join(trusted, "id", "left_semi")
        .selectExpr("language", "entropy", "doc.digest", "true AS witness")
        .join(representatives, "digest", "left_semi")
        .filter("entropy IS NOT NULL")
        .distinct()
    )
    language_stats = GroupTable.of(
        calibration_df.unionByName(
            scored_df.select("language"), allowMissingColumns=True
        ),
        "language",
        f"{_entropy_threshold(quantile, margin)} AS own",
        "count(witness) AS witnesses",
    )
    (global_threshold,) = calibration_df.selectExpr(
        _entropy_threshold(quantile, margin)
    ).first()
    global_threshold = (
        "double(NULL)" if global_threshold is None else double_literal(global_threshold)
    )
    threshold_expr = f"({global_threshold} + coalesce((own - {global_threshold}) * witnesses / (witnesses + {pooling}), 0))"
    return as_report(
        language_stats.join(scored_df, spread_by="doc"),
        "language.lang",
        "exp(entropy) AS perplexity",
        f"exp({threshold_expr}) AS threshold",
        f"coalesce(entropy <= {threshold_expr}, entropy IS NOT NULL) AS keep",
    )
