"""Select at most one resistance hit per gene from its ranked protein search hits.

The database contains resistance genes, their susceptible wild types and background proteins. A gene's
first hit determines the outcome: a resistance gene is called, a wild type produces no call, and a
background protein is replaced by the earliest resistance gene that matches almost as well. Hits are
ranked by their line order in the search output, because sorting by score could reorder ties.

All steps use windows partitioned by gene, so the whole selection needs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.functions.identifiers import (
    RESISTANCE_PREFIX,
    VARIANT_TAG,
    WILD_TYPE_PREFIX,
    parse_aro_id,
    parse_contig_id,
)
from strandloom.functions.sql import double_literal, exprs
from strandloom.operators.ordering import first_row_per_group, top_n_per_group
from strandloom.schemas import QUERY
from strandloom.settings import DEFAULTS

MAX_HITS_EXAMINED = 10

_HIT_KIND = f"""CASE
    WHEN startswith(target_id, '{WILD_TYPE_PREFIX}') THEN 'wild_type'
    WHEN startswith(target_id, '{RESISTANCE_PREFIX}') THEN 'resistance'
    ELSE 'background' END"""
_IS_VARIANT = f"contains(target_id, '{VARIANT_TAG}')"
_IS_DIRECT = "(hit_rank = 1 AND kind = 'resistance')"


def _can_rescue(tolerance: str) -> str:
    """Build the SQL predicate for hits that are eligible for rescue.

    Point-mutation variants are excluded: they are too similar to their wild type to trust unless ranked first.
    """
    return f"""coalesce(
        best_kind = 'background' AND kind = 'resistance' AND NOT {_IS_VARIANT}
        AND nanvl(pident, NULL) >= best_pident * (1D - {tolerance})
        AND nanvl(bitscore, NULL) >= best_bitscore * (1D - {tolerance}), false)"""


def first_n_hits(hits: DataFrame, n: int = MAX_HITS_EXAMINED) -> DataFrame:
    """Return each gene's first ``n`` hits in line order, with their ``hit_rank``."""
    return top_n_per_group(hits, QUERY, "line_no", n, "hit_rank")


def with_best_hit(ranked_hits: DataFrame) -> DataFrame:
    """Add each hit's ``kind``, and the kind, identity and score of its gene's first hit."""
    gene_window = f"OVER (PARTITION BY {', '.join(QUERY)} ORDER BY line_no ROWS UNBOUNDED PRECEDING)"
    best_hit_cols = (
        f"first({name}) {gene_window} AS best_{name}"
        for name in ("kind", "pident", "bitscore")
    )
    return ranked_hits.selectExpr("*", f"{_HIT_KIND} AS kind").selectExpr(
        "*", *best_hit_cols
    )


def select_best_hits(hits: DataFrame) -> DataFrame:
    """Return each gene's first hit, with its ``kind``: ``resistance``, ``wild_type`` or ``background``."""
    return first_row_per_group(hits, QUERY, "line_no").selectExpr(
        "*", f"{_HIT_KIND} AS kind"
    )


def select_arg_candidates(
    hits: DataFrame, examined: int = MAX_HITS_EXAMINED
) -> DataFrame:
    """Keep a gene's top ``examined`` hits if they include a resistance hit and the first is not a wild type."""
    has_resistance = (
        f"bool_or(kind = 'resistance') OVER (PARTITION BY {', '.join(QUERY)})"
    )
    return (
        with_best_hit(first_n_hits(hits, examined))
        .selectExpr("*", f"{has_resistance} AS has_resistance")
        .filter("has_resistance AND best_kind != 'wild_type'")
        .selectExpr(*hits.columns, "hit_rank", "kind")
    )


def _first_matching_hit(hits: DataFrame, condition: str, examined: int) -> DataFrame:
    return first_row_per_group(
        with_best_hit(first_n_hits(hits, examined)).filter(condition), QUERY, "line_no"
    )


def rescue_near_best(
    hits: DataFrame,
    tolerance: float = DEFAULTS.rescue_window,
    examined: int = MAX_HITS_EXAMINED,
) -> DataFrame:
    """Return the earliest near-best resistance hit for each gene whose first hit is a background protein.

    Its identity and bit score must both be within the relative ``tolerance`` of the first hit's
    values, ``best_pident`` and ``best_bitscore``.
    """
    return _first_matching_hit(
        hits, _can_rescue(double_literal(tolerance)), examined
    ).drop("kind", "best_kind")


def select_calls(
    hits: DataFrame,
    tolerance: float = DEFAULTS.rescue_window,
    examined: int = MAX_HITS_EXAMINED,
) -> DataFrame:
    """Return top-ranked and ``rescued`` resistance hits, with their contig and ontology ids."""
    return _first_matching_hit(
        hits, f"{_IS_DIRECT} OR {_can_rescue(double_literal(tolerance))}", examined
    ).selectExpr(
        *hits.columns,
        "hit_rank > 1 AS rescued",
        f"{parse_contig_id('query_id')} AS contig_id",
        f"{parse_aro_id('target_id')} AS aro_id",
    )


def annotate_args(
    hits: DataFrame,
    ontology: DataFrame,
    tolerance: float = DEFAULTS.rescue_window,
    examined: int = MAX_HITS_EXAMINED,
) -> DataFrame:
    """Select calls and left-join the ontology, whose columns are null for unmatched ids."""
    return select_calls(hits, tolerance, examined).join(ontology, "aro_id", "left")


def count_filter_outcomes(
    hits: DataFrame, tolerances_permille: Sequence[int] = (0, 5, 10, 20, 50)
) -> DataFrame:
    """Count the genes with each selection outcome, per sample and rescue tolerance."""
    tolerance_expr = (
        f"explode(array({', '.join(map(str, tolerances_permille))})) AS window_permille"
    )
    return (
        with_best_hit(first_n_hits(hits))
        .filter("hit_rank = 1 OR (best_kind = 'background' AND kind = 'resistance')")
        .selectExpr("*", tolerance_expr)
        .groupBy(*QUERY, "window_permille", "best_kind")
        .agg(
            *exprs(
                f"bool_or({_IS_DIRECT} AND {_IS_VARIANT}) AS is_variant",
                f"bool_or({_can_rescue('window_permille / 1000D')}) AS is_rescued",
            )
        )
        .groupBy("sample_name", "window_permille")
        .agg(
            *exprs(
                "count(*) AS genes",
                "count_if(best_kind = 'wild_type') AS wild_type",
                "count_if(best_kind = 'resistance') AS direct",
                "count_if(is_variant) AS direct_variants",
                "count_if(is_rescued) AS rescued",
                "count_if(best_kind = 'background' AND NOT is_rescued) AS background",
            )
        )
    )


def diff_calls(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each gene called in either table as ``inserted``, ``deleted``, ``updated`` or ``unchanged``.

    A call is updated when its ``line_no`` changes. ``differs`` also detects annotation changes.
    """

    def nest_columns(calls: DataFrame, alias: str) -> DataFrame:
        return calls.selectExpr(*QUERY, f"struct({', '.join(new.columns)}) AS {alias}")

    change_type = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN old.line_no != new.line_no THEN 'updated'
        ELSE 'unchanged' END"""
    return (
        nest_columns(old, "old")
        .join(nest_columns(new, "new"), QUERY, "full")
        .selectExpr(
            *QUERY,
            "old.target_id AS old_target_id",
            "new.target_id AS new_target_id",
            f"{change_type} AS change",
            "NOT (old <=> new) AS differs",
        )
    )
