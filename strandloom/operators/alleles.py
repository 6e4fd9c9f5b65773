"""Estimate resistance allele abundance per sample when most reads map equally well to several alleles.

Read pairs with the same candidate alleles form an equivalence class (``tie``), and only their count is needed
downstream. Alleles not connected through these classes are independent, so each connected component is a
separate mixture model (Li and Dewey 2011). Components are fitted in parallel tasks. For a component too large
for one task, each iteration runs as a Spark aggregation over its equivalence classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.letters import dictionary_encode_sorted
from strandloom.functions.mixtures import fit_mixtures
from strandloom.functions.sql import exprs
from strandloom.operators.components import (
    compute_component_labels,
    partition_by_component,
)
from strandloom.operators.mapping import MIN_SEEDS, SEED_LENGTH
from strandloom.operators.reads import split_mates
from strandloom.operators.site_index import SiteIndex
from strandloom.runtime.limits import TASK_ROWS, apply_join_hint
from strandloom.runtime.scratch import materialize, materialize_with_count
from strandloom.schemas import PAIR

_ALLELE_KEY = ["sample_name", "ref_id"]
_MIXTURE_KEY = ["sample_name", "component"]


def build_equivalence_classes(pairs: DataFrame, alleles: DataFrame) -> DataFrame:
    """Group read pairs into equivalence classes by their candidate alleles.

    Returns one row per sample, class (``tie``) and candidate ``ref_id``, with the class's number of
    candidates (``rivals``) and read pairs (``pairs``).

    A mate's score is the seed count of its best placement on an allele, regardless of k-mer frequency. A
    pair's candidates are the alleles with the highest sum of both mates' scores.
    """
    index = SiteIndex(alleles.select("ref_id", "seq"), SEED_LENGTH)
    return (
        index.placements(split_mates(pairs, ["seq"]), MIN_SEEDS)
        .repartition(*PAIR)
        .groupBy(*PAIR, "ref_id")
        .agg(
            *exprs("max(if(mate = 1, seeds, 0)) + max(if(mate = 2, seeds, 0)) AS score")
        )
        .selectExpr(
            "*",
            f"rank() OVER (PARTITION BY {', '.join(PAIR)} ORDER BY score DESC) AS place",
        )
        .filter("place = 1")
        .groupBy(*PAIR)
        .agg(*exprs("sort_array(collect_list(ref_id)) AS candidates"))
        .groupBy("sample_name", "candidates")
        .count()
        .selectExpr(
            "*", "sha2(to_json(candidates), 256) AS tie", "size(candidates) AS rivals"
        )
        .selectExpr(
            "sample_name",
            "tie",
            "rivals",
            "count AS pairs",
            "explode(candidates) AS ref_id",
        )
    )


def _fit_in_task(ties: pa.Table, tolerance: float) -> pa.Table:
    ties = ties.sort_by([("tie", "ascending"), ("ref_id", "ascending")])
    (ref_ids, allele_idx), (_, class_idx) = dictionary_encode_sorted(
        ties["ref_id"]
    ), dictionary_encode_sorted(ties["tie"])
    num_pairs, num_candidates, lengths = (
        ties[name].to_numpy() for name in ("pairs", "rivals", "allele_len")
    )

    def evaluate(estimates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        density = np.bincount(class_idx, estimates[allele_idx] / lengths)[class_idx]
        factors = num_pairs / lengths / density
        log_likelihood = num_pairs / num_candidates * np.log(density)
        return np.bincount(allele_idx, factors), np.bincount(allele_idx, log_likelihood)

    mixture_ids = compute_component_labels(
        len(ref_ids), allele_idx, allele_idx[np.searchsorted(class_idx, class_idx)]
    )
    estimates = fit_mixtures(
        np.bincount(allele_idx, num_pairs / num_candidates),
        mixture_ids,
        evaluate,
        tolerance,
    )
    sample_names = pa.repeat(ties["sample_name"][0], len(ref_ids))
    return pa.table(
        {"sample_name": sample_names, "ref_id": ref_ids, "estimate": estimates}
    )


def _decimal_sum_sql(term: str) -> str:
    """Return SQL for an order-independent decimal sum, so indistinguishable alleles stay exactly equal."""
    return f"double(sum(CAST({term} AS decimal(38, 12))))"


def _evaluate_by_joins(
    ties: DataFrame, alleles: pa.Table, estimates: np.ndarray
) -> tuple[np.ndarray, ...]:
    lookup = alleles.append_column("estimate", [estimates]).append_column(
        "place", [np.arange(len(alleles))]
    )
    density_sql = (
        "sum(estimate / allele_len) OVER (PARTITION BY sample_name, tie) AS density"
    )
    sums = (
        ties.join(
            apply_join_hint(ties.sparkSession.createDataFrame(lookup), len(lookup)),
            _ALLELE_KEY,
        )
        .selectExpr("*", density_sql)
        .groupBy("place")
        .agg(
            *exprs(
                _decimal_sum_sql("pairs / allele_len / density"),
                _decimal_sum_sql("pairs / rivals * ln(density)"),
            )
        )
    )
    return tuple(
        column.to_numpy() for column in sums.toArrow().sort_by("place").columns[1:]
    )


def _fit_by_joins(ties: DataFrame, tolerance: float) -> Iterator[DataFrame]:
    """Fit whole mixtures in batches of about ``taskRows`` alleles, collecting only estimates to the driver."""
    ties = materialize(ties)
    initial_estimates, num_alleles = materialize_with_count(
        ties.groupBy(*_MIXTURE_KEY, "ref_id").agg(
            *exprs(f"{_decimal_sum_sql('pairs / rivals')} AS start")
        )
    )
    mixture_sql = f"xxhash64({', '.join(_MIXTURE_KEY)})"
    batch_sql = f"pmod({mixture_sql}, {ceil(num_alleles / TASK_ROWS.of(ties))})"
    for (batch_id,) in initial_estimates.selectExpr(batch_sql).distinct().collect():
        batch = (
            initial_estimates.filter(f"{batch_sql} = {batch_id}")
            .selectExpr("*", f"{mixture_sql} AS mixture")
            .toArrow()
        )
        alleles = batch.select(_ALLELE_KEY)
        mixture_ids = dictionary_encode_sorted(batch["mixture"])[1]
        evaluate = partial(_evaluate_by_joins, ties, alleles)
        estimates = fit_mixtures(
            batch["start"].to_numpy(), mixture_ids, evaluate, tolerance
        )
        yield materialize(
            ties.sparkSession.createDataFrame(
                alleles.append_column("estimate", [estimates])
            )
        )


def estimate_allele_abundance(
    ties: DataFrame, alleles: DataFrame, tolerance: float = 1e-7
) -> DataFrame:
    """Estimate the read pair count per sample and allele from the output of :func:`build_equivalence_classes`.

    ``est_pairs`` lies between ``unique_pairs`` (pairs with no other equally good match) and ``candidate_pairs``.
    A sample's estimates bring the mean log-likelihood of its pairs within ``tolerance`` of the maximum.
    Alleles with the same length and the same pairs get equal estimates. ``pct_copies`` is an allele's
    percentage of the sample's gene copies, normalized by length because longer alleles yield more pairs.
    """
    allele_metadata = alleles.selectExpr(
        "ref_id", "aro_id", "length(seq) AS allele_len"
    )
    ties = materialize(ties.join(allele_metadata, "ref_id"))
    work_units = partition_by_component(ties.drop("aro_id"), "ref_id", "tie")
    estimates = work_units.bounded.groupBy("sample_name", "unit").applyInArrow(
        lambda unit: _fit_in_task(unit, tolerance),
        "sample_name string, ref_id string, estimate double",
    )
    if work_units.oversized is not None:
        estimates = reduce(
            DataFrame.union, _fit_by_joins(work_units.oversized, tolerance), estimates
        )
    copies_sql = "est_pairs / allele_len"
    return (
        ties.groupBy(*_ALLELE_KEY, "aro_id", "allele_len")
        .agg(
            *exprs(
                "sum(pairs) AS candidate_pairs",
                "sum(if(rivals = 1, pairs, 0)) AS unique_pairs",
            )
        )
        .join(estimates, _ALLELE_KEY)
        .selectExpr(
            "*", "least(greatest(estimate, unique_pairs), candidate_pairs) AS est_pairs"
        )
        .selectExpr(
            *_ALLELE_KEY,
            "aro_id",
            "candidate_pairs",
            "unique_pairs",
            "est_pairs",
            f"100 * ({copies_sql}) / sum({copies_sql}) OVER (PARTITION BY sample_name) AS pct_copies",
        )
    )


def aggregate_gene_abundance(abundance: DataFrame) -> DataFrame:
    """Sum the allele abundance estimates per sample and ``aro_id``."""
    sum_exprs = (f"sum({name}) AS {name}" for name in ("est_pairs", "pct_copies"))
    return abundance.groupBy("sample_name", "aro_id").agg(
        *exprs("count(*) AS alleles", *sum_exprs)
    )
