"""Exact top-k vector search, pruned by segment statistics (Hwang, Han and Ahn 2012).

On a segment of ``n`` components, the squared distance between two vectors is at least
``n * ((mean - mean')^2 + (std - std')^2)``. Shorter segments cost more but give tighter bounds, so
pairs are pruned from coarse to fine, and only the remaining pairs are scored exactly. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, the same statistics give an upper bound on the inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from strandloom.llm.corpus import store
from strandloom.operators.ordering import top_n_per_group

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1024
_VALUES_PER_BATCH = 1 << 17
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9


def is_valid_vector_sql(vector: str) -> str:
    """Return a SQL predicate checking that a vector is non-null and all its components are finite."""
    return f"forall({vector}, x -> coalesce(abs(double(x)) < double('inf'), false))"


def compute_segment_statistics(vectors: np.ndarray, segment_size: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled so their distances lower-bound vector distances."""
    starts = np.arange(0, vectors.shape[1], segment_size)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    sum_sq_deviations = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_sq_deviations)])


class _VectorBlock:
    """Vectors sorted by id, with their segment statistics from the coarsest level to the finest."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by("vec_id")
        values = pc.list_flatten(table["vector"]).to_numpy()
        self.ids = table["vec_id"].to_numpy()
        self.vectors = np.zeros((len(table), width), values.dtype)
        self.vectors[
            np.arange(width) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        ] = values
        float_vectors = self.vectors.astype(np.float64)
        self.squares = np.einsum("ij,ij->i", float_vectors, float_vectors)
        segment_sizes = [size for size in (512, 128, 32, 8) if size < width] + [2]
        self.levels = [
            compute_segment_statistics(float_vectors, size) for size in segment_sizes
        ]


@dataclass(frozen=True)
class _TileSearch:
    k: int
    width: int
    by_distance: bool
    skip_own_id: bool

    def best_matches(
        self, query_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        queries = _VectorBlock(query_table, self.width)
        candidates = _VectorBlock(candidate_table, self.width)
        batches = np.array_split(
            np.arange(len(query_table)), len(query_table) // _QUERY_BATCH_SIZE + 1
        )
        results = [self._scan(queries, rows, candidates) for rows in batches]
        query_idx, match_idx, scores = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "query_id": queries.ids[query_idx],
                "vec_id": candidates.ids[match_idx],
                "score": scores,
            }
        )

    def _scan(
        self, queries: _VectorBlock, rows: np.ndarray, candidates: _VectorBlock
    ) -> tuple[np.ndarray, ...]:
        """Find the top ``k`` matches per query, using its current k-th best score as the pruning threshold."""
        thresholds = np.full(len(queries.ids), -np.inf)
        top_k = rows[:0], rows[:0], np.zeros(0, queries.vectors.dtype)
        for columns in self._growing_slices(len(candidates.ids)):
            query_idx, match_idx = self._survivors(
                queries, rows, candidates, columns, thresholds[rows]
            )
            scores = self._exact_scores(queries, query_idx, candidates, match_idx)
            meets_threshold = scores >= thresholds[query_idx]
            query_idx, match_idx, scores = (
                np.concatenate([old, new[meets_threshold]])
                for old, new in zip(top_k, (query_idx, match_idx, scores))
            )
            order = np.lexsort((match_idx, -scores, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_idx = order[rank < self.k]
            kth_idx = order[rank == self.k - 1]
            thresholds[query_idx[kth_idx]] = scores[kth_idx]
            top_k = query_idx[top_idx], match_idx[top_idx], scores[top_idx]
        return top_k

    def _growing_slices(self, count: int) -> Iterator[np.ndarray]:
        """Yield growing index batches, starting small because nothing can be pruned until a threshold is known."""
        start = 0
        while start < count:
            end = min(start + min(start + self.k, _CANDIDATE_BATCH_SIZE), count)
            yield np.arange(start, end)
            start = end

    def _survivors(
        self, queries, rows, candidates, columns, thresholds
    ) -> tuple[np.ndarray, np.ndarray]:
        sq_norms = queries.squares[rows, None] + candidates.squares[columns]
        max_sq_dist = (
            -thresholds[:, None]
            if self.by_distance
            else sq_norms - 2 * thresholds[:, None]
        )
        max_sq_dist = max_sq_dist + _TOLERANCE * sq_norms
        pair_mask = (queries.ids[rows, None] != candidates.ids[columns]) | (
            not self.skip_own_id
        )
        for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
            pair_mask &= (
                sq_norms - 2 * query_stats[rows] @ candidate_stats[columns].T
                <= max_sq_dist
            )
            if not (active := pair_mask.any(axis=0)).all():
                columns = columns[active]
                pair_mask = pair_mask[:, active]
                sq_norms = sq_norms[:, active]
                max_sq_dist = max_sq_dist[:, active]
        row_idx, column_idx = np.nonzero(pair_mask)
        return rows[row_idx], columns[column_idx]

    def _exact_scores(self, queries, query_idx, candidates, match_idx) -> np.ndarray:
        scores = np.zeros(len(query_idx), queries.vectors.dtype)
        batch_size = ceil(_VALUES_PER_BATCH / self.width)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        ):
            left = queries.vectors.take(query_idx[batch], 0)
            right = candidates.vectors.take(match_idx[batch], 0)
            if self.by_distance:
                left, right = left - right, right - left
            scores[batch] = np.einsum("ij,ij->i", left, right)
        return scores


def _materialize_vectors(
    df: DataFrame, element_type: str
) -> tuple[DataFrame, int, int]:
    vectors = store(
        df.filter(f"vec_id IS NOT NULL AND {is_valid_vector_sql('embedding')}")
        .selectExpr(
            "CAST(vec_id AS bigint) AS vec_id",
            f"CAST(embedding AS array<{element_type}>) AS vector",
        )
        .distinct()
    )
    return (
        vectors,
        *vectors.selectExpr(
            "greatest(count(*), 1)", "greatest(max(size(vector)), 1)"
        ).first(),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: Literal["inner_product", "distance"] = "inner_product",
    skip_own_id: bool = True,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product or the negative squared distance, and ties go to the smaller id. Integer vectors get bigint
    scores, which are exact unless they overflow.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated, and different queries with the same id share a ranking. Short and empty vectors are
    zero-padded. A query returns fewer rows if there are fewer candidates, and none if either input is empty.

    Both inputs are hash-partitioned into blocks of about ``block_values`` components, and each task searches
    one pair of blocks. Nothing is broadcast, and copies of a vector are distributed across the blocks.
    """
    if k < 1 or metric not in ("inner_product", "distance"):
        raise ValueError(
            "k must be positive, and the metric 'inner_product' or 'distance'"
        )
    input_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries, query_count, query_width = _materialize_vectors(queries, element_type)
    candidates, candidate_count, candidate_width = _materialize_vectors(
        candidates, element_type
    )
    search = _TileSearch(
        k, max(query_width, candidate_width), metric == "distance", skip_own_id
    )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    query_blocks = ceil(query_count * search.width / block_values)
    candidate_blocks = max(
        ceil(candidate_count * search.width / block_values),
        min(
            ceil(parallelism / query_blocks),
            ceil(candidate_count / _CANDIDATE_BATCH_SIZE),
        ),
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        return df.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id, vector), {num_blocks})) AS {block_col}",
            f"explode(sequence(0, {num_other_blocks - 1})) AS {other_block_col}",
        ).groupBy("query_block", "candidate_block")

    matches = (
        group_by_tile(
            queries, "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        .cogroup(
            group_by_tile(
                candidates,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(
            lambda query_table, candidate_table: search.best_matches(
                query_table, candidate_table
            ),
            f"query_id bigint, vec_id bigint, score {element_type}",
        )
    )
    ranked = top_n_per_group(matches, ["query_id"], "score DESC, vec_id", k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
