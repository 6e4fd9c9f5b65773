"""Hard negative mining for contrastive training, using the method of Four Russians (Arlazarov et al. 1970).

Candidate vectors are split into bit planes, with eight components of a plane packed into each byte. The
byte indexes a lookup table of the 256 precomputed subset sums of the anchor's matching eight components.
Adding the lookups and shifting between planes gives the exact inner product without multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strandloom.functions.sql import exprs
from strandloom.llm.corpus import store, store_with_metric
from strandloom.llm.vector_search import is_valid_vector_sql
from strandloom.llm.words import to_blobs, from_blobs
from strandloom.operators.ordering import top_n_per_group
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.parallel import repartition_finely
from strandloom.runtime.scratch import frees_scratch

# Batch sizes that keep the anchor lookup tables and the candidates' partial sums in the CPU cache.
_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 512
_VALUE_BATCH_SIZE = 1 << 17
_MIN_BLOCK_SIZE = 1024
_TILE_KEYS = ["cell", "anchor_block", "candidate_block"]
_PAIR_KEYS = ["anchor_id", "positive_id"]
_POSITIVE_COLUMNS = [*_PAIR_KEYS, "positive_score"]
_NEGATIVE_COLUMNS = [*_POSITIVE_COLUMNS, "negative_id", "negative_score"]

# Takes an anchor row plus the candidates' ids, scores and same-label mask, and yields output rows.
_Selector = Callable[
    [dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, ...]]
]


def _smallest_int_dtype(bound: float) -> type[np.signedinteger]:
    return np.int16 if bound < 2**15 else np.int32 if bound < 2**31 else np.int64


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def bit_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Pack two's complement bit planes, sign first, into bytes indexed by (vector, plane, component group)."""
    planes = ((vectors >> bit & 1).astype(bool) for bit in reversed(range(bits)))
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little") for plane in planes], axis=1
    )


class SubsetSums:
    """Subset-sum lookup tables for a batch of anchors, one table per group of eight components."""

    def __init__(self, anchors: np.ndarray):
        self._bound = np.abs(anchors.astype(float)).sum(axis=1).max()
        groups = anchors.T.reshape(-1, 8, len(anchors)).astype(
            _smallest_int_dtype(self._bound)
        )
        self._tables = np.zeros((len(groups), 256, len(anchors)), groups.dtype)
        for bit in range(8):
            self._tables[:, 1 << bit : 2 << bit] = (
                self._tables[:, : 1 << bit] + groups[:, None, bit]
            )

    def _plane_sums(self, plane: np.ndarray) -> np.ndarray:
        sums = self._tables[0].take(plane[0], axis=0)
        for table, subsets in zip(self._tables[1:], plane[1:]):
            sums += table.take(subsets, axis=0)
        return sums

    def inner_products(self, planes: np.ndarray) -> np.ndarray:
        """Compute the anchor-by-candidate score matrix from the candidates' :func:`bit_planes`."""
        dtype = _smallest_int_dtype(self._bound * 2.0 ** planes.shape[1])
        scores = np.empty((self._tables.shape[2], len(planes)), dtype)
        for offset in range(0, len(planes), _CANDIDATES_AT_ONCE):
            batch_slice = slice(offset, offset + _CANDIDATES_AT_ONCE)
            sign_plane, *value_planes = planes[batch_slice].transpose(1, 2, 0)
            total = -self._plane_sums(sign_plane).astype(dtype)
            for plane in value_planes:
                total <<= 1
                total += self._plane_sums(plane)
            scores[:, batch_slice] = total.T
        return scores


def _top_k_indices(scores: np.ndarray, mask: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top ``count`` scores where ``mask`` is true. Ties go to the lower index."""
    indices = np.flatnonzero(mask)
    if len(indices) > count:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -count)[-count]
        ]
    return indices[np.argsort(~scores[indices], kind="stable")[:count]]


def _choose_positives(
    count: int, anchor: dict, ids: np.ndarray, scores: np.ndarray, alike: np.ndarray
):
    for index in _top_k_indices(scores, alike & (ids != anchor["vec_id"]), count):
        yield anchor["vec_id"], ids[index], scores[index]


def _choose_negatives(
    count: int,
    band: tuple[int, int],
    anchor: dict,
    ids: np.ndarray,
    scores: np.ndarray,
    alike: np.ndarray,
):
    for positive in anchor["positives"]:
        score = positive["positive_score"]
        low = -(-band[0] * score // 100)
        high = band[1] * score // 100
        for index in _top_k_indices(
            scores, ~alike & (scores >= low) & (scores <= high), count
        ):
            yield anchor["vec_id"], positive["positive_id"], score, ids[index], scores[
                index
            ]


def _scan_tile(
    anchors: pa.Table, candidates: pa.Table, width: int, selector: _Selector
) -> Iterator[tuple]:
    if not (len(anchors) and len(candidates)):
        return
    candidates = candidates.sort_by("vec_id")
    planes = from_blobs(candidates["planes"], np.uint8)[0].reshape(
        len(candidates), -1, width // 8
    )
    ids = candidates["vec_id"].to_numpy()
    labels = pc.unique(candidates["label"])
    candidate_labels = pc.index_in(candidates["label"], labels).to_numpy()
    anchor_labels = pc.fill_null(pc.index_in(anchors["label"], labels), -1).to_numpy()
    batch_size = min(ceil(_VALUE_BATCH_SIZE / width), _ANCHORS_AT_ONCE)
    for offset in range(0, len(anchors), batch_size):
        batch = anchors.slice(offset, batch_size)
        products = SubsetSums(_as_matrix(batch["vector"], width)).inner_products(planes)
        rows = batch.drop_columns("vector").to_pylist()
        for anchor, label, scores in zip(rows, anchor_labels[offset:], products):
            yield from selector(anchor, ids, scores, candidate_labels == label)


class _CandidateTable:
    """A materialized table of every vector's bit planes, scored against anchors block by block."""

    def __init__(self, vectors: DataFrame, block_values: int):
        magnitude_expr = "greatest(max(array_max(vector)), ~min(array_min(vector)), 0)"
        num_rows, width, magnitude = vectors.selectExpr(
            "count(*)", "max(size(vector))", magnitude_expr
        ).first()
        self._width = width = 8 * ceil((width or 1) / 8)
        bits = magnitude.bit_length() + 1
        step = ceil(_VALUE_BATCH_SIZE / width)
        rows_per_core = ceil(
            num_rows / vectors.sparkSession.sparkContext.defaultParallelism
        )
        self._block = min(
            ceil(block_values / width), max(rows_per_core, _MIN_BLOCK_SIZE)
        )
        self.blocks = max(ceil(num_rows / self._block), 1)

        def pack_planes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch.slice(start, step)
                for batch in batches
                for start in range(0, len(batch), step)
            ):
                planes = bit_planes(_as_matrix(chunk["vector"], width), bits)
                blobs = to_blobs(planes.ravel(), np.full(len(chunk), planes[0].size))
                yield pa.record_batch(
                    {
                        "vec_id": chunk["vec_id"],
                        "label": chunk["label"],
                        "planes": blobs,
                    }
                )

        self._rows = store(
            vectors.mapInArrow(
                pack_planes, "vec_id bigint, label string, planes binary"
            )
        )

    def scan(
        self,
        anchors: DataFrame,
        num_cells: int,
        selector: _Selector,
        columns: list[str],
    ) -> DataFrame:
        """Hash labels into ``num_cells`` cells and score each anchor against every candidate in its cell."""
        width = self._width
        cell_expr = f"pmod(xxhash64(label), {num_cells}) AS cell"
        sides = {
            "anchor": anchors.selectExpr("*", cell_expr),
            "candidate": self._rows.selectExpr("*", cell_expr),
        }
        anchor_blocks, candidate_blocks = (
            df.groupBy("cell").agg(
                *exprs(f"ceil(count(*) / {self._block}) AS {side}_blocks")
            )
            for side, df in sides.items()
        )
        block_counts = apply_join_hint(
            *store_with_metric(anchor_blocks.join(candidate_blocks, "cell"))
        )

        def group_by_tile(side: str, other_side: str):
            replicated = (
                sides[side]
                .join(block_counts, "cell")
                .selectExpr(
                    *sides[side].columns,
                    f"pmod(xxhash64(vec_id), {side}_blocks) AS {side}_block",
                    f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
                )
            )
            return repartition_finely(replicated, _TILE_KEYS).groupBy(_TILE_KEYS)

        def score_tile(tile_anchors: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            selected = np.fromiter(
                _scan_tile(tile_anchors, tile_candidates, width, selector),
                (np.int64, len(columns)),
            )
            return pa.table(dict(zip(columns, selected.T)))

        schema = ", ".join(f"{name} bigint" for name in columns)
        return (
            group_by_tile("anchor", "candidate")
            .cogroup(group_by_tile("candidate", "anchor"))
            .applyInArrow(score_tile, schema)
        )


def _distinct_vectors(rows: DataFrame, is_anchor: Column) -> DataFrame:
    return (
        rows.filter(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_valid_vector_sql('embedding')}"
        )
        .select(
            *exprs("bigint(vec_id) AS vec_id", "string(label) AS label"),
            F.col("embedding").cast("array<bigint>").alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        .groupBy("vec_id")
        .agg(
            *exprs(
                "min(struct(label, vector)) AS first", "bool_or(is_anchor) AS is_anchor"
            )
        )
        .select("vec_id", "first.*", "is_anchor")
    )


@frees_scratch
def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band_pct: tuple[int, int] = (50, 95),
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return training triplets: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``rows`` needs ``vec_id``, ``label`` and an integer ``embedding``, so quantize floats first. Scores
    are inner products with the anchor and are exact as long as they fit in a bigint. Each anchor is
    paired with the top ``positives`` other rows that share its label. Each pair gets the top
    ``negatives`` rows with a different label whose score, as a percentage of the positive's, lies in
    ``band_pct`` (inclusive). Rows below the band add little training signal, and rows above it are
    probably mislabelled. Ties go to the smaller id.

    Rows with a null id, label, vector or vector component are dropped, and a null ``is_anchor`` is
    treated as false. Rows are deduplicated by id, keeping the smallest label (compared as a string) and
    then the smallest vector. Short and empty vectors are zero-padded. Positives with no negative in the
    band are omitted, other columns are ignored, and empty input returns an empty result.

    Each task scores one anchor block against one candidate block, each of about ``block_values``
    components. Rows are hashed to blocks by id, so a frequent label or vector does not cause skew. The
    search for positives is limited to the hash cell of the anchor's label.
    """
    if (
        min(positives, negatives, block_values) < 1
        or not 0 <= band_pct[0] <= band_pct[1]
    ):
        raise ValueError(
            "counts must be positive, and the band must run upwards from 0 or more"
        )
    if not isinstance(
        rows.select("embedding").schema[0].dataType.elementType, IntegralType
    ):
        raise TypeError("embedding must hold integers")
    vectors = store(_distinct_vectors(rows, is_anchor))
    candidates = _CandidateTable(vectors, block_values)
    anchors = vectors.filter("is_anchor").drop("is_anchor")

    positive_pairs = candidates.scan(
        anchors,
        candidates.blocks,
        partial(_choose_positives, positives),
        _POSITIVE_COLUMNS,
    )
    top_positives = (
        top_n_per_group(
            positive_pairs,
            ["anchor_id"],
            "positive_score DESC, positive_id",
            positives,
            "place",
        )
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(*exprs("collect_list(struct(positive_id, positive_score)) AS positives"))
    )
    paired_anchors = store(anchors.join(top_positives, "vec_id"))
    triplets = candidates.scan(
        paired_anchors,
        1,
        partial(_choose_negatives, negatives, band_pct),
        _NEGATIVE_COLUMNS,
    )
    ranked = top_n_per_group(
        triplets, _PAIR_KEYS, "negative_score DESC, negative_id", negatives, "rank"
    )
    return ranked.select(
        *_PAIR_KEYS, "rank", "negative_id", "positive_score", "negative_score"
    )
