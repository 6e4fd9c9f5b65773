"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

The candidate pairs of a bucket are never enumerated. Identical shingle sets are deduplicated first. Each
bucket is then assigned a pivot, and buckets that share a pivot form a *neighbourhood*, which is verified
in blocks of bounded size. This connects most of a large near-duplicate cluster in linear time. Only the
members outside the main component are then compared with every block, so no edge in a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.letters import as_lists
from strandloom.functions.sql import exprs
from strandloom.llm.corpus import (
    DOC_TYPE,
    as_report,
    select_keyed_texts,
    store,
    store_with_metric,
    exclude_documents,
)
from strandloom.llm.groups import GroupTable, find_duplicate_key_rows
from strandloom.llm.superminhash import (
    ShingleSets,
    SuperMinHash,
    band_buckets,
    rows_per_band,
)
from strandloom.llm.words import to_blobs, chunks, run_starts
from strandloom.operators.components import (
    connected_components,
    compute_component_labels,
)
from strandloom.runtime.scratch import frees_scratch

# Each set counts as at least this many shingles, which bounds the number of sets in a block.
_MIN_WEIGHT = 1024
_SHINGLE_BATCH_SIZE = 4096


def _sketch(texts: DataFrame, shingle_words: int, band_rows: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SuperMinHash()
        for chunk in chunks(batches):
            sets = ShingleSets.of(chunk["text"], shingle_words)
            digests = to_blobs(sets.digests().ravel(), np.full(len(chunk), 2))
            buckets = as_lists(band_buckets(hasher.signatures(sets), band_rows))
            yield pa.record_batch(
                {
                    "doc": chunk["doc"],
                    "n_shingles": sets.sizes,
                    "set_digest": digests,
                    "buckets": buckets,
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        f"doc {DOC_TYPE}, n_shingles bigint, set_digest binary, buckets array<bigint>",
    )


def intersection_sizes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets in a block, using only the shared shingles."""
    order = np.argsort(hashes, kind="stable")
    doc_freqs = np.diff(run_starts(hashes[order]), append=len(order))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(
        [*run_starts(columns // _SHINGLE_BATCH_SIZE), len(columns)]
    ):
        batch_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(sizes), batch_columns[-1] + 1), np.float32)
        incidence[set_indices[start:end], batch_columns] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


@dataclass(frozen=True)
class _SimilarityVerifier:
    threshold: Fraction
    shingle_words: int

    def link(self, rows: pa.Table) -> pa.Table:
        sets = ShingleSets.of(rows["text"].combine_chunks(), self.shingle_words)
        intersection = intersection_sizes(sets.hashes, sets.sizes)
        union = sets.sizes[:, None] + sets.sizes - intersection
        is_similar = (
            self.threshold.denominator * intersection
            >= self.threshold.numerator * union
        )
        src, dst = np.nonzero(is_similar & (intersection > 0))
        labels, label_indices = np.unique(rows["label"].to_numpy(), return_inverse=True)
        roots = labels[
            compute_component_labels(
                len(labels), label_indices[src], label_indices[dst]
            )
        ]
        return pa.table({"src": labels[labels != roots], "dst": roots[labels != roots]})


def _verify_candidates(tiles: DataFrame, verifier: _SimilarityVerifier) -> DataFrame:
    """Compare full shingle sets per ``pivot`` and ``tile``, and return a spanning forest over ``label``.

    Tiles carry the raw texts because they are smaller than their shingle sets.
    """
    grouped = tiles.select("pivot", "tile", "label", "text").groupBy("pivot", "tile")
    return store(
        grouped.applyInArrow(lambda rows: verifier.link(rows), "src bigint, dst bigint")
    )


def _components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.selectExpr("'' AS sample_name", "src", "dst")
    ).drop("sample_name")


def _assign_pivot_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each ``node`` to the ``pivot`` of each of its buckets, and to one of that pivot's ``blocks``.

    The pivot is the most representative member: the one with the largest total bucket size (``company``).
    """
    bucket_members = candidates.selectExpr(
        "node", "company", "weight", "explode(buckets) AS bucket"
    )
    pivots = GroupTable.of(
        bucket_members, "bucket", "max_by(node, (company, node)) AS pivot"
    )
    members = store(
        pivots.join(bucket_members, spread_by="node")
        .select("pivot", "node", "weight")
        .distinct()
    )
    block_counts = GroupTable.of(
        members,
        "pivot",
        f"least(count(*), ceil(sum(weight) / {block_shingles})) AS blocks",
    )
    assignments = block_counts.join(members, spread_by="node")
    return assignments.selectExpr(
        *members.columns, "blocks", "pmod(xxhash64(node), blocks) AS block"
    )


def _build_residual_tiles(
    assignments: DataFrame, edges: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles pairing each block of a neighbourhood with the nodes outside its highest-weight component."""
    labelled = store(
        assignments.join(_components(edges), "node", "left").selectExpr(
            *assignments.columns, "coalesce(component, node) AS label"
        )
    )
    component_stats = labelled.groupBy("pivot", "label").agg(
        *exprs("count(*) AS members", "sum(weight) AS weight")
    )
    pivot_stats = component_stats.groupBy("pivot").agg(
        *exprs(
            "sum(members) AS group_rows",
            "max_by(label, (weight, label)) AS main_label",
            f"ceil((sum(weight) - max(weight)) / {block_shingles}) AS stray_blocks",
        )
    )
    members = GroupTable(pivot_stats.filter("stray_blocks > 0"), "pivot").join(
        labelled, spread_by="node"
    )
    member_tiles_expr = (
        "transform(sequence(0, stray_blocks - 1), stray -> stray * blocks + block)"
    )
    residual_tiles_expr = "transform(sequence(0, blocks - 1), held -> pmod(hash(node), stray_blocks) * blocks + held)"
    tiles_expr = f"array_union({member_tiles_expr}, if(label = main_label, array(), {residual_tiles_expr}))"
    return members.selectExpr(
        "pivot", "node", "label", f"explode({tiles_expr}) AS tile"
    )


@frees_scratch
def _find_near_duplicate_edges(
    sets: DataFrame,
    texts: DataFrame,
    verifier: _SimilarityVerifier,
    block_shingles: int,
) -> DataFrame:
    """Return edges that transitively connect every similar pair of distinct ``sets`` sharing a bucket."""
    weights = sets.selectExpr("node", f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight")
    candidates = store(
        find_duplicate_key_rows(
            sets.selectExpr("node", "explode(buckets) AS bucket"),
            "bucket",
            spread_by="node",
        )
        .groupBy("node")
        .agg(*exprs("sum(group_rows) AS company", "collect_set(bucket) AS buckets"))
        .join(weights, "node")
    )
    assignments, num_multi_block_rows = store_with_metric(
        _assign_pivot_blocks(candidates, block_shingles), "count_if(blocks > 1)"
    )
    node_assignments = assignments.groupBy("node").agg(
        *exprs("sort_array(collect_list((pivot, blocks, block))) AS seats")
    )
    assigned_texts = store(
        texts.selectExpr("doc.id AS node", "text")
        .join(node_assignments.hint("shuffle_hash"), "node")
        .distinct()
    )
    tile_expr = (
        "explode(if(node = pivot, sequence(0, blocks - 1), array(block))) AS tile"
    )
    tiles = assigned_texts.selectExpr("*", "inline(seats)").selectExpr(
        "*", "node AS label", tile_expr
    )
    edges = _verify_candidates(tiles, verifier)
    if not num_multi_block_rows:
        return edges
    residual_tiles = _build_residual_tiles(
        assignments.filter("blocks > 1"), edges, block_shingles
    )
    return edges.union(
        _verify_candidates(
            residual_tiles.join(
                assigned_texts.filter("array_max(seats.blocks) > 1"), "node"
            ),
            verifier,
        )
    )


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_digest`` for each document.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Each document is represented by its
    set of ``shingle_words``-word shingles; a shorter document forms a single shingle. Two documents
    share an edge when their Jaccard similarity is at least ``threshold``, verified on the full sets of
    64-bit shingle hashes. LSH banding misses a pair exactly at the threshold with a probability of at
    most about ``miss_rate``. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``.

    Null texts and texts without words have empty sets, match nothing and are kept. Rows with a null id
    are also kept and have a null component. Duplicate rows produce one output row, different texts with
    the same id share a component, other columns are ignored, and empty input returns an empty result.
    Each text is loaded whole in a single task, regardless of length.

    Each task compares sets totalling about ``block_shingles`` shingles, or up to twice that, regardless
    of bucket size.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words must be positive"
        )
    texts = select_keyed_texts(docs)
    sketches = store(_sketch(texts, shingle_words, rows_per_band(threshold, miss_rate)))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc.id IS NOT NULL")
    agg_exprs = (
        "min(doc.id) AS node",
        "first(n_shingles) AS n_shingles",
        "first(buckets) AS buckets",
    )
    sets = GroupTable.of(valid_sketches, "set_digest", *agg_exprs)
    set_members = sets.join(
        valid_sketches.selectExpr("set_digest", "doc.id AS src"), spread_by="src"
    )
    verifier = _SimilarityVerifier(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    near_duplicate_edges = _find_near_duplicate_edges(
        sets.table, texts, verifier, block_shingles
    )
    edges = (
        set_members.filter("group_rows > 1 AND src != node")
        .selectExpr("src", "node AS dst")
        .union(near_duplicate_edges)
    )

    documents = sketches.selectExpr("doc", "n_shingles", "doc.id AS node").distinct()
    labelled = documents.join(_components(edges), "node", "left")
    component_expr = "coalesce(component, node)"
    return store(
        as_report(
            labelled,
            "n_shingles",
            f"{component_expr} AS component_id",
            f"{component_expr} <=> node AS kept",
        )
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as ``kept``, deduplicating repeated rows."""
    return exclude_documents(
        docs, near_duplicate_groups(docs, **options).filter("NOT kept"), once=True
    )
