"""Find the top unused BM25 neighbours for a block of seed documents, merged across all index shards.

A document *number* encodes its shard and its index within that shard. A match's sort *key* is its score
followed by a hash of both document numbers, so that duplicate texts do not all compete for the same documents.

Documents are randomly sharded, so each shard emits only about twice its expected share of the top matches,
plus a cutoff marker with the key of the best match it omitted. The merged list is truncated at the highest
cutoff and is exact up to that point. A task that searches several shards can therefore skip matches that
score below an earlier cutoff.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.blobs import (
    Arrays,
    concat_columns,
    pack_arrays,
    split_by,
    unpack_arrays,
)
from strandloom.llm.bm25 import InvertedIndex, Queries
from strandloom.llm.words import mix64, run_starts

_MATCHES_PER_MERGE = 1 << 17
_MATCH_BATCH_SIZE = 1 << 14
_SPARE_MATCHES = 3
_MIN_GROUPS = 128


@dataclass(frozen=True)
class Seeds:
    """Query documents: their document ``numbers``, remaining token counts (``left``) and full-text ``queries``."""

    numbers: np.ndarray
    left: np.ndarray
    queries: Queries

    def pack(self) -> bytes:
        return pack_arrays([self.numbers, self.left, *vars(self.queries).values()])

    @classmethod
    def load(cls, blob: bytes) -> Seeds:
        doc_numbers, remaining, *query_arrays = unpack_arrays(blob)
        return cls(doc_numbers, remaining, Queries(*query_arrays))


def decode_scores(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32).astype(np.int32).view(np.float32)


def _top_matches_per_seed(matches: Arrays, depth: int) -> list[np.ndarray]:
    """Return the top ``depth`` matches (seed, key, document number, remaining tokens) per seed, best first.

    A match with zero remaining tokens is a cutoff marker: all better matches are kept and worse ones dropped.
    """
    order = np.argsort(-matches[1])
    order = order[np.sort(matches[0][order] << 32 | np.arange(len(order))) & 0xFFFFFFFF]
    seed_indices, keys, doc_numbers, remaining = (column[order] for column in matches)
    starts = run_starts(seed_indices)
    group_starts = np.repeat(starts, np.diff(starts, append=len(seed_indices)))
    remaining[np.arange(len(seed_indices)) - group_starts == depth] = 0
    prior_cutoffs = np.cumsum(remaining == 0) - (remaining == 0)
    selected = np.flatnonzero(prior_cutoffs == prior_cutoffs[group_starts])
    return [column[selected] for column in (seed_indices, keys, doc_numbers, remaining)]


def _candidates(
    score_batches: Iterable[np.ndarray], min_scores: np.ndarray, depth: int
) -> Iterator[Arrays]:
    """Yield (row, column, score) for a small superset of each row's top ``depth`` + 1, subject to ``min_scores``."""
    buffer, num_buffered, row_offset = [], 0, 0
    for scores in score_batches:
        num_rows, num_cols = scores.shape
        # Each group maximum is itself a match, so enough matches reach the threshold, with few extras.
        num_groups = min(max(4 * depth + 4, _MIN_GROUPS), num_cols)
        group_maxima = (
            scores[:, : num_cols // num_groups * num_groups]
            .reshape(num_rows, -1, num_groups)
            .max(axis=1)
        )
        thresholds = np.maximum(
            np.sort(group_maxima)[:, max(num_groups - depth - 1, 0)],
            min_scores[row_offset : row_offset + num_rows],
        )
        flat_indices = np.flatnonzero(scores >= thresholds[:, None])
        buffer.append(
            (
                row_offset + flat_indices // num_cols,
                flat_indices % num_cols,
                scores.take(flat_indices),
            )
        )
        num_buffered = num_buffered + len(flat_indices)
        row_offset = row_offset + num_rows
        if num_buffered >= _MATCH_BATCH_SIZE or row_offset == len(min_scores):
            yield concat_columns(buffer)
            buffer, num_buffered = [], 0


def _search_shard(
    shard: int,
    index: InvertedIndex,
    remaining: np.ndarray,
    seeds: Seeds,
    depth: int,
    min_scores: np.ndarray,
) -> Iterator[Arrays]:
    """Yield the shard's top matches per seed, skipping those below the seed's minimum score."""
    unused_indices = np.flatnonzero(remaining)
    for seed_indices, columns, scores in _candidates(
        index.scores(seeds.queries, remaining > 0), min_scores, depth
    ):
        doc_indices = unused_indices[columns]
        doc_numbers = shard << 32 | doc_indices
        tiebreakers = (
            mix64(
                mix64(seeds.numbers[seed_indices].view(np.uint64))
                + doc_numbers.view(np.uint64)
            )
            >> 32
        )
        keys = scores.view(np.int32).astype(np.int64) << 32 | tiebreakers.view(np.int64)
        yield _top_matches_per_seed(
            [seed_indices, keys, doc_numbers, remaining[doc_indices]], depth
        )


def find_top_neighbours(
    pool_df: DataFrame, shards: int, block_df: DataFrame, depth: int
) -> DataFrame:
    """Return serialized ``matches``, up to ``depth`` per seed, for each ``group`` of consecutive :class:`Seeds`.

    ``pool_df`` has ``shard``, ``index`` and ``left`` for each shard with unused tokens; ``shards`` is their count.
    ``block_df`` is a single row with the serialized ``seeds`` and the join key ``is_open`` set to true.
    """
    shard_depth = min(2 * ceil(depth / shards) + _SPARE_MATCHES, depth)
    group_size = ceil(_MATCHES_PER_MERGE / depth)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = None
        for row in (row for batch in batches for row in batch.to_struct_array()):
            if seeds is None:
                seeds = Seeds.load(row["seeds"].as_py())
                min_scores = np.zeros(len(seeds.queries), np.float32)
            index, (remaining, _) = InvertedIndex.load(
                row["index"].as_py()
            ), unpack_arrays(row["left"].as_py())
            shard_matches = concat_columns(
                _search_shard(
                    row["shard"].as_py(),
                    index,
                    remaining,
                    seeds,
                    shard_depth,
                    min_scores,
                )
            )
            seed_indices, keys, _, token_counts = shard_matches
            min_scores[seed_indices[token_counts == 0]] = decode_scores(
                keys[token_counts == 0]
            )
            for group, matches in split_by(seed_indices // group_size, shard_matches):
                yield pa.record_batch(
                    {"group": [group], "matches": [pack_arrays(matches)]}
                )

    def merge_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            merged = [
                _top_matches_per_seed(
                    concat_columns(
                        [*merged, *map(unpack_arrays, batch["matches"].to_pylist())]
                    ),
                    depth,
                )
            ]
        yield pa.record_batch(
            {"group": batch["group"][:1], "matches": [pack_arrays(merged[0])]}
        )

    schema = "group bigint, matches binary"
    # Use a broadcast join for the seeds: each Python broadcast variable leaves a file on every executor for a while.
    seeds_df = block_df.select("is_open", "seeds").hint("broadcast")
    joined_df = pool_df.selectExpr("*", "unused > 0 AS is_open").join(
        seeds_df, "is_open"
    )
    return (
        joined_df.mapInArrow(search_partition, schema)
        .groupBy("group")
        .applyInArrow(merge_matches, schema)
    )
