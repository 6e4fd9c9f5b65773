"""Pack related documents into training sequences by lexical retrieval (Staniszewski et al. 2023).

Each window starts with a seed document, whose full text is the query for its top unused neighbours in the
corpus. The neighbours fill the window in rank order. A document that overflows continues through every window
it can fill completely, and its remainder returns to the pool, so only the final window can be partly filled.
The shortest documents are used as seeds first, since they leave the most space and have the cheapest queries.

Seeds are processed in blocks of bounded size, and each block is broadcast to all index shards. Remaining token
counts are tracked in a state table, separate from the index, which is updated by a join after each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from strandloom.functions.blobs import (
    Arrays,
    concat_columns,
    pack_arrays,
    unpack_arrays,
)
from strandloom.functions.letters import concat_ranges
from strandloom.functions.sql import exprs
from strandloom.llm.bm25 import InvertedIndex, Queries, index_shards, build_postings
from strandloom.llm.corpus import (
    deduplicate_by_key,
    select_keyed_texts,
    store,
    store_with_metric,
)
from strandloom.llm.neighbours import Seeds, find_top_neighbours, decode_scores
from strandloom.llm.tokenizing import TextEncoder
from strandloom.llm.words import to_blobs, chunks, counts_to_offsets
from strandloom.runtime.limits import NARROW_ROW_BYTES, apply_join_hint
from strandloom.runtime.parallel import share
from strandloom.runtime.scratch import drop_scratch_tables, frees_scratch

# Shard sizing: estimated bytes per token, and the minimum token count assumed per document.
_TOKEN_BYTES, _LEAST_TOKENS = 3, 128
# Minimum number of neighbours requested per seed.
_MIN_DEPTH = 128
# A span places ``length`` of a document's remaining tokens (``left``) at a ``position`` in its block.
_SPAN_FIELDS = {
    "place": "bigint",
    "left": "bigint",
    "length": "bigint",
    "position": "bigint",
    "relevance": "double",
}
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "relevance double, ids binary"
)


def _build_shards(texts: DataFrame, shards: int, encoder: Broadcast) -> DataFrame:
    """Tokenize and index the texts into one row per shard, with documents ordered independently of the input."""

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if nonempty_batches := list(filter(len, batches)):
            table = pa.Table.from_batches(nonempty_batches)
            token_ids, token_counts = concat_columns(
                encoder.value.encode(chunk["text"])
                for chunk in chunks(nonempty_batches)
            )
            blobs = {
                "ids": pack_arrays([token_ids, token_counts]),
                "left": pack_arrays([token_counts, token_counts]),
            }
            values = {
                "shard": table["shard"][0].as_py(),
                **blobs,
                **build_postings(table),
            }
            doc_ids = pa.array([table["doc_id"].to_pylist()], pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    **{name: [value] for name, value in values.items()},
                    "doc_ids": doc_ids,
                }
            )

    postings_schema = "documents bigint, words bigint, terms binary, postings binary"
    return (
        texts.selectExpr("*", f"int(pmod(xxhash64(doc), {shards})) AS shard")
        .repartitionById(shards, "shard")
        .sortWithinPartitions("doc")
        .selectExpr("shard", "doc.id AS doc_id", "text")
        .mapInArrow(
            build_shard,
            f"shard bigint, ids binary, left binary, {postings_schema}, doc_ids array<bigint>",
        )
    )


def _group_spans_by_shard(spans: DataFrame, num_spans: int) -> DataFrame:
    collect_expr = (
        f"collect_list(struct({', '.join(spans.drop('shard').columns)})) AS spans"
    )
    return apply_join_hint(spans.groupBy("shard").agg(*exprs(collect_expr)), num_spans)


def _span_columns(spans: pa.ListScalar, *names: str) -> list[np.ndarray]:
    return [spans.values.field(name).to_numpy() for name in names]


class _DocumentPool:
    """Tracks remaining and total token counts per document for the ``shards`` that have ``unused`` documents."""

    def __init__(self, index: DataFrame, state: DataFrame):
        totals_expr = f"array(count(*), coalesce(sum(unused), 0), sum(1 + length(left) DIV {NARROW_ROW_BYTES}))"
        self._state, (self.shards, self.unused, self._weight) = store_with_metric(
            state, totals_expr
        )
        self._index = index

    def with_index(self, max_shards: int | None = None) -> DataFrame:
        """Join the state to the index, optionally for only the ``max_shards`` with the most unused documents."""
        state_df = (
            self._state
            if max_shards is None
            else self._state.orderBy(*exprs("-unused", "shard")).limit(max_shards)
        )
        return self._index.join(apply_join_hint(state_df, self._weight), "shard")

    def next_seeds(self, max_seeds: int, term_budget: int) -> tuple[DataFrame, int]:
        """Return a block of up to ``max_seeds`` seeds with about ``term_budget`` terms, and its seed count.

        Seeds are the shortest unused documents in each shard. One task serializes them into a single
        materialized row, so the driver never holds their terms.
        """
        shards = min(self.shards, max_seeds)
        seeds_per_shard = max_seeds if self.unused <= max_seeds else max_seeds // shards
        terms_per_shard = term_budget // shards

        def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                index, (remaining, token_counts) = InvertedIndex.load(
                    row["index"]
                ), unpack_arrays(row["left"])
                doc_indices = np.argsort(token_counts, kind="stable")
                doc_indices = doc_indices[remaining[doc_indices] > 0][:seeds_per_shard]
                term_counts = np.bincount(index.owners, minlength=len(remaining))[
                    doc_indices
                ]
                doc_indices = doc_indices[
                    counts_to_offsets(term_counts)[:-1] <= terms_per_shard
                ]
                blob = pack_arrays(
                    [
                        row["shard"] << 32 | doc_indices,
                        remaining[doc_indices],
                        *index.terms_of(doc_indices),
                    ]
                )
                yield pa.record_batch({"shard": [row["shard"]], "seeds": [blob]})

        def merge_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blobs = (
                pa.Table.from_batches(list(batches))
                .sort_by("shard")["seeds"]
                .to_pylist()
            )
            doc_numbers, remaining, *query_terms = concat_columns(
                map(unpack_arrays, blobs)
            )
            seed_state = pack_arrays([doc_numbers, remaining])
            seeds = Seeds(doc_numbers, remaining, Queries.of(*query_terms)).pack()
            yield pa.record_batch(
                {
                    "is_open": [True],
                    "asking": [len(doc_numbers)],
                    "opening": [seed_state],
                    "seeds": [seeds],
                }
            )

        seeds_df = (
            self.with_index(shards)
            .mapInArrow(select_seeds, "shard bigint, seeds binary")
            .repartition(1)
        )
        block_df = seeds_df.mapInArrow(
            merge_seeds, "is_open boolean, asking bigint, opening binary, seeds binary"
        )
        return store_with_metric(block_df, "sum(asking)")

    def without(self, spans: DataFrame, num_spans: int) -> _DocumentPool:
        def subtract_spans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, blob, shard_spans in zip(
                    batch["shard"].to_pylist(), batch["left"], batch["spans"]
                ):
                    remaining, token_counts = unpack_arrays(blob.as_py())
                    if shard_spans.is_valid:
                        np.subtract.at(
                            remaining, *_span_columns(shard_spans, "place", "length")
                        )
                    if num_unused := np.count_nonzero(remaining):
                        blob = pack_arrays([remaining, token_counts])
                        yield pa.record_batch(
                            {"shard": [shard], "left": [blob], "unused": [num_unused]}
                        )

        joined_df = self._state.join(
            _group_spans_by_shard(spans, num_spans), "shard", "left"
        )
        updated_pool = _DocumentPool(
            self._index,
            joined_df.mapInArrow(
                subtract_spans, "shard bigint, left binary, unused bigint"
            ),
        )
        drop_scratch_tables(self._state)
        return updated_pool


def fill_windows(
    seed_numbers: np.ndarray, seed_tokens: np.ndarray, matches: Arrays, window: int
) -> tuple[list[Arrays], int]:
    """Return each packed seed's spans (document number, remaining tokens, length, score) and the deferred count.

    If a seed's match list was truncated and cannot fill the window, the seed consumes no tokens and is
    deferred to a later block.
    """
    seed_indices, keys, doc_numbers, match_tokens = matches
    unique_numbers, codes = np.unique(
        np.append(seed_numbers, doc_numbers), return_inverse=True
    )
    remaining, (seed_codes, match_codes) = np.zeros(
        len(unique_numbers), np.int64
    ), np.split(codes, [len(seed_numbers)])
    remaining[match_codes[match_tokens > 0]], remaining[seed_codes] = (
        match_tokens[match_tokens > 0],
        seed_tokens,
    )
    bounds = seed_indices.searchsorted(np.arange(len(seed_codes) + 1))
    scores = decode_scores(keys)
    spans, num_deferred = [], 0
    for seed, start, end in zip(seed_codes, bounds, bounds[1:]):
        if not remaining[seed]:
            continue
        is_truncated = int(match_tokens[end - 1] == 0)
        free_space = -remaining[seed] % window
        candidates = match_codes[start : end - is_truncated]
        available = remaining[candidates] * (candidates != seed)
        if is_truncated and available.sum() < free_space:
            num_deferred += 1
            continue
        lengths = np.diff(np.minimum(np.cumsum(available), free_space), prepend=0)
        used = np.flatnonzero(lengths)
        selected = np.append(seed, candidates[used])
        lengths = np.append(remaining[seed], lengths[used])
        lengths[-1] += (remaining[selected[-1]] - lengths[-1]) // window * window
        spans.append(
            (
                unique_numbers[selected],
                remaining[selected],
                lengths,
                np.append(0.0, scores[start + used]),
            )
        )
        remaining[selected] -= lengths
    return spans, num_deferred


def _pack_seed_block(
    pool: _DocumentPool, block_df: DataFrame, num_seeds: int, depth: int, window: int
) -> tuple[DataFrame, int, int]:
    """Return one block's materialized spans, the span count and the number of deferred seeds."""

    def assign_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blobs = (
            pa.Table.from_batches(list(batches)).sort_by("group")["matches"].to_pylist()
        )
        seed_state, *match_groups = map(unpack_arrays, blobs)
        spans, num_deferred = fill_windows(
            *seed_state, concat_columns(match_groups), window
        )
        if spans:
            doc_numbers, remaining, lengths, scores = concat_columns(spans)
            columns = [
                doc_numbers >> 32,
                doc_numbers & 0xFFFFFFFF,
                remaining,
                lengths,
                counts_to_offsets(lengths)[:-1],
                scores,
            ]
            yield pa.record_batch(
                [*columns, np.full(len(doc_numbers), num_deferred)],
                ["shard", *_SPAN_FIELDS, "waiting"],
            )

    schema = ", ".join(
        ["shard bigint", *map(" ".join, _SPAN_FIELDS.items()), "waiting bigint"]
    )
    matches = find_top_neighbours(pool.with_index(), pool.shards, block_df, depth)
    assigned_df = (
        matches.union(block_df.selectExpr("-1L", "opening"))
        .repartition(1)
        .mapInArrow(assign_spans, schema)
    )
    metrics_expr = f"array(count(*), coalesce(max(waiting), {num_seeds}))"
    spans, (num_spans, num_deferred) = store_with_metric(assigned_df, metrics_expr)
    return spans.drop("waiting"), num_spans, num_deferred


def _assign_all_spans(
    pool: _DocumentPool, window: int, block_matches: int
) -> DataFrame:
    """Assign every token to a span and return the ``spans`` grouped by shard.

    When many seeds compete for the same documents, the next block uses fewer seeds and a greater search depth.
    """
    block_spans = []
    total_spans = 0
    depth = 2 * _MIN_DEPTH
    while pool.unused:
        block_df, num_seeds = pool.next_seeds(
            ceil(block_matches / min(depth, pool.unused)), 2 * block_matches
        )
        spans, num_spans, num_deferred = _pack_seed_block(
            pool, block_df, num_seeds, max(depth, block_matches // num_seeds), window
        )
        drop_scratch_tables(block_df)
        if 4 * num_deferred > num_seeds:
            depth *= 2
        elif 16 * num_deferred < num_seeds:
            depth = max(depth // 2, _MIN_DEPTH)
        block_spans.append(spans.selectExpr("*", f"{len(block_spans)}L AS block"))
        pool = pool.without(spans, num_spans)
        total_spans = total_spans + num_spans
    return _group_spans_by_shard(reduce(DataFrame.union, block_spans), total_spans)


def _split_at_window_boundaries(
    token_blob: pa.Scalar, doc_ids: pa.ListScalar, spans: pa.ListScalar, window: int
) -> pa.RecordBatch:
    """Split one shard's spans into pieces at window boundaries."""
    token_ids, token_counts = unpack_arrays(token_blob.as_py())
    span_docs, remaining, span_lengths, positions, relevance, blocks = _span_columns(
        spans, *_SPAN_FIELDS, "block"
    )
    piece_counts = (positions + span_lengths - 1) // window - positions // window + 1
    span_indices = np.repeat(np.arange(len(span_docs)), piece_counts)
    windows = concat_ranges(positions // window, piece_counts)
    piece_positions = np.maximum(positions[span_indices], windows * window)
    lengths = (
        np.minimum((positions + span_lengths)[span_indices], (windows + 1) * window)
        - piece_positions
    )
    piece_docs = span_docs[span_indices]
    starts = (
        piece_positions
        + (token_counts[span_docs] - remaining - positions)[span_indices]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.values.take(piece_docs),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[piece_docs],
            "sequence_id": (blocks[span_indices] << 32) + windows,
            "offset": piece_positions % window,
            "relevance": relevance[span_indices],
            "ids": to_blobs(
                token_ids[
                    concat_ranges(
                        counts_to_offsets(token_counts)[piece_docs] + starts, lengths
                    )
                ].astype("<u4"),
                lengths,
            ),
        }
    )


@frees_scratch
def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = 1 << 22,
    block_matches: int = 1 << 21,
) -> DataFrame:
    """Split all documents into pieces and pack them into sequences of ``window`` tokens.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated by ``end_id``.
    Every token belongs to exactly one piece. Returns one row per piece: ``doc_id``, ``start`` in the document,
    ``length``, ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence,
    ``relevance`` (the document's BM25 retrieval score) and ``ids`` as little-endian unsigned 32-bit integers.

    The search is exact, so its cost scales with windows times documents. Each index shard holds about
    ``shard_tokens`` tokens. Each block of seeds retrieves about ``block_matches`` neighbours in total, which a
    single task assigns to windows; only the block's terms are broadcast. Ties are broken by hash, including
    those between unrelated documents.

    A null or empty text encodes to just ``end_id``. A long text is read in full by one task and spans as many
    sequences as needed. Null ids are preserved, duplicate rows and other columns are ignored, and empty input
    produces empty output. The result does not depend on input order.
    """
    if min(window, shard_tokens, block_matches) < 1:
        raise ValueError("window, shard_tokens and block_matches must be positive")
    spark = docs.sparkSession
    texts = deduplicate_by_key(select_keyed_texts(docs), ["doc"])
    tokens_expr = f"greatest(octet_length(text) DIV {_TOKEN_BYTES}, {_LEAST_TOKENS})"
    (estimated_tokens,) = texts.selectExpr(f"sum({tokens_expr})").first()
    if not estimated_tokens:
        return spark.createDataFrame([], _PIECES_SCHEMA)
    encoder = share(spark, TextEncoder(Path(tokenizer_path).read_text("utf-8"), end_id))
    shards = store(_build_shards(texts, ceil(estimated_tokens / shard_tokens), encoder))
    encoder.destroy()
    pool = _DocumentPool(
        index_shards(shards), shards.selectExpr("shard", "left", "documents AS unused")
    )

    def split_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in zip(batch["ids"], batch["doc_ids"], batch["spans"]):
                yield _split_at_window_boundaries(*shard, window)

    assigned_df = shards.select("shard", "ids", "doc_ids").join(
        _assign_all_spans(pool, window, block_matches), "shard"
    )
    return assigned_df.mapInArrow(split_spans, _PIECES_SCHEMA)
