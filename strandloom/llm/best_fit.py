"""Best-fit sequence packing that never splits a document that fits in one sequence (Ding et al. 2024).

A sequence holds at most two pieces longer than a third of the capacity, so these are paired first: the
longest remaining piece is matched with the longest one that still fits. Shorter pieces are then packed
with best-fit decreasing.

Pieces of equal length are interchangeable, so both steps work on a length histogram and assign whole
runs of pieces at once. This packs the corpus globally, with a plan whose size depends only on the
capacity. Each piece looks up its position in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from strandloom.functions.letters import concat_ranges
from strandloom.functions.sql import exprs
from strandloom.llm.corpus import (
    DOC_TYPE,
    deduplicate_by_key,
    select_keyed_texts,
    shuffle_partitions,
    store,
    store_with_metric,
)
from strandloom.llm.tokenizing import TextEncoder
from strandloom.llm.words import to_blobs, chunks, from_blobs
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.parallel import share
from strandloom.runtime.scratch import frees_scratch

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
_TOKEN_BATCH_SIZE = 1 << 21


class PackingPlan:
    """Assignment of pieces to sequences, built from a length histogram. ``sequences`` is the number used."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.sequences = 0
        self._capacity = capacity
        self._left = dict(counts)
        self._lengths = sorted(counts)
        # Pieces are indexed by length, then by rank. This holds the exclusive end index for each length.
        self._ends = dict(
            zip(self._lengths, accumulate(map(counts.get, self._lengths)))
        )
        self._firsts = np.array(
            [self._ends[length] - counts[length] for length in self._lengths], np.int64
        )
        # Sorted ranges of sequences with equal free space, as (free space, first sequence, count).
        self._gaps: list[tuple[int, int, int]] = []
        # Runs of consecutive pieces, as (first piece, first sequence, pieces per sequence, first offset).
        self._runs: list[tuple[int, int, int, int]] = []
        split_idx = bisect_right(self._lengths, capacity // 3)
        self._match(self._lengths[split_idx:])
        for length in reversed(self._lengths[:split_idx]):
            self._fit(length)
        self._table = np.array(sorted(self._runs), np.int64).reshape(-1, 4)

    def _open(self, num_seqs: int) -> tuple[int, int, int]:
        self.sequences += num_seqs
        return self._capacity, self.sequences - num_seqs, num_seqs

    def _put(
        self, length: int, per_seq: int, free_space: int, first_seq: int, num_seqs: int
    ) -> int:
        """Assign ``per_seq`` pieces to each of ``num_seqs`` sequences and return the space left in each."""
        self._runs.append(
            (
                self._ends[length] - self._left[length],
                first_seq,
                per_seq,
                self._capacity - free_space,
            )
        )
        self._left[length] -= per_seq * num_seqs
        return free_space - per_seq * length

    def _leave(self, free_space: int, first_seq: int, num_seqs: int) -> None:
        if free_space and num_seqs:
            insort(self._gaps, (free_space, first_seq, num_seqs))

    def _match(self, large_lengths: list[int]) -> None:
        while large_lengths:
            longest = large_lengths[-1]
            num_candidates = len(large_lengths) - (self._left[longest] == 1)
            num_fitting = bisect_right(
                large_lengths, self._capacity - longest, hi=num_candidates
            )
            selected = (
                [longest, large_lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            free_space, first_seq, num_seqs = self._open(
                min(self._left[n] // selected.count(n) for n in selected)
            )
            for length in selected:
                free_space = self._put(length, 1, free_space, first_seq, num_seqs)
                if not self._left[length]:
                    del large_lengths[bisect_left(large_lengths, length)]
            self._leave(free_space, first_seq, num_seqs)

    def _fit(self, length: int) -> None:
        """Pack all pieces of one length. A chosen gap remains the best fit until no more pieces fit in it."""
        while remaining := self._left[length]:
            best_gap_idx = bisect_left(self._gaps, (length,))
            if best_gap_idx < len(self._gaps):
                free_space, first_seq, num_seqs = self._gaps.pop(best_gap_idx)
            else:
                free_space, first_seq, num_seqs = self._open(
                    max(remaining // (self._capacity // length), 1)
                )
            per_seq = min(free_space // length, remaining)
            num_used = min(num_seqs, remaining // per_seq)
            self._leave(
                self._put(length, per_seq, free_space, first_seq, num_used),
                first_seq,
                num_used,
            )
            self._leave(free_space, first_seq + num_used, num_seqs - num_used)

    def locate(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and offset, given its rank among pieces of the same length."""
        piece_idx = self._firsts[np.searchsorted(self._lengths, lengths)] + ranks
        run_start, first_seq, per_seq, offset = self._table[
            self._table[:, 0].searchsorted(piece_idx, "right") - 1
        ].T
        seq_delta, slot = np.divmod(piece_idx - run_start, per_seq)
        return first_seq + seq_delta, offset + slot * lengths


def _tokenize_and_split(
    texts: DataFrame, encoder: Broadcast, capacity: int
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            ids, token_counts = encoder.value.encode(chunk["text"])
            counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(chunk)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
            columns = [
                chunk["doc"].take(doc_idx),
                piece_idx.astype(np.int32),
                lengths,
                to_blobs(ids, lengths),
            ]
            yield pa.record_batch(columns, ["doc", "piece", "length", "ids"])

    return texts.mapInArrow(
        tokenize_batches, f"doc {DOC_TYPE}, piece int, length bigint, ids binary"
    )


def _rank_within_length(pieces: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return the pieces with their ``rank`` within each length, and the piece count per length.

    Each length is salted into one bucket per shuffle partition, so a skewed length is sorted in parallel.
    """
    bucket_expr = f"draw * {shuffle_partitions(pieces)} DIV {1 << 32} AS lot"
    salted = pieces.selectExpr(
        "*", "shiftrightunsigned(xxhash64(doc, piece), 32) AS draw", bucket_expr
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY lot) - count AS earlier"
    )
    buckets, num_buckets = store_with_metric(
        salted.groupBy("length", "lot").count().selectExpr("*", offset_expr)
    )
    local_rank_expr = (
        "row_number() OVER (PARTITION BY length, lot ORDER BY draw, doc, piece)"
    )
    ranked = salted.join(
        apply_join_hint(buckets.drop("count"), num_buckets), ["length", "lot"]
    ).selectExpr(
        "doc.id AS doc_id",
        "piece",
        "length",
        "ids",
        f"earlier + {local_rank_expr} - 1 AS rank",
    )
    return ranked, dict(buckets.groupBy("length").sum("count").collect())


@frees_scratch
def pack_best_fit(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with
    ``end_id``. Only documents longer than ``capacity`` are split, into full-length pieces and a remainder.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` in the document, ``length``, ``sequence_id``
    (zero-based), ``offset`` in the sequence, and ``ids`` as little-endian uint32 values.

    A null or empty text encodes to just ``end_id``. Each text is tokenized in a single task, regardless of
    length. Pieces of equal length are assigned in document hash order, independent of input order. Null
    ids are preserved, duplicate rows are packed once, other columns are ignored, and empty input returns
    an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    encoder = TextEncoder(Path(tokenizer_path).read_text("utf-8"), end_id)
    pieces = store(
        _tokenize_and_split(select_keyed_texts(docs), share(spark, encoder), capacity)
    )
    ranked, counts = _rank_within_length(deduplicate_by_key(pieces, ["doc", "piece"]))
    plan = share(spark, PackingPlan(counts, capacity))
    dtype = encoder.dtype
    chunk_size = max(_TOKEN_BATCH_SIZE // capacity, 1)

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            ids, lengths = from_blobs(chunk["ids"], dtype)
            sequence_ids, offsets = plan.value.locate(lengths, chunk["rank"].to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "piece": chunk["piece"],
                    "start": chunk["piece"].to_numpy().astype(np.int64) * capacity,
                    "length": lengths,
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                    "ids": to_blobs(ids.astype("<u4"), lengths),
                }
            )

    return ranked.mapInArrow(assign_sequences, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    The offsets mark the boundaries for attention masking in training. Empty input returns an empty result.
    """
    sorted_pieces_agg = exprs(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS held"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(*sorted_pieces_agg)
        .selectExpr(
            "sequence_id",
            "aggregate(held.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
            "held.doc_id AS doc_ids",
            "held.offset AS offsets",
        )
    )
