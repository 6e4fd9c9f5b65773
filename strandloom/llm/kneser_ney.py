"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman 1998) with sharded counts.

The trigram ``u v w`` is keyed as ``v, u, w``, and keys are range-partitioned into shards. A context
never spans shards, while a frequent ``v`` is split across many shards by ``u``. Each shard also stores
the bigram continuation counts of its ``v`` values, so a single join on the shard looks up a trigram at
every order. Only vocabulary-sized tables are collected to the driver. Trigrams are shuffled as sorted,
compressed blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from strandloom.functions.letters import concat_ranges
from strandloom.functions.sql import exprs
from strandloom.llm.corpus import DOC_TYPE, store, store_with_metric
from strandloom.llm.vocabulary import SYMBOL_BITS, Vocabulary, learn_vocabulary
from strandloom.llm.words import (
    chunks,
    counts_to_offsets,
    to_list_array,
    run_starts,
    value_counts,
)
from strandloom.runtime.limits import apply_join_hint
from strandloom.runtime.parallel import share

_SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
_BLOCK_BYTES = 1 << 22
# Costs are summed as fixed-point integers so that totals do not depend on summation order.
_UNITS_PER_NAT = 1 << 20
# Fallback discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = np.array([0, 0.5, 1.0, 1.5])
_COUNT_BLOCKS_SCHEMA = "shard bigint, keys binary, counts binary"
_LANE_KEYS = ["shard", "lane"]
# Lane (shard replica) counts are estimated from a 1-in-N sample of texts. This does not affect scores.
_SAMPLING = 32


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array of non-negative integers."""
    width = int(values.max(initial=0)).bit_length() // 8 + 1
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return np.array([len(values), width], "<u4").tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def _unpack(packed: pa.Scalar | pa.Buffer) -> np.ndarray:
    data = packed.as_buffer() if isinstance(packed, pa.Scalar) else packed
    count, width = np.frombuffer(data, "<u4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(data[8:], count * width, "zstd"), np.uint8
    ).reshape(width, count)
    values = np.zeros((count, 8), np.uint8)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view("<i8").ravel()


@dataclass(frozen=True)
class _NgramKeys:
    """N-gram keys, stored as ``contexts`` of up to two symbols and the ``symbols`` they predict."""

    contexts: np.ndarray
    symbols: np.ndarray

    def __len__(self) -> int:
        return len(self.symbols)

    def __getitem__(self, index: np.ndarray | slice) -> _NgramKeys:
        return _NgramKeys(self.contexts[index], self.symbols[index])

    def order(self) -> np.ndarray:
        """Return a stable argsort. Radix sorting one symbol per pass leaves room for an index in 64 bits."""
        order = indices = np.arange(len(self))
        for digits in (
            self.symbols,
            self.contexts & _SYMBOL_MASK,
            self.contexts >> SYMBOL_BITS,
        ):
            order = order.take(
                np.sort(digits.take(order) << SYMBOL_BITS | indices) & _SYMBOL_MASK
            )
        return order

    def run_starts(self) -> np.ndarray:
        return np.flatnonzero(
            np.diff(self.contexts, prepend=-1) | np.diff(self.symbols, prepend=-1)
        )

    def bigrams(self) -> _NgramKeys:
        return _NgramKeys(self.contexts >> SYMBOL_BITS, self.symbols)

    def pack(self) -> bytes:
        """Serialize sorted keys, delta-encoding each symbol whose prefix matches the previous key's."""
        same_prefix, parts = np.ones(len(self), bool), []
        for digits in (
            self.contexts >> SYMBOL_BITS,
            self.contexts & _SYMBOL_MASK,
            self.symbols,
        ):
            deltas = np.diff(digits, prepend=0)
            parts += [_pack(deltas[same_prefix]), _pack(digits[~same_prefix])]
            same_prefix &= deltas == 0
        return np.array(list(map(len, parts)), "<u4").tobytes() + b"".join(parts)

    @classmethod
    def unpack(cls, packed: pa.Scalar) -> _NgramKeys:
        data = packed.as_buffer()
        sizes = np.frombuffer(data, "<u4", 6)
        parts = [
            _unpack(data[a:b])
            for a, b in pairwise((sizes.nbytes + counts_to_offsets(sizes)).tolist())
        ]
        same_prefix = np.ones(len(parts[0]), bool)
        columns = []
        for deltas, restart_values in zip(parts[::2], parts[1::2]):
            digits = np.zeros(len(same_prefix), np.int64)
            restarts = np.flatnonzero(~same_prefix)
            digits[same_prefix] = deltas
            same_prefix &= digits == 0
            digits = np.cumsum(digits)
            bases = np.append(0, restart_values - digits.take(restarts))
            columns.append(
                digits
                + np.repeat(
                    bases, np.diff(restarts, prepend=0, append=len(same_prefix))
                )
            )
        return cls(columns[0] << SYMBOL_BITS | columns[1], columns[2])


@dataclass(frozen=True)
class _NgramCounts:
    """Sorted, distinct n-gram ``keys`` with their ``counts``."""

    keys: _NgramKeys
    counts: np.ndarray

    @classmethod
    def of(cls, keys: _NgramKeys) -> _NgramCounts:
        sorted_keys = keys[keys.order()]
        starts = sorted_keys.run_starts()
        return cls(sorted_keys[starts], np.diff(starts, append=len(keys)))

    @classmethod
    def read(cls, blocks: Iterable[pa.RecordBatch]) -> _NgramCounts:
        """Sum packed count blocks, merging incrementally to keep memory close to the distinct key count."""
        buffered = [cls(_NgramKeys(*np.zeros((2, 0), np.int64)), np.zeros(0, np.int64))]
        num_pending = 0
        for batch in blocks:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                buffered.append(cls(_NgramKeys.unpack(keys), _unpack(counts)))
                num_pending += len(buffered[-1].keys)
                if num_pending > len(buffered[0].keys) // 2:
                    buffered, num_pending = [cls._added(buffered)], 0
        return cls._added(buffered) if num_pending else buffered[0]

    @classmethod
    def _added(cls, parts: list[_NgramCounts]) -> _NgramCounts:
        keys = _NgramKeys(
            np.concatenate([part.keys.contexts for part in parts]),
            np.concatenate([part.keys.symbols for part in parts]),
        )
        order = keys.order()
        keys = keys[order]
        counts = np.concatenate([part.counts for part in parts]).take(order)
        starts = keys.run_starts()
        return cls(keys[starts], np.add.reduceat(counts, starts))

    def blocks(
        self, shards: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.RecordBatch:
        """Pack one block per shard from the entries between its start and end offsets."""
        parts = [slice(start, end) for start, end in zip(starts, ends)]
        keys = pa.array([self.keys[part].pack() for part in parts], pa.binary())
        counts = pa.array([_pack(self.counts[part]) for part in parts], pa.binary())
        return pa.record_batch(
            {"shard": pa.array(shards, pa.int64()), "keys": keys, "counts": counts}
        )


class _ShardLayout:
    """Encodes texts as trigram keys and range-partitions the keys into shards."""

    def __init__(self, vocabulary: Vocabulary, shard_words: int):
        """Choose boundaries so that each shard covers an estimated ``shard_words`` training words."""
        self.vocabulary = vocabulary
        offsets = counts_to_offsets(vocabulary.uses)
        split_points = np.arange(shard_words, offsets[-1], shard_words)
        middle_symbols = np.searchsorted(offsets, split_points, "right") - 1
        fractions = (split_points - offsets[middle_symbols]) / vocabulary.uses[
            middle_symbols
        ]
        first_symbols = np.searchsorted(offsets, fractions * offsets[-1], "right") - 1
        end = len(vocabulary.uses) << SYMBOL_BITS
        self._contexts = np.array(
            sorted({0, *(middle_symbols << SYMBOL_BITS | first_symbols).tolist(), end})
        )

    def trigrams(self, texts: pa.Array) -> tuple[_NgramKeys, np.ndarray]:
        """Return the keys (one per word, plus end-of-text if the text has words) and their count per text."""
        symbols, counts = self.vocabulary.symbols(texts)
        offsets = counts_to_offsets(counts + 2)
        padded = np.full(offsets[-1] + 1, self.vocabulary.boundary)
        padded[concat_ranges(offsets[:-1] + 2, counts)] = symbols
        keys = _NgramKeys(padded[1:-1] << SYMBOL_BITS | padded[:-2], padded[2:])
        counts = counts + (counts > 0)
        return keys[concat_ranges(offsets[:-1], counts)], counts

    def shards_of(self, contexts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._contexts, contexts, "right") - 1

    def divide(self, keys: _NgramKeys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition sorted trigram keys, returning the non-empty shards and their start and end offsets."""
        bounds = np.searchsorted(keys.contexts, self._contexts)
        shards = np.flatnonzero(np.diff(bounds))
        return shards, bounds[shards], bounds[shards + 1]

    def divide_bigrams(
        self, keys: _NgramKeys
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition bigram keys like :meth:`divide`, replicating them to every shard that covers their ``v``."""
        starts = np.searchsorted(keys.contexts, self._contexts[:-1] >> SYMBOL_BITS)
        ends = np.searchsorted(
            keys.contexts, self._contexts[1:] - 1 >> SYMBOL_BITS, "right"
        )
        shards = np.flatnonzero(ends > starts)
        return shards, starts[shards], ends[shards]


def _sum_shard_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(blocks)
    total = _NgramCounts.read(
        batch for batches in ([first], blocks) for batch in batches
    )
    yield total.blocks(first["shard"].to_numpy()[:1], [0], [len(total.keys)])


def _sum_by_shard(blocks: DataFrame) -> DataFrame:
    return store(
        blocks.groupBy("shard").applyInArrow(_sum_shard_blocks, _COUNT_BLOCKS_SCHEMA)
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _NgramCounts]]:
    for batch in batches:
        for row in (batch.slice(index, 1) for index in range(len(batch))):
            yield row, _NgramCounts.read([row])


def _count_ngrams(texts: DataFrame, layout: Broadcast) -> DataFrame:
    """Return a trigram count block and a bigram continuation count block per shard, tagged by ``length``."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _BLOCK_BYTES):
            counts = _NgramCounts.of(layout.value.trigrams(chunk["text"])[0])
            yield counts.blocks(*layout.value.divide(counts.keys))

    def count_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, block in _iter_blocks(batches):
            counts = _NgramCounts.of(block.keys.bigrams())
            yield counts.blocks(*layout.value.divide_bigrams(counts.keys))

    trigrams = _sum_by_shard(
        texts.select("text").mapInArrow(count_trigrams, _COUNT_BLOCKS_SCHEMA)
    )
    bigrams = _sum_by_shard(
        trigrams.mapInArrow(count_continuations, _COUNT_BLOCKS_SCHEMA)
    )
    return trigrams.selectExpr("*", "3 AS length").union(
        bigrams.selectExpr("*", "2 AS length")
    )


def _collect_count_stats(
    ngrams: DataFrame, layout: Broadcast, vocab_size: int
) -> np.ndarray:
    """Collect unigram continuation counts (row 1) and n-gram counts-of-counts for 1 to 4 (rows 2 and 3)."""

    def compute_block_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row, block in _iter_blocks(batches):
            values_by_length = {3: block.counts.clip(max=5)}
            if row["length"][0].as_py() == 2:
                is_primary = (
                    layout.value.shards_of(block.keys.contexts << SYMBOL_BITS)
                    == row["shard"][0].as_py()
                )
                values_by_length = {
                    2: block.counts[is_primary].clip(max=5),
                    1: block.keys.symbols[is_primary],
                }
            for length, values in values_by_length.items():
                cells, totals = value_counts(length * vocab_size + values)
                yield pa.record_batch({"cell": cells, "total": totals})

    block_stats = ngrams.mapInArrow(compute_block_stats, "cell bigint, total bigint")
    cells, totals = block_stats.groupBy("cell").sum("total").toArrow().columns
    return (
        np.bincount(cells.to_numpy(), totals.to_numpy(), 4 * vocab_size)
        .astype(np.int64)
        .reshape(4, -1)
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count."""
    frequencies = counts_of_counts[1:5].astype(float)
    counts = np.arange(1, 4)
    if not frequencies.all():
        return _DEFAULT_DISCOUNTS
    discounts = (
        counts
        - (counts + 1)
        * frequencies[0]
        / (frequencies[0] + 2 * frequencies[1])
        * frequencies[1:]
        / frequencies[:-1]
    )
    return np.append(0, discounts) if (discounts > 0).all() else _DEFAULT_DISCOUNTS


class _NgramOrder:
    """Discounted probabilities and per-context backoff weights for one n-gram order."""

    def __init__(self, table: _NgramCounts, discounts: np.ndarray):
        starts = run_starts(table.keys.contexts)
        key_discounts = discounts.take(table.counts, mode="clip")
        totals = np.add.reduceat(table.counts, starts)
        self._contexts = table.keys.contexts[starts]
        sizes = np.diff(starts, append=len(key_discounts))
        # Replace each context with its index in the table so that it fits in 64 bits with a symbol.
        self._keys = (
            np.repeat(np.arange(len(starts)), sizes) << SYMBOL_BITS | table.keys.symbols
        )
        self._shares = (table.counts - key_discounts) / np.repeat(totals, sizes)
        self._left_over = np.add.reduceat(key_discounts, starts) / totals

    def interpolate(self, keys: _NgramKeys, lower_probs: np.ndarray) -> np.ndarray:
        """Return the n-gram probabilities, interpolated with those of the next lower order."""
        if not len(self._keys):
            return lower_probs
        context_ids = np.searchsorted(self._contexts[:-1], keys.contexts)
        lookup_keys = context_ids << SYMBOL_BITS | keys.symbols
        indices = np.searchsorted(self._keys[:-1], lookup_keys)
        discounted_probs = np.where(
            self._keys.take(indices) == lookup_keys, self._shares.take(indices), 0.0
        )
        has_context = self._contexts.take(context_ids) == keys.contexts
        return np.where(
            has_context,
            discounted_probs + self._left_over.take(context_ids) * lower_probs,
            lower_probs,
        )


def _ask(
    texts: pa.RecordBatch, layout: _ShardLayout, block_id: int
) -> Iterator[pa.RecordBatch]:
    """Build one lookup request per shard: sorted trigram ``keys`` and each key's index into ``docs``."""
    keys, counts = layout.trigrams(texts["text"])
    if not len(keys):
        return
    order = keys.order()
    keys = keys[order]
    doc_indices = np.repeat(np.arange(len(texts)), counts).take(order)
    shards, starts, ends = layout.divide(keys)
    packed, docs = {"keys": [], "owners": []}, []
    for start, end in zip(starts, ends):
        in_shard = np.bincount(doc_indices[start:end]) > 0
        packed["keys"].append(keys[start:end].pack())
        packed["owners"].append(
            _pack((np.cumsum(in_shard) - 1).take(doc_indices[start:end]))
        )
        docs.append(np.flatnonzero(in_shard))
    doc_keys = to_list_array(
        texts["doc"].take(np.concatenate(docs)), list(map(len, docs))
    )
    metadata = {
        "block": np.full(len(shards), block_id),
        "shard": shards,
        "words": ends - starts,
    }
    yield pa.record_batch({**metadata, **packed, "docs": doc_keys})


def _merge_shard_results(answers: pa.Table) -> pa.Table:
    """Aggregate a block's results from all shards into one row per document."""
    ids, digests = answers["docs"].combine_chunks().flatten().flatten()
    partial_sums = {
        name: np.concatenate(list(map(_unpack, answers[name])))
        for name in ("cost", "words")
    }
    by_document = pa.table({"id": ids, "digest": digests, **partial_sums}).group_by(
        ["id", "digest"], False
    )
    return by_document.aggregate([("cost", "sum"), ("words", "sum")])


class TrigramModel:
    """A trigram model trained on all of ``texts``. Counts are stored in a scratch table of the current scope."""

    def __init__(self, texts: DataFrame, min_uses: int = 5, shard_words: int = 1 << 21):
        self.vocabulary = learn_vocabulary(texts, min_uses)
        vocab_size = len(self.vocabulary.uses)
        self._layout = share(
            texts.sparkSession, _ShardLayout(self.vocabulary, shard_words)
        )
        self._lane_words = 2 * shard_words
        self._ngrams = _count_ngrams(texts, self._layout)
        _, continuations, bigram_stats, trigram_stats = _collect_count_stats(
            self._ngrams, self._layout, vocab_size
        )
        self._discounts = {
            2: estimate_discounts(bigram_stats),
            3: estimate_discounts(trigram_stats),
        }
        seen = np.flatnonzero(continuations)
        keys = _NgramKeys(np.zeros(vocab_size, np.int64), np.arange(vocab_size))
        discounts = estimate_discounts(
            np.bincount(continuations.clip(max=5), minlength=5)
        )
        unigrams = _NgramOrder(_NgramCounts(keys[seen], continuations[seen]), discounts)
        probabilities = unigrams.interpolate(keys, np.full(vocab_size, 1 / vocab_size))
        self._by_symbol = share(
            texts.sparkSession, (probabilities, self.vocabulary.shares())
        )

    def _requests(self, texts: DataFrame) -> DataFrame:
        layout = self._layout

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << 32
            for block_id, chunk in enumerate(
                chunks(batches, _BLOCK_BYTES), first_block_id
            ):
                yield from _ask(chunk, layout.value, block_id)

        payload_schema = f"keys binary, owners binary, docs array<{DOC_TYPE}>"
        return texts.mapInArrow(
            build_requests,
            f"block bigint, shard bigint, words bigint, {payload_schema}",
        )

    def cross_entropy(self, texts: DataFrame) -> DataFrame:
        """Return the ``entropy`` (log perplexity) of each ``doc`` whose ``text`` contains words.

        To handle skew, each shard is replicated into lanes (salt buckets) in proportion to its request
        volume, so lookups for a very frequent trigram are spread across many tasks.
        """
        discounts = self._discounts
        by_symbol = self._by_symbol

        def load_order(shard_counts: pa.Table, length: int) -> _NgramOrder:
            blocks = shard_counts.filter(
                shard_counts["length"].to_numpy() == length
            ).to_batches()
            return _NgramOrder(_NgramCounts.read(blocks), discounts[length])

        def score_requests(requests: pa.Table, shard_counts: pa.Table) -> pa.Table:
            if not len(requests):
                return pa.table({})
            bigrams = load_order(shard_counts, 2)
            trigrams = load_order(shard_counts, 3)
            costs = []
            word_counts = []
            unigram_probs, shares = by_symbol.value
            for packed_keys, packed_doc_indices in zip(
                requests["keys"], requests["owners"]
            ):
                keys = _NgramKeys.unpack(packed_keys)
                doc_indices = _unpack(packed_doc_indices)
                starts = keys.run_starts()
                keys = keys[starts]
                run_lengths = np.diff(starts, append=len(doc_indices))
                bigram_probs = bigrams.interpolate(
                    keys.bigrams(), unigram_probs.take(keys.symbols)
                )
                word_probs = trigrams.interpolate(keys, bigram_probs) * shares.take(
                    keys.symbols
                )
                cost = np.rint(-_UNITS_PER_NAT * np.log(word_probs))
                costs.append(
                    _pack(np.bincount(doc_indices, np.repeat(cost, run_lengths)))
                )
                word_counts.append(_pack(np.bincount(doc_indices)))
            return pa.table(
                {
                    "block": requests["block"],
                    "docs": requests["docs"],
                    "cost": costs,
                    "words": word_counts,
                }
            )

        texts = texts.select("doc", "text")
        sampled = self._requests(texts.sample(fraction=1 / _SAMPLING, seed=0)).groupBy(
            "shard"
        )
        lane_estimates = sampled.agg(
            *exprs(f"ceil({_SAMPLING} * sum(words) / {self._lane_words}) AS lanes")
        )
        lane_counts = apply_join_hint(*store_with_metric(lane_estimates))

        def assign_lanes(df: DataFrame, lane_expr: str) -> DataFrame:
            return (
                df.join(lane_counts, "shard", "left")
                .fillna(1, "lanes")
                .selectExpr("*", f"{lane_expr} AS lane")
            )

        # All of a task's blocks share a lane, so a retried task can safely use different block boundaries.
        salted_requests = assign_lanes(
            self._requests(texts), "pmod(shiftright(block, 32), lanes)"
        )
        replicated_counts = assign_lanes(
            self._ngrams, "explode(sequence(0, lanes - 1))"
        )
        return (
            salted_requests.groupBy(_LANE_KEYS)
            .cogroup(replicated_counts.groupBy(_LANE_KEYS))
            .applyInArrow(
                score_requests,
                f"block bigint, docs array<{DOC_TYPE}>, cost binary, words binary",
            )
            .groupBy("block")
            .applyInArrow(
                _merge_shard_results,
                "id bigint, digest bigint, cost_sum bigint, words_sum bigint",
            )
            .groupBy(*exprs("struct(id, digest) AS doc"))
            .agg(
                *exprs(f"sum(cost_sum) / sum(words_sum) / {_UNITS_PER_NAT} AS entropy")
            )
        )
