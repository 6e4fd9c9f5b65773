"""K-mer lookups against references that are small relative to the samples, such as resistance alleles.

A small index is broadcast. A larger one uses a shuffle join, and tasks receive only a size-capped Bloom
filter to drop most non-matching k-mers before they become rows. For references too large for a single
Bloom filter, use :mod:`strandloom.operators.shards`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from strandloom.functions.kmers import KeyExtractor
from strandloom.functions.letters import SequenceBuffer, flat_map_sequences
from strandloom.functions.lookups import LookupTable, BloomFilter, count_values
from strandloom.functions.sql import exprs
from strandloom.operators.colours import ColourIndex
from strandloom.operators.joins import join_in_blocks, join_in_place
from strandloom.runtime.limits import (
    BLOCK_ROWS,
    BROADCAST_ROWS,
    SIEVE_BYTES,
    apply_join_hint,
    row_weight_sql,
)
from strandloom.runtime.parallel import share
from strandloom.runtime.scratch import materialize, materialize_with_weight

_ENTRY_BITS = 32
_WORDS_PER_TASK = 1 << 15


def _build_filter_in_tasks(sieve: BloomFilter, keys: DataFrame) -> np.ndarray:
    """Build a Bloom filter's bit array for any number of keys. Only the finished words reach the driver."""

    def build_word_range(group: pa.Table) -> pa.Table:
        first_word = group["first"][0].as_py()
        words = sieve.words_for(group["kmer"].to_numpy(), first_word, _WORDS_PER_TASK)
        return pa.table({"first": [first_word], "words": [words.tobytes()]})

    first_word = (
        f"(kmer % {sieve.size}) DIV {_WORDS_PER_TASK} * {_WORDS_PER_TASK} AS first"
    )
    ranges = keys.distinct().selectExpr("kmer", first_word).groupBy("first")
    words = np.zeros(sieve.size, np.int64)
    for row in materialize(
        ranges.applyInArrow(build_word_range, "first bigint, words binary")
    ).toLocalIterator():
        words[row["first"] :][:_WORDS_PER_TASK] = np.frombuffer(row["words"], np.int64)
    return words


class KmerIndex:
    """A materialized table whose ``kmer`` column holds packed DNA k-mers or peptides.

    ``sieve`` is a Bloom filter, or None if the index is so large that the filter would pass nearly every key.
    Entries that are ``bucketed`` by ``kmer`` are read in place, and lookups shuffle only the probes.
    """

    def __init__(self, entries: DataFrame, bucketed: bool = False):
        self._bucketed = bucketed
        if bucketed:
            self.entries = entries
            self.size = entries.selectExpr(row_weight_sql(entries)).first()[0] or 0
        else:
            self.entries, self.size = materialize_with_weight(entries)
        bloom_filter = BloomFilter(self.size, SIEVE_BYTES.of(entries))
        is_selective = bloom_filter.bits_per_key >= 0.5
        if self.size <= BROADCAST_ROWS.of(entries):
            bloom_filter.fill(self.entries.select("kmer").toArrow()["kmer"].to_numpy())
        elif is_selective:
            bloom_filter.words = _build_filter_in_tasks(
                bloom_filter, self.entries.select("kmer")
            )
        self.sieve = share(entries.sparkSession, bloom_filter) if is_selective else None

    def join(self, probes: DataFrame, has_duplicate_keys: bool = True) -> DataFrame:
        """Inner-join ``probes`` to the index entries on ``kmer``.

        Set ``has_duplicate_keys`` if a k-mer may have many entries, so its matches are distributed across tasks.
        """
        exceeds_broadcast_limit = self.size > BROADCAST_ROWS.of(probes)
        if exceeds_broadcast_limit and self._bucketed:
            return join_in_place(probes, self.entries, ["kmer"])
        if exceeds_broadcast_limit and has_duplicate_keys:
            return join_in_blocks(probes, self.entries, ["kmer"])
        return probes.join(apply_join_hint(self.entries, self.size), "kmer")


def _count_matches(
    index: Broadcast,
    sieve: Broadcast,
    finder: KeyExtractor,
    with_totals: bool,
    letters: SequenceBuffer,
):
    (table, ref_ids), (totals, (keys,)) = index.value, finder(
        letters, None if with_totals else sieve
    )
    candidates = sieve.value.passes(keys) if with_totals else slice(None)
    seq_indices, keys = (
        np.repeat(np.arange(len(letters)), totals)[candidates],
        keys[candidates],
    )
    pairs, matches = count_values(
        seq_indices[key_idx] << _ENTRY_BITS | ref_idx
        for key_idx, ref_idx in table.find(keys)
    )
    seq_indices, ref_indices = np.divmod(pairs, 1 << _ENTRY_BITS)
    row_counts = np.bincount(seq_indices, minlength=len(letters))
    if with_totals:
        group_starts = np.cumsum(row_counts) - row_counts
        ref_indices = np.insert(ref_indices, group_starts, -1)
        matches = np.insert(matches, group_starts, totals)
    return row_counts + with_totals, [
        ref_ids.take(pa.array(ref_indices, mask=ref_indices < 0)),
        matches,
    ]


class ReferenceIndex:
    """Broadcast index of the distinct k-mers of each ``ref_id``, small enough for tasks to count matches locally."""

    def __init__(self, entries: DataFrame, collected: pa.Table):
        kmers = collected["kmer"].to_numpy()
        ref_ids = pc.unique(collected["ref_id"])
        ref_indices = (
            pc.index_in(collected["ref_id"], ref_ids)
            .to_numpy()
            .astype(np.min_scalar_type(len(ref_ids)))
        )
        self._entries = entries
        self._sieve = share(entries.sparkSession, BloomFilter(len(kmers)).fill(kmers))
        self._table = share(
            entries.sparkSession, (LookupTable(kmers, ref_indices), ref_ids)
        )

    def count_matches(
        self, sequences: DataFrame, finder: KeyExtractor, with_totals: bool = False
    ) -> DataFrame:
        """Return one row per sequence and matching ``ref_id``, replacing ``seq`` with the key count ``matches``.

        ``with_totals`` adds a row with a null ``ref_id`` that counts all of a sequence's keys.
        """
        count_fn = partial(
            _count_matches, self._table, self._sieve, finder, with_totals
        )
        return flat_map_sequences(
            sequences, {"ref_id": "string", "matches": "bigint"}, count_fn
        )

    def matching(
        self, sequences: DataFrame, finder: KeyExtractor, ref_id_col: str
    ) -> DataFrame:
        """Keep the rows that share a key with the reference named in ``ref_id_col``, and drop ``seq``."""
        return (
            self.count_matches(sequences, finder)
            .filter(f"ref_id = {ref_id_col}")
            .drop("ref_id", "matches")
        )

    def similarities(self, counts: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute the Jaccard index ``j`` between each key set, identified by ``by``, and each matching ``ref_id``."""
        total_expr = f"max(if(ref_id IS NULL, matches, 0)) OVER (PARTITION BY {', '.join(by)}) AS total"
        return (
            counts.selectExpr("*", total_expr)
            .join(
                self._entries.groupBy("ref_id").agg(*exprs("count(*) AS kmers")),
                "ref_id",
            )
            .selectExpr(*by, "ref_id", "matches / (total + kmers - matches) AS j")
        )


def index_references(entries: DataFrame, weight: int) -> ReferenceIndex | ColourIndex:
    """Index a materialized table of distinct (``kmer``, ``ref_id``) pairs whose size is given by ``weight``.

    The index is broadcast if it is small and no k-mer occurs in more than ``blockRows`` references.
    """
    if weight <= BROADCAST_ROWS.of(entries):
        collected = entries.select("kmer", "ref_id").toArrow()
        max_refs_per_kmer = BLOCK_ROWS.of(entries)
        kmers = np.sort(collected["kmer"].to_numpy())
        if not (kmers[max_refs_per_kmer:] == kmers[:-max_refs_per_kmer]).any():
            return ReferenceIndex(entries, collected)
    return ColourIndex.of_entries(entries, weight)
