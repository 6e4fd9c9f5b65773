"""Detect benchmark contamination in a corpus with word-level multi-pattern search (Wu and Manber 1994)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandloom.functions.letters import concat_ranges
from strandloom.functions.lookups import LookupTable
from strandloom.functions.sql import exprs
from strandloom.llm.corpus import (
    DOC_TYPE,
    as_report,
    select_keyed_texts,
    store,
    store_with_metric,
)
from strandloom.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    chunks,
    to_list_array,
    hash_ngrams,
    run_starts,
    value_counts,
)
from strandloom.runtime.parallel import share
from strandloom.runtime.scratch import frees_scratch

_BLOCK_WORDS = 2
# Words scanned per cursor. All cursors in a batch advance in lockstep.
_STRETCH_WORDS = 128


class _PatternTable:
    """The shift table and suffix buckets for all distinct windows of a given length."""

    def __init__(
        self, hashes: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        self.length = length
        self._block = min(_BLOCK_WORDS, length)
        window_hashes = hash_ngrams(hashes, starts, length)
        order = np.argsort(window_hashes)
        self._first_item = run_starts(window_hashes[order])
        self._item_counts = np.diff(self._first_item, append=len(order)).astype(
            np.int32
        )
        self._items = items[order].astype(np.int32)
        self.starts = starts[order[self._first_item]].astype(np.int32)

        self._last_block = length - self._block
        self._shifts = np.full(
            1 << (8 * len(hashes)).bit_length(),
            min(self._last_block + 1, 255),
            np.uint8,
        )
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(hashes, self.starts + offset)] = min(
                self._last_block - offset, 255
            )
        pattern_ids = np.arange(len(self.starts), dtype=np.int32)
        self._buckets = LookupTable(self._bucket_keys(hashes, self.starts), pattern_ids)

    def _slots(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return (
            hash_ngrams(hashes, block_starts, self._block).view(np.int64)
            & len(self._shifts) - 1
        )

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys from the suffix block, plus the prefix block to distinguish patterns with the same suffix."""
        return self._slots(hashes, starts + self._last_block) << 32 | self._slots(
            hashes, starts
        )

    def possible_starts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of zero-shift windows, whose last block matches a pattern suffix."""
        end = len(hashes) - self.length + 1
        cursors = np.arange(0, end, _STRETCH_WORDS)
        limits = np.minimum(cursors + _STRETCH_WORDS, end)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts.take(self._slots(hashes, cursors + self._last_block))
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_starts)

    def candidates(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each start position with the patterns in its bucket, yielding batches of bounded size."""
        for probe_idx, pattern_ids in self._buckets.find(
            self._bucket_keys(hashes, starts)
        ):
            yield starts[probe_idx], pattern_ids

    def items_of(self, doc_idx: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Return ``doc_idx << 32 | item`` for every item containing a pattern that the document matched."""
        matches, _ = value_counts(doc_idx << 32 | pattern_ids)
        pattern_ids = matches & 0xFFFFFFFF
        counts = self._item_counts[pattern_ids]
        return (
            np.repeat(matches - pattern_ids, counts)
            | self._items[concat_ranges(self._first_item[pattern_ids], counts)]
        )


class WindowSearch:
    """Finds all occurrences of the word windows (n-grams) from a set of benchmark items."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window: int):
        words = TokenizedTexts(pa.array(texts, pa.string()), ALPHANUMERIC)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        self._item_ids = pa.array(item_ids, pa.string())
        self._spellings = words.spellings(np.arange(len(words)))
        # Build separate tables per pattern length, since one short item would otherwise limit every shift.
        self._tables = []
        for length in sorted(set(lengths.tolist()) - {0}):
            items = np.flatnonzero(lengths == length)
            window_counts = words.counts[items] - length + 1
            starts = concat_ranges(words.firsts[items], window_counts)
            self._tables.append(
                _PatternTable(hashes, starts, np.repeat(items, window_counts), length)
            )

    def _confirm(
        self,
        words: TokenizedTexts,
        table: _PatternTable,
        starts: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        for offset in range(table.length):
            expected = self._spellings.take(table.starts[pattern_ids] + offset)
            is_match = pc.equal(words.spellings(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def scan(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return each text's ``n_words``, matched word positions (``hit_words``) and matched ``item_ids``."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        hashes, doc_idx = words.hashes(), words.owners()
        is_hit = np.zeros(len(words), bool)
        matches = [doc_idx[:0]]
        for table in self._tables:
            window_starts = table.possible_starts(hashes)
            window_starts = window_starts[
                doc_idx[window_starts] == doc_idx[window_starts + table.length - 1]
            ]
            for candidates in table.candidates(hashes, window_starts):
                starts, pattern_ids = self._confirm(words, table, *candidates)
                for offset in range(table.length):
                    is_hit[starts + offset] = True
                matches.append(table.items_of(doc_idx[starts], pattern_ids))
        hits = np.flatnonzero(is_hit)
        doc_item_pairs, _ = value_counts(np.concatenate(matches))
        positions = (hits - words.firsts[doc_idx[hits]]).astype(np.int32)
        item_ids = self._item_ids.take(doc_item_pairs & 0xFFFFFFFF)
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(
                positions, np.bincount(doc_idx[hits], minlength=len(texts))
            ),
            "item_ids": to_list_array(
                item_ids, np.bincount(doc_item_pairs >> 32, minlength=len(texts))
            ),
        }


def _batched_searches(
    benchmark: DataFrame, window: int, pass_bytes: int
) -> Iterator[WindowSearch]:
    """Yield at least one search, each covering up to ``pass_bytes`` of items or a single oversized item."""
    items = benchmark.selectExpr(
        "CAST(item_id AS string) AS item_id", "CAST(text AS string) AS text"
    )
    with_sizes = (
        items.filter("text != ''")
        .distinct()
        .selectExpr("*", "octet_length(concat_ws('', *)) AS size")
    )
    with_sizes, total_bytes = store_with_metric(with_sizes, "sum(size)")
    ids, texts, batch_bytes = [], [], 0
    for item_id, text, size in with_sizes.repartition(
        max(ceil(total_bytes / pass_bytes), 1)
    ).toLocalIterator():
        if batch_bytes and batch_bytes + size > pass_bytes:
            yield WindowSearch(ids, texts, window)
            ids, texts, batch_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        batch_bytes += size
    yield WindowSearch(ids, texts, window)


def _scan_corpus(texts: DataFrame, search: WindowSearch, keep: str) -> DataFrame:
    broadcast_search = share(texts.sparkSession, search)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                {"doc": chunk["doc"], **broadcast_search.value.scan(chunk["text"])}
            )

    schema = (
        f"doc {DOC_TYPE}, n_words bigint, hit_words array<int>, item_ids array<string>"
    )
    results = store(texts.mapInArrow(scan_batches, schema).filter(keep))
    broadcast_search.destroy()
    return results


@frees_scratch
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    pass_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter. Returns ``doc_id``, ``n_words``,
    ``n_hit`` (the number of words covered by a matching window), ``hit_spans`` (their zero-based,
    end-exclusive ranges), the sorted ``item_ids`` as strings, ``contaminated`` (at least one word and at
    least ``min_hit_percent`` percent of words match) and ``text_digest``.

    Null and empty texts have no words. Duplicate rows in either input count once, and other columns are
    ignored. An item with a null id still matches but is omitted from ``item_ids``. An empty benchmark marks
    every document as clean, and empty ``docs`` returns an empty result. Each text is searched in a single
    task, regardless of length.

    Each pass broadcasts the tables for at most ``pass_bytes`` of items, which use about ten times that much
    memory in each Python worker. Larger benchmarks require multiple corpus scans. Document text is never
    shuffled.
    """
    if window < 1:
        raise ValueError("window must be positive")
    scans = [
        _scan_corpus(
            select_keyed_texts(docs),
            search,
            keep="size(hit_words) > 0" if pass_idx else "true",
        )
        for pass_idx, search in enumerate(
            _batched_searches(benchmark, window, pass_bytes)
        )
    ]
    union_arrays = "sort_array(array_compact(array_distinct(flatten(collect_set({0}))))) AS {0}".format
    grouped = reduce(DataFrame.union, scans).groupBy("doc", "n_words")
    span_starts = (
        "filter(hit_words, (word, i) -> NOT get(hit_words, i - 1) <=> word - 1)"
    )
    span_ends = "filter(hit_words, (word, i) -> NOT get(hit_words, i + 1) <=> word + 1)"
    return as_report(
        grouped.agg(*exprs(union_arrays("hit_words"), union_arrays("item_ids"))),
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        f"zip_with({span_starts}, {span_ends}, (a, z) -> named_struct('start', a, 'end', z + 1)) AS hit_spans",
        "item_ids",
        f"size(hit_words) > 0 AND 100L * size(hit_words) >= {min_hit_percent} * n_words AS contaminated",
    )
