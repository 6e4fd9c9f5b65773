"""A BM25 index (Robertson and Zaragoza 2009), sharded by document.

A term is a word's 64-bit hash. Each shard stores the global document frequencies of its own terms,
computed with one shuffle by term. No global vocabulary table is materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.blobs import (
    concat_columns,
    pack_arrays,
    split_by,
    unpack_arrays,
)
from strandloom.functions.letters import concat_ranges
from strandloom.functions.sql import exprs
from strandloom.llm.corpus import store
from strandloom.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    chunks,
    counts_to_offsets,
    value_counts,
)

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# Matrix multiplication is fastest on large batches; later steps are fastest on batches that fit in CPU cache.
_SCORES_PER_PRODUCT = 1 << 21
_SCORES_AT_ONCE = 1 << 17
_RUN = 8
# Terms shared by more than 1 in _DENSE_FROM query-document pairs are cheaper to score by matrix multiplication.
_DENSE_FROM, _MOST_DENSE = 400, 512


def _encode_terms(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode hashes, returning the sorted distinct terms and each hash's index into them."""
    encoded = pa.array(hashes).dictionary_encode()
    terms, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return terms, inverse[encoded.indices.to_numpy()]


def build_postings(texts: pa.Table) -> dict[str, int | bytes]:
    """Build one shard: ``documents`` and ``words`` counts, ``terms`` with document frequencies, and ``postings``."""
    tokenized = (
        TokenizedTexts(chunk["text"], ALPHANUMERIC)
        for chunk in chunks(texts.to_batches())
    )
    hashes, doc_lengths = concat_columns(
        (words.hashes(), words.counts) for words in tokenized
    )
    terms, codes = _encode_terms(hashes)
    postings, term_freqs = value_counts(
        codes << 32 | np.repeat(np.arange(len(texts)), doc_lengths)
    )
    return {
        "documents": len(texts),
        "words": len(hashes),
        "terms": pack_arrays([terms, np.bincount(postings >> 32)]),
        "postings": pack_arrays(
            [postings.astype(np.int32), term_freqs.astype(np.int32), doc_lengths]
        ),
    }


def _document_frequencies(shards: DataFrame, num_term_ranges: int) -> DataFrame:
    """Return the global document frequencies of each shard's terms as ``holders``, ordered by term range."""

    def emit_local_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            terms, local_freqs = unpack_arrays(row["terms"])
            for term_range, arrays in split_by(
                (terms >> 32) * num_term_ranges >> 32, [terms, local_freqs]
            ):
                keys = {"shard": [row["shard"]], "term_range": [term_range]}
                yield pa.record_batch({**keys, "data": [pack_arrays(arrays)]})

    def sum_freqs(group: pa.Table) -> pa.Table:
        partials = list(map(unpack_arrays, group["data"].to_pylist()))
        terms, local_freqs = concat_columns(partials)
        codes = _encode_terms(terms)[1]
        doc_freqs = np.bincount(codes, local_freqs).astype(int)[codes]
        by_shard = np.split(
            doc_freqs, np.cumsum([len(shard_terms) for shard_terms, _ in partials])[:-1]
        )
        return group.drop_columns("data").append_column(
            "data", [[pack_arrays([freqs]) for freqs in by_shard]]
        )

    schema = "shard bigint, term_range bigint, data binary"
    shard_freqs = shards.select("shard", "terms").mapInArrow(emit_local_freqs, schema)
    global_freqs = shard_freqs.groupBy("term_range").applyInArrow(sum_freqs, schema)
    sorted_freqs_agg = (
        "sort_array(collect_list(struct(term_range, data))).data AS holders"
    )
    return global_freqs.groupBy("shard").agg(*exprs(sorted_freqs_agg))


def index_shards(shards: DataFrame) -> DataFrame:
    """Materialize the ``index`` of each ``shard`` from the materialized output of :func:`build_postings`.

    Terms that occur in only one document are dropped, since they cannot match it to another document.
    """
    num_shards, num_docs, num_words = shards.selectExpr(
        "count(*)", "sum(documents)", "sum(words)"
    ).first()

    def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            (terms, sizes), (doc_idx, term_freqs, doc_lengths) = map(
                unpack_arrays, (row["terms"], row["postings"])
            )
            (doc_freqs,) = concat_columns(
                [[sizes[:0]], *map(unpack_arrays, row["holders"] or ())]
            )
            term_mask = doc_freqs > 1
            posting_mask = np.repeat(doc_freqs > 1, sizes)
            idf = np.log((num_docs + 1) / (doc_freqs[term_mask] + 0.5)).astype(
                np.float32
            )
            length_norms = (
                _K1 * (1 - _B + _B * doc_lengths * (num_docs / max(num_words, 1)))
            ).astype(np.float32)
            postings = [
                sizes[term_mask].astype(np.int32),
                doc_idx[posting_mask],
                term_freqs[posting_mask],
            ]
            arrays = [terms[term_mask], idf, *postings, length_norms]
            yield pa.record_batch(
                {"shard": [row["shard"]], "index": [pack_arrays(arrays)]}
            )

    partitioned = shards.select("shard", "terms", "postings").repartition(
        num_shards, "shard"
    )
    with_freqs = partitioned.join(
        store(_document_frequencies(shards, num_shards)).hint("merge"), "shard", "left"
    )
    return store(with_freqs.mapInArrow(build_indexes, "shard bigint, index binary"))


@dataclass(frozen=True)
class Queries:
    """A batch of query term sets, stored as ``codes`` into a sorted ``vocabulary`` with offsets in ``bounds``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, term_counts: np.ndarray) -> Queries:
        vocabulary, codes = _encode_terms(terms)
        return cls(vocabulary, codes.astype(np.int32), counts_to_offsets(term_counts))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def parts(self, size: int) -> Iterator[tuple[slice, Queries]]:
        """Yield batches of at most ``size`` queries, each with its slice into the full set."""
        for start in range(0, len(self), size):
            offsets = self.bounds[start : start + size + 1]
            codes = self.codes[offsets[0] : offsets[-1]]
            yield slice(start, start + size), Queries(
                self.vocabulary, codes, offsets - offsets[0]
            )


class _PaddedPostings:
    """Posting lists padded with zero weights to fixed-size blocks, which NumPy can each fetch in one step."""

    def __init__(self, sizes: np.ndarray, columns: np.ndarray, weights: np.ndarray):
        self._runs = -(-sizes // _RUN)
        self._firsts = counts_to_offsets(self._runs)
        self._columns = np.zeros((self._firsts[-1], _RUN), np.int32)
        self._weights = np.zeros((self._firsts[-1], _RUN), np.float32)
        positions = concat_ranges(self._firsts[:-1] * _RUN, sizes)
        self._columns.ravel()[positions], self._weights.ravel()[positions] = (
            columns,
            weights,
        )

    def add_to(self, scores: np.ndarray, queries: Queries) -> None:
        """Add the posting weights of each query's terms to its row of ``scores``, in place."""
        block_counts = self._runs.take(queries.codes)
        block_idx = concat_ranges(self._firsts.take(queries.codes), block_counts)
        row_offsets = np.arange(len(scores), dtype=np.int32) * scores.shape[1]
        flat_idx = self._columns.take(block_idx, axis=0).ravel()
        flat_idx += np.repeat(
            row_offsets, np.diff(counts_to_offsets(block_counts)[queries.bounds]) * _RUN
        )
        np.add.at(
            scores.ravel(),
            flat_idx.astype(np.intp),
            self._weights.take(block_idx, axis=0).ravel(),
        )


@dataclass(frozen=True)
class InvertedIndex:
    """The inverted index for one shard.

    Each of the ``terms`` has an IDF (``rarity``) and a posting list length (``sizes``). Each posting has a
    document index (``owners``) and a term frequency (``counts``). Each document has a length normalization
    factor (``damping``).
    """

    terms: np.ndarray
    rarity: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray
    damping: np.ndarray

    @classmethod
    def load(cls, blob: bytes) -> InvertedIndex:
        return cls(*unpack_arrays(blob))

    def terms_of(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated terms of ``documents`` and the term count per document."""
        doc_to_output = np.full(len(self.damping), -1)
        doc_to_output[documents] = np.arange(len(documents))
        posting_idx = np.flatnonzero((doc_to_output >= 0).take(self.owners))
        output_idx = doc_to_output[self.owners[posting_idx]]
        terms = self.terms[np.cumsum(self.sizes).searchsorted(posting_idx, "right")]
        return terms[np.argsort(output_idx, kind="stable")], np.bincount(
            output_idx, minlength=len(documents)
        )

    def scores(self, queries: Queries, doc_mask: np.ndarray) -> Iterator[np.ndarray]:
        """Score the documents in ``doc_mask`` against all terms of each query, yielding batches of query rows."""
        num_docs = int(np.count_nonzero(doc_mask))
        posting_idx = np.flatnonzero(doc_mask.take(self.owners))
        term_starts, term_ends = (
            self.terms.searchsorted(queries.vocabulary, side)
            for side in ("left", "right")
        )
        offsets = counts_to_offsets(self.sizes)
        columns = np.cumsum(doc_mask, dtype=np.int32) - 1
        starts = posting_idx.searchsorted(offsets[term_starts])
        sizes = posting_idx.searchsorted(offsets[term_ends]) - starts
        idf = np.append(self.rarity, np.float32(0))[term_starts]

        def compute_weights(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            postings = posting_idx.take(concat_ranges(starts[terms], sizes[terms]))
            term_freqs = self.counts.take(postings).astype(np.float32)
            doc_idx = self.owners.take(postings)
            saturated_tf = (
                term_freqs * (_K1 + 1) / (term_freqs + self.damping.take(doc_idx))
            )
            return (
                columns.take(doc_idx),
                np.repeat(idf[terms], sizes[terms]) * saturated_tf,
            )

        pair_counts = sizes * np.bincount(queries.codes)
        dense_terms = np.flatnonzero(
            pair_counts * _DENSE_FROM > num_docs * len(queries)
        )
        dense_terms = dense_terms[
            np.argsort(-pair_counts[dense_terms], kind="stable")[:_MOST_DENSE]
        ]
        dense = np.zeros((len(dense_terms) + 1, num_docs), np.float32)
        doc_columns, weights = compute_weights(dense_terms)
        dense.ravel()[
            np.repeat(np.arange(len(dense_terms)) * num_docs, sizes[dense_terms])
            + doc_columns
        ] = weights
        dense_rows = np.full(len(sizes), len(dense_terms), np.int16)
        dense_rows[dense_terms], sizes[dense_terms] = np.arange(len(dense_terms)), 0
        sparse_postings = _PaddedPostings(
            sizes, *compute_weights(np.flatnonzero(sizes))
        )

        width = max(num_docs, _MOST_DENSE)
        for _, batch in queries.parts(max(_SCORES_PER_PRODUCT // width, 1)):
            query_matrix = np.zeros((len(batch), len(dense)), np.float32)
            row_offsets = np.repeat(
                np.arange(len(batch)) * len(dense), np.diff(batch.bounds)
            )
            query_matrix.ravel()[row_offsets + dense_rows.take(batch.codes)] = 1
            scores = query_matrix @ dense
            for row_slice, sub_batch in batch.parts(max(_SCORES_AT_ONCE // width, 1)):
                sparse_postings.add_to(scores[row_slice], sub_batch)
                yield scores[row_slice]
