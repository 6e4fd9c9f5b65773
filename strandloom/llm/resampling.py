"""Select documents similar to a target corpus using importance resampling (DSIR, Xie et al. 2023).

Both corpora are modeled as frequency distributions of word n-grams hashed into a fixed number of buckets.
A document's importance weight is the mean target-to-source log ratio over its n-grams. Taking the top k
weights after adding Gumbel noise samples documents without replacement, in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandloom.functions.letters import concat_ranges
from strandloom.llm.corpus import (
    DOC_TYPE,
    as_report,
    deduplicate_by_key,
    select_keyed_texts,
    store,
    exclude_documents,
)
from strandloom.llm.prefix_crc import PrefixCrcs, CrcShifter
from strandloom.llm.words import (
    ALPHANUMERIC,
    to_blobs,
    chunks,
    from_blobs,
    counts_to_offsets,
)
from strandloom.operators.ordering import number_chunked_rows
from strandloom.runtime.parallel import share
from strandloom.runtime.scratch import frees_scratch

# Log ratios and noise are fixed-point integers, so their sums do not depend on summation order.
_UNITS_PER_NAT = 1000
_MAX_BUCKETS = 1 << 24
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else _SPACE for byte in range(256)
).lower()


def _normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of lowercased, space-terminated words, their offsets, and the word count per text."""
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
    buffer = np.frombuffer(
        b" ".join([b"", *raw.to_pylist(), b""]).translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    in_word = buffer != _SPACE
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    word_counts = np.diff(
        np.searchsorted(starts, counts_to_offsets(pc.binary_length(raw).to_numpy() + 1))
    )
    return (
        buffer[1:][in_word[1:] | in_word[:-1]],
        counts_to_offsets(ends - starts + 1),
        word_counts,
    )


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher for space-joined n-grams of ``shortest`` to ``longest`` words.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    feature's bucket is the CRC-32 of its UTF-8 bytes modulo ``buckets``.
    """

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= _MAX_BUCKETS
        ):
            raise ValueError(
                f"lengths must run upwards from 1 or more, and buckets from 1 to {_MAX_BUCKETS}"
            )

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1)

    def of(
        self, texts: pa.Array, shifter: CrcShifter
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all feature buckets in text order, and the feature count and word count per text."""
        buffer, offsets, word_counts = _normalize(texts)
        starts = offsets[:-1]
        ends = offsets[1:] - 1
        prefix_crcs = PrefixCrcs(buffer, shifter)
        start_crcs = prefix_crcs.of_prefixes(starts)
        end_crcs = prefix_crcs.of_prefixes(ends)
        ngram_sizes = range(self.shortest, self.longest + 1)
        counts_by_size = [np.maximum(word_counts - n + 1, 0) for n in ngram_sizes]
        counts = sum(counts_by_size)
        buckets = np.empty(counts.sum(), self.dtype)
        write_offsets = counts_to_offsets(counts)[:-1]
        for n, ngram_counts in zip(ngram_sizes, counts_by_size):
            first = concat_ranges(counts_to_offsets(word_counts)[:-1], ngram_counts)
            last = first + (n - 1)
            crcs = end_crcs[last] ^ shifter.shift(
                start_crcs[first], ends[last] - starts[first]
            )
            buckets[concat_ranges(write_offsets, ngram_counts)] = crcs % self.buckets
            write_offsets = write_offsets + ngram_counts
        return buckets, counts, word_counts


def _hash_features(texts: DataFrame, features: HashedNgrams) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifter = CrcShifter()
        for chunk in chunks(batches):
            buckets, feature_counts, word_counts = features.of(chunk["text"], shifter)
            blobs = to_blobs(buckets, feature_counts)
            yield pa.record_batch(
                {"doc": chunk["doc"], "n_words": word_counts, "buckets": blobs}
            )

    return texts.mapInArrow(
        hash_partition, f"doc {DOC_TYPE}, n_words bigint, buckets binary"
    )


def _bucket_counts(hashed_df: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count features per bucket, pre-aggregating so each task shuffles at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for chunk in chunks(batches, column="buckets"):
            np.add.at(counts, from_blobs(chunk["buckets"], features.dtype)[0], 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = hashed_df.select("buckets").mapInArrow(
        count_partition, "bucket bigint, uses bigint"
    )
    buckets, counts = partial_counts_df.groupBy("bucket").sum("uses").toArrow().columns
    return np.bincount(buckets.to_numpy(), counts.to_numpy(), features.buckets).astype(
        float
    )


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-source log ratio, with add-one smoothing, floored to fixed point."""
    ratios = (
        (target + 1)
        * (source.sum() + len(source))
        / ((source + 1) * (target.sum() + len(target)))
    )
    return np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def _compute_importance_weights(
    hashed_df: DataFrame, features: HashedNgrams, log_ratios: np.ndarray
) -> DataFrame:
    broadcast = share(hashed_df.sparkSession, log_ratios)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, column="buckets"):
            buckets, counts = from_blobs(chunk["buckets"], features.dtype)
            totals = np.diff(
                counts_to_offsets(broadcast.value.take(buckets))[
                    counts_to_offsets(counts)
                ]
            )
            metrics = {"n_features": counts, "weight": totals // np.maximum(counts, 1)}
            yield pa.record_batch(
                {"doc": chunk["doc"], "n_words": chunk["n_words"], **metrics}
            )

    return hashed_df.mapInArrow(
        compute_weights,
        f"doc {DOC_TYPE}, n_words bigint, n_features bigint, weight bigint",
    )


def _gumbel_noise(seed: int) -> str:
    digest = f"sha2(concat('{seed:d}:', coalesce(string(doc.id), '')), 256)"
    uniform = f"(double(conv(left({digest}, 8), 16, 10)) + 0.5D) / {1 << 32}D"
    return f"floor(-{_UNITS_PER_NAT} * ln(-ln({uniform})))"


def _with_ranks(scored_df: DataFrame, is_eligible: str, percent: int) -> DataFrame:
    """Add ``rank`` for the top ``percent`` of eligible rows, sorting only those at or above the cutoff score.

    Scores are fixed-point logarithms, so there are only about ten thousand distinct values at any corpus size.
    """
    histogram = (
        scored_df.filter(is_eligible)
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    offsets = counts_to_offsets(histogram["count"].to_numpy())
    sample_size = int(offsets[-1]) * percent // 100
    unranked_df = scored_df.selectExpr("*", "bigint(NULL) AS rank")
    if not sample_size:
        return unranked_df
    is_candidate = f"{is_eligible} AND score >= {histogram['score'][offsets.searchsorted(sample_size) - 1].as_py()}"
    sort_keys = [scored_df.score.desc(), scored_df.doc]
    sorted_df = (
        scored_df.filter(is_candidate)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    numbered_df = number_chunked_rows(
        sorted_df.selectExpr("*", "0 AS corpus", "spark_partition_id() AS key_range"),
        ["corpus"],
        ["key_range"],
        "place",
    )
    ranked_df = numbered_df.selectExpr(
        *scored_df.columns, f"if(place <= {sample_size}, place, NULL) AS rank"
    )
    return ranked_df.union(unranked_df.filter(f"NOT ({is_candidate})"))


@frees_scratch
def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    features: HashedNgrams = HashedNgrams(),
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return a report of each document's ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``weight`` is the mean of its features' :func:`bucket_log_ratios` in thousandths of a nat, rounded down.
    ``score`` adds noise that depends only on ``seed`` and the id. Among documents with at least
    ``min_words`` words, the top ``percent`` by score are sampled, with the sample size rounded down.
    ``rank`` starts at 1 for sampled documents and is null for the rest. Ties are broken by ascending id,
    then by ascending digest.

    A text that is null or has no words gets no features and a weight of 0. Each text is processed in full
    by one task, regardless of length. A null id sorts first and gets the same noise as an empty id.
    Duplicate rows of ``docs`` count as one document, whereas ``target`` is not deduplicated. An empty
    target gives a uniform distribution over buckets. Only ``doc_id`` and ``text`` are read from ``docs``,
    and only ``text`` from ``target``. The report is empty if ``docs`` is empty.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    source_df = deduplicate_by_key(
        store(_hash_features(select_keyed_texts(docs), features)), ["doc"]
    )
    target_df = _hash_features(
        select_keyed_texts(target.selectExpr("NULL AS doc_id", "text")), features
    )
    log_ratios = bucket_log_ratios(
        _bucket_counts(source_df, features), _bucket_counts(target_df, features)
    )
    scored_df = _compute_importance_weights(source_df, features, log_ratios).selectExpr(
        "*", f"weight + {_gumbel_noise(seed)} AS score"
    )
    ranked_df = _with_ranks(store(scored_df), f"n_words >= {min_words}", percent)
    return as_report(ranked_df, "n_words", "n_features", "weight", "score", "rank")


def select_sampled_documents(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return the ``docs`` rows sampled in a :func:`resample_towards` report, deduplicated, with all columns."""
    return exclude_documents(docs, report.filter("rank IS NULL"), once=True)
