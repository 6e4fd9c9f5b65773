"""Count each near-duplicate cluster once, so that it cannot dominate a training set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.letters import concat_ranges
from strandloom.functions.sql import exprs
from strandloom.llm.words import (
    ALPHANUMERIC,
    HASH_MULTIPLIER,
    TokenizedTexts,
    chunks,
    counts_to_offsets,
    hash_ngrams,
)

DIGEST_EXPR = "xxhash64(coalesce(CAST(text AS string), '')) AS digest"

_SHINGLE_WORDS = 5
_NUM_MINHASHES = 5


def _compute_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the MinHash values of each text. Texts too short for a shingle fall back to their digest."""
    for chunk in chunks(batches):
        words = TokenizedTexts(chunk["text"], ALPHANUMERIC)
        digests = chunk["digest"].to_numpy()
        shingle_counts = np.maximum(words.counts - _SHINGLE_WORDS + 1, 0)
        shingles = hash_ngrams(
            words.hashes(),
            concat_ranges(words.firsts[:-1], shingle_counts),
            _SHINGLE_WORDS,
        )
        nonempty_idx = np.flatnonzero(shingle_counts)
        offsets = counts_to_offsets(shingle_counts)
        for hash_idx in range(_NUM_MINHASHES):
            shingles *= HASH_MULTIPLIER
            minhashes = digests + hash_idx
            minhashes[nonempty_idx] = np.minimum.reduceat(
                shingles.view(np.int64), offsets[nonempty_idx]
            )
            yield pa.record_batch({"digest": digests, "least": minhashes})


def select_representative_digests(docs: DataFrame) -> DataFrame:
    """Return the ``digest`` of every text without near duplicates, and of roughly one text per cluster.

    Near duplicates share most of their MinHash values. A text is selected if it has the smallest digest in
    a majority of its MinHash buckets. This takes two aggregations and no pairwise comparisons, regardless
    of cluster size.
    """
    return (
        docs.selectExpr("CAST(text AS string) AS text", DIGEST_EXPR)
        .mapInArrow(_compute_minhashes, "digest bigint, least bigint")
        .groupBy("least")
        .agg(*exprs("min(digest) AS digest"))
        .groupBy("digest")
        .count()
        .filter(f"2 * count > {_NUM_MINHASHES}")
        .select("digest")
    )
