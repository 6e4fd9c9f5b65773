"""Aggregations over the base quality scores of reads."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.functions.alphabets import BASE_CODES, recode
from strandloom.functions.dna import PHRED_OFFSET
from strandloom.functions.letters import SequenceBuffer, concat_ranges

BASE_COUNT_COLUMNS = ("a", "c", "g", "t", "n")
POSITION_STAT_COLUMNS = (*BASE_COUNT_COLUMNS, "quality", "adapter")


def _phred_scores(qual: pa.Array) -> tuple[SequenceBuffer, np.ndarray]:
    """Return the quality buffer and the Phred score at each position, with 0 at newline separators."""
    buffer = SequenceBuffer(qual)
    codes = buffer.text
    if not pc.all(pc.string_is_ascii(qual), min_count=0).as_py():
        text = "".join(f"{line or ''}\n" for line in qual.to_pylist())
        codes = np.frombuffer(text.encode("utf-32-le"), np.int32)
    scores = np.subtract(codes, PHRED_OFFSET, dtype=np.int32)
    scores[buffer.starts[1:] - 1] = 0
    return buffer, scores


def quality_sum(qual: str) -> Column:
    """Return the sum of each read's base qualities."""

    def sum_scores(values: pa.Array) -> pa.Array:
        buffer, scores = _phred_scores(values)
        return pa.array(np.add.reduceat(scores, buffer.starts[:-1], dtype=np.int64))

    return F.arrow_udf(sum_scores, "bigint")(qual)


def aggregate_position_stats(
    reads: pa.RecordBatch, by: Sequence[str]
) -> pa.RecordBatch:
    """Compute partial aggregates for a batch of reads, by group and 1-based ``base_pos``.

    ``adapter_pos`` is the 1-based start of the adapter in a read, or 0 if there is none. The aggregates
    are ``POSITION_STAT_COLUMNS``: base counts, the quality sum, and the number of reads whose adapter
    starts at or before the position.
    """
    group_ids = reads.select(by).to_pandas().groupby(list(by)).ngroup().to_numpy()
    _, first_rows = np.unique(group_ids, return_index=True)
    buffer, scores = _phred_scores(reads["qual"])
    lengths = buffer.lengths

    # Each group has one bucket per position, plus one for the longest read's newline separator.
    buckets_per_group = np.zeros(len(first_rows), np.int64)
    np.maximum.at(buckets_per_group, group_ids, lengths + 1)
    num_buckets = int(buckets_per_group.sum())
    first_bucket = (np.cumsum(buckets_per_group) - buckets_per_group)[group_ids]
    bucket_ids = concat_ranges(first_bucket, lengths + 1)

    bases = recode(SequenceBuffer(reads["seq"]).text, BASE_CODES).copy()
    bases[buffer.starts[1:] - 1] = len(BASE_COUNT_COLUMNS)
    num_codes = len(BASE_COUNT_COLUMNS) + 1
    counts = np.bincount(
        bucket_ids * num_codes + bases, minlength=num_buckets * num_codes
    ).reshape(num_buckets, num_codes)

    adapter_pos = reads["adapter_pos"].to_numpy()
    adapter_starts = np.bincount(
        (first_bucket + adapter_pos - 1)[adapter_pos > 0], minlength=num_buckets
    )
    adapter_ends = np.bincount(
        (first_bucket + lengths)[adapter_pos > 0], minlength=num_buckets
    )

    keys = reads.select(by).take(np.repeat(first_rows, buckets_per_group))
    stats = {
        "base_pos": concat_ranges(
            np.ones_like(buckets_per_group), buckets_per_group
        ).astype(np.int32),
        **dict(zip(BASE_COUNT_COLUMNS, counts.T)),
        "quality": np.bincount(bucket_ids, scores, num_buckets).astype(np.int64),
        "adapter": np.cumsum(adapter_starts - adapter_ends),
    }
    batch = pa.record_batch({**{name: keys[name] for name in by}, **stats})
    return batch.filter(counts[:, :-1].any(axis=1))
