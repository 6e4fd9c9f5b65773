"""Skew-aware many-to-many joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs
from strandloom.runtime.limits import BLOCK_ROWS, apply_join_hint
from strandloom.runtime.scratch import materialize, materialize_with_weight

# Expected number of sampled rows for a key with ``blockRows`` probes when sampling for hot keys.
_HOT_KEY_SAMPLE_HITS = 8


def join_in_blocks(
    probes: DataFrame, entries: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Run a salted inner shuffle join in which each probe matches at most about ``blockRows`` entries per task.

    Adaptive query execution sizes tasks by their input, so it misses keys with small inputs but a large
    join output. The entries of such keys are salted into blocks and their probes are replicated to each
    block, so a task's input size bounds its output size. ``entries`` is scanned twice.
    """
    block_counts = entries.groupBy(*join_key).agg(
        *exprs(f"ceil(count(*) / {BLOCK_ROWS.of(entries)}) AS blocks")
    )
    hot_keys, weight = materialize_with_weight(block_counts.filter("blocks > 1"))
    if not weight:
        return probes.join(entries.hint("merge"), list(join_key))

    def add_salt(df: DataFrame, block_expr: str) -> DataFrame:
        with_block_counts = df.join(
            apply_join_hint(hot_keys, weight), list(join_key), "left"
        )
        return with_block_counts.selectExpr(*df.columns, f"{block_expr} AS block")

    salted_entries = add_salt(
        entries, f"pmod(xxhash64({', '.join(entries.columns)}), coalesce(blocks, 1))"
    )
    replicated_probes = add_salt(
        probes, "explode(sequence(0, coalesce(blocks, 1) - 1))"
    )
    return replicated_probes.join(
        salted_entries.hint("merge"), [*join_key, "block"]
    ).drop("block")


def join_in_place(
    probes: DataFrame, entries: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Inner-join ``probes`` to ``entries`` bucketed by ``join_key``, shuffling the probes to match the buckets.

    Adaptive query execution cannot split a bucket, so hot keys with more than about ``blockRows`` probes
    are joined by :func:`join_in_blocks`. Hot keys are detected by sampling, which cannot affect the result.
    """
    probes, join_key, max_rows = (
        materialize(probes),
        list(join_key),
        BLOCK_ROWS.of(probes),
    )
    fraction = min(_HOT_KEY_SAMPLE_HITS / max_rows, 1.0)
    sampled_counts = probes.sample(fraction=fraction, seed=0).groupBy(*join_key).count()
    hot_keys, weight = materialize_with_weight(
        sampled_counts.filter(f"count > {max_rows * fraction}").select(join_key)
    )
    if not weight:
        return probes.join(entries.hint("merge"), join_key)
    hot_keys = apply_join_hint(hot_keys, weight)
    non_skewed = probes.join(hot_keys, join_key, "left_anti").join(
        entries.hint("merge"), join_key
    )
    hot_entries = materialize(entries.join(hot_keys, join_key, "left_semi"))
    return non_skewed.unionByName(
        join_in_blocks(
            probes.join(hot_keys, join_key, "left_semi"), hot_entries, join_key
        )
    )
