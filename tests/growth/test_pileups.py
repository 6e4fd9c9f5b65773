"""Tests that the number of pileup positions per task stays bounded as the read count grows."""

import random

from strandloom.operators.mutations import base_counts
from tests.growth.support import get_executed_plan
from tests.support.compare import assert_same_rows
from tests.support.sequences import random_dna
from tests.support.tables import table


def test_base_counts_uses_bounded_range_partitions(spark, set_limits):
    set_limits(task_rows=500)
    gene = random_dna(random.Random(1), 1_000)
    starts = [*range(0, 1_000, 50), *[0] * 80]
    pairs = [
        ("s", f"r{n}", gene[start : start + 50], "I" * 50, "", "")
        for n, start in enumerate(starts)
    ]
    alignments = [
        ("s", f"r{n}", 1, "gene", "+", start + 1) for n, start in enumerate(starts)
    ]
    counts = base_counts(
        table(spark, alignments, "sample_name read_id mate target_id strand pos"),
        table(spark, pairs, "sample_name read_id seq1 qual1 seq2 qual2"),
    )
    assert "NULLS FIRST, 5), REPARTITION_BY_NUM" in get_executed_plan(counts)
    expected = [
        (
            "s",
            "gene",
            pos,
            *((81 if pos <= 50 else 1) * (base == ref_base) for base in "ACGT"),
        )
        for pos, ref_base in enumerate(gene, start=1)
    ]
    assert_same_rows(counts, expected)
