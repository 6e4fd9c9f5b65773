"""Tests that scratch table compression takes advantage of DNA's small alphabet."""

import random

from tests.growth.support import get_input_bytes
from tests.support.sequences import random_dna
from tests.support.tables import table


def test_stored_dna_uses_under_three_bits_per_base(spark):
    rng = random.Random(1)
    reads = table(spark, [(random_dna(rng, 500),) for _ in range(1_000)], "seq")
    assert 8 * get_input_bytes(reads) < 3 * 500_000
