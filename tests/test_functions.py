"""Test the per-base helpers against pure Python implementations on generated sequences, without Spark."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandloom.functions.alphabets import pack_windows
from strandloom.functions.frames import BothStrands
from strandloom.functions.kmers import dna_kmer_extractor, decode_kmers
from strandloom.functions.letters import SequenceBuffer
from strandloom.functions.lookups import LookupTable, BloomFilter, count_values
from strandloom.functions.scoring import Diagonals
from strandloom.operators.components import compute_component_labels
from tests.support import brute_force
from tests.support.brute_force import BLOSUM
from tests.support.sequences import RESIDUES, canonical, windows

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")

dirty_dna = st.lists(
    st.text("ACGT" * 12 + "acgtN.é\n", max_size=90), min_size=1, max_size=5
)
proteins = st.text("ACDWX", min_size=1, max_size=80)
keys = st.lists(st.integers(0, 40) | st.integers(0, 2**63 - 1))


def make_letters(*sequences):
    return SequenceBuffer(pa.array(sequences, pa.string()))


@given(dirty_dna, st.integers(1, 31))
def test_kmers_are_canonical_and_do_not_cross_sequence_boundaries(sequences, k):
    counts, (kmers,) = dna_kmer_extractor(k)(make_letters(*sequences, None), None)
    expected = [
        [canonical(kmer) for _, kmer in windows(seq, k)] for seq in [*sequences, ""]
    ]
    assert counts.tolist() == list(map(len, expected))
    assert decode_kmers(kmers, k).to_pylist() == sum(expected, [])


def test_pack_windows_rejects_widths_that_overflow_an_integer():
    with pytest.raises(ValueError, match="do not fit"):
        pack_windows(np.zeros(40, np.uint8), 32, 4)


@given(keys, keys)
def test_lookups_return_all_entries_for_a_key(build_keys, probe_keys):
    build_keys, probe_keys = np.array(build_keys, np.int64), np.array(
        probe_keys, np.int64
    )
    actual = (
        m
        for batch in LookupTable(build_keys, np.arange(len(build_keys))).find(
            probe_keys
        )
        for m in zip(*batch)
    )
    assert sorted(actual) == [
        (i, j)
        for i, p in enumerate(probe_keys)
        for j, b in enumerate(build_keys)
        if p == b
    ]
    assert BloomFilter(len(build_keys)).fill(build_keys).passes(build_keys).all()


def test_many_to_many_matches_are_returned_in_batches():
    duplicate_keys = np.full(1_500, 7)
    batches = [
        entries
        for _, entries in LookupTable(duplicate_keys, np.arange(1_500)).find(
            duplicate_keys
        )
    ]
    assert max(map(len, batches)) < 1_500**2 / 4
    assert count_values(batches)[1].tolist() == [1_500] * 1_500


@pytest.mark.parametrize(("max_bytes", "passed"), [(2**30, 0.01), (50_000, 0.2)])
def test_bloom_filter_bounds_size_and_false_positive_rate(max_bytes, passed):
    inserted_keys, absent_keys = np.random.default_rng(1).integers(
        4**21, size=(2, 100_000)
    )
    bloom_filter = BloomFilter(len(inserted_keys), max_bytes).fill(inserted_keys)
    assert (
        bloom_filter.words.nbytes <= max_bytes
        and bloom_filter.passes(absent_keys).mean() < passed
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_connected_components_are_labeled_with_min_node_id(edges):
    roots = brute_force.connected_components(
        range(31), lambda n: [a + b - n for a, b in edges if n in (a, b)]
    )
    assert compute_component_labels(31, *np.array(edges).T).tolist() == [
        roots[n] for n in range(31)
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(["ATG", "CAT", "TAA", "TTA", "N", "C", "GCC" * 14])),
        min_size=1,
    )
)
def test_reading_frames_do_not_cross_sequence_boundaries(fragments):
    sequences = list(map("".join, fragments))
    strands = BothStrands(make_letters(*sequences))
    _, counts, (starts, ends, is_forward) = strands.locate(*strands.longest_frames(90))
    expected = list(map(brute_force.find_genes, sequences))
    assert counts.tolist() == list(map(len, expected))
    assert list(zip(starts, ends, is_forward)) == [
        (a, b, s == "+") for a, b, s, _ in sum(expected, [])
    ]


def test_substitution_scores_are_blosum62():
    assert [
        BLOSUM[a, b] for a, b in ("WW", "CC", "IV", "YF", "DL", "KR", "XX", "AX")
    ] == [11, 9, 3, 3, -4, 2, -1, -1]
    assert sum(BLOSUM[residue, residue] for residue in RESIDUES) == 116
    assert sum(BLOSUM[a, b] for a in RESIDUES for b in RESIDUES) == -426


@given(
    st.lists(st.tuples(proteins, proteins, st.integers(0, 999)), min_size=1, max_size=4)
)
def test_best_segment_breaks_score_ties_by_start_then_length(cases):
    queries, targets, _ = zip(*cases)
    shifts = np.array([n % (len(q) + len(t) - 1) - len(q) + 1 for q, t, n in cases])
    row_indices = np.arange(len(cases))
    diagonals = Diagonals(
        make_letters(*queries), row_indices, make_letters(*targets), row_indices, shifts
    )
    for q, t, shift, score, start, length in zip(
        queries, targets, shifts, *diagonals.best_segments()
    ):
        pair_scores = [
            BLOSUM[pair] for pair in zip(q[max(-shift, 0) :], t[max(shift, 0) :])
        ]
        candidates = [
            (-sum(pair_scores[i:j]), i, j - i)
            for j in range(len(pair_scores) + 1)
            for i in range(j)
        ]
        assert (-score, start, length) == min(candidates)
    assert (
        diagonals.best_scores() == np.maximum(diagonals.best_segments()[0], 0)
    ).all()
