"""Test sharded indexes against brute force, and check the shuffle volume and counts of their lookups."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandloom.functions.blobs import pack_arrays, unpack_arrays
from strandloom.functions.letters import SequenceBuffer
from strandloom.functions.windows import PieceWindows, SequenceWindows, packed_pieces
from strandloom.operators import shards
from strandloom.operators.hosts import HostIndex
from strandloom.operators.site_index import SiteIndex
from strandloom.operators.taxonomy import taxon_paths
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.sequences import encode, random_dna, rc, substitute
from tests.support.tables import spy_on, table

INCREMENTAL_REF_IDS = ("chrA", "G110", "R1b", "T3", "T25", "CARD:3000002")


def mutate_genome(rng, genome, num_substitutions):
    return substitute(genome, *rng.sample(range(len(genome)), num_substitutions))


def test_packed_arrays_round_trip_with_dtypes():
    arrays = [
        np.arange(-5, 9),
        np.zeros(0, np.uint8),
        np.array([True, False]),
        np.float32([1.5, -2])[::-1],
    ]
    for input_arrays in (arrays, arrays[1:2]):
        actual = unpack_arrays(pack_arrays(input_arrays))
        assert [(a.dtype, a.tolist()) for a in actual] == [
            (a.dtype, a.tolist()) for a in input_arrays
        ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ACGTacN", "T" * 40, "ACGTTGCA" * 5])).map("".join),
        min_size=1,
    ),
    st.sampled_from([5, 21, 31]),
)
def test_packed_pieces_cover_each_window_once_with_one_shard_per_kmer(sequences, k):
    seq_buffer = SequenceBuffer(pa.array(sequences))
    *piece_columns, shard_ids = packed_pieces(seq_buffer, k, 8)

    def get_sites_and_flanks(windows):
        valid_indices = np.flatnonzero(
            np.broadcast_to(windows.valid, len(windows.kmers))
        )
        sites = zip(
            *windows.places(valid_indices),
            windows.kmers[valid_indices],
            windows.forward[valid_indices],
        )
        return list(sites), windows.flanks(valid_indices)

    (seq_sites, seq_flanks), (piece_sites, piece_flanks) = map(
        get_sites_and_flanks,
        (SequenceWindows(seq_buffer, k), PieceWindows(*piece_columns, k)),
    )
    assert piece_sites == seq_sites and not (piece_flanks & ~seq_flanks).any()
    kmers_by_shard = [
        set(PieceWindows(*(c[shard_ids == n] for c in piece_columns), k).kmers)
        for n in range(8)
    ]
    assert sum(map(len, kmers_by_shard)) == len({site[2] for site in seq_sites})


def test_oversized_host_index_does_not_shuffle_one_row_per_kmer(
    spark, set_limits, monkeypatch
):
    set_limits(broadcast_rows=0, sieve_bytes=8, task_bases=2_000)
    rng = random.Random(1)
    host = random_dna(rng, 12_000) + "AC" * 9_000

    def make_two_seed_read(start):
        return substitute(host[start : start + 100], *range(21, 60), *range(81, 100))

    read_factories = (
        lambda n: "AC" * 50,
        lambda n: random_dna(rng, 100),
        lambda n: rc(make_two_seed_read(n)),
    )
    reads = [read_factories[n % 3](n) for n in range(9_000)] + [
        f"{host[:21]}N{host[500:521]}"
    ]
    broadcasts = spy_on(monkeypatch, shards, "share")
    exchanges = spy_on(monkeypatch, shards, "_replies")
    index = HostIndex(
        table(spark, [("human", "chr", host)], "db_name ref_id seq"), ["human"]
    )
    matches = index.matches(table(spark, list(enumerate(reads)), "read seq")).collect()
    assert {row.read for row in matches} == {n for n in range(9_000) if n % 3 != 1}

    ((messages_df, _),) = exchanges
    num_rows, num_bytes, max_lane = messages_df.selectExpr(
        "count(*)", "sum(length(data))", "max(if(shard < 0, 0, lane))"
    ).first()
    assert (
        not broadcasts
        and num_rows < 80 * len(reads) / 1_000
        and num_bytes < 3 * 100 * len(reads)
        and max_lane > 0
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_placements_exclude_only_high_frequency_kmers(
    spark, set_limits, broadcast_rows
):
    set_limits(broadcast_rows=broadcast_rows, task_bases=9_000)
    rng = random.Random(2)
    repeat_3x = random_dna(rng, 60)
    repeat_4x = random_dna(rng, 60)
    targets = {
        "a": random_dna(rng, 31_950) + repeat_3x + "N" + repeat_3x,
        "b": "N".join([rc(repeat_3x), *[repeat_4x] * 4]),
    }
    reads = [
        targets["a"][31_900:32_040],
        rc(targets["b"][:150]),
        repeat_4x,
        "ACGT",
        random_dna(rng, 9) + rc(repeat_3x),
    ]
    sites = brute_force.build_site_index(targets, 3)
    expected = [
        (n, *placement, seeds)
        for n, read in enumerate(reads)
        for placement, seeds in brute_force.placements(read, sites).items()
    ]
    index = SiteIndex(
        table(spark, list(targets.items()), "name seq"), 21, max_occurrences=3
    )
    placements_df = index.placements(
        table(spark, list(enumerate(reads)), "read seq"), 1
    )
    assert_same_rows(
        placements_df.select("read", "name", "pos", "strand", "seeds"), expected
    )
