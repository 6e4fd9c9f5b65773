"""Tests that mapping shuffles few bytes per base of the reads and contigs."""

import random

import pyarrow as pa
import pytest

from strandloom.functions.blobs import pack_arrays, split_by
from strandloom.functions.kmers import min_minimizer_length
from strandloom.functions.letters import SequenceBuffer
from strandloom.functions.windows import packed_pieces, decode_pieces, encode_pieces
from tests.support.sequences import random_dna
from tests.support.tables import table


def split_pieces_by_shard(sequences, k, shards):
    *pieces, shard_ids = packed_pieces(
        SequenceBuffer(pa.array(sequences)), k, shards, min_minimizer_length(k, shards)
    )
    return [columns for _, columns in split_by(shard_ids, pieces)]


@pytest.mark.parametrize("k", [5, 16, 21, 31])
@pytest.mark.parametrize("shards", [1, 8])
def test_piece_encoding_round_trips(k, shards):
    rng = random.Random(k)
    sequences = [random_dna(rng, size) for size in (0, 20, 31, 32, 900)]
    for columns in split_pieces_by_shard(
        [*sequences, "N".join(sequences), "T" * 90, "A" * 90], k, shards
    ):
        decoded = decode_pieces(*encode_pieces(*columns, k), k)
        assert [column.tolist() for column in decoded] == [
            column.tolist() for column in columns
        ]


def test_encoded_size_is_close_to_one_byte_per_base():
    rng = random.Random(1)
    sharded_pieces = split_pieces_by_shard(
        [random_dna(rng, 2_000) for _ in range(200)], 21, 16
    )
    assert (
        sum(len(pack_arrays(encode_pieces(*columns, 21))) for columns in sharded_pieces)
        < 1.4 * 2_000 * 200
    )
