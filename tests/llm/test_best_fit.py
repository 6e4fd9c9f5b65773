"""Tests that the packing plan matches a naive best-fit implementation and all tokens round-trip exactly."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strandloom.llm import queries
from strandloom.llm.best_fit import PackingPlan, assemble_sequences, pack_best_fit
from tests.llm.support import (
    make_corpus,
    many_partitions,
    make_edge_case_rows,
    random_text,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))


def naive_best_fit(lengths, capacity):
    sorted_lengths = sorted(lengths, reverse=True)
    large = [length for length in sorted_lengths if 3 * length > capacity]
    bins = []
    small = sorted_lengths[len(large) :]
    while large:
        bins.append([large.pop(0)])
        if paired_length := next(
            (length for length in large if length + bins[-1][0] <= capacity), None
        ):
            large.remove(paired_length)
            bins[-1].append(paired_length)
    for length in small:
        if candidate_bins := [
            contents for contents in bins if sum(contents) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def get_sequence_contents(placements):
    """Return each sequence's piece lengths from (sequence, offset, length) tuples, asserting contiguity."""
    bins = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(bins[sequence])
        bins[sequence].append(length)
    assert list(bins) == list(range(len(bins)))
    return list(bins.values())


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in set(map(tuple, rows)):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), chunk.tobytes()


@settings(deadline=None)
@given(
    st.integers(1, 40),
    st.lists(st.tuples(st.integers(0, 39), st.integers(1, 12)), max_size=20),
)
def test_plan_matches_naive_best_fit(capacity, groups):
    lengths = sorted(
        1 + size % capacity for size, copies in groups for _ in range(copies)
    )
    ranks = [index - lengths.index(length) for index, length in enumerate(lengths)]
    plan = PackingPlan(Counter(lengths), capacity)
    actual = get_sequence_contents(
        zip(*plan.locate(np.array(lengths, int), np.array(ranks, int)), lengths)
    )
    assert actual == naive_best_fit(lengths, capacity) and plan.sequences == len(actual)


def test_plan_for_trillions_of_pieces_needs_no_padding():
    plan = PackingPlan(dict.fromkeys(range(1, 2_049), 10**10), 2_048)
    assert plan.sequences * 2_048 == sum(range(2_049)) * 10**10


def test_edge_cases_and_duplicate_texts_round_trip(spark, tokenizer_path):
    rng = random.Random(1)
    duplicate_text = random_text(rng, 25)
    rows = [
        (n, random_text(rng, rng.randrange(150)) if n % 3 else duplicate_text)
        for n in range(400)
    ]
    rows += [
        *make_edge_case_rows(400),
        (7, "another text under the same id"),
        (8, "the " * 255),
        (9, "the " * 256),
    ]
    docs = make_corpus(spark, rows).selectExpr(
        "*", "0 AS length", "0 AS lot", "0 AS ids"
    )
    packed = pack_best_fit(docs, tokenizer_path, 0, capacity=256)
    pieces = packed.collect()
    expected = list(expected_pieces(rows, tokenizer_path, 256))
    assert_same_rows([(*piece[:4], bytes(piece.ids)) for piece in pieces], expected)
    actual = get_sequence_contents(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert actual == naive_best_fit([piece[3] for piece in expected], 256)

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(piece.ids) for piece in pieces
    )
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
    with many_partitions(spark, 5):
        assert_same_rows(
            pack_best_fit(make_corpus(spark, rows[::-1]), tokenizer_path, 0, 256),
            pieces,
        )


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    packed = pack_best_fit(make_corpus(spark, []), tokenizer_path, 0)
    assert packed.collect() == assemble_sequences(packed).collect() == []


def test_query_sequence_count_is_within_one_percent_of_optimal(
    spark, data_root, tokenizer_path
):
    data_dir = str(data_root / "sf0.01")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    pieces = queries.best_fit_pieces(spark, data_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, tokenizer_path, 2_048)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sizes = list(
        map(
            sum,
            get_sequence_contents(
                (piece.sequence_id, piece.offset, piece.length) for piece in pieces
            ),
        )
    )
    assert max(sizes) == 2_048 and len(sizes) <= 1.01 * sum(sizes) / 2_048
