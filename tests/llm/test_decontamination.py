"""Test the skip-based contamination search against a brute-force scan of every position."""

import random
import re

import pyarrow as pa
import pytest

from strandloom.llm import definitions, queries
from strandloom.llm.decontamination import WindowSearch, find_contamination
from strandloom.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


@pytest.mark.parametrize("seed", range(20))
def test_finds_all_matches_in_repetitive_text(seed):
    rng = random.Random(seed)
    vocab = ["a", "B,", "é", "c-d", "e"][: 2 + seed % 4]
    window = 1 + seed % 7
    items, texts = (
        [" ".join(rng.choices(vocab, k=rng.randrange(n))) for _ in range(6)]
        for n in (12, 400)
    )
    actual = WindowSearch(list("012345"), items, window).scan(pa.array(texts))
    for words, hits, item_ids in zip(
        map(split, texts),
        actual["hit_words"].to_pylist(),
        actual["item_ids"].to_pylist(),
    ):
        expected = {
            (str(item_index), position)
            for item_index, item in enumerate(map(split, items))
            if (size := min(len(item), window))
            for start in range(len(words))
            if any(
                words[start : start + size] == item[i : i + size]
                for i in range(len(item) - size + 1)
            )
            for position in range(start, start + size)
        }
        assert hits == sorted({position for _, position in expected})
        assert item_ids == sorted({item_id for item_id, _ in expected})


def test_clean_text_yields_few_candidate_positions():
    rng = random.Random(1)
    (tables,) = WindowSearch(["1"], [random_text(rng, 200)], 13)._tables
    assert (
        len(
            tables.possible_starts(
                TokenizedTexts(
                    pa.array([random_text(rng, 20_000)]), ALPHANUMERIC
                ).hashes()
            )
        )
        < 1_000
    )


@pytest.mark.parametrize("pass_bytes", [10**6, 100])
def test_spans_overlap_threshold_and_edge_cases_in_single_or_multiple_passes(
    spark, pass_bytes
):
    item = [f"q{n}" for n in range(20)]
    full_text = " ".join(item)
    prefix = " ".join(item[:13])
    suffix = " ".join(item[6:])
    items = [
        (9, full_text),
        (9, full_text),
        (10, prefix),
        (None, "nameless item"),
        (11, None),
        (12, "?!"),
        (13, "Rare"),
    ]
    rows = [
        (1, f"so {full_text.upper().replace(' ', ', ')} and rare"),
        (2, suffix[:-4] + " x" * 247),
        (3, suffix[:-4] + " x" * 248),
        (4, " ".join(item[:12])),
        (5, " ".join(item[12:]) + " nameless_item"),
    ]
    edge_case_rows = make_edge_case_rows(10)
    expected = [
        (1, 23, 21, [(1, 21), (22, 23)], ["10", "13", "9"], True),
        (2, 260, 13, [(0, 13)], ["9"], True),
        (3, 261, 13, [(0, 13)], ["9"], False),
        (4, 12, 0, [], [], False),
        (5, 10, 2, [(8, 10)], [], True),
        *(
            (doc_id, len(split(text)), 0, [], [], False)
            for doc_id, text in set(edge_case_rows)
        ),
    ]
    benchmark_df = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    actual = find_contamination(
        make_corpus(spark, rows + edge_case_rows), benchmark_df, pass_bytes=pass_bytes
    )
    assert_same_rows(actual.drop("text_digest"), expected)


def test_empty_tables(spark):
    actual = find_contamination(
        make_corpus(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert_same_rows(actual.drop("text_digest"), [(1, 2, 0, [], [], False)])
    assert (
        find_contamination(
            make_corpus(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    actual = queries.benchmark_contamination(spark, data_dir)
    assert not actual.filter("contaminated").isEmpty()
    assert_matches_sql(actual, definitions.BENCHMARK_CONTAMINATION_SQL, data_dir)
