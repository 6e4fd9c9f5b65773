"""Tests for the tokenization, hashing and grouping helpers shared by all text operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strandloom.llm.groups import GroupTable, find_duplicate_key_rows
from strandloom.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    HashIndexer,
    TokenizedTexts,
    chunks,
    mix64,
)
from tests.llm.support import many_partitions

PATTERNS = {ALPHANUMERIC: rb"[0-9a-z\x80-\xff]+", NON_SPACE: rb"[^ \t-\r]+"}
TEXTS = st.lists(st.none() | st.text("aB1é \n\x0b\x00_😀", max_size=90), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokenization_matches_regex(texts, char_class):
    expected = [
        re.findall(PATTERNS[char_class], (text or "").encode().lower())
        for text in texts
    ]
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), char_class)
    tokens = tokenized.spellings(np.arange(len(tokenized))).to_pylist()
    assert tokenized.counts.tolist() == list(map(len, expected)) and tokens == sum(
        expected, []
    )
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_word_hash_depends_on_every_byte():
    texts = ["a" * size for size in range(1, 80)] + [
        "a" * pos + "b" + "a" * (79 - pos) for pos in range(80)
    ]
    assert len(
        set(TokenizedTexts(pa.array(texts), NON_SPACE).hashes().tolist())
    ) == len(texts)


def test_chunking_preserves_rows_and_limits_empty_rows_per_chunk():
    texts = ["x" * 5_000, None, *[""] * 100]
    batches = list(chunks([pa.record_batch({"text": texts})], 1_024))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 16


def test_hash_indexer_finds_only_added_hashes():
    hashes = mix64(np.arange(3_000, dtype=np.uint64))
    indexer = HashIndexer(2_048)
    indexer.add(hashes[:1_000])
    indexer.add(hashes[1_000:2_048])
    assert indexer.find(hashes).tolist() == [*range(2_048), *[-1] * 952]


def test_group_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 9) AS name")
    with many_partitions(spark):
        joined_df = GroupTable.of(df, "name", "min(id) AS least").join(
            df, spread_by="id"
        )
        joined_rows = joined_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    hot_key_rows = [row for row in joined_rows if row.name == -1]
    assert len(joined_rows) == 9_000 and {
        (row.group_rows, row.least) for row in hot_key_rows
    } == {(3_000, 0)}
    assert len({row.task for row in hot_key_rows}) >= 4


def test_finds_duplicate_key_rows_and_spreads_hot_key_across_partitions(spark):
    df = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id ELSE -2 - id DIV 6 END AS name"
    )
    with many_partitions(spark):
        duplicates = (
            find_duplicate_key_rows(df, "name", "id")
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row.id for row in duplicates) == [
        n for n in range(9_000) if n % 3 != 1
    ]
    assert len({row.task for row in duplicates if row.name == -1}) >= 4
