"""Tests that packing neither collects seed terms nor builds the tokenizer on the driver."""

import random

from strandloom.llm.packing import pack_by_retrieval
from strandloom.llm.tokenizing import TextEncoder
from tests.llm.support import make_corpus, random_text
from tests.llm.test_packing import assert_packed, tokenizer_path
from tests.support.tables import spy_on


def test_terms_are_not_collected_to_driver(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(n, random_text(rng, 20)) for n in range(40)]
    docs = make_corpus(spark, rows)
    to_arrow_calls = spy_on(monkeypatch, type(docs), "toArrow")
    assert_packed(
        pack_by_retrieval(docs, tokenizer_path(), 1, window=128).collect(), rows, 128
    )
    assert not to_arrow_calls


def test_encoder_init_does_not_build_tokenizer(monkeypatch):
    monkeypatch.delattr("strandloom.llm.tokenizing.Tokenizer")
    assert TextEncoder("{}", end_id=1)
