"""Test that sequence packing preserves every token and groups documents with their BM25 nearest neighbours."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strandloom.llm import queries
from strandloom.llm.bm25 import InvertedIndex, Queries, index_shards, build_postings
from strandloom.llm.packing import pack_by_retrieval
from strandloom.llm.tokenizing import TextEncoder
from tests.llm.support import make_corpus, make_edge_case_rows, random_text, words
from tests.support.compare import assert_same_rows


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_token_ids(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def assert_packed(pieces, rows, window):
    """Assert that each token is in exactly one piece and sequences have no gaps. Return the sequence lengths."""
    token_ids = dict(zip(dict(rows), expected_token_ids(dict(rows).values())))
    doc_offsets = Counter()
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        expected_bytes = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        ).tobytes()
        assert (
            piece.ids == expected_bytes
            if "ids" in piece
            else piece.ids_crc32 == zlib.crc32(expected_bytes)
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == seq_lengths[piece.sequence_id]
            and 0 < piece.length <= window - piece.offset
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    return list(seq_lengths.values())


@pytest.mark.parametrize(
    ("name", "wordwise"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_cached_encoding_matches_tokenizer(name, wordwise):
    rng = random.Random(1)
    fragments = [
        *"aBΣςİ'sé1.😀 \n\t\x0b\x1c\x85\xa0\u2003\u0301\x00",
        "  ",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    encoder = TextEncoder(
        Path(tokenizer_path(name)).read_text("utf-8"), end_id=1, remembered_words=300
    )
    assert encoder.wordwise == wordwise
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(800)
    ] + [None, random_text(rng, 900), " "]
    actual = []
    for start in range(0, len(texts), 2):
        token_ids, counts = encoder.encode(
            pa.array(texts[start : start + 2], pa.string())
        )
        actual += [
            part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
        ]
    assert actual == expected_token_ids(texts, name)


def test_shard_scores_use_global_corpus_statistics(spark):
    rng = random.Random(2)
    texts = [words(rng, rng.randrange(40)) for _ in range(60)]
    shard_tables = (
        pa.table({"text": list(map(" ".join, texts[start : start + 20]))})
        for start in (0, 20, 40)
    )
    shards = pa.Table.from_pylist(
        [
            {"shard": shard, **build_postings(rows)}
            for shard, rows in enumerate(shard_tables)
        ]
    )
    index_rows = sorted(index_shards(spark.createDataFrame(shards)).collect())
    first_index, _, last_index = (
        InvertedIndex.load(serialized) for _, serialized in index_rows
    )
    avg_doc_length = sum(map(len, texts)) / 60
    query = set(texts[43])

    def score_term(term, text):
        doc_freq = sum(term in doc for doc in texts)
        term_freq = text.count(term)
        idf = math.log(1 + (60 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(text) / avg_doc_length))
        )

    ((actual,),) = first_index.scores(
        Queries.of(*last_index.terms_of(np.array([3]))), np.ones(20, bool)
    )
    assert actual == pytest.approx(
        [sum(score_term(term, text) for term in query) for text in texts[:20]], rel=1e-5
    )


def test_packs_documents_on_the_same_topic_together(spark):
    rng = random.Random(3)
    topics = [[f"{word}x{topic}" for word in words(rng, 12)] for topic in range(8)]
    rows = [
        (n, " ".join(rng.choices(topics[n % 8], k=8) + ["the", "and"] * 3))
        for n in range(240)
    ]
    pieces = pack_by_retrieval(
        make_corpus(spark, rows), tokenizer_path(), 1, window=128
    ).collect()
    assert_packed(pieces, rows, 128)
    topics_by_sequence = defaultdict(set)
    for piece in pieces:
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 8)
    assert sum(
        len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()
    ) >= 0.85 * len(topics_by_sequence)


def brute_force_bm25_scores(texts):
    """Return a BM25 score matrix whose row i scores every text using the terms of text i as the query."""
    term_freqs = list(map(Counter, texts))
    avg_doc_length = sum(map(len, texts)) / len(texts)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)

    def score_term(term, tf):
        idf = math.log((len(texts) + 1) / (doc_freqs[term] + 0.5))
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )

    doc_weights = [{term: score_term(term, tf) for term in tf} for tf in term_freqs]
    return np.array(
        [
            [sum(weights.get(term, 0) for term in query) for weights in doc_weights]
            for query in term_freqs
        ]
    )


def assert_best_neighbours(pieces, texts):
    """Assert that no document still unpacked scores higher for a sequence's seed than the one selected."""
    scores = brute_force_bm25_scores(texts)
    is_unpacked = np.ones(len(texts), bool)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        is_unpacked[piece.doc_id] = False
        if piece.offset == 0:
            seed_scores = scores[piece.doc_id]
        else:
            assert (
                seed_scores[piece.doc_id]
                >= seed_scores[is_unpacked].max(initial=0) - 1e-3
            )
            assert piece.relevance == pytest.approx(seed_scores[piece.doc_id], abs=1e-3)


def test_retrieves_nearest_neighbours_across_shards(spark):
    rng = random.Random(5)
    vocab = sorted(set(words(rng, 9_000)))
    texts = [
        rng.choices(vocab, k=rng.randint(5, 30) if n % 3 else 400) for n in range(300)
    ]
    texts[0] += texts[1][:1] * 1_500
    rows = list(enumerate(map(" ".join, texts)))
    pieces = pack_by_retrieval(
        make_corpus(spark, rows), tokenizer_path(), 1, 256, 8_000, 30_000
    ).collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 1
    assert_best_neighbours(pieces, texts)
    assert sum(size < 256 for size in assert_packed(pieces, rows, 256)) <= 1


def test_requeries_when_neighbour_candidates_are_exhausted(spark):
    texts = [["the"] * (1 + n % 3) for n in range(300)] + [[]] * 40
    rows = list(enumerate(map(" ".join, texts)))
    pieces = pack_by_retrieval(
        make_corpus(spark, rows), tokenizer_path(), 1, 256, 2_000, 30_000
    ).collect()
    assert_best_neighbours(pieces, texts)
    assert sum(size < 256 for size in assert_packed(pieces, rows, 256)) <= 1


def test_edge_cases_and_skewed_text_across_tasks_and_shards(spark):
    rng = random.Random(4)
    hot_text = random_text(rng, 25)
    rows = [
        (n, random_text(rng, rng.randrange(90)) if n % 3 else hot_text)
        for n in range(600)
    ] + make_edge_case_rows(600)

    def pack(docs):
        limits = {"shard_tokens": 50_000, "block_matches": 25_000}
        return pack_by_retrieval(
            docs, tokenizer_path(), 1, window=256, **limits
        ).collect()

    pieces = pack(make_corpus(spark, rows))
    assert sum(size < 256 for size in assert_packed(pieces, rows, 256)) <= 3
    assert (
        len(
            {
                piece.sequence_id >> 32
                for piece in pieces
                if piece.doc_id in range(0, 600, 3)
            }
        )
        > 1
    )
    assert_same_rows(
        pack(make_corpus(spark, rows[::-1] + rows[:200]).repartition(4)), pieces
    )
    assert pack(make_corpus(spark, [])) == []
    assert_packed(pack(make_corpus(spark, [(1, None)])), [(1, None)], 256)


def test_query_packs_all_documents_with_little_padding(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    sizes = assert_packed(queries.packed_pieces(spark, data_dir).collect(), rows, 2_048)
    assert sum(size < 2_048 for size in sizes) <= 1
