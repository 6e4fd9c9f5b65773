"""Test prefix-derived CRCs against zlib, and importance resampling against a brute-force implementation."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandloom.llm import definitions, queries
from strandloom.llm.prefix_crc import PrefixCrcs, CrcShifter
from strandloom.llm.resampling import (
    HashedNgrams,
    select_sampled_documents,
    resample_towards,
)
from tests.llm.support import (
    make_corpus,
    many_partitions,
    make_edge_case_rows,
    random_text,
    table,
)
from tests.support.compare import assert_matches_sql, assert_same_rows

SHIFTER = CrcShifter()


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def hash_ngrams(text, features):
    words = tokenize_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + length])) % features.buckets
        for length in range(features.shortest, features.longest + 1)
        for start in range(len(words) - length + 1)
    ]


def brute_force_resample(rows, target, features, percent, min_words=20):
    buckets_by_row = {row: hash_ngrams(row[1], features) for row in rows}
    source_counts = Counter(
        bucket for buckets in buckets_by_row.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_ngrams(text, features)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((count + 1) * target_total)
            )
        )
        for bucket, count in source_counts.items()
    }
    scored = []
    for (doc_id, text), buckets in buckets_by_row.items():
        log_weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(
            sha256(f"0:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(buckets),
                log_weight,
                log_weight + gumbel_noise,
            )
        )
    eligible = [row for row in scored if row[1] >= min_words]
    eligible.sort(key=lambda row: (-row[4], -math.inf if row[0] is None else row[0]))
    ranks = {
        row: rank
        for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1)
    }
    return [(*row, ranks.get(row)) for row in scored]


def make_text_df(spark, texts):
    return table(spark, [(text,) for text in texts], "text string")


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 4_096, 300_000])
def test_substring_crc_from_prefixes_matches_zlib(size):
    rng = np.random.default_rng(size)
    data = rng.integers(256, size=size, dtype=np.uint8)
    starts, ends = np.sort(
        np.hstack([rng.integers(size + 1, size=(2, 200)), [[0], [size]]]), axis=0
    )
    prefix_crcs = PrefixCrcs(data, SHIFTER)
    actual = prefix_crcs.of_prefixes(ends) ^ SHIFTER.shift(
        prefix_crcs.of_prefixes(starts), ends - starts
    )
    assert actual.tolist() == [
        zlib.crc32(data[start:end]) for start, end in zip(starts, ends)
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ9É😀 _-\n\x00", max_size=90), min_size=1),
    st.integers(1, 3),
)
def test_ngrams_hash_to_expected_buckets(texts, min_n):
    features = HashedNgrams(min_n, 3, buckets=70_001)
    buckets, ngram_counts, word_counts = features.of(
        pa.array(texts, pa.string()), SHIFTER
    )
    actual = [part.tolist() for part in np.split(buckets, np.cumsum(ngram_counts)[:-1])]
    assert actual == [hash_ngrams(text, features) for text in texts]
    assert word_counts.tolist() == [len(tokenize_words(text)) for text in texts]


def test_edge_cases_and_tied_duplicates_across_partitions(spark):
    rng = random.Random(1)
    features = HashedNgrams(1, 2, buckets=500)
    hot_text = random_text(rng, 25)
    rows = [
        (n, random_text(rng, rng.randrange(40)) if n % 3 else hot_text)
        for n in range(1_500)
    ] + make_edge_case_rows(1_500)
    target = [random_text(rng, 200), hot_text, hot_text, None, ""]
    expected = brute_force_resample(rows, target, features, 60)
    assert max(Counter(row[4] for row in expected if row[5]).values()) > 1
    docs = make_corpus(spark, rows).selectExpr(
        "*", "0 AS score", "0 AS buckets", "0 AS rank"
    )
    with many_partitions(spark, 7):
        actual = resample_towards(docs, make_text_df(spark, target), 60, features)
        assert_same_rows(actual.drop("text_digest"), expected)


def test_sample_size_is_exact_with_ties_at_cutoff(spark):
    docs = make_corpus(spark, [(1, "the same words" + "!" * n) for n in range(10)])
    actual = (
        resample_towards(docs, make_text_df(spark, []), 30, min_words=3)
        .orderBy("text_digest")
        .collect()
    )
    assert [row.rank for row in actual] == [1, 2, 3] + [None] * 7


def test_sample_favours_target_distribution_and_preserves_columns(spark):
    rng = random.Random(2)

    def make_target_text():
        return " ".join(f"term{rng.randrange(12)}" for _ in range(40))

    docs = make_corpus(
        spark,
        [
            (n, random_text(rng, 40) if n % 5 else make_target_text())
            for n in range(400)
        ],
    )
    report_df = resample_towards(
        docs, make_text_df(spark, [make_target_text() for _ in range(500)])
    )
    sampled_df = select_sampled_documents(docs, report_df)
    ids = [row.doc_id for row in sampled_df.collect()]
    assert (
        sampled_df.columns == docs.columns
        and len(ids) == 40
        and sum(n % 5 == 0 for n in ids) >= 28
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_samples_nothing_when_no_document_meets_min_words(spark, rows):
    actual = resample_towards(
        make_corpus(spark, rows), make_text_df(spark, []), 100
    ).drop("text_digest")
    assert_same_rows(actual, brute_force_resample(rows, [], HashedNgrams(), 100))


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    actual = queries.resampled_documents(spark, data_dir)
    assert_matches_sql(actual, definitions.RESAMPLED_DOCUMENTS_SQL, data_dir)
