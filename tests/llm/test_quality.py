"""Test the sharded language model against a reference model, and its thresholds on synthetic prose and junk."""

import math
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from statistics import mean
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pytest

from strandloom.llm import queries
from strandloom.llm.corpus import select_keyed_texts
from strandloom.llm.kneser_ney import TrigramModel
from strandloom.llm.quality import classify_quality
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    random_text,
    table,
    with_conflicting_columns,
    words,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def reference_discounts(n):
    if all(n[k] for k in (1, 2, 3, 4)):
        y = n[1] / (n[1] + 2 * n[2])
        estimated = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        if min(estimated) > 0:
            return [0, *estimated]
    return [0, 0.5, 1, 1.5]


class ReferenceVocabulary:
    """String-based vocabulary that keeps words seen at least five times and maps the rest to word shapes."""

    boundary = "edge"
    kinds = (ascii_lowercase, ascii_uppercase, digits, ".", ",;:", "!?")

    def __init__(self, texts):
        counts = Counter(form for text in texts for form in self.forms(text))
        self.frequent = {form for form, count in counts.items() if count >= 5}
        self.rare_words = len(counts) - len(self.frequent)
        self.uses = range(512 + 1 + len(self.frequent))

    def forms(self, text):
        tokens = text.split()
        for prev_word, word in zip([None, *tokens], tokens):
            class_flags = [
                [char in char_class for char_class in self.kinds]
                for char in (word[0], word[-1])
            ]
            yield word, f"shape {word == prev_word} {bisect_left([1, 7, 23], len(word))} {class_flags}"

    def symbols(self, texts):
        forms = self.forms(texts[0].as_py())
        return [
            np.array(
                [f"word {form}" if form in self.frequent else form[1] for form in forms]
            )
        ]

    def share(self, symbol):
        return 1 / (self.rare_words + 1) if symbol.startswith("shape") else 1


class ReferenceNgramModel:
    def __init__(self, vocabulary, texts):
        self.vocabulary = vocabulary
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[order] = reference_discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        boundary = self.vocabulary.boundary
        symbols = [
            boundary,
            boundary,
            *self.vocabulary.symbols(pa.array([text]))[0].tolist(),
            boundary,
        ]
        return list(zip(symbols, symbols[1:], symbols[2:]))

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.vocabulary.uses)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.following.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            next_counts.values()
        )


def test_sharded_model_matches_reference_probabilities(spark):
    rng = random.Random(1)
    vocab = sorted(set(words(rng, 900)))
    weights = [1 / rank**1.3 for rank in range(1, len(vocab) + 1)]
    texts = [
        " ".join(rng.choices(vocab, weights, k=rng.randint(1, 60))) for _ in range(160)
    ]
    train_texts = texts[:150]
    eval_rows = list(
        enumerate([*texts[145:], "NEVER seen!! 42", f"{vocab[0]} {vocab[1]} " * 900])
    )
    model = TrigramModel(
        make_corpus(spark, list(enumerate(train_texts))), min_uses=1, shard_words=300
    )
    reference = ReferenceNgramModel(model.vocabulary, train_texts)
    context = reference.trigrams(train_texts[0])[1][:2]
    assert sum(
        reference.probability((*context, w)) for w in range(len(model.vocabulary.uses))
    ) == pytest.approx(1)

    actual = model.cross_entropy(
        select_keyed_texts(
            make_corpus(spark, [*eval_rows, eval_rows[0], (90, None), (91, " ")])
        )
    )
    expected = {
        n: -mean(math.log(reference.probability(g)) for g in reference.trigrams(text))
        for n, text in eval_rows
    }
    assert {row.doc.id: row.entropy for row in actual.collect()} == pytest.approx(
        expected, abs=1e-5
    )


def compute_entropies(spark, model, texts):
    rows = model.cross_entropy(
        select_keyed_texts(make_corpus(spark, list(enumerate(texts))))
    ).collect()
    return [row.entropy for row in sorted(rows)]


def test_frequent_words_have_unique_symbols(spark):
    vocab = [f"w{n:05}" for n in range(70_000)]
    texts = [
        " ".join(vocab[start : start + 1_000]) for start in range(0, len(vocab), 1_000)
    ]
    model = TrigramModel(
        make_corpus(spark, list(enumerate(texts * 5))), shard_words=100_000
    )
    assert len(set(model.vocabulary.symbols(pa.array(texts))[0].tolist())) == len(vocab)
    forward_entropy, reverse_entropy = compute_entropies(
        spark, model, [" ".join(vocab), " ".join(vocab[::-1])]
    )
    assert forward_entropy < 1 and reverse_entropy > 10


def test_out_of_vocabulary_words_have_higher_cross_entropy(spark):
    rng = random.Random(3)
    vocab = words(rng, 200)

    # Generate synthetic words from random letters.
    def make_gibberish(count):
        return ["".join(rng.choices("bcdfghjpqwxz", k=7)) for _ in range(count)]

    texts = [
        " ".join(rng.sample(rng.choices(vocab, k=80) + make_gibberish(20), 100))
        for _ in range(100)
    ]
    model = TrigramModel(make_corpus(spark, list(enumerate(texts))))
    known_entropy, oov_entropy = compute_entropies(
        spark,
        model,
        [" ".join(rng.choices(vocab, k=100)), " ".join(make_gibberish(100))],
    )
    assert oov_entropy > known_entropy + 1


def test_per_language_thresholds_reject_junk(spark):
    rng = random.Random(2)
    vocab_by_lang = {
        "plain": ["ab", "cd", "ef", "gh", "ij", "kl"],
        None: words(rng, 300),
    }

    def make_text(lang):
        return " ".join(rng.choices(vocab_by_lang[lang], k=80))

    clean_rows = [
        (n, make_text(lang), lang) for n, lang in enumerate(["plain", None] * 150)
    ]
    junk_rows = [
        (900, make_text(None).upper().replace(" ", "!! "), None),
        (901, " ".join(word for word in words(rng, 5) for _ in range(20)), None),
        (902, make_text(None), "plain"),
    ]
    edge_case_rows = [
        (doc_id, text, "rare") for doc_id, text in make_edge_case_rows(1_000)
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            clean_rows + junk_rows + edge_case_rows + [(0, clean_rows[0][1], "zz")],
            DOCUMENTS_SCHEMA,
        )
    )
    trusted_df = table(
        spark, [(n,) for n in (*range(200), 0, None, 1_000)], "doc_id bigint"
    )
    actual = classify_quality(docs, trusted_df).collect()
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(by_id) == 310 and by_id[0].lang == "plain"
    assert sum(by_id[n].keep for n in range(200, 300)) >= 98
    assert not any(by_id[n].keep for n in (900, 901, 902, 1_000, 1_001, 1_002))
    assert [by_id[n].perplexity is None for n in range(1_000, 1_006)] == [True] * 3 + [
        False
    ] * 3
    assert (
        by_id[0].threshold < by_id[1].threshold / 5
        and by_id[None].threshold > by_id[0].threshold
    )


def test_thresholds_blend_quantiles_and_count_near_duplicates_once(spark):
    rng = random.Random(4)
    base_text = random_text(rng, 2_000)
    rows = [
        (n, random_text(rng, 80), "common" if n < 60 else "rare") for n in range(64)
    ]
    near_duplicates = [
        (100 + n, f"{base_text} extra{n // 2}", "common") for n in range(200)
    ]
    docs = table(
        spark,
        [*rows, *near_duplicates, (999, random_text(rng, 80), "unknown")],
        DOCUMENTS_SCHEMA,
    )
    actual = classify_quality(docs, docs.filter("doc_id < 999")).collect()
    representative = min(
        (row for row in actual if 100 <= row.doc_id < 999),
        key=lambda row: row.text_digest,
    )
    calibration_rows = [representative, *(row for row in actual if row.doc_id < 100)]

    def compute_threshold(rows):
        median, p99 = np.quantile(
            [math.ceil(1000 * math.log(row.perplexity)) for row in rows], [0.5, 0.99]
        )
        return (p99 + 0.5 * (p99 - median)) / 1000

    for row in actual:
        lang_rows = [other for other in calibration_rows if other.lang == row.lang]
        blended = (
            len(lang_rows) * compute_threshold(lang_rows or calibration_rows)
            + 10 * compute_threshold(calibration_rows)
        ) / (len(lang_rows) + 10)
        assert math.log(row.threshold) == pytest.approx(blended)
        assert row.keep == (row.perplexity <= row.threshold)


def test_matches_reference_with_rare_words_low_resource_languages_and_duplicates(spark):
    rng = random.Random(5)
    templates = ["{}", "{}", "{}", "{}.", "{},", "X{}", "7{}!", "<{}>", "{}" + "z" * 24]
    vocab = [
        rng.choice(templates).format("".join(rng.choices(ascii_lowercase, k=5)))
        for _ in range(3_000)
    ]
    weights = [1 / rank for rank in range(1, len(vocab) + 1)]
    languages = (
        ["common"] * 110 + ["small"] * 4 + [None] * 6 + ["common", "untrusted"] * 15
    )
    rows = [
        (n, " ".join(rng.choices(vocab, weights, k=70)), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (200, "ODD!! " * 30 + "n3ver s33n", "small"),
        *((-n, *rows[0][1:]) for n in range(1, 80)),
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    classified_df = classify_quality(
        docs, docs.filter("doc_id < 120"), shard_words=1_000
    )
    actual = {row.doc_id: row for row in classified_df.collect()}

    entropy = {}
    for fold in (0, 1):
        train_texts = {
            text for n, text, _ in rows if n < 120 and actual[n].text_digest % 2 != fold
        }
        model = ReferenceNgramModel(ReferenceVocabulary(train_texts), train_texts)
        assert model.vocabulary.rare_words > 500
        for n, text, _ in (
            row for row in rows if actual[row[0]].text_digest % 2 == fold
        ):
            probabilities = (
                model.probability(g) * model.vocabulary.share(g[-1])
                for g in model.trigrams(text)
            )
            entropy[n] = -mean(map(math.log, probabilities))

    def compute_threshold(ids):
        median, p99 = np.quantile([entropy[n] for n in ids], [0.5, 0.99])
        return p99 + 0.5 * (p99 - median)

    for n, _, lang in rows:
        lang_doc_ids = [doc_id for doc_id in range(120) if languages[doc_id] == lang]
        blended = (
            len(lang_doc_ids) * compute_threshold(lang_doc_ids or range(120))
            + 10 * compute_threshold(range(120))
        ) / (len(lang_doc_ids) + 10)
        assert math.log(actual[n].perplexity) == pytest.approx(entropy[n], abs=1e-5)
        assert math.log(actual[n].threshold) == pytest.approx(blended, abs=2e-3)
        assert actual[n].keep == (entropy[n] <= blended)
    assert not actual[200].keep


@pytest.mark.parametrize("count", [0, 3])
def test_keeps_all_non_empty_documents_without_trusted_text(spark, count):
    docs = table(
        spark,
        [(n, random_text(random.Random(n), 9), "xx") for n in range(count)],
        DOCUMENTS_SCHEMA,
    )
    actual = classify_quality(docs, table(spark, [], "doc_id bigint")).collect()
    assert [(row.threshold, row.keep) for row in actual] == [(None, True)] * count


def test_query_separates_labelled_prose_from_junk(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    actual = (
        queries.quality_verdicts(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert mean(row.keep for row in actual if row.quality) >= 0.99
    assert mean(row.keep for row in actual if not row.quality) <= 0.05
