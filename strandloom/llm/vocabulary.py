"""Language model vocabulary: frequent words are kept verbatim, and all others fall back to word shapes.

A shape encodes the classes of a word's first and last characters, its length bucket, and whether it
repeats the previous word. This exposes all-caps text, markup and repetition even in out-of-vocabulary
words. Such a word receives only a single rare word's share of its shape's probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs
from strandloom.llm.corpus import store_with_metric
from strandloom.llm.words import (
    NON_SPACE,
    HASH_MULTIPLIER,
    HashIndexer,
    TokenizedTexts,
    chunks,
    value_counts,
)
from strandloom.runtime.scratch import drop_scratch_tables

SYMBOL_BITS = 32

# Character class of each byte. Class 0 is any ASCII character not listed below, and class 7 is non-ASCII.
_BYTE_CLASSES = np.where(np.arange(256) < 0x80, 0, 7).astype(np.uint16)
for _kind, _members in enumerate(
    (ascii_lowercase, ascii_uppercase, digits, ".", ",;:", "!?"), 1
):
    _BYTE_CLASSES[list(_members.encode())] = _kind
_LENGTH_CLASSES = np.searchsorted([1, 7, 23], np.arange(25)).astype(np.uint16)
_SHAPE_BITS = 9
_NUM_SHAPES = 1 << _SHAPE_BITS
# The boundary symbol pads each text, twice at the start and once at the end.
_BOUNDARY = _NUM_SHAPES
_NUM_RESERVED = _NUM_SHAPES + 1


def _hash_word_forms(words: TokenizedTexts) -> np.ndarray:
    """Hash each word, encoding its shape in the low bits."""
    hashes = words.hashes()
    is_repeat = np.zeros(len(words) + 1, np.uint16)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.firsts] = 0
    first, last = (
        _BYTE_CLASSES[words.text.take(pos)]
        for pos in (words.starts, words.starts + words.sizes - 1)
    )
    shapes = (
        is_repeat[:-1] << 8
        | _LENGTH_CLASSES.take(words.sizes, mode="clip") << 6
        | first << 3
        | last
    )
    return hashes << _SHAPE_BITS | shapes


def _mix_form_hashes(forms: np.ndarray) -> np.ndarray:
    """Rehash word forms so that their low bits are well distributed, as :class:`HashIndexer` requires."""
    return (forms * HASH_MULTIPLIER).byteswap()


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word form counts, with per-shape totals and the number of texts under the reserved form ids."""
    for chunk in chunks(batches, 1 << 22):
        forms, counts = value_counts(
            _hash_word_forms(
                TokenizedTexts(chunk["text"], NON_SPACE, lower=False)
            ).view(np.int64)
        )
        reserved = np.append(
            np.bincount(forms & _NUM_SHAPES - 1, counts, _NUM_SHAPES), len(chunk)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "form": np.append(np.arange(_NUM_RESERVED), forms),
                "uses": np.append(reserved, counts),
            }
        )


@dataclass(frozen=True)
class Vocabulary:
    """Symbols indexed by descending frequency; ``uses`` holds each symbol's count in the training texts.

    ``rare_words`` is the number of distinct words that were counted under their shape.
    """

    numbering: HashIndexer
    reserved: np.ndarray
    uses: np.ndarray
    rare_words: int

    def shares(self) -> np.ndarray:
        """Return the fraction of each symbol's probability that is assigned to a single word.

        Every shape is split across all rare words plus one unseen word, so unusual shapes gain no advantage.
        """
        shares = np.ones(len(self.uses))
        shares[self.reserved[:_NUM_SHAPES]] = 1 / (self.rare_words + 1)
        return shares

    @property
    def boundary(self) -> int:
        return int(self.reserved[_BOUNDARY])

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, returning a flat array of symbol ids and the word count of each text."""
        words = TokenizedTexts(texts, NON_SPACE, lower=False)
        forms = _hash_word_forms(words)
        word_ids = self.numbering.find(_mix_form_hashes(forms))
        shape_ids = self.reserved.take(forms.view(np.int64) & _NUM_SHAPES - 1)
        return np.where(word_ids >= 0, word_ids, shape_ids), words.counts


def learn_vocabulary(texts: DataFrame, min_count: int) -> Vocabulary:
    """Count the words in ``texts`` and assign a symbol to each that occurs at least ``min_count`` times."""
    partial_counts = texts.select("text").mapInArrow(
        _count_forms, "form bigint, uses bigint"
    )
    is_word = f"form NOT BETWEEN 0 AND {_BOUNDARY}"
    is_rare = f"{is_word} AND uses < {min_count}"
    totals, num_rare_words = store_with_metric(
        partial_counts.groupBy("form").agg(*exprs("sum(uses) AS uses")),
        f"count_if({is_rare})",
    )
    vocab_table = (
        totals.filter(f"NOT ({is_rare})")
        .selectExpr("*", f"{is_word} AS is_word")
        .toArrow()
    )
    vocab_table = vocab_table.sort_by([("is_word", "ascending"), ("form", "ascending")])
    drop_scratch_tables(totals)
    forms = vocab_table["form"].to_numpy()
    counts = vocab_table["uses"].to_numpy().copy()
    if not len(vocab_table):
        forms = np.arange(_NUM_RESERVED)
        counts = np.zeros(_NUM_RESERVED, np.int64)
    np.subtract.at(
        counts, forms[_NUM_RESERVED:] & _NUM_SHAPES - 1, counts[_NUM_RESERVED:].copy()
    )
    order = np.argsort(-counts, kind="stable")
    indexer = HashIndexer.of(_mix_form_hashes(forms[order].view(np.uint64)))
    return Vocabulary(
        indexer, np.argsort(order)[:_NUM_RESERVED], counts[order], num_rare_words
    )
