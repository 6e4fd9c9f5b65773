"""Encode batches of texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from strandloom.functions.letters import concat_ranges
from strandloom.llm.words import (
    NON_SPACE,
    HashIndexer,
    TokenizedTexts,
    counts_to_offsets,
)

_PROBE_TEXT = "One  two's,\tthree\n\n4 5 (é) \u0301x ! "
_IDS_PER_WORD = 8


class TextEncoder:
    """Encodes each text without adding special tokens, then appends ``end_id``.

    If the tokenizer drops whitespace and encodes words independently, it is called once per distinct word,
    which is many times faster. Each worker caches up to ``remembered_words`` words, keyed by hash.
    """

    def __init__(self, definition: str, end_id: int, remembered_words: int = 1 << 21):
        self._definition = definition
        self._end_id = end_id
        self._capacity = remembered_words
        self._tokenizer = self._known = None

    def _load(self) -> None:
        """Load the tokenizer lazily, so a process that only passes the encoder along never builds one."""
        if self._tokenizer is not None:
            return
        tokenizer = Tokenizer.from_str(self._definition)
        self._last_id = max(tokenizer.get_vocab_size() - 1, self._end_id)
        full_text_ids, *per_word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._wordwise = tokenizer, full_text_ids == list(
            chain.from_iterable(per_word_ids)
        )

    @property
    def dtype(self) -> np.dtype:
        self._load()
        return np.dtype("<u2" if self._last_id < 1 << 16 else "<u4")

    @property
    def wordwise(self) -> bool:
        self._load()
        return self._wordwise

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty."""
        if self.wordwise:
            ids, counts = self._by_words(texts)
        else:
            ids, counts = self._ask(pc.fill_null(texts, "").to_pylist())
        return np.insert(ids, np.cumsum(counts), self._end_id), counts + 1

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize one text per call, because a batch call would start a thread on every core."""
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), self.dtype), np.fromiter(
            map(len, ids_per_text), np.int64
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, NON_SPACE, lower=False)
        self._make_room(len(words))
        hashes = words.hashes()
        cache_indices = self._known.find(hashes)
        misses = np.flatnonzero(cache_indices < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        cache_indices[misses] = self._known.size + inverse
        self._learn(new_hashes, words.spellings(misses[first_indices]).to_pylist())
        starts = self._bounds.take(cache_indices)
        sizes = self._bounds[1:].take(cache_indices) - starts
        return self._ids.take(concat_ranges(starts, sizes)), np.diff(
            counts_to_offsets(sizes)[words.firsts]
        )

    def _make_room(self, num_words: int) -> None:
        """Create the word cache, or reset it when full. Frequent words are quickly cached again."""
        if (
            self._known is None
            or self._known.size + num_words >= len(self._bounds)
            or self._bounds[self._known.size] > _IDS_PER_WORD * self._capacity
        ):
            capacity = max(self._capacity, num_words)
            self._known = HashIndexer(capacity)
            self._bounds = np.zeros(capacity + 1, np.int32)
            self._ids = np.zeros(0, self.dtype)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, counts = self._ask([word.decode(errors="replace") for word in words])
        num_cached = self._known.size
        offset = int(self._bounds[self._known.size])
        if offset + len(ids) > len(self._ids):
            self._ids = np.concatenate(
                [self._ids[:offset], np.zeros(offset // 2 + len(ids), self.dtype)]
            )
        self._ids[offset : offset + len(ids)] = ids
        self._bounds[num_cached : num_cached + len(counts) + 1] = (
            offset + counts_to_offsets(counts)
        )
        self._known.add(hashes)
