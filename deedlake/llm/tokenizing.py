"""Batch tokenization from a tokenizer file, with a per-word cache of token ids."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deedlake.llm.arrays import lengths_to_offsets, concat_ranges
from deedlake.llm.texts import split_on_whitespace

_PROBE_TEXT = "One  word,\tit's 12 3\n\n(two)\r\nÉté\x0bà\x0cla fin. "
_MAX_KNOWN_WORDS = 1_200_000
_WORDS_PER_CALL = 512


class BatchEncoder:
    """Caching encoder that returns exactly the same ids as the underlying tokenizer.

    If a tokenizer uses whitespace only to separate words, each word can be encoded independently,
    so its ids are cached and reused. Special tokens are neither added nor recognised in text.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids = self._encode_texts([_PROBE_TEXT])[0]
        per_word_ids = self._encode_words(_PROBE_TEXT.split())[0]
        self._is_wordwise = np.array_equal(full_text_ids, per_word_ids)
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        if not self._is_wordwise:
            return self._encode_texts(texts.to_pylist())
        words, text_offsets = split_on_whitespace(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._learn(encoded.dictionary)
        word_indices = encoded.indices.to_numpy()
        starts = self._bounds[cache_indices][word_indices]
        lengths = self._bounds[cache_indices + 1][word_indices] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and caching any misses."""
        if len(self._words) > _MAX_KNOWN_WORDS:
            # Evict the newest entries, since the earliest words tend to be the most frequent.
            retained = _MAX_KNOWN_WORDS // 2
            self._words, self._bounds = (
                self._words[:retained],
                self._bounds[: retained + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]
        words = words.cast(pa.large_string())
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, offsets = self._encode_words(
            new_words.to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate([self._bounds, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            np.add.at(lengths[start:], encoding.word_ids, 1)
        return np.array(ids, np.uint32), lengths_to_offsets(lengths)

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in texts
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )
