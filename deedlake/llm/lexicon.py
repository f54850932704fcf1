"""Word and character n-gram features for a text classifier.

A label applies to a whole text, but only a few words are predictive. Learned embeddings alone are
slow to pick those up and overfit to rare words. So each word also gets the log-count ratios between
the two classes for itself and its character n-grams (Wang and Manning, 2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from deedlake.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from deedlake.llm.texts import TokenizedTexts

NUM_LEXICON_FEATURES = 5
_NGRAM_CHARS = 6
_NGRAM_HASH_BITS = 19
# Smoothing pseudo-count, split between the classes by their base rates.
_PRIOR_COUNT = 3.0


@dataclass(frozen=True)
class Vocabulary:
    """Distinct words, where word `i` has the n-grams `grams[gram_bounds[i]:gram_bounds[i + 1]]`."""

    hashes: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray

    def take(self, word_ids: np.ndarray) -> Vocabulary:
        lengths = self.gram_bounds[word_ids + 1] - self.gram_bounds[word_ids]
        ngrams = self.grams[concat_ranges(self.gram_bounds[word_ids], lengths)]
        return Vocabulary(self.hashes[word_ids], ngrams, lengths_to_offsets(lengths))


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as vocabulary indices, where text `i` is `tokens[bounds[i]:bounds[i + 1]]`."""

    vocabulary: Vocabulary
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> EncodedTexts:
        tokenized = TokenizedTexts.of(texts)
        encoded = pa.array(tokenized.hashes).dictionary_encode()
        tokens = encoded.indices.to_numpy()
        word_positions = np.empty(len(encoded.dictionary), np.int64)
        word_positions[tokens] = np.arange(len(tokens))
        lengths = (tokenized.ends - tokenized.starts)[word_positions]

        # Hash the n-gram ending at each character, truncated at the start of the word.
        characters = tokenized.characters[
            concat_ranges(tokenized.starts[word_positions], lengths)
        ]
        ngram_offsets = lengths_to_offsets(lengths)
        ngram_hashes = np.zeros(len(characters), np.uint64)
        for _ in range(_NGRAM_CHARS):
            ngram_hashes = np.roll(ngram_hashes, 1)
            ngram_hashes[ngram_offsets[:-1]] = 0
            ngram_hashes = (ngram_hashes + characters) * HASH_MULTIPLIER
        buckets = (ngram_hashes >> np.uint64(64 - _NGRAM_HASH_BITS)).astype(np.int32)
        return cls(
            Vocabulary(tokenized.hashes[word_positions], buckets, ngram_offsets),
            tokens,
            tokenized.bounds,
        )

    @classmethod
    def joined(cls, parts: Sequence[EncodedTexts]) -> EncodedTexts:
        """Concatenate the parts and their vocabularies, without deduplicating words across parts."""
        vocabulary = Vocabulary(
            np.concatenate([part.vocabulary.hashes for part in parts]),
            np.concatenate([part.vocabulary.grams for part in parts]),
            lengths_to_offsets(
                np.concatenate([np.diff(part.vocabulary.gram_bounds) for part in parts])
            ),
        )
        vocab_offsets = lengths_to_offsets(
            [len(part.vocabulary.hashes) for part in parts]
        ).tolist()
        tokens = np.concatenate(
            [part.tokens + offset for part, offset in zip(parts, vocab_offsets)]
        )
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        return cls(vocabulary, tokens, lengths_to_offsets(lengths))


@dataclass(frozen=True)
class Lexicon:
    """Per-class document frequencies of words, and their sums per hashed character n-gram."""

    words: np.ndarray
    word_counts: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def blank(cls, hashes: np.ndarray) -> Lexicon:
        # Append the maximum hash as a sentinel so that searchsorted always returns a valid index.
        words = np.unique(np.append(hashes, ~np.uint64(0)))
        return cls(
            words,
            *(
                np.zeros((2, n), np.float32)
                for n in (len(words), 1 << _NGRAM_HASH_BITS)
            ),
        )

    def add(self, texts: EncodedTexts, labels: np.ndarray, times: int = 1) -> None:
        """Add counts for `texts`, or subtract them with `times=-1`. All words must be in the lexicon."""
        vocabulary = texts.vocabulary
        vocab_size = max(len(texts.vocabulary.hashes), 1)
        pair_keys = np.sort(
            lengths_to_segment_ids(np.diff(texts.bounds)) * vocab_size + texts.tokens
        )
        text_ids, tokens = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocab_size
        )
        indices = np.searchsorted(self.words, vocabulary.hashes)
        for label in (0, 1):
            counts = times * np.bincount(
                tokens[labels[text_ids] == label], minlength=len(indices)
            )
            self.word_counts[label, indices] += counts
            ngram_counts = np.repeat(counts, np.diff(vocabulary.gram_bounds))
            self.gram_counts[label] += np.bincount(
                vocabulary.grams, ngram_counts, 1 << _NGRAM_HASH_BITS
            )

    def evidence(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return each word's log odds ratio and confidence, followed by three n-gram features.

        The n-gram features are the max ratio, mean ratio and max confidence. They detect a stem
        that is common in toxic texts even in an out-of-vocabulary word.
        """
        totals = self.word_counts.sum(axis=1, keepdims=True) + 1
        prior = _PRIOR_COUNT * totals / totals.sum()

        def compute_log_ratio(counts: np.ndarray) -> np.ndarray:
            negative, positive = counts / prior + 1
            return np.log(positive / negative)

        def compute_confidence(
            ratios: np.ndarray, positive_counts: np.ndarray
        ) -> np.ndarray:
            return np.maximum(ratios, 0) * np.log1p(positive_counts) / 4

        indices = np.searchsorted(self.words, vocabulary.hashes)
        counts = self.word_counts.take(indices, axis=1) * (
            self.words[indices] == vocabulary.hashes
        )
        word_ratios = compute_log_ratio(counts)
        ngram_ratios = compute_log_ratio(self.gram_counts).take(vocabulary.grams)
        starts = vocabulary.gram_bounds[:-1]
        features = [
            word_ratios,
            compute_confidence(word_ratios, counts[1]),
            np.maximum.reduceat(ngram_ratios, starts),
            np.add.reduceat(ngram_ratios, starts) / np.diff(vocabulary.gram_bounds),
            np.maximum.reduceat(
                compute_confidence(ngram_ratios, self.gram_counts[1][vocabulary.grams]),
                starts,
            ),
        ]
        return np.stack(features, axis=1, dtype=np.float32)


def cross_fit(
    folds: Sequence[EncodedTexts], labels: Sequence[np.ndarray]
) -> tuple[Lexicon, np.ndarray]:
    """Return a lexicon fitted on all folds, and out-of-fold features for each fold's words.

    This avoids target leakage: the classifier trains on features like those of unseen texts.
    """
    lexicon = Lexicon.blank(np.concatenate([fold.vocabulary.hashes for fold in folds]))
    for fold, fold_labels in zip(folds, labels):
        lexicon.add(fold, fold_labels)
    features = []
    for fold, fold_labels in zip(folds, labels):
        lexicon.add(fold, fold_labels, times=-1)
        features.append(lexicon.evidence(fold.vocabulary))
        lexicon.add(fold, fold_labels)
    return lexicon, np.concatenate(features)
