"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each history seen in training is a state, and each observed n-gram is an arc out of its history. If
a token has no arc, the model follows the failure arc to the next shorter history and retries. The
root (the empty history) has an arc for every token.

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (c(h w) + m(h) P(w | h without its first token)) / (c(h) + m(h))

`m(h)` is the weight of unseen continuations. It grows as a power of the history's count, as the
number of distinct continuations does under Heaps' law, so the model only requires counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from deedlake.llm.arrays import HASH_MULTIPLIER, mix64

# End-of-text token, which also serves as the initial history of the next text.
END = 0
_ROOT = -1
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for `m(h) = strength * c(h) ** growth`."""

    strength: float = 10.0
    growth: float = 0.8


@dataclass(frozen=True)
class Ngrams:
    """The distinct n-grams of a token stream, sorted by `prefix` and then by `last` token.

    Unigrams come first. `prefix` and `suffix` index the n-grams obtained by dropping the last and
    first token, respectively. `keys` are hashes that are stable across streams and odd only for
    unigrams. `counts` only includes occurrences at positions marked for training.
    """

    order: int
    prefix: np.ndarray
    suffix: np.ndarray
    last: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    sizes: tuple[int, ...]

    @classmethod
    def of(
        cls, tokens: np.ndarray, hashes: np.ndarray, is_training: np.ndarray, order: int
    ) -> Ngrams:
        """Build n-grams from `tokens`, which index into `hashes`. Each text must end with `END`."""
        vocab_size = len(hashes)
        unigram_bit = np.uint64(1)
        roots = np.full(vocab_size, _ROOT, np.int32)
        counts = np.bincount(tokens[is_training], minlength=vocab_size)
        levels = [
            (
                roots,
                roots,
                np.arange(vocab_size, dtype=np.int32),
                hashes | unigram_bit,
                counts,
            )
        ]
        # Track the current level's n-gram ending at each position, valid only within a single text.
        ngram_ids = tokens.astype(np.int32)
        level_offset = 0
        is_valid = np.ones(len(tokens), bool)
        for _ in range(1, order):
            prev_keys = levels[-1][3]
            codes = (
                np.roll(ngram_ids, 1)[is_valid].astype(np.int64) * vocab_size
                + tokens[is_valid]
            )
            codes, inverse = np.unique(codes, return_inverse=True)
            prefix, last = (
                part.astype(np.int32) for part in np.divmod(codes, vocab_size)
            )
            suffix = np.empty_like(prefix)
            suffix[inverse] = ngram_ids[is_valid]
            keys = (
                mix64(prev_keys[prefix - level_offset] * HASH_MULTIPLIER + hashes[last])
                & ~unigram_bit
            )
            counts = np.bincount(inverse[is_training[is_valid]], minlength=len(codes))
            levels.append((prefix, suffix, last, keys, counts))
            level_offset += len(prev_keys)
            ngram_ids[is_valid] = level_offset + inverse
            is_valid = np.roll(is_valid & (tokens != END), 1)
        sizes = tuple(len(level[0]) for level in levels)
        return cls(order, *map(np.concatenate, zip(*levels)), sizes)


class BackoffAutomaton:
    """The subset of a corpus's backoff automaton that is reachable from one token stream.

    `counts` holds the corpus-wide counts of the stream's `ngrams`, and `root_mass` is N + V + 1.
    State IDs match the n-gram indices, and weights are base-10 logarithms.
    """

    def __init__(
        self, ngrams: Ngrams, counts: np.ndarray, root_mass: int, smoothing: Smoothing
    ):
        self._width = ngrams.sizes[0]
        self._order = ngrams.order
        num_states = len(counts) - ngrams.sizes[-1]
        unseen_mass = (
            smoothing.strength * np.maximum(counts[:num_states], 1) ** smoothing.growth
        )
        total_mass = counts[:num_states] + unseen_mass
        probs = np.empty(len(counts))
        probs[: self._width] = (counts[: self._width] + 1) / root_mass
        level_ends = np.cumsum(ngrams.sizes)
        for level in map(slice, level_ends, level_ends[1:]):
            prefix = ngrams.prefix[level]
            backoff_probs = probs[ngrams.suffix[level]]
            probs[level] = (
                counts[level] + unseen_mass[prefix] * backoff_probs
            ) / total_mass[prefix]

        self._failure_targets = ngrams.suffix[:num_states]
        self._failure_weights = np.log10(unseen_mass / total_mass)
        targets = np.arange(len(counts), dtype=np.int32)
        targets[num_states:] = ngrams.suffix[num_states:]
        targets[counts == 0] = _ROOT
        targets[ngrams.last == END] = targets[END]
        is_arc = (counts > 0) | (ngrams.prefix == _ROOT)
        self._arcs = self._arc_codes(ngrams.prefix[is_arc], ngrams.last[is_arc])
        self._targets = targets[is_arc]
        self._weights = np.log10(probs[is_arc])

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Traverse the stream from left to right and return each token's log probability.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        `order - 1` tokens, so warming up each lane on that many preceding tokens gives it the
        correct initial state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        weights = np.empty((len(lane_starts), _LANE_TOKENS))
        states = np.full(len(lane_starts), _ROOT)
        for step in range(1 - self._order, _LANE_TOKENS):
            step_weights = self._advance(
                states, tokens.take(lane_starts + step, mode="wrap")
            )
            weights[:, max(step, 0)] = step_weights
        return weights.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one token, backing off as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            codes = self._arc_codes(states[pending], tokens[pending])
            arcs = np.minimum(np.searchsorted(self._arcs, codes), len(self._arcs) - 1)
            has_arc = self._arcs[arcs] == codes
            matched = pending[has_arc]
            matched_arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self._weights[matched_arcs]
            states[matched] = self._targets[matched_arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights

    def _arc_codes(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (states.astype(np.int64) - _ROOT) * self._width + tokens
