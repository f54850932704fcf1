"""Search for passages within a small word-level edit distance of indexed items.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk that emits the
current word at each step and advances based on a hash of the step and the word. Two walks that an
edit misaligns soon realign, so a small edit distance becomes a small Hamming distance. Sampling
positions of the embeddings then gives a locality-sensitive hash (LSH; Zhang and Zhang, KDD 2017).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from deedlake.llm.arrays import HASH_MULTIPLIER, concat_ranges
from deedlake.llm.texts import TokenizedTexts

_MAX_WINDOW_WORDS = 64
# Items are bucketed by length in powers of this ratio, with one window size per bucket.
_WINDOW_RATIO = 1.15
_POSITIONS_PER_HASH = 4
_HASHES_PER_WALK = 8
_PROBES = 1000
_MAX_WALKS = 512
_WALKS_PER_BATCH = 32_768


class Match(NamedTuple):
    """A passage (words `first` to `last` of a text chunk) at edit distance `edits` from `item`."""

    text: int
    item: int
    edits: int
    first: int
    last: int


class _Segment(NamedTuple):
    item: int
    offset: int
    edits: int
    words: np.ndarray
    pairs: np.ndarray


class WalkHasher:
    """LSH for windows of `size` words, computed by sampling positions from each CGK walk."""

    def __init__(self, size: int, num_walks: int, rng: np.random.Generator):
        # A walk averages two steps per word. Split it into strata and sample one position from each.
        stratum_size = math.ceil(2 * size / _POSITIONS_PER_HASH)
        shape = (_POSITIONS_PER_HASH, _HASHES_PER_WALK, num_walks)
        strata = np.arange(_POSITIONS_PER_HASH)[:, None, None]
        self._positions = stratum_size * strata + rng.integers(stratum_size, size=shape)
        self._factors = rng.integers(2**64, size=(*shape, 1), dtype=np.uint64)
        num_steps = stratum_size * _POSITIONS_PER_HASH
        self._coins = (
            rng.integers(2**32, size=(num_steps, num_walks, 1), dtype=np.uint32) | 1
        )
        self.walks = num_walks

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return embeddings of shape (steps, walks, windows). Walks stop at the padding symbol 0."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.tile(np.arange(len(padded)) * padded.shape[1], (self.walks, 1))
        embeddings = np.empty((len(self._coins), *positions.shape), np.uint32)
        for step_symbols, multipliers in zip(embeddings, self._coins):
            padded.take(positions, out=step_symbols, mode="clip")
            positions += (step_symbols * multipliers) >> 31
        return embeddings

    def hashes(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start index and hashes of each batch, with one row of hashes per window."""
        walk_ids = np.arange(self.walks)
        batch_size = _WALKS_PER_BATCH // self.walks
        for start in range(0, len(windows), batch_size):
            samples = self.embed(windows[start : start + batch_size])[
                self._positions, walk_ids
            ]
            yield start, (samples * self._factors).sum(axis=0).reshape(
                -1, samples.shape[-1]
            ).T


class _WindowTable:
    """LSH table for segments of one window size, with enough walks to reach the target recall."""

    def __init__(
        self,
        size: int,
        segments: Sequence[_Segment],
        recall: float,
        rng: np.random.Generator,
    ):
        self.size = size
        self.items, self.offsets, edits = np.array(
            [segment[:3] for segment in segments]
        ).T
        windows = np.stack([segment.words[:size] for segment in segments])
        sample_ids = rng.integers(len(segments), size=_PROBES)
        probes = _apply_random_edits(windows[sample_ids], edits[sample_ids], rng)
        self.hasher = WalkHasher(size, 1, rng)
        while (self._hashes(probes) == self._hashes(windows[sample_ids])).any(
            axis=1
        ).mean() < recall:
            if self.hasher.walks >= _MAX_WALKS:
                raise ValueError("The recall cannot be reached with so many edits")
            self.hasher = WalkHasher(size, math.ceil(1.5 * self.hasher.walks), rng)

        hashes = self._hashes(windows)
        order = np.argsort(hashes, axis=None)
        self._sorted = hashes.take(order)
        self._owners = (order // hashes.shape[1]).astype(np.int32)

    def collisions(self, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the distinct (window, segment) index pairs that share a hash."""
        for start, hashes in self.hasher.hashes(windows):
            queries = hashes.ravel()
            left = np.searchsorted(self._sorted, queries)
            hits = np.flatnonzero(self._sorted.take(left, mode="clip") == queries)
            counts = np.searchsorted(self._sorted, queries[hits], "right") - left[hits]
            window_ids = start + np.repeat(hits // hashes.shape[1], counts)
            pair_keys = np.unique(
                window_ids * len(self.items)
                + self._owners[concat_ranges(left[hits], counts)]
            )
            yield from (divmod(key, len(self.items)) for key in pair_keys.tolist())

    def _hashes(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([hashes for _, hashes in self.hasher.hashes(windows)])


class _BigramFilter:
    """Prefilter that prunes nearly all windows before embedding, with no false negatives.

    One edit changes at most two bigrams. So if 2k + t bigrams of a segment are indexed, any window
    within k edits of it has at least t indexed bigrams. Indexing the rarest ones makes that unlikely
    for unrelated text, regardless of the item count. Each window size has its own bit in the bitmasks.
    """

    def __init__(
        self,
        segments_by_size: Mapping[int, Sequence[_Segment]],
        frequencies: np.ndarray,
    ):
        self._marks = np.zeros(len(frequencies), np.uint32)
        self._needed = {}
        for bit, (size, segments) in enumerate(segments_by_size.items()):
            bigrams = np.stack([segment.pairs[: size - 1] for segment in segments])
            max_changed = 2 * np.array([[segment.edits] for segment in segments])
            self._needed[size] = math.ceil((size - 1 - max_changed.max()) / 2)
            ranks = frequencies[bigrams].argsort(axis=1).argsort(axis=1)
            self._marks[bigrams[ranks < max_changed + self._needed[size]]] |= 1 << bit

    def windows(
        self, texts: TokenizedTexts, bigrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text indices, starts and ends of the candidate windows for each window size."""
        bitmasks = np.pad(self._marks[bigrams], (1, _MAX_WINDOW_WORDS))
        num_words = len(texts.hashes)
        for bit, (size, min_hits) in enumerate(self._needed.items()):
            cum_hits = np.cumsum(bitmasks >> bit & 1, dtype=np.uint32)
            starts = np.flatnonzero(
                cum_hits[size - 1 :][:num_words] - cum_hits[:num_words] >= min_hits
            )
            text_ids = np.searchsorted(texts.bounds, starts, "right") - 1
            ends = np.minimum(starts + size, texts.bounds[text_ids + 1])
            is_candidate = cum_hits[ends - 1] - cum_hits[starts] >= min_hits
            yield text_ids[is_candidate], starts[is_candidate], ends[is_candidate]


class EditIndex:
    """Index for finding passages that differ from an item in at most `max_edit_share` of its words.

    Texts are scanned with a sliding window of each indexed size. An item too long for one window is
    split into segments, at least one of which has no more than its share of the edits. Walks are
    added until a `recall` fraction of random variants with the maximum edits collide with their item.
    Exact duplicates always collide, and every collision is verified exactly against the whole item.
    """

    def __init__(
        self, items: Sequence[str], max_edit_share: float, recall: float, seed: int = 0
    ):
        tokenized = TokenizedTexts.of(items)
        self._words = _to_symbols(tokenized)
        self._bounds = tokenized.bounds
        self._budgets = (np.diff(tokenized.bounds) * max_edit_share + 1e-9).astype(int)
        self._pair_bits = (8 * len(self._words) + 1).bit_length()
        segments_by_size = defaultdict(list)
        bigrams = self._pairs(tokenized)
        for item_id in np.flatnonzero(np.diff(tokenized.bounds)):
            for segment in self._segments(item_id, bigrams[self._bounds[item_id] :]):
                exponent = int(math.log(len(segment.words), _WINDOW_RATIO))
                segments_by_size[math.ceil(_WINDOW_RATIO**exponent)].append(segment)
        self._tables = [
            _WindowTable(size, segments, recall, np.random.default_rng([seed, size]))
            for size, segments in segments_by_size.items()
        ]
        self._screen = _BigramFilter(
            segments_by_size, np.bincount(bigrams, minlength=1 << self._pair_bits)
        )

    def search(self, texts: TokenizedTexts) -> list[Match]:
        """Return the earliest best match for each (text, item) pair within the item's edit budget."""
        symbols = _to_symbols(texts)
        candidate_spans = defaultdict(list)
        for text_id, item_id, first, stop in self._candidates(texts, symbols):
            candidate_spans[text_id, item_id].append((first, stop))
        matches = []
        for (text_id, item_id), spans in sorted(candidate_spans.items()):
            pattern = self._item(item_id).tolist()
            edits, last, start = min(
                (edits, start + last, start)
                for start, stop in _merge_spans(spans)
                for edits, last in [
                    find_best_match_end(pattern, symbols[start:stop].tolist())
                ]
            )
            if edits <= self._budgets[item_id]:
                _, reverse_offset = find_best_match_end(
                    pattern[::-1], symbols[start : last + 1].tolist()[::-1]
                )
                matches.append(
                    Match(text_id, item_id, edits, last - reverse_offset, last)
                )
        return matches

    def _candidates(
        self, texts: TokenizedTexts, symbols: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index and word range to verify for each LSH collision."""
        candidate_windows = self._screen.windows(texts, self._pairs(texts))
        for table, (text_ids, starts, ends) in zip(self._tables, candidate_windows):
            positions = starts[:, None] + np.arange(table.size)
            windows = symbols.take(positions, mode="clip") * (positions < ends[:, None])
            for window_id, segment_id in table.collisions(windows):
                text_id = text_ids[window_id]
                item_id = table.items[segment_id]
                item_start = starts[window_id] - table.offsets[segment_id]
                margin = table.size + self._budgets[item_id]
                start = max(item_start - margin, texts.bounds[text_id])
                stop = min(
                    item_start + len(self._item(item_id)) + margin,
                    texts.bounds[text_id + 1],
                )
                yield int(text_id), int(item_id), int(start), int(stop)

    def _item(self, item_id: int) -> np.ndarray:
        return self._words[self._bounds[item_id] : self._bounds[item_id + 1]]

    def _segments(self, item_id: int, bigrams: np.ndarray) -> Iterator[_Segment]:
        words, offset = self._item(item_id), 0
        parts = np.array_split(words, math.ceil(len(words) / _MAX_WINDOW_WORDS))
        for part in parts:
            yield _Segment(
                item_id,
                offset,
                self._budgets[item_id] // len(parts),
                part,
                bigrams[offset:],
            )
            offset += len(part)

    def _pairs(self, texts: TokenizedTexts) -> np.ndarray:
        bigram_hashes = texts.hashes[:-1] * HASH_MULTIPLIER + texts.hashes[1:]
        return (bigram_hashes >> np.uint64(64 - self._pair_bits)).view(np.int64)


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end index of the first best match of `pattern` in `text`.

    Uses Myers's bit-parallel algorithm (1999): two bit vectors hold the positive and negative
    vertical deltas of a column of the edit distance matrix.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (len(pattern), -1)
    for end, symbol in enumerate(text):
        match_or_neg = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        if distance < best[0]:
            best = distance, end
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return best


def _to_symbols(texts: TokenizedTexts) -> np.ndarray:
    return texts.hashes.astype(np.uint32) | 1


def _apply_random_edits(
    windows: np.ndarray, edits: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Apply `edits[i]` random insertions, deletions or substitutions to window `i`, keeping its size."""
    rows = np.arange(len(windows))[:, None]
    columns = np.arange(windows.shape[1])
    for step in range(edits.max()):
        position = rng.integers(len(columns), size=rows.shape)
        shift = rng.integers(-1, 2, size=rows.shape)
        source_columns = columns + shift * (columns >= position)
        is_new = (source_columns == len(columns)) | (
            (columns == position) & (shift < 1)
        )
        random_symbols = rng.integers(2**32, size=windows.shape, dtype=np.uint32) | 1
        edited = np.where(
            is_new, random_symbols, windows[rows, source_columns % len(columns)]
        )
        windows = np.where(step < edits[:, None], edited, windows)
    return windows


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_stop = merged.pop()
            stop = max(stop, prev_stop)
        merged.append((start, stop))
    return merged
