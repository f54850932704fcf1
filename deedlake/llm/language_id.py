"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled excerpts. Inference covers each full text in
fixed-length windows, weighting their votes by letter count and confidence. It needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from deedlake import scratch
from deedlake.llm.arrays import from_binary_array, lengths_to_segment_ids, concat_ranges
from deedlake.llm.columns import text_or_empty
from deedlake.llm.networks.convolutional import ByteNetwork
from deedlake.llm.networks.learning import Adam, sum_by_row
from deedlake.llm.texts import annotate, filter_by_text

UNDETERMINED = "und"
WINDOW_BYTES = 128
_LETTER_PATTERN = r"\p{L}"
# This byte never occurs in UTF-8.
_PADDING = 0xFF
_IS_LETTER_BYTE = np.array(
    [bytes([b]).isalpha() or 127 < b < _PADDING for b in range(256)]
)
_EXCERPT_CHARS = 512
_TRAINING_BATCH = 96
_LEARNING_RATE = 0.02
# Small enough for the convolution to fit in the CPU cache.
_SCORING_BATCH = 24


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each of its classes."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its share of the weighted window votes."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        data, offsets = _to_padded_bytes(texts)
        # Windows overlap just enough to apply every filter at every position once.
        stride = WINDOW_BYTES - self.network.reach + 1
        window_counts = np.maximum(-(-np.diff(offsets) // stride), 1)
        text_ids = lengths_to_segment_ids(window_counts)
        starts = offsets[text_ids] + stride * concat_ranges(0, window_counts)
        windows = _extract_windows(data, starts, offsets[text_ids + 1] - starts)
        batches = np.split(windows, range(_SCORING_BATCH, len(windows), _SCORING_BATCH))
        probabilities = np.concatenate(
            [self.network.probabilities(batch) for batch in batches]
        )
        letter_counts = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
        # Boilerplate shared across languages gets low confidence, so it is down-weighted.
        confidence = np.ptp(probabilities, axis=1, keepdims=True) ** 2 + 1e-6
        votes = sum_by_row(
            text_ids, probabilities * confidence * letter_counts, len(texts)
        )

        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letter, votes.argmax(axis=1), len(self.languages))
        scores = votes.max(axis=1) / np.where(has_letter, votes.sum(axis=1), np.inf)
        return pa.array([*self.languages, UNDETERMINED]).take(predictions), scores


def fit(
    labelled_docs: DataFrame,
    max_rows: int = 20_000,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model to predict `lang` from `text`, using excerpts from at most `max_rows` rows.

    Rows are sampled by a hash of `doc_id` and text, balanced across languages as far as the data
    allows. Rows with no language or no letters are ignored, and duplicates count once. If no rows
    remain, the model has no languages. Use more filters and steps for many languages.
    """
    sample = _sample_excerpts(labelled_docs, max_rows, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(languages), widths, filters_per_width, rng)
    if len(languages) > 1:
        _train(network, sample["excerpt"], labels, steps, rng)
    return LanguageIdentifier(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Append `lang_pred` and its `score` (0 to 1), using the full `text` as the only input.

    Text that is null or has no letters gets `und` with score 0, as does every text if the model has
    no languages. Ties are broken alphabetically. All rows are kept, including duplicates, and
    existing columns with the same names as the output columns are overwritten.
    """
    return annotate(docs, model.predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows that `identify_language` assigns to one of `languages` with at least `min_score`.

    Rows are unchanged. The defaults accept any of the model's languages, or an even mix of two.
    """
    allowed_languages = pa.array(
        model.languages if languages is None else languages, pa.string()
    )

    def matches_language(texts: pa.Array) -> np.ndarray:
        predictions, scores = model.predict(texts)
        return pc.is_in(predictions, allowed_languages).to_numpy(
            zero_copy_only=False
        ) & (scores >= min_score)

    return filter_by_text(docs, matches_language)


def _sample_excerpts(labelled_docs: DataFrame, max_rows: int, seed: int) -> pa.Table:
    docs = labelled_docs.select(
        "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
    )
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)
    # Approximate rank of each row within its language, ordered by the sampling hash.
    approx_rank = col("draw") / 2.0**63 * col("count")
    start = col("draw") % greatest(length("text") - _EXCERPT_CHARS + 1, lit(1))
    return (
        docs.withColumn("draw", sample_hash)
        .join(scratch.lookup(docs.groupBy("lang").count()), "lang")
        .filter((approx_rank < max_rows) & col("text").rlike(_LETTER_PATTERN))
        .withColumn("excerpt", substring("text", start.cast("int") + 1, _EXCERPT_CHARS))
        .groupBy("lang", xxhash64("text"))
        .agg(F.min(struct(approx_rank.alias("place"), "excerpt")).alias("first"))
        .select("lang", "first.*")
        .orderBy("place", "lang", "excerpt")
        .limit(max_rows)
        .toArrow()
    )


def _train(
    network: ByteNetwork,
    excerpts: pa.ChunkedArray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    data, offsets = _to_padded_bytes(excerpts)
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (steps, _TRAINING_BATCH), p=sample_weights / sample_weights.sum()
    )
    optimizer = Adam(network.weights)
    for step, rows in enumerate(batches):
        # Vary the window length so the network handles short texts and the ends of long ones.
        sizes = offsets[rows + 1] - offsets[rows]
        lengths = np.minimum(rng.integers(8, 1.25 * WINDOW_BYTES, len(rows)), sizes)
        windows = _extract_windows(
            data, offsets[rows] + rng.integers(sizes - lengths + 1), lengths
        )
        learning_rate = _LEARNING_RATE * (1 - step / steps)
        optimizer.step(network.gradients(windows, labels[rows]), learning_rate)


def _to_padded_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary_array(pc.utf8_lower(texts))
    return np.pad(data, (0, WINDOW_BYTES)), offsets


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(data, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = _PADDING
    return windows
