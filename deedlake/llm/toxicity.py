"""Toxicity scoring using a bidirectional GRU with attention pooling.

The network processes overlapping windows of words, using word and character n-gram embeddings.
A text's score is the maximum over its windows, so surrounding text does not dilute a toxic passage.
The model is fitted on a bounded sample of labelled texts; scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from deedlake import scratch
from deedlake.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from deedlake.llm.columns import text_or_empty
from deedlake.llm.lexicon import (
    NUM_LEXICON_FEATURES,
    EncodedTexts,
    Lexicon,
    Vocabulary,
    cross_fit,
)
from deedlake.llm.networks.learning import Adam, Weights, sigmoid, sum_by_row
from deedlake.llm.networks.recurrent import AttentiveGru
from deedlake.llm.texts import TokenizedTexts, annotate, filter_by_text

THRESHOLD = 0.7
WINDOW_WORDS = 32
STRIDE_WORDS = 24
_PADDING_INDEX = -1
_EMBEDDING_ROWS = 1 << 14
_EMBEDDING_SIZE = 4
_HIDDEN_SIZE = 12
_FOLDS = 16
_TRAINING_BATCH = 128
_SCORING_BATCH = 512
_NGRAMS_PER_LOOKUP = 100_000
_LEARNING_RATE = 0.02
_EMBEDDING_RATE = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with the lexicon and embedding tables that supply its features."""

    lexicon: Lexicon
    embeddings: Weights
    network: AttentiveGru

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 if it has no words."""
        encoded = EncodedTexts.of(texts.to_pylist())
        windows, text_indices = _build_sliding_windows(encoded)
        vectors = self.vectors(
            encoded.vocabulary, self.lexicon.evidence(encoded.vocabulary)
        )
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, text_indices, self.logits(vectors, windows))
        return sigmoid(max_logits)

    def vectors(
        self, vocabulary: Vocabulary, lexicon_features: np.ndarray
    ) -> np.ndarray:
        """Concatenate each word's embedding, mean character n-gram embedding and lexicon features."""
        word_vectors = self.embeddings["words"][vocabulary.hashes % _EMBEDDING_ROWS]
        char_vectors = np.empty_like(word_vectors)
        offsets = vocabulary.gram_bounds
        ngram_counts = np.diff(offsets)
        for chunk in bounded_slices(ngram_counts, _NGRAMS_PER_LOOKUP):
            ngrams = vocabulary.grams[offsets[chunk.start] : offsets[chunk.stop]]
            ngram_vectors = self.embeddings["grams"].T.take(
                ngrams % _EMBEDDING_ROWS, axis=1
            )
            sums = np.add.reduceat(
                ngram_vectors, offsets[chunk] - offsets[chunk.start], axis=1
            )
            char_vectors[chunk] = (sums / ngram_counts[chunk]).T
        return np.hstack([word_vectors, char_vectors, lexicon_features])

    def logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows))
        for start in range(0, len(windows), _SCORING_BATCH):
            batch = np.ascontiguousarray(windows[start : start + _SCORING_BATCH].T)
            inputs = vectors.take(batch, axis=0)
            logits[start : start + _SCORING_BATCH] = self.network.logits(
                inputs, batch != _PADDING_INDEX
            )
        return logits


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 3000,
    max_chars_per_class: int = 12_000_000,
    passes: int = 2,
    steps_per_pass: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model that predicts `labels.toxic` (0 or 1) from `docs.text`, joined on `doc_id`.

    Whole texts are sampled pseudo-randomly per class, up to the row and character limits. Null ids,
    null labels and texts with no words are ignored, duplicates count once, and conflicting labels
    resolve to toxic. With no toxic examples the model flags nothing; with only toxic ones, it flags
    every text that has words.
    """
    sample = _sample_training_data(
        docs, labels, max_rows_per_class, max_chars_per_class, seed
    )
    texts, targets = _drop_near_duplicates(sample["text"], sample["toxic"].to_numpy())
    folds = [slice(start, None, _FOLDS) for start in range(_FOLDS)]
    encoded = [EncodedTexts.of(texts[fold].to_pylist()) for fold in folds]
    return _train(
        encoded, [targets[fold] for fold in folds], passes, steps_per_pass, seed
    )


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Append `score`, from 0 to 1, and `predicted`, which is 1 when `score >= threshold`.

    Only `text` is read, without truncation. Text that is null or has no words scores 0. All rows
    are kept, including duplicates, and existing columns with the output names are replaced.
    """

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = model.scores(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return annotate(docs, predict, "score double, predicted int")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows, unchanged, whose text scores below `threshold`."""
    return filter_by_text(docs, lambda texts: model.scores(texts) < threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int, seed: int
) -> pa.Table:
    """Collect a stratified sample, selecting ids first so that only sampled texts are shuffled."""
    labelled = scratch.materialize(
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
    )
    non_toxic, toxic = (
        labelled.filter(col("toxic") == label).orderBy("draw").limit(max_rows)
        for label in (0, 1)
    )
    cumulative_window = Window.partitionBy("toxic").orderBy("draw")
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(non_toxic.union(toxic)), "doc_id")
        .groupBy("toxic", "draw")
        .agg(F.max("text").alias("text"))
        .filter(length("text") <= max_chars)
        .withColumn("chars", F.sum(length("text")).over(cumulative_window))
        .filter(col("chars") <= max_chars)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("draw", "ascending")])
    )


def _drop_near_duplicates(
    texts: pa.ChunkedArray, labels: np.ndarray
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Keep one text per class and word-trigram MinHash to prevent label leakage across folds."""
    first_row_by_key: dict[tuple[int, int], int] = {}
    for row, text in enumerate(texts):
        hashes = TokenizedTexts.of([text.as_py()]).hashes
        if len(hashes):
            trigram_hashes = hashes + 3 * np.roll(hashes, 1) + 5 * np.roll(hashes, 2)
            first_row_by_key.setdefault((labels[row], trigram_hashes.min()), row)
    rows = np.fromiter(first_row_by_key.values(), np.int64)
    return texts.take(rows), labels[rows]


def _build_sliding_windows(texts: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping windows covering every word, one per row, and each window's text index."""
    word_counts = np.diff(texts.bounds)
    max_starts = np.maximum(word_counts - WINDOW_WORDS, 0)
    window_counts = (word_counts > 0) - (-max_starts // STRIDE_WORDS)
    text_indices = lengths_to_segment_ids(window_counts)
    starts = texts.bounds[text_indices] + np.minimum(
        STRIDE_WORDS * concat_ranges(0, window_counts), max_starts[text_indices]
    )
    positions = np.arange(WINDOW_WORDS)
    windows = texts.tokens.take(starts[:, None] + positions, mode="clip")
    windows[positions >= word_counts[text_indices, None]] = _PADDING_INDEX
    return windows, text_indices


def _train(
    folds: Sequence[EncodedTexts],
    labels: Sequence[np.ndarray],
    passes: int,
    steps: int,
    seed: int,
) -> ToxicityModel:
    """Train with multiple-instance learning, using each text's highest-scoring window per pass."""
    rng = np.random.default_rng(seed)
    texts = EncodedTexts.joined(folds)
    targets = np.concatenate(labels)
    lexicon, lexicon_features = cross_fit(folds, labels)
    shape = (_EMBEDDING_ROWS, _EMBEDDING_SIZE)
    embeddings = {name: np.zeros(shape, np.float32) for name in ("words", "grams")}
    network = AttentiveGru(
        2 * _EMBEDDING_SIZE + NUM_LEXICON_FEATURES, _HIDDEN_SIZE, rng
    )
    model = ToxicityModel(lexicon, embeddings, network)
    if len(set(targets)) < 2:
        network.weights["output"][:] = 0
        network.weights["output_bias"][:] = 10 if targets.any() else -10
        return model

    windows, text_indices = _build_sliding_windows(texts)
    last_window_indices = lengths_to_offsets(np.bincount(text_indices))[1:] - 1
    sampling_probs = 0.5 / np.bincount(targets)[targets]
    optimizers = (
        (Adam(network.weights), _LEARNING_RATE),
        (Adam(embeddings), _EMBEDDING_RATE),
    )
    for pass_index in range(passes):
        if pass_index:
            scores = model.logits(
                model.vectors(texts.vocabulary, lexicon_features), windows
            )
        else:
            scores = np.where(
                windows != _PADDING_INDEX, lexicon_features[windows, 0], -np.inf
            ).max(axis=1)
        top_windows = windows[np.lexsort((scores, text_indices))[last_window_indices]]
        batches = rng.choice(len(targets), (steps, _TRAINING_BATCH), p=sampling_probs)
        for step, rows in enumerate(batches, start=pass_index * steps):
            gradients = _compute_gradients(
                model,
                texts.vocabulary,
                lexicon_features,
                top_windows[rows].T,
                targets[rows],
            )
            for optimizer, lr in optimizers:
                optimizer.step(gradients, lr * (1 - step / (passes * steps)))
    return model


def _compute_gradients(
    model: ToxicityModel,
    vocabulary: Vocabulary,
    lexicon_features: np.ndarray,
    batch: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    word_ids, inverse_indices = np.unique(np.maximum(batch, 0), return_inverse=True)
    words = vocabulary.take(word_ids)
    inputs = model.vectors(words, lexicon_features[word_ids])[inverse_indices]
    gradients, d_inputs = model.network.gradients(
        inputs, batch != _PADDING_INDEX, labels == 1
    )
    d_embeddings = sum_by_row(
        inverse_indices, d_inputs[..., : 2 * _EMBEDDING_SIZE], len(word_ids)
    )
    d_words, d_chars = np.hsplit(d_embeddings, 2)
    ngram_counts = np.diff(words.gram_bounds)
    d_ngrams = np.repeat(d_chars / ngram_counts[:, None], ngram_counts, axis=0).astype(
        np.float32
    )
    rows = (words.hashes % _EMBEDDING_ROWS).astype(np.int64)
    return gradients | {
        "words": sum_by_row(rows, d_words, _EMBEDDING_ROWS),
        "grams": sum_by_row(words.grams % _EMBEDDING_ROWS, d_ngrams, _EMBEDDING_ROWS),
    }
