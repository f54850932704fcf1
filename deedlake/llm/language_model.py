"""Compute text log-probabilities under an n-gram model trained on the same corpus.

The model counts every n-gram of every training text, so it is as large as the corpus and is never
collected on a single node. Instead:

1. Texts are encoded as blocks of token IDs, a few megabytes each.
2. Each block sends its distinct n-grams and their counts to shards, partitioned by hash. This
   pre-aggregation avoids skew: even a very frequent word reaches its shard only once per block.
3. Each shard sums the counts and responds to every block with the totals it requested.
4. Each block builds its reachable states and arcs, and traverses them (see `automaton`).

N-grams are keyed by 63-bit hashes. The final shuffles carry counts without keys, because responses
preserve the request order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from deedlake import scratch
from deedlake.llm import arrays
from deedlake.llm.automaton import END, BackoffAutomaton, Ngrams, Smoothing
from deedlake.llm.columns import text_or_empty
from deedlake.llm.texts import iter_chunks, split_on_whitespace
from deedlake.session import temporary_settings

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCK_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, hashes binary, tokens binary, "
    "n_tokens long, train_tokens long"
)
_REQUEST_SCHEMA = "shard long, block long, steps binary, lows binary, counts binary"
_RESPONSE_SCHEMA = "shard long, block long, counts binary, known_words long"
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 4 * 1024 * 1024,
    shard_ngrams: int = 2_000_000,
) -> DataFrame:
    """Score each `text` with an n-gram model trained on all rows where `held_out` is not true.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with one end token. Returns
    each row's `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    (corpus total), `base_score` (log10 probability under an add-one unigram model), `score` (log10
    probability under the n-gram model of the given `order`) and `perplexity`.

    Null or empty text has only the end token. Duplicate rows are each counted and returned, null
    IDs are kept, and other columns are ignored. With no training rows, every token has
    probability 1. `block_bytes` and `shard_ngrams` limit memory use and do not affect the results.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    blocks = scratch.materialize_with_metrics(
        docs.select(col("doc_id").cast("long"), is_held_out, text_or_empty())
        .toDF("doc_id", "held_out", "text")
        .mapInArrow(lambda batches: _encode_blocks(batches, block_bytes), _BLOCK_SCHEMA)
        .withColumn("block", monotonically_increasing_id()),
        tokens=F.sum("n_tokens"),
        training=F.sum("train_tokens"),
    )
    num_shards = (blocks.metrics["tokens"] or 0) * order // shard_ngrams + 1
    requests = blocks.rows.mapInArrow(
        lambda batches: _build_count_requests(batches, order, num_shards),
        _REQUEST_SCHEMA,
    )
    # The requests are the largest shuffle, so delete its files once the responses are materialized.
    with temporary_settings(docs.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        responses = scratch.materialize_with_metrics(
            requests.groupBy("shard").applyInArrow(
                _aggregate_shard_counts, _RESPONSE_SCHEMA
            ),
            words=F.sum("known_words"),
        )
    train_tokens = blocks.metrics["training"] or 0
    vocab_size = responses.metrics["words"] or 0

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_block(
            _Block.at(block, 0),
            block_responses,
            order,
            smoothing,
            train_tokens,
            vocab_size,
        )

    return (
        blocks.rows.groupBy("block")
        .cogroup(responses.rows.drop("known_words").groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
        .withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
    )


@dataclass(frozen=True)
class _Block:
    doc_ids: pa.Array
    held_out: np.ndarray
    hashes: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def at(cls, blocks: pa.Table | pa.RecordBatch, row: int) -> _Block:
        tokens = arrays.from_varints(blocks["tokens"].slice(row, 1))
        return cls(
            blocks["doc_ids"][row].values,
            blocks["held_out"][row].values.to_numpy(zero_copy_only=False),
            np.frombuffer(blocks["hashes"][row].as_py(), np.uint64),
            tokens,
            np.append(0, np.flatnonzero(tokens == END) + 1),
        )

    def ngrams(self, order: int) -> Ngrams:
        is_training = np.repeat(~self.held_out, np.diff(self.bounds))
        return Ngrams.of(self.tokens, self.hashes, is_training, order)


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunks(batch["text"], block_bytes)
    ):
        words, offsets = split_on_whitespace(pc.ascii_lower(docs["text"]))
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        # Give frequent words the smallest IDs, which encode as single-byte varints.
        frequency_order = np.argsort(-np.bincount(word_ids))
        tokens = np.insert(np.argsort(frequency_order)[word_ids] + 1, offsets[1:], END)
        vocabulary = [
            "",
            *encoded.dictionary.take(frequency_order).to_numpy(zero_copy_only=False),
        ]
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(w.encode()) for w in vocabulary), np.uint64
        )
        is_training = ~docs["held_out"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "held_out": pa.ListArray.from_arrays([0, len(docs)], docs["held_out"]),
                "hashes": [hashes.tobytes()],
                "tokens": arrays.to_varints(tokens, np.array([0, len(tokens)])),
                "n_tokens": [len(tokens)],
                "train_tokens": [(np.diff(offsets) + 1)[is_training].sum()],
            }
        )


def _build_count_requests(
    batches: Iterable[pa.RecordBatch], order: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Sort each block's n-grams by key and range-partition them into per-shard requests.

    Sorted keys are close together, so their high 32 bits are delta-encoded in `steps`.
    """
    for batch in batches:
        for row, block_id in enumerate(batch["block"]):
            ngrams = _Block.at(batch, row).ngrams(order)
            sort_indices = np.argsort(ngrams.keys)
            keys = ngrams.keys[sort_indices]
            high_bits = (keys >> np.uint64(32)).view(np.int64)
            shard_ids = high_bits * num_shards >> 32
            offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
            deltas = np.diff(high_bits, prepend=0)
            deltas[offsets[:-1]] = high_bits[offsets[:-1]]
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "block": pa.repeat(block_id, len(offsets) - 1),
                    "steps": arrays.to_varints(deltas, offsets),
                    "lows": arrays.to_binary_array(keys.astype(np.uint32), offsets),
                    "counts": arrays.to_varints(ngrams.counts[sort_indices], offsets),
                }
            )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Return total counts for one shard's requests. The first row also holds its vocabulary size."""
    low_bits, byte_offsets = arrays.from_binary_array(requests["lows"])
    offsets = byte_offsets // 4
    cum_deltas = arrays.lengths_to_offsets(arrays.from_varints(requests["steps"]))
    high_bits = cum_deltas[1:] - np.repeat(cum_deltas[offsets[:-1]], np.diff(offsets))
    keys, key_indices = np.unique(
        high_bits << 32 | low_bits.view(np.uint32), return_inverse=True
    )
    totals = np.bincount(key_indices, arrays.from_varints(requests["counts"])).astype(
        np.int64
    )
    known_words = np.zeros(len(requests), np.int64)
    known_words[0] = np.count_nonzero(totals[keys & 1 == 1])
    return (
        requests.select(["shard", "block"])
        .append_column("counts", arrays.to_varints(totals[key_indices], offsets))
        .append_column("known_words", pa.array(known_words))
    )


def _score_block(
    block: _Block,
    responses: pa.Table,
    order: int,
    smoothing: Smoothing,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    ngrams = block.ngrams(order)
    counts = np.empty_like(ngrams.counts)
    counts[np.argsort(ngrams.keys)] = arrays.from_varints(
        responses.sort_by("shard")["counts"]
    )
    unigram_total = train_tokens + vocab_size + 1
    log_probs = BackoffAutomaton(ngrams, counts, unigram_total, smoothing).traverse(
        block.tokens
    )
    unigram_counts = counts[block.tokens]
    starts = block.bounds[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": np.diff(block.bounds),
            "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), train_tokens),
            "base_score": np.add.reduceat(
                np.log10((unigram_counts + 1) / unigram_total), starts
            ),
            "score": np.add.reduceat(log_probs, starts),
        }
    )
