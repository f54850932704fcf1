"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Each task processes one pool of documents at a time. Full sequences are first split off documents
that exceed the capacity. Their remainders and the shorter documents are packed into balanced bins;
the bin count increases until none exceeds the capacity. A pool of a thousand documents packs about
as efficiently as the whole corpus would, so texts are tokenized once and never shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    substring,
)

from deedlake.llm import differencing
from deedlake.llm.arrays import lengths_to_offsets, concat_ranges, to_binary_array
from deedlake.llm.columns import text_or_empty
from deedlake.llm.texts import iter_chunks
from deedlake.llm.tokenizing import BatchEncoder

_ID_TYPE = np.dtype("<u4")
_SEQUENCE_SCHEMA = (
    "n_tokens long, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


def pack(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    eos_id: int = 1,
    filler_tokens: int = 64,
    pool_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Return one row per packed sequence: a unique `sequence_id`, `n_tokens`, `ids` and `pieces`.

    `ids` are unpadded little-endian unsigned 32-bit integers. Each document's `text` is encoded
    using a `tokenizers` library file and terminated with `eos_id`. Documents that fit in a sequence
    are never split. The remainder of a longer one is repeatedly halved, down to `filler_tokens`, to
    produce small pieces that balance the bins; `filler_tokens=capacity` disables this halving.

    Null or empty text encodes to just `eos_id`. Duplicate rows and null document ids are kept, and
    other columns are ignored. Sequence assignment depends on the order and partitioning of the
    input, so write the result before reusing it.
    """
    if min(capacity, filler_tokens) < 1:
        raise ValueError("capacity and filler_tokens must be positive")
    definition = Path(tokenizer_file).read_text("utf-8")
    # Python workers retain broadcast values between tasks, which preserves the encoder's cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = BatchEncoder(worker_state["definition"])
        for batch in batches:
            for pool in iter_chunks(batch["text"], pool_bytes):
                ids, offsets = worker_state["encoder"].encode(batch["text"][pool])
                ids = np.insert(ids, offsets[1:], eos_id)
                lengths = np.diff(offsets) + 1
                yield _build_sequences(
                    batch["doc_id"][pool], ids, lengths, capacity, filler_tokens
                )

    return (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
        .select(monotonically_increasing_id().alias("sequence_id"), "*")
    )


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack` into one row per piece, with its `ids` and their CRC-32.

    A piece covers `length` tokens from position `start` of a document with `doc_tokens` tokens,
    and begins at `offset` in its sequence.
    """
    byte_offset, byte_length = (
        col(name).cast("int") * _ID_TYPE.itemsize for name in ("offset", "length")
    )
    return (
        sequences.select("sequence_id", "ids", inline("pieces"))
        .withColumn("ids", substring("ids", byte_offset + 1, byte_length))
        .withColumn("ids_crc32", crc32("ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def _split_document(
    n_tokens: int, capacity: int, filler_tokens: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each piece of a document."""
    start = 0
    while (remaining := n_tokens - start) > 0:
        should_halve = start > 0 and filler_tokens < remaining < capacity
        length = (remaining + 1) // 2 if should_halve else min(remaining, capacity)
        yield start, length
        start += length


def _build_sequences(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_lengths: np.ndarray,
    capacity: int,
    filler_tokens: int,
) -> pa.RecordBatch:
    all_pieces = [
        (doc_index, start, length)
        for doc_index, doc_length in enumerate(doc_lengths.tolist())
        for start, length in _split_document(doc_length, capacity, filler_tokens)
    ]
    short_pieces = [piece for piece in all_pieces if piece[2] < capacity]
    bins = differencing.pack_bins([length for _, _, length in short_pieces], capacity)
    sequences = [[piece] for piece in all_pieces if piece[2] == capacity]
    sequences += [sorted(short_pieces[index] for index in indices) for indices in bins]

    doc_indices, starts, lengths = np.array(
        list(itertools.chain.from_iterable(sequences))
    ).T
    list_offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    piece_offsets = lengths_to_offsets(lengths)
    sequence_offsets = piece_offsets[list_offsets]
    fields = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "offset": piece_offsets[:-1]
        - np.repeat(sequence_offsets[:-1], np.diff(list_offsets)),
    }
    packed_ids = ids[
        concat_ranges(lengths_to_offsets(doc_lengths)[doc_indices] + starts, lengths)
    ].astype(_ID_TYPE, copy=False)
    piece_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.record_batch(
        {
            "n_tokens": np.diff(sequence_offsets),
            "ids": to_binary_array(packed_ids, sequence_offsets),
            "pieces": pa.ListArray.from_arrays(list_offsets, piece_structs),
        }
    )
