"""Apply NumPy functions to a text column in size-limited chunks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from deedlake.llm.arrays import (
    HASH_MULTIPLIER,
    bounded_slices,
    lengths_to_offsets,
    mix64,
)
from deedlake.llm.columns import text_or_empty, with_struct_fields

CHUNK_BYTES = 2 * 1024 * 1024
_BYTES_PER_ROW = 32
# Scripts from this code point up are written without spaces, so each character counts as a word.
_FIRST_IDEOGRAPH = 0x2E80
# Maps Basic Multilingual Plane letters, marks and digits to lowercase, and all others to zero.
_CASE_FOLD_TABLE = np.array(
    [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(0x10000))
    ],
    np.uint16,
)


def annotate(
    docs: DataFrame, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Append the columns in `schema` by applying `compute` to chunks of non-null texts.

    Only `text` is sent to Python, and no shuffle is needed. Null text is treated as empty.
    """
    names = StructType.fromDDL(schema).names

    @arrow_udf(schema)
    def compute_annotations(texts: pa.Array) -> pa.Array:
        results = [compute(texts[chunk]) for chunk in iter_chunks(texts)]
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(result, names) for result in results]
        )

    return with_struct_fields(docs, compute_annotations(text_or_empty()))


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose `text` satisfies `predicate`, evaluated in chunks as in `annotate`."""

    @arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([predicate(texts[chunk]) for chunk in iter_chunks(texts)])
        )

    return docs.filter(is_accepted(text_or_empty()))


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about `max_bytes`. Texts are never split; a larger one gets its own chunk."""
    return bounded_slices(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, max_bytes
    )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(word_lists.values, "")
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = word_lists.offsets.to_numpy()
    return word_lists.values.filter(is_word), offsets - np.searchsorted(
        empty_indices, offsets
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words, ignoring case, punctuation and whitespace.

    `characters` holds the lowercased code points of all texts, with zeros between words. Text `i`
    starts at offset `origins[i]` and contains words `bounds[i]` up to `bounds[i + 1]`. Each word
    has a 64-bit hash and a span in `characters`.
    """

    characters: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> TokenizedTexts:
        code_points = np.frombuffer(
            f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32
        )
        characters = np.where(
            code_points < len(_CASE_FOLD_TABLE),
            _CASE_FOLD_TABLE.take(code_points, mode="clip"),
            code_points,
        )
        in_word = characters > 0
        is_joinable = in_word & (characters < _FIRST_IDEOGRAPH)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(in_word[1:] & is_boundary) + 1
        ends = np.flatnonzero(in_word[:-1] & is_boundary) + 1
        offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1

        # Compute a polynomial hash over the chunk, then rescale each word's hash to remove position.
        powers = np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(code_points)))
        shifts = powers[-starts] * np.uint64(
            pow(int(HASH_MULTIPLIER), -len(code_points), 2**64)
        )
        powers *= characters
        hashes = mix64(np.add.reduceat(powers, starts) * shifts)
        return cls(
            characters, offsets, np.searchsorted(starts, offsets), hashes, starts, ends
        )
