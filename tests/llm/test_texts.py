"""Tests for the array and text helpers used by the LLM operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deedlake.llm import arrays
from deedlake.llm.texts import TokenizedTexts, split_on_whitespace

fast_settings = settings(deadline=None, database=None, max_examples=60)


@fast_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)), min_size=1))
def test_varint_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    column = arrays.to_varints(
        values, arrays.lengths_to_offsets([len(row) for row in rows])
    )
    assert [
        arrays.from_varints(column.slice(n, 1)).tolist() for n in range(len(rows))
    ] == rows


@fast_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0aé𝔘"), min_size=1))
def test_splits_only_on_ascii_whitespace(texts):
    tokens, offsets = split_on_whitespace(pa.array(["skipped row", *texts])[1:])
    actual = [
        tokens[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]


def test_bounded_slices_cover_input_and_isolate_oversized_items():
    slices = arrays.bounded_slices(np.array([2, 3, 9, 1, 4, 1]), limit=5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_token_hashes_ignore_case_punctuation_and_position():
    tokens = TokenizedTexts.of(["Été, l’été!", "", "— ÉTÉ 漢字 42"])
    assert tokens.bounds.tolist() == [0, 3, 3, 7]
    assert (
        np.unique(tokens.hashes[[0, 2, 3]]).tolist()
        == TokenizedTexts.of(["été"]).hashes.tolist()
    )
    assert len(set(tokens.hashes)) == 5
    assert (
        tokens.starts[3] - tokens.origins[2],
        tokens.ends[3] - tokens.origins[2],
    ) == (2, 5)
