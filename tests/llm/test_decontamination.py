"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedlake.llm import decontamination
from deedlake.llm.edit_search import EditIndex, find_best_match_end
from deedlake.llm.texts import TokenizedTexts
from tests.llm.support import with_extra_columns, make_docs_df, random_text
from tests.support import row_multiset, make_df, explain_plan

BENCHMARK_ITEM = "Which river runs through the old town of Aldmere today?"


def make_items_df(spark, rows):
    return with_extra_columns(make_df(spark, rows, "item_id long, text string"))


def brute_force_edit_distance(pattern, text):
    """Return the edit distance and end index of the best substring match, using the full DP table."""
    column = list(range(len(pattern) + 1))
    best = (len(pattern), -1)
    for end, symbol in enumerate(text):
        prev, column = column, [0]
        for n, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev[n] + (pattern_symbol != symbol), prev[n + 1] + 1, column[n] + 1
                )
            )
        best = min(best, (column[-1], end))
    return best


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = random_text(rng, 1)
        words[index : index + 1] = rng.choice(
            [[], [new_word], [new_word, words[index]]]
        )
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    assert find_best_match_end(pattern, text) == brute_force_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("share", [0.0, 0.1, 0.2, 0.3])
def test_recall_and_precision_against_brute_force(share):
    rng = random.Random(1)
    items = [
        random_text(rng, length)
        for length in (5, 8, 13, 20, 35, 64, 65, 150)
        for _ in range(4)
    ]
    item_indices = [n % len(items) for n in range(200)]
    max_edits = [int(len(item.split()) * share + 1e-9) for item in items]
    texts = [
        f"{random_text(rng, rng.choice([0, 9]))} {edited(rng, items[n], max_edits[n] + rng.randrange(2))}"
        f" {random_text(rng, rng.choice([0, 9]))}"
        for n in item_indices
    ]
    expected = {
        (text_idx, item_idx, edits)
        for text_idx, item_idx in enumerate(item_indices)
        for edits, _ in [
            brute_force_edit_distance(items[item_idx].split(), texts[text_idx].split())
        ]
        if edits <= max_edits[item_idx]
    }
    actual = {
        match[:3]
        for match in EditIndex(items, share, 0.95).search(TokenizedTexts.of(texts))
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 80
    assert all(edits for _, _, edits in expected - actual)


def test_find_passages_ignores_case_and_whitespace(spark):
    variant = "WHICH river,\nruns through the NEW town of Aldmere"
    rows = [
        (1, f"𝔘é. {BENCHMARK_ITEM} And again: {BENCHMARK_ITEM}"),
        (2, f"{variant}!"),
        (3, "Which river runs by a new city of Aldmere today?"),
        (4, "Which river runs through the"),
        (5, "old town of Aldmere today?"),
        (6, f"{'filler ' * 400_000}{BENCHMARK_ITEM}"),
    ]
    docs_df = with_extra_columns(make_docs_df(spark, rows)).coalesce(1)
    assert row_multiset(
        decontamination.find_passages(
            docs_df, make_items_df(spark, [(7, BENCHMARK_ITEM)])
        )
    ) == {
        (1, 7, 0, 4, len(BENCHMARK_ITEM) - 1): 1,
        (2, 7, 2, 0, len(variant)): 1,
        (6, 7, 0, 2_800_000, len(BENCHMARK_ITEM) - 1): 1,
    }


@pytest.mark.parametrize("block_bytes", [10**6, 120], ids=["one block", "several"])
def test_handles_nulls_duplicates_and_empty_text(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    edge_cases = [(None, "zap zap"), (8, None), (9, "?"), (6, "Qq")]
    items_df = make_items_df(
        spark, [(7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), *edge_cases]
    )
    rows = [
        (1, f"qq {BENCHMARK_ITEM}"),
        (1, f"qq {BENCHMARK_ITEM}"),
        (None, "Zap, zap."),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    docs_df = with_extra_columns(make_docs_df(spark, rows))
    report_df = decontamination.report(
        docs_df, decontamination.find_passages(docs_df, items_df)
    )
    assert row_multiset(report_df, "doc_id", "contaminated", "n_items", "item_id") == {
        (1, True, 2, 6): 1,
        (None, True, 0, None): 1,
        (2, False, 0, None): 1,
        (3, False, 0, None): 1,
    }
    clean_df = decontamination.drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and "Exchange" not in explain_plan(
        clean_df
    )
    assert row_multiset(clean_df, "doc_id") == {(2,): 1, (3,): 2}


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs_df = make_docs_df(spark, [(1, BENCHMARK_ITEM)])
    items_df = make_items_df(spark, [(7, BENCHMARK_ITEM)])
    assert (
        decontamination.drop_contaminated(docs_df, make_items_df(spark, [])).count()
        == 1
    )
    assert (
        decontamination.find_passages(make_docs_df(spark, []), items_df).collect() == []
    )
