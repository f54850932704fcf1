from __future__ import annotations

import random

import pytest

from deedlake.llm import language_id
from tests.llm.support import SYLLABLES, with_extra_columns, make_docs_df, random_text
from tests.support import row_multiset, make_df, explain_plan


def make_labelled_df(spark, rows):
    return with_extra_columns(
        make_df(spark, rows, "text string, lang string, doc_id long")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    sizes = {"aa": 400, "bb": 40, "cc": 8}
    rows = [
        (random_text(rng, 90, lang), lang)
        for lang, size in sizes.items()
        for _ in range(size)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "xx"),
        ("12 34", "xx"),
        ("unlabelled", None),
        rows[0],
    ]
    return language_id.fit(
        make_labelled_df(spark, rows + edge_cases), max_rows=60, steps=120
    )


def test_small_training_sample_includes_rare_language(model):
    assert model.languages == ("aa", "bb", "cc")


def test_identifies_unseen_texts_of_varying_length(spark, model):
    rng = random.Random(2)
    rows = [
        (random_text(rng, n, lang), lang)
        for lang in SYLLABLES
        for n in (4, 15, 22, 23, 200, 30_000)
    ]
    rows += [(text.upper(), lang) for text, lang in rows[:8]]
    predictions = (
        language_id.identify_language(make_labelled_df(spark, rows), model)
        .drop("text")
        .collect()
    )
    assert len(predictions) == len(rows)
    assert all(
        row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in predictions
    )


def test_predicts_majority_language_over_full_text(spark, model):
    rng = random.Random(3)
    text = f"{random_text(rng, 3000, 'aa')} {random_text(rng, 4000, 'bb')}"
    row = language_id.identify_language(make_docs_df(spark, [(1, text)]), model).first()
    assert row.lang_pred == "bb" and 0.55 < row.score < 0.75


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_docs_df(spark, [(1, None), (1, None), (None, ""), (3, "12 — 34 €!")])
    assert row_multiset(
        language_id.identify_language(docs_df, model), "lang_pred", "score"
    ) == {("und", 0.0): 4}


def test_filter_preserves_columns_and_avoids_shuffle(spark, model):
    rng = random.Random(4)
    docs_df = with_extra_columns(
        make_docs_df(
            spark,
            [(1, random_text(rng, 20)), (2, random_text(rng, 20, "bb")), (3, None)],
        )
    )
    filtered_df = language_id.filter_by_language(docs_df, model)
    assert filtered_df.schema == docs_df.schema and "Exchange" not in explain_plan(
        filtered_df
    )
    assert row_multiset(filtered_df, "doc_id", "score") == {
        (1, "extra"): 1,
        (2, "extra"): 1,
    }
    assert row_multiset(
        language_id.filter_by_language(docs_df, model, languages=["bb"]), "doc_id"
    ) == {(2,): 1}
    assert language_id.identify_language(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("a", "aa")], ("aa", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = language_id.fit(make_labelled_df(spark, rows))
    predictions_df = language_id.identify_language(
        make_docs_df(spark, [(1, "kalo")]), model
    )
    assert row_multiset(predictions_df, "lang_pred", "score") == {expected: 1}
