from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from deedlake.llm import toxicity
from tests.llm.support import (
    INSULTS,
    with_extra_columns,
    make_docs_df,
    random_text,
    with_insults,
)
from tests.support import row_multiset, make_df, explain_plan


def make_labels_df(spark, rows):
    return with_extra_columns(make_df(spark, rows, "doc_id long, toxic int"))


def generate_examples(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows in which every fourth text contains insults."""
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randint(3, 150)) for _ in range(count)]
    return [
        (n, text if n % 4 else with_insults(rng, text)) for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = generate_examples(1, 400)
    docs = make_docs_df(
        spark, [*rows, rows[0], (None, "no id"), (500, None), (501, "..."), (502, "ka")]
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    edge_cases = [(0, 0), (0, 1), (None, 1), (500, 1), (501, 0), (502, None), (999, 1)]
    return with_extra_columns(docs), make_labels_df(spark, labels + edge_cases)


@pytest.fixture(scope="module")
def model(training):
    return toxicity.fit(*training, steps_per_pass=50)


def test_classifies_unseen_texts(spark, model):
    scored = toxicity.score(
        with_extra_columns(make_docs_df(spark, generate_examples(2, 200))), model
    ).collect()
    assert {row.doc_id for row in scored if row.predicted} == set(range(0, 200, 4))
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in scored
    )


def test_detects_insult_at_any_position(model):
    words = random_text(random.Random(3), 101).split()
    texts = [
        " ".join([*words[:pos], f"{INSULTS[0].upper()}!", *words[pos:]])
        for pos in range(102)
    ]
    assert model.scores(pa.array(texts)).min() >= toxicity.THRESHOLD


def test_long_texts_are_not_truncated(spark, model):
    clean_text = random_text(random.Random(4), 400_000)
    docs = make_docs_df(spark, [(1, clean_text), (2, f"{clean_text} {INSULTS[1]}")])
    assert row_multiset(toxicity.score(docs, model), "doc_id", "predicted") == {
        (1, 0): 1,
        (2, 1): 1,
    }


def test_scores_are_independent_of_batching(model):
    texts = [text for _, text in generate_examples(5, 12)]
    unbatched_scores = np.concatenate(
        [model.scores(pa.array([text])) for text in texts]
    )
    assert model.scores(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-5)


def test_texts_without_tokens_score_zero(spark, model):
    docs = make_docs_df(spark, [(1, None), (1, None), (None, ""), (3, " ?! ")])
    assert row_multiset(toxicity.score(docs, model), "score", "predicted") == {
        (0.0, 0): 4
    }
    assert toxicity.score(docs.limit(0), model).collect() == []


def test_drop_toxic_preserves_clean_rows_without_shuffle(spark, model):
    docs = with_extra_columns(
        make_docs_df(spark, [*generate_examples(6, 2), (None, None)])
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.schema == docs.schema and "Exchange" not in explain_plan(
        filtered_df
    )
    assert row_multiset(filtered_df, "doc_id", "score") == {
        (1, "extra"): 1,
        (None, "extra"): 1,
    }


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs, labels = training
    limits = {
        "max_rows_per_class": 30,
        "max_chars_per_class": 3000,
        "steps_per_pass": 2,
    }
    first, second = (
        toxicity.fit(df, labels, **limits) for df in (docs, docs.repartition(5))
    )
    assert 0 < first.lexicon.word_counts.sum(axis=1).max() < 3000 / 3
    assert np.array_equal(
        first.network.weights["input"], second.network.weights["input"]
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_fit_with_fewer_than_two_classes(spark, labels, predicted):
    docs = make_docs_df(spark, [(1, "ka lo")])
    model = toxicity.fit(docs, make_labels_df(spark, labels))
    assert toxicity.score(docs, model).first().predicted == predicted
