from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from deedlake.llm import language_model
from deedlake.llm.automaton import Smoothing
from tests.llm.support import with_extra_columns, make_docs_df, random_text
from tests.support import row_multiset

END_TOKEN = ""


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0d]+", lowered), END_TOKEN]


def tokens_with_history(text, order):
    """Return a (history, token) pair for each token, where history is its n-gram context."""
    tokens = [END_TOKEN, *reference_tokenize(text)]
    return [
        (tuple(tokens[max(n - order + 1, 0) : n]), tokens[n])
        for n in range(1, len(tokens))
    ]


def build_reference_model(train_texts, order, smoothing):
    """Build a reference n-gram scorer from the recursive formula, without states, hashes or blocks."""
    ngram_counts = Counter()
    history_counts = Counter()
    for history, token in (
        ngram for text in train_texts for ngram in tokens_with_history(text, order)
    ):
        for start in range(len(history) + 1):
            ngram_counts[history[start:], token] += 1
            history_counts[history[start:]] += 1
    vocab_size = sum(not history for history, _ in ngram_counts)

    def probability(history, token):
        if not history:
            return (ngram_counts[(), token] + 1) / (history_counts[()] + vocab_size + 1)
        pseudocount = (
            smoothing.strength * max(history_counts[history], 1) ** smoothing.growth
        )
        backoff_prob = probability(history[1:], token)
        return (ngram_counts[history, token] + pseudocount * backoff_prob) / (
            history_counts[history] + pseudocount
        )

    return lambda text: sum(
        math.log10(probability(*ngram)) for ngram in tokens_with_history(text, order)
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_across_blocks_and_shards(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("a b c A é É".split(), k=rng.randrange(40)))
        for _ in range(60)
    ]
    texts += [random_text(rng, 30) for _ in range(20)]
    texts += [None, "", " \t\n", "a\x0bb\xa0c", "a " * 3000, random_text(rng, 5000)]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[7])]
    smoothing = Smoothing(strength=1.5, growth=0.5)
    scored_rows = language_model.score(
        with_extra_columns(make_docs_df(spark, rows)),
        col("doc_id") % 4 == 1,
        order,
        smoothing,
        block_bytes=1500,
        shard_ngrams=1500,
    ).collect()

    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 4 != 1]
    token_counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    model = build_reference_model(train_texts, order, smoothing)
    unigram_model = build_reference_model(train_texts, 1, smoothing)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        tokens = reference_tokenize(text)
        assert row[2:5] == (
            len(tokens),
            sum(token in token_counts for token in tokens),
            token_counts.total(),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (unigram_model(text), model(text))
        )


def test_next_token_probabilities_sum_to_one(spark):
    # x, y and z each end one training text, so they have the same end-token probability.
    train_texts = ["h x", "h y", "z", "h"]
    eval_texts = ["h", "h x", "h y", "h z", "h h", "h new", "new", ""]
    docs_df = make_docs_df(spark, enumerate(eval_texts + train_texts))
    scored_df = language_model.score(docs_df, col("doc_id") < len(eval_texts)).filter(
        "held_out"
    )
    probs = {eval_texts[row.doc_id]: 10**row.score for row in scored_df.collect()}

    p_end_unigram = (4 + 1) / (10 + 5 + 1)
    p_end_given_word = (1 + 10 * p_end_unigram) / (1 + 10)
    p_end_given_h = (1 + 10 * 3**0.8 * p_end_unigram) / (3 + 10 * 3**0.8)
    continuation_mass = (
        probs["h"]
        + (probs["h x"] + probs["h y"] + probs["h z"]) / p_end_given_word
        + probs["h h"] / p_end_given_h
        + probs["h new"] / p_end_unigram
    )
    assert continuation_mass == pytest.approx(probs["h"] / p_end_given_h)


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = make_docs_df(spark, [(1, "a b"), (2, None)])
    assert row_multiset(language_model.score(docs_df, lit(True))) == {
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0): 1,
        (2, True, 1, 0, 0, 0.0, 0.0, 1.0): 1,
    }
    assert language_model.score(make_docs_df(spark, [])).collect() == []
