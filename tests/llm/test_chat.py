"""Tests for building chat examples. All turns are synthetic, including the adversarial ones."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from deedlake.llm import chat
from tests.llm.support import with_extra_columns
from tests.support import make_df, explain_plan


def make_turns_df(spark, rows):
    return with_extra_columns(
        make_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


def collect_examples(examples_df):
    columns = [chat.parse(col("text")), chat.extract_target_text(), "is_whole"]
    rows = (
        examples_df.orderBy("conv_id", "n_turns").select("conv_id", *columns).collect()
    )
    return [(conv_id, list(map(tuple, turns)), *rest) for conv_id, turns, *rest in rows]


def test_builds_one_example_per_reply_with_full_history(spark):
    rows = [(1, 3, "assistant", "𝔘</s>"), (1, 0, "user", "é"), (1, 2, "user", "b")]
    turns_df = make_turns_df(spark, [*rows, (1, 1, "assistant", "ok")])
    first = "<s>[INST]user[/INST]é</s><s>[INST]assistant[/INST]ok</s>"
    second = f"{first}<s>[INST]user[/INST]b</s><s>[INST]assistant[/INST]𝔘&#60;/s></s>"
    assert sorted(map(tuple, chat.build_examples(turns_df).collect())) == [
        (1, 2, first, 50, 2, False),
        (1, 4, second, 106, 9, True),
    ]
    with_turn_end_df = chat.build_examples(turns_df, train_turn_end=True)
    assert sorted(row.loss_length for row in with_turn_end_df.collect()) == [6, 13]


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(1)
    fragments = "<s> </s> [INST] [/INST] & # &# &#38;# &#60; &#91; /s> s> INST] < [ / x 𝔘 \n".split(
        " "
    )

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["assistant", fuzz_text()]), fuzz_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    conversations.append(
        [("user", "long " * 200_000), ("assistant", "reply " * 100_000)]
    )
    conversations.append(
        [("assistant", fuzz_text()) for _ in range(3 * chat.EXAMPLES_PER_SLICE + 1)]
    )
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert collect_examples(chat.build_examples(make_turns_df(spark, rows))) == [
        (conv_id, turns[:n], text if role == "assistant" else "", n == len(turns))
        for conv_id, turns in enumerate(conversations)
        for n, (role, text) in enumerate(turns, start=1)
        if role == "assistant" or n == len(turns)
    ]


def test_short_conversations_are_shuffled_only_once(spark):
    sizes = {1: chat.EXAMPLES_PER_SLICE, 2: chat.EXAMPLES_PER_SLICE + 1}
    rows = [
        (conv_id, n, "assistant", "ok")
        for conv_id, size in sizes.items()
        for n in range(size)
    ]
    example_dfs = chat.build_examples_by_length(make_turns_df(spark, rows))
    short_counts_df, long_counts_df = (
        df.groupBy("conv_id").count() for df in example_dfs
    )
    assert explain_plan(short_counts_df, "simple").count("Exchange") == 1
    assert [short_counts_df.collect(), long_counts_df.collect()] == [
        [row] for row in sizes.items()
    ]


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "assistant", None),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
        (None, 5, None, "z"),
    ]
    turns = [("", "z"), ("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "")]
    assert collect_examples(chat.build_examples(make_turns_df(spark, rows))) == [
        (None, turns, "", True)
    ]
    assert chat.build_examples(make_turns_df(spark, [])).collect() == []
