"""Build chat training examples: one per assistant turn, with all earlier turns as context.

A turn is rendered as `<s>[INST]role[/INST]text</s>`. If a role or text contains one of these four
special tokens, the token's first character is escaped as a character reference, e.g. `&#60;/s>`.
This prevents text from injecting a turn and lets `parse` recover the input exactly.

Each conversation is rendered once, and each example is a prefix of that transcript.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from deedlake.llm.columns import text_or_empty

ASSISTANT = "assistant"
TURN_START = "<s>"
ROLE_START = "[INST]"
ROLE_END = "[/INST]"
TURN_END = "</s>"
EXAMPLES_PER_SLICE = 32
# The character reference prefix "&#" must be escaped first and unescaped last.
_ESCAPES = {
    token: f"&#{ord(token[0])};{token[1:]}"
    for token in ("&#", TURN_START, ROLE_START, ROLE_END, TURN_END)
}


def escape(text: Column) -> Column:
    """Escape all special tokens in the text."""
    for token, escaped in _ESCAPES.items():
        text = replace(text, lit(token), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore text that was escaped by `escape`."""
    for token, escaped in reversed(_ESCAPES.items()):
        text = replace(text, lit(escaped), lit(token))
    return text


def build_examples(turns: DataFrame, train_turn_end: bool = False) -> DataFrame:
    """Build one example per assistant turn from rows of `conv_id`, `turn`, `role` and `text`.

    Each example has `conv_id`, the turn count `n_turns`, `text`, and a loss mask given by
    `loss_start` (zero-based) and `loss_length` in code points. The mask covers only the last reply,
    including its end-of-turn token if `train_turn_end` is set. `is_whole` flags the example that
    contains all turns. If a conversation does not end with a reply, this is an extra example with
    an empty mask, so no turn is dropped.

    Null roles and texts become empty strings, null turn numbers sort last, and null IDs form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Other
    columns are ignored. The longest example is the full conversation, so it must fit in one row.
    """
    short_examples, long_examples = build_examples_by_length(turns, train_turn_end)
    return short_examples.union(long_examples)


def build_examples_by_length(
    turns: DataFrame, train_turn_end: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the `build_examples` rows as separate DataFrames for short and long conversations.

    The first usually holds nearly all rows and is still partitioned by `conv_id`. Grouping it by
    conversation therefore avoids the second shuffle that grouping the union would require.
    """
    transcripts = _build_transcripts(turns, train_turn_end)
    is_long = size("targets") > EXAMPLES_PER_SLICE
    # Output size is quadratic in conversation length, so spread long ones across partitions.
    slice_starts = sequence(lit(1), size("targets"), lit(EXAMPLES_PER_SLICE))
    slices = (
        transcripts.filter(is_long)
        .withColumn("first", explode(slice_starts))
        .withColumn("targets", F.slice("targets", "first", EXAMPLES_PER_SLICE))
        .withColumn("transcript", left("transcript", element_at("targets", -1)["end"]))
        .repartition("conv_id", "first")
        .drop("first")
    )
    return _explode_examples(transcripts.filter(~is_long)), _explode_examples(slices)


def parse(example: Column) -> Column:
    """Parse an example's text into an array of turns, each a struct of `role` and `text`."""

    def parse_turn(rendered: Column) -> Column:
        role = substring_index(substring_index(rendered, ROLE_END, 1), ROLE_START, -1)
        text = substring_index(rendered, ROLE_END, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(example, TURN_END), ""), parse_turn)


def extract_target_text() -> Column:
    """Return the unescaped text covered by the loss mask of a `build_examples` row."""
    return unescape(substring("text", col("loss_start") + 1, col("loss_length")))


def _explode_examples(transcripts: DataFrame) -> DataFrame:
    return (
        transcripts.select("conv_id", "transcript", inline("targets"))
        .withColumn("text", left("transcript", "end"))
        .select("conv_id", "n_turns", "text", "loss_start", "loss_length", "is_whole")
    )


def _build_transcripts(turns: DataFrame, train_turn_end: bool) -> DataFrame:
    """Build each conversation's `transcript` and the ordered `targets` where its examples end."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = concat(lit(TURN_START + ROLE_START), escape(col("role")), lit(ROLE_END))
    body = concat(escape(col("text")), lit(TURN_END))
    is_reply = col("role") == ASSISTANT
    loss_length = length(body) - (0 if train_turn_end else len(TURN_END))
    target = struct(
        "n_turns",
        "end",
        (col("end") - length(body)).alias("loss_start"),
        when(is_reply, loss_length).otherwise(0).alias("loss_length"),
        "is_whole",
    )
    rendered = struct("n_turns", concat(header, body).alias("turn"))
    return (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumns(
            {
                "n_turns": row_number().over(turn_window),
                "end": F.sum(length(header) + length(body))
                .over(running_window)
                .cast("int"),
                "is_whole": lead("role").over(turn_window).isNull(),
            }
        )
        .groupBy("conv_id")
        .agg(
            concat_ws("", sort_array(collect_list(rendered))["turn"]).alias(
                "transcript"
            ),
            sort_array(collect_list(when(is_reply | col("is_whole"), target))).alias(
                "targets"
            ),
        )
    )
