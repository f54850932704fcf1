"""Find all pairs of names within an edit distance of two, without a cross join.

Each name gets signatures (blocking keys) such that matching names must share at least one. An
equi-join on the signatures generates candidate pairs, which are then filtered by the edit distance
of the full names.

Short names use the variants obtained by deleting up to two characters (Bocek, Hunt and Stiller,
2007), which is very selective but quadratic in the name length. Long names are split into three
segments, at least one of which is unchanged after two edits (Li, Deng, Wang and Feng, 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    explode,
    flatten,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

MAX_EDITS = 2
_MAX_SHORT_NAME_LENGTH = 48
_SEGMENTS = MAX_EDITS + 1


def fuzzy_join_names(
    names_df: DataFrame, name_column: str, targets_df: DataFrame, target_column: str
) -> DataFrame:
    """Join names to targets within `MAX_EDITS` edits; return distinct rows with `edit_distance`."""
    probe_df = names_df.withColumn(
        "_signature", explode(_probe_signatures(col(name_column)))
    )
    index_df = targets_df.withColumn(
        "_signature", explode(_target_signatures(col(target_column)))
    )
    return (
        probe_df.join(index_df.hint("merge"), "_signature")
        .drop("_signature")
        .distinct()
        .withColumn("edit_distance", levenshtein(name_column, target_column))
        .filter(col("edit_distance") <= MAX_EDITS)
    )


def _target_signatures(text: Column) -> Column:
    length = F.length(text)
    segments = transform(
        _inclusive_range(0, _SEGMENTS - 1),
        lambda index: _segment_signature(text, length, index, lit(0)),
    )
    return when(length <= _MAX_SHORT_NAME_LENGTH, _deletion_signatures(text)).otherwise(
        segments
    )


def _probe_signatures(text: Column) -> Column:
    """Return the signatures needed to find every short or long target that could match `text`."""
    length = F.length(text)
    deltas = _inclusive_range(-MAX_EDITS, MAX_EDITS)
    segments = _flat_map(
        deltas,
        lambda length_delta: _flat_map(
            _inclusive_range(0, _SEGMENTS - 1),
            lambda index: transform(
                deltas,
                lambda shift: _segment_signature(
                    text, length + length_delta, index, shift
                ),
            ),
        ),
    )
    return array_union(
        when(
            length - MAX_EDITS <= _MAX_SHORT_NAME_LENGTH, _deletion_signatures(text)
        ).otherwise(array()),
        when(length + MAX_EDITS > _MAX_SHORT_NAME_LENGTH, segments).otherwise(array()),
    )


def _deletion_signatures(text: Column) -> Column:
    def delete_up_to_one_char(word: Column) -> Column:
        # Deleting one position past the end yields the unchanged word.
        positions = sequence(lit(1), F.length(word) + 1)
        return transform(
            positions, lambda position: overlay(word, lit(""), position, 1)
        )

    variants = array(text)
    for _ in range(MAX_EDITS):
        variants = array_distinct(_flat_map(variants, delete_up_to_one_char))
    return transform(variants, lambda variant: xxhash64(variant))


def _segment_signature(
    text: Column, target_length: Column, segment_index: Column, shift: Column
) -> Column:
    """Hash the substring of `text` at a target segment's position, offset by `shift` characters."""
    start, end = (
        (target_length * boundary / _SEGMENTS).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    return xxhash64(
        target_length, segment_index, substring(text, start + shift + 1, end - start)
    )


def _inclusive_range(first: int, last: int) -> Column:
    return sequence(lit(first), lit(last))


def _flat_map(items: Column, fn) -> Column:
    return flatten(transform(items, fn))
