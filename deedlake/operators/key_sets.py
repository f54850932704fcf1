"""Semi and anti joins of a large table against a key set, avoiding a shuffle of unrelated rows.

A small set is broadcast. A larger one requires a shuffle join, so a Bloom filter of its keys is
broadcast first, and only the rows that pass the filter are joined.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from deedlake import scratch

# Blocked Bloom filter: each key sets a few bits in one 64-bit word. At this size it takes 64 MB and
# has a 3% false positive rate with 30 million keys. More keys only increase that rate.
MAX_FILTER_WORDS = 2**22
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 3


class KeySet:
    """Keys from `column` of a materialized table, optionally filtered on boolean column `only`."""

    def __init__(
        self, table: scratch.MaterializedTable, column: str, only: str | None = None
    ):
        columns = [column, only] if only else [column]
        self._column = column
        self._keys = table.lookup_of(*columns).filter(only or "true").select(column)
        self._words = min(table.count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        self._filter = None
        if not table.is_small(*columns):
            keys_by_word = self._keys.groupBy(self._word().alias("_word"))
            self._filter = scratch.materialize(
                keys_by_word.agg(bit_or(self._mask()).alias("_bits"))
            )

    def matches(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(self._sieve(df, passing=True), "semi")

    def distinct_matches(self, df: DataFrame) -> DataFrame:
        """Return distinct matching rows, deduplicating before the join to avoid hot-key skew."""
        return self._join(self._sieve(df, passing=True).distinct(), "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        unmatched_df = self._join(self._sieve(df, passing=True), "anti")
        return (
            unmatched_df
            if self._filter is None
            else unmatched_df.union(self._sieve(df, passing=False))
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._keys, self._column, how).select(*df.columns)

    def _sieve(self, df: DataFrame, *, passing: bool) -> DataFrame:
        if self._filter is None:
            return df.filter(lit(passing))
        might_contain = col("_bits").bitwiseAND(self._mask()).eqNullSafe(self._mask())
        return (
            df.join(broadcast(self._filter), self._word() == col("_word"), "left")
            .filter(might_contain == passing)
            .select(*df.columns)
        )

    def _word(self) -> Column:
        return pmod(xxhash64(self._column), self._words)

    def _mask(self) -> Column:
        # shiftleft uses only the lowest six bits of the shift amount.
        bits = (
            expr(f"shiftleft(1L, shiftright(hash({self._column}), {6 * i}))")
            for i in range(_BITS_PER_KEY)
        )
        return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
