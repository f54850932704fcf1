"""Helpers for building small test corpora. All texts, insults and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

SYLLABLES = {
    "aa": "ka lo mi na ru te".split(),
    "bb": "sch ung ver keit ö ber".split(),
    "cc": "да ни ко ра ве лу".split(),
}
INSULTS = ("blorp", "grunk", "zifzaf")
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    score predicted lang_pred fingerprint count block shard identity row draw chars key tokens host
    verdict start length ids n_turns end first slot parent copy held_out excerpt
""".split()


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_insults(rng: random.Random, text: str, count: int = 2) -> str:
    words = text.split()
    for _ in range(count):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_extra_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names, plus a map column whose name needs escaping."""
    extra_cols = [
        lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_cols, create_map(lit(1), lit(2)).alias("a.`b"))
