"""Detect and remove documents that contain exact or fuzzy matches of benchmark items.

Items are indexed with a random-walk embedding (see `edit_search`). The index is shipped to the
executors, so documents are never shuffled. Benchmarks over `BLOCK_BYTES` are processed in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    pmod,
    struct,
    when,
    xxhash64,
)

from deedlake import scratch
from deedlake.llm.columns import text_or_empty
from deedlake.llm.edit_search import EditIndex
from deedlake.llm.texts import TokenizedTexts, iter_chunks, filter_by_text

MAX_EDIT_RATIO = 0.2
TARGET_RECALL = 0.95
BLOCK_BYTES = 4 * 1024 * 1024
_PASSAGE_COLUMNS = ("doc_id", "item_id", "edits", "start", "length")


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    max_edit_share: float = MAX_EDIT_RATIO,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find the closest passage for each document row and matching benchmark item.

    Returns `doc_id`, `item_id`, `edits`, `start` and `length`. A passage matches an item if their
    word-level edit distance is at most `max_edit_share` times the item's word count, ignoring case,
    punctuation and whitespace. `start` (zero-based) and `length` are in code points, and ties go to
    the first passage. There are no false positives. All exact matches are found, and fuzzy matches
    are found at a rate of at least `recall`.

    Texts and items that are null or have no words never match. Duplicate items count once, while
    duplicate documents are each reported. Null IDs are kept, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
    block_matches = (
        scratch.materialize(texts.mapInArrow(block.passages, schema))
        for block in _build_index_blocks(items, max_edit_share, recall)
    )
    return reduce(lambda acc, df: acc.union(df), block_matches)


def report(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return `contaminated`, `n_items` and the closest passage, if any, per distinct `doc_id`."""
    closest = struct("edits", "item_id", "start", "length")
    return (
        docs.select(col("doc_id").cast("long"))
        .unionByName(passages, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (count("edits") > 0).alias("contaminated"),
            count_distinct("item_id").alias("n_items"),
            F.min(when(col("edits").isNotNull(), closest)).alias("closest"),
        )
        .select("doc_id", "contaminated", "n_items", "closest.*")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    max_edit_share: float = MAX_EDIT_RATIO,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Drop rows in which `find_passages` finds a match, leaving the rest unchanged."""
    for block_id, block in enumerate(
        _build_index_blocks(items, max_edit_share, recall)
    ):
        docs = filter_by_text(
            scratch.materialize(docs) if block_id else docs, block.is_clean
        )
    return docs


@dataclass(frozen=True)
class _IndexBlock:
    item_ids: list[int | None]
    index: EditIndex

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            words = TokenizedTexts.of(docs["text"].to_pylist())
            rows = [
                (
                    docs["doc_id"][match.text].as_py(),
                    self.item_ids[match.item],
                    match.edits,
                    words.starts[match.first] - words.origins[match.text],
                    words.ends[match.last] - words.starts[match.first],
                )
                for match in self.index.search(words)
            ]
            if rows:
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.record_batch(columns, names=_PASSAGE_COLUMNS)

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        matched = [
            match.text
            for match in self.index.search(TokenizedTexts.of(texts.to_pylist()))
        ]
        return np.isin(np.arange(len(texts)), matched, invert=True)


def _build_index_blocks(
    items: DataFrame, max_edit_share: float, recall: float
) -> Iterator[_IndexBlock]:
    if not (0 <= max_edit_share < 0.5 and 0 < recall < 1):
        raise ValueError("max_edit_share must lie in [0, 0.5) and recall in (0, 1)")
    materialized = scratch.materialize_with_metrics(
        items.select(
            col("item_id").cast("long"), text_or_empty().alias("text")
        ).distinct()
    )
    num_blocks = sum(materialized.column_bytes.values()) // BLOCK_BYTES + 1
    for block_id in range(num_blocks):
        block = materialized.rows.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        index = EditIndex(block["text"].to_pylist(), max_edit_share, recall)
        yield _IndexBlock(block["item_id"].to_pylist(), index)
