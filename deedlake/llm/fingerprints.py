"""Merkle tree document fingerprints: compare roots to test equality and subtrees to locate edits.

    document -> sections -> paragraphs -> sentences

Sentence nodes hash their text with SHA-256, and other nodes hash their children's hashes. A
paragraph is a line plus its trailing newlines. Sections use content-defined chunking: one ends at a
blank line or after a paragraph whose hash falls in a fixed eighth of the hash space, so an insertion
leaves the other sections unchanged. Trees are built per row in the JVM, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    substr,
    transform,
    when,
)

from deedlake import scratch
from deedlake.llm.columns import evaluate_once, text_or_empty, with_struct_fields

LEVELS = ("section", "paragraph", "sentence")
# Neither pattern skips any character, so the leaves cover the whole text.
_PARAGRAPH_PATTERN = r"[^\n]++\n*+|\n++"
_SENTENCE_PATTERN = r"[^.!?]++[.!?]*+\s*+|[.!?]++\s*+"
_BOUNDARY_HASH_THRESHOLD = "2"
_HASH_DIGITS = 64


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text, treating null as empty.

    Each node has a hex `hash` and a `length` in code points. Non-sentence nodes also have `children`.
    """

    def build_sentence_node(sentence: Column) -> Column:
        digest = sha2(concat(lit("sentence:"), sentence), 256)
        return struct(
            digest.alias("hash"), F.length(sentence).cast("long").alias("length")
        )

    def build_paragraph_node(line: Column) -> Column:
        return _build_parent_node(
            "paragraph",
            transform(_extract_matches(line, _SENTENCE_PATTERN), build_sentence_node),
        )

    def build_section_nodes(lines: Column) -> Column:
        return evaluate_once(
            transform(lines, build_paragraph_node),
            lambda nodes: _build_sections(lines, nodes),
        )

    return _build_parent_node(
        "document",
        evaluate_once(
            _extract_matches(text_or_empty(text), _PARAGRAPH_PATTERN),
            build_section_nodes,
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Dice similarity of two trees' sentences, from 0 to 1.

    Duplicate sentences in a text count once. Equal roots give 1, even for empty texts.
    """

    def get_leaf_keys(root: Column) -> Column:
        nodes = _get_descendants(root, len(LEVELS))
        return array_distinct(
            transform(nodes, lambda n: concat(n["hash"], n["length"]))
        )

    def sum_lengths(keys: Column) -> Column:
        lengths = transform(
            keys, lambda key: substr(key, lit(_HASH_DIGITS + 1)).cast("long")
        )
        return _total(lengths)

    def compute_dice(key_sets: Column) -> Column:
        return (
            2
            * sum_lengths(array_intersect(key_sets[0], key_sets[1]))
            / sum_lengths(flatten(key_sets))
        )

    similarity = evaluate_once(
        array(get_leaf_keys(left), get_leaf_keys(right)), compute_dice
    )
    return when(left["hash"] == right["hash"], 1.0).otherwise(similarity)


def fingerprint(docs: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """Append the root hash of `text` as `fingerprint`, and compare `text` with other text columns.

    For each column `v` in `versions`, adds `v_fingerprint`, `near_v` (its `tree_similarity`), and
    `v_new_sections` and `v_new_paragraphs` (counts of its distinct subtrees missing from `text`).

    Null text is treated as empty. All rows are kept, including duplicates, and existing columns
    with the same names as the output columns are overwritten.
    """

    def summarize_trees(trees: Column) -> Column:
        base_tree = trees[0]
        fields = [trees[0]["hash"].alias("fingerprint")]
        for index, name in enumerate(versions, start=1):
            version_tree = trees[index]
            fields += [
                version_tree["hash"].alias(f"{name}_fingerprint"),
                tree_similarity(base_tree, version_tree).alias(f"near_{name}"),
            ]
            for depth, level in enumerate(LEVELS[:-1], start=1):
                new_hashes = array_except(
                    *(
                        _get_descendants(root, depth)["hash"]
                        for root in (version_tree, base_tree)
                    )
                )
                fields.append(size(new_hashes).alias(f"{name}_new_{level}s"))
        return struct(*fields)

    texts = array(*map(text_or_empty, ["text", *versions]))
    return with_struct_fields(
        docs,
        evaluate_once(
            transform(texts, lambda text: build_merkle_tree(text)), summarize_trees
        ),
    )


def locate_edits(
    pairs: DataFrame, old_col: str = "text", new_col: str = "edited"
) -> DataFrame:
    """Return a sentence-level diff of two text columns as `doc_id`, `change`, `start` and `length`.

    `change` is `removed` (offset into `old_col`) or `added` (offset into `new_col`). Offsets are
    zero-based, in code points. Rows with equal roots are skipped, and at each level only unmatched
    subtrees are expanded, so a moved passage is not an edit. Identical subtrees are matched in
    document order. Null text is treated as empty, and duplicate rows are diffed independently.
    """
    roots = scratch.materialize(
        pairs.select(
            "doc_id",
            array(build_merkle_tree(old_col), build_merkle_tree(new_col)).alias(
                "roots"
            ),
        )
        .withColumn("pair", monotonically_increasing_id())
        .filter(col("roots")[0]["hash"] != col("roots")[1]["hash"])
    )
    nodes = roots.repartition("pair").select(
        "pair",
        "doc_id",
        lit(0).alias("start"),
        posexplode("roots").alias("side", "node"),
    )
    sibling_window = Window.partitionBy("pair", "side", "start").orderBy("place")
    hash_window = Window.partitionBy("pair", "hash")
    occurrence = row_number().over(
        Window.partitionBy("pair", "hash", "side").orderBy("start")
    )
    num_matched = least(
        *(count_if(col("side") == side).over(hash_window) for side in (0, 1))
    )
    length = col("node.length")
    for _ in LEVELS:
        children = posexplode("node.children").alias("place", "node")
        nodes = (
            nodes.select("pair", "doc_id", "side", "start", children)
            .withColumn(
                "start", col("start") + F.sum(length).over(sibling_window) - length
            )
            .withColumn("hash", col("node.hash"))
            .withColumn("is_single", occurrence > num_matched)
            .filter("is_single")
        )
    change = when(col("side") == 0, "removed").otherwise("added")
    return nodes.select("doc_id", change.alias("change"), "start", length)


def _build_sections(lines: Column, paragraphs: Column) -> Column:
    def get_section_end(node: Column, index: Column) -> Column:
        is_boundary = (node["hash"] < _BOUNDARY_HASH_THRESHOLD) | lines[index].endswith(
            "\n\n"
        )
        return when(is_boundary | (index + 1 == size(lines)), index + 1)

    def split_into_sections(ends: Column) -> Column:
        def build_section_node(end: Column, section_index: Column) -> Column:
            indices = sequence(coalesce(get(ends, section_index - 1), lit(0)), end - 1)
            return _build_parent_node(
                "section", transform(indices, lambda index: paragraphs[index])
            )

        return transform(ends, build_section_node)

    return evaluate_once(
        array_compact(transform(paragraphs, get_section_end)), split_into_sections
    )


def _build_parent_node(level: str, children: Column) -> Column:
    """Build a parent node. Its hash includes the level name to avoid collisions across levels."""
    return evaluate_once(
        children,
        lambda nodes: struct(
            sha2(concat_ws(":", lit(level), nodes["hash"]), 256).alias("hash"),
            _total(nodes["length"]).alias("length"),
            nodes.alias("children"),
        ),
    )


def _get_descendants(root: Column, depth: int) -> Column:
    nodes = root["children"]
    for _ in range(1, depth):
        nodes = flatten(nodes["children"])
    return nodes


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
