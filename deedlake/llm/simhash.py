"""Near-duplicate clustering with SimHash (Charikar, 2002) and exact tiled comparison.

Fingerprints are deduplicated, sorted by popcount and split into tiles. Each pair of tiles is
compared by Hamming distance (XOR and bit count), unless their popcounts already differ by more
than the radius.

To keep the cost proportional to the corpus size, tiles are formed within shards. Fingerprints that
differ in at most r bits agree on one of r + 1 bands, so sharding by each band misses no matches.
Skewed shards are split into slabs of tiles, which are processed by different tasks.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from deedlake import scratch
from deedlake.llm.arrays import from_binary_array, lengths_to_segment_ids, concat_ranges
from deedlake.llm.texts import annotate, split_on_whitespace
from deedlake.operators.components import connected_components

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SHARD_ROWS = 16_384
SLAB_ROWS = 32_768
TILE_ROWS = 256
_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Append `fingerprint`: the bits that are set in over half of the shingle hashes of `text`.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` words
    joined by spaces (all words if there are fewer), hashed with XXH64 and seed 42.
    Text that is null or has no words gets fingerprint 0.
    """
    return annotate(
        docs,
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint`, `component_id` and `component_size` in rows.

    Fingerprints are connected if they differ in at most `radius` bits, and `component_id` is the
    smallest id in the connected component. Texts with no words are clustered like any others.
    Duplicate rows are kept, null ids never identify a component, and other columns are ignored.
    """
    fingerprinted, clusters = _build_components(docs, shingle_words, radius)
    return fingerprinted.join(clusters, "fingerprint", "left").select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def deduplicate(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `cluster_near_duplicates` component.

    Null ids sort last. Ties are broken by text hash and then arbitrarily, so exactly one row is
    kept per component.
    """
    fingerprinted, clusters = _build_components(docs, shingle_words, radius)
    duplicate_keys = scratch.materialize_with_metrics(
        fingerprinted.groupBy("fingerprint", "identity")
        .count()
        .join(clusters, "fingerprint")
        .withColumn("stays", col("identity") == col("first"))
        .filter(~col("stays") | (col("count") > 1))
        .select("identity", "stays"),
        repeated=count_if("stays"),
    )
    keyed_rows = docs.select(_row_key().alias("identity"), struct("*").alias("row"))
    deduplicated = keyed_rows.join(
        duplicate_keys.lookup_of("identity"), "identity", "left_anti"
    )
    if duplicate_keys.metrics["repeated"]:
        tied_rows = keyed_rows.join(
            duplicate_keys.lookup.filter("stays"), "identity", "left_semi"
        )
        deduplicated = deduplicated.union(tied_rows.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")


def find_edges(
    fingerprints: DataFrame, count: int, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return edges (`node`, `other`) spanning the clusters among `count` distinct fingerprints.

    Each task reduces the pairs it finds within `radius` to one edge per fingerprint.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must lie between 0 and 63")
    num_shards = count // SHARD_ROWS + 1
    value = col("fingerprint")
    band_offsets = [64 * band // (radius + 1) for band in range(radius + 2)]
    bands = [
        shiftrightunsigned(shiftleft(value, start), 64 - (stop - start))
        for start, stop in itertools.pairwise(band_offsets)
    ]
    shard_ids = [
        pmod(xxhash64(bits), num_shards) + n * num_shards
        for n, bits in enumerate(bands)
    ]
    sharded = fingerprints.select(
        value, bit_count(value).alias("ones"), explode(array(*shard_ids)).alias("shard")
    )

    # Rank fingerprints using a cumulative popcount histogram to avoid sorting each shard.
    by_popcount = Window.partitionBy("shard").orderBy("ones")
    ranks = {
        name: F.sum("count").over(
            by_popcount.rangeBetween(Window.unboundedPreceding, frame_end)
        )
        - 1
        for name, frame_end in (("last_equal", 0), ("last_near", radius))
    }
    rank_lookup = scratch.lookup(
        sharded.groupBy("shard", "ones").count().withColumns(ranks)
    )
    primary_slab = floor(
        (col("last_equal") - pmod(xxhash64(value), "count")) / SLAB_ROWS
    )
    slabs = sequence(primary_slab, floor(col("last_near") / SLAB_ROWS))

    def find_slab_edges(slab: pa.Table) -> pa.Table:
        return _compare_tiles(slab, radius)

    return (
        sharded.join(rank_lookup, ["shard", "ones"])
        .select("shard", value, posexplode(slabs).alias("away", "slab"))
        .groupBy("shard", "slab")
        .applyInArrow(find_slab_edges, "node long, other long")
    )


def _row_key() -> Column:
    """Build a sortable row key; the smallest key in a cluster identifies its representative."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _build_components(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows and a fingerprint lookup for multi-row components only.

    The lookup holds each component's smallest row key (`first`) and its size.
    """
    keyed_docs = docs.select("doc_id", "text", _row_key().alias("identity"))
    fingerprinted = scratch.materialize(
        fingerprint(keyed_docs, shingle_words).drop("text")
    )
    distinct = scratch.materialize_with_metrics(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), F.count("*").alias("component_size")
        )
    )
    components = connected_components(find_edges(distinct.rows, distinct.count, radius))
    labelled = (
        distinct.rows.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter("component IS NOT NULL OR component_size > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    totals = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("component_size").alias("component_size")
    )
    clusters = labelled.select("component", "fingerprint").join(
        scratch.lookup(totals), "component"
    )
    return fingerprinted, scratch.lookup(clusters.drop("component"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, text_offsets = split_on_whitespace(pc.ascii_lower(texts))
    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    empty, space = pa.array(["", " "], words.type)
    buffer, byte_offsets = from_binary_array(
        pc.binary_join_element_wise(words, empty, space)
    )
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = lengths_to_segment_ids(shingle_counts)
    first_words = concat_ranges(text_offsets[:-1], shingle_counts)
    ends = (
        byte_offsets[first_words + np.minimum(word_counts, shingle_words)[text_indices]]
        - 1
    )
    data = buffer.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(byte_offsets[first_words].tolist(), ends.tolist())
    hashes = np.array([digest(data[start:end], _SEED) for start, end in spans], "<u8")

    # Counting byte values per text takes eight passes, whereas counting bits would take 64.
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def _compare_tiles(slab: pa.Table, radius: int) -> pa.Table:
    """Compare a slab's primary fingerprints with each other and with replicas from prior slabs."""
    values = slab["fingerprint"].to_numpy().view(np.uint64)
    popcounts = np.bitwise_count(values).astype(int)
    is_primary = slab["away"].to_numpy() == 0

    def build_tiles(mask: np.ndarray) -> list[np.ndarray]:
        rows = np.flatnonzero(mask)[np.argsort(popcounts[mask])]
        return [
            rows[start : start + TILE_ROWS] for start in range(0, len(rows), TILE_ROWS)
        ]

    primary = build_tiles(is_primary)
    replicas = build_tiles(~is_primary)
    tile_pairs = itertools.chain(
        itertools.combinations_with_replacement(primary, 2),
        itertools.product(replicas, primary),
    )
    roots = np.arange(len(values))
    for low_tile, high_tile in tile_pairs:
        if popcounts[high_tile[0]] - popcounts[low_tile[-1]] <= radius:
            distances = np.bitwise_count(values[low_tile, None] ^ values[high_tile])
            left, right = np.divmod(np.flatnonzero(distances <= radius), len(high_tile))
            roots = _union_components(roots, low_tile[left], high_tile[right])
    nodes = np.flatnonzero(roots != np.arange(len(values)))
    fingerprints = slab["fingerprint"]
    return pa.table(
        {"node": fingerprints.take(nodes), "other": fingerprints.take(roots[nodes])}
    )


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find with path compression, so every element points to its root."""
    while (parents[left] != parents[right]).any():
        roots = parents[left], parents[right]
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
