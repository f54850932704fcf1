from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
import xxhash

from deedlake import scratch
from deedlake.llm import simhash
from tests.llm.support import with_extra_columns, make_docs_df, random_text
from tests.support import row_multiset, make_df


def reference_simhash(text, size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    shingles = [
        words[n : n + size] for n in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(hashes, radius):
    pairs = itertools.combinations(hashes, 2)
    return reference_components(
        hashes, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= radius]
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    words = random_text(rng, 600).split()
    texts = [random_text(rng, rng.randrange(8)) for _ in range(40)]
    for _ in range(40):
        words[rng.randrange(600)] = "changed"
        texts.append(" ".join(words))
    texts += [
        None,
        "",
        "\x0b\x0c",
        "A\tÉ",
        "a É",
        "a\xa0é",
        "w x y z",
        random_text(rng, 20_000),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-5),
        (0, texts[5]),
        (None, "A\tÉ"),
        (None, "on its own"),
    ]

    hashes = {text: reference_simhash(text) for _, text in rows}
    clusters = brute_force_clusters(set(hashes.values()), 2)
    expected = Counter()
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if hashes[other_text] in clusters[hashes[text]]
        ]
        min_id = min(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        expected[doc_id, f"{hashes[text]:016x}", min_id, len(ids)] += 1
    assert max(map(len, clusters.values())) > 5
    assert (
        row_multiset(
            simhash.cluster_near_duplicates(
                with_extra_columns(make_docs_df(spark, rows))
            )
        )
        == expected
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_preserves_connectivity_across_shards_slabs_and_tiles(
    spark, monkeypatch, radius
):
    for limit, value in {"SHARD_ROWS": 100, "SLAB_ROWS": 60, "TILE_ROWS": 7}.items():
        monkeypatch.setattr(simhash, limit, value)
    rng = random.Random(radius)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    # These hashes differ only in their low 16 bits, so they create a skewed shard.
    hashes += [hashes[2] ^ rng.getrandbits(16) for _ in range(300)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(radius, radius + 1))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    hashes = set(hashes)

    signed_df = make_df(
        spark, [((h + 2**63) % 2**64 - 2**63,) for h in hashes], "fingerprint long"
    )
    edges = simhash.find_edges(signed_df, len(hashes), radius).collect()
    actual = reference_components(
        hashes, [(src % 2**64, dst % 2**64) for src, dst in edges]
    )
    assert actual == brute_force_clusters(hashes, radius)


def test_supports_custom_shingle_size(spark):
    text = random_text(random.Random(2), 30)
    row = simhash.fingerprint(make_docs_df(spark, [(1, text)]), shingle_words=5).first()
    assert row.fingerprint % 2**64 == reference_simhash(text, 5)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["broadcast", "shuffled"])
def test_deduplicate_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected = [
        (1, "a b c"),
        (2, "repeated row"),
        (3, None),
        (4, "same id"),
        (4, "other text"),
    ]
    expected += [(None, "no id")]
    duplicates = [
        (4, "A  B C"),
        (None, "a b c"),
        (2, "repeated row"),
        (9, ""),
        (None, "no id"),
    ]
    docs_df = with_extra_columns(
        make_docs_df(
            spark, duplicates + expected + [(n, "a b c") for n in range(10, 2000)]
        )
    )
    deduped_df = simhash.deduplicate(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_input(spark):
    assert simhash.deduplicate(make_docs_df(spark, [])).collect() == []
