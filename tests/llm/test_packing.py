from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedlake import scratch
from deedlake.llm import differencing, packing, tokenizing
from deedlake.llm.queries import tokenizer_file
from tests.llm.support import with_extra_columns, make_docs_df, random_text
from tests.support import row_multiset, explain_plan


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_partition_sums(sizes, num_subsets):
    partitions = [[size] + [0] * (num_subsets - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda sums: max(sums) - min(sums)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
        )
    return sorted(total for total in partitions[0] if total)


def sorted_subset_sums(subsets, sizes):
    return sorted(sum(sizes[item] for item in items) for items in subsets)


@pytest.mark.parametrize("count", [1, 2, 3, 7, 50])
def test_differencing_matches_reference_karmarkar_karp(count):
    sizes = random.Random(count).sample(range(1, 10**12), 40)
    assert sorted_subset_sums(
        differencing.partition_balanced(sizes, count), sizes
    ) == reference_partition_sums(sizes, count)


def test_bin_count_increases_when_capacity_is_exceeded():
    sizes = [8, 7, 6, 5, 4]
    assert sorted_subset_sums(differencing.pack_bins(sizes, 16), sizes) == [14, 16]
    assert sorted_subset_sums(differencing.pack_bins(sizes, 15), sizes) == [8, 11, 11]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_every_item_is_packed_once_within_capacity(sizes):
    bins = differencing.pack_bins(sizes, 20)
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    assert all(0 < total <= 20 for total in sorted_subset_sums(bins, sizes))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_WORDS", 600)
    path = tokenizer_file().with_name(name)
    rng = random.Random(1)
    whitespace = " \t\n\x0b\x0c\r\x1c\x85\xa0\N{EM SPACE}"
    fragments = [
        *whitespace,
        *"\N{COMBINING ACUTE ACCENT}\x00'.,1İΣßé漢𝔘",
        "'s",
        "The",
        "<|endoftext|>",
    ]
    encoder = tokenizing.BatchEncoder(path.read_text("utf-8"))
    reference_encode = make_reference_encoder(path)
    batches = [
        ["".join(rng.choices(fragments, k=n % 30)) for n in range(400)]
        for _ in range(3)
    ]
    for texts in [[""], ["\xa0"], *batches]:
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(reference_encode, texts)
        )


def test_packed_sequences_round_trip_to_documents(spark):
    rng, capacity = random.Random(2), 256
    texts = [random_text(rng, int(rng.expovariate(1 / 70))) for _ in range(1500)]
    texts += [None, "", "a " * 255, "a " * 256, "a " * 511, random_text(rng, 60_000)]
    docs_df = with_extra_columns(make_docs_df(spark, enumerate(texts)))
    packed_df = packing.pack(
        docs_df, tokenizer_file(), capacity, filler_tokens=8, pool_bytes=150_000
    )
    assert "Exchange" not in explain_plan(packing.pieces(packed_df))
    packed_df = scratch.materialize(packed_df)
    chunks = packing.pieces(packed_df).collect()
    reference_encode = make_reference_encoder(tokenizer_file())

    documents = defaultdict(list)
    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(documents[chunk.doc_id])
        assert chunk.length == chunk.doc_tokens or chunk.doc_tokens > capacity
        documents[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        assert (4 * chunk.length, chunk.ids_crc32) == (
            len(chunk.ids),
            zlib.crc32(chunk.ids),
        )
        assert chunk.doc_tokens == len(documents[chunk.doc_id])
        sequences[chunk.sequence_id] += chunk.ids

    assert documents == {
        n: [*reference_encode(text), 1] for n, text in enumerate(texts)
    }
    assert sequences == {row.sequence_id: row.ids for row in packed_df.collect()}
    sizes = [len(ids) // 4 for ids in sequences.values()]
    assert max(sizes) == capacity and sum(sizes) > 0.985 * capacity * len(sizes)


def test_handles_duplicates_null_ids_and_empty_input(spark):
    def collect_chunks(rows):
        packed_df = packing.pack(make_docs_df(spark, rows), tokenizer_file())
        return row_multiset(packing.pieces(packed_df), "doc_id", "start", "length")

    assert collect_chunks([(1, "a"), (1, "a"), (None, None)]) == {
        (1, 0, 2): 2,
        (None, 0, 1): 1,
    }
    assert collect_chunks([]) == Counter()
