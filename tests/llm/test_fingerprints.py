from __future__ import annotations

import hashlib
import random
import re

import pytest

from deedlake.llm import fingerprints
from tests.llm.support import with_extra_columns, make_docs_df, random_text
from tests.support import row_multiset, make_df, explain_plan


def make_pairs_df(spark, rows):
    return with_extra_columns(
        make_df(spark, rows, "doc_id long, text string, edited string")
    )


def random_paragraphs(rng, count):
    return [
        " ".join(f"{random_text(rng, 6)}." for _ in range(3)) + "\n"
        for _ in range(count)
    ]


def expected_root_hash(text):
    def digest(*parts):
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in re.findall(r"[^\n]+\n*|\n+", text or ""):
        sentences = re.findall(r"(?a)[^.!?]+[.!?]*\s*|[.!?]+\s*", line)
        assert "".join(sentences) == line
        sections[-1].append(
            digest("paragraph", *(digest("sentence", s) for s in sentences))
        )
        if sections[-1][-1][0] in "01" or line.endswith("\n\n"):
            sections.append([])
    return digest(
        "document", *(digest("section", *hashes) for hashes in sections if hashes)
    )


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab.!? \n\n\r𝔘", k=rng.randrange(12))) for _ in range(300)
    ]
    texts += [None, "", "".join(random_paragraphs(rng, 20_000)), "x" * 1_000_000]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    result_df = fingerprints.fingerprint(with_extra_columns(make_docs_df(spark, rows)))
    assert not re.search("Exchange|Python|Arrow", explain_plan(result_df))
    actual = result_df.select("text", "fingerprint").collect()
    assert len(actual) == len(rows) and all(
        root == expected_root_hash(text) for text, root in actual
    )
    assert len({root for _, root in actual}) == len({text or "" for _, text in rows})


def test_similarity_is_fraction_of_shared_sentences(spark):
    cases = {
        ("One. Two. ", "One. Six. "): 0.5,
        ("One. Two. ", "Two. One. "): 1.0,
        ("One. ", "One. And nine. "): 0.5,
        ("One.", "Two."): 0.0,
        ("One.", None): 0.0,
        (None, ""): 1.0,
    }
    result_df = fingerprints.fingerprint(
        make_pairs_df(spark, [(1, *pair) for pair in cases]), ["edited"]
    )
    assert {
        (r.text, r.edited): r.near_edited for r in result_df.collect()
    } == pytest.approx(cases)


def test_insertion_changes_only_its_merkle_branch(spark):
    paragraphs = random_paragraphs(random.Random(2), 300)
    edited = "".join([*paragraphs[:40], "Brand new.\n", *paragraphs[40:]])
    pairs_df = make_pairs_df(spark, [(1, "".join(paragraphs), edited)])
    row = fingerprints.fingerprint(pairs_df, ["edited"]).first()
    assert row.edited_fingerprint == expected_root_hash(edited) != row.fingerprint
    assert row.edited_new_paragraphs == 1 and row.edited_new_sections <= 2


def test_locate_edits_returns_added_and_removed_spans(spark):
    paragraphs = random_paragraphs(random.Random(3), 200)
    original = "".join(["Ünï𝔘. Same. Was here.\n", *paragraphs])
    reordered = [*paragraphs[:50], *paragraphs[51:], paragraphs[50]]
    rows = [
        (
            1,
            original,
            "".join(
                [
                    "Ünï𝔘. Same. Is here.\n",
                    *reordered[:120],
                    "Added.\n",
                    *reordered[120:],
                ]
            ),
        ),
        (2, original, original),
        (3, "Again. Again. Again. ", "Again. Again. "),
        (None, None, "Fresh"),
        (None, None, "Fresh"),
    ]
    assert row_multiset(fingerprints.locate_edits(make_pairs_df(spark, rows))) == {
        (1, "removed", 12, 10): 1,
        (1, "added", 12, 9): 1,
        (1, "added", rows[0][2].index("Added."), 7): 1,
        (3, "removed", 14, 7): 1,
        (None, "added", 0, 5): 2,
    }


def test_handles_empty_input(spark):
    pairs_df = make_pairs_df(spark, [])
    assert fingerprints.fingerprint(pairs_df, ["edited"]).collect() == []
    assert fingerprints.locate_edits(pairs_df).collect() == []
