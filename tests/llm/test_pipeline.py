"""End-to-end pipeline tests on a synthetic corpus with known rows for each filter to drop."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

import corpus_pipeline
from deedlake import scratch
from deedlake.llm import corpus
from tests.llm.support import with_extra_columns, random_text, with_insults
from tests.support import make_arrow_table, row_multiset

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    item = random_text(rng, 30)
    clean_rows = [
        (n, random_text(rng, 80, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]
    clean_rows += [
        (None, random_text(rng, 40), None),
        (199, random_text(rng, 50_000), "aa"),
    ]
    toxic_rows = [
        (n, with_insults(rng, random_text(rng, 80)), "aa") for n in range(200, 240)
    ]
    expected_drops = {
        "language_id": [(300, None, "aa"), (301, "", None), (302, "12 34", "bb")],
        "toxicity": toxic_rows,
        "near_dedup": [clean_rows[0], (400, clean_rows[2][1].upper(), "aa")],
        "decontamination": [
            (500, f"{random_text(rng, 40)} {item} {random_text(rng, 9)}", "aa")
        ],
    }
    folder = write_corpus(
        tmp_path,
        documents=sum(expected_drops.values(), clean_rows),
        labels=[
            (row[0], int(row in toxic_rows))
            for row in clean_rows[:100] + toxic_rows[:35]
        ],
        benchmark=[(1, item)],
    )

    docs_df = with_extra_columns(corpus.documents(spark, folder))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = scratch.materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert row_multiset(docs_df, "doc_id") - row_multiset(
            filtered_df, "doc_id"
        ) == {row[:1]: 1 for row in expected_drops[name]}
        docs_df = filtered_df
    first_chunks_df = pack(spark, docs_df, folder).filter("start = 0")
    assert row_multiset(first_chunks_df, "doc_id") == {row[:1]: 1 for row in clean_rows}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
