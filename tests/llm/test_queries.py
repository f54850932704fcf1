"""Test queries on the sample corpus against reference SQL where possible, otherwise by accuracy."""

from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deedlake.llm import plain_sql, queries
from tests.support import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet")


def fold_mask(doc_ids, fold, num_folds):
    return [zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in doc_ids]


def assert_matches_sql(actual, sql, **tables):
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        expected = pa.table(connection.sql(sql))
    assert_same_rows(actual.select(expected.column_names), expected)


def test_language_model_scores(spark, folder):
    docs = table(folder, "documents")
    docs = docs.append_column(
        "held_out", pa.array(fold_mask(docs["doc_id"].to_pylist(), 2, 7))
    )
    actual = queries.language_model_scores(spark, folder).toArrow()
    assert_matches_sql(actual, plain_sql.UNIGRAM_SCORES_SQL, documents=docs)
    assert actual.to_pandas().query("held_out").eval("score > base_score").mean() > 0.9


def test_url_verdicts(spark, folder):
    actual = queries.url_verdicts(spark, folder).toArrow()
    assert_matches_sql(
        actual, plain_sql.LISTED_URL_MATCHES_SQL, pages=table(folder, "pages")
    )
    assert set(actual["verdict"].to_pylist()) == {"allow", "block"}


def test_toxicity_accuracy_and_recall_on_held_out_documents(spark, folder):
    scores_pdf = queries.toxicity_scores(spark, folder).toPandas()
    assert scores_pdf.held_out.tolist() == fold_mask(scores_pdf.doc_id, 1, 3)
    eval_pdf = scores_pdf[scores_pdf.held_out].merge(
        table(folder, "labels").to_pandas()
    )
    assert (eval_pdf.predicted == eval_pdf.toxic).mean() > 0.93
    assert eval_pdf.predicted[eval_pdf.toxic == 1].mean() > 0.7


def test_language_id_accuracy_on_held_out_documents(spark, folder):
    predictions_pdf = queries.language_predictions(spark, folder).toPandas()
    assert predictions_pdf.held_out.tolist() == fold_mask(predictions_pdf.doc_id, 0, 5)
    eval_pdf = predictions_pdf[predictions_pdf.held_out].merge(
        table(folder, "documents").to_pandas()
    )
    assert (eval_pdf.lang_pred == eval_pdf.lang).mean() > 0.98


def test_flags_all_exact_benchmark_matches(spark, folder):
    items = [text.lower() for text in table(folder, "benchmark")["text"].to_pylist()]
    docs = table(folder, "documents").to_pylist()
    exact_match_ids = {
        d["doc_id"] for d in docs if any(item in d["text"].lower() for item in items)
    }
    rows = queries.benchmark_contamination(spark, folder).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        len(rows) == len(docs)
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(exact_match_ids)
    )
