"""Tests for fixity audits of replicated WARC archives, using synthetic records and corruption."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import random

import pytest

from deedlake.llm import warc_fixity
from tests.llm.support import with_extra_columns
from tests.support import row_multiset, make_df

RECORDS_SCHEMA = "replica string, archive string, offset long, length long, record_id string, digest string"


def record(number: int, payload: bytes | None = None) -> bytes:
    payload = random.Random(number).randbytes(200) if payload is None else payload
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{number}>\r\n"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def write(base_dir, **replicas: dict[str, bytes]) -> dict[str, str]:
    for name, files in replicas.items():
        (base_dir / name).mkdir()
        for path, content in files.items():
            (base_dir / name / path).parent.mkdir(exist_ok=True)
            (base_dir / name / path).write_bytes(content)
    return {name: str(base_dir / name) for name in replicas}


def audit(spark, replica_dirs, **kwargs):
    return warc_fixity.audit(
        warc_fixity.read_records(spark, replica_dirs), list(replica_dirs), **kwargs
    )


def test_reads_records_across_input_splits(spark, tmp_path):
    records = [record(n) for n in range(60)] + [
        record(60, b""),
        record(61, b"x" * 30_000),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    replica_dirs = write(tmp_path, a={"2024/a b+c%.warc": b"junk" + b"".join(records)})
    offsets = itertools.accumulate(map(len, records), initial=4)
    junk_row, *actual = sorted(
        map(tuple, warc_fixity.read_records(session, replica_dirs).collect())
    )
    assert junk_row[2:5] == (0, 4, None)
    assert actual == [
        (
            "a",
            "2024/a b+c%.warc",
            offset,
            len(data),
            f"<{n}>",
            hashlib.sha256(data).hexdigest(),
        )
        for n, (data, offset) in enumerate(zip(records, offsets))
    ]


def test_majority_vote_locates_each_corruption_type(spark, tmp_path):
    intact_records = [record(n) for n in range(10, 90)]
    size = len(intact_records[0])

    def build_archive(overrides):
        return b"".join(
            overrides.get(n, data) for n, data in enumerate(intact_records, start=10)
        )

    replica_dirs = write(
        tmp_path,
        a={
            "x.warc": build_archive({20: flip_bit(record(20), 150)}),
            "y.warc": record(1) * 2,
        },
        b={"x.warc": build_archive({87: b""}), "y.warc": record(1) * 3},
        c={"x.warc": build_archive({40: flip_bit(record(40), 0)}), "y.warc": b""},
    )
    findings = audit(spark, replica_dirs, range_bytes=700, fanout=4)
    columns = (
        "replica",
        "record_id",
        "finding",
        "offset",
        "trusted_replica",
        "trusted_offset",
    )
    assert set(row_multiset(findings, *columns)) == {
        ("a", "<20>", "altered", 10 * size, "b", 10 * size),
        ("b", "<87>", "missing", None, "a", 77 * size),
        ("b", None, "moved", 77 * size, "a", 78 * size),
        ("c", "<39>", "altered", 29 * size, "a", 29 * size),
        ("c", "<40>", "missing", None, "a", 30 * size),
        ("b", "<1>", "unexpected", 2 * (size - 1), "a", None),
        ("c", "<1>", "missing", None, "a", 0),
        ("c", "<1>", "missing", None, "a", size - 1),
    }
    assert row_multiset(findings.filter("records > 1"), "records", "length") == {
        (2, 2 * size): 1
    }


def test_expands_only_mismatched_hash_tree_branch(spark, tmp_path, monkeypatch):
    data = b"".join(record(n) for n in range(100, 400))
    replica_dirs = write(
        tmp_path, a={"x": data, "y": data}, b={"x": flip_bit(data, 50_000), "y": data}
    )
    monkeypatch.setattr(warc_fixity, "_findings", lambda df, _: df)
    candidates_df = audit(
        spark, replica_dirs, range_bytes=4 * len(record(100)), fanout=10
    )
    assert row_multiset(candidates_df, "replica", "archive") == {
        ("a", "x"): 4,
        ("b", "x"): 4,
    }


def test_truncated_gzip_reports_trailing_records_as_missing(spark, tmp_path):
    compressed = b"".join(gzip.compress(record(n)) for n in range(1000))
    replica_dirs = write(
        tmp_path, a={"x.warc.gz": compressed}, b={"x.warc.gz": compressed[:-400]}
    )
    findings = row_multiset(
        audit(spark, replica_dirs), "replica", "record_id", "finding"
    )
    assert {("b", "<998>", "missing"), ("b", "<999>", "missing")} <= set(findings)
    assert len(findings) <= 3


def test_detects_bytes_skipped_by_text_reader(spark, tmp_path):
    padded_files = {
        "x.warc": "\N{BYTE ORDER MARK}".encode() + record(1),
        "y.warc": record(1) + b"WARC/1.",
    }
    findings = audit(
        spark, write(tmp_path, a=dict.fromkeys(padded_files, record(1)), b=padded_files)
    )
    assert set(row_multiset(findings, "archive", "finding", "length")) == {
        ("x.warc", "unexpected", 3),
        ("y.warc", "unexpected", 7),
    }


def test_handles_null_fields_and_unknown_replicas(spark):
    rows = [
        ("a", "x", 0, None, None, "d1"),
        ("b", "x", 0, None, None, None),
        ("b", None, 0, 5, "<1>", "d1"),
        ("b", "x", None, 5, "<1>", "d1"),
        (None, "x", 9, 5, "<2>", "d2"),
        ("other", "x", 9, 5, "<2>", "d2"),
    ]
    findings = warc_fixity.audit(
        with_extra_columns(make_df(spark, rows, RECORDS_SCHEMA)), ["a", "b"]
    )
    assert row_multiset(findings, "replica", "finding", "trusted_offset") == {
        ("b", "missing", 0): 1
    }


@pytest.mark.parametrize("files", [{}, {"x.warc": record(1)}], ids=["empty", "equal"])
def test_identical_replicas_produce_no_findings(spark, tmp_path, files):
    assert audit(spark, write(tmp_path, a=files, b=files)).collect() == []
