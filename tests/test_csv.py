"""Tests for landing and reading CSV files. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pytest

from deedlake.layers.bronze import to_bronze
from deedlake.plans.ingest import ingest
from deedlake.schemas import BRONZE, SALE_COLUMNS
from deedlake.sources import csv_files
from deedlake.sources.csv_records import read_lines, read_records
from deedlake.sources.datasets import EXPORT_RECORDS_SCHEMA
from deedlake.sources.lake import Lake
from deedlake.sources.landing import land_csv_files
from deedlake.sources.listing import natural_sort_key
from tests.support import (
    HEADER,
    row_multiset,
    bronze,
    make_filing,
    make_df,
    count_shuffled_rows,
)


def write_files(directory, contents_by_name: dict[str, str]) -> str:
    for name, text in contents_by_name.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def session_with_block_size(spark, block_size: str):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_size)
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    return session


def land(spark, directory, files: dict[int, list[str]], records_per_part: int) -> str:
    records = [
        (file_id, i, text)
        for file_id, texts in files.items()
        for i, text in enumerate(texts)
    ]
    random.Random(1).shuffle(records)
    land_csv_files(
        make_df(spark, records, EXPORT_RECORDS_SCHEMA), str(directory), records_per_part
    )
    return str(directory)


def test_arbitrary_text_round_trips_through_landing(spark, tmp_path):
    rng = random.Random(2)
    tokens = ['"', ",", "\n", "\r\n", "\\", " ", "\t", "#", "a", "é", "𝔘"]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in SALE_COLUMNS)
        for _ in range(300)
    ]

    def to_csv_record(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    source_dir = land(
        spark, tmp_path, {1: [HEADER, *map(to_csv_record, rows)]}, records_per_part=40
    )
    assert len(list(tmp_path.glob("file_id=1/part=*"))) == 8
    assert row_multiset(
        csv_files.read_by_header(spark, source_dir).fillna(""), *SALE_COLUMNS
    ) == Counter(rows)


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    source_dir = write_files(
        tmp_path,
        {
            "reordered [1].csv": "Extra,Town,Serial Number\nx,Aldmere,1\nx,Short\nx,Long,2,more\n",
            "windows 100%.csv": '\N{BYTE ORDER MARK}"Serial Number",Town\r\n3,"Brisk"\r\n',
            "wrapped {a}.csv": '"two\nlines",Serial Number,town\nx,4,Wrong case\n',
            "stray quote.csv": 'Serial Number,"Town\n5,x\n',
            "header only.csv": HEADER,
            "nothing.csv": "",
        },
    )
    expected = [
        ("1", "Aldmere"),
        (None, "Short"),
        ("2", "Long"),
        ("3", "Brisk"),
        ("4", None),
    ]
    expected.append(("5", None))
    for records_df in (
        csv_files.read_by_header(spark, source_dir),
        csv_files.read_first_records(spark, source_dir, limit=99),
    ):
        assert row_multiset(records_df, "serial_number", "town") == Counter(expected)


def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path):
    remarks = {str(serial): "a\n" * (serial % 3) + "b" for serial in range(2000)}
    lines = [
        "Assessor Remarks,Serial Number",
        *(f'"{text}",{n}' for n, text in remarks.items()),
    ]
    csv_path = write_files(tmp_path, {"large.csv": "\n".join(lines)}) + "/large.csv"
    lake = Lake(session_with_block_size(spark, "4k"), str(tmp_path / "lake"))
    assert (
        read_lines(lake.spark, csv_path)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 3
    )
    ingest(lake, csv_path)
    assert row_multiset(
        lake.read(BRONZE), "serial_number", "assessor_remarks"
    ) == Counter(remarks.items())


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    lines = [HEADER, *['1,"one line"'] * 5000, '2,"two\nlines"']
    source_dir = write_files(tmp_path, {"large.csv": "\n".join(lines)})
    assert (
        count_shuffled_rows(
            read_records(session_with_block_size(spark, "16k"), source_dir).rows
        )
        == 2
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_records_are_reassembled_across_blocks(spark, tmp_path, ending):
    rng = random.Random(3)
    remarks = ["plain", '"say ""hi"""', '"a\n\nb"', '"a\n""b""\nc","d\ne"']
    records = [
        HEADER,
        "",
        *(f"{serial},{rng.choice(remarks)}" for serial in range(600)),
    ]
    records[300] = '"' + "longer than a block\n" * 200 + '"'
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    write_files(
        source_dir,
        {"sales10.csv": ending.join(records), "sales9.csv": "Town\nAldmere\n"},
    )
    session = session_with_block_size(spark, "1500")

    records_df = read_records(session, str(source_dir)).rows.orderBy(
        natural_sort_key(), "record_no"
    )
    assert [row.record_text for row in records_df.collect()] == [
        "Town",
        "Aldmere",
        *records,
    ]


def test_quote_state_is_tracked_across_blocks_and_batches(spark, tmp_path):
    rng, buffer = random.Random(4), io.StringIO()
    rows = [
        ["".join(rng.choices('",\n', k=rng.randrange(5))) for _ in "ab"]
        for _ in range(400)
    ]
    csv.writer(buffer, lineterminator="\n").writerows([["Town", "Address"], *rows])
    session = session_with_block_size(spark, "97")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    records_df = csv_files.read_by_header(
        session, write_files(tmp_path, {"a.csv": buffer.getvalue()})
    )
    assert row_multiset(records_df, "town", "address") == Counter(map(tuple, rows))


@pytest.mark.parametrize("extra", ["", "\x1c"], ids=["plain", "control character"])
@pytest.mark.parametrize("read", [csv_files.read_by_header, csv_files.read_by_position])
def test_unbalanced_quote_does_not_merge_records(spark, tmp_path, read, extra):
    serials = [
        '36" door',
        f"plain{extra}",
        '30" gate',
        '"opened',
        "between",
        "x",
        '"again',
        "last",
    ]
    lines = [HEADER, *('"x"' if serial == "x" else serial for serial in serials)]
    records_df = read(spark, write_files(tmp_path, {"a.csv": "\n".join(lines)}))
    assert row_multiset(records_df, "serial_number") == {
        (serial,): 1 for serial in serials
    }


@pytest.mark.parametrize("read", [csv_files.read_by_header, csv_files.read_by_position])
def test_records_have_no_field_or_line_count_limit(spark, tmp_path, read):
    multiline_value = "x\n" * 100_001
    lines = [HEADER, "1,2000" + ',"x"' * 21_000, f'2,"{multiline_value}"']
    records_df = read(spark, write_files(tmp_path, {"a.csv": "\n".join(lines)}))
    assert row_multiset(records_df, "serial_number", "list_year") == {
        ("1", "2000"): 1,
        ("2", multiline_value): 1,
    }


@pytest.mark.parametrize("limit", [2, 40, 400])
def test_read_first_records_applies_limit_to_large_file(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(csv_files, "MAX_TRIAL_FILE_BYTES", 100)
    lines = ["Serial Number,Town", *(f'{serial},"a\nb\nc"' for serial in range(1, 300))]
    source_dir = write_files(
        tmp_path, {"1.csv": "Serial Number\n0", "2.csv": "\n".join(lines)}
    )
    records_df = csv_files.read_first_records(
        session_with_block_size(spark, "1k"), source_dir, limit
    )
    expected = {(str(n), "a\nb\nc" if n else None): 1 for n in range(min(limit, 300))}
    assert row_multiset(records_df, "serial_number", "town") == expected


@pytest.mark.parametrize("limit", [3, 31, 500])
def test_read_first_records_follows_file_and_record_order(spark, tmp_path, limit):
    files = {
        file_id: [HEADER, "", *(f"{file_id}-{i}" for i in range(25))]
        for file_id in (10, 9)
    }
    source_dir = land(spark, tmp_path, files, records_per_part=2)
    ordered_serials = [f"{file_id}-{i}" for file_id in (9, 10) for i in range(25)]
    records_df = csv_files.read_first_records(spark, source_dir, limit)
    assert row_multiset(records_df, "serial_number") == {
        (serial,): 1 for serial in ordered_serials[:limit]
    }


def test_read_by_position_handles_quotes_whitespace_and_nulls(spark, tmp_path):
    lines = [
        "A,B,C",
        '1,"x ""q"", y", z\t',
        '2,,""',
        "",
        "3",
        '4," in ",N/A',
        '5,"a\nb",\xa0c',
    ]
    records_df = csv_files.read_by_position(
        spark, write_files(tmp_path, {"a.csv": "\n".join(lines)})
    )
    assert set(row_multiset(records_df, *SALE_COLUMNS[:3])) == {
        ("1", 'x "q", y', "z"),
        ("2", None, None),
        ("3", None, None),
        ("4", " in ", "N/A"),
        ("5", "a\nb", "\xa0c"),
    }


def test_to_bronze_cleans_whitespace_null_markers_and_zero_amounts(spark):
    expected_by_input = {
        None: ("", ""),
        "N/A": ("", ""),
        " N/A": ("N/A", "N/A"),
        "none": ("none", "none"),
        "\u2003\xa0\x1c007\t\x85": ("007", "007"),
        "\u200b1": ("\u200b1", "\u200b1"),
        " -0.00e5 ": ("-0.00e5", ""),
        "0,000": ("0,000", "0,000"),
    }
    raw_df = bronze(
        spark, [make_filing(town=text, sale_amount=text) for text in expected_by_input]
    )
    assert row_multiset(to_bronze(raw_df), "town", "sale_amount") == Counter(
        expected_by_input.values()
    )
