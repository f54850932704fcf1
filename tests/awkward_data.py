"""Generate small edge-case extracts with nulls, duplicates, ties, skewed keys and malformed text.

All data is synthetic, including the corrupted values.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from deedlake.schemas import BRONZE, CHANGE_FEED, CSV_HEADERS, SALE_COLUMNS
from deedlake.sources.datasets import EXPORT_RECORDS_SCHEMA
from tests.support import HEADER, make_arrow_table, change, make_filing, utc_timestamp

_SCHEMAS = {
    "raw_sales": BRONZE.schema,
    "raw_sales_increment": BRONZE.schema,
    "raw_sales_reload": BRONZE.schema,
    "raw_sales_changes": CHANGE_FEED.schema,
    "export_records": EXPORT_RECORDS_SCHEMA,
}

_AMOUNTS = [
    "0",
    "-5000",
    "1999.49",
    "1999.495",
    "1999.50",
    "2,000",
    " 2500. ",
    "+3e3",
    ".5E4",
    "$5000",
    "5000\t",
    "5\u066000",
    "nan",
    "Infinity",
    "1e400",
    "9999999999.99",
    "9999999999.995",
    "1" + "0" * 38,
]
_ODD_VALUES = {
    "serial_number": ["7 ", "7.0", "007"],
    "list_year": ["2022.0", "2021.5", "2,022", "unknown", " 2022 ", "3000000000", "-1"],
    "date_recorded": [
        "2/29/2001",
        "02/29/2000",
        "2001-03-01",
        "3/1/01",
        "03/01/2001 00:00",
        " 3/1/2001 ",
        "01/01/0000",
        "10/10/1582",
        "06/15/1999",
        "12/31/2150",
        "13/01/2001",
        "03/01/2001\n",
    ],
    "town": [
        "aldmere ",
        "Aldmer",
        "Aldmere\t",
        "Aldmere\xa0",
        "Brisk Cote",
        "A",
        "N/A",
    ],
    "address": ["NO ADDRESS GIVEN", " 1  elm   st", "1 Elm St\t"],
    "assessed_value": _AMOUNTS,
    "sale_amount": _AMOUNTS,
    "sales_ratio": [
        "0",
        "0.00",
        "-1",
        "nan",
        "inf",
        "0,7",
        "70",
        "1e400",
        "7e-1",
        "0.7d",
    ],
    "property_type": [" residential", "Utility Site", "NULL"],
    "residential_type": ["n/a", "condo "],
    "non_use_code": ["2", " 02 - Lender resale", "x2", "1234567890", "\t"],
    "assessor_remarks": [
        'said "as is", twice\nsee card',
        "back\\slash\\",
        "é" * 3000,
        "𝔘",
    ],
    "opm_remarks": ["#N/A", " None"],
    "location": [
        "POINT (0 0)",
        "POINT EMPTY",
        "POINT (-41.1",
        "POINT (181 10)",
        "POINT (33.5 -41.5)",
        " POINT (-41.5 33.5) ",
        "POINT (179.9999 89.9999)",
        "POINT (-179.9999 89.9999)",
    ],
}


def write_awkward_extracts(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    sales = _with_duplicates(rng, [_random_filing(rng) for _ in range(900)])
    new_sales = _with_duplicates(rng, [_random_filing(rng) for _ in range(120)])
    updated_sales = [_corrupt_fields(rng, row, 0.1) for row in rng.sample(sales, 100)]
    write_extracts(
        folder,
        raw_sales=sales,
        raw_sales_increment=new_sales + updated_sales + rng.sample(sales, 40),
        raw_sales_reload=[_corrupt_fields(rng, row, 0.01) for row in sales[30:]]
        + new_sales,
        raw_sales_changes=_generate_changes(
            rng, rng.sample(sales, 60) + new_sales[:40]
        ),
        export_records=_generate_export_records(rng),
    )


def write_extracts(folder: Path, **extracts: list) -> None:
    """Write all five extracts as Parquet files; omitted extracts are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(extracts.get(name, []), schema), folder / f"{name}.parquet"
        )


def _random_filing(rng: random.Random) -> dict:
    year = rng.choice([2001, 2001, 2002, 2003, 2005, 2019, 2022, 2023])
    house_no = rng.randrange(90)
    price = rng.choice([100_000, 250_000, round(rng.lognormvariate(12, 0.7), 2)])
    location_rng = random.Random(house_no + rng.randrange(2))
    point = f"POINT ({location_rng.gauss(-41.5, 0.1):.5f} {location_rng.gauss(33.5, 0.1):.5f})"
    row = make_filing(
        serial_number="7" if rng.random() < 0.33 else str(rng.randrange(900)),
        list_year=str(year - rng.randrange(2)),
        date_recorded=f"{rng.randint(1, 12)}/{rng.choice([1, 15, 16]):02}/{year}",
        town=rng.choice(
            ["Aldmere"] * 4 + ["Brisk Côte"] * 3 + ["O'Dell", "Fenwick", "Gorse"]
        ),
        address=f"{house_no} Elm St",
        assessed_value=f"{price * rng.uniform(0.6, 0.8):,.2f}",
        sale_amount=str(price),
        sales_ratio=f"{rng.gauss(0.7, 0.02):.4f}",
        property_type=rng.choice(["Residential"] * 3 + ["Open Land"]),
        residential_type=rng.choice(["Condo", "", None]),
        non_use_code=rng.choice(["", "", "", None, "02"]),
        assessor_remarks=rng.choice(
            ["", "", "vacant, pipes drained; book 12", "new roof"]
        ),
        location=rng.choice(["", point]),
        load_timestamp=utc_timestamp()
        - timedelta(hours=rng.choice([0, 7, 8, 5000, 9000])),
        source_file=rng.choice(["OPEN_DATA", "STAGED_CSV"]),
    )
    return _corrupt_fields(rng, row, 0.08)


def _corrupt_fields(rng: random.Random, row: dict, probability: float) -> dict:
    return row | {
        column: rng.choice([None, "", " ", *_ODD_VALUES[column]])
        for column in SALE_COLUMNS
        if rng.random() < probability
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 10)
    return rng.sample(all_rows, len(all_rows))


def _generate_changes(rng: random.Random, rows: list[dict]) -> list[dict]:
    actions = ["INSERT"] * 5 + ["DELETE"] * 6 + ["insert", "UPDATE"]
    changes = [
        change(
            change_no, rng.choice(actions), rng.choice(rows), batch_no=rng.randint(1, 9)
        )
        for change_no in range(250)
    ]
    return _with_duplicates(rng, changes)


def _generate_export_records(rng: random.Random) -> list[tuple[int, int, str]]:
    def to_csv_record(fields: list[str | None], quote_all: bool) -> str:
        texts = [field or "" for field in fields]
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set(',"\n')
                else text
            )
            for text in texts
        )

    columns_by_file = {
        2: SALE_COLUMNS,
        9: SALE_COLUMNS[::-1],
        10: SALE_COLUMNS[:-1],
        11: ['Note, "free"', *SALE_COLUMNS, "town "],
        12: ["Two\nlines", *SALE_COLUMNS],
        100: SALE_COLUMNS,
    }
    records = [(5, 0, HEADER), (6, 3, ""), (6, 4, "1,2")]
    control_char_records = [HEADER, " \t", '\x1c1\x0b , \x0c," a\x1f\n ","""",\t']
    records += [
        (7, record_no, text) for record_no, text in enumerate(control_char_records)
    ]
    for file_id, columns in columns_by_file.items():
        quote_all = file_id == 100
        header = to_csv_record(
            [CSV_HEADERS.get(column, column) for column in columns], quote_all
        )
        texts = ["\N{BYTE ORDER MARK}" * (file_id in (9, 100)) + header]
        for row in _with_duplicates(rng, [_random_filing(rng) for _ in range(60)]):
            fields = [row.get(column, "x") for column in columns] + ["surplus"]
            texts.append(
                to_csv_record(fields[: rng.choice([-1] * 12 + [0, 5, 99])], quote_all)
            )
        records += [
            (file_id, 2 * record_no, text) for record_no, text in enumerate(texts)
        ]
    return rng.sample(records, len(records))
