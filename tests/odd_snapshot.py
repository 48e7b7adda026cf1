"""A small synthetic snapshot of edge cases. Much of the data is intentionally malformed."""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapewright.schemas import RAW_TABLES
from tapewright.sources.snapshot import SCHEMAS
from tests.support import utc_datetime

_IDS = [f"{i:08x}-aaaa-4bbb-8ccc-000000000000" for i in range(30)]
_PLACEHOLDER_VALUES = [None, "", " ", "#N/A"]
_VALUES = {
    "loan_id": [
        "7",
        "007",
        " +7\t",
        "7",
        "7",
        "0",
        "-3",
        "2147483647",
        "2147483648",
        "12.0",
    ]
    + [str(loan_id) for loan_id in range(5_000_000, 5_000_016)],
    "INT": ["0", "30", "090", "-1", "1e2"],
    "DOUBLE": ["5.5", "0", "-0.0", "NaN", "-inf", "1e2", "5%"],
    "DECIMAL": [
        "10.999",
        "-2.5",
        "0",
        "1e3",
        "99999999.999",
        "9999999999999999.99",
        "$5",
    ],
    "DATE": [
        "2023-12-31",
        "2024-1-5",
        "2024-01-31T1",
        "2024-02-29",
        "0001-01-01",
        "2024-02-30",
    ],
    "UUID": [*_IDS, *map(str.upper, _IDS[:9]), "00000000-0000-0000-0000-000000000000"],
    "STRING": ["active", "Active ", "closed", 'a,"b"\n\\', "é", "é", "null"],
    "ssn": ["000-00-0000", "900-00-0001", " 900000001", "XXX-XX-0001", *"abcdefgh"],
    "email": ["A@example.com ", "a@example.com", "b@example.com", *"abcdefghijk"],
}
_LOAD_TIMES = [
    utc_datetime(2021, 6),
    utc_datetime(2023, 12, 31, 23),
    utc_datetime(2024),
    utc_datetime(2024, 11, 30, 23),
    utc_datetime(2024, 12),
]

_SPECIAL_CHAR_COLUMN = 'rate "%"\\\t€'
_RENAMES = [
    *[("loan_type", "product"), ("loan_type", "product"), ("loan_amount", "principal")],
    *[
        ("collateral_value", "asset_value"),
        ("collateral_type", "product"),
        ("No.", "loan_id"),
    ],
    *[("email", "contact"), ("address", "contact"), ("last_name", "Contact")],
    *[
        ("ssn", "ingestion_timestamp"),
        ("interest_rate", _SPECIAL_CHAR_COLUMN),
        ("Sum", "balance"),
    ],
    *[
        ("dob", "born"),
        ("dob", "birth_date"),
        ("income", "a"),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
    ],
    *[
        ("before", "dob"),
        ("loan_id", "loan_id"),
        ("", "x"),
        (None, None),
        ("first_name", None),
    ],
]
_TARGETS = {
    "terms": {
        "loan_id": "INT",
        _SPECIAL_CHAR_COLUMN: "DOUBLE",
        "principal": "DECIMAL(4,2)",
        "gap": "DATE",
    },
    "People (all)": {"contact": "STRING", "Contact": "STRING", "borrower_id": "UUID"},
    "paid": {
        "loan_id": "INT",
        "payment_date": "DATE",
        "product": "STRING",
        "credit_score": "INT",
    },
}
_ENTRY = '{"source": "dob", "target": "born"}'
_JSON_LISTS = [
    *[
        f"[{_ENTRY}, {_ENTRY}]",
        '[{"target": "\\u20ac", "source": "", "other": [1]}]',
        " [] ",
    ],
    *[None, "", "null", _ENTRY, f"[{_ENTRY}", f"[{_ENTRY}] x", f"[{_ENTRY}, null]"],
    *[
        f"[[{_ENTRY}]]",
        '[{"source": 1, "target": "b"}]',
        '[{"Source": "a", "target": "b"}]',
    ],
]
_SPECIAL_FILES = {
    "_done": "",
    "_odd name (1).csv": "Origin,a.b,`c`\n1,2,3\n",
    "_odd name (1).z": "origin,a.b,`c`\n4,5,6\n",
    ".csv": "count,value\n",
    "field_mappings.csv": "stray\n1\n",
    "only broken.csv": 'a,b\n"1\n',
    "unclosed.csv": 'a,"b\n',
    "north/Loan Tape.1.csv": "No.,Sum,balance,Extra\n7,1.239,9,x\n07,2,9,x\n8,3,9,x\nx,4,9,x\n",
    "north/loan-tape.2.csv": "loan_type,No.\r\nauto,8\r\nauto,8\r\n",
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every snapshot table, keyed by table name."""
    rng = random.Random(seed)

    def generate_record(table: str) -> list[str | None]:
        return [
            rng.choice(
                3 * _VALUES.get(column, _VALUES[dtype.partition("(")[0]])
                + _PLACEHOLDER_VALUES
            )
            for column, dtype in RAW_TABLES[table].items()
        ]

    tables, files = {}, dict(_SPECIAL_FILES)
    for table, columns in RAW_TABLES.items():
        records = [generate_record(table) for _ in range(28)]
        tables[table] = [
            (*row, rng.choice(_LOAD_TIMES)) for row in records + records[:3] * 2
        ]
        for i, column_slice in enumerate(
            [slice(None), slice(None, None, -1), slice(1, None)]
        ):
            buffer = io.StringIO()
            csv_rows = [list(columns), *(generate_record(table) for _ in range(3))]
            csv.writer(buffer).writerows(row[column_slice] for row in csv_rows)
            files[f"{table}.{i}.csv"] = buffer.getvalue()
        files[f"{table}.copy.txt"] = files[f"{table}.1.csv"]
        files[f"{table}.ragged.csv"] = files[f"{table}.0.csv"] + "7\n"

    payloads = [text and f'{{"mappings": {text}}}' for text in _JSON_LISTS]
    return tables | {
        "bucket_objects": [
            (key, utc_datetime(2025, rng.choice([3, 4])), files[key]) for key in files
        ],
        "mapping_requests": [
            (i, utc_datetime(2025), payload) for i, payload in enumerate(payloads)
        ],
        "field_mappings": [(_IDS[i], *mapping) for i, mapping in enumerate(_RENAMES)],
        "schema_mappings": [
            (None, "terms", text) for text in _JSON_LISTS + _JSON_LISTS[:1]
        ],
        "target_columns": [
            (table, i // 2, column, dtype)
            for table, schema in _TARGETS.items()
            for i, (column, dtype) in enumerate(schema.items(), 2)
        ],
    }


def write_snapshot(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a Parquet snapshot and return its directory. Omitted tables are written empty."""
    arrow_types = {"STRING": "string", "INT": "int32", "BIGINT": "int64"}
    arrow_types["TIMESTAMP"] = pa.timestamp("us", "UTC")
    for table, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema((name, arrow_types[dtype]) for name, dtype in columns)
        rows = [dict(zip(schema.names, row)) for row in tables.get(table, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{table}.parquet"
        )
    return str(directory)
