"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txnlens.functions.parsing import NULL_STRINGS
from txnlens.schemas import RAW_SCHEMA, VERDICT_SCHEMA, ColumnTypes

HOT_CLIENT_ID = 7
DUPLICATED_ID = 500

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_CSV_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
_MISSING_VALUES = [None, *NULL_STRINGS]

EDGE_CASE_AMOUNTS = [
    *[
        "$1,130.00",
        "$-5.00",
        "-$5.00",
        "$ 7",
        " 5. ",
        ".5",
        "+1e2",
        "1,2$3",
        "-0.00",
        "0.001234",
    ],
    *[
        "(3.00)",
        "9.10D",
        "12 USD",
        "$",
        "Infinity",
        "1e999",
        "0x10",
        "5\n",
        "\t5",
        "٣",
        "1_0",
        " ",
    ],
]
EDGE_CASE_TIMESTAMPS = [
    *[
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "2023-12-25 00:00:00",
        "2024-12-31 12:00:00",
    ],
    *[
        "2024-07-01 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
    ],
    *[
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "0000-01-01 00:00:00",
    ],
    *[
        "2024-01-01T10:00:00",
        "2024-1-1 10:00:00",
        "2024-01-01 10:00:00\n",
        "2024-01-01",
        "soon",
    ],
]
EDGE_CASE_STRINGS = [
    *[" ", " padded ", "na", "NULL", "#1"],
    *["a,b", '"', '""', 'say "hi"', '"quoted"', "back\\", '\\"'],
    *[
        "two\nlines",
        "dos\r\nlines",
        "bare\rreturn",
        "\n",
        "end\r",
        "\ttab",
        "nul\0byte",
        "\\N",
    ],
    *[
        "Z\u00fcrich",
        "Zu\u0308rich",
        "東京",
        "\U0001f600",
        "\uff5e",
        "\ufeffmark",
        "line\u2028break",
    ],
    "long, " * 4000,
]

_HEADER = ",".join(RAW_SCHEMA)
_RECORD = "1,2024-01-01 10:00:00,2,3,$4.00,5,chip,Town,memo,2024-01-01 11:00:00,0"
CSV_FILES = {
    "plain.csv": [
        *[
            _HEADER,
            _RECORD,
            _RECORD,
            "",
            _HEADER,
            "12.0,x",
            "12.00",
            "+7,,-8.0,NA",
            " 9",
            " ",
            ",",
        ],
        *[
            _RECORD + ",",
            '1,"open',
            '1,in"side',
            '1,"a"b',
            '1,"a""b","",""""',
            '"N/A","x,y"',
        ],
        *[
            "9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808.0",
            "007",
            "1e3",
        ],
        '2,"' + 'long "" , ' * 5000 + '"',
    ],
    "shuffled.csv": [
        'memo,"id_x",id_x,till, amount',
        *["a,1,junk,2,3.5", "b, 2 ,3,1e3,", "c,3,4, 5 ,NaN"],
    ],
    "broken_header.csv": ['id_x,"date', "1", '"', ""],
    "empty_header.csv": ["", "1", "1,2"],
    "only_header.csv": ["amount,date"],
}


def to_arrow_table(
    rows: list[dict], column_types: ColumnTypes = RAW_SCHEMA
) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 5, 1) + timedelta(hours=13 * rng.randrange(220))


def _make_transaction(rng: random.Random, id_x: int) -> dict:
    def maybe_edge_case(default: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    return {
        "id_x": id_x,
        "date": maybe_edge_case(
            str(_random_timestamp(rng)), EDGE_CASE_TIMESTAMPS + _MISSING_VALUES
        ),
        "client_id_x": maybe_edge_case(
            rng.choice([HOT_CLIENT_ID, rng.randrange(8, 30)]), [None, 0, -3, 2**40]
        ),
        "merchant_id": maybe_edge_case(
            rng.choice([9, rng.randrange(10, 120)]), [None, 0, 2**41]
        ),
        "amount": maybe_edge_case(
            f"${rng.lognormvariate(3, 1.5):,.2f}", EDGE_CASE_AMOUNTS + _MISSING_VALUES
        ),
        "mcc": rng.choice([None, 1111, 2222, 3333, 9999]),
        "channel": maybe_edge_case(
            rng.choice(["chip", "tap"]), ["Chip", "chip ", *_MISSING_VALUES]
        ),
        "merchant_city": rng.choice(EDGE_CASE_STRINGS + _MISSING_VALUES),
        "memo": rng.choice(EDGE_CASE_STRINGS + _MISSING_VALUES),
        "timestamp": maybe_edge_case(
            str(_random_timestamp(rng)), EDGE_CASE_TIMESTAMPS + _MISSING_VALUES
        ),
        "target": maybe_edge_case(int(rng.random() < 0.2), [None, 2, -1]),
    }


def make_transactions() -> list[dict]:
    """Generate 600 shuffled rows, skewed towards one client, with 150 copies of one transaction."""
    rng = random.Random(1)
    rows = [_make_transaction(rng, id_x) for id_x in range(-5, 425)]
    duplicated_row = _make_transaction(rng, DUPLICATED_ID) | {
        "date": "2024-07-04 09:00:00",
        "timestamp": "2024-07-04 10:00:00",
        "client_id_x": HOT_CLIENT_ID,
        "amount": "$19.99",
        "target": 0,
    }
    large_amount_row = duplicated_row | {
        "id_x": DUPLICATED_ID + 1,
        "amount": "$9,999.99",
        "client_id_x": None,
    }
    rows += rng.sample(rows, 17) + [duplicated_row] * 150 + [large_amount_row] * 3
    rng.shuffle(rows)
    return rows


def make_amendments() -> list[dict]:
    """Generate amendments with tied timestamps, new ids, exact duplicates and one hot key."""
    rng = random.Random(2)
    rows = [
        {"amendment_id": 10 * i, "amended_at": datetime(2025, 1, rng.randint(1, 4))}
        | _make_transaction(
            rng, rng.choice([3, rng.randrange(350, 520), rng.randrange(350, 520)])
        )
        for i in range(240)
    ]
    return rows + rng.sample(rows, 20)


def verdicts() -> list[dict]:
    """Generate verdicts with duplicates, ties, conflicts, null times and 90-day boundary cases."""
    rng = random.Random(3)
    verdict_values = ["Yes", "No", " yes ", "NO", "yes\n", "yeſ", "maybe", "", None]
    rows = [
        {
            "transaction_id": rng.choice(
                [DUPLICATED_ID, rng.randrange(300, 450), rng.randrange(300, 450)]
            ),
            "verdict": rng.choice(verdict_values),
            "reported_at": rng.choice(
                [None, datetime(2024, 9, 1), _random_timestamp(rng)]
            ),
        }
        for _ in range(600)
    ]
    paid_at = datetime(2024, 7, 4, 9)
    one_second = timedelta(seconds=1)
    boundaries = [
        paid_at - one_second,
        paid_at,
        paid_at + timedelta(days=90),
        paid_at + timedelta(days=90) + one_second,
    ]
    return rows + [
        {"transaction_id": DUPLICATED_ID, "verdict": "no", "reported_at": t}
        for t in boundaries
    ]


def make_tables() -> dict[str, pa.Table]:
    """Build all five edge-case tables, keyed by table name."""
    lines = [
        {"file_name": name, "line_no": 3 * i - 4, "line_text": text}
        for name, file_lines in CSV_FILES.items()
        for i, text in enumerate(file_lines)
    ]
    random.Random(4).shuffle(lines)
    mcc_descriptions = {1111: "Fuel", 2222: "Fuel", 3333: None, 4444: "Unused"}
    return {
        "merged_transactions": to_arrow_table(make_transactions()),
        "amendments": to_arrow_table(
            make_amendments(),
            {"amendment_id": "bigint", "amended_at": "timestamp_ntz", **RAW_SCHEMA},
        ),
        "fraud_verdicts": to_arrow_table(verdicts(), VERDICT_SCHEMA),
        "csv_lines": to_arrow_table(
            [line | {"line_id": i} for i, line in enumerate(lines)], _CSV_LINES_SCHEMA
        ),
        "merchant_categories": to_arrow_table(
            [
                {"mcc": mcc, "description": description}
                for mcc, description in mcc_descriptions.items()
            ],
            {"mcc": "bigint", "description": "string"},
        ),
    }


def write_tables(output_dir: Path, tables: dict[str, pa.Table], files: int = 3) -> str:
    """Write each table as a directory of Parquet part files."""
    for name, table in tables.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        rows_per_file = max(-(-len(table) // files), 1)
        for start in range(0, max(len(table), 1), rows_per_file):
            pq.write_table(
                table.slice(start, rows_per_file), table_dir / f"{start}.parquet"
            )
    return str(output_dir)
