"""A small extract of edge cases. All data, including the corrupt lines, is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary values occur frequently.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import HEADER, create_arrow_table, csv_line, raw, record, sha256
from txnlake.schema import BRONZE_SCHEMA, SILVER_SCHEMA

_SILVER_TIMESTAMPS = [
    datetime(2024, 1, 31, 17, 55),
    datetime(2024, 1, 31, 23, 55),
    datetime(2024, 2, 2, 5, 55),
    datetime(2024, 2, 7, 11, 55),
    datetime(2024, 2, 14, 11, 55),
    datetime(2024, 2, 21, 11, 55),
    datetime(2024, 2, 22, 23, 55),
    datetime(2024, 2, 23, 23, 55),
    datetime(2024, 3, 10, 2, 30),
]
_BRONZE_TIMESTAMPS = [
    datetime(2024, 2, 28, 23, 55),
    datetime(2024, 3, 1, 23, 55),
    datetime(2024, 3, 10, 2, 30),
]
_OFFSETS = [0, 0, 0.9, 60, 60.000001, 300, 360, 599.999999, 600, 900]
_DELAYS = [-90, 0, 5, 5, 5, 1800, 1800.2, 1801, 7200, 7200.2, 7201, 14400]
_AMOUNTS = [
    10.0,
    10.0,
    10.0,
    -10.0,
    0.0,
    -0.0,
    0.07,
    19.99,
    1000.0,
    -1000.0,
    0.123456,
    98765.43,
]
_NAMES = ["Ada", "ada", " Ada ", "Zoë", "Zoë", "～", "\U0001f600", " ", "x" * 5000]
_REGIONS = ["NORTH", "NORTH", "NORTH", "north", "NORTH ", "ÎLES", "UNKNOWN"]
_TYPES = ["DEBIT", "DEBIT", "DEBIT", "CREDIT", "debit", "FEE", "UNKNOWN"]
_ACCOUNTS = ["0001", "0001", "0001", "0002", "0003 ", "9999"]

_TIMES = "2024-03-04 09:00:00,2024-03-04T09:00:05.123456"
_CORRUPT_LINES = [
    "",
    "   ",
    HEADER,
    "*** END ***",
    ",,,,,,,,,",
    "," * 30_000,
    "#7,1",
    f'50,1,"Example, ""Ada""",0001,7,NORTH,1.50,"DEBIT",{_TIMES}',
    f'51,1,"","",7,"",.5,"",{_TIMES}',
    f"52,1,Example, Ada,0001,7,NORTH,1.50,DEBIT,{_TIMES}",
    f"53,1,back\\slash,0001,7,NORTH,1.50,DEBIT,{_TIMES},",
    f'54,n/a,Ada,0001,B7,NORTH,"1,50",DEBIT,{_TIMES}',
    f"55,1.0,Ada,0001,7,NORTH,$1.50,DEBIT,{_TIMES}",
    f"56,1,Ada,0001,7,NORTH,12f,DEBIT,{_TIMES}",
    f"57,1,Ada,0001,7,NORTH,Infinity,DEBIT,{_TIMES}",
    f"62,1,Ada,0001,7,NORTH,1e20,DEBIT,{_TIMES}",
    f"9223372036854775807,-1,Ada,0001,7,NORTH,-3,DEBIT,{_TIMES}",
    f"9223372036854775808,1,Ada,0001,7,NORTH,NaN,DEBIT,{_TIMES}",
    "58,1,Ada,0001,7,NORTH,1.50,DEBIT,04/03/2024 09:00,0000-00-00 00:00:00",
    "59,1,Ada,0001,7,NORTH,1.50,DEBIT,2024-02-30 09:00:00,2024",
    "60,1,Ada,0001,7,NORTH,1.50,DEBIT,2024-03-04 24:00:00,2024-03-04 09:60:00",
    "61,1,Ada,0001,7,NORTH,1.50,DEBIT,2024-03-04 09:00:00",
]
_HEADERS = {
    "transactions_2024_03_04_09.csv": HEADER,
    "transactions_2024_03_04_10.csv": HEADER.upper().replace(",", " , "),
    "transactions_2024_03_04_11.csv": None,
    "transactions_2024_03_04_12.csv": ",".join(reversed(HEADER.split(","))),
    "transactions_2024_03_10_02.csv": "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER + ",",
    "transactions_2024_03_10_03.csv": "",
    "transactions_2024_02_30_00.csv": HEADER,
    "transactions_2024_03_04_24.csv": HEADER.replace(",", ";"),
    "Transactions_2024_03_04_13.CSV": HEADER,
    "transactions_2024_03_04_14.csv.tmp": "",
    "../transactions_2024_03_04_15.csv": HEADER,
}


def _generate_raw_rows(
    rng: random.Random, count: int, base_times: list[datetime], ids: int
) -> list[dict]:
    return [
        raw(
            rng.choice([2**40, rng.randrange(ids), rng.randrange(ids)]),
            rng.choice(base_times) + timedelta(seconds=rng.choice(_OFFSETS)),
            rng.choice(_DELAYS),
            customer_id=rng.choice([None, 1, 1, 1, 2, rng.randrange(3, 40)]),
            customer_name=rng.choice(_NAMES),
            account_number=rng.choice([None, *_ACCOUNTS]),
            branch_id=rng.choice([None, 7, 7, 8, 404]),
            region=rng.choice(_REGIONS),
            amount=rng.choice(_AMOUNTS),
            transaction_type=rng.choice(_TYPES),
        )
        for _ in range(count)
    ]


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = _generate_raw_rows(rng, 900, _BRONZE_TIMESTAMPS, ids=40)
    for row in rows[::3]:
        row[rng.choice(BRONZE_SCHEMA.names[:-1])] = None
    for row in rows[::40]:
        row["amount"] = float("nan")
    same_run = {"run_hour": datetime(2024, 3, 1, 12)}
    name_tiebreak_rows = [
        raw(77, customer_name=name, **same_run) for name in [None, *_NAMES]
    ]
    pre_epoch_row = raw(
        78, datetime(1969, 12, 31, 23, 59, 59, 500_000), 1800.5, **same_run
    )
    incomplete_row = raw(79, amount=None, run_hour=datetime(2024, 2, 29, 12))
    return [*rows, *rows[:30], *name_tiebreak_rows, pre_epoch_row, incomplete_row]


def _generate_stored_rows(
    rng: random.Random, count: int, statuses: list[str]
) -> list[dict]:
    rows_by_key = {}
    for row in _generate_raw_rows(rng, count, _SILVER_TIMESTAMPS, ids=900):
        row["run_hour"] += timedelta(hours=rng.choice([0] * 9 + [48]))
        row["latency_seconds"] = int(
            (row["received_time"] - row["event_time"]).total_seconds()
        )
        row["record_status"] = rng.choice(statuses)
        for column in ("customer_name", "account_number"):
            if row[column] and rng.random() < 0.97:
                row[column] = sha256(row[column]) + rng.choice([""] * 50 + ["\n"])
        rows_by_key[row["transaction_id"], row["run_hour"]] = row
    return list(rows_by_key.values())


def _silver(rng: random.Random) -> list[dict]:
    rows = _generate_stored_rows(
        rng, 1500, ["NORMAL"] * 6 + ["LATE", "LATE", "DEAD_LETTER", "late"]
    )
    customer_chain = rng.sample(range(100, 200), 24)
    for i, pair in enumerate(zip(customer_chain, customer_chain[1:])):
        for j, customer_id in enumerate(pair):
            overrides = {
                "customer_id": customer_id,
                "account_number": sha256(f"shared-{i}"),
            }
            rows.append(record(2000 + 2 * i + j, _SILVER_TIMESTAMPS[3], **overrides))
    rows.append(record(3000, datetime(2026, 2, 1), run_hour=datetime(2024, 2, 14, 12)))
    rows.append(record(3001, datetime(1970, 1, 1), run_hour=datetime(2024, 2, 24)))
    rows[-2]["received_time"] = datetime(2024, 2, 14, 12, 30)
    return rows


def _generate_source_bronze_rows(silver_rows: list[dict]) -> list[dict]:
    """Return bronze rows for most silver runs, plus a run that was never loaded."""
    unloaded_row = raw(4000, datetime(2024, 2, 10, 8))
    incomplete_row = raw(4001, amount=None, run_hour=datetime(2024, 2, 2, 5))
    return [
        *(row for row in silver_rows if row["run_hour"].day != 2),
        unloaded_row,
        incomplete_row,
    ]


def _generate_archive(rng: random.Random) -> tuple[list[dict], list[dict]]:
    headers = _HEADERS | {"transactions_2024_03_04_16.csv": HEADER}
    files = [
        {
            "file_name": name,
            "arrived_at": datetime(2024, 12 - i, 1),
            "header_line": header,
        }
        for i, (name, header) in enumerate(headers.items())
    ]
    raw_lines = [
        (name, text)
        for name in [*_HEADERS, "transactions_2024_03_04_17.csv"]
        for text in [
            *_CORRUPT_LINES,
            *map(csv_line, _generate_raw_rows(rng, 40, _BRONZE_TIMESTAMPS[:1], 15)),
        ]
    ]
    line_ids = rng.sample(range(-1000, 100_000), len(raw_lines))
    lines = [
        {"line_id": line_id, "file_name": name, "raw_line": text}
        for line_id, (name, text) in zip(line_ids, raw_lines)
    ]
    return files, lines


def write_edge_case_extract(output_dir: Path, *, empty: bool = False) -> None:
    """Write all nine tables as Parquet. If ``empty`` is set, write them with no rows."""
    rng = random.Random(11)
    files, lines = _generate_archive(rng)
    risk_levels = ["HIGH", "high", "LOW", "LOW", "MEDIUM", None, None, None, None, None]
    customers = [
        {"customer_id": n, "customer_name": "Ada", "region": "WEST"}
        | {"risk_level": risk_levels[(n - 2) % 10]}
        for n in [*range(1, 30), *range(100, 190)]
    ]
    accounts = [
        {"account_number": number, "customer_id": customer_id, "branch_id": 7}
        for number, customer_id in [
            ("0001", 1),
            ("0002", 500),
            ("0003 ", 2),
            ("0003", 2),
        ]
    ]
    branches = [
        {
            "branch_id": 7,
            "branch_name": "Harbour",
            "region": "NORTH",
            "country": "UNKNOWN",
        },
        {"branch_id": 8, "branch_name": None, "region": None, "country": None},
        {"branch_id": 9, "branch_name": "Harbour", "region": "WEST", "country": "XA"},
    ]
    dlq_statuses = ["DEAD_LETTER"] * 9 + ["LATE"]
    tables = {
        "bronze_transactions": create_arrow_table(
            _generate_bronze_rows(rng), BRONZE_SCHEMA
        ),
        "silver_transactions": create_arrow_table(_silver(rng), SILVER_SCHEMA),
        "dlq_transactions": create_arrow_table(
            _generate_stored_rows(rng, 300, dlq_statuses), SILVER_SCHEMA
        ),
        "source_files": pa.Table.from_pylist(files),
        "source_lines": pa.Table.from_pylist(lines),
        "bank_customers": pa.Table.from_pylist(customers),
        "bank_accounts": pa.Table.from_pylist(accounts),
        "bank_branches": pa.Table.from_pylist(branches),
    }
    source_rows = _generate_source_bronze_rows(
        tables["silver_transactions"].to_pylist()
    )
    tables["bronze_archive"] = create_arrow_table(source_rows, BRONZE_SCHEMA)
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
