"""Builders for small test inputs. All names and account numbers are synthetic."""

import hashlib
import os
import time
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlake.schema import BRONZE_SCHEMA, RAW_COLUMNS, SILVER_SCHEMA

# This hour falls in the daylight saving time (DST) gap of the test session's time zone.
T0 = datetime(2024, 3, 10, 2)
HEADER = ",".join(RAW_COLUMNS)


def at(**offset: float) -> datetime:
    return T0 + timedelta(**offset)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def raw(
    transaction_id: int | None, event_time: datetime = T0, delay: float = 60, **values
) -> dict:
    """Build a bronze row received ``delay`` seconds after the event, in its arrival hour's run."""
    received_time = event_time + timedelta(seconds=delay)
    return {
        "transaction_id": transaction_id,
        "customer_id": 1,
        "customer_name": "Ada Example",
        "account_number": "0001-01",
        "branch_id": 7,
        "region": "NORTH",
        "amount": 10.0,
        "transaction_type": "DEBIT",
        "event_time": event_time,
        "received_time": received_time,
        "run_hour": received_time.replace(minute=0, second=0, microsecond=0),
    } | values


def record(
    transaction_id: int, event_time: datetime = T0, delay: int = 60, **values
) -> dict:
    """Build a silver or dead-letter row, deriving its status from ``delay``."""
    status = "NORMAL" if delay <= 1800 else "LATE" if delay <= 7200 else "DEAD_LETTER"
    derived = {"latency_seconds": delay, "record_status": status}
    return raw(transaction_id, event_time, delay, **derived | values)


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(create_arrow_table(row_dicts, schema), schema)


def create_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, rows, BRONZE_SCHEMA)


def create_silver_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, rows, SILVER_SCHEMA)


def csv_line(row: dict) -> str:
    return ",".join("" if row[name] is None else str(row[name]) for name in RAW_COLUMNS)


def write_hourly_file(
    folder: Path, hour: datetime, *lines: dict | str, part: int | None = None
) -> Path:
    """Write an hourly CSV file with a header, or one part file if ``part`` is given."""
    path = folder / f"transactions_{hour:%Y_%m_%d_%H}.csv"
    if part is not None:
        path /= f"part-{part}"
    path.parent.mkdir(parents=True, exist_ok=True)
    csv_lines = [line if isinstance(line, str) else csv_line(line) for line in lines]
    path.write_bytes("".join(f"{text}\n" for text in [HEADER, *csv_lines]).encode())
    return path


def backdate(path: Path, days: int) -> None:
    """Set a file's timestamps to ``days`` ago to simulate a timestamp-preserving move or copy."""
    os.utime(path, (time.time() - days * 86_400,) * 2)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values into a sorted list."""
    return sorted(value for (value,) in df.select(name).collect())


def list_data_files(folder: str) -> set[Path]:
    """Return a table's Parquet data files, to detect whether a job has rewritten them."""
    root = Path(folder)
    return {
        p
        for p in root.rglob("*.parquet")
        if not str(p.relative_to(root)).startswith("_")
    }
