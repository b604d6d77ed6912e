"""Explicit schemas and constants for the transaction feed. Schemas are never inferred."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The ten fields of a feed record, in file order.
RAW_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("account_number", StringType()),
        StructField("branch_id", LongType()),
        StructField("region", StringType()),
        StructField("amount", DoubleType()),
        StructField("transaction_type", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("received_time", TimestampNTZType()),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)

_RUN_HOUR_FIELD = StructField("run_hour", TimestampNTZType())
_LATENESS_FIELDS = [
    StructField("latency_seconds", LongType()),
    StructField("record_status", StringType()),
]

BRONZE_SCHEMA = StructType([*RAW_SCHEMA, _RUN_HOUR_FIELD])
SILVER_SCHEMA = StructType([*RAW_SCHEMA, *_LATENESS_FIELDS, _RUN_HOUR_FIELD])
DEAD_LETTER_SCHEMA = StructType(
    [*SILVER_SCHEMA, StructField("reject_reason", StringType())]
)
MERGED_SCHEMA = StructType([*SILVER_SCHEMA, StructField("action", StringType())])

# Columns that the feed declares NOT NULL.
REQUIRED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "branch_id",
    "amount",
    "event_time",
    "received_time",
)
# Columns that default to UNKNOWN when missing, and columns that contain PII.
DEFAULTED_COLUMNS = ("customer_name", "region", "transaction_type")
PII_COLUMNS = ("customer_name", "account_number")

# Values of record_status and transaction_type.
NORMAL, LATE, DEAD_LETTER = RECORD_STATUSES = ("NORMAL", "LATE", "DEAD_LETTER")
DEBIT, CREDIT, UNKNOWN = TRANSACTION_TYPES = ("DEBIT", "CREDIT", "UNKNOWN")

# Column holding the number of source rows in a partial aggregate.
ROW_COUNT_COLUMN = "_rows"

# Names of the two cleaned layers, as shown in reports.
SILVER_LAYER, DEAD_LETTER_LAYER = "silver", "dlq"
