"""An extract of the bank's tables: a folder with one ``<table>.parquet`` per table.

A lake root can also be used as an extract. The bronze, silver and dead-letter tables are then read
from the lake's layers, with the master data files stored alongside them.
"""

from pyspark.sql import DataFrame, SparkSession

from txnlake.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from txnlake.sources.filesystem import Folder
from txnlake.sources.lake import Lake, union_layers
from txnlake.sources.landed import parse_landed
from txnlake.sources.table import file_stream

SCHEMAS = {
    "source_files": "file_name string, arrived_at timestamp_ntz, header_line string",
    "source_lines": "line_id bigint, file_name string, raw_line string",
    "bronze_transactions": BRONZE_SCHEMA,
    "bronze_archive": BRONZE_SCHEMA,
    "silver_transactions": SILVER_SCHEMA,
    "dlq_transactions": SILVER_SCHEMA,
    "bank_customers": "customer_id bigint, customer_name string, region string, risk_level string",
    "bank_accounts": "account_number string, customer_id bigint, branch_id bigint",
    "bank_branches": "branch_id bigint, branch_name string, region string, country string",
}

_LAKE_STAGE_READERS = {
    "bronze_transactions": lambda lake: parse_landed(lake.bronze.read()),
    "bronze_archive": lambda lake: parse_landed(lake.bronze.read()),
    "silver_transactions": lambda lake: lake.silver.read(),
    "dlq_transactions": lambda lake: lake.dead_letters.read(),
}


def _table(name: str) -> property:
    return property(lambda extract: extract.read(name), doc=f"The rows of ``{name}``.")


class Extract:
    """Reads the tables of an extract with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._root = Folder(spark, folder)
        self.folder = self._root.path

    files = _table("source_files")
    lines = _table("source_lines")
    bronze = _table("bronze_transactions")
    bronze_archive = _table("bronze_archive")
    silver = _table("silver_transactions")
    dead_letters = _table("dlq_transactions")
    customers = _table("bank_customers")
    accounts = _table("bank_accounts")
    branches = _table("bank_branches")

    @property
    def layers(self) -> DataFrame:
        """The union of silver and dead-letter rows, tagged with a ``layer`` column."""
        return union_layers(self.silver, self.dead_letters)

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``."""
        schema = SCHEMAS[name]
        file_name = f"{name}.parquet"
        if (
            name in _LAKE_STAGE_READERS
            and not self._root.exists(file_name)
            and self._root.exists("silver")
        ):
            return _LAKE_STAGE_READERS[name](Lake(self.spark, self.folder)).select(
                schema.names
            )
        return self.spark.read.schema(schema).parquet(self._root.path_of(file_name))

    def stream(self, name: str, bytes_per_batch: int = 256 << 30) -> DataFrame:
        """Read ``<table>.parquet`` as a file stream with a bounded micro-batch size."""
        file_name = f"{name}.parquet"
        if not self._root.exists(file_name):
            raise FileNotFoundError(self._root.path_of(file_name))
        reader = file_stream(self.spark).schema(SCHEMAS[name])
        # File streams require a folder or a glob; the braces form a glob that can match one file.
        pattern = self._root.path_of(f"{{{file_name}}}")
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
