"""Access to the tables under a data lake root."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlake.functions.times import is_between
from txnlake.schema import (
    DEAD_LETTER_LAYER,
    DEAD_LETTER_SCHEMA,
    SILVER_LAYER,
    SILVER_SCHEMA,
)
from txnlake.sources.landed import LANDED_SCHEMA
from txnlake.sources.layouts import BY_RUN_HOUR, Layout
from txnlake.sources.scratch import create_scratch_folder
from txnlake.sources.table import Table

# Silver input to a job. Passing a Table lets the job list only the partitions it needs.
SilverSource = Table | DataFrame


class Lake:
    """Hourly partitioned ``bronze/``, ``silver/`` and ``dlq/`` tables, plus other named tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bronze = self.table("bronze", LANDED_SCHEMA, BY_RUN_HOUR)
        self.silver = self.table("silver", SILVER_SCHEMA, BY_RUN_HOUR)
        self.dead_letters = self.table("dlq", DEAD_LETTER_SCHEMA, BY_RUN_HOUR)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space, deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake").path)

    def path_of(self, name: str) -> str:
        """Return the full path of ``name`` under the lake root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        layout: Layout = Layout(),
        compression: str = "snappy",
    ) -> Table:
        """Return a handle to the table ``name``, which need not exist yet."""
        return Table(self.spark, self.path_of(name), schema, layout, compression)

    def rebuild(self, name: str, df: DataFrame, layout: Layout = Layout()) -> Table:
        """Overwrite the table ``name`` with ``df``."""
        return self.table(name, df.schema, layout).overwrite(df)

    def read_layers(self) -> DataFrame:
        """Read the union of the silver and dead-letter tables, tagged with a ``layer`` column."""
        return union_layers(self.silver.read(), self.dead_letters.read())


def read_runs(
    silver: SilverSource, start: datetime = datetime.min, end: datetime = datetime.max
) -> DataFrame:
    """Read rows with ``run_hour`` from ``start`` up to ``end``, defaulting to all runs."""
    is_table = isinstance(silver, Table)
    if (start, end) == (datetime.min, datetime.max):
        return silver.read() if is_table else silver
    if is_table:
        return silver.read_between(start, end)
    return silver.filter(is_between("run_hour", start, end))


def union_layers(silver_df: DataFrame, dlq_df: DataFrame) -> DataFrame:
    """Union silver and dead-letter rows, tagging each with its source ``layer``."""
    tagged_dlq_df = dlq_df.select(
        *silver_df.columns, F.lit(DEAD_LETTER_LAYER).alias("layer")
    )
    return silver_df.withColumn("layer", F.lit(SILVER_LAYER)).unionByName(tagged_dlq_df)
