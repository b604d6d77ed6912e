"""Staging views over silver, used by the gold models and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.latest import get_max_row_per_key
from txnlake.schema import LATE, NORMAL, SILVER_SCHEMA


def stg_transactions(silver: DataFrame) -> DataFrame:
    """Select the twelve silver columns, plus ``run_hour`` for partition pruning."""
    return silver.select(SILVER_SCHEMA.names)


def stg_customers(silver: DataFrame) -> DataFrame:
    """Return distinct combinations of customer ID, masked name and region. IDs may repeat."""
    return silver.select("customer_id", "customer_name", "region").distinct()


def stg_branches(silver: DataFrame) -> DataFrame:
    """Return distinct combinations of branch ID and region. IDs may repeat."""
    return silver.select("branch_id", "region").distinct()


def staging_views(silver: DataFrame) -> dict[str, DataFrame]:
    """Return the three staging views, keyed by name."""
    return {
        "stg_transactions": stg_transactions(silver),
        "stg_customers": stg_customers(silver),
        "stg_branches": stg_branches(silver),
    }


def filter_reportable(silver: DataFrame) -> DataFrame:
    """Keep the normal and late rows, which count towards facts and KPIs."""
    return silver.filter(F.col("record_status").isin(NORMAL, LATE))


def get_latest_transactions(
    records: DataFrame, *columns: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate transactions across runs, keeping the latest by received time, then run hour.

    Pass ``columns`` to drop all other columns before the shuffle. ``transaction_id``,
    ``received_time`` and ``run_hour`` are always retained.
    """
    order_columns = ["received_time", "run_hour"]
    if columns:
        records = records.select(
            *dict.fromkeys(["transaction_id", *order_columns, *columns])
        )
    return get_max_row_per_key(records, ["transaction_id"], order_columns, count_as)
