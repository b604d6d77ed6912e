"""Alerts for the risk team, raised as silver rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_risk_alerts(
    silver: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    min_amount: float = 1000,
) -> DataFrame:
    """Return large transactions by customers with a HIGH risk level.

    Stream-static joins are stateless, and adaptive query execution applies to each micro-batch: it
    broadcasts small dimension tables and otherwise splits skewed customer or branch partitions.
    """
    return (
        silver.filter(F.abs("amount") >= min_amount)
        .join(
            customers.filter(F.col("risk_level") == "HIGH"), "customer_id", "left_semi"
        )
        .join(branches.select("branch_id", "branch_name"), "branch_id", "left")
        .select(
            "transaction_id",
            "run_hour",
            "customer_id",
            "amount",
            "event_time",
            "branch_name",
        )
    )
