"""Star schema dimension tables and dimension lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.times import timestamp
from txnlake.operators.joins import lookup_join
from txnlake.operators.latest import get_max_row_per_key
from txnlake.operators.sliced_window import SlicedWindow
from txnlake.plans.staging import stg_branches, stg_customers
from txnlake.settings import Calendar
from txnlake.sources.scratch import materialize

# English day names, indexed by day_of_week.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

DIMENSION_SCHEMAS = {
    "dim_customers": (
        "customer_id bigint, customer_name string, region string, updated_at timestamp_ntz"
    ),
    "dim_branches": "branch_id bigint, region string, updated_at timestamp_ntz",
    "dim_date": (
        "date_day date, year int, month int, day int, day_of_week int, week_of_year int, "
        "quarter int, day_name string, is_weekend boolean"
    ),
}
# Current-state dimensions: one row per id, enriched with master data attributes.
CURRENT_DIMENSION_SCHEMAS = DIMENSION_SCHEMAS | {
    "dim_customers": (
        "customer_id bigint, customer_name string, region string, risk_level string, "
        "last_received_time timestamp_ntz"
    ),
    "dim_branches": "branch_id bigint, branch_name string, region string, country string",
}


def dim_date(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """Build the date dimension, one row per day. Sunday is day 0; week numbers follow ISO 8601."""
    day = F.date_add(F.lit(calendar.first_day), F.col("id").cast("int"))
    day_of_week = F.dayofweek(day) - 1
    return spark.range(calendar.days, numPartitions=1).select(
        day.alias("date_day"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.day(day).alias("day"),
        day_of_week.alias("day_of_week"),
        F.weekofyear(day).alias("week_of_year"),
        F.quarter(day).alias("quarter"),
        F.lit(list(DAY_NAMES))[day_of_week].alias("day_name"),
        day_of_week.isin(0, 6).alias("is_weekend"),
    )


def dim_customers(silver: DataFrame, built_at: datetime) -> DataFrame:
    """Return distinct (customer id, masked name, region) rows with the build timestamp."""
    return stg_customers(silver).withColumn("updated_at", timestamp(built_at))


def dim_branches(silver: DataFrame, built_at: datetime) -> DataFrame:
    """Return distinct (branch id, region) rows with the build timestamp."""
    return stg_branches(silver).withColumn("updated_at", timestamp(built_at))


def _get_latest_attributes(silver: DataFrame, key: str, *attributes: str) -> DataFrame:
    order_cols = ["received_time", "run_hour", "transaction_id"]
    keyed_df = silver.filter(F.col(key).isNotNull()).select(
        key, *order_cols, *attributes
    )
    return get_max_row_per_key(keyed_df, [key], order_cols)


def current_customers(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's last received name and region, plus the master data risk level."""
    return (
        _get_latest_attributes(silver, "customer_id", "customer_name", "region")
        .join(customers.select("customer_id", "risk_level"), "customer_id", "left")
        .withColumnRenamed("received_time", "last_received_time")
        .select(
            "customer_id", "customer_name", "region", "risk_level", "last_received_time"
        )
    )


def current_branches(silver: DataFrame, branches: DataFrame) -> DataFrame:
    """Return each branch's last received region, plus the master data name and country."""
    return (
        _get_latest_attributes(silver, "branch_id", "region")
        .join(
            branches.select("branch_id", "branch_name", "country"), "branch_id", "left"
        )
        .select("branch_id", "branch_name", "region", "country")
    )


def customer_history(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's name and region."""
    customer_window = SlicedWindow(
        ["customer_id"], ["event_time", "run_hour", "transaction_id"]
    )
    sliced_df = customer_window.slice(
        silver.filter(F.col("customer_id").isNotNull()).select(
            *customer_window.keys,
            *customer_window.order,
            F.struct("customer_name", "region").alias("state")
        )
    )
    lagged_df = customer_window.annotate(sliced_df, previous={"state_before": "state"})
    changes_df = lagged_df.filter(~F.col("state").eqNullSafe(F.col("state_before")))
    versions_df = customer_window.annotate(
        materialize(changes_df.drop("state_before"), "changes"),
        position="version_no",
        following={"valid_to": "event_time"},
    )
    return versions_df.select(
        "customer_id",
        "version_no",
        "state.*",
        F.col("event_time").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def join_calendar(
    df: DataFrame, time_col: str, how: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Join the date dimension on the date of ``time_col``, broadcasting it as its size is fixed."""
    dates_df = F.broadcast(dim_date(df.sparkSession, calendar))
    return df.join(dates_df, F.to_date(time_col) == F.col("date_day"), how)


def enrich(silver: DataFrame, branches: DataFrame, customers: DataFrame) -> DataFrame:
    """Add branch, customer and date attributes to each transaction, or nulls if unmatched."""
    base_cols = ["transaction_id", "run_hour", "customer_id", "branch_id", "amount"]
    customer_lookup_df = customers.select(
        "customer_id", F.col("region").alias("home_region"), "risk_level"
    )
    df = lookup_join(
        silver.select(*base_cols, "event_time"), customer_lookup_df, ["customer_id"]
    )
    df = lookup_join(
        df, branches.select("branch_id", "branch_name", "country"), ["branch_id"]
    )
    return join_calendar(df, "event_time", "left").select(
        *base_cols,
        "branch_name",
        "country",
        "home_region",
        "risk_level",
        "day_name",
        "is_weekend"
    )
