"""Star schema fact tables. Full, incremental and streaming builds share these plans."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.columns import count_rows
from txnlake.functions.money import money_sum
from txnlake.functions.times import DAY, HOUR, day_start, from_ticks, to_ticks
from txnlake.plans.staging import filter_reportable
from txnlake.schema import CREDIT, DEBIT, LATE, ROW_COUNT_COLUMN
from txnlake.settings import LatenessThresholds

# Silver columns required to build the fact tables.
FACT_INPUT_COLUMNS = (
    "customer_id",
    "region",
    "amount",
    "transaction_type",
    "event_time",
    "latency_seconds",
    "record_status",
)


def pre_aggregate(silver: DataFrame) -> DataFrame:
    """Pre-aggregate silver by event hour, region, transaction type and record status.

    ``hourly_totals`` and ``executive_kpis`` need no finer grain and accept the result in place of
    silver. Its row count scales with hours and regions, not with transaction volume.
    """
    event_hour = to_ticks("event_time", HOUR).alias("event_time")
    return (
        silver.groupBy(event_hour, "region", "transaction_type", "record_status")
        .agg(F.count("*").alias(ROW_COUNT_COLUMN), money_sum("amount").alias("amount"))
        .withColumn("event_time", from_ticks("event_time", HOUR))
    )


def _volume_aggregates(
    silver: DataFrame, total_col: str, mean_col: str
) -> list[Column]:
    row_count = count_rows(silver)
    total_amount = money_sum("amount")
    return [
        row_count.alias("total_transactions"),
        total_amount.alias(total_col),
        (total_amount / row_count).alias(mean_col),
    ]


def _debit_credit_aggregates() -> list[Column]:
    transaction_type = F.col("transaction_type")
    return [
        money_sum("amount", where=transaction_type == DEBIT).alias("total_debits"),
        money_sum("amount", where=transaction_type == CREDIT).alias("total_credits"),
    ]


def hourly_totals(silver: DataFrame) -> DataFrame:
    """Aggregate volume, amounts and late record counts by event hour for finance reporting."""
    return (
        filter_reportable(silver)
        .groupBy(to_ticks("event_time", HOUR).alias("transaction_hour"))
        .agg(
            *_volume_aggregates(silver, "total_amount", "avg_amount"),
            *_debit_credit_aggregates(),
            count_rows(silver, where=F.col("record_status") == LATE).alias(
                "late_records"
            ),
        )
        .withColumn("transaction_hour", from_ticks("transaction_hour", HOUR))
    )


def daily_customer_totals(
    silver: DataFrame, limits: LatenessThresholds = LatenessThresholds()
) -> DataFrame:
    """Aggregate volume and amounts by day and customer for risk reporting.

    Late records are identified from the stored ``latency_seconds``.
    """
    return (
        filter_reportable(silver)
        .groupBy(day_start("event_time").alias("transaction_date"), "customer_id")
        .agg(
            *_volume_aggregates(silver, "total_amount", "avg_amount"),
            F.max("amount").alias("max_amount"),
            F.count_if(F.col("latency_seconds") > limits.normal_seconds).alias(
                "late_count"
            ),
        )
    )


def executive_kpis(silver: DataFrame) -> DataFrame:
    """Aggregate volume and revenue by day and region for executive reporting."""
    return (
        filter_reportable(silver)
        .groupBy(day_start("event_time").alias("kpi_date"), "region")
        .agg(
            *_volume_aggregates(silver, "total_revenue", "avg_transaction_value"),
            *_debit_credit_aggregates(),
        )
    )


@dataclass(frozen=True)
class FactSpec:
    """Metadata for building and maintaining a fact table. The first key is the period start."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    schema: str
    keys: tuple[str, ...]
    period: timedelta
    folder_grain: str
    total_column: str = "total_amount"
    mean_column: str = "avg_amount"

    @property
    def period_column(self) -> str:
        """The column that holds the start of a row's hour or day."""
        return self.keys[0]

    @property
    def has_folder_per_period(self) -> bool:
        """Whether each period is stored in its own partition folder."""
        return (self.period, self.folder_grain) in ((HOUR, "hour"), (DAY, "day"))

    def period_of(self, time_col: str = "event_time") -> Column:
        """Truncate ``time_col`` to the start of this fact table's period (hour or day)."""
        return from_ticks(to_ticks(time_col, self.period), self.period)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates of this fact table built from disjoint sets of transactions."""

        def merge_measure(name: str, dtype: str) -> Column:
            if name == self.mean_column:
                return F.try_divide(
                    money_sum(self.total_column), F.sum("total_transactions")
                )
            if name == "max_amount":
                return F.max(name)
            return money_sum(name) if dtype == "double" else F.sum(name)

        measures = [
            (name, dtype) for name, dtype in partials_df.dtypes if name not in self.keys
        ]
        return partials_df.groupBy(*self.keys).agg(
            *(merge_measure(name, dtype).alias(name) for name, dtype in measures)
        )


HOURLY = FactSpec(
    name="fct_transactions_hourly",
    build=hourly_totals,
    schema=(
        "transaction_hour timestamp_ntz, total_transactions bigint, total_amount double, "
        "avg_amount double, total_debits double, total_credits double, late_records bigint"
    ),
    keys=("transaction_hour",),
    period=HOUR,
    folder_grain="month",
)
DAILY_CUSTOMERS = FactSpec(
    name="fct_transactions_daily",
    build=daily_customer_totals,
    schema=(
        "transaction_date timestamp_ntz, customer_id bigint, total_transactions bigint, "
        "total_amount double, avg_amount double, max_amount double, late_count bigint"
    ),
    keys=("transaction_date", "customer_id"),
    period=DAY,
    folder_grain="day",
)
EXECUTIVE_KPIS = FactSpec(
    name="fct_executive_kpi_daily",
    build=executive_kpis,
    schema=(
        "kpi_date timestamp_ntz, region string, total_transactions bigint, total_revenue double, "
        "avg_transaction_value double, total_debits double, total_credits double"
    ),
    keys=("kpi_date", "region"),
    period=DAY,
    folder_grain="month",
    total_column="total_revenue",
    mean_column="avg_transaction_value",
)
FACTS = {fact.name: fact for fact in (HOURLY, DAILY_CUSTOMERS, EXECUTIVE_KPIS)}
