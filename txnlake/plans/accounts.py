"""Reports on masked accounts for the risk team."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.masking import mask
from txnlake.functions.money import from_cents, money_sum, to_cents
from txnlake.functions.times import MICROSECOND, day_number, to_ticks
from txnlake.operators.sliced_window import SlicedWindow
from txnlake.operators.timelines import rolling_counts
from txnlake.plans.staging import filter_reportable, get_latest_transactions
from txnlake.schema import CREDIT, DEBIT
from txnlake.sources.scratch import materialize


def _latest_account_transactions(silver: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each transaction, if that version has an account number."""
    latest = get_latest_transactions(silver, "account_number", "event_time", *columns)
    return latest.filter(F.col("account_number").isNotNull())


def account_usage(silver: DataFrame, accounts: DataFrame, salt: str = "") -> DataFrame:
    """Return transaction totals and the non-owner transaction count for each master account.

    The account master is masked like silver, so the join never needs a plaintext account number.
    Both joins use keys that are unique on each side; skewed or widely shared accounts are
    aggregated first.
    """
    by_customer = (
        filter_reportable(silver)
        .groupBy(F.col("account_number").alias("masked_account"), "customer_id")
        .agg(F.count("*").alias("rows"), money_sum("amount").alias("amount"))
    )
    by_account = by_customer.groupBy("masked_account").agg(
        F.sum("rows").alias("total_transactions"),
        money_sum("amount").alias("total_amount"),
        F.sum(F.when(F.col("customer_id").isNotNull(), F.col("rows"))).alias(
            "by_anyone"
        ),
    )
    by_owner = by_customer.select(
        "masked_account",
        F.col("customer_id").alias("owner_id"),
        F.col("rows").alias("by_owner"),
    )
    masked_accounts = accounts.select(
        mask("account_number", salt).alias("masked_account"),
        F.col("customer_id").alias("owner_id"),
    )
    return (
        masked_accounts.join(by_owner, ["masked_account", "owner_id"], "left")
        .join(by_account, "masked_account", "left")
        .fillna(0, ["total_transactions", "total_amount", "by_anyone", "by_owner"])
        .withColumn("by_others", F.col("by_anyone") - F.col("by_owner"))
        .select(
            "masked_account",
            "owner_id",
            "total_transactions",
            "total_amount",
            "by_others",
        )
    )


def daily_positions(silver: DataFrame) -> DataFrame:
    """Return daily credits, debits and cumulative net flow for each account."""

    def sum_cents(transaction_type: str) -> Column:
        return F.sum(
            F.when(
                F.col("transaction_type") == transaction_type, to_cents("amount")
            ).otherwise(0)
        )

    account_window = Window.partitionBy("account_number").orderBy("position_date")
    net_cents = F.sum(F.col("credits") - F.col("debits")).over(account_window)
    return (
        _latest_account_transactions(silver, "amount", "transaction_type")
        .groupBy("account_number", F.to_date("event_time").alias("position_date"))
        .agg(sum_cents(CREDIT).alias("credits"), sum_cents(DEBIT).alias("debits"))
        .select(
            "account_number",
            "position_date",
            from_cents("credits").alias("total_credits"),
            from_cents("debits").alias("total_debits"),
            from_cents(net_cents).alias("running_net"),
        )
    )


def unusual_days(
    silver: DataFrame,
    history_days: int = 14,
    min_active_days: int = 3,
    factor: float = 5,
) -> DataFrame:
    """Find days when an account's volume exceeds ``factor`` times its mean on recent active days."""
    abs_amount = F.abs("amount")
    daily_totals = (
        _latest_account_transactions(silver, "amount")
        .groupBy(F.to_date("event_time").alias("summary_date"), "account_number")
        .agg(
            F.count("*").alias("total_transactions"),
            F.sum(to_cents(abs_amount)).alias("cents"),
            F.max(abs_amount).alias("max_amount"),
        )
    )
    history_window = (
        Window.partitionBy("account_number")
        .orderBy(day_number("summary_date"))
        .rangeBetween(-history_days, -1)
    )
    baseline_aggs = {"baseline_days": F.count("*"), "baseline_cents": F.sum("cents")}
    baseline_days, baseline_cents = map(F.col, baseline_aggs)
    return (
        daily_totals.withColumns(
            {name: agg.over(history_window) for name, agg in baseline_aggs.items()}
        )
        .filter(
            (baseline_days >= min_active_days)
            & (F.col("cents") * baseline_days > baseline_cents * factor)
        )
        .select(
            "summary_date",
            "account_number",
            "total_transactions",
            from_cents("cents").alias("volume"),
            "max_amount",
            "baseline_days",
            (from_cents(baseline_cents) / baseline_days).alias("baseline_volume"),
        )
    )


def velocity_alerts(
    silver: DataFrame, window: timedelta = timedelta(minutes=10), threshold: int = 5
) -> DataFrame:
    """Find days when an account had at least ``threshold`` transactions within one ``window``."""
    highest_then_earliest = F.struct(-F.col("count"), "event_time")
    return (
        rolling_counts(
            _latest_account_transactions(silver), "account_number", "event_time", window
        )
        .filter(F.col("count") >= threshold)
        .groupBy("account_number", F.to_date("event_time").alias("alert_date"))
        .agg(
            F.max("count").alias("peak_transactions"),
            F.min_by("event_time", highest_then_earliest).alias("peak_time"),
        )
    )


def find_duplicate_debits(
    silver: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find debits that repeat an account and amount within ``max_gap`` under a different ID."""
    debit_window = SlicedWindow(
        ["account_number", "amount"], ["event_time", "transaction_id"]
    )
    debits = (
        _latest_account_transactions(silver, "amount", "transaction_type")
        .filter((F.col("transaction_type") == DEBIT) & (F.col("amount") > 0))
        .select(*debit_window.keys, *debit_window.order)
    )
    with_previous = debit_window.annotate(
        debit_window.slice(materialize(debits, "debits")),
        previous={"previous_id": "transaction_id", "previous_time": "event_time"},
    )
    gap_micros = to_ticks("event_time", MICROSECOND) - to_ticks(
        "previous_time", MICROSECOND
    )
    return with_previous.filter(gap_micros <= max_gap // MICROSECOND).select(
        "transaction_id",
        "previous_id",
        "account_number",
        "amount",
        "event_time",
        (gap_micros / 1e6).alias("gap_seconds"),
    )
