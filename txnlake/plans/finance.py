"""Reports for finance and the executive dashboard.

Each report aggregates first, so its windows and joins run over daily or hourly aggregates rather
than individual transactions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.columns import fraction_where
from txnlake.functions.money import from_cents, money_sum, safe_divide, to_cents
from txnlake.functions.times import (
    DAY,
    HOUR,
    day_number,
    day_start,
    explode_hours,
    hour_start,
)
from txnlake.operators.joins import lookup_join
from txnlake.plans.dimensions import dim_date, join_calendar
from txnlake.plans.staging import filter_reportable
from txnlake.schema import UNKNOWN
from txnlake.settings import DAILY_REPORTS_DUE


def _kpi_date() -> Column:
    return day_start("event_time").alias("kpi_date")


def _count_and_cents_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_transactions"),
        F.sum(to_cents("amount")).alias("cents"),
    ]


def weekday_volume(hourly_fact: DataFrame) -> DataFrame:
    """Aggregate the hourly fact by day of week, excluding hours outside the date dimension."""
    return (
        join_calendar(hourly_fact, "transaction_hour", "inner")
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(
            F.count_distinct("date_day").alias("active_days"),
            F.sum("total_transactions").alias("total_transactions"),
            money_sum("total_amount").alias("total_amount"),
            F.sum("late_records").alias("late_records"),
        )
        .withColumn("avg_daily_amount", F.col("total_amount") / F.col("active_days"))
    )


def calendar_volume(hourly_fact: DataFrame) -> DataFrame:
    """Aggregate the hourly fact for every day in the date dimension, zero-filling inactive days."""
    daily_df = hourly_fact.groupBy(F.to_date("transaction_hour").alias("date_day")).agg(
        F.count("*").alias("active_hours"),
        F.sum("total_transactions").alias("total_transactions"),
        money_sum("total_amount").alias("total_amount"),
    )
    return (
        dim_date(hourly_fact.sparkSession).join(daily_df, "date_day", "left").fillna(0)
    )


def intraday_running(silver: DataFrame) -> DataFrame:
    """Compute hourly and intraday running totals for all 24 hours of each region's active days."""
    hourly_df = (
        filter_reportable(silver)
        .groupBy(hour_start("event_time").alias("transaction_hour"), "region")
        .agg(*_count_and_cents_aggregates())
    )
    active_days_df = hourly_df.select(
        day_start("transaction_hour").alias("day"), "region"
    ).distinct()
    hour_spine_df = active_days_df.withColumn(
        "transaction_hour", explode_hours("day", F.col("day") + 23 * HOUR)
    )
    intraday_window = Window.partitionBy("day", "region").orderBy("transaction_hour")
    return (
        hour_spine_df.join(hourly_df, ["transaction_hour", "region"], "left")
        .fillna(0, ["total_transactions", "cents"])
        .select(
            "transaction_hour",
            "region",
            "total_transactions",
            from_cents("cents").alias("total_amount"),
            F.sum("total_transactions")
            .over(intraday_window)
            .alias("running_transactions"),
            from_cents(F.sum("cents").over(intraday_window)).alias("running_amount"),
        )
    )


def week_over_week(silver: DataFrame) -> DataFrame:
    """Compute daily revenue, trailing seven-day revenue and week-over-week change per region."""
    daily_df = (
        filter_reportable(silver)
        .groupBy(_kpi_date(), "region")
        .agg(*_count_and_cents_aggregates())
    )
    region_window = Window.partitionBy("region").orderBy(day_number("kpi_date"))
    prior_cents = F.sum("cents").over(region_window.rangeBetween(-7, -7))
    return daily_df.select(
        "kpi_date",
        "region",
        from_cents("cents").alias("total_revenue"),
        from_cents(F.sum("cents").over(region_window.rangeBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        from_cents(prior_cents).alias("prior_revenue"),
        safe_divide(F.col("cents") - prior_cents, F.abs(prior_cents)).alias(
            "change_ratio"
        ),
    )


def drilldown(silver: DataFrame) -> DataFrame:
    """Roll up totals and exact active customer counts by month, region and branch.

    Levels range from 0 (grand total) to 3 (branch). The rollup replicates its input once per level,
    so the input is pre-aggregated by customer and branch.
    """
    rollup_cols = ["kpi_month", "region", "branch_id"]
    level = sum(1 - F.grouping(name) for name in rollup_cols)
    return (
        filter_reportable(silver)
        .withColumn("kpi_month", F.trunc(F.to_date("event_time"), "month"))
        .groupBy(*rollup_cols, "customer_id")
        .agg(F.count("*").alias("rows"), money_sum("amount").alias("amount"))
        .rollup(*rollup_cols)
        .agg(
            level.alias("level"),
            F.sum("rows").alias("total_transactions"),
            money_sum("amount").alias("total_revenue"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
        .select(
            "level",
            *rollup_cols,
            "total_transactions",
            "total_revenue",
            "active_customers",
        )
    )


def volume_by_risk_level(
    silver: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Aggregate daily volume by branch country and customer risk level (UNKNOWN if unmatched)."""
    customer_branch_totals_df = (
        filter_reportable(silver)
        .groupBy(_kpi_date(), "customer_id", "branch_id")
        .agg(
            F.count("*").alias("rows"),
            money_sum("amount").alias("amount"),
            F.max("amount").alias("max_amount"),
        )
    )
    # Each customer now has one row per day and branch, but the branch join key can still be skewed.
    return (
        lookup_join(
            customer_branch_totals_df,
            branches.select("branch_id", "country"),
            ["branch_id"],
        )
        .join(customers.select("customer_id", "risk_level"), "customer_id", "left")
        .fillna(UNKNOWN, ["country", "risk_level"])
        .groupBy("kpi_date", "country", "risk_level")
        .agg(
            F.sum("rows").alias("total_transactions"),
            money_sum("amount").alias("total_revenue"),
            F.max("max_amount").alias("max_amount"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )


def top_customers(silver: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` customers by amount per day and region, with their revenue share.

    Spark applies the rank limit in every task before the shuffle, so a large region does not send
    all its customers to one task.
    """
    group_keys = ["kpi_date", "region"]
    customer_totals_df = (
        filter_reportable(silver)
        .groupBy(_kpi_date(), "region", "customer_id")
        .agg(*_count_and_cents_aggregates())
    )
    region_cents = F.sum(to_cents("amount")).alias("whole")
    region_totals_df = (
        filter_reportable(silver).groupBy(_kpi_date(), "region").agg(region_cents)
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("cents"), "customer_id"
    )
    return (
        customer_totals_df.filter(F.col("customer_id").isNotNull())
        .withColumn("customer_rank", F.row_number().over(rank_window))
        .filter(F.col("customer_rank") <= places)
        .join(region_totals_df, group_keys)
        .select(
            *group_keys,
            "customer_rank",
            "customer_id",
            "total_transactions",
            from_cents("cents").alias("total_amount"),
            safe_divide("cents", "whole").alias("revenue_share"),
        )
    )


def restatements(silver: DataFrame, deadline: timedelta = 2 * HOUR) -> DataFrame:
    """Compute each event hour's totals as of its own run, at the deadline, and after all runs."""
    event_hour = hour_start("event_time")
    stage_conditions = {
        "first": F.col("run_hour") <= event_hour,
        "deadline": F.col("run_hour") <= event_hour + deadline,
        "final": F.lit(True),
    }
    aggregates = []
    for stage, condition in stage_conditions.items():
        aggregates.append(F.count_if(condition).alias(f"{stage}_transactions"))
        aggregates.append(money_sum("amount", where=condition).alias(f"{stage}_amount"))
    return (
        filter_reportable(silver)
        .groupBy(event_hour.alias("transaction_hour"))
        .agg(*aggregates, F.max("run_hour").alias("settled_run_hour"))
    )


def morning_cutoff(
    silver: DataFrame, cutoff: timedelta = DAILY_REPORTS_DUE
) -> DataFrame:
    """Split each region's daily totals by arrival before or after the next morning's report cutoff.

    A run's file is complete at the end of its hour, so only runs ending by the cutoff are reported.
    """
    meets_cutoff = F.col("run_hour") + HOUR <= day_start("event_time") + (DAY + cutoff)
    return (
        filter_reportable(silver)
        .withColumn("in_time", meets_cutoff)
        .groupBy(_kpi_date(), "region")
        .agg(
            F.count_if("in_time").alias("reported_transactions"),
            money_sum("amount", where=F.col("in_time")).alias("reported_revenue"),
            F.count_if(~F.col("in_time")).alias("missed_transactions"),
            money_sum("amount", where=~F.col("in_time")).alias("missed_revenue"),
            fraction_where(F.col("in_time")).alias("completeness"),
        )
    )


def high_water_mark_losses(silver: DataFrame) -> DataFrame:
    """Compute, per event hour, what a high-water mark load after each run would store and miss.

    No loads need to be replayed. A run's high-water mark is the latest event hour delivered by
    earlier runs, and its rows are appended if and only if their event hour is past that mark.
    """
    run_totals_df = (
        filter_reportable(silver)
        .groupBy("run_hour", hour_start("event_time").alias("transaction_hour"))
        .agg(F.count("*").alias("rows"), money_sum("amount").alias("amount"))
    )
    # An unpartitioned window is safe here: it has one row per run regardless of silver's size.
    prior_runs_window = Window.orderBy("run_hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks_df = (
        run_totals_df.groupBy("run_hour")
        .agg(F.max("transaction_hour").alias("newest"))
        .select("run_hour", F.max("newest").over(prior_runs_window).alias("mark"))
    )
    is_stored = F.isnull("mark") | (F.col("transaction_hour") > F.col("mark"))
    return (
        run_totals_df.join(high_water_marks_df, "run_hour")
        .groupBy("transaction_hour")
        .agg(
            F.sum("rows").alias("full_transactions"),
            F.sum(F.when(is_stored, F.col("rows")).otherwise(0)).alias(
                "stored_transactions"
            ),
            money_sum("amount", where=~is_stored).alias("lost_amount"),
        )
    )
