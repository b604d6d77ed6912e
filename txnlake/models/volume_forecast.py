"""Forecasting each region's hourly transaction count for the week after a training period."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.times import HOUR, WEEK, is_between, to_ticks, timestamp
from txnlake.plans.staging import filter_reportable
from txnlake.sources.scratch import materialize

_HOURS_PER_WEEK = 168
# Expected row count above which a region's history for an hour outweighs the bank-wide prior.
_PRIOR_WEIGHT = 50


def count_by_hour_of_week(
    silver: DataFrame, start: datetime, training_weeks: int
) -> DataFrame:
    """Count training (``seen``) and holdout-week rows per region and hour of week (``slot``)."""
    hour_offset = to_ticks("event_time", HOUR) - to_ticks(timestamp(start), HOUR)
    in_training = hour_offset < training_weeks * _HOURS_PER_WEEK
    return (
        filter_reportable(silver)
        .filter(is_between("event_time", start, start + (training_weeks + 1) * WEEK))
        .groupBy("region", (hour_offset % _HOURS_PER_WEEK).cast("int").alias("slot"))
        .agg(
            F.count_if(in_training).alias("seen"),
            F.count_if(~in_training).alias("actual_transactions"),
        )
    )


def forecast_week(
    silver: DataFrame, start: datetime, training_weeks: int = 3
) -> DataFrame:
    """Return forecast and actual counts for the week after ``training_weeks`` from ``start``.

    The prior distributes a region's volume by the bank-wide hour-of-day and day-of-week shares.
    It is then updated with the region's counts for that hour of the week, as in a gamma-Poisson
    model: low-volume regions stay close to the prior, while high-volume ones follow their own data.
    """
    training_hours = training_weeks * _HOURS_PER_WEEK
    counts_df = materialize(
        count_by_hour_of_week(silver, start, training_weeks), "counts"
    )
    slots = F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
    grid_df = (
        counts_df.filter("seen > 0")
        .select("region")
        .distinct()
        .withColumn("slot", slots)
    )

    def region_total(*keys: Column) -> Column:
        return F.sum("seen").over(Window.partitionBy("region", *keys))

    def global_share(name: str) -> Column:
        slot_window = Window.partitionBy("slot")
        return F.sum(name).over(slot_window) / F.sum("volume").over(slot_window)

    marginal_totals = {
        "volume": region_total(),
        "at_hour": region_total(F.col("slot") % 24),
        "on_day": region_total(F.floor(F.col("slot") / 24)),
    }
    prior_mean = F.col("volume") * global_share("at_hour") * global_share("on_day")
    posterior_mean = (
        prior_mean * (F.col("seen") + _PRIOR_WEIGHT) / (prior_mean + _PRIOR_WEIGHT)
    )
    forecast_hour = F.timestamp_add(
        "HOUR", F.col("slot") + training_hours, timestamp(start)
    )
    return (
        grid_df.join(counts_df, ["region", "slot"], "left")
        .fillna(0, ["seen", "actual_transactions"])
        .withColumns(marginal_totals)
        .select(
            "region",
            forecast_hour.alias("transaction_hour"),
            "actual_transactions",
            (posterior_mean / training_weeks).alias("forecast_transactions"),
        )
    )
