"""Transaction anomaly scoring against account and peer-group baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.models.features import is_night, log_amount
from txnlake.operators.joins import lookup_join
from txnlake.operators.ranking import add_row_number
from txnlake.sources.scratch import materialize

# Account baselines are shrunk toward the peer-group mean with this many pseudo-observations.
_PEER_PRIOR_WEIGHT = 3
# Variance floor for log amounts, to avoid division by zero when amounts are constant.
_MIN_VARIANCE = 0.05

_OUTPUT_COLUMNS = [
    "transaction_id",
    "run_hour",
    "account_number",
    "amount",
    "event_time",
]
_PEER_GROUP_KEYS = ["region", "transaction_type"]
_ACCOUNT_BASELINE_KEYS = ["account_number", "transaction_type"]


def _z_score(mean: Column, variance: Column) -> Column:
    return (F.col("size") - mean) / F.sqrt(F.greatest(variance, F.lit(_MIN_VARIANCE)))


def _add_anomaly_features(silver: DataFrame) -> DataFrame:
    """Add ``account_z``, ``peer_z`` and ``timing_surprise`` to every row."""
    capped_log = F.least(log_amount(), F.lit(30.0))
    moments = {
        "size": capped_log,
        "square": capped_log * capped_log,
        "night": is_night().cast("double"),
    }
    moments_df = silver.select(*_OUTPUT_COLUMNS, *_PEER_GROUP_KEYS).withColumns(moments)
    peer_stats_df = moments_df.groupBy(*_PEER_GROUP_KEYS).agg(
        *(F.avg(name).alias(f"peer_{name}") for name in moments)
    )
    account_stats_df = moments_df.groupBy(*_ACCOUNT_BASELINE_KEYS).agg(
        F.count("*").alias("own_rows"),
        *(F.sum(name).alias(f"own_{name}") for name in moments),
    )

    def baseline(name: str) -> Column:
        """Return the smoothed leave-one-out account mean, so an outlier cannot mask itself."""
        leave_one_out_sum = F.coalesce(F.col(f"own_{name}") - F.col(name), F.lit(0.0))
        weight = F.coalesce(F.col("own_rows") - 1, F.lit(0)) + _PEER_PRIOR_WEIGHT
        return (leave_one_out_sum + _PEER_PRIOR_WEIGHT * F.col(f"peer_{name}")) / weight

    peer_mean = F.col("peer_size")
    timing_probability = F.when(is_night(), baseline("night")).otherwise(
        1 - baseline("night")
    )
    features = {
        "account_z": _z_score(
            baseline("size"), baseline("square") - baseline("size") ** 2
        ),
        "peer_z": _z_score(peer_mean, F.col("peer_square") - peer_mean**2),
        "timing_surprise": -F.log(timing_probability),
    }
    joined_df = lookup_join(
        moments_df, materialize(account_stats_df, "habits"), _ACCOUNT_BASELINE_KEYS
    )
    joined_df = lookup_join(
        joined_df, materialize(peer_stats_df, "peers"), _PEER_GROUP_KEYS
    )
    return joined_df.withColumns(
        {name: F.rint(value * 1e4) / 1e4 for name, value in features.items()}
    )


def score_transactions(silver: DataFrame) -> DataFrame:
    """Return every silver row with its ``anomaly_score``, main reason and daily rank.

    The score sums three negative log-likelihoods: the amount given the account and type, the
    amount given the region and type (at half weight), and the account transacting by night or by
    day. ``review_rank`` 1 is the most anomalous transaction on its event date.
    """
    components = {
        "AMOUNT_FOR_ACCOUNT": F.col("account_z") ** 2 / 2,
        "AMOUNT_AMONG_PEERS": F.col("peer_z") ** 2 / 4,
        "TIME_OF_DAY": F.col("timing_surprise"),
    }
    component_structs = [
        F.struct(score.alias("part"), F.lit(name).alias("name"))
        for name, score in components.items()
    ]
    scored_df = _add_anomaly_features(silver).select(
        *_OUTPUT_COLUMNS,
        "account_z",
        "peer_z",
        "timing_surprise",
        sum(components.values()).alias("anomaly_score"),
        F.greatest(*component_structs)["name"].alias("main_reason"),
        F.to_date("event_time").alias("review_date"),
    )
    rank_order = [F.desc("anomaly_score"), "transaction_id", "run_hour"]
    return add_row_number(scored_df, ["review_date"], rank_order, "review_rank")
