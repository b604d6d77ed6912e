"""Reconcile dead letters whose transactions eventually reach silver.

Either side of a match can arrive arbitrarily late, so a stream-stream join would have to keep all
of silver in state. Instead, each micro-batch is stored partitioned by received day and joined with
only the few daily partitions that can contain a match.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txnlake.functions.times import DAY, day_number
from txnlake.plans.staging import filter_reportable
from txnlake.schema import DEAD_LETTER_LAYER, SILVER_LAYER
from txnlake.settings import LOOKBACK
from txnlake.sources.lake import Lake, union_layers
from txnlake.sources.layouts import ColumnLayout
from txnlake.streaming.runner import for_each_batch

_JOIN_KEYS = ["transaction_id", "day"]
_COMPARISON_COLUMNS = ["run_hour", "amount", "received_time"]


class DeadLetterReconciler:
    """Matches dead letters by ID to reportable silver rows received within ``tolerance``."""

    def __init__(self, lake: Lake, tolerance: timedelta = LOOKBACK) -> None:
        self._within = tolerance
        self._reach_days = math.ceil(tolerance / DAY)
        self._sightings = lake.table(
            "settlement/sightings",
            "transaction_id bigint, run_hour timestamp_ntz, amount double, "
            "received_time timestamp_ntz, day int, batch bigint, layer string",
            ColumnLayout(("day", "batch", "layer")),
        )
        self._pairs = lake.table(
            "settlement/pairs",
            "transaction_id bigint, dlq_run_hour timestamp_ntz, silver_run_hour timestamp_ntz, "
            "dlq_amount double, silver_amount double, same_amount boolean, batch bigint",
            ColumnLayout(("batch",)),
        )

    def follow(self, dead_letters: DataFrame, silver: DataFrame) -> DataStreamWriter:
        """Return a writer that incrementally matches records from the two streams."""
        records = union_layers(
            filter_reportable(silver).select("transaction_id", *_COMPARISON_COLUMNS),
            dead_letters,
        )
        with_day_df = records.withColumn("day", day_number("received_time")).dropna(
            subset="day"
        )
        return for_each_batch(with_day_df, self._settle, self._pairs.progress_path)

    def pairs(self) -> DataFrame:
        """Return all pairs matched so far, with the run hour and amount from each side."""
        return self._pairs.read().drop("batch")

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store and match a micro-batch. Idempotent: both writes replace only its partitions."""
        history_table = self._sightings
        history_table.replace_folders(batch_df.withColumn("batch", F.lit(batch_id)))

        batch_partitions = history_table.root.glob(f"day=*/batch={batch_id}")
        days = [
            int(name.split("/")[0].removeprefix("day=")) for name in batch_partitions
        ]
        offsets = range(-self._reach_days, self._reach_days + 1)
        candidates = history_table.read_folders(
            {f"day={day + offset}" for day in days for offset in offsets}
        )

        new_df = candidates.filter(F.col("batch") == batch_id)
        prior_df = candidates.filter(F.col("batch") < batch_id)
        matches = self._match(new_df, candidates).unionByName(
            self._match(prior_df, new_df)
        )
        self._pairs.replace_folders(matches.withColumn("batch", F.lit(batch_id)))

    def _match(
        self, dlq_candidates: DataFrame, silver_candidates: DataFrame
    ) -> DataFrame:
        """Join on ID and day, so an ID that recurs in every run does not fan out across years."""

        def select_layer(df: DataFrame, layer: str) -> DataFrame:
            prefixed_cols = [
                F.col(name).alias(f"{layer}_{name}") for name in _COMPARISON_COLUMNS
            ]
            return df.filter(F.col("layer") == layer).select(
                *_JOIN_KEYS, *prefixed_cols
            )

        day_range = F.sequence(
            F.col("day") - self._reach_days, F.col("day") + self._reach_days
        )
        time_diff = F.abs(F.col("dlq_received_time") - F.col("silver_received_time"))
        return (
            select_layer(dlq_candidates, DEAD_LETTER_LAYER)
            .withColumn("day", F.explode(day_range))
            .join(select_layer(silver_candidates, SILVER_LAYER), _JOIN_KEYS)
            .filter(time_diff <= self._within)
            .withColumn("same_amount", F.col("dlq_amount") == F.col("silver_amount"))
        )
