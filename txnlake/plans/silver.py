"""Transform bronze into silver and dead letters: filter, deduplicate, fill, classify and mask."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.lateness import latency_seconds, classify_latency
from txnlake.functions.masking import mask
from txnlake.functions.money import money_sum
from txnlake.operators.latest import get_max_row_per_key
from txnlake.schema import (
    DEAD_LETTER,
    DEFAULTED_COLUMNS,
    LATE,
    NORMAL,
    PII_COLUMNS,
    SILVER_SCHEMA,
    UNKNOWN,
)
from txnlake.settings import LatenessThresholds, SilverRules

# Columns that determine whether a row is kept and how it is classified.
ROUTING_COLUMNS = (
    "transaction_id",
    "amount",
    "event_time",
    "received_time",
    "run_hour",
)


def _has_transaction_fields() -> Column:
    amount = F.col("amount")
    has_id_and_event_time = (
        F.col("transaction_id").isNotNull() & F.col("event_time").isNotNull()
    )
    return has_id_and_event_time & amount.isNotNull() & ~F.isnan(amount)


def is_complete() -> Column:
    """Return a predicate for rows that have an id, amount, event time and received time."""
    return _has_transaction_fields() & F.col("received_time").isNotNull()


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows missing an id, amount or either timestamp. A NaN amount counts as missing."""
    return df.filter(is_complete())


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the last received row per key. Raw values break ties, so reruns are deterministic."""
    return get_max_row_per_key(
        df, keys, ["received_time", "event_time", "amount"], count_as
    )


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill null names, regions and transaction types with UNKNOWN."""
    return df.fillna(
        UNKNOWN, [name for name in DEFAULTED_COLUMNS if name in df.columns]
    )


def classify_lateness(
    df: DataFrame, limits: LatenessThresholds = LatenessThresholds()
) -> DataFrame:
    """Add ``latency_seconds`` and ``record_status``."""
    with_latency_df = df.withColumn("latency_seconds", latency_seconds())
    return with_latency_df.withColumn(
        "record_status", classify_latency("latency_seconds", limits)
    )


def mask_pii(df: DataFrame, salt: str = "") -> DataFrame:
    """Mask customer names and account numbers."""
    return df.withColumns({name: mask(name, salt) for name in PII_COLUMNS})


def apply_silver_rules(df: DataFrame, rules: SilverRules = SilverRules()) -> DataFrame:
    """Fill nulls, classify lateness and mask PII. Null names become UNKNOWN before masking."""
    classified_df = classify_lateness(fill_unknown(df), rules.lateness)
    return mask_pii(classified_df, rules.salt).select(SILVER_SCHEMA.names)


def deduplicate_bronze(bronze: DataFrame) -> DataFrame:
    """Deduplicate by run hour and transaction id, recording the input row count in ``copies``.

    Each hour's incomplete rows are collapsed into one row with a null id instead of being dropped,
    so that the records and the run metrics both come from a single pass over the input.
    """
    return merge_duplicates(init_copy_counts(bronze))


def init_copy_counts(bronze: DataFrame) -> DataFrame:
    """Initialize ``copies`` to 1 and set the transaction id of incomplete rows to null."""
    id_if_complete = F.when(is_complete(), F.col("transaction_id"))
    return bronze.withColumns(
        {"transaction_id": id_if_complete, "copies": F.lit(1).cast("bigint")}
    )


def merge_duplicates(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest row per run hour, transaction id and ``extra_keys``, summing ``copies``."""
    return deduplicate_latest(
        df, ["transaction_id", "run_hour", *extra_keys], count_as="copies"
    )


def clean_bronze(bronze: DataFrame, rules: SilverRules = SilverRules()) -> DataFrame:
    """Clean ``bronze`` into silver and dead-letter records, treating run hours independently."""
    records_df = deduplicate_latest(
        drop_incomplete(bronze), ["transaction_id", "run_hour"]
    )
    if rules.keep_unreceived:
        records_df = records_df.unionByName(select_missing_received_time(bronze))
    return apply_silver_rules(records_df, rules)


def select_silver_records(df: DataFrame) -> DataFrame:
    """Return the records that arrived within the SLA."""
    return df.filter(F.col("record_status") != DEAD_LETTER)


def select_dead_letters(df: DataFrame) -> DataFrame:
    """Return the dead-letter records with a ``reject_reason`` column."""
    reason = F.when(F.isnull("received_time"), "MISSING_RECEIVED_TIME").otherwise(
        "SLA_MISSED"
    )
    return df.filter(F.col("record_status") == DEAD_LETTER).withColumn(
        "reject_reason", reason
    )


def select_missing_received_time(bronze: DataFrame) -> DataFrame:
    """Return rows that are complete except for ``received_time``.

    Duplicates are kept, since the latest one cannot be determined.
    """
    return bronze.filter(_has_transaction_fields() & F.isnull("received_time"))


def run_metrics(
    deduplicated_df: DataFrame, limits: LatenessThresholds = LatenessThresholds()
) -> DataFrame:
    """Compute row counts and amounts by outcome per run hour from ``deduplicate_bronze`` output."""
    is_valid = F.col("transaction_id").isNotNull()
    copies = F.col("copies")
    status = F.when(is_valid, F.col("record_status"))
    return (
        classify_lateness(deduplicated_df, limits)
        .groupBy("run_hour")
        .agg(
            F.sum(copies).alias("bronze_rows"),
            F.sum(F.when(is_valid, 0).otherwise(copies)).alias("dropped_rows"),
            F.sum(F.when(is_valid, copies - 1).otherwise(0)).alias("duplicate_rows"),
            F.count_if(status == NORMAL).alias("normal_rows"),
            F.count_if(status == LATE).alias("late_rows"),
            F.count_if(status == DEAD_LETTER).alias("dead_letter_rows"),
            money_sum("amount", where=status != DEAD_LETTER).alias("silver_amount"),
            money_sum("amount", where=status == DEAD_LETTER).alias(
                "dead_letter_amount"
            ),
        )
    )
