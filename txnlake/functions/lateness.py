"""Arrival latency, computed from each record's own two timestamps, never from other records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.functions.columns import ColumnOrName, as_column
from txnlake.functions.times import SECOND, to_ticks
from txnlake.schema import DEAD_LETTER, LATE, NORMAL
from txnlake.settings import LatenessThresholds


def latency_seconds() -> Column:
    """Return ``received_time`` minus ``event_time``, each floored to whole seconds first."""
    return to_ticks("received_time", SECOND) - to_ticks("event_time", SECOND)


def classify_latency(
    latency: ColumnOrName, thresholds: LatenessThresholds = LatenessThresholds()
) -> Column:
    """Classify latency as NORMAL, LATE or DEAD_LETTER. Negative values (clock skew) are NORMAL."""
    seconds = as_column(latency)
    return (
        F.when(seconds <= thresholds.normal_seconds, NORMAL)
        .when(seconds <= thresholds.late_seconds, LATE)
        .otherwise(DEAD_LETTER)
    )
