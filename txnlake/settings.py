"""Thresholds and policies, with defaults for a feed with a two-hour SLA."""

from dataclasses import dataclass, field
from datetime import date, timedelta


@dataclass(frozen=True)
class LatenessThresholds:
    """Inclusive upper bounds on latency, in seconds, for the NORMAL and LATE statuses."""

    normal_seconds: int = 1800
    late_seconds: int = 7200

    def __post_init__(self) -> None:
        if self.late_seconds < self.normal_seconds:
            raise ValueError("late_seconds must not be below normal_seconds")


@dataclass(frozen=True)
class SilverRules:
    """Rules for transforming raw rows into silver.

    With ``keep_unreceived``, a row missing only ``received_time`` goes to the dead-letter queue
    instead of being dropped. ``salt`` is prepended to PII values before hashing.
    """

    lateness: LatenessThresholds = LatenessThresholds()
    keep_unreceived: bool = False
    salt: str = field(default="", repr=False)


@dataclass(frozen=True)
class FreshnessThresholds:
    """How long a feed may go without new data before triggering a warning or an error."""

    warn_after: timedelta = timedelta(hours=2)
    error_after: timedelta = timedelta(hours=4)


@dataclass(frozen=True)
class Calendar:
    """Date range covered by the date dimension."""

    first_day: date = date(2024, 1, 1)
    days: int = 730


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed step, and the delay before each retry."""

    retries: int = 3
    delay: timedelta = timedelta(minutes=5)


# How far back a refresh reprocesses published periods to pick up late-arriving rows.
LOOKBACK = timedelta(hours=48)
# Time of day by which the previous day's risk and executive reports are due.
DAILY_REPORTS_DUE = timedelta(hours=6)
# Retry without delay, for interactive runs.
IMMEDIATE_RETRY = RetryPolicy(delay=timedelta(0))
