"""Transaction features shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_amount() -> Column:
    """Return ``log1p`` of the absolute amount, which is roughly normally distributed."""
    return F.log1p(F.abs("amount"))


def is_night() -> Column:
    """True for a transaction between midnight and 06:00."""
    return F.hour("event_time") < 6


def is_weekend() -> Column:
    """True for a transaction on a Saturday or Sunday."""
    return F.weekday(F.to_date("event_time")) >= 5
