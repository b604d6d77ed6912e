"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Feed timestamps are UTC values stored as TIMESTAMP_NTZ. ``date_trunc``, ``date_format`` and
``timestampdiff`` would convert them through the session time zone and shift values that fall in
a DST gap, so these helpers use only functions that apply no time zone conversion.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1)


def timestamp(moment: datetime) -> Column:
    """Return ``moment`` as a TIMESTAMP_NTZ literal."""
    return F.expr(_timestamp_literal(moment))


def _timestamp_literal(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'"


def day_start(col: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the day."""
    return F.to_date(col).cast("timestamp_ntz")


def hour_start(col: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return from_ticks(to_ticks(col, HOUR), HOUR)


def to_ticks(col: ColumnOrName, unit: timedelta) -> Column:
    """Return whole units since 0001-01-01, an origin that also floors pre-1970 timestamps."""
    moment = as_column(col)
    interval_ticks = F.call_function(
        "div", moment - timestamp(datetime.min), F.lit(unit)
    )
    if unit % SECOND:
        return interval_ticks
    # Epoch seconds are much cheaper than interval arithmetic, but they round up before 1970.
    seconds = F.unix_timestamp(moment) + (_EPOCH - datetime.min) // SECOND
    ticks_from_seconds = F.call_function("div", seconds, F.lit(unit // SECOND))
    return F.when(moment >= timestamp(_EPOCH), ticks_from_seconds).otherwise(
        interval_ticks
    )


def from_ticks(ticks: ColumnOrName, unit: timedelta) -> Column:
    """Convert a ``to_ticks`` result to the timestamp at the start of that tick."""
    return timestamp(datetime.min) + as_column(ticks) * unit


def floor_to(moment: datetime, unit: timedelta) -> datetime:
    """Round ``moment`` down to a whole hour, day or other unit."""
    return moment - (moment - datetime.min) % unit


def day_number(col: ColumnOrName) -> Column:
    """Return days since the Unix epoch, for window range frames over calendar days."""
    return F.unix_date(F.to_date(col))


def explode_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per hour from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start, end, F.lit(HOUR)))


def hourly_range(start: datetime, end: datetime) -> list[datetime]:
    """Return the hours from ``start`` to ``end``, inclusive, for use as a job schedule."""
    return [start + offset * HOUR for offset in range((end - start) // HOUR + 1)]


def is_between(col_name: str, start: datetime, end: datetime = datetime.max) -> Column:
    """Return true if the column is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return F.expr(
        f"`{col_name}` >= {_timestamp_literal(start)} AND `{col_name}` < {_timestamp_literal(end)}"
    )


def is_in_timestamps(col_name: str, timestamps: Iterable[datetime]) -> Column:
    """Return true if the column is in ``timestamps``. Uses literals to allow partition pruning."""
    literals = ", ".join(map(_timestamp_literal, timestamps))
    return F.expr(f"`{col_name}` IN ({literals})") if literals else F.lit(False)


def is_in_covering_ranges(
    col_name: str, periods: Iterable[datetime], unit: timedelta, max_ranges: int = 32
) -> Column:
    """Build a predicate that covers at least the given ``periods``, each of length ``unit``.

    It uses at most ``max_ranges`` literal ranges, so Parquet predicate pushdown and partition
    pruning work for any number of periods. If more ranges would be needed, they are merged across
    the smallest gaps, and values in those gaps also match.
    """
    starts = sorted(set(periods))
    if not starts:
        return F.lit(False)
    gaps = [(left, right) for left, right in pairwise(starts) if right - left > unit]
    largest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [starts[0], *(bound for gap in largest_gaps for bound in gap), starts[-1]]
    predicates = (
        f"`{col_name}` BETWEEN {_timestamp_literal(first)} AND {_timestamp_literal(last + (unit - MICROSECOND))}"
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(predicates))
