"""Monetary arithmetic whose results do not depend on Spark's summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.functions.columns import ColumnOrName, as_column

_MAX_AMOUNT = 1e27


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a group's amounts matching ``where``, returning 0 if there are none.

    Whole cents and sub-cent remainders are summed separately. Whole cents add exactly in a double
    up to 90 trillion currency units, so their total is order-independent and can be re-aggregated
    without floating-point drift. Unlike a decimal cast, this neither discards fractions of a cent
    nor overflows.
    """
    value = as_column(amount) if where is None else F.when(where, as_column(amount))
    whole_cents = F.rint(value * 100)
    remainder = F.nanvl(value - whole_cents / 100, F.lit(0.0))
    return F.coalesce(F.sum(whole_cents) / 100 + F.sum(remainder), F.lit(0.0))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, rounding its decimal representation half away from zero.

    The result is a decimal whose sums have 38 digits of precision. Amounts are clamped to +/-1e27
    so that a corrupt value stands out in a report instead of failing the job.
    """
    clamped = F.greatest(F.least(amount, F.lit(_MAX_AMOUNT)), F.lit(-_MAX_AMOUNT))
    cents = (clamped.cast("decimal(30, 2)") * 100).cast("decimal(30, 0)")
    return F.when(as_column(amount).isNotNull(), cents)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to an amount in currency units."""
    return as_column(cents).cast("double") / 100


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two cent amounts as doubles, returning null if ``denominator`` is null or 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)
