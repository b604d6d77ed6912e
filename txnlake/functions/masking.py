"""PII masking with one-way hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.functions.columns import ColumnOrName, as_column


def mask(col: ColumnOrName, salt: str = "") -> Column:
    """Return the SHA-256 hex digest of the value prefixed with ``salt``, preserving nulls.

    Hashing is deterministic, so masked columns work as join keys when both sides share the salt.
    """
    return F.sha2(F.concat(F.lit(salt), col) if salt else col, 256)


def is_unmasked(col: ColumnOrName) -> Column:
    """Return true for non-null values that are not formatted as a SHA-256 hex digest."""
    value = as_column(col)
    return value.isNotNull() & ~value.rlike(r"\A[0-9a-f]{64}\z")
