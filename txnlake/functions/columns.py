"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.schema import ROW_COUNT_COLUMN

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def to_comparable(col_name: str, dtype: str) -> Column:
    """Return a hashable, sortable column for a ``dtypes`` entry.

    Types that contain a map or a variant are cast to string.
    """
    return (
        F.col(col_name).cast("string")
        if "map<" in dtype or "variant" in dtype
        else F.col(col_name)
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def count_rows(df: DataFrame, where: Column | None = None) -> Column:
    """Count a group's rows matching ``where``, weighting pre-aggregated rows by their row count."""
    if ROW_COUNT_COLUMN not in df.columns:
        return F.count("*") if where is None else F.count_if(where)
    row_count = (
        F.col(ROW_COUNT_COLUMN)
        if where is None
        else F.when(where, F.col(ROW_COUNT_COLUMN))
    )
    return F.coalesce(F.sum(row_count), F.lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that match ``condition``."""
    return F.avg(F.when(condition, 1.0).otherwise(0.0))
