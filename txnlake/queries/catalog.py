"""Registry for looking up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnlake.queries import (
    cleaning,
    delivery,
    feed,
    finance,
    gold,
    incremental,
    quality,
    risk,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feed,
    cleaning,
    silver,
    gold,
    incremental,
    quality,
    finance,
    risk,
    delivery,
    streams,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None for estimates and models."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
