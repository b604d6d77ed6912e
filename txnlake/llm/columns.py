"""Column expressions over texts and arrays, made of built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SUM_BLOCK_SIZE = 512


def text_or_empty(text: ColumnOrName) -> Column:
    """The text, with the empty string for null."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def extract_words(text: ColumnOrName) -> Column:
    """The array of a text's words; empty for null."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def count_matches(text: ColumnOrName, pattern: str) -> Column:
    """How often a regular expression matches without overlap, as a bigint; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(pattern)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression that is merely named inside a lambda is computed again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """The array 0, 1, ... of ``count`` elements; empty unless ``count`` is positive."""
    none = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(none)


def running_sums(numbers: Column) -> Column:
    """The array of sums up to and including each element.

    Appending to an array copies it, so the sums are built in blocks to keep long arrays cheap.
    """
    none = F.array().cast("array<bigint>")

    def last(sums: Column, otherwise: Column) -> Column:
        return F.coalesce(F.try_element_at(sums, F.lit(-1)), otherwise)

    def extend(done: Column, block: Column) -> Column:
        def append(sums: Column, number: Column) -> Column:
            return F.concat(sums, F.array(last(sums, last(done, F.lit(0))) + number))

        return F.concat(done, F.aggregate(block, none, append))

    def blocks(values: Column) -> Column:
        numbered = indices(F.ceil(F.size(values) / _SUM_BLOCK_SIZE).cast("int"))
        return F.transform(
            numbered,
            lambda n: F.slice(values, n * _SUM_BLOCK_SIZE + 1, _SUM_BLOCK_SIZE),
        )

    return F.aggregate(let(numbers, blocks), none, extend)


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` beside a struct ``row`` of all input columns, whose names then cannot clash."""
    named = (column.alias(name) for name, column in columns.items())
    return rows.select(F.struct("*").alias("row"), *named)


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """The columns that ``boxed`` packed, with ``columns`` added or put in place of namesakes."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(f"`{name}`", column)
    return rows.select(row.alias("row")).select("row.*")
