"""Removing passages that a corpus repeats, found as overlapping windows of lines.

Only built-in functions are used. Windows travel as 128-bit hashes; a window that very many
documents share is reduced before the shuffle and salted in the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.columns import (
    WORD_PATTERN,
    pack_row,
    indices,
    let,
    text_or_empty,
    unpack_row,
)
from txnlake.operators.joins import lookup_join
from txnlake.sources.scratch import materialize

_HASH_COLUMNS = ["hash_a", "hash_b"]


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs``, without the lines that a later occurrence of a window covers.

    A window is ``window`` consecutive lines that have a word, compared exactly. Its first
    occurrence is that with the least id and line number, and all others are later, also those in
    the same document. Blank lines count for nothing, but go with a window that surrounds them.

    The columns ``n_lines`` (before the removal), ``n_removed`` and ``removed_lines`` (their numbers
    from 0) are added, in place of any namesakes.

    A null text stays null and has no lines. A text that loses all lines becomes empty. A null id
    is less than any other. Rows equal in id and text are one document and get the same result;
    different texts under one id are ordered by their hash.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    text = F.col(text_col)
    document = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"))
    windows = docs.select(
        document.alias("document"), F.inline(_hash_line_windows(text, window))
    )
    covered = _find_duplicate_lines(materialize(windows, "windows"))

    marked = pack_row(docs, document=document).join(covered, "document", "left")
    original = F.col("row")[text_col]
    removed = F.coalesce("covered", F.array().cast("array<int>"))
    return unpack_row(
        marked,
        **{
            text_col: F.when(
                F.size(removed) > 0, _remove_lines(original, removed)
            ).otherwise(original)
        },
        n_lines=F.when(original.isNull(), 0)
        .otherwise(F.size(_split_lines(original)))
        .cast("bigint"),
        n_removed=F.size(removed).cast("bigint"),
        removed_lines=removed,
    )


def _split_lines(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n")


def _hash_line_windows(text: Column, window: int) -> Column:
    """The two hashes and the ``first`` and ``last`` line number of each window of a text."""

    def of_lines(lines: Column) -> Column:
        def describe(numbers: list[Column]) -> Column:
            content = [lines[number] for number in numbers]
            hashes = (
                F.xxhash64(F.lit(name), *content).alias(name) for name in _HASH_COLUMNS
            )
            return F.struct(
                *hashes, numbers[0].alias("first"), numbers[-1].alias("last")
            )

        def slide(filled: Column) -> Column:
            starts = indices(F.size(filled) - window + 1)
            return F.transform(
                starts, lambda at: describe([filled[at + n] for n in range(window)])
            )

        return let(
            F.filter(indices(F.size(lines)), lambda n: lines[n].rlike(WORD_PATTERN)),
            slide,
        )

    return let(_split_lines(text), of_lines)


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Each ``document`` that has later occurrences, with the sorted line numbers they cover."""
    place = F.struct("document", "first")
    repeated = (
        windows.groupBy(*_HASH_COLUMNS)
        .agg(F.min(place).alias("earliest"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    occurrences = lookup_join(
        windows, materialize(repeated, "repeated"), _HASH_COLUMNS, "inner"
    )
    merged = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    later = occurrences.filter(place != F.col("earliest"))
    return later.groupBy("document").agg(F.sort_array(merged).alias("covered"))


def _remove_lines(text: Column, removed: Column) -> Column:
    def keep(lines: Column) -> Column:
        return F.transform(
            F.array_except(indices(F.size(lines)), removed), lambda n: lines[n]
        )

    return F.array_join(let(_split_lines(text), keep), "\n")
