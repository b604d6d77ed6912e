"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Ünï çödé 😀 漢字 glued   wide gap İ",
    "tabs\tand\r\nreturns\n\n\n  spaces   it's  they'll, we've.",
    "a\x00b \x1c \x85 c",
    "12345 !!! ...",
    "x" * 30_000,
]

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    """row unit document covered block bit key size rank lane slot slots part count copy
copies guess id vector _salt with.dot""".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, plus a map column, which Spark cannot hash or sort."""
    metadata = F.create_map(F.lit("origin"), F.lit("test")).alias("metadata")
    return df.select(
        "*", metadata, *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
