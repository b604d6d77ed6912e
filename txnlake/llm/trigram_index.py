"""An inverted index from trigrams to documents, made of built-in functions only.

A posting is (``trigram``, ``block``, ``bits``): a bitmap of the 64 consecutive ids of a block. So a
trigram that every document has is still spread over all tasks, and Boolean queries are bitwise
operations. Documents that share an id share a bit, as do null and 0, which only adds candidates.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.columns import let, text_or_empty
from txnlake.llm.trigram_query import Query, trigrams_in


def doc_block_id(doc_id: Column) -> Column:
    """The block that holds the bit of an integer id."""
    return F.shiftright(F.coalesce(doc_id.cast("bigint"), F.lit(0)), 6)


def doc_bitmap(doc_id: Column) -> Column:
    """A bitmap in which only the bit of this id is set."""
    place = F.coalesce(doc_id.cast("bigint"), F.lit(0)).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def build_index(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The postings of the lower-cased texts; null and shorter texts have none.

    An index of all trigrams is worth storing for rules that are yet to be written. One for a
    single scan needs only the ``trigrams`` of its queries, and is far smaller.
    """
    lowered = F.lower(text_or_empty(text_col))
    if trigrams is None:
        found = F.array_distinct(
            F.regexp_extract_all(lowered, F.lit(r"(?=(\p{ASCII}{3}))"), 1)
        )
    else:
        wanted = F.lit(sorted(trigrams)).cast("array<string>")
        found = let(
            lowered,
            lambda text: F.filter(wanted, lambda trigram: text.contains(trigram)),
        )
    doc_id = F.col(id_col)
    occurrences = docs.select(
        F.explode(found).alias("trigram"),
        doc_block_id(doc_id).alias("block"),
        doc_bitmap(doc_id).alias("bit"),
    )
    return occurrences.groupBy("trigram", "block").agg(F.bit_or("bit").alias("bits"))


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Each ``block`` in which a query holds, with ``candidates``: one bitmap per query.

    Every query must mention a trigram, and the index must cover all that they mention.
    """

    def bitmap(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
        terms = map(bitmap, query.terms)
        if query.needs_all:
            return reduce(lambda left, right: left.bitwiseAND(right), terms)
        return reduce(lambda left, right: left.bitwiseOR(right), terms)

    mentioned = sorted(set().union(*map(trigrams_in, queries)))
    return (
        index.filter(F.col("trigram").isin(mentioned))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias(
                "postings"
            )
        )
        .select("block", F.array(*map(bitmap, queries)).alias("candidates"))
        .filter(F.exists("candidates", lambda bits: bits != 0))
    )
