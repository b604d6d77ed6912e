"""Materialized token-group matrix for set similarity joins between groups.

Pairs of sets exist only within a task, as a matrix of bounded size. Tasks emit only each class's
link count and one edge that preserves its connected component.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txnlake.llm.arrays import Batches, positions_in_segments, iter_rows, find_runs
from txnlake.llm.set_classes import prefix_length
from txnlake.llm.token_groups import (
    MEMBER_DTYPE,
    TokenGroup,
    find_similar_pairs,
    min_connected_ids,
)
from txnlake.operators.joins import lookup_join
from txnlake.session import shuffle_partitions

_INT64_LIST = pa.list_(pa.int64())
_GROUP_SCHEMA = pa.schema(
    {
        "family": pa.int64(),
        "connected": pa.bool_(),
        "group": pa.int64(),
        "load": pa.int64(),
        "token": _INT64_LIST,
        "least": _INT64_LIST,
        "reach": _INT64_LIST,
        "body": pa.struct({name: pa.binary() for name in TokenGroup._fields}),
    }
)
_EDGE_SCHEMA = pa.schema(
    {"key": pa.binary(), "member": pa.int64(), "hub": pa.int64(), "n": pa.int64()}
)

# A group's queries are split into lanes (salt buckets) of about this many full groups of tokens.
_GROUPS_PER_LANE = 2


class GroupMatrix:
    """Set classes partitioned into groups, limited to roughly ``max_members`` and ``max_tokens``.

    ``classes_df`` holds the class representatives from ``profile_sets`` with a ``family`` column.
    Each family is split into groups, and is ``connected`` if all its classes are known to be in one
    component. ``materialize`` writes a DataFrame to shared storage and reads it back.

    Besides its token union, each group indexes its members' prefix (rarest) tokens. For each token,
    ``least`` is the size of the smallest member with it in its prefix, and ``reach`` is the size of
    the largest set that could be similar to such a member if it is their rarest common token.
    """

    def __init__(
        self,
        classes_df: DataFrame,
        threshold: Fraction,
        max_members: int,
        max_tokens: int,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._threshold = threshold
        self._max_tokens = max_tokens
        self._store = materialize

        def build_groups(batches: Batches) -> Batches:
            grouped = groupby(iter_rows(batches), itemgetter("group"))
            for rows in batched(
                (_build_group_row(rows, threshold) for _, rows in grouped), 16
            ):
                yield pa.RecordBatch.from_pylist(list(rows), _GROUP_SCHEMA)

        oversized_df = materialize(
            find_oversized_families(classes_df, max_members, max_tokens)
        )
        group_index = F.pmod(F.xxhash64("key"), F.coalesce("groups", F.lit(1)))
        # Assign a family's groups to consecutive partitions; hash collisions would cause skew.
        num_partitions = shuffle_partitions(classes_df.sparkSession)
        partition_id = F.pmod(F.hash("family") + group_index, num_partitions).cast(
            "int"
        )
        self._groups = materialize(
            lookup_join(classes_df, oversized_df, ["family"])
            .withColumn("group", F.xxhash64("family", "connected", group_index))
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("group", "key", "doc_id")
            .mapInArrow(build_groups, from_arrow_schema(_GROUP_SCHEMA))
        )
        prefix_tokens = F.inline(F.arrays_zip("token", "least", "reach"))
        self._cells = self._groups.select(
            "family", "connected", "group", "load", prefix_tokens
        )

    def all_links(self) -> DataFrame:
        """Return links for all similar pairs, except between groups of the same connected family.

        Each row records that the class ``key``, whose minimum ID is ``member``, has ``n`` linked
        documents in some group and is connected to the ID ``hub``.

        Tokens are joined to families first, to prune entire families that cannot match. In each
        pair of groups, the smaller one queries the larger, so that fewer tokens are shuffled.
        """
        cells_df = self._cells
        family_keys = ["token", "family", "connected"]
        families_df = cells_df.groupBy(*family_keys).agg(
            F.min("least").alias("least"),
            F.max("reach").alias("reach"),
            F.count("*").alias("n"),
        )
        may_match = F.expr("query.reach >= least AND reach >= query.least")
        is_same_family = F.expr("query.family = family AND query.connected = connected")
        candidates_df = (
            cells_df.select("token", F.struct("*").alias("query"))
            .join(families_df, "token")
            .where(may_match & ~(is_same_family & F.expr("connected OR n = 1")))
            .select(*family_keys, "query")
            .join(cells_df, family_keys)
            .where(
                may_match
                & F.expr("struct(query.load, query.group) < struct(load, group)")
            )
            .select("query.group", "query.load", F.col("group").alias("host"))
        )
        return self._meet(candidates_df.distinct())

    def likely_links(self) -> DataFrame:
        """Return likely links at linear cost, with the same schema as ``all_links``.

        Each group is compared with itself and at most one other: the group with the largest
        ``reach`` for its most frequent prefix token.
        """
        max_reach_group = F.max(F.struct("reach", "group"))["group"]
        tokens_df = self._cells.groupBy("token").agg(
            F.struct(F.count("*"), "token", max_reach_group.alias("host")).alias(
                "choice"
            )
        )
        grouped_candidates = self._cells.join(tokens_df, "token").groupBy(
            "group", "load"
        )
        return self._meet(
            grouped_candidates.agg(F.max("choice")["host"].alias("host")).where(
                "host != group"
            )
        )

    def _meet(self, candidates_df: DataFrame) -> DataFrame:
        """Compare each candidate ``group`` with its ``host``, and every group with itself."""
        candidates_df = self._store(candidates_df)
        threshold = self._threshold
        num_lanes = F.ceil(F.sum("load") / (_GROUPS_PER_LANE * self._max_tokens))
        payloads_df = self._groups.select("group", "body")
        cross_group_df = (
            candidates_df.join(
                candidates_df.groupBy("host").agg(num_lanes.alias("lanes")), "host"
            )
            .join(payloads_df, "group")
            .groupBy("host", F.pmod("group", F.col("lanes")))
            .agg(F.collect_list("body").alias("queries"))
            .select(F.col("host").alias("group"), "queries")
            .join(payloads_df, "group")
        )
        comparisons_df = cross_group_df.unionByName(
            payloads_df, allowMissingColumns=True
        ).select("body", "queries")
        schema = from_arrow_schema(_EDGE_SCHEMA)
        return self._store(
            comparisons_df.mapInArrow(
                lambda batches: _compare_groups(batches, threshold), schema
            )
        )


def find_oversized_families(
    classes_df: DataFrame, max_members: int, max_tokens: int
) -> DataFrame:
    """Return each ``family`` too large for one group, with the number of ``groups`` it needs."""
    load_factor = F.greatest(F.count("*") / max_members, F.sum("shared") / max_tokens)
    by_family = (
        classes_df.select("family", "key", "shared").distinct().groupBy("family")
    )
    return by_family.agg(F.ceil(load_factor).alias("groups")).where("groups > 1")


def _build_group_row(representatives: Iterable[dict], threshold: Fraction) -> dict:
    member_records, token_sets = [], []
    for key, class_rows in groupby(representatives, itemgetter("key")):
        first = next(class_rows)
        copies = first["copies"] + sum(row["copies"] for row in class_rows)
        member_records.append(
            (key, first["doc_id"], copies, first["size"], first["shared"])
        )
        token_sets.append(np.frombuffer(first["tokens"], np.int64))
    members = np.array(member_records, MEMBER_DTYPE)
    return {
        **{name: first[name] for name in ("family", "connected", "group")},
        **_index_prefix_tokens(members, token_sets, threshold),
        "load": members["shared"].sum(),
        "body": TokenGroup.of(members, token_sets).to_fields(),
    }


def _index_prefix_tokens(
    members: np.ndarray, token_sets: list[np.ndarray], threshold: Fraction
) -> dict[str, np.ndarray]:
    prefix_lengths = [
        prefix_length(*sizes, threshold)
        for sizes in members[["size", "shared"]].tolist()
    ]
    tokens = np.concatenate(
        [tokens[:length] for tokens, length in zip(token_sets, prefix_lengths)]
    )
    sizes = np.repeat(members["size"], prefix_lengths)
    max_overlap = np.repeat(members["shared"], prefix_lengths) - positions_in_segments(
        prefix_lengths
    )
    max_match_size = (
        max_overlap + max_overlap * threshold.denominator // threshold.numerator - sizes
    )
    order = np.argsort(tokens)
    starts, _ = find_runs(tokens[order])
    return {
        "token": tokens[order[starts]],
        "least": np.minimum.reduceat(sizes[order], starts),
        "reach": np.maximum.reduceat(max_match_size[order], starts),
    }


def _compare_groups(batches: Batches, threshold: Fraction) -> Batches:
    results = (
        result
        for comparison in iter_rows(batches)
        for result in _open(comparison, threshold)
    )
    for result_batch in batched(results, 256):
        members, component_ids, counts = map(np.concatenate, zip(*result_batch))
        columns = [members["key"].tolist(), members["doc_id"], component_ids, counts]
        yield pa.record_batch(
            dict(zip(_EDGE_SCHEMA.names, columns)), _EDGE_SCHEMA
        ).filter(counts > 0)


def _open(comparison: dict, threshold: Fraction) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield members, their minimum connected IDs and linked document counts for one comparison."""
    group = TokenGroup.from_fields(comparison["body"])
    doc_ids = group.members["doc_id"]
    copies = group.members["copies"]
    if comparison["queries"] is None:
        # The diagonal indicates whether documents in the same class are linked to each other.
        links = find_similar_pairs(group, group, threshold)
        yield group.members, min_connected_ids(links, doc_ids, doc_ids)[
            0
        ], links @ copies - links.diagonal()
        return
    for query_group in map(TokenGroup.from_fields, comparison["queries"]):
        links = find_similar_pairs(query_group, group, threshold)
        if links.any():
            query_component_ids, component_ids = min_connected_ids(
                links, query_group.members["doc_id"], doc_ids
            )
            yield query_group.members, query_component_ids, links @ copies
            yield group.members, component_ids, query_group.members["copies"] @ links
