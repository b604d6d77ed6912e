"""Exact scoring of queries against the rows in the buckets that they probe.

Buckets are grouped into cells, so a query is shuffled once per cell regardless of how many of its
buckets it probes. A skewed cell, with too many rows or queries, is split into a grid of tiles of
bounded size. Each task emits only the top-k rows per query.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txnlake.llm.arrays import (
    Batches,
    lengths_to_offsets,
    positions_in_segments,
    find_runs,
)
from txnlake.llm.columns import indices
from txnlake.operators.joins import lookup_join
from txnlake.sources.scratch import materialize

# The loss is the negated score, so sorting by (loss, vec_id) puts the nearest neighbour first.
_NEIGHBOUR = pa.struct({"loss": pa.float64(), "vec_id": pa.int64()})
_FOUND = pa.schema({"query_id": pa.int64(), "nearest": pa.list_(_NEIGHBOUR)})
# Each query's results are merged in two stages; the first combines groups of this many tasks.
_TASKS_PER_LANE = 256
_QUERIES_AT_ONCE = 512
_PAIRS_AT_ONCE = 8192
_PAIRS_HELD = 1 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert Arrow lists to float64 matrix rows, truncated or zero-padded to ``dimension``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimension, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def rerank(
    rows: DataFrame,
    probes: DataFrame,
    dimension: int,
    k: int,
    tables: int,
    tile_rows: int,
) -> DataFrame:
    """Return the ``k`` ``nearest`` rows per ``query_id`` as (loss, vec_id), excluding self-matches.

    ``rows`` has ``cell``, ``id``, ``vector`` and ``bucket``, once per vector in each of ``tables``.
    ``probes`` replaces ``bucket`` with the array of ``buckets`` that the query probes in the cell.
    """
    tagged_cells = rows.select("cell", F.lit(True).alias("is_row")).unionByName(
        probes.select("cell", F.lit(False).alias("is_row"))
    )
    grid_sizes = tagged_cells.groupBy("cell").agg(
        F.ceil(F.count_if("is_row") / tile_rows).cast("int").alias("row_parts"),
        F.ceil(F.count_if(~F.col("is_row")) / tile_rows)
        .cast("int")
        .alias("query_parts"),
    )
    skewed_cells = materialize(
        grid_sizes.where("row_parts > 1 OR query_parts > 1"), "grids"
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        joined = lookup_join(df, skewed_cells, ["cell"]).fillna(
            1, ["row_parts", "query_parts"]
        )
        return joined.select(
            *(F.col(name).alias(name) for name in df.columns),
            F.pmod(F.hash("id"), F.col(f"{side}_parts")).alias(f"{side}_part"),
            F.explode(indices(F.col(f"{other_side}_parts"))).alias(
                f"{other_side}_part"
            ),
        ).groupBy("cell", "row_part", "query_part")

    def score_tile(candidates: pa.Table, tile_probes: pa.Table) -> pa.Table:
        if not candidates.num_rows:
            return _FOUND.empty_table()
        results = [
            pairs.to_lists()
            for pairs in _Tile(candidates, dimension, k).search(tile_probes)
        ]
        return pa.Table.from_batches(results, _FOUND)

    def combine(batches: Batches) -> Batches:
        return _local_top_k(map(_Pairs.from_lists, batches), k)

    schema = from_arrow_schema(_FOUND)
    tiles = group_by_tile(rows, "row", "query").cogroup(
        group_by_tile(probes, "query", "row")
    )
    return _merge_top_k(
        tiles.applyInArrow(score_tile, schema).mapInArrow(combine, schema), k, tables
    )


def rank_in_place(
    rows: DataFrame, queries: pa.Table, dimension: int, k: int, tile_rows: int
) -> DataFrame:
    """Run a brute-force top-k search, equivalent to ``rerank`` with every row probed.

    ``queries`` is a bounded table of ``id`` and ``vector`` sent to every task, so ``rows`` is not
    shuffled.
    """
    probes = queries.append_column("buckets", pa.repeat([0], len(queries)))

    def score_partition(batches: Batches) -> Batches:
        tiles = (
            _Tile(pa.table(batch.slice(start, tile_rows)), dimension, k)
            for batch in batches
            for start in range(0, batch.num_rows, tile_rows)
        )
        return _local_top_k(
            (pairs for tile in tiles for pairs in tile.search(probes)), k
        )

    candidates = rows.select("id", "vector", F.lit(0).alias("bucket"))
    return _merge_top_k(
        candidates.mapInArrow(score_partition, from_arrow_schema(_FOUND)), k, 1
    )


def _local_top_k(tile_results: Iterable["_Pairs"], k: int) -> Batches:
    """Reduce a task's tile results to ``k`` rows per query, flushing early to bound memory."""
    buffer, count = [], 0
    for pairs in tile_results:
        buffer.append(pairs)
        count += len(pairs.loss)
        if count > _PAIRS_HELD:
            top_k = _Pairs.best_of(buffer, k)
            buffer, count = [top_k], len(top_k.loss)
            if count > _PAIRS_HELD // 2:
                yield top_k.to_lists()
                buffer, count = [], 0
    if buffer:
        yield _Pairs.best_of(buffer, k).to_lists()


def _merge_top_k(results: DataFrame, k: int, tables: int) -> DataFrame:
    """Merge each query's partial results into its top ``k``. A row occurs at most once per table."""
    ranked = F.sort_array(F.flatten(F.collect_list("nearest")))
    top_k = F.slice(F.array_distinct(F.slice(ranked, 1, k * tables)), 1, k).alias(
        "nearest"
    )
    with_lane = results.withColumn(
        "lane", F.floor(F.spark_partition_id() / _TASKS_PER_LANE)
    )
    return (
        with_lane.groupBy("query_id", "lane").agg(top_k).groupBy("query_id").agg(top_k)
    )


class _Pairs(NamedTuple):
    """Scored (query, row) pairs."""

    query_id: np.ndarray
    loss: np.ndarray
    vec_id: np.ndarray

    @classmethod
    def best_of(cls, parts: Iterable["_Pairs"], k: int) -> "_Pairs":
        """Return the ``k`` nearest distinct rows per query, sorted by query and then by loss."""
        query_id, loss, vec_id = map(np.concatenate, zip(*parts))
        order = np.lexsort((vec_id, loss, query_id))
        is_duplicate = (np.diff(query_id[order]) == 0) & (np.diff(vec_id[order]) == 0)
        order = np.delete(order, np.flatnonzero(is_duplicate))
        top_k_idx = order[positions_in_segments(find_runs(query_id[order])[1]) < k]
        return cls(query_id[top_k_idx], loss[top_k_idx], vec_id[top_k_idx])

    def to_lists(self) -> pa.RecordBatch:
        """Group the pairs into one list per query. They must be in ``best_of`` order."""
        starts, counts = find_runs(self.query_id)
        nearest = pa.StructArray.from_arrays([self.loss, self.vec_id], type=_NEIGHBOUR)
        lists = pa.ListArray.from_arrays(lengths_to_offsets(counts), nearest)
        return pa.record_batch([self.query_id[starts], lists], _FOUND)

    @classmethod
    def from_lists(cls, batch: pa.RecordBatch) -> "_Pairs":
        """Flatten the output of ``to_lists`` back into pairs."""
        lists = batch["nearest"]
        query_id = np.repeat(
            batch["query_id"].to_numpy(), lists.value_lengths().to_numpy()
        )
        return cls(query_id, *(field.to_numpy() for field in lists.flatten().flatten()))


class _Tile:
    """The rows of one tile, ordered by bucket."""

    def __init__(self, rows: pa.Table, dimension: int, k: int) -> None:
        rows = rows.sort_by("bucket")
        self.k = k
        self.ids = rows["id"].to_numpy()
        self.buckets = rows["bucket"].to_numpy()
        self.vectors = to_matrix(rows["vector"], dimension)

    def search(self, probes: pa.Table) -> Iterator[_Pairs]:
        """Yield the nearest rows in the probed buckets, one batch of queries at a time."""
        for start in range(0, probes.num_rows, _QUERIES_AT_ONCE):
            yield _Pairs.best_of(
                [self._score(probes.slice(start, _QUERIES_AT_ONCE))], self.k
            )

    def _score(self, probes: pa.Table) -> _Pairs:
        ids = probes["id"].to_numpy()
        queries = to_matrix(probes["vector"], self.vectors.shape[1])
        query_idx, row_idx = self._shortlist(
            ids, queries, probes["buckets"].combine_chunks()
        )
        # Matrix product rounding depends on shape. Sum in order so equal vectors get equal scores.
        loss = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_AT_ONCE):
            chunk = slice(start, start + _PAIRS_AT_ONCE)
            products = queries[query_idx[chunk]] * self.vectors[row_idx[chunk]]
            loss[chunk] = 0.0 - products.cumsum(axis=1)[:, -1]
        return _Pairs(ids[query_idx], loss, self.ids[row_idx])

    def _shortlist(
        self, ids: np.ndarray, queries: np.ndarray, bucket_lists: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, row) indices scoring at least the query's k-th best, within tolerance."""
        buckets = bucket_lists.flatten().to_numpy()
        probe_idx = bucket_lists.value_parent_indices().to_numpy()
        order = np.argsort(buckets)
        buckets = buckets[order]
        probe_idx = probe_idx[order]
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(self.vectors).max()
        top_k = np.full((len(ids), self.k), -np.inf)
        pairs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start, count in zip(*find_runs(buckets)):
            active_idx = probe_idx[start : start + count]
            low, high = self.buckets.searchsorted([buckets[start], buckets[start] + 1])
            not_self = ids[active_idx, None] != self.ids[low:high]
            scores = np.where(
                not_self, queries[active_idx] @ self.vectors[low:high].T, -np.inf
            )
            top_k[active_idx] = np.partition(
                np.hstack([scores, top_k[active_idx]]), -self.k
            )[:, -self.k :]
            pos, row_idx = np.nonzero(
                not_self
                & (scores >= (top_k[active_idx, 0] - tolerance[active_idx])[:, None])
            )
            pairs.append((active_idx[pos], low + row_idx, scores[pos, row_idx]))
        query_idx, row_idx, scores = map(np.concatenate, zip(*pairs))
        is_candidate = scores >= (top_k[:, 0] - tolerance)[query_idx]
        return query_idx[is_candidate], row_idx[is_candidate]
