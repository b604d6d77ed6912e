"""Approximate maximum inner product search (MIPS).

Each row is hashed into one bucket in each of several cross-polytope LSH tables. A query probes its
most promising buckets, and the candidates found there are scored exactly. The number of probes
needed depends on the data, so it is tuned to a target recall on a bounded sample of queries.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.arrays import Batches, lengths_to_offsets, find_runs
from txnlake.llm.cross_polytope import CrossPolytopeHash
from txnlake.llm.reranking import rank_in_place, rerank, to_matrix
from txnlake.operators.latest import get_max_row_per_key, resolve_duplicates
from txnlake.sources.scratch import materialize

# Approximate number of vector components or probes in each slice of vectors being hashed.
_MAX_SLICE_ELEMENTS = 1 << 17


class VectorIndex:
    """An LSH index over the valid rows of ``vectors``, stored in the session's shared directory.

    A row is excluded from both queries and results if its id is null or its vector is null, zero,
    or has a null or non-finite component. Shorter vectors are treated as zero-padded. Rows with the
    same id are deduplicated by keeping the vector that sorts highest.

    Each of the ``tables`` hash tables is sized for about ``bucket_rows`` rows per bucket. A task
    scores about ``tile_rows`` rows at a time, regardless of bucket skew.
    """

    def __init__(
        self,
        vectors: DataFrame,
        tables: int = 4,
        bucket_rows: int = 128,
        tile_rows: int = 4096,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> None:
        self._id_col = id_col
        self._vector_col = vector_col
        self._tile_rows = tile_rows
        valid_vectors = self._usable(vectors)
        norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        self.size, dimension, max_norm = valid_vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        self.hash = hasher = CrossPolytopeHash(
            dimension or 1, max_norm or 1.0, tables, self.size // bucket_rows, seed
        )

        def assign_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
            buckets = hasher.of_rows(to_matrix(batch["vector"], hasher.dimension))
            bucket_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * tables, buckets.ravel()
            )
            return batch.append_column("buckets", bucket_lists)

        hashed_vectors = _map_in_slices(
            valid_vectors, assign_buckets, hasher.dimension, "buckets array<bigint>"
        )
        self._rows = materialize(hashed_vectors, "vectors")

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.97,
        sample: int = 256,
        probes: int | None = None,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

        Results exclude the query's own id, and ties are broken by the smaller id. ``probes`` is the
        number of probes per table and defaults to the fewest that reach ``target_recall`` on
        ``sample`` queries. Queries with fewer than ``k`` results fall back to exact search.
        """
        valid_queries = materialize(self._usable(queries), "queries")
        probes = probes or self._fit_probes(valid_queries, k, target_recall, sample)
        results = materialize(
            self._probe(valid_queries, k, probes).filter(F.size("nearest") == k),
            "found",
        )
        fallback_queries = valid_queries.join(
            results, F.col("id") == F.col("query_id"), "left_anti"
        )
        return _explode_ranked_neighbours(
            results
            if fallback_queries.isEmpty()
            else results.unionByName(self._scan(fallback_queries, k))
        )

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact results that ``search`` approximates, using a blockwise brute-force scan."""
        return _explode_ranked_neighbours(self._scan(self._usable(queries), k))

    def _usable(self, vectors: DataFrame) -> DataFrame:
        rows = vectors.select(
            F.col(self._id_col).cast("bigint").alias("id"),
            F.col(self._vector_col).alias("vector"),
        )
        is_finite = F.forall(
            "vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
        )
        valid_rows = rows.dropna().filter(
            is_finite & F.exists("vector", lambda x: x != 0)
        )
        return resolve_duplicates(
            valid_rows, "id", lambda df: get_max_row_per_key(df, ["id"], [])
        )

    def _scan(self, queries: DataFrame, k: int) -> DataFrame:
        constant_key = F.lit(0).cast("bigint")
        index_rows = self._rows.select(
            "id", "vector", constant_key.alias("cell"), constant_key.alias("bucket")
        )
        query_probes = queries.select(
            "id",
            "vector",
            constant_key.alias("cell"),
            F.array(constant_key).alias("buckets"),
        )
        return rerank(
            index_rows, query_probes, self.hash.dimension, k, 1, self._tile_rows
        )

    def _probe(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        hasher = self.hash
        # Size cells at half a tile on average so that only skewed cells need splitting.
        num_cells = hasher.tables * (1 + 2 * self.size // self._tile_rows)

        def route_queries(batch: pa.RecordBatch) -> pa.RecordBatch:
            vectors = to_matrix(batch["vector"], hasher.dimension)
            buckets = hasher.of_queries(vectors, probes).reshape(len(batch), -1)
            query_cell_keys = (
                np.arange(len(batch))[:, None] * num_cells + buckets % num_cells
            ).ravel()
            order = np.argsort(query_cell_keys)
            starts, counts = find_runs(query_cell_keys[order])
            query_indices, cell_ids = np.divmod(
                query_cell_keys[order[starts]], num_cells
            )
            bucket_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(counts), buckets.ravel()[order]
            )
            return (
                batch.take(query_indices)
                .append_column("cell", cell_ids)
                .append_column("buckets", bucket_lists)
            )

        elements_per_row = max(hasher.dimension, probes * hasher.tables)
        query_probes = _map_in_slices(
            queries,
            route_queries,
            elements_per_row,
            "cell bigint, buckets array<bigint>",
        )
        index_rows = self._rows.select(
            "id", "vector", F.explode("buckets").alias("bucket")
        )
        index_rows = index_rows.withColumn("cell", F.col("bucket") % num_cells)
        return rerank(
            index_rows,
            query_probes,
            hasher.dimension,
            k,
            hasher.tables,
            self._tile_rows,
        )

    def _fit_probes(
        self, queries: DataFrame, k: int, target_recall: float, sample: int
    ) -> int:
        """Return the fewest probes per table that reach ``target_recall`` on a sample of queries."""
        query_sample = (
            queries.orderBy(F.xxhash64("id"), "id")
            .limit(sample)
            .toArrow()
            .sort_by("id")
        )
        if not query_sample.num_rows:
            return 1
        exact_results = rank_in_place(
            self._rows, query_sample, self.hash.dimension, k, self._tile_rows
        )
        ground_truth = _explode_ranked_neighbours(exact_results).select(
            "query_id", F.col("vec_id").alias("id")
        )
        # Collects at most sample * k rows to the driver.
        neighbours = (
            self._rows.join(F.broadcast(ground_truth), "id")
            .select("query_id", "buckets")
            .collect()
        )
        if not neighbours:
            return 1
        vectors = to_matrix(query_sample["vector"], self.hash.dimension)
        query_indices = (
            query_sample["id"]
            .to_numpy()
            .searchsorted([row.query_id for row in neighbours])
        )
        neighbour_buckets = np.array([row.buckets for row in neighbours])

        def find_first_hit_ranks(query_index: int, probes: int) -> np.ndarray:
            probed_buckets = self.hash.of_queries(
                vectors[query_index : query_index + 1], probes
            )
            hits = (
                neighbour_buckets[query_indices == query_index, :, None]
                == probed_buckets
            ).any(axis=1)
            return np.where(hits.any(axis=1), hits.argmax(axis=1), probes) + 1

        probe_limit = 64
        while True:
            hit_ranks = np.concatenate(
                [find_first_hit_ranks(i, probe_limit) for i in range(len(vectors))]
            )
            if (
                required_probes := int(
                    np.quantile(hit_ranks, target_recall, method="inverted_cdf")
                )
            ) <= probe_limit:
                return required_probes
            probe_limit *= 4


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` pairs in ``results``, or 1 if ``ground_truth`` is empty."""
    pairs = ground_truth.select("query_id", "vec_id").join(
        results, ["query_id", "vec_id"], "left"
    )
    hits, total = pairs.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


def _map_in_slices(
    vectors: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    elements_per_row: int,
    added_schema: str,
) -> DataFrame:
    """Apply ``transform`` to batch slices sized according to ``elements_per_row``.

    ``added_schema`` is the DDL for the columns that ``transform`` appends.
    """
    slice_rows = 1 + _MAX_SLICE_ELEMENTS // elements_per_row

    def transform_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                yield transform(batch.slice(start, slice_rows))

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
    return vectors.mapInArrow(transform_batches, f"{input_schema}, {added_schema}")


def _explode_ranked_neighbours(results: DataFrame) -> DataFrame:
    return results.select("query_id", F.posexplode("nearest")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.vec_id").alias("vec_id"),
        (0.0 - F.col("col.loss")).alias("score"),
    )
