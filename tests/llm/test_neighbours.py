"""Test cross-polytope LSH search against brute-force inner products."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.rows import create_df
from txnlake.llm import reranking
from txnlake.llm.cross_polytope import CrossPolytopeHash, rotate
from txnlake.llm.neighbours import VectorIndex, measure_recall
from txnlake.llm.reranking import rank_in_place

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_pseudo_rotation_preserves_inner_products():
    rng = np.random.default_rng(0)
    columns = rng.normal(size=(32, 5))
    rotated = rotate(columns, rng.choice([-1.0, 1.0], (3, 32, 1)))
    assert np.allclose(rotated.T @ rotated, columns.T @ columns) and not np.allclose(
        rotated, columns
    )


def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets():
    vectors = np.random.default_rng(1).normal(size=(20, 31))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hasher = CrossPolytopeHash(31, 1.0, tables=3, buckets=700, seed=0)
    probes = hasher.of_queries(vectors, 1000)
    assert hasher.buckets == 640 and (probes[:, :, 0] == hasher.of_rows(vectors)).all()
    assert sorted(probes[0].ravel()) == list(range(3 * 640))
    assert (hasher.of_queries(vectors, 9) == probes[:, :, :9]).all()


def test_meets_recall_target_with_varying_norms_and_skewed_bucket(spark, no_broadcasts):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[::3] = vectors[0] * 3
    expected = []
    for query_id in range(0, 3000, 7):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            n for n in np.argsort(-scores, kind="stable")[:11].tolist() if n != query_id
        ][:10]
        expected += [
            (query_id, rank, n, float(scores[n]))
            for rank, n in enumerate(top_k, start=1)
        ]

    df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = VectorIndex(df, bucket_rows=8, tile_rows=128)
    queries = df.filter("vec_id % 7 = 0")
    exact = index.search_exactly(queries, 10).cache()
    assert_same_rows(exact, expected)
    approximate = index.search(queries, 10, sample=64)
    assert measure_recall(approximate, exact) >= 0.9
    results = approximate.collect()
    assert (
        len(results)
        == len({(row.query_id, row.vec_id) for row in results})
        == len(expected)
    )
    assert all(
        np.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id]) for r in results
    )
    exact.unpersist()


@pytest.mark.parametrize("pairs_held", [20, 50, 1 << 20])
def test_small_query_batch_is_ranked_exactly_across_tiles_and_tasks(
    spark, monkeypatch, pairs_held
):
    monkeypatch.setattr(reranking, "_PAIRS_HELD", pairs_held)
    vectors = np.random.default_rng(3).integers(-3, 4, (400, 5)).astype(float)
    df = create_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    queries = pa.table({"id": [0, 7, 399], "vector": vectors[[0, 7, 399]].tolist()})
    results = dict(
        rank_in_place(df.repartition(3), queries, 5, 6, tile_rows=16).collect()
    )
    assert sorted(results) == [0, 7, 399]
    for query_id, neighbours in results.items():
        candidates = [
            (-score, n)
            for n, score in enumerate(vectors @ vectors[query_id])
            if n != query_id
        ]
        assert list(map(tuple, neighbours)) == sorted(candidates)[:6]


def test_skips_invalid_rows_and_backfills_incomplete_results(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [-float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = with_conflicting_columns(
        create_df(spark, [*rows, *enumerate(invalid_vectors, start=4)], VECTORS_SCHEMA)
    )
    assert_same_rows(
        VectorIndex(vectors).search(vectors, 5, probes=1),
        [(1, 1, 3, 0.0), (1, 2, 2, -2.0), (2, 1, 3, 0.0), (2, 2, 1, -2.0)]
        + [(3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["no_row", "one_row"])
def test_empty_or_single_row_index_returns_no_neighbours(spark, rows):
    vectors = create_df(spark, rows, VECTORS_SCHEMA)
    assert VectorIndex(vectors).search(vectors, 3).collect() == []
