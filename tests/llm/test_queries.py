"""Tests for corpus queries on real tables against reference SQL, brute force or held-out labels."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, physical_plan
from txnlake.functions.columns import fraction_where
from txnlake.llm import queries
from txnlake.llm.quality import build_quality_report


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL),
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
    ],
    ids=["near_duplicates", "quality", "lines"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert assert_matches_sql(query(spark, folder), sql, folder)


def test_language_detection_is_accurate_on_held_out_documents(spark, folder):
    predictions_df = queries.predicted_languages(spark, folder).where("held_out")
    labeled_df = predictions_df.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    assert (
        labeled_df.agg(fraction_where(F.col("lang") == F.col("lang_pred"))).first()[0]
        > 0.98
    )


def test_quality_policy_agrees_with_labels(spark, folder):
    verdicts_df = queries.quality_verdicts(spark, folder).where("n_words >= 50")
    labeled_df = verdicts_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(fraction_where(F.col("kept"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.25


def test_nearest_embeddings_meet_recall_target(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[query_idx], ids[n])
        for query_idx in query_indices
        for n in np.argsort(-scores[query_idx])[:20]
    }
    actual = queries.nearest_embeddings(spark, str(data_dir / "sf0.1")).collect()
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.93 * len(
        expected
    )


def test_packed_token_counts_match_token_store(spark, folder):
    pieces_df = queries.packed_pieces(spark, folder)
    stored_counts = (
        queries.stored_token_ids(spark, folder).select("doc_id", "n_tokens").collect()
    )
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == dict(
        stored_counts
    )
    sequence_count = pieces_df.select("sequence_id").distinct().count()
    assert (
        sequence_count
        <= 1.01 * sum(row.n_tokens for row in stored_counts) / queries.SEQUENCE_TOKENS
    )


def test_source_mix_is_within_one_percent_of_targets(spark, folder):
    totals = (
        queries.source_mix(spark, folder)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert totals and all(
        sampled == pytest.approx(target, rel=0.01) for _, target, sampled in totals
    )


def test_quality_secret_and_line_scans_use_no_python_udfs(spark, folder):
    quality_plan = physical_plan(
        build_quality_report(queries.read_table(spark, folder, "documents"))
    )
    assert (
        "Exchange" not in quality_plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in quality_plan
    )
    scan_dfs = queries.secret_findings(spark, folder), queries.deduplicated_lines(
        spark, folder
    )
    assert not re.search(
        "Python|Pandas|Arrow", quality_plan + "".join(map(physical_plan, scan_dfs))
    )
