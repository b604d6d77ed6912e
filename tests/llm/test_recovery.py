"""Tests that operators with a shuffle return the same rows despite repeated shuffle file loss."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_rows
from tests.failures import losing_shuffles
from txnlake.llm import queries
from txnlake.llm.chat import format_conversations


def conversations_in_parts(spark: SparkSession, folder: str) -> DataFrame:
    turns_df = queries.read_table(spark, folder, "conversations")
    return format_conversations(turns_df, turns_per_part=3)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.packed_pieces,
        conversations_in_parts,
        queries.predicted_languages,
        queries.stored_token_ids,
        queries.nearest_embeddings,
        queries.source_mix,
        queries.secret_findings,
        queries.deduplicated_lines,
    ],
)
def test_shuffle_file_loss_does_not_change_results(
    spark, data_dir, configure, no_broadcasts, query
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folder = str(data_dir / "sf0.001")
    expected = query(spark, folder).collect()
    with losing_shuffles(spark):
        assert_same_rows(query(spark, folder), expected)
    assert expected
