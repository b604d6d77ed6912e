"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import with_conflicting_columns
from tests.rows import create_df
from txnlake.sources.filesystem import Folder
from txnlake.sources.scratch import materialize, get_shared_root


def test_injected_documents_are_dropped_at_expected_stage(
    spark, data_dir, tmp_path, plain_ids
):
    table = pq.read_table(data_dir / "sf0.001/documents.parquet")
    texts = table["text"].to_pylist()
    base_text = max(texts, key=lambda text: len(set(text.split("\n"))))
    # Synthetic data: three texts in no known language, an exact duplicate and a near-duplicate.
    injected_texts = [
        None,
        "12 34",
        "漢字 仮名",
        base_text,
        base_text.replace("\n", " ") + " more",
    ]
    injected_rows = [
        {"doc_id": 1000 + n, "text": text} for n, text in enumerate(injected_texts)
    ]
    combined_table = pa.concat_tables(
        [table, pa.Table.from_pylist(injected_rows, table.schema)]
    )
    pq.write_table(combined_table, tmp_path / "documents.parquet")

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == table.column_names
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        outputs.append(docs_df.collect())
    known_lang_ids, line_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        {row.doc_id for row in rows} for rows in outputs
    )
    assert known_lang_ids == {*range(len(texts)), 1003, 1004}
    assert 1003 not in line_dedup_ids and 1004 in line_dedup_ids - near_dedup_ids
    assert (
        len(near_dedup_ids) > 0.8 * len(texts)
        and packed_ids == mixed_ids < near_dedup_ids
    )
    assert all(row.n_chars == len(row.text) and row.lang for row in outputs[1])

    expected, actual = Counter(), Counter()
    for row in outputs[3]:
        expected.update(
            (row.doc_id, *token) for token in enumerate([*plain_ids(row.text), 2])
        )
    for row in outputs[4]:
        ids = np.frombuffer(row.ids, "<u2").tolist()
        actual.update((row.doc_id, *token) for token in enumerate(ids, row.start))
    assert actual == expected and len(outputs[3]) > len(mixed_ids)
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        outputs[4]
    )


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    empty_table = pq.read_table(data_dir / "sf0.001/documents.parquet").slice(0, 0)
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stages_handle_nulls_duplicates_and_conflicting_columns(spark):
    # Synthetic test data.
    text = "one line\nthe other line\nthe last line"
    rows = [(1, text, "en", "a", 0)] * 2 + [
        (None, text, None, None, None),
        (2, None, "en", "a", 0),
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs_df = with_conflicting_columns(create_df(spark, rows, schema)).withColumn(
        "score", F.lit("high")
    )
    outputs = [stage(spark, docs_df, "") for _, stage in corpus_pipeline.STAGES]
    assert {tuple(result_df.columns) for result_df in outputs[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    assert [
        Counter(row.doc_id for row in result_df.collect()) for result_df in outputs
    ] == [
        {1: 2, None: 1},
        {None: 1},
        {1: 1, None: 1, 2: 1},
        {1: 2, None: 1, 2: 1},
        {1: 2, None: 1, 2: 1},
    ]


def test_run_retains_only_input_and_final_stage_output(spark, tmp_path, monkeypatch):
    pq.write_table(pa.table({"doc_id": [1, 2]}), tmp_path / "documents.parquet")
    stages = [(f"copy{n}", lambda spark, docs_df, sf_dir: docs_df) for n in range(3)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 2
    (remaining_path,) = Folder(spark, get_shared_root(spark)).glob(
        "txnlake-stage-copy*"
    )
    assert "copy2" in remaining_path and (tmp_path / "documents.parquet").exists()
