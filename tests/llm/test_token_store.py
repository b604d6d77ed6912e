"""Tests for lossless token store round trips and the perfect hash index."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.failures import Stopped
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.rows import column, create_df
from txnlake.llm.perfect_hash import PerfectHash
from txnlake.llm.token_files import TokenFiles
from txnlake.llm.token_store import TokenStore, write_token_store
from txnlake.llm.tokenizing import ID_TYPE, Encoder


@pytest.mark.parametrize("count", [0, 1, 63, 64, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.int64) * 4096 - 1000
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) <= count / 2 + 200


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([1, 1]))


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_store_writes_tokens_in_order_and_supports_lookup_by_doc_id(
    spark, tmp_path, configure, vocabulary, plain_ids, end_id, id_type
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(30)) for _ in range(300)),
    ]
    rows = list(zip(rng.sample(range(-(1 << 61), 1 << 61), len(texts)), texts))
    path = tmp_path / "a störe"
    null_and_duplicate_rows = [(None, "no id"), rows[3], (rows[4][0], "zzz")]
    encoder = Encoder(spark, vocabulary, end_id)
    write_token_store(
        create_documents_df(spark, rows + null_and_duplicate_rows),
        path,
        encoder,
        keys_per_part=25,
    )

    expected, token_stream = [], []
    for doc_id, text in sorted(rows):
        ids = [*plain_ids(text), end_id]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, ID_TYPE).tobytes())
        )
        token_stream += ids
    shards = sorted(path.glob("shard-*.bin"))
    assert len(shards) > 1
    assert (
        np.concatenate([np.fromfile(shard, id_type) for shard in shards]).tolist()
        == token_stream
    )

    store = TokenStore(spark, path)
    assert_same_rows(store.read(), expected)
    assert store.get(rows[5][0]).tolist() == [*plain_ids(rows[5][1]), end_id]
    assert all(store.get(missing_id) is None for missing_id in range(200))
    lookup_df = create_df(
        spark, [(rows[7][0],), (rows[7][0],), (1,), (None,)], "doc_id bigint"
    )
    assert column(store.read(lookup_df), "doc_id") == [rows[7][0]] * 2


def test_skewed_doc_id_is_deduplicated_before_range_partitioning(
    spark, tmp_path, monkeypatch, vocabulary, plain_ids
):
    docs_df = create_documents_df(
        spark, [(max(n, 1000), f"text {n}") for n in range(3000)]
    )
    row_counts = []
    original_repartition = type(docs_df).repartitionByRange

    def spy_repartition(df, *keys):
        row_counts.append(df.count())
        return original_repartition(df, *keys)

    monkeypatch.setattr(type(docs_df), "repartitionByRange", spy_repartition)
    store = write_token_store(
        docs_df, tmp_path / "store", Encoder(spark, vocabulary, 0)
    )
    assert row_counts == [store.manifest["documents"]] == [2000]
    assert store.get(1000).tolist() == [*plain_ids("text 0"), 0]


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path, vocabulary):
    args = (
        create_documents_df(spark, []),
        tmp_path / "store",
        Encoder(spark, vocabulary, 0),
    )
    store = write_token_store(*args)
    assert store.read().collect() == [] and store.get(1) is None
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_failed_task_attempt_preserves_existing_shard(tmp_path):
    files = TokenFiles(tmp_path.as_uri(), "<u2")
    with files.create_shard(0) as stream:
        stream.write(b"\1\0\2\0")
    with pytest.raises(Stopped), files.create_shard(0) as stream:
        stream.write(b"\1\0")
        raise Stopped
    assert [file.name for file in tmp_path.iterdir()] == ["shard-000000.bin"]
    assert files.read_ids(0, np.array([0]), np.array([2])).tolist() == [1, 2]
    with pytest.raises(OSError, match="shorter"):
        files.read_ids(0, np.array([1]), np.array([2]))
