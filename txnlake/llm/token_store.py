"""Token ids in raw binary shards, with constant-time access by document id.

A store is a directory. Shards hold the documents in ascending id order, and index partitions map
each id to its shard, offset and length; see ``token_files`` for both formats. ``keys/`` lists the
ids in Parquet, since a perfect hash cannot enumerate its keys. ``manifest.json`` is written last
and serves as the commit marker.
"""

import json
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.arrays import (
    Batches,
    from_bytes,
    lengths_to_offsets,
    find_runs,
    use_small_batches,
)
from txnlake.llm.columns import text_or_empty
from txnlake.llm.token_files import TokenFiles, get_index_partition
from txnlake.llm.tokenizing import ID_TYPE, Encoder
from txnlake.operators.latest import resolve_duplicates
from txnlake.sources.filesystem import Folder, ManagedFolder

_MANIFEST = "manifest.json"
_ENTRY_SCHEMA = "doc_id bigint, shard int, offset bigint, length bigint"
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    keys_per_part: int = 1 << 18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> "TokenStore":
    """Tokenize ``docs`` into a new store at ``path``, which must be accessible to all executors.

    Each task writes one shard covering a range of document ids. Token ids use two bytes if they
    all fit, otherwise four. ``keys_per_part`` is the approximate maximum number of documents per
    index partition.

    Null or empty text is stored as just the end token. Rows with a null id are dropped, since they
    could not be looked up. Duplicate ids resolve to the minimum text; partial aggregation in each
    task keeps a hot key from skewing a shard. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = ManagedFolder(spark, path)
    files = TokenFiles(folder.uri, encoder.narrowest_type.str)
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    ).filter("doc_id IS NOT NULL")
    deduped_df = resolve_duplicates(texts, "doc_id", _deduplicate_by_doc_id)
    sorted_df = deduped_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written_df = sorted_df.mapInArrow(
        lambda batches: _write_shard(batches, encoder, files), _ENTRY_SCHEMA
    )
    with use_small_batches(spark):
        written_df.write.parquet(folder.path_of("keys"))

    entries_df = spark.read.schema(_ENTRY_SCHEMA).parquet(folder.path_of("keys"))
    shard_stats = sorted(
        entries_df.groupBy("shard").agg(F.count("*"), F.sum("length")).collect()
    )
    num_docs = sum(count for _, count, _ in shard_stats)
    num_partitions = max(len(shard_stats), -(-num_docs // keys_per_part), 1)
    _write_index(entries_df, files, num_partitions)

    shard_starts = accumulate(
        (num_tokens for _, _, num_tokens in shard_stats), initial=0
    )
    manifest = {
        "id_type": files.id_type.str,
        "end_id": encoder.end_id,
        "documents": num_docs,
        "index_parts": num_partitions,
        "shards": [
            {"shard": shard, "start": start, "tokens": num_tokens}
            for (shard, _, num_tokens), start in zip(shard_stats, shard_starts)
        ],
    }
    folder.mark(_MANIFEST, json.dumps(manifest))
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a store committed by ``write_token_store``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self.manifest = json.loads(self._folder.read_note(_MANIFEST))
        self._files = TokenFiles(self._folder.uri, self.manifest["id_type"])

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None, using O(1) small reads and no Spark job."""
        key = np.array([doc_id], np.int64)
        _, slots = self._files.find(
            get_index_partition(key, self.manifest["index_parts"])[0], key
        )
        if not len(slots):
            return None
        return self._files.read_ids(slots["shard"][0], slots["offset"], slots["length"])

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return self._folder.spark.read.schema("doc_id bigint").parquet(
            self._folder.path_of("keys")
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored id in ``keys``.

        Reads all documents if ``keys`` is omitted. ``start`` is the document's global token offset,
        and ``ids`` are little-endian unsigned 32-bit integers. Only keys and index entries are
        shuffled; each shard is then read in ascending offset order.
        """
        files = self._files
        shard_starts = {
            shard["shard"]: shard["start"] for shard in self.manifest["shards"]
        }
        requested_df = (self.keys() if keys is None else keys).select(
            F.col("doc_id").cast("bigint")
        )
        return (
            _repartition_for_index(requested_df.dropna(), self.manifest["index_parts"])
            .mapInArrow(lambda batches: _find_entries(batches, files), _ENTRY_SCHEMA)
            .repartitionById(max(shard_starts, default=0) + 1, "shard")
            .sortWithinPartitions("offset")
            .mapInArrow(
                lambda batches: _read_shard(batches, files, shard_starts),
                "doc_id bigint, start bigint, n_tokens bigint, ids binary",
            )
        )


def _deduplicate_by_doc_id(texts: DataFrame) -> DataFrame:
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"))


def _write_shard(batches: Batches, encoder: Encoder, files: TokenFiles) -> Batches:
    chunks = encoder.chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with files.create_shard(shard) as stream:
        for batch in chain([first_chunk], chunks):
            ids, bounds = encoder.encode(batch["text"])
            stream.write(ids.astype(files.id_type))
            shards = np.full(batch.num_rows, shard)
            yield _build_entry_batch(
                batch["doc_id"], shards, tokens_written + bounds[:-1], np.diff(bounds)
            )
            tokens_written += len(ids)


def _build_entry_batch(
    doc_ids, shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    columns = [
        doc_ids,
        shards.astype(np.int32),
        offsets.astype(np.int64),
        lengths.astype(np.int64),
    ]
    return pa.record_batch(columns, names=["doc_id", "shard", "offset", "length"])


def _repartition_for_index(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition so that each row's Spark partition id equals its index partition id."""

    def add_partition_id(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "part", get_index_partition(batch["doc_id"].to_numpy(), num_partitions)
            )

    assigned_df = df.mapInArrow(
        add_partition_id, df.withColumn("part", F.lit(None).cast("int")).schema
    )
    return assigned_df.repartitionById(num_partitions, "part")


def _write_index(entries_df: DataFrame, files: TokenFiles, num_partitions: int) -> None:
    def write_partition(batches: Batches) -> Batches:
        if buffered := list(batches):
            files.write_index(
                TaskContext.get().partitionId(), pa.Table.from_batches(buffered)
            )
            yield buffered[0].select(["part"]).slice(0, 1)

    written = (
        _repartition_for_index(entries_df, num_partitions)
        .mapInArrow(write_partition, "part int")
        .collect()
    )
    empty_table = pa.Table.from_batches(
        [_build_entry_batch(*[np.empty(0, np.int64)] * 4)]
    )
    for partition_id in set(range(num_partitions)) - {row.part for row in written}:
        files.write_index(partition_id, empty_table)


def _find_entries(batches: Batches, files: TokenFiles) -> Batches:
    for batch in filter(len, batches):
        keys, slots = files.find(batch["part"][0].as_py(), batch["doc_id"].to_numpy())
        yield _build_entry_batch(keys, slots["shard"], slots["offset"], slots["length"])


def _read_shard(
    batches: Batches, files: TokenFiles, shard_starts: dict[int, int]
) -> Batches:
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(batch["length"].to_numpy())[:-1] // _TOKENS_PER_READ
        )
        for entries in map(batch.slice, *find_runs(chunk_ids)):
            shard = entries["shard"][0].as_py()
            offsets = entries["offset"].to_numpy()
            lengths = entries["length"].to_numpy()
            ids = files.read_ids(shard, offsets, lengths).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": shard_starts[shard] + offsets,
                    "n_tokens": lengths,
                    "ids": from_bytes(
                        ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.binary()
                    ),
                }
            )
