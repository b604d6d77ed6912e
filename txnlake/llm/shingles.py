"""Find the word shingles that occur in more than one document of a corpus.

A token is the 52-bit hash of a shingle. Documents are processed in batches of at most 4096, so an
*entry* (a token plus its document's index in the batch) fits in one 64-bit integer. Entries are
shuffled in packed messages to the task that counts their token range, then back to their batch if
the token is shared. A token that occurs more than once in a batch is pre-aggregated into a single
partial count, so very common shingles do not cause skew.

As the corpus grows, there are more ranges and fewer entries per message, down to one. Message
processing is therefore vectorized over whole columns, and a task counts one range at a time.
"""

from collections.abc import Iterator
from enum import IntEnum
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.arrays import (
    Batches,
    bytes_and_offsets,
    chunks,
    distinct,
    from_bytes,
    search_sorted,
    lengths_to_offsets,
    positions_in_segments,
    find_runs,
    splitmix64,
)
from txnlake.session import shuffle_partitions

_PLACE_BITS = np.uint64(12)
_PLACE_MASK = np.uint64(0xFFF)
_BATCH_ROWS = 4096
_BATCH_BYTES = 4 << 20
# Approximate upper bound on the input text size per token range.
_RANGE_BYTES = 24 << 20
# Maximum number of counting tasks, unless the session configures more shuffle partitions.
_MAX_TASKS = 1 << 15
_HELD_PER_PARCEL = 2048

_PARCEL_DDL = "route int, batch bigint, kind int, numbers binary, levels binary"


class _MessageKind(IntEnum):
    SINGLE = 0  # entries whose token occurs in only one document of the batch
    TALLY = 1  # partial counts of the other tokens: document count minus one replaces the index
    HELD = 2  # the entries of those tokens, passed through the counting tasks unchanged
    ROSTER = 3  # batch metadata: document ids followed by their token set sizes


class SharedTokens(NamedTuple):
    """A batch's document ``ids``, token set ``sizes`` and shared-token entries.

    ``place`` is an index into ``ids``. ``level`` is the floor of log2 of the token's document
    frequency in the corpus.
    """

    ids: np.ndarray
    sizes: np.ndarray
    place: np.ndarray
    token: np.ndarray
    level: np.ndarray


def count_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Count shingles in (doc_id, text) rows. Read each batch's output with ``decode_messages``."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = shuffle_partitions(texts.sparkSession)
    num_ranges = max(num_partitions, -(-total_bytes // _RANGE_BYTES))
    num_tasks = min(num_ranges, max(num_partitions, _MAX_TASKS))
    # Sort so that a retried task builds the same batches regardless of input row order.
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _emit_messages(batches, shingle_size, num_ranges),
            _PARCEL_DDL,
        )
        .repartitionById(num_tasks, F.col("route") % num_tasks)
        .sortWithinPartitions("route")
        .mapInArrow(_count_ranges, _PARCEL_DDL)
    )


def decode_messages(messages: pa.Table) -> SharedTokens:
    """Reassemble one batch's shared tokens from its ``count_shingles`` messages."""
    ordered = messages.sort_by("route")

    def get_column(name: str, kind: _MessageKind) -> pa.Array:
        return (
            ordered[name].filter(pc.equal(ordered["kind"], int(kind))).combine_chunks()
        )

    singletons, partial_counts, passthrough, metadata = (
        _unpack(get_column("numbers", kind))[0] for kind in _MessageKind
    )
    singleton_levels, count_levels = (
        bytes_and_offsets(get_column("levels", kind))[0]
        for kind in (_MessageKind.SINGLE, _MessageKind.TALLY)
    )
    passthrough_levels = count_levels[
        np.searchsorted(partial_counts >> _PLACE_BITS, passthrough >> _PLACE_BITS)
    ]
    entries = np.concatenate([singletons, passthrough])
    return SharedTokens(
        *np.split(metadata.view(np.int64), 2),
        place=(entries & _PLACE_MASK).astype(np.int64),
        token=(entries >> _PLACE_BITS).astype(np.int64),
        level=np.concatenate([singleton_levels, passthrough_levels]),
    )


def _build_entries(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct entries for a batch of texts."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.indices.to_numpy()]

    lengths = np.bincount(
        split.value_parent_indices().filter(is_word), minlength=len(texts)
    )
    offsets = lengths_to_offsets(lengths)
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    doc_idx = np.repeat(np.arange(len(texts)), counts)
    start = offsets[doc_idx] + positions_in_segments(counts)
    end = offsets[doc_idx + 1]
    tokens = np.zeros(len(doc_idx), np.uint64)
    for step in range(shingle_size):
        tokens = splitmix64(
            tokens + hashes.take(start + step, mode="clip") * (start + step < end)
        )
    return distinct(tokens << _PLACE_BITS | doc_idx.astype(np.uint64))


def _emit_messages(batches: Batches, shingle_size: int, num_ranges: int) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for batch_idx, batch in enumerate(
        chunks(batches, "text", _BATCH_BYTES, _BATCH_ROWS)
    ):
        entries = _build_entries(batch["text"], shingle_size)
        ids = batch["doc_id"].to_numpy()
        for kind, routes, values in _route_entries(
            entries, ids, num_ranges, hash((partition_id, batch_idx)) % num_ranges
        ):
            starts, lengths = find_runs(routes)
            headers = {
                "route": routes[starts].astype(np.int32),
                "batch": np.full(len(starts), partition_id << 32 | batch_idx, np.int64),
                "kind": np.full(len(starts), kind, np.int32),
            }
            yield _build_messages(pa.record_batch(headers), values, lengths)


def _route_entries(
    entries: np.ndarray, ids: np.ndarray, num_ranges: int, salt: int
) -> Iterator[tuple[_MessageKind, np.ndarray, np.ndarray]]:
    """Yield (kind, routes, values) per message kind, spreading pass-through data evenly."""
    starts, counts = find_runs(entries >> _PLACE_BITS)
    is_repeated = counts > 1
    partial_counts = entries[starts[is_repeated]] & ~_PLACE_MASK | (
        counts[is_repeated] - 1
    ).astype(np.uint64)
    for kind, values in (_MessageKind.SINGLE, entries[starts[~is_repeated]]), (
        _MessageKind.TALLY,
        partial_counts,
    ):
        yield kind, (values >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(
            32
        ), values

    sizes = np.bincount((entries & _PLACE_MASK).astype(np.int64), minlength=len(ids))
    yield _MessageKind.ROSTER, np.full(2 * len(ids), salt), np.concatenate([ids, sizes])
    passthrough = entries[np.repeat(is_repeated, counts)]
    yield _MessageKind.HELD, (
        salt + 1 + np.arange(len(passthrough)) // _HELD_PER_PARCEL
    ) % num_ranges, passthrough


def _count_ranges(batches: Batches) -> Batches:
    """Count tokens in messages sorted by route, keeping only one range in memory at a time."""
    runs = chain.from_iterable(
        map(batch.slice, *find_runs(batch["route"].to_numpy())) for batch in batches
    )
    for _, range_batches in groupby(runs, lambda run: run["route"][0].as_py()):
        yield from _count_range(range_batches)


def _count_range(batches: Batches) -> Batches:
    """Compute document frequencies for one range and yield the shared tokens with their levels."""
    buffers = {_MessageKind.SINGLE: [], _MessageKind.TALLY: []}
    for batch in batches:
        yield batch.filter(pc.greater(batch["kind"], int(_MessageKind.TALLY)))
        for kind, buffer in buffers.items():
            messages = batch.filter(pc.equal(batch["kind"], int(kind)))
            buffer.append(
                (
                    messages.select(["route", "batch", "kind"]),
                    *_unpack(messages["numbers"]),
                )
            )

    def concat_and_sort(kind: _MessageKind) -> np.ndarray:
        values = np.concatenate([values for _, values, _ in buffers[kind]])
        values.sort()
        return values

    shared_tokens, levels = _compute_frequency_levels(
        concat_and_sort(_MessageKind.SINGLE), concat_and_sort(_MessageKind.TALLY)
    )
    for headers, values, lengths in chain(*buffers.values()):
        is_shared, token_idx = search_sorted(shared_tokens, values >> _PLACE_BITS)
        shared_counts = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)]
        )
        responses = _build_messages(
            headers, values[is_shared], shared_counts, levels[token_idx[is_shared]]
        )
        yield responses.filter(shared_counts > 0)


def _compute_frequency_levels(
    singletons: np.ndarray, partial_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return shared tokens and their frequency levels from sorted entries and partial counts."""
    cumulative_counts = lengths_to_offsets(
        (partial_counts & _PLACE_MASK).astype(np.int64) + 1
    )
    singletons >>= _PLACE_BITS
    partial_counts >>= _PLACE_BITS
    shared_tokens = distinct(
        np.concatenate(
            [singletons[1:][singletons[1:] == singletons[:-1]], partial_counts]
        )
    )

    def count_docs_up_to(side: str) -> np.ndarray:
        return (
            singletons.searchsorted(shared_tokens, side)
            + cumulative_counts[partial_counts.searchsorted(shared_tokens, side)]
        )

    return shared_tokens, np.log2(
        count_docs_up_to("right") - count_docs_up_to("left")
    ).astype(np.uint8)


def _build_messages(
    headers: pa.RecordBatch,
    values: np.ndarray,
    lengths: np.ndarray,
    levels: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build one message per header, splitting ``values`` and ``levels`` by ``lengths``."""
    if levels is None:
        packed_levels = pa.repeat(b"", len(lengths))
    else:
        packed_levels = from_bytes(levels, lengths_to_offsets(lengths), pa.binary())
    messages = headers.append_column("numbers", _pack(values, lengths))
    return messages.append_column("levels", packed_levels)


def _pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    packed = np.empty(values.nbytes, np.uint8)
    for positions, byte_stream in zip(
        _byte_positions(lengths), values.view(np.uint8).reshape(-1, 8).T
    ):
        packed[positions] = byte_stream
    return from_bytes(packed, 8 * lengths_to_offsets(lengths), pa.binary())


def _unpack(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode message payloads into a flat array of values and the value count per message."""
    packed, offsets = bytes_and_offsets(payloads)
    lengths = np.diff(offsets) // 8
    value_bytes = np.column_stack(
        [packed[positions] for positions in _byte_positions(lengths)]
    )
    return value_bytes.ravel().view(np.uint64), lengths


def _byte_positions(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the position of each value's first byte in the packed buffer, then its second, etc.

    Messages use a byte-stream-split layout so that sorted values compress well in a shuffle.
    """
    strides = np.repeat(lengths, lengths)
    positions = np.arange(len(strides)) + np.repeat(
        7 * lengths_to_offsets(lengths)[:-1], lengths
    )
    for _ in range(8):
        yield positions
        positions = positions + strides
