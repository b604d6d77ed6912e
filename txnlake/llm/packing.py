"""Pack tokenized documents into training sequences without unnecessary splits.

``chunk_documents`` splits documents into pieces, ``pack_pieces`` assigns each piece a sequence and
offset, and ``assemble_sequences`` concatenates their token ids. Packing is planned for the whole
corpus from a histogram of piece lengths, whose size is bounded by the sequence capacity.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.columns import to_comparable
from txnlake.llm.arrays import (
    Batches,
    from_bytes,
    lengths_to_offsets,
    positions_in_segments,
    use_small_batches,
)
from txnlake.llm.bin_slack import BinPattern, plan_bins
from txnlake.llm.columns import pack_row, text_or_empty, unpack_row
from txnlake.llm.tokenizing import ID_TYPE, Encoder
from txnlake.operators.joins import lookup_join
from txnlake.session import create_dataframe, shuffle_partitions
from txnlake.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLAN_SCHEMA = (
    "length bigint, slots array<struct<"
    "first_rank: bigint, first_sequence: bigint, per_sequence: bigint, first_offset: bigint>>"
)
# Pieces of the same length are ranked within salt buckets (lanes), about this many per task.
_LANES_PER_PARTITION = 8


def chunk_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    id_type: np.dtype = ID_TYPE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and chunk ``docs``, returning ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split. The first piece holds the remainder,
    so the last piece has a full context. ``ids`` holds the token ids as raw ``id_type`` bytes.
    A null or empty text yields only the end token. Null and duplicate document ids pass through.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    if not np.can_cast(encoder.narrowest_type, id_type):
        raise ValueError(f"{id_type} cannot hold every token id")

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in encoder.chunks(batches):
            token_ids, doc_offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = positions_in_segments(piece_counts)
            piece_lengths = np.where(
                piece_indices == 0,
                (doc_lengths[doc_indices] - 1) % capacity + 1,
                capacity,
            )
            piece_offsets = lengths_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                    "length": piece_lengths,
                    "ids": from_bytes(
                        token_ids.astype(id_type),
                        piece_offsets * id_type.itemsize,
                        pa.binary(),
                    ),
                }
            )

    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    return texts.mapInArrow(tokenize_and_chunk, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Sequences are numbered from 0 and filled contiguously using minimum bin slack packing. Duplicate
    rows each get their own slot, and the result is independent of row order. A length that is null
    or outside 1 to ``capacity`` raises an error. Drop ``ids`` first to compute only the plan.
    """
    spark = pieces.sparkSession
    with use_small_batches(spark):
        pieces = materialize(pieces, "pieces")
    length = F.col("length").cast("bigint")
    length_or_zero = F.when(length.between(1, capacity), length).otherwise(0)
    histogram = dict(pieces.groupBy(length_or_zero).count().collect())
    # One row per length, with an entry for each pattern that uses it.
    plan = create_dataframe(
        spark, _slots(plan_bins(histogram, capacity)).items(), _PLAN_SCHEMA
    )

    ranked_pieces = _rank_within_length(pack_row(pieces, length=length), histogram)
    candidate_slots = F.filter(
        "slots", lambda slot: slot["first_rank"] <= F.col("rank")
    )
    assigned_pieces = ranked_pieces.join(F.broadcast(plan), "length").withColumn(
        "slot", F.element_at(candidate_slots, -1)
    )
    rank_in_pattern = F.col("rank") - F.col("slot.first_rank")
    pieces_per_sequence = F.col("slot.per_sequence")
    return unpack_row(
        assigned_pieces,
        sequence_id=F.col("slot.first_sequence")
        + F.call_function("div", rank_in_pattern, pieces_per_sequence),
        offset=F.col("slot.first_offset")
        + rank_in_pattern % pieces_per_sequence * F.col("length"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``n_tokens``, concatenated ``ids`` and source ``pieces``.

    The offsets in ``pieces`` mark the document boundaries for an attention mask.
    """
    piece_metadata = F.struct("offset", "length", "doc_id", "piece")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct(piece_metadata.alias("origin"), "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.origin").alias("pieces"),
        )
    )


def _slots(
    patterns: Iterable[BinPattern],
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Map each piece length to the bin pattern slots that its pieces fill, in rank order."""
    slots = defaultdict(list)
    next_rank = Counter()
    next_sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces.items():
            slots[length].append((next_rank[length], next_sequence_id, count, offset))
            next_rank[length] += count * pattern.bins
            offset += count * length
        next_sequence_id += pattern.bins
    return slots


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting frequent lengths to avoid skew."""
    spark = pieces.sparkSession
    target_lane_size = 1 + sum(histogram.values()) // (
        _LANES_PER_PARTITION * shuffle_partitions(spark)
    )
    lane_counts = (
        (length, -(-count // target_lane_size)) for length, count in histogram.items()
    )
    lane_counts_df = F.broadcast(
        create_dataframe(spark, lane_counts, "length bigint, lanes bigint")
    )
    salt = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("lanes"))
    salted_pieces = pieces.join(lane_counts_df, "length").select(
        "row", "length", salt.alias("lane")
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    lane_sizes = salted_pieces.groupBy("length", "lane").count()
    lane_starts = lane_sizes.select(
        "length", "lane", (cumulative_count - F.col("count")).alias("lane_start")
    )
    sort_key = to_comparable("row", dict(pieces.dtypes)["row"])
    lane_window = Window.partitionBy("length", "lane").orderBy(
        F.xxhash64(sort_key), sort_key
    )
    return lookup_join(
        salted_pieces, materialize(lane_starts, "lanes"), ["length", "lane"], "inner"
    ).select(
        "row",
        "length",
        (F.col("lane_start") + F.row_number().over(lane_window) - 1).alias("rank"),
    )
