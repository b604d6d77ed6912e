"""Format conversations as training text with a loss mask, and parse it back for verification."""

import hashlib
from collections.abc import Collection, Iterable
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txnlake.llm.arrays import Batches, chunks, lengths_to_offsets, iter_rows
from txnlake.llm.chat_template import ChatTemplate
from txnlake.llm.columns import text_or_empty
from txnlake.operators.joins import semi_join, anti_join
from txnlake.operators.ranking import add_row_number
from txnlake.sources.scratch import materialize

_CHUNK_BYTES = 2 << 20
_CHUNK_ROWS = 1 << 16
_FORMATTED_SCHEMA = "conv_id bigint, part bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``part``, ``text``, ``loss_spans`` and ``is_whole``. The spans mark
    the content of ``trained_roles`` as zero-based, end-exclusive code point offsets. Conversations
    with more than ``turns_per_part`` turns are distributed across tasks and returned in parts,
    numbered from 0, whose texts concatenate to the full conversation.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then role
    and text; duplicate rows are kept. Rows with a null ``conv_id`` form a single conversation.
    """
    normalized_df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    sorted_roles = sorted(trained_roles)

    def render_batches(batches: Batches) -> Batches:
        for batch in _align_batches_to_parts(
            chunks(batches, "text", _CHUNK_BYTES, _CHUNK_ROWS)
        ):
            yield _render_batch(batch, template, sorted_roles)

    def format_parts(df: DataFrame, is_whole: bool) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("conv_id", "part").orderBy(*order_by)
        )
        sorted_df = df.withColumn("place", row_number).sortWithinPartitions(
            "conv_id", "part", "place"
        )
        return sorted_df.mapInArrow(render_batches, _FORMATTED_SCHEMA).withColumn(
            "is_whole", F.lit(is_whole)
        )

    first_part = F.lit(0).cast("bigint")
    turn_counts_df = normalized_df.groupBy("conv_id").count()
    long_convs_df = materialize(
        turn_counts_df.where(F.col("count") > turns_per_part), "conversations"
    )
    if long_convs_df.isEmpty():
        return format_parts(normalized_df.withColumn("part", first_part), True)
    single_part_df = anti_join(normalized_df, long_convs_df, ["conv_id"]).withColumn(
        "part", first_part
    )
    numbered_df = add_row_number(
        semi_join(normalized_df, long_convs_df, ["conv_id"]),
        ["conv_id"],
        order_by,
        "number",
    )
    multi_part_df = numbered_df.withColumn(
        "part", F.expr(f"(number - 1) div {turns_per_part:d}")
    )
    return format_parts(single_part_df, True).unionByName(
        format_parts(multi_part_df, False)
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum formatted conversations to verify their content and loss masks.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and content, both
    newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans;
    and ``formatted_chars``. Only multi-part conversations are shuffled; since SHA-256 is
    sequential, all parts of a conversation are streamed through one task.
    """

    def digest_batches(batches: Batches) -> Batches:
        conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
        for rows in batched(
            (_digest_conversation(*conv, template) for conv in conversations), 4096
        ):
            yield pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)

    schema = from_arrow_schema(_DIGEST_SCHEMA)
    multi_part_df = formatted_df.where("NOT is_whole").repartition("conv_id")
    multi_part_digests_df = multi_part_df.sortWithinPartitions(
        "conv_id", "part"
    ).mapInArrow(digest_batches, schema)
    return (
        formatted_df.where("is_whole")
        .mapInArrow(digest_batches, schema)
        .unionByName(multi_part_digests_df)
    )


def _align_batches_to_parts(batches: Batches) -> Batches:
    """Rebatch rows so that every batch starts at a part boundary (``place`` is 1)."""
    pending = []
    for batch in batches:
        part_starts = np.flatnonzero(batch["place"].to_numpy() == 1)
        if len(part_starts):
            if len(
                complete := pa.concat_batches(
                    [*pending, batch.slice(0, part_starts[-1])]
                )
            ):
                yield complete
            pending, batch = [], batch.slice(part_starts[-1])
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _render_batch(
    batch: pa.RecordBatch, template: ChatTemplate, trained_roles: list[str]
) -> pa.RecordBatch:
    part_starts = np.flatnonzero(batch["place"].to_numpy() == 1)
    part_offsets = np.append(part_starts, batch.num_rows)
    texts, starts, ends = template.render(
        batch["role"], batch["text"], np.diff(part_offsets)
    )
    is_trained = pc.is_in(batch["role"], pa.array(trained_roles, pa.string()))
    is_trained = is_trained.to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays(
        [starts[is_trained], ends[is_trained]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "conv_id": batch["conv_id"].take(part_starts),
            "part": batch["part"].take(part_starts),
            "text": texts,
            "loss_spans": pa.ListArray.from_arrays(
                lengths_to_offsets(is_trained)[part_offsets], spans
            ),
        }
    )


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        text = part["text"]
        formatted_chars += len(text)
        for role, content in template.parse(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            content = template.unescape(text[span["start"] : span["end"]])
            loss_hash.update(content.encode())
            loss_chars += len(content)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
