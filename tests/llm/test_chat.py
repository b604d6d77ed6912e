"""Test chat formatting against plain string concatenation. All turns are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.rows import create_df, sha256
from txnlake.llm.chat import digest_conversations, format_conversations
from txnlake.llm.chat_template import ChatTemplate

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
_FRAGMENTS = ["\\", "<turn>", "</turn>", "<says>", "</tu", "rn>", "<", "\n", "é😀", "x"]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=6).map("".join)


def _format_turn(role: str, text: str) -> str:
    def escape(value: str) -> str:
        value = value.replace("\\", "\\\\")
        for marker in ("<turn>", "<says>", "</turn>"):
            value = value.replace(marker, f"<\\{marker[1:]}")
        return value

    return f"<turn>{escape(role)}<says>\n{escape(text)}</turn>\n"


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(_TEXTS, _TEXTS), min_size=1), min_size=1))
def test_render_matches_concatenation_and_round_trips(conversations):
    template = ChatTemplate()
    roles, contents = map(
        pa.array, zip(*(turn for turns in conversations for turn in turns))
    )
    turn_counts = np.array([*map(len, conversations)])
    texts, starts, ends = template.render(roles, contents, turn_counts)
    texts = texts.to_pylist()
    assert texts == [
        "".join(_format_turn(*turn) for turn in turns) for turns in conversations
    ]
    assert [*map(template.parse, texts)] == conversations
    conv_indices = np.repeat(np.arange(len(turn_counts)), turn_counts)
    span_texts = [
        template.unescape(texts[i][a:b]) for i, a, b in zip(conv_indices, starts, ends)
    ]
    assert span_texts == contents.to_pylist()


@pytest.mark.parametrize("separator", ["<a>", "##", "\n", "<\\>"])
def test_rejects_markers_vulnerable_to_injection(separator):
    with pytest.raises(ValueError):
        ChatTemplate("<a>", separator, "<b>")


@pytest.mark.parametrize("turns_per_part", [1024, 9])
def test_handles_nulls_ties_batch_boundaries_and_splits(
    spark, configure, turns_per_part
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(4)
    rows = [
        (
            rng.choice([None, *[0] * 15, *range(1, 30)]),
            rng.choice([None, *range(8)]),
            rng.choice([None, "user", "assistant", "Assistant"]),
            rng.choice([*EDGE_CASE_TEXTS, *_FRAGMENTS]),
        )
        for _ in range(300)
    ]
    rows += rows[:20]
    turns = with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    formatted = format_conversations(turns, turns_per_part=turns_per_part)
    parts = formatted.sort("part").collect()
    expected = []
    for conv_id in {row[0] for row in rows}:
        sort_keys = (
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        messages = [key[2:] for key in sorted(sort_keys)]
        rendered = "".join(_format_turn(*message) for message in messages)
        assert (
            "".join(part.text for part in parts if part.conv_id == conv_id) == rendered
        )
        plain_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(plain_text),
                len(loss_text),
                sha256(loss_text),
                len(rendered),
            )
        )
    assert max(part.text.count("</turn>") for part in parts) <= turns_per_part
    assert_same_rows(digest_conversations(formatted), expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_conversations(
            format_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
