"""Tests that word-by-word encoding matches tokenizing the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from txnlake.llm.tokenizing import Encoder, vocabulary_path

_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　.,'s1é😀漢", "  ", "word", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(spark, vocabulary) -> Encoder:
    return Encoder(spark, vocabulary, end_id=7)


def _encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string()).slice(1))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(_FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_splitting_on_word_boundaries_preserves_token_ids(encoder, plain_ids, texts):
    assert _encode_texts(encoder, texts) == [[*plain_ids(text), 7] for text in texts]


def test_normalizing_tokenizer_encodes_unsplit_texts(spark):
    path = vocabulary_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert _encode_texts(Encoder(spark, path, 0), texts) == [
        [*encoding.ids, 0] for encoding in expected
    ]
