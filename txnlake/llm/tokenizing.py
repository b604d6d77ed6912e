"""Executor-side tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txnlake.llm.arrays import Batches, bytes_and_offsets, chunks, from_bytes

# Dtype of token ids in a binary column, unless a narrower type is requested.
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2 << 20
_CHUNK_ROWS = 1 << 16
# Limits for the per-worker word cache: number of entries and word length in characters.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
# The character that represents a space in a byte-level vocabulary.
_SPACE = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes each text to the tokenizer's ids and appends ``end_id``.

    Special token strings are treated as plain text, and nothing is truncated or padded. The
    vocabulary is read once and broadcast, so executors do not need a copy of the file.

    Most words in a corpus are repeats. When the pre-tokenizer allows it, texts are split into
    words and each distinct word is encoded once.
    """

    def __init__(self, spark: SparkSession, vocabulary: str, end_id: int) -> None:
        definition = Path(vocabulary).read_text(encoding="utf-8")
        self.end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.narrowest_type = np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE
        self._by_word = _splits_at_words(json.loads(definition))
        self._worker = spark.sparkContext.broadcast({"definition": definition})

    def chunks(self, batches: Batches) -> Batches:
        """Split batches into chunks whose ``text`` column is small enough to encode at once."""
        return chunks(batches, "text", _CHUNK_BYTES, _CHUNK_ROWS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        data, offsets = bytes_and_offsets(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries, pa.string()).dictionary_encode()
        encoded = self._load().ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, word_offsets = bytes_and_offsets(encoded.take(words.indices))
        token_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        )
        ids = np.insert(id_bytes.view(ID_TYPE), token_offsets[1:], self.end_id)
        return ids, token_offsets + np.arange(len(token_offsets))

    def _load(self) -> "_WordEncoder":
        """Return the worker's encoder, cached on the broadcast value to persist across tasks."""
        state = self._worker.value
        if "encoder" not in state:
            state["encoder"] = _WordEncoder(state["definition"], self._by_word)
        return state["encoder"]


class _WordEncoder:
    """Per-worker tokenizer that caches the first words it sees, which tend to be frequent ones."""

    def __init__(self, definition: str, splits_at_words: bool) -> None:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._splits_at_words = splits_at_words
        self._known = {}
        vocabulary = tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[
            [n for token, n in vocabulary.items() if token.startswith(_SPACE)]
        ] = True

    def ids_of(self, words: list[str]) -> pa.Array:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            ids_by_word = self._encode({words[i] for i in indices})
            for i in indices:
                encoded[i] = ids_by_word[words[i]]
            if len(self._known) < _MAX_CACHED_WORDS:
                self._known |= {
                    w: ids
                    for w, ids in ids_by_word.items()
                    if len(w) <= _MAX_CACHED_WORD_LENGTH
                }
        return pa.array(encoded, pa.large_binary())

    def _encode(self, words: set[str]) -> dict[str, bytes]:
        """Encode words, concatenating space-prefixed alphabetic ones to cut per-text overhead."""
        alpha_words = [word for word in words if word[0] == " " and word[1:].isalpha()]
        alpha_words = alpha_words if self._splits_at_words else []
        other_words = list(words.difference(alpha_words))
        texts = ["".join(alpha_words), *other_words]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        alpha_ids, *other_ids = (
            np.array(encoding.ids, ID_TYPE) for encoding in encodings
        )
        word_starts = (
            np.flatnonzero(self._opens_word[alpha_ids]) * ID_TYPE.itemsize
        ).tolist()
        packed = alpha_ids.tobytes()
        slices = [
            packed[start:end] for start, end in pairwise([*word_starts, len(packed)])
        ]
        return dict(
            zip(
                alpha_words + other_words,
                slices + [ids.tobytes() for ids in other_ids],
                strict=True,
            )
        )


def _splits_at_words(definition: dict) -> bool:
    """Return whether the byte-level regex split is the only preprocessing before BPE merges."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 offsets where the byte-level regex splits regardless of context."""

    def in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
        return values - np.uint8(low) <= high - low

    is_visible = in_range(data, ord("!"), ord("~"))
    is_letter = in_range(data | 0x20, ord("a"), ord("z"))
    # No whitespace character starts with one of these UTF-8 lead bytes.
    starts_non_space = is_visible | in_range(data, 0xC3, 0xE0) | (data >= 0xE4)
    is_space = data == ord(" ")
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & (is_space | (data == ord("\n")))[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & starts_non_space[1:]
    return is_boundary
