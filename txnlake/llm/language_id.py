"""Language identification by rank-order profiles of character n-grams.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). Texts are lowercased, and any
character that is not a Unicode letter or mark is treated as a space. Each remaining character
yields three n-grams: its unigram, the bigram starting at it, and the trigram centred on it.
"""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.columns import ColumnOrName
from txnlake.llm.arrays import (
    Batches,
    bytes_and_offsets,
    chunks,
    search_sorted,
    positions_in_segments,
    find_runs,
    use_small_batches,
)
from txnlake.llm.columns import pack_row, text_or_empty, unpack_row

UNDETERMINED = "und"

_CHUNK_BYTES = 1 << 20
# Keeps sort keys within 63 bits: this row count times the number of Unicode letters cubed must fit.
_CHUNK_ROWS = 1024
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in descending order of frequency.

    Each n-gram is packed into an integer as three 21-bit code points, with 0 for unused positions.
    """

    ranked: dict[str, tuple[int, ...]]
    size: int


class _NgramCounts(NamedTuple):
    owner: np.ndarray
    gram: np.ndarray
    times: np.ndarray


def learn_profiles(
    docs: DataFrame,
    profile_size: int = 1000,
    max_languages: int = 500,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Build a profile of the ``profile_size`` most frequent n-grams for each labelled language.

    Rows with a null label or no letters are ignored. Ties are broken by the smaller n-gram. Raises
    ``ValueError`` for more than ``max_languages`` labels, since every task holds all profiles.
    """

    def count_by_language(batches: Batches) -> Batches:
        for batch in chunks(batches, "text", _CHUNK_BYTES, _CHUNK_ROWS):
            labels = batch["lang"].dictionary_encode()
            lang_indices, ngrams, counts = _count_ngrams(
                batch["text"], labels.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": labels.dictionary.take(lang_indices),
                    "gram": ngrams,
                    "n": counts,
                }
            )

    labelled_docs = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).filter("lang IS NOT NULL")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_ngrams = (
        labelled_docs.mapInArrow(
            count_by_language, "lang string, gram bigint, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= profile_size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
    )
    with use_small_batches(docs.sparkSession):
        profiles = top_ngrams.take(max_languages + 1)
    if len(profiles) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} languages")
    return LanguageProfiles(
        {lang: tuple(ngrams) for lang, ngrams in sorted(profiles)}, profile_size
    )


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    top_n: int = 300,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing existing columns with those names.

    The ``top_n`` most frequent n-grams of the full text are compared with each profile. An n-gram's
    out-of-place distance is the difference between its two ranks, or the profile size if it is not
    in the profile. The language with the lowest total is chosen, with ties broken by label order.
    ``score`` is 1 for identical rankings and 0 for no shared n-grams, as with an unseen script.

    Null texts and texts without letters get ``und`` and 0, as do all texts if there are no
    profiles. Requires no shuffle.
    """
    predictions = pack_row(
        docs,
        guess=_predict_language(
            text_col, _Matcher(profiles, min(top_n, profiles.size))
        ),
    )
    return unpack_row(
        predictions, lang_pred=F.col("guess.lang_pred"), score=F.col("guess.score")
    )


def _predict_language(text: ColumnOrName, matcher: "_Matcher") -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = chunks(
            [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES, _CHUNK_ROWS
        )
        return pa.concat_arrays([matcher.nearest(batch["text"]) for batch in batches])

    # Mark the UDF nondeterministic so a filter on its result doesn't cause a second evaluation.
    return predict.asNondeterministic()(text_or_empty(text))


class _Matcher:
    """Matches texts to profiles using a rank table indexed by language and known n-gram."""

    def __init__(self, profiles: LanguageProfiles, top_n: int) -> None:
        self.top, self.penalty = top_n, profiles.size
        self.labels = [UNDETERMINED, *sorted(profiles.ranked)]
        self.grams = np.array(sorted(set().union(*profiles.ranked.values())), np.int64)
        self.columns = [
            np.searchsorted(self.grams, profiles.ranked[label])
            for label in self.labels[1:]
        ]

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        text_indices, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort((text_indices << 32) - counts, kind="stable")
        text_ranks = positions_in_segments(
            np.bincount(text_indices, minlength=len(texts))
        )
        order = order[text_ranks < self.top]
        text_ranks = text_ranks[text_ranks < self.top]
        text_indices, (is_known, vocab_indices) = text_indices[order], search_sorted(
            self.grams, ngrams[order]
        )
        vocab_indices[~is_known] = len(self.grams)

        max_distance = self.penalty * np.bincount(text_indices, minlength=len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        best_distance = np.full(len(texts), np.inf)
        best_label_index = np.zeros(len(texts), np.int64)
        for label_index, profile_indices in enumerate(self.columns, start=1):
            profile_ranks = np.full(len(self.grams) + 1, self.penalty + self.top)
            profile_ranks[profile_indices] = np.arange(len(profile_indices))
            out_of_place = np.minimum(
                np.abs(profile_ranks[vocab_indices] - text_ranks), self.penalty
            )
            distance = np.bincount(text_indices, out_of_place, len(texts))
            is_closer = has_letter & (distance < best_distance)
            best_distance[is_closer], best_label_index[is_closer] = (
                distance[is_closer],
                label_index,
            )
        score = np.where(
            best_label_index > 0,
            (max_distance - best_distance) / np.maximum(max_distance, 1),
            0.0,
        )
        fields = [pa.array(self.labels).take(best_label_index), pa.array(score)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def _count_ngrams(texts: pa.Array, text_group_ids: np.ndarray) -> _NgramCounts:
    """Count n-grams per group of texts. Output order within a group is independent of other texts.

    Trigrams are counted with a single sort; shorter n-gram counts are sums over runs of trigrams.
    """
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    utf32 = str(bytes_and_offsets(padded)[0], "utf-8").encode("utf-32-le")
    alphabet, symbols = _to_symbols(np.frombuffer(utf32, "<u4"))

    base = len(alphabet)
    group_ids = np.repeat(
        text_group_ids.astype(np.int64), pc.utf8_length(padded).to_numpy()
    )[1:-1]
    left = symbols[:-2]
    middle = symbols[1:-1]
    right = symbols[2:]
    trigram_keys = np.sort(
        (((group_ids * base + middle) * base + right) * base + left)[middle > 0]
    )
    starts, counts = find_runs(trigram_keys)

    bigram_keys, left = np.divmod(trigram_keys[starts], base)
    unigram_keys, right = np.divmod(bigram_keys, base)
    group_ids, middle = np.divmod(unigram_keys, base)
    unigrams = alphabet[middle] << _CODE_POINT_BITS
    bigrams = unigrams | alphabet[right]
    trigrams = bigrams | alphabet[left] << 2 * _CODE_POINT_BITS

    def sum_by_key(keys: np.ndarray, ngrams: np.ndarray) -> _NgramCounts:
        run_starts, _ = find_runs(keys)
        return _NgramCounts(
            group_ids[run_starts],
            ngrams[run_starts],
            np.add.reduceat(counts, run_starts),
        )

    parts = (
        sum_by_key(unigram_keys, unigrams),
        sum_by_key(bigram_keys, bigrams),
        _NgramCounts(group_ids, trigrams, counts),
    )
    return _NgramCounts(*map(np.concatenate, zip(*parts)))


def _to_symbols(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the alphabet (space plus observed letters and marks) and each code point's index in it."""
    counts = np.bincount(code_points)
    observed = np.flatnonzero(counts).tolist()
    letters = [
        code_point
        for code_point in observed
        if unicodedata.category(chr(code_point))[0] in "LM"
    ]
    symbol_lookup = np.zeros(len(counts), np.int32)
    symbol_lookup[letters] = np.arange(1, len(letters) + 1)
    return np.array([ord(" "), *letters], np.int64), symbol_lookup[code_points]
