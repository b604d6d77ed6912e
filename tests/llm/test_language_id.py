"""Test rank-order n-gram profiles against a Python reference. All sentences are synthetic."""

import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import physical_plan
from tests.llm.corpus import create_documents_df, preserves_conflicting_columns
from tests.rows import create_df
from txnlake.llm.language_id import identify_language, learn_profiles

LABELLED_SCHEMA = "lang string, text string"
SIZE, TOP = 120, 40
SAMPLES = [
    ("en", "The weather of the north is thought to be worth the other things there."),
    ("en", "With this and with that, they went through the whole night."),
    ("de", "Die schönen Schiffe zwischen den Brücken müssen sich nicht fürchten."),
    ("ru", "Вчера вечером мы долго говорили о старом городе."),
    (None, "zzz zzz zzz"),
    ("xx", None),
    ("xx", "123"),
]


def _rank_ngrams(texts: list[str], tie_break) -> list[str]:
    counts = Counter()
    for text in texts:
        normalized = "".join(
            c if unicodedata.category(c)[0] in "LM" else " " for c in text.lower()
        )
        for left, middle, right in zip(
            f" {normalized}", normalized, f"{normalized[1:]} "
        ):
            if middle != " ":
                counts.update(
                    [f"\0{middle}\0", f"\0{middle}{right}", left + middle + right]
                )
    return sorted(counts, key=lambda ngram: (-counts[ngram], tie_break(ngram)))


def _nearest(text: str) -> tuple[str, float]:
    ngrams = _rank_ngrams(
        [text], lambda ngram: (-ngram.count("\0"), ngram[1:], ngram[0])
    )[:TOP]
    distances = []
    for lang in ("de", "en", "ru"):
        profile = _rank_ngrams(
            [sample for label, sample in SAMPLES if label == lang], str
        )[:SIZE]
        penalties = (
            abs(profile.index(g) - i) if g in profile else SIZE
            for i, g in enumerate(ngrams)
        )
        distances.append((sum(penalties), lang))
    distance, lang = min(distances)
    return lang, 1 - distance / (SIZE * len(ngrams))


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(
        create_df(spark, SAMPLES, LABELLED_SCHEMA).repartition(3), SIZE
    )


def test_predicts_language_with_lowest_out_of_place_distance(spark, profiles):
    mixed_text = "the north " * 100 + "zwischen den Brücken " * 100_000
    texts = [
        "Other things",
        "SCHÖNE BRÜCKEN!",
        "город",
        "漢字",
        "a",
        "é 😀 1x",
        mixed_text,
    ]
    rows = identify_language(
        create_documents_df(spark, [(None, text) for text in texts * 2]), profiles, TOP
    )
    rows = rows.collect()
    assert [row.lang_pred for row in rows[:3]] == ["en", "de", "ru"] and rows[
        -1
    ].lang_pred == "de"
    for row, (lang, score) in zip(rows, [*map(_nearest, texts)] * 2, strict=True):
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score))
    assert preserves_conflicting_columns(rows)


def test_text_without_letters_is_undetermined(spark, profiles):
    docs = create_documents_df(spark, enumerate([None, "", " \n", "12 + 3 😀", "́"]))
    scored_df = identify_language(docs.withColumn("score", F.lit("old")), profiles)
    assert scored_df.select("lang_pred", "score").collect() == [("und", 0.0)] * 5


def test_handles_empty_training_data(spark):
    empty_profiles = learn_profiles(create_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_language(create_documents_df(spark, [(1, "word")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_language(create_documents_df(spark, []), empty_profiles).collect()
        == []
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(create_df(spark, SAMPLES, LABELLED_SCHEMA), max_languages=2)


def test_filtering_on_score_evaluates_udf_once_without_shuffle(spark, profiles):
    filtered_df = identify_language(
        create_documents_df(spark, [(1, "word")]), profiles
    ).filter("score > 0.1")
    plan = physical_plan(filtered_df)
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
