"""Tests for quality metrics against a Python reference, and for policies on handcrafted bitmasks."""

import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.rows import column, create_df
from txnlake.llm import quality
from txnlake.llm.quality import (
    QualityPolicy,
    QualityRule,
    ablate,
    apply_policy,
    build_quality_report,
    mask_of,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _make_sentence(length: int, repeated: int = 0) -> str:
    unique_words = (
        f"word{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(length - repeated)
    )
    return " ".join([*["again"] * repeated, *unique_words]) + "."


def test_metrics_match_python_reference(spark):
    rng = random.Random(5)
    fragments = ["a", "b", "ab", "#", "<|", " ", " ", "\n", "\r", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000, 60),
        "a a a",
        "a a a a",
        "ab c d x a bc d",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    report_df = build_quality_report(create_documents_df(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        report_df, [(doc_id, *_reference_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_its_own_bit(spark):
    # Synthetic low-quality documents, with a clean baseline.
    clean_text = _make_sentence(50)
    cases = {
        clean_text: [],
        _make_sentence(49): [quality.TOO_SHORT],
        _make_sentence(50, repeated=25): [],
        _make_sentence(50, repeated=26): [quality.REPEATED_PHRASES],
        "#" * 5 + clean_text: [],
        "#" * 6 + clean_text: [quality.SYMBOL_HEAVY],
        clean_text + "\nMenu." * 3: [quality.REPEATED_LINES],
        clean_text.replace("word", "longerword"): [quality.ODD_WORD_LENGTH],
        clean_text.upper(): [quality.EXCESSIVE_UPPERCASE],
        clean_text.replace("word", "1234"): [quality.FEW_LETTERS],
        clean_text.replace(" ", "\n"): [quality.UNFINISHED_LINES, quality.SHORT_LINES],
    }
    results = apply_policy(
        build_quality_report(create_documents_df(spark, enumerate(cases)))
    ).collect()
    assert [row.failures for row in results] == [*map(mask_of, cases.values())]
    assert [row.doc_id for row in results if row.kept] == [0, 2, 4, 9]


def test_ablation_matches_applying_policy_without_rule(spark):
    fatal, first, second = rules = (
        QualityRule(0, "fatal", ""),
        QualityRule(5, "first", ""),
        QualityRule(62, "last", ""),
    )
    failures_per_doc = [
        [],
        [fatal],
        [fatal, first],
        [first, second],
        [first, second],
        rules,
    ]
    rows = [
        (mask_of(failed_rules), mask_of(rules), 10) for failed_rules in failures_per_doc
    ]
    report_df = create_df(
        spark, rows, "failures bigint, evaluated bigint, n_words bigint"
    )
    policy = QualityPolicy(7, (fatal,), (first, second), tolerated=1)
    assert column(apply_policy(report_df, policy), "kept").count(True) == 1
    assert_same_rows(
        ablate(report_df, policy),
        [
            (7, "fatal", 3, 2, 20, mask_of([fatal])),
            (7, "first", 4, 2, 20, mask_of([first])),
            (7, "last", 3, 2, 20, mask_of([first, second])),
        ],
    )


def test_policy_raises_on_unevaluated_rule(spark):
    report_df = build_quality_report(
        create_documents_df(spark, [(1, _make_sentence(50))]), quality.BASE_POLICY.fatal
    )
    assert apply_policy(report_df, quality.BASE_POLICY).first().kept
    with pytest.raises(SparkRuntimeException, match="lacks a rule"):
        apply_policy(report_df).collect()


def test_empty_input_produces_empty_report(spark):
    report_df = build_quality_report(create_documents_df(spark, []))
    assert apply_policy(report_df).collect() == ablate(report_df).collect() == []
