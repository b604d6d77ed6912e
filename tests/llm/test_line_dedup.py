"""Test line-window deduplication against a single-pass Python reference."""

import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    split_words,
)
from txnlake.llm.line_dedup import remove_repeated_lines


def _reference_line_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        non_blank, removed = [
            i for i, line in enumerate(lines) if split_words(line)
        ], set()
        for indices in zip(*(non_blank[offset:] for offset in range(window))):
            content = tuple(lines[i] for i in indices)
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append(
            (doc_id, text and deduped_text, len(lines), len(removed), sorted(removed))
        )
    return results


@pytest.mark.parametrize("window", [1, 3])
def test_keeps_only_first_occurrence_of_each_window(spark, no_broadcasts, window):
    rng = random.Random(8)
    lines = ["a", "b", "ab", "a ", "c\r", "😀", "", " "]
    texts = [*EDGE_CASE_TEXTS, "\n".join(f"line {n % 20_000}" for n in range(30_000))]
    texts += ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)]
    texts += [f"own {n}\nshared\nfooter\nlines" for n in range(100)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduped = remove_repeated_lines(create_documents_df(spark, rows), window).collect()
    assert_same_rows(
        [row[:2] + row[-3:] for row in deduped], _reference_line_dedup(rows, window)
    )
    assert preserves_conflicting_columns(deduped)


def test_null_id_sorts_first_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (None, "a\nb\nc"),
        (2, "x\ny\nz"),
        (2, "x\ny\nz"),
        (3, "x\ny\nz"),
    ]
    deduped = remove_repeated_lines(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped, [(1, "d"), *rows[1:4], (3, "")])


def test_empty_input_returns_no_documents(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
