"""Test the Jaccard join against a brute-force all-pairs comparison in Python."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    split_words,
)
from txnlake.llm import shingles
from txnlake.llm.group_matrix import GroupMatrix
from txnlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_classes,
)
from txnlake.llm.token_groups import MEMBER_DTYPE, TokenGroup, find_similar_pairs


def _shingles(text: str | None, width: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in split_words(text)]
    num_shingles = max(len(tokens) - width + 1, min(len(tokens), 1))
    return {tuple(tokens[i : i + width]) for i in range(num_shingles)}


def _brute_force_classes(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    sets = {doc_id: _shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    degrees = dict.fromkeys(sets, 0)
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (n, len(sets[n]), min(components[n]), degrees[n] > 0, degrees[n]) for n in sets
    ]


def _apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = generate_text(
            rng, rng.randrange(3), 30
        ).split()
    return " ".join(words)


def _generate_skewed_corpus() -> list[tuple]:
    rng = random.Random(1)
    base = generate_text(rng, 90)
    prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        _apply_random_edits(rng, long_text, 50),
        "É a",
        "é a",
        "a b c",
        "a b",
    ]
    texts += [base] * 80 + [
        _apply_random_edits(rng, base, rng.randrange(4)) for _ in range(200)
    ]
    texts += [f"{prefix} {generate_text(rng, rng.randrange(25))}" for _ in range(100)]
    texts += [generate_text(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(80)]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    return list(zip(rng.sample(range(-(1 << 61), 1 << 61), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85),
        SimilarityConfig(group_members=5, group_tokens=300),
        SimilarityConfig(1, 0.5),
    ],
    ids=["large_groups", "split_groups", "single_words"],
)
def test_components_and_link_counts_match_brute_force(spark, no_broadcasts, similarity):
    rows = _generate_skewed_corpus()
    expected = _brute_force_classes(
        rows, similarity.width, Fraction(str(similarity.threshold))
    )
    docs = create_documents_df(spark, rows).repartition(5)
    assert_same_rows(jaccard_classes(docs, similarity, count_links=True), expected)


@pytest.mark.parametrize("width", [1, 4])
def test_components_are_exact_when_already_connected_pairs_are_skipped(spark, width):
    rows = _generate_skewed_corpus()
    actual = jaccard_classes(
        create_documents_df(spark, rows), SimilarityConfig(width, 0.85, group_members=4)
    )
    assert_same_rows(
        actual,
        [row[:-1] for row in _brute_force_classes(rows, width, Fraction("0.85"))],
    )


def test_matches_brute_force_with_more_token_ranges_than_tasks(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_RANGE_BYTES", 500)
    monkeypatch.setattr(shingles, "_MAX_TASKS", 11)
    rows = _generate_skewed_corpus()
    docs = create_documents_df(spark, rows).repartition(5)
    texts = docs.select("doc_id", "text").dropna()
    assert shingles.count_shingles(texts, 4).rdd.getNumPartitions() == 11
    actual = jaccard_classes(docs, SimilarityConfig(4, 0.85), count_links=True)
    assert_same_rows(actual, _brute_force_classes(rows, 4, Fraction("0.85")))


def test_comparisons_within_large_cluster_are_subquadratic(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original = GroupMatrix._meet
    monkeypatch.setattr(
        GroupMatrix,
        "_meet",
        lambda self, df: pair_counts.append(df.count()) or original(self, df),
    )
    base = generate_text(rng, 150)
    rows = [(n, _apply_random_edits(rng, base, n % 4)) for n in range(4000)]
    actual = jaccard_classes(
        create_documents_df(spark, rows), SimilarityConfig(4, 0.85, group_members=16)
    )
    assert actual.filter("component_id = 0").count() > 3900
    assert sum(pair_counts) < 2000


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rows = [
        (1, make_text("a", 23)),
        (2, make_text("a", 20)),
        (3, make_text("b", 22)),
        (4, make_text("b", 19)),
    ]
    actual = jaccard_classes(
        create_documents_df(spark, rows), SimilarityConfig(4, 0.85)
    )
    assert_same_rows(
        actual.drop("is_linked"), [(1, 20, 1), (2, 17, 1), (3, 19, 3), (4, 16, 4)]
    )


def test_keeps_one_row_per_cluster_and_handles_null_or_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  B"),
        (None, "a b"),
        (8, None),
        (9, None),
        (3, "c"),
    ]
    deduped = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    assert_same_rows([row[:2] for row in deduped], [rows[0], *rows[3:]])
    assert preserves_conflicting_columns(deduped)


def test_empty_input_returns_no_classes(spark):
    assert jaccard_classes(create_documents_df(spark, [])).collect() == []


def test_prunes_group_when_token_union_overlap_is_too_low(monkeypatch):
    def make_group(*token_sets: range) -> TokenGroup:
        members = np.zeros(len(token_sets), MEMBER_DTYPE)
        members["size"] = [*map(len, token_sets)]
        return TokenGroup.of(members, [*map(np.array, token_sets)])

    scanned, original = [], TokenGroup.holders
    monkeypatch.setattr(
        TokenGroup, "holders", lambda g, t: scanned.append(id(g)) or original(g, t)
    )
    queries = make_group(range(10))
    dissimilar = make_group(range(5, 15))
    similar = make_group(range(5), range(1, 10))
    assert not find_similar_pairs(queries, dissimilar, Fraction(4, 5)).any()
    assert find_similar_pairs(queries, similar, Fraction(4, 5)).tolist() == [
        [False, True]
    ]
    assert id(dissimilar) not in scanned and id(similar) in scanned
