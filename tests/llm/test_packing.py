"""Tests for minimum bin slack against brute force, and for lossless sequence packing."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import create_df
from txnlake.llm.bin_slack import fill_bins, solve_subset_sum, plan_bins
from txnlake.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from txnlake.llm.tokenizing import ID_TYPE, Encoder

CAPACITY = 64
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 70))
def test_subset_sum_matches_brute_force(lengths, capacity):
    chosen = solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert chosen <= Counter(lengths)
    assert sum(chosen.elements()) == max(total for total in sums if total <= capacity)


def test_fill_bins_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert sum(pattern.bins for pattern in fill_bins({3: 2, 2: 4}, 7)) == 2


def test_plan_bins_matches_or_improves_on_strict_packing():
    rng, bins_saved = random.Random(0), []
    for _ in range(5):
        histogram = Counter(
            int(rng.lognormvariate(6.4, 0.9)) % 1024 + 1 for _ in range(1000)
        )
        strict_bins, planned_bins = (
            sum(p.bins for p in strategy(histogram, 1024))
            for strategy in (fill_bins, plan_bins)
        )
        bins_saved.append(strict_bins - planned_bins)
    assert min(bins_saved) >= 0 and sum(bins_saved) > 0


def test_packs_trillions_of_pieces_with_few_patterns_and_low_waste():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 1025)}
    patterns = list(fill_bins(histogram, 1024))
    packed_counts = Counter()
    for pieces, bins in patterns:
        assert sum(length * count for length, count in pieces.items()) <= 1024
        packed_counts.update({length: count * bins for length, count in pieces.items()})
    assert packed_counts == histogram and len(patterns) < 5000
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(pattern.bins for pattern in patterns) < 1.001 * total_tokens / 1024


def test_packing_round_trips_all_documents(spark, vocabulary, plain_ids):
    rng = random.Random(2)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
            ]
        )
    ]
    rows += [
        rows[20],
        (None, "no id"),
        (-1, " a" * (CAPACITY - 1)),
        (-2, " a" * CAPACITY),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*plain_ids(text), 2]
        ends = range((len(ids) - 1) % CAPACITY + 1, len(ids) + 1, CAPACITY)
        expected += [
            (doc_id, n, ids[max(end - CAPACITY, 0) : end]) for n, end in enumerate(ends)
        ]

    pieces_df = chunk_documents(
        create_documents_df(spark, rows), Encoder(spark, vocabulary, 2), CAPACITY
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, CAPACITY)).collect()
    actual = []
    for sequence in sequences:
        ids, position = np.frombuffer(sequence.ids, ID_TYPE).tolist(), 0
        for offset, length, doc_id, piece in sequence.pieces:
            assert offset == position
            position += length
            actual.append((doc_id, piece, ids[offset:position]))
        assert position == len(ids) == sequence.n_tokens <= CAPACITY
    assert_same_rows(actual, expected)
    assert len(sequences) <= 1.02 * sum(len(ids) for *_, ids in expected) / CAPACITY


def test_packing_is_independent_of_row_order(spark, no_broadcasts):
    rows = [(n // 2, 0, 32 if n % 3 else n % 64 + 1) for n in range(600)]
    forward_result, reversed_result = (
        pack_pieces(
            with_conflicting_columns(create_df(spark, input_rows, PIECES_SCHEMA)),
            CAPACITY,
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_result, reversed_result)
    assert len({(row.sequence_id, row.offset) for row in forward_result}) == len(rows)
    assert preserves_conflicting_columns(forward_result)


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="every length"):
        pack_pieces(create_df(spark, [(1, 0, length)], PIECES_SCHEMA), CAPACITY)


def test_empty_input_produces_no_sequences(spark, vocabulary):
    pieces_df = chunk_documents(
        create_documents_df(spark, []), Encoder(spark, vocabulary, 2), CAPACITY
    )
    assert assemble_sequences(pack_pieces(pieces_df, CAPACITY)).collect() == []
