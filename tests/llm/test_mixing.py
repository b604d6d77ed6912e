"""Test the cube method's invariants and check source mixing against hand-computed targets."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tests.rows import create_df
from txnlake.llm import cube
from txnlake.llm.mixing import MixConfig, cyclic_weights, mix_documents, plan_mix

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    word_counts = np.array([5, 5, 5, 0, 0, *rng.integers(1, 500, 25)])
    doc_counts = np.ones(30, np.int64)
    probs = rng.uniform(0.05, 0.95, 30)
    trials = np.array(
        [
            cube.run_flight_phase(probs, word_counts, doc_counts, 2, rng)
            for _ in range(1000)
        ]
    )
    assert max(len(cube.find_undecided(trial)) for trial in trials) <= 2
    assert np.allclose(trials @ word_counts, probs @ word_counts)
    assert np.allclose(trials @ doc_counts, probs @ doc_counts)
    assert np.allclose(trials.mean(axis=0), probs, atol=0.06)


def test_landing_phase_selects_rounding_closest_to_totals():
    word_counts = np.array([100, 70, 40, 10])
    doc_counts = np.ones(4, np.int64)
    sample = cube.run_landing_phase(
        np.full(4, 0.5), word_counts, doc_counts, 0, np.random.default_rng(0)
    )
    assert (sample @ word_counts, sample.sum()) == (110, 2)


@pytest.mark.parametrize("chance", [0.1, 0.35, 0.5, 0.9])
def test_sample_meets_word_target_with_outlier_document(chance):
    rng = np.random.default_rng(1)
    word_counts = np.array([5000, *rng.integers(50, 200, 45)])
    doc_counts = np.ones(46, np.int64)
    for _ in range(20):
        sample = cube.draw_balanced_sample(
            np.full(46, chance), word_counts, doc_counts, 12, 5, rng
        )
        assert set(sample) == {0, 1}
        assert sample @ word_counts == pytest.approx(
            chance * word_counts.sum(), rel=0.01
        )


def test_weights_are_assigned_round_robin_in_code_point_order_with_null_last(spark):
    docs = create_df(
        spark, [(1, name, "") for name in ["b", None, "😀", "B", "￿", "b"]], DOCS_SCHEMA
    )
    expected = [("B", 5.0), ("b", 2.0), ("￿", 1.0), ("😀", 5.0), (None, 2.0)]
    assert_same_rows(cyclic_weights(docs, (5, 2, 1)), expected)


def test_iteratively_redistributes_shortfall_from_capped_sources(spark):
    sizes = {"tiny": 10, "small": 110, None: 800, "blank": 0, "unweighed": 80}
    rows = [
        (n, name, "w " * size or None) for n, (name, size) in enumerate(sizes.items())
    ]
    weights = create_df(
        spark,
        [("tiny", 5.0), ("small", 2.0), (None, 1.0), ("blank", 2.0)],
        WEIGHTS_SCHEMA,
    )
    plan = plan_mix(create_df(spark, rows, DOCS_SCHEMA), weights).select(
        "source_size", "target", "copies"
    )
    expected = [
        (10, 30.0, 3),
        (110, 330.0, 3),
        (800, 640.0, 1),
        (0, 0.0, 0),
        (80, 0.0, 0),
    ]
    assert_same_rows(plan, expected)


def test_multi_block_mix_is_balanced_and_deterministic(spark, no_broadcasts):
    rng = random.Random(6)
    config = MixConfig(block_size=100)
    rows = [
        (
            n,
            rng.choice(["hot"] * 4 + ["a", "b", None]),
            "w " * int(rng.lognormvariate(3, 1)),
        )
        for n in range(3000)
    ]
    rows += [
        *rows[:50],
        (None, "a", "no id"),
        (None, "a", "no id either"),
        (7, "b", None),
    ]
    docs = create_df(spark, rows, DOCS_SCHEMA)
    weights = create_df(
        spark, [("hot", 2.0), ("a", 4.0), ("b", 1.0), (None, 3.0)], WEIGHTS_SCHEMA
    )
    plan = plan_mix(docs, weights, config).collect()
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    for source, weight in weights.collect():
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].target == pytest.approx(
            sum(row.size for row in plan) * weight / 10
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.005
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=3
        )
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}

    mixed = mix_documents(
        with_conflicting_columns(docs.repartition(3)), weights, config
    ).collect()
    expected = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(
        row.doc_id for row in mixed
    ) == expected and preserves_conflicting_columns(mixed)


def test_empty_input_returns_empty_plan(spark):
    docs = create_df(spark, [], DOCS_SCHEMA)
    assert plan_mix(docs, cyclic_weights(docs, [1])).collect() == []
