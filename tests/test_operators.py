"""Test skew-resistant operators against naive reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, physical_plan
from tests.rows import at, create_df
from txnlake.operators.graph import connected_components, find_nearest_sources
from txnlake.operators.joins import lookup_join
from txnlake.operators.latest import get_max_row_per_key, resolve_duplicates
from txnlake.operators.percentiles import exact_percentiles
from txnlake.operators.ranking import add_row_number
from txnlake.operators.sliced_window import SlicedWindow
from txnlake.operators.timelines import (
    merge_spans,
    aggregate_time_buckets,
    find_gaps,
    rolling_counts,
)

KEYS = ["hot"] * 6 + ["a", "b", "c", None]
MINUTE = timedelta(minutes=1)


def test_max_row_per_key_breaks_ties_deterministically(spark):
    rows = [
        (1, 5, None),
        (1, 5, "a"),
        (1, 5, "b"),
        (1, 4, "z"),
        (None, 1, "x"),
        (None, None, "y"),
    ]
    for ordered in (rows, rows[::-1]):
        actual = get_max_row_per_key(
            create_df(spark, ordered, "k int, t int, v string"), ["k"], ["t"], "n"
        )
        assert_same_rows(actual, [(1, 5, "b", 4), (None, 1, "x", 2)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_resolve_duplicates_result_is_read_without_shuffle(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    df = create_df(spark, [(1, 5), (1, 7), (1, 7), (2, None), (3, 1)], "k int, t int")
    deduplicated = resolve_duplicates(
        df, "k", lambda subset: get_max_row_per_key(subset, ["k"], ["t"])
    )
    assert "hashpartitioning" not in physical_plan(deduplicated)
    assert_same_rows(deduplicated, [(1, 7), (2, None), (3, 1)])


def test_sliced_window_matches_native_window_and_splits_hot_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    values = [
        (rng.choice(KEYS), n, rng.choice([None, n]))
        for n in rng.sample(range(9999), 2000)
    ]
    df = create_df(spark, values, "k string, n int, v int")
    window = SlicedWindow(["k"], ["n"])
    sliced = window.slice(df)
    assert (
        max(n for _, n in sliced.groupBy("_slice").count().collect()) < len(values) / 4
    )

    native = Window.partitionBy("k").orderBy("n")
    # The second filter leaves some slices of the hot key empty.
    for condition in ("true", "n < 500 OR n > 9000"):
        actual = window.annotate(
            sliced.filter(condition),
            position="p",
            previous={"before": "v"},
            following={"after": "v"},
        )
        expected = df.filter(condition).select(
            "n",
            F.row_number().over(native),
            F.lag("v").over(native),
            F.lead("v").over(native),
        )
        assert_same_rows(actual.select("n", "p", "before", "after"), expected)


@pytest.mark.parametrize("hot_rows", [0, 1000])
def test_sliced_window_does_not_split_rare_keys(spark, configure, hot_rows):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [(None if n < hot_rows else n % 500, n) for n in range(3000)]
    df = create_df(spark, values, "k int, n int")
    window = SlicedWindow(["k"], ["n"])
    sliced = window.slice(df)
    assert hot_rows <= sliced.filter("_slice >= 0").count() <= 1.1 * hot_rows

    native = Window.partitionBy("k").orderBy("n")
    actual = window.annotate(sliced, position="p", previous={"before": "n"})
    expected = df.select("n", F.row_number().over(native), F.lag("n").over(native))
    assert_same_rows(actual.select("n", "p", "before"), expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_row_number_across_partitions_matches_per_key_sort(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(7)
    rows = [
        (rng.choice(KEYS), rng.choice([0, 0, rng.randrange(50)]), n)
        for n in range(2000)
    ]
    ranked = sorted(rows, key=lambda row: (-row[1], row[2]))
    expected = [
        (*row, row_number)
        for key in set(KEYS)
        for row_number, row in enumerate(
            (row for row in ranked if row[0] == key), start=1
        )
    ]
    df = create_df(spark, rows, "k string, v int, n int")
    assert_same_rows(add_row_number(df, ["k"], [F.desc("v"), "n"], "place"), expected)


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(KEYS), rng.choice([0, 7, rng.randrange(-(10**6), 10**7)]))
        for _ in range(999)
    ]
    rows.append(("single", -(2**62)))
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    percentiles = [1, 50, 95, 100]
    expected = [
        (
            key,
            len(values),
            *(sorted(values)[-(-p * len(values) // 100) - 1] for p in percentiles),
        )
        for key, values in groups.items()
    ]
    actual = exact_percentiles(
        create_df(spark, rows, "k string, v bigint"), ["k"], "v", percentiles
    )
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Events on a 20-second grid: many are exactly a minute apart, some off by a microsecond."""
    rng = random.Random(4)
    return [
        (
            rng.choice(KEYS),
            at(seconds=20 * rng.randrange(400), microseconds=rng.choice([0, 0, 1])),
        )
        for _ in range(500)
    ]


def _group_times_by_key(events: list[tuple]) -> dict:
    return {
        key: sorted(time for event_key, time in events if event_key == key)
        for key in set(KEYS)
    }


def test_rolling_counts_match_brute_force(spark, events):
    expected = {
        (key, time, sum(time - MINUTE < other <= time for other in times))
        for key, times in _group_times_by_key(events).items()
        for time in times
    }
    df = create_df(spark, events, "k string, t timestamp_ntz")
    assert_same_rows(rolling_counts(df, "k", "t", MINUTE), expected)


def test_find_gaps_returns_intervals_above_threshold(spark, events):
    expected = [
        (key, start, end)
        for key, times in _group_times_by_key(events).items()
        for start, end in zip(times, times[1:])
        if end - start > MINUTE
    ]
    df = create_df(spark, events, "k string, t timestamp_ntz")
    assert_same_rows(find_gaps(df, "k", "t", MINUTE), expected)


def test_incremental_span_merge_matches_single_pass(spark, events):
    expected = []
    for key, times in _group_times_by_key(events).items():
        for index, time in enumerate(times):
            if index and time - times[index - 1] < MINUTE:
                _, start, _, count = expected.pop()
                expected.append((key, start, time, count + 1))
            else:
                expected.append((key, time, time, 1))

    def bucket_events(batch: list[tuple]):
        df = create_df(spark, batch, "k string, t timestamp_ntz")
        return aggregate_time_buckets(df, ["k"], "t", MINUTE, F.count("*").alias("n"))

    initial = merge_spans(bucket_events(events[:300]), ["k"], MINUTE, {"n": F.sum})
    merged = merge_spans(
        initial.unionByName(bucket_events(events[300:])), ["k"], MINUTE, {"n": F.sum}
    )
    assert_same_rows(merged, expected)


def _generate_edges(chain_length: int) -> set[tuple[int, str]]:
    """Build a shuffled chain, a high-degree hub, a random subgraph and an isolated member."""
    rng = random.Random(5)
    chain = rng.sample(range(1000, 9000), chain_length)
    edges = {
        (m, f"chain-{n}") for n, pair in enumerate(zip(chain, chain[1:])) for m in pair
    }
    edges |= {(member, "crowded") for member in range(-300, -100)}
    edges |= {(rng.randrange(40), f"tangle-{rng.randrange(30)}") for _ in range(80)}
    return edges | {(500, "private")}


def _shortest_distances(edges: set[tuple[int, str]], source: int) -> dict[int, int]:
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        hubs = {hub for member, hub in edges if member in frontier}
        frontier, hops = {member for member, hub in edges if hub in hubs} - set(
            distances
        ), hops + 1
    return distances


def test_connected_components_handles_long_chain(spark):
    edges = _generate_edges(chain_length=600)
    expected = {}
    for member in sorted({member for member, _ in edges}):
        if (
            member not in expected
            and len(reachable := _shortest_distances(edges, member)) > 1
        ):
            expected |= dict.fromkeys(reachable, member)
    assert_same_rows(
        connected_components(create_df(spark, edges, "member bigint, hub string")),
        expected.items(),
    )


@pytest.mark.parametrize(("chain_length", "block_links"), [(1500, 10_000), (14, 20)])
def test_nearest_sources_match_bfs_across_blocks(spark, chain_length, block_links):
    edges = _generate_edges(chain_length)
    sources = [max(member for member, _ in edges), -150, -120, 3, 17, 500]
    nearest = {}
    for source in sources:
        for member, hops in _shortest_distances(edges, source).items():
            nearest[member] = min(nearest.get(member, (hops, source)), (hops, source))
    actual = find_nearest_sources(
        create_df(spark, edges, "member bigint, hub string"),
        create_df(spark, [(source,) for source in sources], "member bigint"),
        block_links,
    )
    assert_same_rows(
        actual, [(member, source, hops) for member, (hops, source) in nearest.items()]
    )


@pytest.mark.parametrize(
    "extra", ["map('n', id)", "array(map('n', id))", "parse_json(string(id))"]
)
def test_salted_lookup_join_preserves_unhashable_columns(spark, configure, extra):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).selectExpr("id % 2 AS k", f"{extra} AS extra")
    lookup = create_df(spark, [(1, "odd")], "k bigint, name string")
    select_exprs = ["k", "string(extra)", "name"]
    expected = df.join(lookup, "k", "left").selectExpr(*select_exprs)
    assert_same_rows(lookup_join(df, lookup, ["k"]).selectExpr(*select_exprs), expected)
