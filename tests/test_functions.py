import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import T0, at, create_bronze_df, column, create_df, raw, sha256
from txnlake.functions.masking import is_unmasked, mask
from txnlake.functions.money import money_sum, to_cents
from txnlake.functions.times import (
    HOUR,
    MICROSECOND,
    SECOND,
    day_start,
    hour_start,
    is_in_timestamps,
    is_in_covering_ranges,
    to_ticks,
)
from txnlake.plans.silver import classify_lateness
from txnlake.session import default_setting
from txnlake.settings import LatenessThresholds, SilverRules


def test_lateness_uses_inclusive_thresholds_and_floored_timestamps(spark):
    cases = [
        (raw(0, delay=-5), -5, "NORMAL"),
        (raw(1, delay=1800.9), 1800, "NORMAL"),
        (raw(2, at(seconds=0.9), delay=1800.1), 1801, "LATE"),
        (raw(3, delay=7200), 7200, "LATE"),
        (raw(4, delay=7201), 7201, "DEAD_LETTER"),
        (raw(5, datetime(1969, 12, 31, 23, 59, 59, 500_000), delay=0.5), 1, "NORMAL"),
    ]
    rows = sorted(
        classify_lateness(
            create_bronze_df(spark, *(row for row, *_ in cases))
        ).collect()
    )
    assert [(r.latency_seconds, r.record_status) for r in rows] == [
        case[1:] for case in cases
    ]


def test_rejects_late_threshold_below_normal_threshold():
    with pytest.raises(ValueError):
        LatenessThresholds(normal_seconds=10, late_seconds=9)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps_df = create_df(spark, [(at(minutes=30),)], "t timestamp_ntz")
    row = timestamps_df.select(
        hour_start("t"), day_start("t"), is_in_timestamps("t", [at(minutes=30)])
    ).first()
    assert tuple(row) == (T0, datetime(2024, 3, 10), True)


@pytest.mark.parametrize("unit", [MICROSECOND, SECOND, timedelta(seconds=7), HOUR])
def test_to_ticks_rounds_down_before_and_after_unix_epoch(spark, unit):
    near_epoch = [
        datetime(1970, 1, 1) + offset * MICROSECOND for offset in (-1_000_001, -1, 0, 1)
    ]
    timestamps = [datetime.min, *near_epoch, at(minutes=30), datetime.max]
    ticks_df = create_df(spark, [(ts,) for ts in timestamps], "t timestamp_ntz").select(
        to_ticks("t", unit)
    )
    assert [ticks for (ticks,) in ticks_df.collect()] == [
        (ts - datetime.min) // unit for ts in timestamps
    ]


def test_money_sum_is_exact_regardless_of_grouping(spark):
    rng = random.Random(1)
    cents = [rng.randrange(-(10**9), 10**9) for _ in range(5000)]
    rows = [(n % 7, value / 100) for n, value in enumerate(cents)]
    amounts_df = create_df(spark, rows, "k int, a double")
    subtotals_df = amounts_df.groupBy("k").agg(money_sum("a").alias("a"))
    for df in (amounts_df, amounts_df.repartition(5), subtotals_df):
        assert df.agg(money_sum("a")).first()[0] == sum(cents) / 100


def test_money_sum_preserves_fractional_cents_and_returns_zero_for_no_rows(spark):
    amounts_df = create_df(spark, [(0.004,)] * 10, "a double")
    total, empty_total = amounts_df.agg(
        money_sum("a"), money_sum("a", where=F.lit(False))
    ).first()
    assert (total, empty_total) == (pytest.approx(0.04), 0.0)


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts_df = create_df(
        spark, [(a,) for a in (19.99, -19.99, 0.125, -0.125, 0.004, 0.0)], "a double"
    )
    assert [c for (c,) in amounts_df.select(to_cents("a")).collect()] == [
        1999,
        -1999,
        13,
        -13,
        0,
        0,
    ]


def test_to_cents_uses_decimal_rounding_and_does_not_overflow(spark):
    values = (1.005, 2.675, -1.005, 1e20, -1e300, None)
    amounts_df = create_df(spark, [(value,) for value in values], "a double")
    cents = [c for (c,) in amounts_df.select(to_cents("a")).collect()]
    assert cents == [101, 268, -101, 10**22, -(10**29), None]


def test_covering_ranges_include_all_periods_and_exclude_largest_gaps(spark):
    hours_df = create_df(
        spark, [(n, at(hours=n + 0.99)) for n in range(30)], "n int, t timestamp_ntz"
    )
    periods = [at(hours=n) for n in (1, 2, 4, 10, 20)]
    for max_ranges, expected in (9, [1, 2, 4, 10, 20]), (3, [1, 2, 3, 4, 10, 20]):
        assert (
            column(
                hours_df.filter(is_in_covering_ranges("t", periods, HOUR, max_ranges)),
                "n",
            )
            == expected
        )
    assert hours_df.filter(is_in_covering_ranges("t", [], HOUR)).isEmpty()


def test_mask_hashes_salted_value_and_preserves_nulls(spark):
    values_df = create_df(spark, [("Zoë ",), (None,)], "v string")
    result_df = values_df.select(
        mask("v"), mask("v", "s:"), is_unmasked("v"), is_unmasked(mask("v"))
    )
    assert list(map(tuple, result_df.collect())) == [
        (sha256("Zoë "), sha256("s:Zoë "), True, False),
        (None, None, False, False),
    ]


def test_silver_rules_repr_omits_salt():
    # The salt is a dummy test value.
    assert "pepper" not in repr(SilverRules(salt="pepper"))


def test_default_setting_is_unset_on_exit_and_respects_session_config(spark, configure):
    key = "spark.sql.files.maxRecordsPerFile"
    with default_setting(spark, key, "5"):
        with default_setting(spark, key, "5"):
            pass
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None

    configure({key: "9"})
    with default_setting(spark, key, "5"):
        assert spark.conf.get(key) == "9"
    assert spark.conf.get(key) == "9"
