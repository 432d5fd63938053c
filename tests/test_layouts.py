"""Tests that skewed keys are split across tasks without changing results."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playledger import settings
from playledger.operators.folds import bounded_balance, run_timer, threshold_triggers
from playledger.plans import skew, tabulated
from playledger.plans.timeline import (
    SLICE,
    Timeline,
    running_min,
    previous_non_null,
    total,
    next_non_null,
)
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.event_log import collect_shuffle_metrics


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with two hot keys (one null) and long runs of null ``rare`` values."""
    rng = Random(3)
    keys = [1] * 300 + [None] * 150 + [rng.randrange(2, 60) for _ in range(200)]
    data = [
        (
            key,
            rng.randrange(20),
            n,
            rng.randrange(-4, 5),
            n if rng.random() < 0.02 else None,
        )
        for n, key in enumerate(keys)
    ]
    return spark.createDataFrame(
        data + data[::7], "key int, ts int, id int, step int, rare int"
    )


def build_layouts(df, **options):
    unsliced = Timeline.of(df, ["key"], ["ts", "id"], **options)
    sliced = Timeline.of(df, ["key"], ["ts", "id"], slice_rows=20, **options)
    assert unsliced.heavy is None and sliced.heavy is not None
    return unsliced, sliced


def test_sliced_and_unsliced_scans_match(rows):
    def build_scans(suffix):
        step, rare = F.col("step"), F.col("rare")
        scans = [
            total(step),
            running_min(rare),
            previous_non_null(rare),
            next_non_null(rare),
        ]
        return {f"scan_{index}{suffix}": scan for index, scan in enumerate(scans)}

    unsliced_df, sliced_df = (
        timeline.scan(session=total(F.col("id") % 41 == 0), **build_scans("_ever"))
        .scan(within="session", **build_scans("_in_session"))
        .rows
        for timeline in build_layouts(rows)
    )
    assert_rows_equal(sliced_df, collect_records(unsliced_df))


@pytest.mark.parametrize("high", [9, 10**9], ids=["tabulated", "by intervals"])
def test_sliced_and_unsliced_folds_match(rows, high):
    unsliced_df, sliced_df = (
        bounded_balance(timeline, F.col("step"), 4, -2, high)
        for timeline in build_layouts(rows.where("ts < 5"), repeats="count")
    )
    assert_rows_equal(sliced_df, collect_records(unsliced_df))


def test_timer_is_exact_when_states_never_converge(spark):
    ticks_df = spark.range(1000).select(F.lit(1).alias("key"), "id")
    timeline = Timeline.of(ticks_df, ["key"], ["id"], slice_rows=130)
    assert threshold_triggers(timeline, F.lit(1), 37, F.lit(False)).collect() == [
        (1, 27, 1)
    ]


@pytest.mark.parametrize("slice_rows", [300, 10**6], ids=["sliced", "whole"])
@pytest.mark.parametrize("scale", [1, 10**6], ids=["few states", "many states"])
def test_hot_key_folds_match_sequential_loop(spark, monkeypatch, slice_rows, scale):
    monkeypatch.setattr(tabulated, "_BLOCK_ROWS", 700)
    rng, limit = Random(8), 20 * scale
    keys = [1] * 900 + [2] * 280 + [rng.randrange(3, 40) for _ in range(300)]
    data = [
        (
            key,
            n,
            rng.randrange(-3, 4) * scale,
            rng.choice([2, 9, 20]) * scale,
            rng.random() < 0.02,
        )
        for n, key in enumerate(keys)
    ]
    balances = dict.fromkeys(keys, (0, 0, 0))
    timers = dict.fromkeys(keys, 0)
    triggers = {}
    for key, n, amount, threshold, is_reset in data:
        balance, n_applied, n_rejected = balances[key]
        is_allowed = -scale <= balance + amount <= limit
        balances[key] = (
            balance + amount * is_allowed,
            n_applied + is_allowed,
            n_rejected + (not is_allowed),
        )
        timers[key] = 0 if is_reset else timers[key] + max(amount, 0)
        if timers[key] >= threshold:
            triggers[n], timers[key] = timers[key], 0

    df = spark.createDataFrame(
        data, "key int, id int, amount int, threshold int, resets boolean"
    )
    timeline = Timeline.of(df, ["key"], ["id"], slice_rows=slice_rows)
    amount, threshold, is_reset = map(F.col, df.columns[2:])
    assert {
        r[0]: r[1:]
        for r in bounded_balance(timeline, amount, 0, -scale, limit).collect()
    } == balances
    steps = run_timer(timeline, amount, threshold, is_reset, keep=["id"]).collect()
    assert {step.id: step.fired_with for step in steps if step.fired_with} == triggers
    assert sorted(
        (s.key, s.residual) for s in steps if s.residual is not None
    ) == sorted(timers.items())


def test_large_state_space_folds_process_hot_key_slices_in_parallel(spark, tmp_path):
    rng, limit, results = Random(4), 10**9, []
    amounts = [rng.randint(-limit // 3, limit // 3) for _ in range(6000)]
    balance = n_applied = timer = n_triggers = 0
    for amount in amounts:
        if 0 <= balance + amount <= limit:
            balance = balance + amount
            n_applied = n_applied + 1
        if (timer := timer + max(amount, 0)) >= limit:
            timer, n_triggers = 0, n_triggers + 1
    df = spark.createDataFrame(
        pa.table({"key": [1] * 6000, "id": range(6000), "x": amounts})
    )
    timeline = Timeline.of(df, ["key"], ["id"], slice_rows=100)

    def run_folds():
        results.extend(bounded_balance(timeline, F.col("x"), 0, 0, limit).collect())
        results.extend(
            threshold_triggers(timeline, F.col("x"), limit, F.lit(False)).collect()
        )

    with settings.overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        tasks = collect_shuffle_metrics(spark, tmp_path / "log", run_folds)
    assert results == [
        (1, balance, n_applied, 6000 - n_applied),
        (1, n_triggers, timer),
    ]
    n_slices = timeline.heavy.select(SLICE).distinct().count()
    assert len({task.stage for task in tasks}) < 30 < n_slices
    assert max(task.rows_read for task in tasks) < 2000


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("key")
    df = spark.range(300_000).select(key, F.lit(0).alias("ts"), "id")
    timeline = Timeline.of(df, ["key"], ["ts", "id"], slice_rows=5000)

    slice_sizes = [
        row["count"] for row in timeline.heavy.groupBy(SLICE).count().collect()
    ]
    assert sum(slice_sizes) == 100_000
    assert max(slice_sizes) < 2 * 5000
    assert timeline.light.where("key = -1").isEmpty()


def test_duplicates_exceeding_slice_size_are_counted(spark):
    df = spark.range(3000).select(
        F.lit(1).alias("key"), F.least("id", F.lit(500)).alias("id")
    )
    timeline = Timeline.of(df, ["key"], ["id"], repeats="count", slice_rows=100)
    assert bounded_balance(timeline, F.lit(1), 0, 0, 700).collect() == [
        (1, 700, 700, 2300)
    ]


def test_slice_count_is_capped_to_bound_broadcast_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 10)
    df = spark.range(50_000).select(F.lit(1).alias("key"), "id")
    assert (
        5
        <= skew.find_slice_boundaries(df, ["key"], ["id"], slice_rows=10).count()
        <= 10
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_matches_regular_join(spark, rows, how):
    lookup_df = spark.range(30).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("x")
    )
    with settings.overridden(spark, {settings.SLICE_ROWS: 50}):
        assert {row.key for row in skew.heavy_keys(rows, ["key"]).collect()} == {
            1,
            None,
        }
        joined_df = skew.skew_join(rows, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, collect_records(rows.join(lookup_df, "key", how)))
