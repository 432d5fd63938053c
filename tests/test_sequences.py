"""Tests for order-dependent operators on small, hand-verifiable inputs."""

import pytest
from pyspark.sql import functions as F

from playledger.functions.earnable import score_verdict
from playledger.functions.tiers import ROW_POINTS, IntervalSchedule, ScoringScheme
from playledger.operators import sequences
from playledger.operators.folds import bounded_balance, threshold_triggers
from playledger.operators.temporal import as_of_join, count_covering
from playledger.plans.timeline import Timeline

EVENTS = [None, "stop", "other", "reset", "other", "reset", "stop", "stop"]


def make_timeline(spark, values, value_type="int"):
    rows = [(1, step, value) for step, value in enumerate(values)]
    df = spark.createDataFrame(
        rows[::-1] + rows, f"key int, step int, value {value_type}"
    )
    return Timeline.of(df, ["key"], ["step"])


def column(timeline, name):
    return [row[name] for row in timeline.rows.sort("step").collect()]


def equals(value):
    return F.col("value") == value


@pytest.mark.parametrize(("inclusive", "n_kept"), [(False, 4), (True, 5)])
def test_take_until_stops_only_at_exact_sentinel(spark, inclusive, n_kept):
    lines = [None, "", "!QUIT", " !quit", "!quit", "late", "!quit"]
    truncated = sequences.take_until(
        make_timeline(spark, lines, "string"), equals("!quit"), inclusive
    )
    assert column(truncated, "value") == lines[:n_kept]


def test_sessionize_starts_new_session_on_reset(spark):
    sessionized = sequences.sessionize(
        make_timeline(spark, EVENTS, "string"), equals("reset")
    )
    assert column(sessionized, "session_no") == [0, 0, 0, 1, 1, 2, 2, 2]


def test_gate_after_stop_keeps_first_stop_and_is_idempotent(spark):
    conditions = equals("stop"), equals("reset")
    filtered = sequences.gate_after_stop(
        make_timeline(spark, EVENTS, "string"), *conditions
    )
    assert column(filtered, "step") == [0, 1, 3, 4, 5, 6]
    assert column(sequences.gate_after_stop(filtered, *conditions), "step") == [
        0,
        1,
        3,
        4,
        5,
        6,
    ]


def test_with_next_does_not_skip_nulls(spark):
    result = sequences.with_next(make_timeline(spark, [1, None, 3]), ["value"])
    assert column(result, "next_value") == [None, 3, None]


@pytest.mark.parametrize(
    ("values", "outcome"),
    [([0, None, 1, 0, 1], ((2,), 3, 2)), ([0, None], (None, 2, 0))],
)
def test_counts_attempts_up_to_first_success(spark, values, outcome):
    assert sequences.first_accepted(
        make_timeline(spark, values), equals(1)
    ).collect() == [(1, *outcome)]


def test_points_accrue_at_pre_event_tier(spark):
    accrued = sequences.tiered_accrual(
        make_timeline(spark, [4, 4, 0, 3, 1, 5, 4, 2]), F.col("value")
    )
    assert column(accrued, "points") == [800, 1600, 1600, 2100, 2300, 2300, 3900, 4800]
    assert column(accrued, "interval_ms") == [800, 800, 800, 730, 730, 730, 660, 660]


def test_custom_scheme_sets_rates_tiers_and_minimum_interval(spark):
    scheme = ScoringScheme(
        rates={1: 5}, tier_size=1, schedule=IntervalSchedule(50, 20, 15)
    )
    accrued = sequences.tiered_accrual(
        make_timeline(spark, [1, -1, 1, None]), F.col("value"), scheme
    )
    assert column(accrued, "points") == [5, 5, 15, 15]
    assert column(accrued, "interval_ms") == [30, 30, 15, 15]


def test_plausible_scores_match_exhaustive_enumeration(spark):
    scores = {0: {0}}
    for units in range(1, 46):
        scores[units] = {
            score + rate * ((units - count) // 10 + 1)
            for count, rate in ROW_POINTS.items()
            for score in scores.get(units - count, ())
        }
    candidates_df = spark.range(46 * 400).selectExpr(
        "id % 46 AS units", "id div 46 * 100 AS points"
    )
    plausible_rows = candidates_df.where(
        score_verdict(F.col("points"), F.col("units")) == "plausible"
    ).collect()
    assert set(plausible_rows) == {
        (units, points) for units in scores for points in scores[units]
    }


def test_bounded_balance_rejects_out_of_range_changes_without_clamping(spark):
    changes = make_timeline(spark, [3, 3, 2, None, 1, -9, -1])
    assert bounded_balance(changes, F.col("value"), 4, 0, 9).collect() == [(1, 0, 3, 3)]
    with pytest.raises(ValueError, match="opening balance"):
        bounded_balance(changes, F.col("value"), 10, 0, 9)


def test_trigger_discards_overshoot_and_reset_takes_precedence(spark):
    amounts = make_timeline(spark, [500, 500, 700, 100, 900, 2000, 300])
    assert threshold_triggers(amounts, F.col("value"), 800, equals(900)).collect() == [
        (1, 3, 300)
    ]


def test_as_of_join_matches_latest_change_at_or_before_timestamp(spark):
    schema = "key int, id int, ts int"
    probes = spark.createDataFrame([(1, 1, 4), (1, 2, 5), (1, 3, 9), (2, 4, 9)], schema)
    changes = [
        (1, None, None, "first"),
        (1, 8, 5, "won"),
        (1, 7, 5, "lost"),
        (1, 6, 9, None),
    ]
    history = spark.createDataFrame(changes, f"{schema}, value string")
    joined_df = as_of_join(probes, "id", history, "id", ["key"], "value")
    assert dict(joined_df.select("id", "value").collect()) == {
        1: "first",
        2: "won",
        3: None,
        4: None,
    }


def test_count_covering_includes_interval_start_and_excludes_end(spark):
    rows = [(1, 1, 0), (1, 2, 0), (1, 3, 9), (1, 4, 10)]
    df = spark.createDataFrame(rows, "key int, id int, ts int")
    counts_df = count_covering(
        df, "id", df, "id", ["key"], F.col("ts"), F.col("ts") + 10
    )
    assert dict(counts_df.select("id", "n_covering").collect()) == {
        1: 2,
        2: 2,
        3: 3,
        4: 2,
    }
