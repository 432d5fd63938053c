"""Tests that sketch estimates stay within their error bounds relative to exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from playledger.console.reports import FREQUENT_SHARE, frequent_lines
from playledger.games.events import INPUT_EVENTS
from playledger.games.inputs import GAP_QUANTILES, input_gap_quantiles
from playledger.operators.sketches import BloomTable, frequent_values
from playledger.passwords.exposure import screened_attempts
from playledger.players import activity
from playledger.sources.store import Store
from playledger.sources.tables import CONSOLE_LINES, GAME_EVENTS, PASSWORD_ATTEMPTS
from tests.support.compare import collect_records
from tests.support.files import read_rows


def players_by_day(data_dir):
    players = defaultdict(set)
    for event in read_rows(data_dir, GAME_EVENTS):
        players[event["ts"].date()].add(event["player_id"])
    return dict(players)


def approx_player_count(players):
    return pytest.approx(len(players), rel=0.03, abs=1)


def test_daily_and_weekly_active_players_are_within_tolerance(spark, data_dir):
    players = players_by_day(data_dir)
    estimates = activity.active_players(spark, data_dir).collect()
    assert sorted(row.active_day for row in estimates) == sorted(players)
    for day, daily_count, weekly_count in estimates:
        daily_sets = (
            players.get(day - timedelta(offset), set()) for offset in range(7)
        )
        assert (daily_count, weekly_count) == (
            approx_player_count(players[day]),
            approx_player_count(set.union(*daily_sets)),
        )


def test_stored_sketches_estimate_distinct_players_over_date_range(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.01")
    version = activity.run_activity_sketches(
        spark, GAME_EVENTS.path(data_dir), str(tmp_path)
    )
    players = players_by_day(data_dir)
    days = sorted(players)[5:25]
    estimate = activity.estimate_distinct_players(
        version.read("sketches"), days[0], days[-1]
    )
    assert estimate == approx_player_count(set.union(*(players[day] for day in days)))


def test_gap_quantiles_are_within_rank_error_bound(spark, data_dir):
    gaps = defaultdict(list)
    for event in read_rows(data_dir, GAME_EVENTS):
        if (
            event["event_type"] in INPUT_EVENTS
            and event["dt_ms"] is not None
            and event["dt_ms"] >= 0
        ):
            gaps[event["app_version"], event["event_type"]].append(event["dt_ms"])

    for row in collect_records(input_gap_quantiles(spark, data_dir)):
        values = sorted(gaps.pop((row["app_version"], row["event_type"])))
        assert row["n_rows"] == len(values)
        for name, quantile in GAP_QUANTILES.items():
            rank = quantile * len(values)
            tolerance = 0.001 * len(values) + 1
            assert row[name] in values
            assert bisect_left(values, row[name]) <= rank + tolerance
            assert bisect_right(values, row[name]) >= rank - tolerance
    assert not gaps


def test_frequent_lines_match_exact_counts(spark, data_dir):
    counts = Counter(row["line_text"] for row in read_rows(data_dir, CONSOLE_LINES))
    del counts[None]
    expected = {
        text: n for text, n in counts.items() if n >= FREQUENT_SHARE * counts.total()
    }
    assert dict(frequent_lines(spark, data_dir).collect()) == expected


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    remainder = F.col("id") % 100
    value = F.when(remainder < 30, -remainder - 1).otherwise(F.col("id")).alias("value")
    result_df = frequent_values(
        spark.range(400_000, numPartitions=70).select(value), "value", 0.01
    )
    assert dict(result_df.collect()) == dict.fromkeys(range(-30, 0), 4000)


def test_all_null_column_has_no_frequent_values(spark):
    nulls_df = spark.range(10).select(F.when(F.col("id") < 0, "never").alias("value"))
    assert frequent_values(nulls_df, "value", 0.01).collect() == []


def test_password_reuse_screen_has_no_false_negatives(spark, data_dir):
    attempts = [
        a for a in read_rows(data_dir, PASSWORD_ATTEMPTS) if a["candidate"] is not None
    ]
    cutoff = max(row["ts"] for row in attempts).date() - timedelta(days=6)
    history = {row["candidate"] for row in attempts if row["ts"].date() < cutoff}
    recent = {
        row["attempt_id"]: row["candidate"]
        for row in attempts
        if row["ts"].date() >= cutoff
    }

    results = screened_attempts(spark, data_dir).collect()
    assert sorted(row.attempt_id for row in results) == sorted(recent)
    assert history.isdisjoint(
        recent[row.attempt_id] for row in results if not row.seen_before
    )
    assert (
        len({recent[row.attempt_id] for row in results if row.seen_before} - history)
        <= 1
    )


def test_stored_bloom_filter_has_low_false_positive_rate(spark, tmp_path):
    texts_df = spark.range(100_000).withColumn("text", F.col("id").cast("string"))
    is_member = F.col("id") < 50_000
    with Store(spark, str(tmp_path)).publish() as version:
        BloomTable.of(texts_df.where(is_member), "text").write(version, "filter")
    screened_df = BloomTable.read(version, "filter").screen(texts_df, "text", "seen")
    hit_counts = dict(screened_df.groupBy(is_member).agg(F.count_if("seen")).collect())
    assert hit_counts[True] == 50_000
    assert hit_counts[False] < 25
