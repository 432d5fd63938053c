"""Physical plan checks for scans, shuffles and Python execution."""

import re

import pytest

from playledger import settings
from playledger.boards import claims, rebuild
from playledger.console import reports as console_reports
from playledger.console import transcripts
from playledger.games import scoring, views
from playledger.games.reports import daily_leaderboard
from playledger.passwords import exposure
from playledger.passwords import reports as password_reports
from playledger.sources.tables import CONSOLE_FILES, GAME_EVENTS, PIECE_LOCKS
from playledger.sources.text import read_lines


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        with settings.overridden(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": 9999}
        ):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_scoring_shuffles_once_without_python_udfs(spark, odd_dir, plan_of):
    plan = plan_of(scoring.score_games(GAME_EVENTS.load(spark, odd_dir)))
    assert len(shuffled_columns(plan)) == 1
    assert not re.search("Python|Arrow|app_version|received_at", plan)


@pytest.mark.usefixtures("small_slices")
def test_scoring_reuses_exchange_for_skewed_players(spark, odd_dir, plan_of):
    games = scoring.score_games(GAME_EVENTS.load(spark, odd_dir))
    games.collect()
    final_plan, _ = plan_of(games).split("== Initial Plan ==")
    assert final_plan.count("Scan parquet") == 2 and "ReusedExchange" in final_plan


def test_replay_moves_shuffles_once(spark, odd_dir, plan_of):
    moves = rebuild.replay_moves(PIECE_LOCKS.load(spark, odd_dir))
    assert len(shuffled_columns(plan_of(moves))) == 1


def test_echo_lines_does_not_shuffle(spark, odd_dir, plan_of):
    lines, _ = read_lines(CONSOLE_FILES.load(spark, odd_dir), until="!quit")
    assert "Exchange" not in plan_of(transcripts.echo_lines(lines))


def test_event_type_filter_is_pushed_down(spark, odd_dir, plan_of):
    assert "EqualTo(event_type,lock)" in plan_of(views.lifetime_points(spark, odd_dir))


def test_leaderboard_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(daily_leaderboard(spark, odd_dir))
    )


@pytest.mark.parametrize(
    ("query", "wide_column"),
    [
        (password_reports.attempt_verdicts, "candidate"),
        (password_reports.retry_funnel, "candidate"),
        (exposure.reused_passwords, "candidate"),
        (exposure.echoed_password_leaks, "line_text"),
        (console_reports.session_summary, "line_text"),
        (claims.claim_shifts, "cell_pos"),
    ],
)
def test_sensitive_and_wide_columns_are_not_shuffled(
    spark, odd_dir, plan_of, query, wide_column
):
    shuffles = shuffled_columns(plan_of(query(spark, odd_dir)))
    assert shuffles and not any(wide_column in columns for columns in shuffles)


@pytest.mark.parametrize(
    "query",
    [
        views.lifetime_points,
        views.gravity_ticks,
        daily_leaderboard,
        claims.claims_as_of,
    ],
)
@pytest.mark.usefixtures("small_slices")
def test_skewed_keys_avoid_cross_joins_and_single_partition(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert "_slice" in plan
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )
