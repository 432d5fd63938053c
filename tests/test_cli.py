"""Tests for the command-line interface."""

import pytest

from playledger import cli
from playledger.boards import sql as board_sql
from playledger.games import sql as game_sql
from playledger.players import sql as player_sql
from playledger.sources.tables import (
    BOARD_CELLS,
    CONSOLE_LINES,
    GAME_EVENTS,
    PIECE_CLAIMS,
)
from playledger.streaming.console import LiveEcho
from tests.support.compare import assert_rows_equal, query_duckdb


def test_job_prints_output_path(spark, odd_dir, tmp_path, capsys):
    cli.main(["job", "score-games", GAME_EVENTS.path(odd_dir), str(tmp_path)])
    games_df = spark.read.parquet(f"{capsys.readouterr().out.strip()}/games")
    assert_rows_equal(games_df, query_duckdb(odd_dir, game_sql.GAME_SCORES))


def test_job_accepts_numeric_options(spark, odd_dir, tmp_path, capsys):
    inputs = BOARD_CELLS.path(odd_dir), PIECE_CLAIMS.path(odd_dir), "board_id"
    cli.main(
        ["job", "book-calendars", *inputs, str(tmp_path), "--n-days=20", "--n-slots=10"]
    )
    results_df = spark.read.parquet(f"{capsys.readouterr().out.strip()}/answers")
    expected = query_duckdb(odd_dir, board_sql.CLAIM_SHIFTS)
    assert_rows_equal(results_df.select(*expected[0]).distinct(), expected)


def test_report_is_printed_or_published(spark, odd_dir, tmp_path, capsys):
    cli.main(["report", "experiment-arms", odd_dir])
    assert "player_id" in capsys.readouterr().out
    cli.main(["report", "experiment-arms", odd_dir, "--output", str(tmp_path)])
    report_df = spark.read.parquet(f"{capsys.readouterr().out.strip()}/report")
    assert_rows_equal(report_df, query_duckdb(odd_dir, player_sql.EXPERIMENT_ARMS))


def test_streaming_job_accepts_custom_delay(spark, odd_dir, tmp_path):
    paths = CONSOLE_LINES.path(odd_dir), str(tmp_path)
    cli.main(["live", "echo", *paths, "--finish", "--delay", str(7 * 24 * 3600)])
    job = LiveEcho(spark, str(tmp_path))
    assert job.late_rows().isEmpty() and not job.results().isEmpty()


@pytest.mark.parametrize(
    ("kind", "name"),
    [("job", "settle-boards"), ("report", "retry-funnel"), ("live", "ingest")],
)
def test_help_lists_commands(capsys, kind, name):
    with pytest.raises(SystemExit):
        cli.main([kind, "--help"])
    assert name in capsys.readouterr().out
