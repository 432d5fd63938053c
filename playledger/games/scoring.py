"""Batch computation of final game scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.tiers import GAME_SCORING_SCHEME
from playledger.games.events import (
    STOP_EVENTS,
    cleared_rows,
    sessionize_games,
    is_type,
    player_timeline,
)
from playledger.operators.sequences import tiered_earnings
from playledger.plans.timeline import Timeline
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import GAME_EVENTS


def game_totals(games: Timeline, *aggregates: Column) -> DataFrame:
    """Return one row per game with ``aggregates``, followed by ``total_units`` and ``points``."""
    earnings = tiered_earnings(games, cleared_rows(), within="game_no").rows
    return earnings.groupBy("player_id", "game_no").agg(
        *aggregates,
        F.sum("units").alias("total_units"),
        F.sum("earned").alias("points")
    )


def score_games(events: DataFrame) -> DataFrame:
    """Compute each game's start and end times, outcome, and final points, tier and fall interval."""
    ended_by = F.coalesce(
        *(F.when(F.bool_or(is_type(stop)), stop) for stop in STOP_EVENTS)
    )
    totals = game_totals(
        sessionize_games(player_timeline(events, "event_type", "cleared")),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        ended_by.alias("ended_by"),
        F.count_if(is_type("lock")).alias("n_locks"),
    )
    return totals.withColumns(GAME_SCORING_SCHEME.standing(F.col("total_units")))


def run_game_scoring(spark: SparkSession, events: str, output: str) -> Version:
    """Score every game in an event log and publish the ``games`` table."""
    with Store(spark, output).publish() as version:
        version.write("games", score_games(GAME_EVENTS.read(spark, events)))
    return version


def game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's timestamps, outcome and final score, as published by `run_game_scoring`."""
    output = scratch_folder(spark, "game-scores")
    return run_game_scoring(spark, GAME_EVENTS.path(data_dir), output).read("games")
