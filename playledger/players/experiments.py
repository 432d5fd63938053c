"""Seeded assignment of players to experiment arms, and per-arm metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.games.events import affects_score, sessionize_games, player_timeline
from playledger.games.scoring import game_totals
from playledger.operators.records import assign_uniform
from playledger.sources.tables import GAME_EVENTS, PLAYERS

# Arm labels, indexed by arm number.
ARM_LABELS = ("I", "O", "T", "S", "Z", "J", "L")


def experiment_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player an experiment arm and its label."""
    players = PLAYERS.load(spark, data_dir).select("player_id")
    return assign_uniform(players, "player_id", ARM_LABELS)


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard error of players' best scores for each arm.

    Players with no games count as a score of 0.
    """
    events = GAME_EVENTS.load(spark, data_dir).where(affects_score())
    games = game_totals(
        sessionize_games(player_timeline(events, "event_type", "cleared"))
    )
    best_scores = games.groupBy("player_id").agg(F.max("points").alias("points"))
    return (
        experiment_arms(spark, data_dir)
        .join(best_scores, "player_id", "left")
        .fillna({"points": 0})
        .groupBy("arm")
        .agg(
            F.count("*").alias("n_players"),
            F.avg("points").alias("mean_points"),
            (F.stddev_samp("points") / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )
