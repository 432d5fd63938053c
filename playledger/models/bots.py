"""Classify players as bots or humans based on their gameplay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.hashing import is_held_out
from playledger.games.events import DROP_EVENTS, INPUT_EVENTS, cleared_rows, is_type
from playledger.models.logistic import LogisticModel, train_classifier
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Version
from playledger.sources.tables import GAME_EVENTS, PLAYERS

# Labels are scarce and noisy, so use strong regularization.
_REG_PARAM = 0.05

# Typical human timing, imputed for players with too few timed key presses.
_USUAL_LOG_GAP, _USUAL_LOG_GAP_SPREAD = 5.5, 0.6

_REFLEX_MS = 100


def log_input_gap() -> Column:
    """Return log1p of the gap before a key press, or null for non-input and untimed events."""
    return F.when(is_type(*INPUT_EVENTS) & (F.col("dt_ms") >= 0), F.log1p("dt_ms"))


def player_features(events: DataFrame) -> DataFrame:
    """Compute each player's timing, key usage and clear rate with two aggregations and no sort."""
    log_gap = log_input_gap()
    is_timed = log_gap.isNotNull()

    def rate(numerator: Column, denominator: Column) -> Column:
        return F.count_if(numerator) / (F.count_if(denominator) + 1)

    deduped = events.select(
        "event_id", "player_id", "event_type", "dt_ms", "cleared"
    ).distinct()
    return deduped.groupBy("player_id").agg(
        F.coalesce(F.avg(log_gap), F.lit(_USUAL_LOG_GAP)).alias("log_gap"),
        F.coalesce(F.stddev(log_gap), F.lit(_USUAL_LOG_GAP_SPREAD)).alias(
            "log_gap_spread"
        ),
        rate(is_timed & (F.col("dt_ms") < _REFLEX_MS), is_timed).alias("reflex_share"),
        *(
            rate(is_type(key), is_type(*INPUT_EVENTS)).alias(f"{key}_share")
            for key in ("rotate", *DROP_EVENTS)
        ),
        rate(cleared_rows() > 0, is_type("lock")).alias("clear_share"),
        F.log1p(rate(is_type(*INPUT_EVENTS), is_type("lock"))).alias(
            "log_inputs_per_lock"
        ),
    )


def run_bot_training(
    spark: SparkSession, events: str, players: str, output: str
) -> Version:
    """Train on the labelled accounts and score every account that has events."""
    labels = PLAYERS.read(spark, players).select("player_id", "is_bot")
    examples = player_features(GAME_EVENTS.read(spark, events)).join(
        labels, "player_id"
    )
    examples = examples.withColumn("held_out", is_held_out(F.col("player_id")))
    return train_classifier(
        examples, "player_id", "is_bot", "bot_score", _REG_PARAM, output
    )


def score_players(model_version: Version, events: DataFrame) -> DataFrame:
    """Return ``player_id, bot_score`` for new events, using a model saved by `run_bot_training`."""
    score = LogisticModel.read(model_version).score()
    return player_features(events).select("player_id", score.alias("bot_score"))


def bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled accounts and return the bot probability of each account with events."""
    input_paths = GAME_EVENTS.path(data_dir), PLAYERS.path(data_dir)
    model_version = run_bot_training(
        spark, *input_paths, scratch_folder(spark, "bot-model")
    )
    return model_version.read("scores").drop("is_bot")
