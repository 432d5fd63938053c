"""Rank games by anomaly score to detect unknown kinds of cheating.

Detection is unsupervised. Each game has a few timing and scoring signals, which are standardized
using the median and spread across all games. Both statistics are robust to outliers.
Every signal is an average of bounded values, so one corrupt event does not look like cheating.
A key press more than five seconds after the previous event follows a pause. It is uninformative for
``key_pace`` and ``key_rhythm`` and is excluded from those two signals, but counts in all others.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.clock import MILLISECOND, elapsed
from playledger.functions.tiers import ROW_POINTS
from playledger.games.events import (
    INPUT_EVENTS,
    RESET_EVENTS,
    sessionize_games,
    is_type,
    player_timeline,
)
from playledger.operators.sequences import holds
from playledger.plans.timeline import Timeline, previous_non_null, total
from playledger.sources.scratch import materialize
from playledger.sources.tables import GAME_EVENTS

SIGNALS = (
    "key_pace",
    "key_rhythm",
    "keys_per_piece",
    "rows_per_piece",
    "best_clear_share",
    "clock_drift",
)

# A longer gap before a key press is a pause and does not reflect the player's pace.
_PAUSE_MS = 5_000

# Short games are noisy, so a game with this many pieces gets half the weight of a very long one.
_HALF_WEIGHT_LOCKS = 10

# In a normal distribution, the 5th and 95th percentiles are 3.29 standard deviations apart.
_PERCENTILES = [0.05, 0.5, 0.95]
_DEVIATIONS_IN_RANGE = 3.29
_MIN_DEVIATION = 0.05


def game_signals(events: DataFrame) -> DataFrame:
    """Return one row per game with ``n_locks`` and `SIGNALS`; signals without data are null."""
    timeline = player_timeline(events, "event_type", "dt_ms", "cleared")
    sessionized = sessionize_games(
        timeline.scan(ts_before=previous_non_null(F.col("ts")))
    ).rows
    # A game's counted events are consecutive and only a reset follows another game's event, so
    # there is no need to re-sort by game.
    prev_ts = F.when(~holds(is_type(*RESET_EVENTS)), F.col("ts_before"))

    client_ms = F.col("dt_ms")
    wall_ms = elapsed(prev_ts, F.col("ts"), MILLISECOND)
    drift = F.tanh(F.log1p(client_ms) - F.log1p(wall_ms))
    log_gap = F.when(
        is_type(*INPUT_EVENTS) & client_ms.between(0, _PAUSE_MS), F.log1p(client_ms)
    )
    n_cleared = F.when(
        is_type("lock") & F.col("cleared").isin(0, *ROW_POINTS), F.col("cleared")
    )
    n_locks = F.count_if(is_type("lock"))
    return sessionized.groupBy("player_id", "game_no").agg(
        F.min("ts").alias("started_at"),
        n_locks.alias("n_locks"),
        F.avg(log_gap).alias("key_pace"),
        F.stddev(log_gap).alias("key_rhythm"),
        F.log1p(F.try_divide(F.count_if(is_type(*INPUT_EVENTS)), n_locks)).alias(
            "keys_per_piece"
        ),
        F.avg(n_cleared).alias("rows_per_piece"),
        F.avg((n_cleared == max(ROW_POINTS)).cast("int")).alias("best_clear_share"),
        F.avg(drift).alias("clock_drift"),
    )


def _damped_deviation(signal: str, percentiles: list[float] | None) -> Column:
    """Return the absolute robust z-score, damped so that no single signal dominates the ranking."""
    if percentiles is None:
        return F.lit(0.0)
    low, median, high = percentiles
    robust_std = max((high - low) / _DEVIATIONS_IN_RANGE, _MIN_DEVIATION)
    return F.coalesce(F.asinh(F.abs(F.col(signal) - median) / robust_std), F.lit(0.0))


def _with_anomaly_score(signals: DataFrame) -> DataFrame:
    stats = signals.agg(
        *(F.percentile_approx(s, _PERCENTILES).alias(s) for s in SIGNALS)
    ).first()
    deviations = {
        signal: _damped_deviation(signal, stats[signal]) for signal in SIGNALS
    }
    length_weight = F.col("n_locks") / (F.col("n_locks") + _HALF_WEIGHT_LOCKS)
    score = F.sqrt(length_weight * sum(dev**2 for dev in deviations.values()))
    reasons = (
        F.struct(dev.alias("size"), F.lit(s).alias("name"))
        for s, dev in deviations.items()
    )
    return signals.withColumns(
        {"score": F.round(score, 6), "reason": F.greatest(*reasons)["name"]}
    )


def rank_games(events: DataFrame) -> DataFrame:
    """Rank games by descending anomaly ``score``, with the rank in ``place`` and a ``reason``."""
    signals = game_signals(events)
    # Rank globally on a constant key, which the timeline slices like any other skewed key.
    keyed = materialize(signals.withColumn("_all", F.lit(0)))
    scored = _with_anomaly_score(keyed).withColumn("_usualness", -F.col("score"))
    timeline = Timeline.of(
        scored, ["_all"], ["_usualness", "player_id", "game_no"], repeats="absent"
    )
    ranked = timeline.scan(place=total(F.lit(1))).rows
    return ranked.select("place", "score", "reason", *signals.columns)


def unusual_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all games for review by how anomalous their timing and scoring are."""
    return rank_games(GAME_EVENTS.load(spark, data_dir))
