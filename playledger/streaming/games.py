"""Live scores and timers for games in progress."""

from datetime import timedelta
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.tiers import GAME_SCORING_SCHEME
from playledger.games.events import (
    DROP_EVENTS,
    EVENT_ORDER,
    RESET_EVENTS,
    STOP_EVENTS,
    affects_score,
    cleared_rows,
    is_type,
)
from playledger.plans.timers import Timers
from playledger.sources.tables import GAME_EVENTS
from playledger.streaming import steps
from playledger.streaming.event_time import IDLE_INPUT_TIMEOUT, EventTimeJob
from playledger.streaming.operators import (
    accrual_inputs,
    stream_accrual,
    stream_idle_timeouts,
)
from playledger.streaming.ordered import Rows, StatefulRule, State, flag, in_order
from playledger.streaming.shards import find_hot_keys, shard_count_column

_SCORED_TYPES = ("lock", *RESET_EVENTS, *STOP_EVENTS)


class _PlayerJob(EventTimeJob):
    inputs = (GAME_EVENTS,)
    keys = ("player_id",)
    payload: tuple[str, ...] = ()

    def needed(self, events: DataFrame) -> list[DataFrame]:
        return [events.select(*self.keys, *EVENT_ORDER, self.arrival, *self.payload)]


class LiveScores(_PlayerJob):
    """Appends the points, tier and fall interval of a player's current game after every lock."""

    payload = ("event_type", "cleared")
    followed_key = "player_id"
    output = "scores"
    output_schema = (
        "event_id bigint, player_id bigint, game_no bigint, total_units bigint, "
        "points bigint, tier bigint, interval_ms bigint"
    )

    def choose_layout(self, events: DataFrame) -> dict[str, Any]:
        scoring_events = events.where(is_type(*_SCORED_TYPES))
        return {
            "busy": find_hot_keys(
                scoring_events, "player_id", F.count_if(affects_score())
            )
        }

    def transform(self, events: DataFrame) -> DataFrame:
        accrued = stream_accrual(
            events.where(is_type(*_SCORED_TYPES)).drop(self.arrival),
            self.keys,
            EVENT_ORDER,
            cleared_rows(),
            GAME_SCORING_SCHEME,
            stop=is_type(*STOP_EVENTS),
            reset=is_type(*RESET_EVENTS),
            shards=shard_count_column("player_id", self.layout["busy"]),
            keep=["event_id", "event_type"],
        )
        game_keys = "player_id", F.col("session_no").alias("game_no")
        locks = accrued.where(F.col("counted") & is_type("lock"))
        return locks.select(
            "event_id", *game_keys, "total_units", "points", "tier", "interval_ms"
        )


def _run_fall_timer(state: State, rows: Rows, now: int) -> Rows:
    accrued = steps.accrue(
        state, rows["units"], rows["stop"], rows["reset"], GAME_SCORING_SCHEME
    )
    schedule = GAME_SCORING_SCHEME.schedule
    n_tiers_gained = accrued["total_units"] // GAME_SCORING_SCHEME.tier_size
    intervals = np.maximum(
        schedule.start_ms - schedule.step_ms * n_tiers_gained, schedule.floor_ms
    )
    # The timer never fires between a stop and the next reset, so treat those rows as resets too.
    resets = (accrued["counted"] == 0) | (
        rows["stop"] + rows["reset"] + rows["drop"] > 0
    )
    run_args = np.array([0, len(resets)]), np.array([[state["timer"]]])
    elapsed, residuals = Timers(rows["dt_ms"], intervals, resets, *run_args).trace()
    state["timer"] = residuals[-1]
    outputs = {
        "event_id": rows["event_id"],
        "elapsed_ms": elapsed,
        "interval_ms": intervals,
    }
    return {name: values[elapsed > 0] for name, values in outputs.items()}


class LiveGravity(_PlayerJob):
    """Appends a trigger whenever a game's fall timer reaches the interval of its current tier."""

    payload = ("event_type", "cleared", "dt_ms")
    followed_key = "player_id"
    output = "triggers"
    output_schema = (
        "event_id bigint, player_id bigint, elapsed_ms bigint, interval_ms bigint"
    )

    def transform(self, events: DataFrame) -> DataFrame:
        inputs = accrual_inputs(
            cleared_rows(), is_type(*STOP_EVENTS), is_type(*RESET_EVENTS)
        ) | {
            "drop": flag(is_type(*DROP_EVENTS)),
            "dt_ms": F.greatest(F.col("dt_ms").cast("long"), F.lit(0)),
            "event_id": F.col("event_id"),
        }
        outputs = ["event_id", "elapsed_ms", "interval_ms"]
        rule = StatefulRule(
            inputs, steps.INITIAL_ACCRUAL_STATE | {"timer": 0}, outputs, _run_fall_timer
        )
        return in_order(events, self.keys, ["event_id"], rule, distinct=True)


class LiveIdleTimeouts(_PlayerJob):
    """Appends one row each time a player is inactive for longer than ``gap``.

    While the job is running, pending timeouts fire even if the entire stream goes idle.
    """

    gap = timedelta(milliseconds=GAME_SCORING_SCHEME.schedule.start_ms)
    patience = IDLE_INPUT_TIMEOUT
    followed_key = "player_id"
    output = "timeouts"
    output_schema = "player_id bigint, fired_at timestamp_ntz, n_events bigint"

    def choose_layout(self, events: DataFrame) -> dict[str, Any]:
        return {"busy": find_hot_keys(events, "player_id", F.lit(0))}

    def transform(self, events: DataFrame) -> DataFrame:
        hot_keys = [player_id for player_id, _ in self.layout["busy"]]
        is_hot_key = F.col("player_id").isin(hot_keys) if hot_keys else False
        events = events.drop(self.arrival)
        return stream_idle_timeouts(
            events, self.keys, EVENT_ORDER, self.gap, busy=is_hot_key
        )


def live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through `LiveScores` and return the game score after each on-time lock."""
    return LiveScores.replay(spark, data_dir)


def live_gravity_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through `LiveGravity` and return the events at which a fall timer fired."""
    return LiveGravity.replay(spark, data_dir)


def live_idle_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through `LiveIdleTimeouts` and return each player's idle timeouts."""
    return LiveIdleTimeouts.replay(spark, data_dir)
