"""Views of the event log with running values, per event or per player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.grid import BOARD
from playledger.functions.tiers import GAME_SCORING_SCHEME
from playledger.games.events import (
    DROP_EVENTS,
    RESET_EVENTS,
    STOP_EVENTS,
    is_type,
    player_timeline,
)
from playledger.operators.folds import bounded_balance, threshold_triggers
from playledger.operators.records import lookup_default
from playledger.operators.sequences import (
    gate_after_stop,
    sessionize,
    tiered_accrual,
    with_next,
)
from playledger.sources.tables import GAME_EVENTS, PIECE_KINDS

# The spawn lane of most pieces, and the fallback colour (grey) for unknown pieces.
ENTRY_LANE = 4
DEFAULT_COLOUR = {"red": 40, "green": 40, "blue": 40}


def _load_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    return GAME_EVENTS.load(spark, data_dir).where(is_type("lock"))


def enriched_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each lock with its piece colour and base points; unknown pieces default to grey."""
    piece_lookup = PIECE_KINDS.load(spark, data_dir).selectExpr(
        "kind",
        "true AS known_kind",
        "colour.r AS red",
        "colour.g AS green",
        "colour.b AS blue",
    )
    defaults = {"known_kind": False, **DEFAULT_COLOUR}
    locks = (
        _load_locks(spark, data_dir).select("event_id", "kind", "cleared").distinct()
    )
    enriched = lookup_default(locks, piece_lookup, ["kind"], defaults)
    base_points = GAME_SCORING_SCHEME.rate(F.col("cleared")).alias("base_points")
    return enriched.select("event_id", *defaults, base_points)


def game_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a game number to each event."""
    events = GAME_EVENTS.load(spark, data_dir).withColumn(
        "resets", is_type(*RESET_EVENTS)
    )
    sessionized = sessionize(
        player_timeline(events, "resets"), F.col("resets"), "game_no"
    )
    return sessionized.rows.select("event_id", "player_id", "game_no")


def counted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events except those between the end of a game and the next reset."""
    timeline = player_timeline(GAME_EVENTS.load(spark, data_dir), "event_type")
    filtered = gate_after_stop(timeline, is_type(*STOP_EVENTS), is_type(*RESET_EVENTS))
    return filtered.rows.select("event_id", "player_id", "ts", "event_type")


def lifetime_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the player's cleared rows, points, tier and interval after each lock, ignoring resets."""
    running_totals = tiered_accrual(
        player_timeline(_load_locks(spark, data_dir), "cleared"), F.col("cleared")
    )
    return running_totals.rows.select(
        "event_id", "player_id", "total_units", "points", "tier", "interval_ms"
    )


def next_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each lock with the same player's next lock."""
    timeline = player_timeline(_load_locks(spark, data_dir), "kind")
    lock_pairs = with_next(timeline, ["event_id", "ts", "kind"]).rows
    return lock_pairs.select(
        "event_id", "player_id", "kind", "next_event_id", "next_ts", "next_kind"
    )


def sideways_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's final lane from left and right moves, rejecting out-of-bounds moves."""
    events = GAME_EVENTS.load(spark, data_dir)
    steps = events.where(is_type("left", "right"))
    steps = steps.withColumn("step", F.when(is_type("left"), -1).otherwise(1))
    timeline = player_timeline(steps, "step")
    final_lanes = bounded_balance(
        timeline, F.col("step"), ENTRY_LANE, 0, BOARD.n_lanes - 1
    )
    all_players = (
        events.select("player_id").distinct().join(final_lanes, "player_id", "left")
    )
    return all_players.fillna({"balance": ENTRY_LANE, "n_applied": 0, "n_refused": 0})


def gravity_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each player's fall timer fires at the first tier's interval."""
    events = GAME_EVENTS.load(spark, data_dir).withColumn(
        "resets", is_type(*RESET_EVENTS, *DROP_EVENTS)
    )
    timeline = player_timeline(events, "dt_ms", "resets")
    interval_ms = GAME_SCORING_SCHEME.schedule.start_ms
    return threshold_triggers(timeline, F.col("dt_ms"), interval_ms, F.col("resets"))
