"""Game event types and the preprocessing shared by all game jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.tiers import non_negative
from playledger.operators.records import first_per_key
from playledger.operators.sequences import gate_after_stop
from playledger.plans.timeline import Timeline

# Event types that a client can report, grouped by their effect on a game.
RESET_EVENTS = ("start", "restart")
STOP_EVENTS = ("game_over", "quit")
DROP_EVENTS = ("soft_drop", "hard_drop")
INPUT_EVENTS = ("left", "right", "rotate", *DROP_EVENTS)
EVENT_TYPES = (*RESET_EVENTS, *INPUT_EVENTS, "other_key", "lock", *STOP_EVENTS)

# The seven tetrominoes.
PIECE_KINDS = ("I", "J", "L", "O", "S", "T", "Z")

EVENT_ORDER = ("ts", "event_id")
SCORING_SCHEMA = "player_id bigint, ts timestamp_ntz, event_id bigint, event_type string, cleared int"


def is_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches a given type; null if the type is null."""
    return F.col("event_type").isin(*event_types)


def is_known_piece_lock() -> Column:
    """Check whether an event is a lock of one of the seven known piece kinds."""
    return is_type("lock") & F.col("kind").isin(*PIECE_KINDS)


def cleared_rows() -> Column:
    """Return the non-negative number of rows an event cleared. Only locks clear rows."""
    return non_negative(F.when(is_type("lock"), F.col("cleared")))


def affects_score() -> Column:
    """Check whether an event starts a game, ends a game or clears rows."""
    return is_type(*RESET_EVENTS, *STOP_EVENTS) | (
        is_type("lock") & (F.col("cleared") > 0)
    )


def player_timeline(
    events: DataFrame, *columns: str, sized_like: DataFrame | None = None
) -> Timeline:
    """Build a deduplicated, ordered timeline per player with only the keys and ``columns``."""
    projected = events.select("player_id", *EVENT_ORDER, *columns)
    return Timeline.of(projected, ["player_id"], EVENT_ORDER, sized_like=sized_like)


def sessionize_games(timeline: Timeline) -> Timeline:
    """Number each player's games as ``game_no`` and drop events after a game has ended."""
    return gate_after_stop(
        timeline, is_type(*STOP_EVENTS), is_type(*RESET_EVENTS), session="game_no"
    )


def scoring_events(events: DataFrame) -> DataFrame:
    """Return the small subset of events that determines game boundaries, start times and scores.

    Each player's first non-scoring event is also kept, as it starts game 0 if no reset precedes it.
    """
    dedup_key = F.when(affects_score(), F.col("event_id")).alias("_group")
    projected = events.select(
        "player_id", *EVENT_ORDER, "event_type", "cleared", dedup_key
    )
    return first_per_key(projected, ["player_id", "_group"], EVENT_ORDER).drop("_group")


def sessionize_scoring_events(events: DataFrame) -> Timeline:
    """Sessionize the `scoring_events` of a full event log into games."""
    sized_like = events.where(affects_score())
    filtered = scoring_events(events)
    return sessionize_games(
        player_timeline(filtered, "event_type", "cleared", sized_like=sized_like)
    )
