"""Shop loyalty job that chains the take-until, accrual and idle-timeout steps over one stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.clock import MICROSECOND
from playledger.functions.tiers import ScoringScheme
from playledger.sources.tables import SHOP_EVENTS
from playledger.streaming import steps
from playledger.streaming.arrivals import EventTime
from playledger.streaming.event_time import IDLE_INPUT_TIMEOUT, EventTimeJob
from playledger.streaming.operators import accrual_inputs
from playledger.streaming.ordered import TIME, Rows, StatefulRule, State, flag, in_order

# Units earned per event type, and the base points awarded for each unit count.
EVENT_UNITS = {"view": 1, "click": 2, "purchase": 4}
REWARDS = ScoringScheme(rates={1: 100, 2: 300, 4: 800}, tier_size=10)

VISIT_GAP = timedelta(hours=12)

_VISIT_COLUMNS = ("n_before_purchase", "total_units", "points")


def _close_visits(state: State, rows: Rows, now: int) -> Rows:
    pre_purchase = {
        "n_before_purchase": steps.take_until_mask(
            state, rows["purchase"], inclusive=False
        )
    }
    rewards = steps.accrue(state, rows["units"], rows["stop"], rows["reset"], REWARDS)
    totals = {name: rewards[name] for name in ("total_units", "points")}
    return steps.close_bursts(
        state, rows[TIME], now, VISIT_GAP // MICROSECOND, pre_purchase, totals
    )


class LiveLoyalty(EventTimeJob):
    """Sessionizes shop events by inactivity gap and appends each visit with the user's rewards.

    A signup resets a user's totals, and an error freezes them until the next signup. Each visit
    also reports how many of its events preceded the user's first-ever purchase.
    """

    inputs = (SHOP_EVENTS,)
    keys, arrival = ("user_id",), "ts"
    followed_key = "user_id"
    patience = IDLE_INPUT_TIMEOUT
    output = "visits"
    output_schema = (
        "user_id bigint, fired_at timestamp_ntz, n_events bigint, n_before_purchase bigint, "
        "total_units bigint, points bigint, tier bigint"
    )

    def transform(self, events: DataFrame) -> DataFrame:
        event_type = F.col("event_type")
        tiebreakers = ["event_id", "event_type"]
        units = F.coalesce(
            *(F.when(event_type == name, n) for name, n in EVENT_UNITS.items())
        )
        inputs = accrual_inputs(
            units, stop=event_type == "error", reset=event_type == "signup"
        )
        rule = StatefulRule(
            inputs | {"purchase": flag(event_type == "purchase")},
            steps.INITIAL_TAKE_UNTIL_STATE
            | steps.INITIAL_ACCRUAL_STATE
            | steps.initial_burst_state(*_VISIT_COLUMNS),
            ["fired_at", "n_events", *_VISIT_COLUMNS],
            _close_visits,
            steps.burst_due,
        )
        fired_at = EventTime.of(events).restored(
            F.col("fired_at"), events.schema["ts"].dataType
        )
        derived = {"fired_at": fired_at, "tier": REWARDS.tier(F.col("total_units"))}
        return in_order(
            events, self.keys, tiebreakers, rule, distinct=True
        ).withColumns(derived)


def live_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through `LiveLoyalty` and return each visit with the rewards at its close."""
    return LiveLoyalty.replay(spark, data_dir)
