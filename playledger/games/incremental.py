"""Incremental game scoring, one load at a time.

A late-arriving reset renumbers all of a player's later games, and a late-arriving lock changes
the tier at which later locks are scored. Each load therefore recomputes every player it contains,
starting from the game that includes their earliest new event. Each stored game records the reset
that started it, so this resume point is found without reading any events. The load then
reprocesses only the scoring events, which are persisted in the store. Raw events are read only
once, older games are never shuffled, and buckets with no affected players are pruned.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.games.events import (
    EVENT_ORDER,
    RESET_EVENTS,
    SCORING_SCHEMA,
    cleared_rows,
    sessionize_games,
    is_type,
    scoring_events,
)
from playledger.operators.sequences import holds, tiered_earnings
from playledger.plans.skew import broadcast_if_small
from playledger.plans.timeline import Timeline
from playledger.sources.buckets import BucketedTable, Load
from playledger.sources.loads import side_jobs, split_by_week
from playledger.sources.scratch import scratch_folder, workspace
from playledger.sources.store import Store
from playledger.sources.tables import GAME_EVENTS

_CHANGE_LOG = "changes"
_CHANGE_SCHEMA = (
    "load_week date, player_id bigint, game_no bigint, change_type string, "
    "total_units bigint, points bigint"
)

SCORES = BucketedTable(
    "scores",
    "player_id bigint, game_no bigint, total_units bigint, points bigint, "
    "opened struct<ts:timestamp_ntz,event_id:bigint>",
    keys=["player_id", "game_no"],
)

# Each event is stored once, by the first load that contains it.
EVENTS = BucketedTable("events", SCORING_SCHEMA, keys=["player_id", "event_id"])


def read_scores(store: Store) -> DataFrame:
    """Read each game's ``total_units`` and ``points`` as of the last completed load."""
    return SCORES.read(store).drop("opened")


def read_change_log(store: Store) -> DataFrame:
    """Read every insert, update and delete that loads have applied to the scores."""
    return store.appended(_CHANGE_LOG, _CHANGE_SCHEMA)


def _find_resume_points(games: DataFrame, incoming: Load) -> DataFrame:
    """Find the resume point for each player in a load.

    ``resumed`` is the last reset before the player's earliest new event, if any, and
    ``n_skipped`` counts the resets before that one.
    """
    earliest = F.min(F.struct(*EVENT_ORDER)).alias("earliest")
    players = incoming.rows.groupBy("player_id").agg(earliest)
    n_skipped = F.greatest(F.max("game_no") - 1, F.lit(0))
    return (
        games.join(broadcast_if_small(players, incoming.n_rows), "player_id")
        .where(F.col("opened") < F.col("earliest"))
        .unionByName(incoming.rows.select("player_id"), allowMissingColumns=True)
        .groupBy("player_id")
        .agg(F.max("opened").alias("resumed"), n_skipped.alias("n_skipped"))
    )


def _get_events_to_reprocess(games: DataFrame, incoming: Load) -> DataFrame:
    """Return each affected player's deduplicated events from their resume point onward.

    ``known`` flags events that are already stored.
    """
    columns = incoming.rows.columns
    resume_points = _find_resume_points(games, incoming)
    return (
        incoming.stored.select(*columns, F.lit(True).alias("known"))
        .union(incoming.rows.withColumn("known", F.lit(False)))
        .join(broadcast_if_small(resume_points, incoming.n_rows), "player_id")
        .where(~holds(F.struct(*EVENT_ORDER) < F.col("resumed")))
        .groupBy(*columns, "n_skipped")
        .agg(F.bool_or("known").alias("known"))
    )


def _compute_score_changes(replay_events: DataFrame) -> DataFrame:
    """Score the affected games before and after adding the new events, and return the changed ones.

    ``change_type`` is null if only the starting reset (``opened``) changed, and not the score.
    """
    after_flags = F.when(F.col("known"), F.lit([False, True])).otherwise(F.lit([True]))
    exploded = replay_events.withColumn("after", F.explode(after_flags))
    is_after = F.col("after")
    games = sessionize_games(
        Timeline.of(exploded, ["player_id", "after"], EVENT_ORDER, repeats="absent")
    )

    def sum_score(in_snapshot: Column) -> Column:
        units, points = (
            F.sum(F.when(in_snapshot, F.col(name))) for name in ("units", "earned")
        )
        return F.struct(units.alias("total_units"), points.alias("points"))

    def find_reset(in_snapshot: Column) -> Column:
        fields = (
            F.max(F.when(in_snapshot & is_type(*RESET_EVENTS), F.col(n))).alias(n)
            for n in EVENT_ORDER
        )
        return F.struct(*fields)

    change_type = (
        F.when(F.isnull("old.points"), "insert")
        .when(F.isnull("new.points"), "delete")
        .when(F.col("old") != F.col("new"), "update")
    )
    return (
        tiered_earnings(games, cleared_rows(), within="game_no")
        .rows.groupBy(
            "player_id", (F.col("game_no") + F.col("n_skipped")).alias("game_no")
        )
        .agg(
            sum_score(~is_after),
            sum_score(is_after),
            find_reset(~is_after),
            find_reset(is_after),
        )
        .toDF(*SCORES.keys, "old", "new", "was_opened", "opened")
        .where(
            (F.col("old") != F.col("new")) | (F.col("was_opened") != F.col("opened"))
        )
        .select(*SCORES.keys, change_type.alias("change_type"), "new.*", "opened")
    )


def apply_load(store: Store, load_week: date, events: DataFrame) -> bool:
    """Merge one load into the store. If it was already applied, do nothing and return False."""
    if store.holds(load_week.isoformat()):
        return False
    with store.publish(load_week.isoformat()) as version, workspace(
        store.spark
    ) as materializer:
        incoming = EVENTS.stage(store, scoring_events(events), materializer)
        replay_events = materializer(
            _get_events_to_reprocess(
                SCORES.in_buckets(store, incoming.buckets), incoming
            )
        )
        with side_jobs(store.spark) as submit:
            submit(EVENTS.append, store, version, replay_events.where(~F.col("known")))
            changes = SCORES.stage(
                store, _compute_score_changes(replay_events), materializer
            )
            log_entries = changes.rows.dropna(subset="change_type").drop("opened")
            submit(
                version.write,
                _CHANGE_LOG,
                log_entries.withColumn("load_week", F.lit(load_week)),
            )
            SCORES.replace(
                store, version, changes, changes.rows.dropna(subset="points")
            )
    return True


def run_incremental_scores(spark: SparkSession, events: str, output: str) -> Store:
    """Merge each unprocessed week of events into the store, oldest first."""
    store = Store(spark, output)
    for load_week, weekly_events in split_by_week(
        GAME_EVENTS.read(spark, events)
    ).items():
        apply_load(store, load_week, weekly_events)
    return store


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game scores inserted, updated or deleted by each weekly load."""
    output = scratch_folder(spark, "incremental-scores")
    return read_change_log(
        run_incremental_scores(spark, GAME_EVENTS.path(data_dir), output)
    )
