"""Incrementally track which accepted attempt is each player's current password.

A prompt accepts its first valid attempt, so a late-arriving attempt can supersede one accepted
in an earlier load. The store therefore tracks both the accepted attempt per prompt and the current
one per player. A load reads and rewrites only the buckets of the prompts and players it affects.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.records import first_per_key
from playledger.passwords.attempts import ATTEMPT_ORDER, filter_valid_attempts
from playledger.sources.buckets import BucketedTable, Load
from playledger.sources.loads import side_jobs, split_by_week
from playledger.sources.scratch import scratch_folder, workspace
from playledger.sources.store import Store
from playledger.sources.tables import PASSWORD_ATTEMPTS

ACCEPTED = BucketedTable(
    "accepted",
    "prompt_id bigint, player_id bigint, ts timestamp_ntz, attempt_id bigint",
    keys=["prompt_id"],
)
CURRENT = BucketedTable(
    "current",
    "player_id bigint, attempt_id bigint, set_at timestamp_ntz, n_changes bigint",
    keys=["player_id"],
)


def _acceptance_deltas(staged: Load) -> DataFrame:
    """Return newly accepted attempts with ``n_changes`` of 1, and superseded ones with -1."""
    attempt = F.struct(F.col("ts").alias("set_at"), "attempt_id", "player_id")
    existing = ACCEPTED.matching(staged).select("prompt_id", attempt.alias("held"))
    joined = staged.rows.select("prompt_id", attempt.alias("offer")).join(
        existing, "prompt_id", "left"
    )
    incoming, existing = F.col("offer"), F.col("held")
    deltas = F.array(
        incoming.withField("n_changes", F.lit(1)),
        existing.withField("n_changes", F.lit(-1)),
    )
    changed = joined.where(existing.isNull() | (incoming < existing))
    return changed.select("prompt_id", F.inline(F.array_compact(deltas)))


def _build_player_upserts(store: Store, changes: Load) -> DataFrame:
    """Return the current password record for each player whose accepted attempts changed.

    Additions are merged into the player's stored row. Only retractions, which are rare,
    require recomputing from all of the player's accepted attempts.
    """
    candidates = changes.rows.drop("prompt_id").unionByName(CURRENT.matching(changes))
    players_to_recompute = changes.rows.where(F.col("n_changes") < 0).select(
        "player_id"
    )
    if not players_to_recompute.isEmpty():
        recomputed = (
            ACCEPTED.read(store)
            .withColumnRenamed("ts", "set_at")
            .withColumn("n_changes", F.lit(1))
            .unionByName(changes.rows)
            .join(players_to_recompute, "player_id", "left_semi")
            .groupBy("player_id", "set_at", "attempt_id")
            .agg(F.sum("n_changes").alias("n_changes"))
            .where(F.col("n_changes") > 0)
        )
        candidates = candidates.join(
            players_to_recompute, "player_id", "left_anti"
        ).unionByName(recomputed)
    latest = F.max(F.struct("set_at", "attempt_id"))
    return candidates.groupBy("player_id").agg(
        latest.attempt_id.alias("attempt_id"),
        latest.set_at.alias("set_at"),
        F.sum("n_changes").alias("n_changes"),
    )


def apply_load(store: Store, load_week: date, attempts: DataFrame) -> bool:
    """Merge one load into the store. If it was already applied, do nothing and return False."""
    if store.holds(load_week.isoformat()):
        return False
    candidates = filter_valid_attempts(attempts).select(
        "prompt_id", "player_id", *ATTEMPT_ORDER
    )
    first_valid = first_per_key(candidates, ["prompt_id"], ATTEMPT_ORDER)
    with store.publish(load_week.isoformat()) as version, workspace(
        store.spark
    ) as materialize:
        staged = ACCEPTED.stage(store, first_valid, materialize)
        changes = CURRENT.stage(store, _acceptance_deltas(staged), materialize)
        additions = changes.rows.where(F.col("n_changes") > 0).withColumnRenamed(
            "set_at", "ts"
        )
        with side_jobs(store.spark) as submit:
            submit(
                ACCEPTED.replace,
                store,
                version,
                staged._replace(rows=additions),
                additions,
            )
            CURRENT.replace(
                store, version, changes, _build_player_upserts(store, changes)
            )
    return True


def read_current(store: Store) -> DataFrame:
    """Return one row per player with an accepted attempt, as of the last completed load."""
    return CURRENT.read(store)


def run_password_merge(spark: SparkSession, attempts: str, output: str) -> Store:
    """Merge each unprocessed week of attempts into the store, oldest first."""
    store = Store(spark, output)
    for load_week, weekly_attempts in split_by_week(
        PASSWORD_ATTEMPTS.read(spark, attempts)
    ).items():
        apply_load(store, load_week, weekly_attempts)
    return store


def current_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all weekly loads and return each player's latest accepted attempt."""
    output = scratch_folder(spark, "current-passwords")
    return read_current(
        run_password_merge(spark, PASSWORD_ATTEMPTS.path(data_dir), output)
    )
