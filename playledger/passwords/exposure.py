"""Detect shared, reused and leaked passwords. Results use attempt and player ids, never plaintext."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.console.sessions import is_sentinel, session_timeline
from playledger.functions.policy import PASSWORD_CLASSES, PASSWORD_POLICY
from playledger.operators.graph import connected_components
from playledger.operators.ranking import top_per_group
from playledger.operators.sequences import take_until
from playledger.operators.sketches import BloomTable
from playledger.passwords.attempts import digest, filter_valid_attempts
from playledger.plans.skew import heavy_keys, skew_join_with_heavy_keys, skew_join
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import CONSOLE_LINES, PASSWORD_ATTEMPTS

# Passwords shared by more players than this are too common to indicate linked accounts.
MAX_SHARERS = 5

RECENT_DAYS = 7


def _read_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts = filter_valid_attempts(PASSWORD_ATTEMPTS.load(spark, data_dir))
    password_digest = digest(F.col("candidate")).alias("digest")
    return attempts.select(password_digest, "player_id", "attempt_id", "ts")


def reused_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid passwords submitted by multiple players, identified by minimum attempt id."""
    per_player = (
        _read_passwords(spark, data_dir)
        .groupBy("digest", "player_id")
        .agg(
            F.min("attempt_id").alias("min_attempt_id"),
            F.count_distinct("attempt_id").alias("n_attempts"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    per_password = per_player.groupBy("digest").agg(
        F.min("min_attempt_id").alias("min_attempt_id"),
        F.count("*").alias("n_players"),
        F.sum("n_attempts").alias("n_attempts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_password.where(F.col("n_players") > 1).drop("digest")


def echoed_password_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find echoed console lines with a token matching one of the same player's passwords.

    Only tokens that satisfy the policy can be passwords, so nearly all lines are filtered out
    during the scan.
    """
    text = F.col("line_text")
    join_keys = ["player_id", "digest"]
    valid_tokens = F.filter(F.split(text, r"[ \t\r\n]+"), PASSWORD_POLICY.accepts)
    may_leak = F.col("player_id").isNotNull() & text.rlike(
        f"[{PASSWORD_CLASSES['special']}]"
    )
    candidate_lines = (
        CONSOLE_LINES.load(spark, data_dir)
        .where(is_sentinel() | (may_leak & (F.size(valid_tokens) > 0)))
        .withColumns(
            {"digests": F.transform(valid_tokens, digest), "is_sentinel": is_sentinel()}
        )
        .drop("line_text", "received_at")
    )
    echoed = take_until(session_timeline(candidate_lines), F.col("is_sentinel")).rows
    player_passwords = (
        _read_passwords(spark, data_dir)
        .groupBy(*join_keys)
        .agg(F.min("attempt_id").alias("attempt_id"))
    )
    skewed_keys = heavy_keys(
        candidate_lines.withColumn("digest", F.explode("digests")), join_keys
    )
    matches = skew_join_with_heavy_keys(
        echoed.withColumn("digest", F.explode("digests")),
        player_passwords,
        join_keys,
        "inner",
        skewed_keys,
    )
    return matches.groupBy("line_id", "player_id").agg(
        F.count("*").alias("n_hits"), F.min("attempt_id").alias("min_attempt_id")
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players transitively linked by rare shared passwords, keyed by minimum player id."""
    player_passwords = (
        _read_passwords(spark, data_dir).select("digest", "player_id").distinct()
    )
    # Keeping MAX_SHARERS + 1 players per password is enough to detect that it exceeds the limit.
    shared_passwords = (
        top_per_group(player_passwords, ["digest"], ["player_id"], MAX_SHARERS + 1)
        .groupBy("digest")
        .agg(F.collect_list("player_id").alias("players"))
        .where(F.size("players").between(2, MAX_SHARERS))
    )
    edges = shared_passwords.select(
        F.array_min("players").alias("a"), F.explode("players").alias("b")
    )
    members = materialize(connected_components(edges).toDF("player_id", "component"))
    groups = members.groupBy("component").agg(
        F.min("player_id").alias("group_id"), F.count("*").alias("group_size")
    )
    players = PASSWORD_ATTEMPTS.load(spark, data_dir).select("player_id").distinct()
    return players.join(
        skew_join(members, groups, ["component"]), "player_id", "left"
    ).select(
        "player_id",
        F.coalesce("group_id", "player_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def run_reuse_screen(spark: SparkSession, attempts: str, output: str) -> Version:
    """Check the last seven days of submissions for reuse of any earlier submission.

    Publishes ``history``, a `BloomTable` of the earlier candidates that can also be used to
    check future submissions, and ``screened``, the result for each recent attempt.
    """
    submissions = PASSWORD_ATTEMPTS.read(spark, attempts).where(
        F.col("candidate").isNotNull()
    )
    last_day = submissions.agg(F.max("ts").cast("date")).first()[0]
    cutoff = F.lit(last_day).cast("timestamp_ntz") - timedelta(days=RECENT_DAYS - 1)
    recent = submissions.where(F.col("ts") >= cutoff).select("attempt_id", "candidate")
    with Store(spark, output).publish() as version:
        history = BloomTable.of(submissions.where(F.col("ts") < cutoff), "candidate")
        screened = history.write(version, "history").screen(
            recent, "candidate", "seen_before"
        )
        version.write("screened", screened.distinct())
    return version


def screened_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's submissions, flagging those that were probably submitted before."""
    output = scratch_folder(spark, "reuse-screen")
    return run_reuse_screen(spark, PASSWORD_ATTEMPTS.path(data_dir), output).read(
        "screened"
    )
