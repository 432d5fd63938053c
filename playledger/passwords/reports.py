"""Reports on password policy outcomes and player retry behaviour."""

from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.constants import constant_rows
from playledger.functions.policy import (
    PASSWORD_POLICY,
    ValidationPolicy,
    strip_trailing_newline,
)
from playledger.operators.sequences import first_accepted, take_until, with_next
from playledger.operators.temporal import count_covering
from playledger.operators.validation import policy_report
from playledger.passwords.attempts import (
    ATTEMPT_ORDER,
    judged,
    prompt_timeline,
    tries_until_accepted,
)
from playledger.plans.timeline import Timeline
from playledger.sources.scratch import materialize
from playledger.sources.tables import PASSWORD_ATTEMPTS

TRIAL_LENGTHS = (6, 8, 10, 12, 14, 16)

BURST_WINDOW = timedelta(seconds=60)
BURST_SIZE = 5


def attempt_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each attempt passes the policy and which rules it violates."""
    attempts = PASSWORD_ATTEMPTS.load(spark, data_dir)
    return judged(attempts, "attempt_id", "is_valid", "violations").distinct()


def violations_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts by channel and violated rule, reporting valid attempts as ``ok``."""
    attempts = PASSWORD_ATTEMPTS.load(spark, data_dir)
    validated = judged(attempts, "attempt_id", "channel", "violations").distinct()
    return policy_report(validated, ["channel"]).withColumnRenamed("n", "n_attempts")


def first_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's first valid attempt and how many attempts it took across all prompts."""
    attempts = PASSWORD_ATTEMPTS.load(spark, data_dir)
    validated = judged(attempts, "player_id", *ATTEMPT_ORDER, "is_valid")
    timeline = Timeline.of(validated, ["player_id"], ATTEMPT_ORDER)
    return first_accepted(timeline, F.col("is_valid")).select(
        "player_id",
        F.col("accepted.attempt_id").alias("accepted_id"),
        F.col("accepted.ts").alias("accepted_at"),
        "n_attempts",
    )


def retry_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prompts that reach, succeed at, or are abandoned after each attempt number."""
    attempts = tries_until_accepted(
        prompt_timeline(PASSWORD_ATTEMPTS.load(spark, data_dir))
    )
    is_abandoned = ~F.col("is_valid") & F.col("next_attempt_id").isNull()
    return (
        with_next(attempts, ["attempt_id"])
        .rows.groupBy("try_no")
        .agg(
            F.count("*").alias("n_reached"),
            F.count_if("is_valid").alias("n_accepted"),
            F.count_if(is_abandoned).alias("n_gave_up"),
        )
        .withColumn("accept_rate", F.col("n_accepted") / F.col("n_reached"))
    )


def violation_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule, count how often the next attempt fixes, repeats or introduces a violation."""
    timeline = prompt_timeline(PASSWORD_ATTEMPTS.load(spark, data_dir), "violations")
    rejected = take_until(with_next(timeline, ["violations"]), F.col("is_valid")).rows
    violation_cols = ["violations", "next_violations"]
    pair_counts = (
        rejected.dropna(subset=violation_cols).groupBy(*violation_cols).count()
    )

    def count_transitions(rule: str) -> Column:
        before, after = (
            F.array_contains(F.split(c, ","), rule) for c in violation_cols
        )
        conditions = {
            "n_fixed": before & ~after,
            "n_kept": before & after,
            "n_introduced": ~before & after,
        }
        counts = (
            F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).alias(name)
            for name, condition in conditions.items()
        )
        return F.struct(F.lit(rule).alias("rule"), *counts)

    rule_counts = F.array(*map(count_transitions, PASSWORD_POLICY.rule_names))
    return pair_counts.agg(rule_counts.alias("tallies")).select(F.inline("tallies"))


def policy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare acceptance under other minimum lengths, with and without the alphabet rule.

    Each candidate is evaluated once; the policy variants are then applied to per-player counts.
    """
    candidate = F.col("candidate")
    loosest_policy = ValidationPolicy(
        min_length=min(TRIAL_LENGTHS), closed_alphabet=False
    )
    attempt_counts = (
        PASSWORD_ATTEMPTS.load(spark, data_dir)
        .where(loosest_policy.accepts(candidate))
        .groupBy(
            "player_id",
            F.least(
                F.length(strip_trailing_newline(candidate)), F.lit(max(TRIAL_LENGTHS))
            ).alias("length"),
            PASSWORD_POLICY.rules(candidate)["alphabet"].alias("in_alphabet"),
        )
        .agg(F.count_distinct("attempt_id").alias("n"))
    )
    variant_cols = ["min_length", "alphabet_enforced"]
    variants = constant_rows(variant_cols, product(TRIAL_LENGTHS, (True, False)))
    length = F.col("length")
    in_alphabet = F.col("in_alphabet")
    passes_current = (length >= PASSWORD_POLICY.min_length) & in_alphabet
    passes_variant = (length >= F.col("min_length")) & (
        in_alphabet | ~F.col("alphabet_enforced")
    )
    impact = (
        attempt_counts.select("*", variants)
        .groupBy(*variant_cols)
        .agg(
            F.sum(F.when(passes_variant, F.col("n"))).alias("n_valid"),
            F.sum(F.when(passes_variant & ~passes_current, F.col("n"))).alias(
                "n_gained"
            ),
            F.sum(F.when(passes_current & ~passes_variant, F.col("n"))).alias("n_lost"),
            F.count_distinct(
                F.when(passes_current & ~passes_variant, F.col("player_id"))
            ).alias("n_players_hit"),
        )
    )
    return spark.range(1).select(variants).join(impact, variant_cols, "left").fillna(0)


def rejection_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected attempts where the player's rolling one-minute rejection count is at least five."""
    attempts = PASSWORD_ATTEMPTS.load(spark, data_dir)
    rejected = attempts.where(~PASSWORD_POLICY.accepts(F.col("candidate")))
    rejected = materialize(rejected.select("attempt_id", "player_id", "ts"))
    interval = F.col("ts"), F.col("ts") + BURST_WINDOW
    counts = count_covering(
        rejected, "attempt_id", rejected, "attempt_id", ["player_id"], *interval
    )
    rolling_counts = counts.select(
        *rejected.columns, F.col("n_covering").alias("n_recent")
    )
    return rolling_counts.where(F.col("n_recent") >= BURST_SIZE)
