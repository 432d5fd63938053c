"""Batch jobs that replay logged attempts through the password prompt and its policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.sequences import first_accepted, take_until
from playledger.operators.validation import split_by_policy
from playledger.passwords.attempts import prompt_timeline
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import PASSWORD_ATTEMPTS


def run_password_setup(spark: SparkSession, attempts: str, output: str) -> Version:
    """Process each prompt's attempts in order until one is valid.

    Publishes ``outcomes``, one row per prompt, and ``rejected``, the processed attempts
    that failed validation, with their rule violations.
    """
    timeline = prompt_timeline(PASSWORD_ATTEMPTS.read(spark, attempts), "violations")
    is_valid = F.col("is_valid")
    with timeline.cached(), Store(spark, output).publish() as version:
        outcomes = first_accepted(timeline, is_valid).select(
            "prompt_id",
            "n_attempts",
            F.col("accepted.attempt_id").alias("accepted_id"),
            F.col("accepted.ts").alias("accepted_at"),
            "n_ignored",
        )
        version.write("outcomes", outcomes)
        version.write("rejected", take_until(timeline, is_valid).rows.drop("is_valid"))
    return version


def run_policy_split(spark: SparkSession, attempts: str, output: str) -> Version:
    """Route every row, including duplicates, to ``accepted`` or ``rejected`` (with violations)."""
    accepted, rejected = split_by_policy(
        PASSWORD_ATTEMPTS.read(spark, attempts), "candidate"
    )
    with Store(spark, output).publish() as version:
        version.write("accepted", accepted.drop("candidate"))
        version.write("rejected", rejected.drop("candidate"))
    return version


def prompt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prompt's accepted attempt and its counts of processed and ignored attempts."""
    output = scratch_folder(spark, "password-setup")
    return run_password_setup(spark, PASSWORD_ATTEMPTS.path(data_dir), output).read(
        "outcomes"
    )


def routed_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row written by `run_policy_split`, with its destination table."""
    output = scratch_folder(spark, "policy-split")
    version = run_policy_split(spark, PASSWORD_ATTEMPTS.path(data_dir), output)
    accepted, rejected = (
        version.read(table).select(
            "attempt_id", "prompt_id", F.lit(table).alias("destination")
        )
        for table in ("accepted", "rejected")
    )
    return accepted.unionByName(rejected)
