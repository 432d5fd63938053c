"""Predict whether a user will abandon the prompt after each rejected password."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.clock import SECOND, elapsed
from playledger.functions.hashing import is_held_out
from playledger.functions.policy import PASSWORD_POLICY
from playledger.functions.text import ascii_lower
from playledger.models.logistic import LogisticModel, train_classifier
from playledger.operators.sequences import holds
from playledger.passwords.attempts import prompt_timeline
from playledger.plans.timeline import previous_non_null, total, next_non_null
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Version
from playledger.sources.tables import PASSWORD_ATTEMPTS

_REG_PARAM = 0.003

# The channels through which a prompt can be accessed.
_CHANNELS = ("terminal", "launcher", "remote", "script")

# User fatigue grows with each attempt up to about this count; longer sequences come from scripts.
_MAX_HUMAN_TRIES = 8


def rejection_features(attempts: DataFrame) -> DataFrame:
    """Build one feature row per rejected attempt read by a prompt, with the label ``gave_up``.

    Features use only the current and earlier attempts of the same prompt.
    """
    violations = F.split("violations", ",")
    try_no = F.col("try_no")
    prev = F.col("before")
    hashed = attempts.withColumn("typed", F.xxhash64("prompt_id", "candidate"))
    scanned = prompt_timeline(hashed, "violations", "channel", "typed").scan(
        n_valid=total(F.col("is_valid")),
        try_no=total(F.lit(1)),
        before=previous_non_null(
            F.struct("ts", "typed", F.size(violations).alias("n_broken"))
        ),
        tries_again=next_non_null(F.lit(True)),
    )
    pause_seconds = F.coalesce(elapsed(prev.ts, F.col("ts"), SECOND), F.lit(0))
    channel = ascii_lower(F.col("channel"))
    rules = PASSWORD_POLICY.rule_names
    return scanned.rows.where(F.col("n_valid") == 0).select(
        "attempt_id",
        is_held_out(F.col("prompt_id")).alias("held_out"),
        F.col("tries_again").isNull().alias("gave_up"),
        (try_no == 1).alias("first_try"),
        F.least(try_no, F.lit(_MAX_HUMAN_TRIES)).alias("early_tries"),
        F.log(F.greatest(try_no - _MAX_HUMAN_TRIES + 1, F.lit(1))).alias(
            "log_later_tries"
        ),
        *(F.array_contains(violations, rule).alias(f"breaks_{rule}") for rule in rules),
        (F.col("violations") == "alphabet").alias("breaks_only_alphabet"),
        holds(F.size(violations) > prev.n_broken).alias("got_worse"),
        holds(F.size(violations) < prev.n_broken).alias("got_better"),
        holds(F.col("typed") == prev.typed).alias("retyped"),
        F.log1p(pause_seconds).alias("log_pause"),
        *(channel.eqNullSafe(name).alias(f"via_{name}") for name in _CHANNELS),
    )


def run_abandonment_training(
    spark: SparkSession, attempts: str, output: str
) -> Version:
    """Train on historical prompts and score every rejected attempt."""
    examples = rejection_features(PASSWORD_ATTEMPTS.read(spark, attempts))
    return train_classifier(
        examples, "attempt_id", "gave_up", "risk", _REG_PARAM, output
    )


def score_rejections(model_version: Version, attempts: DataFrame) -> DataFrame:
    """Return ``attempt_id, risk`` for new attempts, using a `run_abandonment_training` model."""
    risk = LogisticModel.read(model_version).score()
    return rejection_features(attempts).select("attempt_id", risk.alias("risk"))


def abandonment_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical prompts and return each rejected attempt's abandonment probability."""
    output = scratch_folder(spark, "abandonment-model")
    return run_abandonment_training(
        spark, PASSWORD_ATTEMPTS.path(data_dir), output
    ).read("scores")
