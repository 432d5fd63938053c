"""Reduce attempts to validation results so that plaintext is dropped right after the scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.policy import PASSWORD_POLICY, strip_trailing_newline
from playledger.operators.validation import check_policy
from playledger.plans.timeline import Timeline, total

ATTEMPT_ORDER = ("ts", "attempt_id")


def judged(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Validate attempts and select ``columns``, which may include ``violations`` and ``is_valid``."""
    return check_policy(attempts, "candidate").select(*columns)


def filter_valid_attempts(attempts: DataFrame) -> DataFrame:
    """Keep the attempts that satisfy the password policy."""
    return attempts.where(PASSWORD_POLICY.accepts(F.col("candidate")))


def digest(candidate: Column) -> Column:
    """Return a password's SHA-256 digest, used as a grouping and join key within one job."""
    return F.unhex(F.sha2(strip_trailing_newline(candidate), 256))


def prompt_timeline(attempts: DataFrame, *columns: str) -> Timeline:
    """Build a timeline of deduplicated attempts per prompt, with ``is_valid`` and ``columns``."""
    validated = judged(attempts, "prompt_id", *ATTEMPT_ORDER, "is_valid", *columns)
    return Timeline.of(validated, ["prompt_id"], ATTEMPT_ORDER)


def tries_until_accepted(timeline: Timeline) -> Timeline:
    """Keep each prompt's attempts up to and including the first valid one, adding ``try_no``."""
    is_valid = F.col("is_valid")
    numbered = timeline.scan(try_no=total(F.lit(1)), _n_valid=total(is_valid))
    return numbered.where(F.col("_n_valid") == is_valid.cast("long")).drop("_n_valid")
