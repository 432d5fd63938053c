"""Validate a string column against a policy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.policy import PASSWORD_POLICY, ValidationPolicy


def check_policy(
    df: DataFrame, column: str, policy: ValidationPolicy = PASSWORD_POLICY
) -> DataFrame:
    """Add ``violations`` (comma-separated rule names) and ``is_valid``. Supports streaming."""
    with_violations = df.withColumn("violations", policy.violations(F.col(column)))
    return with_violations.withColumn("is_valid", F.col("violations") == "")


def split_by_policy(
    df: DataFrame, column: str, policy: ValidationPolicy = PASSWORD_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and rejected rows, adding ``violations`` to the rejected ones."""
    is_valid = policy.accepts(F.col(column))
    rejected = df.where(~is_valid).withColumn(
        "violations", policy.violations(F.col(column))
    )
    return df.where(is_valid), rejected


def policy_report(validated: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count `check_policy` rows (``n``) per group and violated ``rule``, or ``ok`` if valid."""
    violation_counts = validated.groupBy(*group_columns, "violations").count()
    rules = F.split(F.coalesce(F.nullif("violations", F.lit("")), F.lit("ok")), ",")
    per_rule = violation_counts.withColumn("rule", F.explode(rules)).groupBy(
        *group_columns, "rule"
    )
    return per_rule.agg(F.sum("count").alias("n"))
