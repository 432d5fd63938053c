"""Measure how much data the streaming jobs would reject as late at each candidate delay."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.clock import is_late
from playledger.sources.tables import CONSOLE_LINES, GAME_EVENTS, PASSWORD_ATTEMPTS

CANDIDATE_DELAYS_S = (10, 60, 600, 3_600, 86_400)

# (table, row ID column, sequence key column) for each log.
_LOGS = (
    (CONSOLE_LINES, "line_id", "session_id"),
    (PASSWORD_ATTEMPTS, "attempt_id", "prompt_id"),
    (GAME_EVENTS, "event_id", "player_id"),
)


def lateness_profile(log: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Count distinct rows, late rows and keys with late rows for each candidate delay."""
    max_exceeded = F.greatest(
        *(F.when(is_late(timedelta(seconds=s)), s) for s in CANDIDATE_DELAYS_S)
    )
    per_key = (
        log.select(id_col, key_col, max_exceeded.alias("missed"))
        .distinct()
        .groupBy(key_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.array(
                *(F.count_if(F.col("missed") >= s) for s in CANDIDATE_DELAYS_S)
            ).alias("n_late"),
        )
    )

    def aggregate_totals(index: int, seconds: int) -> Column:
        n_late = F.col("n_late")[index]
        return F.struct(
            F.lit(seconds).alias("delay_s"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(n_late), F.lit(0)).alias("n_late"),
            F.count_if(n_late > 0).alias("n_keys_hit"),
        )

    per_delay = F.array(
        *(aggregate_totals(*delay) for delay in enumerate(CANDIDATE_DELAYS_S))
    )
    return per_key.agg(per_delay.alias("per_delay")).select(F.inline("per_delay"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late rows and affected sequences for each log and candidate delay."""
    profiles = (
        lateness_profile(table.load(spark, data_dir), id_col, key_col).select(
            F.lit(table.name).alias("source_table"), "*"
        )
        for table, id_col, key_col in _LOGS
    )
    return reduce(DataFrame.unionByName, profiles)
