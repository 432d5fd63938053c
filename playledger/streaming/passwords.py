"""Streaming jobs for password prompts.

Attempts are validated on arrival, so password text is never written to state or output.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playledger.functions.clock import column_to_micros
from playledger.operators.validation import check_policy
from playledger.passwords.attempts import ATTEMPT_ORDER, judged
from playledger.sources.tables import PASSWORD_ATTEMPTS
from playledger.streaming.arrivals import EVENT_TIME, EventTime
from playledger.streaming.event_time import EventTimeJob
from playledger.streaming.job import LiveJob
from playledger.streaming.operators import stream_tries
from playledger.streaming.shards import find_hot_keys, shard_count_column, time_slice

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"


class LiveValidation(LiveJob):
    """Routes every attempt to ``attempts/is_valid=true`` or ``attempts/is_valid=false``."""

    inputs = (PASSWORD_ATTEMPTS,)

    def writer(self, attempts: DataFrame) -> DataStreamWriter:
        validated_df = check_policy(attempts, "candidate").drop("candidate")
        sink = validated_df.writeStream.format("parquet").partitionBy("is_valid")
        return sink.option("path", self.path("attempts"))

    def results(self) -> DataFrame:
        reader = self.spark.read.schema(
            "attempt_id bigint, violations string, is_valid boolean"
        )
        return reader.parquet(self.path("attempts")).select(
            "attempt_id", "is_valid", "violations"
        )


class LivePasswordSetup(EventTimeJob):
    """Numbers and validates each prompt's attempts, up to and including the first accepted one."""

    inputs = (PASSWORD_ATTEMPTS,)
    keys, followed_key = ("prompt_id",), "prompt_id"
    output = "verdicts"
    output_schema = (
        "attempt_id bigint, prompt_id bigint, try_no bigint, accepted boolean"
    )

    def needed(self, attempts: DataFrame) -> list[DataFrame]:
        return [judged(attempts, "prompt_id", *ATTEMPT_ORDER, self.arrival, "is_valid")]

    def choose_layout(self, attempts: DataFrame) -> dict[str, Any]:
        n_partial_sums = F.approx_count_distinct(
            time_slice(column_to_micros(attempts, self.time))
        )
        return {"busy": find_hot_keys(attempts, "prompt_id", n_partial_sums)}

    def transform(self, attempts: DataFrame) -> DataFrame:
        is_accepted = F.col("is_valid")
        shards = shard_count_column("prompt_id", self.layout["busy"])
        attempts = attempts.drop(self.arrival)
        numbered_df = stream_tries(
            attempts, self.keys, ATTEMPT_ORDER, is_accepted, shards
        )
        return numbered_df.select(
            "attempt_id", "prompt_id", "try_no", is_accepted.alias("accepted")
        )


class LiveRejectionRates(EventTimeJob):
    """Appends each channel's rejection rate for every sliding window once the window closes."""

    inputs = (PASSWORD_ATTEMPTS,)
    output = "windows"
    output_schema = (
        "window_start timestamp_ntz, channel string, "
        "n_attempts bigint, n_rejected bigint, reject_rate double"
    )

    def needed(self, attempts: DataFrame) -> list[DataFrame]:
        return [judged(attempts, *ATTEMPT_ORDER, self.arrival, "channel", "is_valid")]

    def transform(self, attempts: DataFrame) -> DataFrame:
        n_attempts = F.count("*")
        n_rejected = F.count_if(~F.col("is_valid"))
        rates_df = (
            attempts.dropDuplicatesWithinWatermark(["attempt_id"])
            .groupBy(F.window(EVENT_TIME, WINDOW_LENGTH, WINDOW_SLIDE), "channel")
            .agg(
                n_attempts.alias("n_attempts"),
                n_rejected.alias("n_rejected"),
                (n_rejected / n_attempts).alias("reject_rate"),
            )
        )
        time_type = attempts.schema[self.time].dataType
        window_start = EventTime.of(attempts).restored(
            F.unix_micros("window.start"), time_type
        )
        return rates_df.withColumn("window_start", window_start).drop("window")


def live_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `LiveValidation` and return the policy violations for each delivered attempt."""
    return LiveValidation.replay(spark, data_dir)


def live_tries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `LivePasswordSetup` and return the numbered attempts that each prompt processed."""
    return LivePasswordSetup.replay(spark, data_dir)


def live_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `LiveRejectionRates` and return the rejection rate per channel and window."""
    return LiveRejectionRates.replay(spark, data_dir)
