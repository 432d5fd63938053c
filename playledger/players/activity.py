"""Player activity metrics: peak concurrency, daily and weekly active players, and retention."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.clock import MICROSECOND, SECOND, week_start, ticks
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import GAME_EVENTS, PLAYERS

IDLE_TIMEOUT = timedelta(seconds=30)

# 2**14 registers give a sketch of at most 16 KB with a standard error of 0.8%.
_SKETCH_BITS = 14


def _active_intervals(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Return each player's non-overlapping activity intervals as ``active_day, start, end``.

    Events in the same timeout-sized time bucket always merge, so they are pre-aggregated. This
    bounds the number of rows per player and day, regardless of the player's event volume.
    """
    periods = events.groupBy("player_id", ticks(F.col("ts"), timeout)).agg(
        F.min("ts").alias("first"), (F.max("ts") + timeout).alias("until")
    )
    days = F.sequence(
        F.col("first").cast("date"), (F.col("until") - MICROSECOND).cast("date")
    )
    start = F.greatest("first", F.col("active_day").cast("timestamp_ntz"))
    next_start = F.lead(start).over(
        Window.partitionBy("player_id", "active_day").orderBy("first")
    )
    return periods.withColumn("active_day", F.explode(days)).select(
        "active_day", start.alias("start"), F.least("until", next_start).alias("end")
    )


def _combine_peaks(segments: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge consecutive time segments, each with a ``net`` change and a relative ``peak``."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    level = F.sum("net").over(window) - F.col("net") + F.col("peak")
    peak = F.min(F.struct((-F.col("level")).alias("depth"), "at"))
    return (
        segments.withColumn("level", level)
        .groupBy(*keys)
        .agg(
            F.sum("net").alias("net"), (-peak.depth).alias("peak"), peak.at.alias("at")
        )
    )


def daily_peaks(events: DataFrame, timeout: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Return each day's peak count of players active within ``timeout``, and when it occurred.

    The sweep line runs within each second and then across a day's seconds, so the size of each
    window partition is bounded by its number of distinct time steps.
    """
    deltas = F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias(
        "at", "change"
    )
    net_changes = (
        _active_intervals(events, timeout)
        .select("active_day", deltas)
        .groupBy("active_day", "at")
        .agg(F.sum("change").alias("net"))
        .withColumns({"peak": F.col("net"), "second": ticks(F.col("at"), SECOND)})
    )
    peaks = _combine_peaks(
        _combine_peaks(net_changes, "active_day", "second"), "active_day"
    )
    return peaks.selectExpr("active_day", "peak AS peak_players", "at AS peak_at")


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily peak concurrent players, using a 30-second idle timeout."""
    return daily_peaks(GAME_EVENTS.load(spark, data_dir))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each weekly signup cohort that is active, by weeks since signup."""
    cohorts = PLAYERS.load(spark, data_dir).select(
        "player_id", week_start(F.col("joined_at")).alias("cohort_week")
    )
    events = GAME_EVENTS.load(spark, data_dir)
    active_weeks = events.select(
        "player_id", week_start(F.col("ts")).alias("week")
    ).distinct()
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    active_counts = (
        active_weeks.join(cohorts, "player_id")
        .where(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", week_no)
        .agg(F.count("*").alias("n_active"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    retention = (F.col("n_active") / F.col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_no", "cohort_size", "n_active", retention
    )


def run_activity_sketches(spark: SparkSession, events: str, output: str) -> Version:
    """Publish ``sketches``, with one HyperLogLog sketch of active players per day."""
    sketches = (
        GAME_EVENTS.read(spark, events)
        .groupBy(F.col("ts").cast("date").alias("active_day"))
        .agg(F.hll_sketch_agg("player_id", _SKETCH_BITS).alias("sketch"))
    )
    with Store(spark, output).publish() as version:
        version.write("sketches", sketches)
    return version


def estimate_distinct_players(
    sketches: DataFrame, first_day: date, last_day: date
) -> int:
    """Estimate the distinct player count in an inclusive date range, using only the sketches."""
    in_range = sketches.where(F.col("active_day").between(first_day, last_day))
    return in_range.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0]


def active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active player counts."""
    output = scratch_folder(spark, "activity-sketches")
    sketches = run_activity_sketches(spark, GAME_EVENTS.path(data_dir), output).read(
        "sketches"
    )
    daily_estimate = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("active_day", "days_later").alias("active_day"))
        .agg(
            F.max(daily_estimate).alias("day_players"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_players"),
        )
        .where(F.col("day_players").isNotNull())
    )
