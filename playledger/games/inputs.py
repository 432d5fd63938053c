"""Reports on the frequency, order and timing of player inputs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.clock import MICROSECOND, elapsed
from playledger.games.events import (
    INPUT_EVENTS,
    RESET_EVENTS,
    is_known_piece_lock,
    is_type,
    player_timeline,
)
from playledger.operators.ranking import top_per_group
from playledger.operators.sequences import with_next
from playledger.plans.skew import repartition_by_row_count
from playledger.plans.timeline import next_non_null
from playledger.sources.scratch import materialize, staged
from playledger.sources.tables import GAME_EVENTS

TOP_SEQUENCES = 10

GAP_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
_GAP_ACCURACY = 2_000

_DEFAULT_MAX_SEQUENCE_LENGTH = 1_000


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean gap of each event type transition within a client run."""
    typed_events = GAME_EVENTS.load(spark, data_dir).where(
        F.col("event_type").isNotNull()
    )
    event_pairs = with_next(
        player_timeline(typed_events, "event_type"), ["event_type", "ts"]
    ).rows
    gap_us = elapsed(F.col("ts"), F.col("next_ts"), MICROSECOND)
    transitions = (
        event_pairs.where(F.col("next_event_type") != "start")
        .groupBy(
            F.col("event_type").alias("from_type"),
            F.col("next_event_type").alias("to_type"),
        )
        .agg(F.count("*").alias("n_pairs"), (F.avg(gap_us) / 1000).alias("mean_gap_ms"))
    )
    share = F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("from_type"))
    return transitions.select(
        "from_type", "to_type", "n_pairs", share.alias("share"), "mean_gap_ms"
    )


def input_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the gap before each input type per release, within 0.05% in rank."""
    inputs = GAME_EVENTS.load(spark, data_dir).where(
        is_type(*INPUT_EVENTS) & (F.col("dt_ms") >= 0)
    )
    quantiles = F.percentile_approx(
        "dt_ms", list(GAP_QUANTILES.values()), _GAP_ACCURACY
    )
    return inputs.groupBy("app_version", "event_type").agg(
        F.count("*").alias("n_rows"),
        *(quantiles[index].alias(name) for index, name in enumerate(GAP_QUANTILES)),
    )


def _ordered_string_agg(sort_key: Column, text: Column) -> Column:
    """Aggregate non-empty strings into one comma-separated string, ordered by ``sort_key``."""
    entries = F.collect_list(F.when(text != "", F.struct(sort_key, text.alias("text"))))
    return F.array_join(F.sort_array(entries).text, ",")


def _sequence_parts(events: DataFrame) -> DataFrame:
    """Collect the inputs leading to each known-piece lock, as one partial sequence per slice."""
    relevant_events = events.where(is_type("lock", *RESET_EVENTS, *INPUT_EVENTS))
    locked_kind = F.when(is_known_piece_lock(), F.col("kind"))
    boundary = F.when(
        ~is_type(*INPUT_EVENTS), F.struct("event_id", locked_kind.alias("kind"))
    )
    timeline = player_timeline(relevant_events, "event_type", "kind").scan(
        ahead=next_non_null(boundary)
    )
    end_event = F.coalesce(boundary, "ahead")
    assigned = timeline.with_columns(lock_id=end_event.event_id, piece=end_event.kind)
    input_type = F.when(is_type(*INPUT_EVENTS), F.col("event_type"))
    return assigned.where(F.col("piece").isNotNull()).per_slice(
        ["lock_id", "piece"],
        F.count(input_type).alias("length"),
        _ordered_string_agg(timeline.place, input_type).alias("part"),
    )


def _top_sequence_candidates(parts: DataFrame, max_length: int) -> DataFrame:
    """Return the top sequences per piece kind, grouping those over ``max_length`` by length."""
    short_part = F.when(F.col("length") <= max_length, F.col("part"))
    sequence_text = F.when(
        F.sum("length") <= max_length,
        _ordered_string_agg(F.col("slice_no"), short_part),
    )
    by_lock = repartition_by_row_count(parts, ["player_id", "lock_id"], parts.count())
    sequences = by_lock.groupBy(
        "player_id", "lock_id", F.col("piece").alias("kind")
    ).agg(F.sum("length").alias("n_inputs"), sequence_text.alias("inputs"))
    counts = sequences.groupBy("kind", "n_inputs", "inputs").agg(
        F.count("*").alias("n_locks")
    )
    order = [F.desc("n_locks"), F.asc_nulls_first("inputs")]
    return top_per_group(counts, ["kind"], order, TOP_SEQUENCES)


def top_input_sequences(
    events: DataFrame, max_length: int = _DEFAULT_MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return the ten most frequent input sequences used to place each piece kind.

    A stuck key can produce an arbitrarily long sequence, so sequences over ``max_length`` are
    not concatenated at first and are given their best possible rank. The ranking is rerun with
    a higher limit only if one of them reaches the top ten, so the result is still exact.
    """
    with staged(_sequence_parts(events)) as parts:
        while True:
            candidates = materialize(_top_sequence_candidates(parts, max_length))
            longest = candidates.agg(F.max("n_inputs")).first()[0] or 0
            if longest <= max_length:
                return candidates.select("kind", "place", "inputs", "n_locks")
            max_length = 2 * longest


def frequent_input_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent input sequences per piece kind, with their counts."""
    return top_input_sequences(GAME_EVENTS.load(spark, data_dir))
