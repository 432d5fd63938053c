"""Predict a player's next event as the most frequent successor of the current context.

A context consists of the event type, the player's bucketed hard-drop rate so far, and the previous
event type. Rare contexts back off to shorter ones. Unknown types map to a single token, so the
model has under a thousand rows regardless of log size and can be broadcast.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.hashing import is_held_out
from playledger.games.events import EVENT_TYPES, is_type, player_timeline
from playledger.plans.timeline import previous_non_null, total, next_non_null
from playledger.sources.scratch import scratch_folder, staged
from playledger.sources.store import Store, Version
from playledger.sources.tables import GAME_EVENTS

_CONTEXT_COLUMNS = ("word", "habit", "word_before")
_HABIT_STEPS = 4
_MIN_EXAMPLES = 20
_DEFAULT_PREDICTION = "lock"


def event_contexts(events: DataFrame) -> DataFrame:
    """Return the context and ``next_type``, if any, of each event with a non-null type."""
    token = F.when(is_type(*EVENT_TYPES), F.col("event_type")).otherwise("unknown")
    timeline = player_timeline(events.dropna(subset="event_type"), "event_type").scan(
        word_before=previous_non_null(token),
        n_drops=total(is_type("hard_drop")),
        n_locks=total(is_type("lock")),
        next_type=next_non_null(F.col("event_type")),
    )
    hard_drop_rate = F.least(F.col("n_drops") / (F.col("n_locks") + 1), F.lit(1))
    return timeline.rows.select(
        "event_id",
        is_held_out(F.col("player_id")).alias("held_out"),
        "next_type",
        token.alias("word"),
        F.rint(_HABIT_STEPS * hard_drop_rate).cast("int").alias("habit"),
        F.coalesce("word_before", F.lit("none")).alias("word_before"),
    )


def _context_keys() -> list[Column]:
    """Return a string join key for the full context and each backoff level, longest first."""
    return [
        F.concat_ws(" ", *_CONTEXT_COLUMNS[:n])
        for n in range(len(_CONTEXT_COLUMNS), 0, -1)
    ]


def fit(examples: DataFrame) -> DataFrame:
    """Return ``context, predicted_type, n_examples`` for each context with enough examples.

    Contexts at the last backoff level are always kept.
    """
    counts = examples.groupBy(*_CONTEXT_COLUMNS, "next_type").count()
    transition_counts = (
        counts.select(
            F.posexplode(F.array(*_context_keys())).alias("fallback", "context"), "*"
        )
        .groupBy("fallback", "context", "next_type")
        .agg(F.sum("count").alias("n"))
    )
    most_frequent = transition_counts.groupBy("fallback", "context").agg(
        F.max(F.struct("n", "next_type")).next_type.alias("predicted_type"),
        F.sum("n").alias("n_examples"),
    )
    is_last_backoff = F.col("fallback") == len(_CONTEXT_COLUMNS) - 1
    return most_frequent.where(
        is_last_backoff | (F.col("n_examples") >= _MIN_EXAMPLES)
    ).drop("fallback")


def predict(model: DataFrame, contexts: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to rows from `event_contexts`."""
    joined, prediction_cols = contexts, []
    for index, key in enumerate(_context_keys()):
        prediction_cols.append(f"guess_{index}")
        lookup = F.broadcast(
            model.select("context", F.col("predicted_type").alias(prediction_cols[-1]))
        )
        joined = joined.withColumn("context", key).join(lookup, "context", "left")
    prediction = F.coalesce(*prediction_cols, F.lit(_DEFAULT_PREDICTION))
    return joined.select(*contexts.columns, prediction.alias("predicted_type"))


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    is_correct = F.col("next_type") == F.col("predicted_type")
    per_type = predictions.where("held_out").groupBy("next_type")
    return per_type.agg(
        F.count("*").alias("n"), F.count_if(is_correct).alias("n_right")
    ).agg(
        F.sum("n").alias("n_examples"),
        (F.sum("n_right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("commonest_share"),
    )


def run_next_event_training(spark: SparkSession, events: str, output: str) -> Version:
    """Publish the ``model``, its ``predictions`` for labelled events and held-out ``quality``."""
    labelled = event_contexts(GAME_EVENTS.read(spark, events)).dropna(
        subset="next_type"
    )
    with staged(labelled) as examples, Store(spark, output).publish() as version:
        model = version.write("model", fit(examples.where(~F.col("held_out"))))
        predictions = version.write(
            "predictions", predict(model, examples).drop(*_CONTEXT_COLUMNS)
        )
        version.write("quality", _evaluate_predictions(predictions))
    return version


def predict_events(model_version: Version, events: DataFrame) -> DataFrame:
    """Return ``event_id, predicted_type`` using a model from `run_next_event_training`."""
    predictions = predict(model_version.read("model"), event_contexts(events))
    return predictions.select("event_id", "predicted_type")


def next_event_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next event type for each event that has a successor."""
    output = scratch_folder(spark, "next-event-model")
    return run_next_event_training(spark, GAME_EVENTS.path(data_dir), output).read(
        "predictions"
    )
