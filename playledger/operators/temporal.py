"""Temporal joins that union both sides into one timeline to avoid a pairwise range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.plans.timeline import Timeline, previous_non_null, total, next_non_null

_ORDER_COLUMNS = ("_at", "_phase", "_id")
_OPENS, _CLOSES, _ASKS = 0, 1, 2


def _marker_columns(timestamp: Column, phase: int, id_column: str) -> list[Column]:
    return [
        timestamp.alias("_at"),
        F.lit(phase).alias("_phase"),
        F.col(id_column).alias("_id"),
    ]


def _build_probe_timeline(
    probes: DataFrame, probe_id: str, events: DataFrame, keys: Sequence[str]
) -> Timeline:
    probe_events = probes.select("*", *_marker_columns(F.col("ts"), _ASKS, probe_id))
    return Timeline.of(
        probe_events.unionByName(events, allowMissingColumns=True), keys, _ORDER_COLUMNS
    )


def as_of_join(
    probes: DataFrame,
    probe_id: str,
    history: DataFrame,
    history_id: str,
    keys: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Add ``value_column`` to each probe from its key's latest history row at or before its ``ts``.

    History is ordered by ``ts`` and then id; a null ``ts`` is effective from the beginning.
    Both sides are deduplicated by keys and id.
    """
    changes = history.select(
        *keys,
        *_marker_columns(F.col("ts"), _OPENS, history_id),
        F.struct(value_column).alias("_state")
    )
    merged = _build_probe_timeline(probes, probe_id, changes, keys).scan(
        _found=previous_non_null(F.col("_state"))
    )
    probe_rows = merged.rows.where(F.col("_phase") == _ASKS)
    return probe_rows.select(
        *probes.columns, F.col("_found")[value_column].alias(value_column)
    )


def count_covering(
    probes: DataFrame,
    probe_id: str,
    intervals: DataFrame,
    interval_id: str,
    keys: Sequence[str],
    start: Column,
    end: Column,
) -> DataFrame:
    """Add ``n_covering``: how many of the key's ``[start, end)`` intervals contain a probe's ``ts``.

    ``next_end`` is the earliest end of any of the key's intervals after that time. Both sides
    are deduplicated by keys and id.
    """
    boundaries = F.array(
        F.struct(*_marker_columns(start, _OPENS, interval_id)),
        F.struct(*_marker_columns(end, _CLOSES, interval_id)),
    )
    phase = F.col("_phase")
    merged = _build_probe_timeline(
        probes, probe_id, intervals.select(*keys, F.inline(boundaries)), keys
    ).scan(
        n_covering=total(F.when(phase == _OPENS, 1).when(phase == _CLOSES, -1)),
        next_end=next_non_null(F.when(phase == _CLOSES, F.col("_at"))),
    )
    return merged.rows.where(phase == _ASKS).select(
        *probes.columns, "n_covering", "next_end"
    )
