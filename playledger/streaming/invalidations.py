"""Streaming detection of claims invalidated by a write to one of their cells shortly afterwards.

A stream-stream join would pair every claim on a hot cell with every write to it. Instead, each
claim is evaluated once its horizon has passed and all relevant writes have been processed, and
matching writes are counted by binary search. State is keyed by a hash of the board and the minute,
which avoids skew from hot cells, and only retains writes from the most recent horizon.
"""

from datetime import timedelta
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import settings
from playledger.functions.clock import MICROSECOND
from playledger.functions.grid import BOARD
from playledger.operators.slots import piece_cells, filter_in_bounds
from playledger.sources.tables import CELL_WRITES, PIECE_CLAIMS
from playledger.streaming.arrivals import EVENT_TIME, EventTime
from playledger.streaming.event_time import EventTimeJob
from playledger.streaming.ordered import TIME, Rows, StatefulRule, State, flag, in_order

_GROUPS_PER_PARTITION = 16

# Sentinel cell that sorts first. Every claim gets a row for it, even if it covers no cells.
_NO_CELL = -1


def _sort_keys(table: np.ndarray) -> np.ndarray:
    """Encode (board, cell, time) rows as binary keys that sort each cell's rows by time."""
    return table.astype(">i8").view("S24").ravel()


def _count_hits(state: State, rows: Rows, now: int, horizon: int) -> Rows:
    table = np.column_stack([rows["board"], rows["cell"], rows[TIME]])
    is_claim = rows["claim"] > 0
    writes = np.vstack(
        [np.frombuffer(state["writes"], np.int64).reshape(-1, 3), table[~is_claim]]
    )
    writes, claim_cells = writes[np.argsort(_sort_keys(writes))], table[is_claim]
    state["writes"] = writes[writes[:, 2] > now - horizon].tobytes()

    bounds = map(_sort_keys, (claim_cells - [0, 0, horizon], claim_cells))
    start, end = (
        np.searchsorted(_sort_keys(writes), bound, "right") for bound in bounds
    )
    hit_at = np.where(start < end, np.append(writes[:, 2], now)[start], now)
    claim_offsets = np.flatnonzero(claim_cells[:, 1] == _NO_CELL)
    return {
        "claim_id": rows["id"][is_claim][claim_offsets],
        "n_hits": np.add.reduceat(end - start, claim_offsets),
        "hit_at": np.minimum.reduceat(hit_at, claim_offsets),
    }


class LiveInvalidations(EventTimeJob):
    """Counts the writes to each claim's cells within ``horizon`` after the claim.

    A result is emitted only after both streams pass the claim's horizon, so either may run ahead.
    """

    inputs = (PIECE_CLAIMS, CELL_WRITES)
    keys = ("board_id",)
    horizon = timedelta(seconds=60)
    output = "outcomes"
    output_schema = "claim_id bigint, n_hits bigint, first_hit_at timestamp_ntz"

    def choose_layout(self, claims: DataFrame, writes: DataFrame) -> dict[str, Any]:
        return {
            "n_groups": _GROUPS_PER_PARTITION * settings.shuffle_partitions(self.spark)
        }

    def transform(self, claims: DataFrame, writes: DataFrame) -> DataFrame:
        event_time = EventTime.of(claims)
        horizon = self.horizon // MICROSECOND
        time, is_claim = event_time.micros, F.col("claim")

        def align_schema(df: DataFrame, id_col: str, cells: Column) -> DataFrame:
            columns = {
                "claim": F.lit(df is claims),
                "id": F.col(id_col),
                "cells": cells,
            }
            return df.withColumns(columns).select("board_id", EVENT_TIME, *columns)

        def group_id(ts: Column) -> Column:
            return F.pmod(
                F.xxhash64("board_id", ts - F.pmod(ts, horizon)),
                self.layout["n_groups"],
            )

        in_bounds = F.filter(
            piece_cells(), lambda cell: BOARD.contains(cell.pos, cell.lane)
        )
        claimed_cells = F.transform(
            in_bounds, lambda cell: BOARD.cell_number(cell.pos, cell.lane)
        )
        written_cells = F.array(
            BOARD.cell_number(F.col("pos").cast("long"), F.col("lane"))
        )
        combined = align_schema(
            claims, "claim_id", F.array_append(claimed_cells, _NO_CELL)
        ).union(
            align_schema(
                filter_in_bounds(writes).dropna(subset="kind"),
                "write_id",
                written_cells,
            )
        )
        # Also route each write to the previous minute's group, whose claims it may invalidate.
        groups = F.array_compact(
            F.array(group_id(time), F.when(~is_claim, group_id(time - horizon)))
        )
        keyed_events = combined.dropDuplicatesWithinWatermark(["claim", "id"]).select(
            F.explode(F.array_distinct(groups)).alias("group"),
            event_time.derived(
                F.timestamp_micros(time + flag(is_claim) * horizon), EVENT_TIME
            ),
            *("board_id", "claim", "id", "cells"),
        )
        inputs = {name: F.col(name) for name in ("id", "cell")}
        rule = StatefulRule(
            inputs | {"board": F.col("board_id"), "claim": flag(is_claim)},
            {"writes": b""},
            ["claim_id", "n_hits", "hit_at"],
            lambda state, rows, now: _count_hits(state, rows, now, horizon),
        )
        cells = keyed_events.withColumn("cell", F.explode("cells"))
        outcomes = in_order(
            cells, ["group"], ["claim", "id", "cell"], rule, few_keys=True
        )
        hit_at = event_time.restored(F.col("hit_at"), claims.schema[self.time].dataType)
        first_hit_at = F.when(F.col("n_hits") > 0, hit_at).alias("first_hit_at")
        return outcomes.select("claim_id", "n_hits", first_hit_at)


def live_invalidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logs through `LiveInvalidations` and return hit count and first hit time per claim."""
    return LiveInvalidations.replay(spark, data_dir)
