"""Streaming cell allocation: each granted claim reserves its cells until a write frees them.

Each result depends on all earlier results for the same board, so a board's rows are processed
sequentially. The state is a bitmask with one bit per cell. Piece shapes are encoded as bitmasks
before the shuffle, so the stateful function only has to shift and test bits for each claim.
"""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions import bits
from playledger.functions.grid import BOARD
from playledger.operators.slots import SHIFTS, piece_cells, filter_in_bounds
from playledger.sources.tables import BOARD_CELLS, CELL_WRITES, PIECE_CLAIMS
from playledger.streaming.arrivals import ALLOWED_DELAY, EVENT_TIME
from playledger.streaming.event_time import EventTimeJob
from playledger.streaming.ordered import Rows, StatefulRule, State, in_order

_FREE, _OCCUPY, _CLAIM = 0, 1, 2
_REFUSED = -(2**31)

# Cell bitmasks are hex-encoded word by word, so the word size must be a multiple of 4 bits.
_WORD_BITS = 60
_N_WORDS = -(-BOARD.n_pos * BOARD.n_lanes // _WORD_BITS)


def _to_hex_bitmask(cell_numbers: Column) -> Column:
    """Encode an array of cell numbers as a hex bitmask with those bits set."""

    def encode_word(offset: int) -> Column:
        word_cells = F.filter(
            cell_numbers, lambda number: number.between(offset, offset + _WORD_BITS - 1)
        )
        word_mask = bits.union(
            F.transform(
                word_cells, lambda number: bits.single_bit_mask(number - offset)
            )
        )
        return F.lpad(F.hex(word_mask), _WORD_BITS // 4, "0")

    return F.concat(
        *(encode_word(index * _WORD_BITS) for index in reversed(range(_N_WORDS)))
    )


def _normalize_claims(claims: DataFrame) -> DataFrame:
    """Encode each claim's ``cells`` as a bitmask aligned to lane 0.

    ``left`` is the claim's unshifted lane offset. Valid offsets range from 0 to ``room``.
    """
    cells, offset = F.col("covered"), F.col("left")
    max_offset = (
        BOARD.n_lanes - 1 - (F.coalesce(F.array_max(cells.lane), F.lit(0)) - offset)
    )
    cell_numbers = F.transform(
        F.filter(cells, lambda cell: BOARD.contains(cell.pos, cell.lane - offset)),
        lambda cell: BOARD.cell_number(cell.pos, cell.lane - offset),
    )
    return (
        claims.withColumn("covered", piece_cells())
        .withColumn("left", F.coalesce(F.array_min(cells.lane), F.lit(0)))
        .withColumn("numbers", cell_numbers)
        .select(
            "board_id",
            EVENT_TIME,
            F.col("claim_id").alias("id"),
            F.lit(_CLAIM).alias("action"),
            _to_hex_bitmask(F.col("numbers")).alias("cells"),
            offset,
            F.when(F.array_max(cells.pos) >= BOARD.n_pos, -1)
            .otherwise(max_offset)
            .alias("room"),
        )
    )


def _normalize_writes(
    writes: DataFrame, event_time: Column, write_id: Column | None = None
) -> DataFrame:
    """Convert writes to the `_normalize_claims` layout: one bit, with its cell number as ``left``."""
    cell_number = BOARD.cell_number(F.col("pos").cast("long"), F.col("lane"))
    action = F.when(F.col("kind").isNull(), _FREE).otherwise(_OCCUPY)
    write_id = cell_number if write_id is None else write_id
    return filter_in_bounds(writes).select(
        "board_id", event_time, write_id, action, F.lit("1"), cell_number, F.lit(0)
    )


def _allocate(state: State, rows: Rows, now: int) -> Rows:
    board, results = int.from_bytes(state["board"]), []
    columns = (rows[name].tolist() for name in ("action", "cells", "left", "room"))
    for action, hex_mask, offset, max_offset in zip(*columns):
        mask = int(hex_mask, 16)
        if action != _CLAIM:
            board = (
                board | mask << offset
                if action == _OCCUPY
                else board & ~(mask << offset)
            )
            continue
        valid_shifts = (
            s
            for s in SHIFTS
            if 0 <= offset + s <= max_offset and not board & mask << offset + s
        )
        if (shift := next(valid_shifts, _REFUSED)) != _REFUSED:
            board |= mask << offset + shift
        results.append((shift, board.bit_count()))
    state["board"] = board.to_bytes(-(-board.bit_length() // 8))
    shifts, occupied_counts = np.array(results, np.int64).reshape(-1, 2).T
    return {
        "claim_id": rows["id"][rows["action"] == _CLAIM],
        "shift": shifts,
        "n_occupied": occupied_counts,
    }


class LiveAllocation(EventTimeJob):
    """Allocates each claim at the first shift that fits, on boards initialized from ``cells``.

    Each board's rows are ordered by event time, then writes before claims, then id. A claim is
    processed only once both streams have passed its event time, so either stream may run ahead.
    """

    inputs = (PIECE_CLAIMS, CELL_WRITES)
    keys, followed_key = ("board_id",), "board_id"
    output = "answers"
    output_schema = (
        "claim_id bigint, board_id bigint, lane_shift int, n_occupied bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        cells: str,
        output: str,
        delay: timedelta = ALLOWED_DELAY,
        patience: timedelta | None = None,
    ) -> None:
        super().__init__(spark, output, delay, patience)
        self.cells = cells

    def transform(self, claims: DataFrame, writes: DataFrame) -> DataFrame:
        # Load the snapshot in the first micro-batch as writes that precede all other events.
        snapshot = BOARD_CELLS.stream(self.spark, self.cells, at_once=True)
        rows = (
            _normalize_claims(claims)
            .union(_normalize_writes(writes, F.col(EVENT_TIME), F.col("write_id")))
            .union(_normalize_writes(snapshot, F.timestamp_seconds(F.lit(1))))
            .withColumn("is_claim", F.col("action") == _CLAIM)
        )
        inputs = {
            name: F.col(name).cast("long") for name in ("id", "action", "left", "room")
        }
        outputs = ["claim_id", "shift", "n_occupied"]
        rule = StatefulRule(
            inputs | {"cells": F.col("cells")}, {"board": b""}, outputs, _allocate
        )
        allocations = in_order(rows, self.keys, ["is_claim", "id"], rule, distinct=True)
        lane_shift = F.nullif("shift", F.lit(_REFUSED)).cast("int").alias("lane_shift")
        return allocations.select("claim_id", "board_id", lane_shift, "n_occupied")


def live_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `LiveAllocation` and return the shift granted to each on-time claim."""
    return LiveAllocation.replay(spark, data_dir, BOARD_CELLS.path(data_dir))
