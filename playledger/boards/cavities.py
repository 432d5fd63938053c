"""Find empty regions that no piece can reach because they are disconnected from the board's top.

Flood fill iterates until convergence, which no built-in expression supports. Spark packs each
board into one row, and NumPy flood-fills all boards of an Arrow batch at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playledger.functions.grid import BOARD
from playledger.operators.slots import pack_rows
from playledger.sources.tables import BOARD_CELLS

_N_POS, _N_LANES = BOARD.n_pos, BOARD.n_lanes


def _flood_fill(
    free: np.ndarray, seed_pos: np.ndarray | int, seed_mask: np.ndarray
) -> np.ndarray:
    """Return each board's free cells connected to the lanes in ``seed_mask`` at ``seed_pos``."""
    region = np.zeros_like(free)
    region[np.arange(len(free)), seed_pos] = seed_mask
    while True:
        expanded = region | region << 1 | region >> 1
        expanded[:, 1:] |= region[:, :-1]
        expanded[:, :-1] |= region[:, 1:]
        expanded &= free
        if np.array_equal(expanded, region):
            return region
        region = expanded


def _find_cavities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        board_ids = batch["board_id"].to_numpy()
        rows = batch["rows"].flatten().to_numpy().reshape(-1, _N_POS)
        free = (~rows & ((1 << _N_LANES) - 1)).astype(np.int32)
        sealed = free & ~_flood_fill(free, 0, free[:, 0])
        while (has_cavity := sealed.any(axis=1)).any():
            board_ids = board_ids[has_cavity]
            sealed = sealed[has_cavity]
            pos = (sealed != 0).argmax(axis=1)
            top_row = sealed[np.arange(len(sealed)), pos]
            seed_mask = top_row & -top_row
            cavity = _flood_fill(sealed, pos, seed_mask)
            sealed &= ~cavity
            columns = {
                "board_id": board_ids,
                "first_cell": (pos * _N_LANES + np.bitwise_count(seed_mask - 1)).astype(
                    np.int32
                ),
                "n_cells": np.bitwise_count(cavity).sum(axis=1, dtype=np.int64),
                "max_pos": (_N_POS - 1 - (cavity[:, ::-1] != 0).argmax(axis=1)).astype(
                    np.int32
                ),
            }
            yield pa.RecordBatch.from_pydict(columns)


def find_cavities(cells: DataFrame) -> DataFrame:
    """Return one row per sealed region with its first cell number, size and deepest position."""
    schema = "board_id bigint, first_cell int, n_cells bigint, max_pos int"
    return pack_rows(cells, "board_id").mapInArrow(_find_cavities, schema)


def sealed_cavities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions of free cells that are disconnected from the top of their board."""
    return find_cavities(BOARD_CELLS.load(spark, data_dir))
