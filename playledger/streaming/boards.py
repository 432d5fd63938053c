"""Streaming jobs that check claims against and apply writes to the board snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playledger.boards.cells import WRITE_ORDER
from playledger.boards.claims import CELL_KEY
from playledger.operators.records import last_per_key
from playledger.operators.slots import first_fit, pack_lanes, filter_in_bounds
from playledger.plans.skew import skew_join
from playledger.sources.buckets import BucketedTable
from playledger.sources.scratch import Materializer
from playledger.sources.store import Store, Version
from playledger.sources.tables import BOARD_CELLS, CELL_WRITES, PIECE_CLAIMS
from playledger.streaming.job import LiveJob

# A freed cell is kept as a tombstone (null kind) so that an older write cannot restore it.
CELLS = BucketedTable(
    "cells", f"{BOARD_CELLS.schema}, write_id bigint, ts timestamp_ntz", CELL_KEY
)

PACKED_BOARDS = BucketedTable(
    "packed", "board_id bigint, lanes array<bigint>", ["board_id"]
)


class LiveCells(LiveJob):
    """Upserts writes arriving in any order into a table initialized from the ``cells`` snapshot."""

    inputs = (CELL_WRITES,)

    def __init__(self, spark: SparkSession, cells: str, output: str) -> None:
        super().__init__(spark, output)
        self.cells = cells

    def writer(self, writes: DataFrame) -> DataStreamWriter:
        if not self.store.holds("saved"):
            snapshot = filter_in_bounds(
                BOARD_CELLS.read(self.spark, self.cells)
            ).distinct()
            with self.store.publish("saved") as version:
                CELLS.append(self.store, version, snapshot)
        return self.into_store(filter_in_bounds(writes).drop("received_at"), self.merge)

    def merge(
        self, version: Version, writes: DataFrame, materializer: Materializer
    ) -> None:
        """Upsert the latest write for each cell if it is newer than the stored row."""
        updates = CELLS.stage(
            self.store, last_per_key(writes, CELL_KEY, WRITE_ORDER), materializer
        )
        CELLS.upsert(self.store, version, updates, WRITE_ORDER)

    def results(self) -> DataFrame:
        return CELLS.read(self.store).dropna(subset="kind").drop("ts")


class LiveClaimChecks(LiveJob):
    """Classifies each claim as accepted, shifted or refused against the ``cells`` snapshot.

    Boards are bit-packed when the job first starts, and each batch reads only the buckets it needs.
    """

    inputs = (PIECE_CLAIMS,)

    def __init__(self, spark: SparkSession, cells: str, output: str) -> None:
        super().__init__(spark, output)
        self.cells, self.boards = cells, Store(spark, self.path("boards"))

    def writer(self, claims: DataFrame) -> DataStreamWriter:
        if not self.boards.n_versions():
            packed_boards = pack_lanes(
                BOARD_CELLS.read(self.spark, self.cells), "board_id"
            )
            with self.boards.publish() as version:
                PACKED_BOARDS.append(self.boards, version, packed_boards)
        return self.into_store(
            claims.select("claim_id", *CELL_KEY, "shape"), self.answer
        )

    def answer(
        self, version: Version, claims: DataFrame, materializer: Materializer
    ) -> None:
        """Write a verdict for each claim, including duplicate deliveries."""
        staged_claims = PACKED_BOARDS.stage(self.boards, claims, materializer)
        shift = F.col("lane_shift")
        shifts = first_fit(
            staged_claims.rows, PACKED_BOARDS.matching(staged_claims), "board_id"
        )
        results = skew_join(
            staged_claims.rows.select("claim_id"),
            shifts.select("claim_id", shift),
            ["claim_id"],
        )
        verdict = (
            F.when(shift == 0, "accepted")
            .when(shift != 0, "shifted")
            .otherwise("refused")
        )
        version.write("answers", results.withColumn("verdict", verdict))

    def results(self) -> DataFrame:
        return self.store.appended(
            "answers", "claim_id bigint, lane_shift int, verdict string"
        )


def live_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `LiveCells` and return each occupied cell with its latest write."""
    return LiveCells.replay(spark, data_dir, BOARD_CELLS.path(data_dir))


def live_claim_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `LiveClaimChecks` and return the verdict for each delivered claim."""
    return LiveClaimChecks.replay(spark, data_dir, BOARD_CELLS.path(data_dir))
