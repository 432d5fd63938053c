"""Validate claims (requests to place a piece on a saved board) and resolve their conflicts."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.grid import BOARD
from playledger.operators import slots
from playledger.operators.ranking import top_per_group
from playledger.operators.records import first_per_key
from playledger.operators.temporal import as_of_join
from playledger.plans.skew import skew_join
from playledger.sources.scratch import materialize
from playledger.sources.tables import BOARD_CELLS, CELL_WRITES, PIECE_CLAIMS

CELL_KEY = ("board_id", "pos", "lane")
CLAIM_ORDER = ("ts", "claim_id")

_CLAIMS_PER_PASS = 999


def _apply_to_saved_boards(
    operator: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    *extra_cols: str
) -> DataFrame:
    claims_df = PIECE_CLAIMS.load(spark, data_dir).select(
        "claim_id", *CELL_KEY, "shape", *extra_cols
    )
    packed_df = slots.pack_lanes(BOARD_CELLS.load(spark, data_dir), "board_id")
    return operator(claims_df, packed_df, "board_id")


def _load_claim_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    footprints_df = _apply_to_saved_boards(slots.footprints, spark, data_dir, "ts")
    return materialize(footprints_df.select("board_id", *CLAIM_ORDER, "footprint"))


def cells_on_board(claims: DataFrame) -> DataFrame:
    """Return ``claim_id, ts, board_id, pos, lane`` for each claimed cell that is in bounds."""
    pos, lane = F.col("cell_pos"), F.col("cell_lane")
    cells_df = slots.explode_matrix(claims).where(BOARD.contains(pos, lane))
    return cells_df.select(
        "claim_id",
        "ts",
        "board_id",
        pos.try_cast("int").alias("pos"),
        lane.try_cast("int").alias("lane"),
    )


def claimed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that each claim covers, including out-of-bounds cells."""
    claims_df = (
        PIECE_CLAIMS.load(spark, data_dir)
        .select("claim_id", *CELL_KEY, "shape")
        .distinct()
    )
    return slots.explode_matrix(claims_df).select(
        "claim_id", "board_id", "cell_pos", "cell_lane"
    )


def claim_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each claim fits its saved board."""
    return _apply_to_saved_boards(slots.check_claims, spark, data_dir).select(
        "claim_id", "ok"
    )


def claim_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first lane shift at which each claim fits, or null if there is none."""
    return _apply_to_saved_boards(slots.first_fit, spark, data_dir).select(
        "claim_id", "lane_shift"
    )


def claim_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop distance and landing position of each claim that fits."""
    slack_df = _apply_to_saved_boards(slots.next_blocker, spark, data_dir)
    return slack_df.select(
        "claim_id", "slack", (F.col("pos") + F.col("slack")).alias("landing_pos")
    )


def claims_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each claim against the state of its board as of the claim's timestamp."""
    claims_df = PIECE_CLAIMS.load(spark, data_dir)
    snapshot_df = BOARD_CELLS.load(spark, data_dir)
    writes_df = CELL_WRITES.load(spark, data_dir)
    history_df = slots.filter_in_bounds(
        writes_df.unionByName(snapshot_df, allowMissingColumns=True)
    )
    history_df = history_df.withColumn("blocked", F.col("kind").isNotNull())
    cells_df = as_of_join(
        cells_on_board(claims_df),
        "claim_id",
        history_df,
        "write_id",
        CELL_KEY,
        "blocked",
    )
    out_of_bounds_df = (
        slots.explode_matrix(claims_df)
        .where(BOARD.is_outside(F.col("cell_pos"), F.col("cell_lane")))
        .select("claim_id", F.struct("cell_pos", "cell_lane").alias("outside"))
        .distinct()
    )
    return (
        claims_df.select("claim_id")
        .unionByName(out_of_bounds_df, allowMissingColumns=True)
        .unionByName(
            cells_df.where("blocked").select("claim_id", "blocked"),
            allowMissingColumns=True,
        )
        .groupBy("claim_id")
        .agg(
            F.count("outside").alias("n_outside"), F.count("blocked").alias("n_blocked")
        )
        .withColumn("ok", F.col("n_outside") + F.col("n_blocked") == 0)
    )


def claim_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among the claims that fit, return those that share a cell with an earlier one.

    Comparing against each cell's earliest claim is sufficient and avoids a pairwise self-join.
    """
    cells_df = slots.unpack_lanes(_load_claim_footprints(spark, data_dir), "footprint")
    sort_key = F.struct(*CLAIM_ORDER)
    contested_df = (
        cells_df.groupBy(*CELL_KEY)
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("n_claims"))
        .where(F.col("n_claims") > 1)
    )
    return (
        skew_join(cells_df, contested_df, CELL_KEY, "inner")
        .where(F.col("first") < sort_key)
        .groupBy("claim_id", "board_id")
        .agg(
            F.count("*").alias("n_contested"),
            F.min("first").claim_id.alias("first_rival_id"),
        )
    )


def _overlaps(footprint: Column, occupied: Column) -> Column:
    return F.exists(
        F.zip_with(footprint, occupied, lambda a, b: a.bitwiseAND(b)), lambda c: c != 0
    )


def _process_claim_queues(queues: DataFrame) -> DataFrame:
    """Process each board's bounded queue in order, granting claims whose cells are still free."""

    def grant_if_free(acc: Column, claim: Column) -> Column:
        occupied = F.zip_with(acc.taken, claim.footprint, lambda a, b: a.bitwiseOR(b))
        granted_ids = F.array_append(acc.winners, claim.claim_id)
        next_state = F.struct(occupied.alias("taken"), granted_ids.alias("winners"))
        return F.when(_overlaps(claim.footprint, acc.taken), acc).otherwise(next_state)

    initial_state = F.struct(
        BOARD.empty().alias("taken"), F.array().cast("array<long>").alias("winners")
    )
    queue = F.sort_array(F.collect_list(F.struct("place", "claim_id", "footprint")))
    processed_df = queues.groupBy("board_id").agg(
        F.count("*").alias("n_served"),
        F.aggregate(queue, initial_state, grant_if_free).alias("result"),
    )
    return processed_df.select("board_id", "n_served", "result.*")


def grant_claims(claims: DataFrame, per_pass: int = _CLAIMS_PER_PASS) -> DataFrame:
    """Allocate cells first come, first served to claims annotated by `slots.footprints`.

    Only the earliest claim for a footprint can be granted, so deduplicating by footprint keeps the
    queue short even for the busiest board. Each pass processes ``per_pass`` claims per board and
    drops the later claims they block. Every pass allocates at least one cell, which bounds the
    number of passes.
    """
    has_cells = F.array_max("footprint") > 0
    pending_df = first_per_key(
        claims.where(has_cells), ["board_id", "footprint"], CLAIM_ORDER
    )
    pass_results = []
    while True:
        processed_df = materialize(
            _process_claim_queues(
                top_per_group(pending_df, ["board_id"], CLAIM_ORDER, per_pass)
            )
        )
        pass_results.append(processed_df.select(F.explode("winners").alias("claim_id")))
        unfinished_df = processed_df.where(F.col("n_served") == per_pass).select(
            "board_id", "taken"
        )
        if unfinished_df.isEmpty():
            break
        remaining_df = skew_join(pending_df, unfinished_df, ["board_id"], "inner")
        is_available = ~_overlaps(F.col("footprint"), F.col("taken"))
        pending_df = materialize(remaining_df.where(is_available).drop("taken"))

    outcome = (
        F.when(F.col("footprint").isNull(), "unfit")
        .when(has_cells & F.col("won").isNull(), "lost")
        .otherwise("granted")
    )
    granted_df = reduce(DataFrame.unionByName, pass_results).withColumn(
        "won", F.lit(True)
    )
    joined_df = claims.join(granted_df, "claim_id", "left")
    return joined_df.select("claim_id", "board_id", outcome.alias("outcome"))


def claim_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claim as ``granted``, ``lost`` to an earlier claim, or ``unfit``."""
    return grant_claims(_load_claim_footprints(spark, data_dir))
