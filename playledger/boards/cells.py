"""Jobs that validate the board cells table, upsert writes into it and build its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.boards.claims import CELL_KEY
from playledger.functions.grid import BOARD
from playledger.operators.records import lookup_default, upsert
from playledger.operators.sequences import with_next
from playledger.operators.slots import filter_in_bounds
from playledger.plans.skew import heavy_keys, skew_join_with_heavy_keys
from playledger.plans.timeline import Timeline, previous_non_null, total, next_non_null
from playledger.sources.scratch import cached, scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import BOARD_CELLS, BOARDS, CELL_WRITES, PIECE_KINDS

WRITE_ORDER = ("ts", "write_id")


def _audit_cells(cells: DataFrame, boards: DataFrame, kinds: DataFrame) -> DataFrame:
    """Return each distinct cell with its validation ``status`` and occurrence ``count``."""
    board_ids_df = boards.select("board_id", F.lit(True).alias("has_board"))
    known_kinds_df = kinds.select("kind", F.lit(True).alias("known_kind"))
    distinct_df = cells.groupBy(*cells.columns).count()
    joined_df = skew_join_with_heavy_keys(
        distinct_df, board_ids_df, ["board_id"], "left", heavy_keys(cells, ["board_id"])
    )
    joined_df = lookup_default(
        joined_df, known_kinds_df, ["kind"], {"known_kind": False}
    )
    status = (
        F.when(F.col("has_board").isNull(), "no_board")
        .when(~BOARD.contains(F.col("pos"), F.col("lane")), "out_of_bounds")
        .when(~F.col("known_kind"), "unknown_kind")
        .otherwise("ok")
    )
    return joined_df.select(*cells.columns, status.alias("status"), "count")


def run_board_audit(
    spark: SparkSession, cells: str, boards: str, kinds: str, output: str
) -> Version:
    """Validate exported cells and quarantine invalid and duplicate rows.

    Publishes valid rows as ``cells`` and the rest as ``quarantine``, with a ``status``
    and ``n_rows``, the number of input rows that each quarantined row represents.
    """
    audited_df = _audit_cells(
        BOARD_CELLS.read(spark, cells),
        BOARDS.read(spark, boards),
        PIECE_KINDS.read(spark, kinds),
    )
    is_valid = F.col("status") == "ok"
    n_copies = F.col("count")
    invalid_df = audited_df.where(~is_valid).withColumn("n_rows", F.lit(1))
    duplicates_df = audited_df.where(n_copies > 1).withColumns(
        {"status": F.lit("repeated"), "n_rows": n_copies - 1}
    )
    with cached(audited_df), Store(spark, output).publish() as version:
        version.write("cells", audited_df.where(is_valid).drop("status", "count"))
        version.write("quarantine", invalid_df.unionByName(duplicates_df).drop("count"))
    return version


def run_cell_upsert(
    spark: SparkSession, cells: str, writes: str, output: str
) -> Version:
    """Upsert a write log into the cells table, and publish the result as ``cells``.

    The latest write to each cell wins, and a null kind deletes the cell.
    """
    base_df = filter_in_bounds(BOARD_CELLS.read(spark, cells))
    writes_df = filter_in_bounds(CELL_WRITES.read(spark, writes))
    with Store(spark, output).publish() as version:
        version.write(
            "cells",
            upsert(base_df, writes_df, CELL_KEY, WRITE_ORDER).dropna(subset="kind"),
        )
    return version


def validity_intervals(cells: DataFrame, writes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a cell's kind is unchanged.

    A null ``valid_from`` or ``valid_to`` marks an open-ended interval.
    """
    changes_df = filter_in_bounds(writes.unionByName(cells, allowMissingColumns=True))
    timeline = Timeline.of(
        changes_df.select(*CELL_KEY, *WRITE_ORDER, "kind"), CELL_KEY, WRITE_ORDER
    )
    ts, kind = F.col("ts"), F.col("kind")
    effective_writes = with_next(timeline, ["ts"]).where(
        ts.isNull() | ~ts.eqNullSafe(F.col("next_ts"))
    )
    with_previous_kind = effective_writes.scan(before=previous_non_null(F.struct(kind)))
    intervals = with_previous_kind.where(~kind.eqNullSafe(F.col("before.kind"))).scan(
        version_no=total(kind.isNotNull()), valid_to=next_non_null(ts)
    )
    return intervals.rows.where(kind.isNotNull()).select(
        *CELL_KEY, "version_no", "kind", ts.alias("valid_from"), "valid_to"
    )


def run_cell_history(
    spark: SparkSession, cells: str, writes: str, output: str
) -> Version:
    """Publish every cell's `validity_intervals` as ``history``, for point-in-time lookups."""
    history_df = validity_intervals(
        BOARD_CELLS.read(spark, cells), CELL_WRITES.read(spark, writes)
    )
    with Store(spark, output).publish() as version:
        version.write("history", history_df)
    return version


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per board and status across the two tables that `run_board_audit` writes."""
    input_paths = (table.path(data_dir) for table in (BOARD_CELLS, BOARDS, PIECE_KINDS))
    version = run_board_audit(spark, *input_paths, scratch_folder(spark, "board-audit"))
    valid_df = version.read("cells").withColumns(
        {"status": F.lit("ok"), "n_rows": F.lit(1)}
    )
    combined_df = valid_df.unionByName(version.read("quarantine"))
    return combined_df.groupBy("board_id", "status").agg(
        F.sum("n_rows").alias("n_rows")
    )


def updated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied cells of all boards after applying the full write log."""
    input_paths = BOARD_CELLS.path(data_dir), CELL_WRITES.path(data_dir)
    return run_cell_upsert(spark, *input_paths, scratch_folder(spark, "cells")).read(
        "cells"
    )


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell's validity intervals, with version numbers per cell."""
    input_paths = BOARD_CELLS.path(data_dir), CELL_WRITES.path(data_dir)
    return run_cell_history(
        spark, *input_paths, scratch_folder(spark, "cell-history")
    ).read("history")
