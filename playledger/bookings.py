"""Piece placement rules applied to booking calendars, where rows are days and lanes are slots."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions import grid_batches
from playledger.functions.grid import Grid
from playledger.operators import slots
from playledger.plans.skew import repartition_for_parallelism
from playledger.sources.scratch import scratch_folder, staged
from playledger.sources.store import Store, Version
from playledger.sources.tables import LINEITEM

# One row per day of a leap year and one lane per 15-minute slot.
YEAR_GRID = Grid(n_pos=366, n_lanes=96)

_CELLS_PER_BATCH = 2**21


def _unpack_days(
    packed_df: DataFrame, key: str, grid: Grid, occupied: bool
) -> DataFrame:
    """Unpack to one row per day: ``pos``, occupied or free ``lanes``, and ``compact_pos``."""
    chunk_size = max(_CELLS_PER_BATCH // (grid.n_pos * grid.n_lanes), 1)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            b.slice(i, chunk_size)
            for b in batches
            for i in range(0, len(b), chunk_size)
        ):
            cells = grid_batches.occupancy(
                grid_batches.lanes_to_bitsets(chunk["lanes"], grid), grid
            )
            is_full = cells.all(axis=2)
            n_full_after = is_full[:, ::-1].cumsum(axis=1)[:, ::-1].ravel()
            calendar_idx, pos = np.indices(is_full.shape, np.int32).reshape(2, -1)
            lanes = grid_batches.lane_lists(cells == occupied)
            compact_pos = pa.array(pos + n_full_after, pa.int32(), mask=is_full.ravel())
            yield pa.record_batch(
                [chunk[0].take(calendar_idx), pos, lanes, compact_pos], schema.names
            )

    null_exprs = (
        "int(NULL) AS pos",
        "CAST(NULL AS array<int>) AS lanes",
        "int(NULL) AS compact_pos",
    )
    schema = packed_df.select(key, *map(F.expr, null_exprs)).schema
    return repartition_for_parallelism(packed_df.select(key, "lanes"), key).mapInArrow(
        unpack, schema
    )


def run_booking_calendars(
    occupied: DataFrame,
    requests: DataFrame,
    key: str,
    grid: Grid,
    output: str,
    runs: bool = False,
) -> Version:
    """Check ``requests`` against the ``occupied`` cells of the calendars identified by ``key``.

    The inputs use the slot and claim schemas of `slots`, and requests are not deduplicated. With
    ``runs``, each occupied row has a ``length``, as in `slots.pack_runs`. Publishes:

    - ``answers``: each request's ``lane_shift`` and, if it fits unshifted, its ``slack``;
    - ``availability``: each day's ``free_lanes`` and ``n_free``, and its ``compact_pos`` after
      fully booked days are removed;
    - ``calendars``: the occupied ``lanes`` of partly booked days at their new ``pos``.
    """
    keys = repartition_for_parallelism(
        occupied.select(key).union(requests.select(key)).distinct(), key
    )
    pack_fn = slots.pack_runs if runs else slots.pack_lanes
    with (
        staged(slots.with_lanes(keys, occupied, key, grid, pack_fn)) as packed_df,
        Store(occupied.sparkSession, output).publish() as version,
    ):
        version.write("answers", slots.answer_claims(requests, packed_df, key, grid))
        free_df = _unpack_days(packed_df, key, grid, occupied=False).withColumnRenamed(
            "lanes", "free_lanes"
        )
        version.write(
            "availability", free_df.withColumn("n_free", F.size("free_lanes"))
        )
        days = _unpack_days(packed_df, key, grid, occupied=True)
        booked_df = days.where(F.size("lanes").between(1, grid.n_lanes - 1)).select(
            key,
            F.col("compact_pos").alias("pos"),
            "lanes",
            F.col("pos").alias("old_pos"),
        )
        version.write("calendars", booked_df)
    return version


def run_bookings(
    spark: SparkSession,
    occupied: str,
    requests: str,
    key: str,
    output: str,
    n_days: int = YEAR_GRID.n_pos,
    n_slots: int = YEAR_GRID.n_lanes,
    runs: bool = False,
) -> Version:
    """Check booking requests, publish availability and remove fully booked days.

    ``occupied`` is a Parquet table of ``key, pos, lane``; ``requests`` also has a ``shape``.
    With ``runs``, an occupied row books ``length`` slots, which may span multiple days.
    """
    tables = spark.read.parquet(occupied), spark.read.parquet(requests)
    return run_booking_calendars(*tables, key, Grid(n_days, n_slots), output, runs)


def _supplier_bookings(line_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert finished line items to occupied slot runs and the rest to booking requests."""
    quantity = F.col("l_quantity")
    is_finished = F.col("l_linestatus").eqNullSafe("F")
    is_positive_int = (quantity > 0) & (quantity % 1 == 0)
    runs = (
        line_items.dropna(subset=["l_suppkey", "l_shipdate"])
        .where((F.col("l_partkey") >= 0) & is_positive_int)
        .withColumn("pos", F.dayofyear(F.col("l_shipdate").cast("date")) - 1)
        .withColumn("lane", (F.col("l_partkey") % YEAR_GRID.n_lanes).cast("int"))
    )

    def cap_quantity(limit: int) -> Column:
        return F.least(quantity, F.lit(limit)).cast("int")

    # Bookings can span days. Any request longer than a day is rejected, so capping it is safe.
    run_length = cap_quantity(YEAR_GRID.n_pos * YEAR_GRID.n_lanes).alias("length")
    occupied = runs.where(is_finished).select("l_suppkey", "pos", "lane", run_length)
    shape = F.array(
        F.array_repeat(F.lit(1), cap_quantity(YEAR_GRID.n_lanes + 1))
    ).alias("shape")
    requests = runs.where(~is_finished).select(
        "l_orderkey", "l_suppkey", "pos", "lane", shape
    )
    return occupied, requests


def supplier_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free slots and request outcomes per supplier and day of the year."""
    bookings = _supplier_bookings(LINEITEM.load(spark, data_dir))
    output = scratch_folder(spark, "calendars")
    version = run_booking_calendars(
        *bookings, "l_suppkey", YEAR_GRID, output, runs=True
    )
    shift = F.col("lane_shift")
    aggs = {
        "n_accepted": F.count_if(shift == 0),
        "n_shifted": F.count_if(shift != 0),
        "n_refused": F.count_if(shift.isNull()),
        "total_slack": F.sum("slack"),
    }
    join_keys = ["l_suppkey", "pos"]
    outcomes = (
        version.read("answers")
        .groupBy(*join_keys)
        .agg(*(c.alias(n) for n, c in aggs.items()))
    )
    days = version.read("availability").select(
        *join_keys, F.col("n_free").cast("long"), "compact_pos"
    )
    return days.join(outcomes, join_keys, "left").fillna(0, list(aggs))


SUPPLIER_CALENDARS = """
WITH runs AS (
    SELECT row_number() OVER () AS run_id, l_suppkey, dayofyear(l_shipdate) - 1 AS pos,
           l_partkey % 96 AS lane, least(l_quantity, 40000)::BIGINT AS size,
           coalesce(l_linestatus = 'F', false) AS finished
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_partkey >= 0
      AND isfinite(l_quantity) AND l_quantity > 0 AND l_quantity = floor(l_quantity)
),
cells AS (
    SELECT DISTINCT l_suppkey, cell // 96 AS pos, cell % 96 AS lane
    FROM (SELECT l_suppkey, unnest(range(pos * 96 + lane, pos * 96 + lane + size)) AS cell
          FROM runs WHERE finished)
    WHERE cell < 366 * 96
),
wanted AS (
    SELECT run_id, l_suppkey, pos, shift,
           unnest(range(lane + shift, lane + shift + least(size, 97))) AS lane
    FROM (SELECT *, unnest([0, -1, 1, -2, 2]) AS shift FROM runs WHERE NOT finished)
),
tries AS (
    SELECT run_id, w.l_suppkey, w.pos, shift, min(coalesce(c.pos, 366)) - w.pos - 1 AS slack,
           bool_and(w.lane BETWEEN 0 AND 95) AND slack >= 0 AS fits
    FROM wanted w ASOF LEFT JOIN cells c
        ON c.l_suppkey = w.l_suppkey AND c.lane = w.lane AND c.pos >= w.pos
    GROUP BY run_id, w.l_suppkey, w.pos, shift
),
answers AS (
    SELECT l_suppkey, pos, bool_or(fits) AS fits, max(slack) FILTER (fits AND shift = 0) AS slack
    FROM tries GROUP BY run_id, l_suppkey, pos
),
days AS (
    SELECT l_suppkey, pos, 96 - count(lane) AS n_free,
           count(*) FILTER (n_free = 0) OVER (PARTITION BY l_suppkey ORDER BY pos DESC) AS n_full
    FROM (SELECT l_suppkey, unnest(range(366)) AS pos FROM (SELECT DISTINCT l_suppkey FROM runs))
    LEFT JOIN cells USING (l_suppkey, pos)
    GROUP BY l_suppkey, pos
)
SELECT l_suppkey, pos::INT AS pos, n_free, if(n_free > 0, pos + n_full, NULL)::INT AS compact_pos,
       count(slack) AS n_accepted, count(*) FILTER (fits AND slack IS NULL) AS n_shifted,
       count(*) FILTER (NOT fits) AS n_refused, coalesce(sum(slack), 0)::BIGINT AS total_slack
FROM days LEFT JOIN answers USING (l_suppkey, pos)
GROUP BY l_suppkey, pos, n_free, n_full
"""
