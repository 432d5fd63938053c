"""Reservations of widely spaced cells on a long, sparse calendar, such as order shipping slots."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.calendars import Bounds, answer_requests, occupied_runs
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import LINEITEM


def compute_bounds(*tables: DataFrame) -> Bounds:
    """Return the smallest calendar bounds that contain every cell in ``tables``."""
    cells = reduce(
        DataFrame.union, (df.select("pos", "lane") for df in tables)
    ).dropna()
    limits = cells.agg(
        F.min("pos"), F.max("pos") + 1, F.min("lane"), F.max("lane") + 1
    ).first()
    limits = [limit or 0 for limit in limits]
    return Bounds(range(*limits[:2]), range(*limits[2:]))


def reserve(
    occupied: DataFrame,
    requests: DataFrame,
    request_id: str,
    bounds: Bounds,
    output: str,
    keys: Sequence[str] = (),
) -> Version:
    """Check ``requests`` (one row per cell) against the ``occupied`` cells and publish:

    - ``answers``: one row per request, as returned by `answer_requests`;
    - ``runs``: the calendar encoded by `occupied_runs`, reusable for later requests;
    - ``unplaced_bookings`` and ``unplaced_requests``: rows with a null ``pos`` or ``lane``.
    """
    has_null_coordinate = F.isnull("pos") | F.isnull("lane")
    with Store(occupied.sparkSession, output).publish() as version:
        version.write("unplaced_bookings", occupied.where(has_null_coordinate))
        version.write("unplaced_requests", requests.where(has_null_coordinate))
        runs = version.write("runs", occupied_runs(occupied, bounds, keys))
        version.write(
            "answers", answer_requests(requests, request_id, runs, bounds, keys)
        )
    return version


def run_reservations(
    spark: SparkSession, occupied: str, requests: str, request_id: str, output: str
) -> Version:
    """Check each request's cells for conflicts, and compute its lane shift and slack.

    Both inputs are Parquet tables with ``pos, lane`` columns, and the requests also have the
    ``request_id`` column. The calendar bounds are inferred from the cells in both tables.
    """
    tables = spark.read.parquet(occupied), spark.read.parquet(requests)
    return reserve(*tables, request_id, compute_bounds(*tables), output)


def order_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order's open items can ship as planned on a day-by-supplier calendar."""
    day = F.col("l_shipdate").cast("date")
    is_finished = F.col("l_linestatus").eqNullSafe("F")
    items = LINEITEM.load(spark, data_dir).withColumns(
        {"pos": F.unix_date(day), "lane": F.col("l_suppkey")}
    )
    tables = items.where(is_finished), items.where(~is_finished)
    output = scratch_folder(spark, "reservations")
    return reserve(*tables, "l_orderkey", compute_bounds(items), output).read("answers")


ORDER_RESERVATIONS = """
WITH cells AS (
    SELECT DISTINCT l_orderkey, l_shipdate::DATE AS day, l_suppkey AS lane,
           coalesce(l_linestatus = 'F', false) AS finished,
           max(day) OVER () AS last_day, min(lane) OVER () AS low, max(lane) OVER () AS high
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
),
wanted AS (
    SELECT *, unnest([0, -1, 1, -2, 2]) AS shift, unnest(range(5)) AS priority
    FROM cells WHERE NOT finished
),
tries AS (
    SELECT w.l_orderkey, shift, priority, count(*) AS n_cells,
           count(*) FILTER (o.day = w.day) AS n_blocked,
           min(coalesce(o.day - 1, w.last_day) - w.day) AS room,
           room >= 0 AND bool_and(w.lane + shift BETWEEN w.low AND w.high) AS fits
    FROM wanted w ASOF LEFT JOIN (SELECT DISTINCT day, lane FROM cells WHERE finished) o
        ON o.lane = w.lane + shift AND o.day >= w.day
    GROUP BY w.l_orderkey, shift, priority
)
SELECT l_orderkey, max(n_cells) AS n_cells, arg_min(n_blocked, priority) AS n_blocked,
       arg_min(shift, priority) FILTER (fits) AS lane_shift,
       arg_min(room, priority) FILTER (fits) AS slack
FROM tries
GROUP BY l_orderkey
"""
