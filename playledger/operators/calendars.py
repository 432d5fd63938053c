"""Availability checks, lane shifts and slack for requests with explicit cells, on long calendars.

``slots`` has one ``(keys..., pos, lane)`` row per occupied cell. ``cells`` has one row per
requested cell, with the request id; a request's cells can be any distance apart. ``keys`` identify
the calendar and are empty if there is only one. Rows are deduplicated, and rows with a null
position or lane are ignored. Requests are evaluated independently.

Calendars are run-length encoded, one row per run of occupied positions, so their size scales with
the bookings rather than the bounds. Requested cells are sorted together with their lane's runs and
matched to the next run. No calendar, lane or request has to fit in a single partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.grid import Grid
from playledger.operators.slots import SHIFTS
from playledger.plans.timeline import Timeline, previous_non_null, next_non_null


def _in_range(value: Column, allowed: range) -> Column:
    return (value >= allowed.start) & (value < allowed.stop)


@dataclass(frozen=True)
class Bounds:
    """A calendar's position and lane ranges. ``free_before`` also allows all earlier positions."""

    positions: range
    lanes: range
    free_before: bool = False

    @classmethod
    def of(cls, grid: Grid) -> Self:
        """Return the bounds under which these operators match the results of those in `slots`."""
        return cls(range(grid.n_pos), range(grid.n_lanes), free_before=True)

    def contain(self, pos: Column, lane: Column) -> Column:
        """Return whether a cell can be occupied."""
        return _in_range(pos, self.positions) & _in_range(lane, self.lanes)

    def allow(self, pos: Column, lane: Column) -> Column:
        """Return whether a cell can be requested."""
        if self.free_before:
            return (pos < self.positions.stop) & _in_range(lane, self.lanes)
        return self.contain(pos, lane)


def occupied_runs(
    slots: DataFrame, bounds: Bounds, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``keys, lane, first_pos, last_pos`` per contiguous run of occupied cells in a lane."""
    pos, lane = (F.col(name).cast("long").alias(name) for name in ("pos", "lane"))
    cells = slots.select(*keys, lane, pos).where(bounds.contain(pos, lane))
    lane_timeline = Timeline.of(cells, [*keys, "lane"], ["pos"])
    is_run_start = ~F.col("_before").eqNullSafe(pos - 1)
    is_run_end = ~F.col("_after").eqNullSafe(pos + 1)
    endpoints = lane_timeline.scan(
        _before=previous_non_null(pos), _after=next_non_null(pos)
    ).where(is_run_start | is_run_end)
    runs = endpoints.scan(_opened=previous_non_null(pos)).rows.where(is_run_end)
    first_pos = F.when(is_run_start, pos).otherwise(F.col("_opened")).alias("first_pos")
    return runs.select(*keys, "lane", first_pos, F.col("pos").alias("last_pos"))


def answer_requests(
    cells: DataFrame,
    request_id: str,
    runs: DataFrame,
    bounds: Bounds,
    keys: Sequence[str] = (),
    shifts: Sequence[int] = SHIFTS,
) -> DataFrame:
    """Evaluate each request against the output of `occupied_runs`.

    Returns ``keys, request_id, n_cells, n_blocked, lane_shift, slack``. ``n_blocked`` counts the
    requested cells that are occupied before any shift. ``lane_shift`` is the first of ``shifts`` at
    which all cells are allowed and free, or null. ``slack`` is how many positions the shifted
    request can advance before it reaches an occupied run or the end of the calendar.
    """
    pos = F.col("pos")
    lane = F.col("lane")
    shift = F.col("_shift")
    requested = cells.select(*keys, request_id, pos.cast("long"), lane.cast("long"))
    requested = requested.dropna(subset=["pos", "lane"])

    def shift_and_union_runs(df: DataFrame) -> DataFrame:
        candidates = df.withColumn(
            "_shift", F.explode(F.lit(list(dict.fromkeys([0, *shifts]))))
        )
        run_ends = runs.select(
            *keys, "lane", "first_pos", F.col("last_pos").alias("pos")
        )
        return candidates.withColumn("lane", lane + shift).unionByName(
            run_ends, allowMissingColumns=True
        )

    # A requested cell has a null ``first_pos``, so it sorts before a run ending at its position.
    merged = Timeline.of(
        shift_and_union_runs(requested.distinct()),
        [*keys, "lane"],
        ["pos", "first_pos", request_id, "_shift"],
        repeats="absent",
        sized_like=shift_and_union_runs(requested),
    ).scan(_blocker=next_non_null(F.col("first_pos")))
    blocker_pos = F.coalesce("_blocker", F.lit(bounds.positions.stop))
    cell_slack = F.when(bounds.allow(pos, lane), blocker_pos - pos - 1).otherwise(-1)
    slack_by_shift = {
        offset: F.min(F.when(shift == offset, cell_slack)) for offset in shifts
    }
    return (
        merged.rows.dropna(subset="_shift")
        .groupBy(*keys, request_id)
        .agg(
            F.count_if(shift == 0).alias("n_cells"),
            F.count_if((shift == 0) & (F.col("_blocker") <= pos)).alias("n_blocked"),
            F.coalesce(
                *(
                    F.when(slack >= 0, offset)
                    for offset, slack in slack_by_shift.items()
                )
            ).alias("lane_shift"),
            F.coalesce(
                *(F.when(slack >= 0, slack) for slack in slack_by_shift.values())
            ).alias("slack"),
        )
    )


def check_claims(
    cells: DataFrame,
    request_id: str,
    runs: DataFrame,
    bounds: Bounds,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each request with ``ok``: whether all its cells are allowed and free."""
    results = answer_requests(cells, request_id, runs, bounds, keys, shifts=[0])
    return results.select(
        *keys, request_id, F.col("lane_shift").isNotNull().alias("ok")
    )


def first_fit(
    cells: DataFrame,
    request_id: str,
    runs: DataFrame,
    bounds: Bounds,
    keys: Sequence[str] = (),
    shifts: Sequence[int] = SHIFTS,
) -> DataFrame:
    """Return each request with ``lane_shift``: the first of ``shifts`` that fits, or null."""
    results = answer_requests(cells, request_id, runs, bounds, keys, shifts)
    return results.select(*keys, request_id, "lane_shift")


def next_blocker(
    cells: DataFrame,
    request_id: str,
    runs: DataFrame,
    bounds: Bounds,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the requests that fit, with the ``slack`` to their first blocker."""
    results = answer_requests(cells, request_id, runs, bounds, keys, shifts=[0])
    return results.select(*keys, request_id, "slack").dropna(subset="slack")
