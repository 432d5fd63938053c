"""Tests for occupancy operators on a small, hand-verifiable grid and on large grids."""

from itertools import count
from random import Random

import pytest
from pyspark.sql import functions as F

from playledger.boards.claims import grant_claims
from playledger.bookings import run_booking_calendars
from playledger.functions.grid import BAND, Board, Grid, rotate_clockwise
from playledger.operators import calendars, slots
from playledger.sources.scratch import materialize
from playledger.sources.store import Store
from tests.support import brute_force

SMALL_GRID = Grid(n_pos=6, n_lanes=3)
GRID_LAYOUT = ["...", "...", "X..", "XXX", ".X.", "XXX"]

LARGE = Grid(n_pos=500, n_lanes=100)
FULL_DAYS = (0, 61, 62, 124, 310)

CLAIM_SCHEMA = (
    "claim_id bigint, board_id int, shape array<array<int>>, pos int, lane int"
)
CLAIM_ROWS = [
    (1, 1, [[1, 1]], 0, 0),
    (2, 1, [[1, 1]], 2, 0),
    (3, 1, [[1, 1]], 0, 2),
    (4, 1, [[1]], 3, 1),
    (5, 1, [[1]], -1, 2),
    (6, 1, [[1]], 6, 0),
    (7, 2, [[1]], 0, 0),
    (8, 1, None, 9, 9),
]


@pytest.fixture(scope="module")
def occupied(spark):
    cells = [
        (1, pos, lane, mark)
        for pos, row in enumerate(GRID_LAYOUT)
        for lane, mark in enumerate(row)
        if mark == "X"
    ]
    rows = [*cells, *cells, (1, 2, 3, "X")]
    return spark.createDataFrame(rows, "board_id int, pos int, lane int, mark string")


@pytest.mark.parametrize(
    ("operator", "column", "answers"),
    [
        (slots.check_claims, "ok", {n: n in (1, 5, 7, 8) for n in range(1, 9)}),
        (
            slots.first_fit,
            "lane_shift",
            {1: 0, 2: 1, 3: -1, 4: None, 5: 0, 6: None, 7: 0, 8: 0},
        ),
        (slots.next_blocker, "slack", {1: 1, 5: 3, 7: 5}),
    ],
)
def test_claim_operators_on_small_grid(spark, occupied, operator, column, answers):
    claims = spark.createDataFrame(CLAIM_ROWS * 2, CLAIM_SCHEMA)
    result_df = operator(
        claims,
        slots.pack_lanes(occupied, "board_id", SMALL_GRID),
        "board_id",
        SMALL_GRID,
    )
    assert sorted(result_df.select("claim_id", column).collect()) == list(
        answers.items()
    )


def test_complete_rows_are_counted_and_removed(spark, occupied):
    grids = spark.createDataFrame([(1,), (2,)], "board_id int")
    assert dict(
        slots.complete_groups(grids, occupied, "board_id", SMALL_GRID).collect()
    ) == {1: 2, 2: 0}
    compacted_df = slots.evict_and_compact(occupied, "board_id", SMALL_GRID)
    assert sorted(compacted_df.select("old_pos", "pos", "lane").collect()) == [
        (2, 4, 0),
        (4, 5, 1),
    ]
    recompacted_df = slots.evict_and_compact(
        compacted_df.drop("old_pos"), "board_id", SMALL_GRID
    )
    assert sorted(recompacted_df.select("old_pos", "pos", "lane").collect()) == [
        (4, 4, 0),
        (5, 5, 1),
    ]


def test_densify_reconstructs_grid_layout(spark, occupied):
    grids = spark.createDataFrame([(1,)], "board_id int")
    dense_df = slots.densify(grids, occupied, "board_id", {"mark": "."}, SMALL_GRID)
    assert "".join(
        row.mark for row in dense_df.sort("pos", "lane").collect()
    ) == "".join(GRID_LAYOUT)


def test_rotation_is_clockwise_and_four_rotations_restore_shape(spark):
    shape = [[1, 0, 0], [1, 1, 1]]
    rotations = spark.createDataFrame([(shape,)], "turn_0 array<array<int>>")
    for i in range(4):
        rotations = rotations.withColumn(
            f"turn_{i + 1}", rotate_clockwise(F.col(f"turn_{i}"))
        )
    assert rotations.select("turn_1", "turn_4").first() == (
        [[1, 1], [1, 0], [1, 0]],
        shape,
    )


def test_overlapping_claim_chain_is_resolved_in_multiple_passes(spark, occupied):
    claims = spark.createDataFrame(
        [(n, 2, [[1, 1]], 0, n) for n in range(9)], CLAIM_SCHEMA
    )
    packed_df = slots.pack_lanes(occupied, "board_id")
    footprints = materialize(
        slots.footprints(claims.withColumn("ts", F.lit(0)), packed_df, "board_id")
    )
    outcomes = grant_claims(footprints, per_pass=3).sort("claim_id").collect()
    assert [row.outcome for row in outcomes] == ["granted", "lost"] * 4 + ["granted"]


def test_board_rejects_height_exceeding_one_bitset():
    with pytest.raises(ValueError, match="62"):
        Board(n_pos=63)


@pytest.fixture(scope="module")
def calendar(spark):
    """Return the cells of a large sparse grid with a few full rows, as a set and a DataFrame."""
    rng = Random(5)
    cells = {(rng.randrange(500), rng.randrange(100)) for _ in range(1500)}
    cells |= {(pos, lane) for pos in FULL_DAYS for lane in range(100)}
    rows = [(1, *cell, "X") for cell in [*cells, (0, 0), (500, 0), (3, 100)]]
    return (
        cells,
        materialize(
            spark.createDataFrame(rows, "board_id int, pos int, lane int, mark string")
        ),
    )


def test_claim_operators_match_brute_force_on_large_grid(spark, calendar):
    (cells, occupied), rng = calendar, Random(6)
    shapes = [[[1]], [[1] * 70], [[1]] * 65, [[1, 0, 1], [1, 1, 1]]]
    rows = [
        (
            n,
            rng.choice([1, 1, 2]),
            rng.choice(shapes),
            rng.randrange(-70, 502),
            rng.randrange(-2, 101),
        )
        for n in range(600)
    ]

    def fits(board_id, shape, pos, lane):
        claimed_cells = brute_force.covered_cells(shape, pos, lane)
        in_bounds = all(
            cell_pos < 500 and 0 <= cell_lane < 100
            for cell_pos, cell_lane in claimed_cells
        )
        return in_bounds and (board_id == 2 or claimed_cells.isdisjoint(cells))

    shifts, slacks = {}, {}
    for n, board_id, shape, pos, lane in rows:
        shifts[n] = next(
            (s for s in slots.SHIFTS if fits(board_id, shape, pos, lane + s)), None
        )
        if shifts[n] == 0:
            slacks[n] = next(
                d for d in count() if not fits(board_id, shape, pos + d + 1, lane)
            )
    claims = spark.createDataFrame(rows, CLAIM_SCHEMA)
    inputs = claims, slots.pack_lanes(occupied, "board_id", LARGE), "board_id", LARGE

    def run_operator(operator, column):
        return dict(operator(*inputs).select("claim_id", column).collect())

    assert run_operator(slots.check_claims, "ok") == {
        n: shift == 0 for n, shift in shifts.items()
    }
    assert (
        run_operator(slots.first_fit, "lane_shift")
        == run_operator(slots.answer_claims, "lane_shift")
        == shifts
    )
    assert run_operator(slots.next_blocker, "slack") == slacks
    assert run_operator(slots.answer_claims, "slack") == dict.fromkeys(shifts) | slacks

    bounds = calendars.Bounds.of(LARGE)
    exploded_df = slots.explode_matrix(claims)
    exploded_df = exploded_df.withColumns(
        {"pos": F.col("cell_pos"), "lane": F.col("cell_lane")}
    )
    runs = materialize(calendars.occupied_runs(occupied, bounds, ["board_id"]))
    inputs = exploded_df, "claim_id", runs, bounds, ["board_id"]
    assert run_operator(calendars.check_claims, "ok") == {
        n: shift == 0 for n, shift in shifts.items()
    }
    assert run_operator(calendars.first_fit, "lane_shift") == shifts
    assert run_operator(calendars.next_blocker, "slack") == slacks


def test_row_operators_match_brute_force_on_large_grid(spark, calendar):
    (cells, occupied), grids = calendar, spark.createDataFrame(
        [(1,), (2,)], "board_id int"
    )
    counts = slots.complete_groups(grids, occupied, "board_id", LARGE)
    assert dict(counts.collect()) == {1: len(FULL_DAYS), 2: 0}

    compacted_df = slots.evict_and_compact(occupied, "board_id", LARGE).select(
        "old_pos", "lane", "pos"
    )
    remaining_cells = (cell for cell in sorted(cells) if cell[0] not in FULL_DAYS)
    assert sorted(compacted_df.collect()) == [
        (p, n, p + sum(f > p for f in FULL_DAYS)) for p, n in remaining_cells
    ]

    dense_df = slots.densify(grids, occupied, "board_id", {"mark": "."}, LARGE)
    assert dense_df.distinct().count() == dense_df.count() == 2 * 500 * 100
    assert (
        set(dense_df.where("occupied OR mark = 'X'").select("pos", "lane").collect())
        == cells
    )


@pytest.mark.usefixtures("small_slices")
def test_compacts_grid_with_two_billion_positions(spark):
    rng = Random(7)
    tall_grid = Grid(n_pos=2 * 10**9, n_lanes=2)
    cluster_starts = [rng.randrange(tall_grid.n_pos - 130) for _ in range(60)]
    cells = {
        (rng.choice(cluster_starts) + rng.randrange(130), rng.randrange(2))
        for _ in range(9000)
    }
    full_rows = [pos for pos, lane in cells if lane and (pos, 0) in cells]
    occupied = spark.createDataFrame(
        [(1, *cell) for cell in cells], "k int, pos int, lane int"
    )
    compacted_df = slots.evict_and_compact(occupied, "k", tall_grid).select(
        "old_pos", "lane", "pos"
    )
    remaining_cells = sorted(
        cells - {(pos, lane) for pos in full_rows for lane in (0, 1)}
    )
    assert sorted(compacted_df.collect()) == [
        (p, n, p + sum(f > p for f in full_rows)) for p, n in remaining_cells
    ]


def test_booking_job_publishes_answers_availability_and_compacted_calendars(
    spark, occupied, tmp_path
):
    requests = spark.createDataFrame(
        [CLAIM_ROWS[0], CLAIM_ROWS[0], CLAIM_ROWS[1], CLAIM_ROWS[6]], CLAIM_SCHEMA
    )
    run_booking_calendars(
        occupied, requests.limit(1), "board_id", SMALL_GRID, str(tmp_path)
    )
    run_booking_calendars(occupied, requests, "board_id", SMALL_GRID, str(tmp_path))
    version = Store(spark, str(tmp_path)).latest()

    answers = (
        version.read("answers")
        .select("claim_id", "lane_shift", "slack")
        .sort("claim_id")
    )
    assert answers.collect() == [(1, 0, 1), (1, 0, 1), (2, 1, None), (7, 0, 5)]
    days = version.read("availability").sort("board_id", "pos").collect()
    assert [day.free_lanes for day in days[:6]] == [
        [0, 1, 2],
        [0, 1, 2],
        [1, 2],
        [],
        [0, 2],
        [],
    ]
    assert [day.compact_pos for day in days] == [2, 3, 4, None, 5, None, *range(6)]
    assert sorted(version.read("calendars").collect()) == [
        (1, 4, [0], 2),
        (1, 5, [1], 4),
    ]


@pytest.mark.parametrize(
    "grid", [SMALL_GRID, Grid(n_pos=130, n_lanes=70)], ids=["small", "banded"]
)
def test_pack_runs_matches_per_cell_packing(spark, grid):
    rng = Random(3)
    n_cells = grid.n_pos * grid.n_lanes
    starts = (divmod(rng.randrange(n_cells), grid.n_lanes) for _ in range(200))
    runs = [
        (rng.randrange(60), *start, rng.randint(1, 3 * grid.n_lanes))
        for start in starts
    ]
    runs += [runs[0], (60, 1, 1, 2**63 - 1), (None, 0, 0, 1)]
    invalid_runs = [(61, -1, 0, 9), (61, 0, grid.n_lanes, 1), (61, None, 0, 1)]
    invalid_runs += [(61, 0, 0, length) for length in (0, -4, None)]

    expected = {key: [0] * (grid.n_bands * grid.n_lanes) for key, *_ in runs}
    for key, pos, lane, length in runs:
        for cell in range(pos * grid.n_lanes + lane, n_cells)[:length]:
            band, bit_index = divmod(cell // grid.n_lanes, BAND)
            expected[key][band * grid.n_lanes + cell % grid.n_lanes] |= 1 << bit_index

    runs_df = spark.createDataFrame(
        runs + invalid_runs, "site int, pos int, lane int, length bigint"
    )
    assert dict(slots.pack_runs(runs_df, "site", grid).collect()) == expected


def test_edge_case_claims_match_grid_rules_without_higher_order_functions(
    spark, calendar, capsys
):
    (_, occupied), rng = calendar, Random(8)
    shapes = [
        None,
        [],
        [None, []],
        [[0, 0]],
        [[None, 2], None, [1, 0, 1]],
        [[1] * 40],
        [[1]],
    ]
    origins = [None, -9, -1, 0, 61, 62, 200, 499, 500], [None, -1, 0, 30, 60, 99, 100]
    rows = [
        (n, rng.choice([1, 1, 2, None]), rng.choice(shapes), *map(rng.choice, origins))
        for n in range(900)
    ]
    claims = spark.createDataFrame(rows, CLAIM_SCHEMA)
    packed_df = materialize(slots.pack_lanes(occupied, "board_id", LARGE))
    result_df = slots.answer_claims(claims, packed_df, "board_id", LARGE)
    result_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out

    placement_args = slots.piece_cells(), F.coalesce("lanes", LARGE.empty())
    shift = F.coalesce(
        *(F.when(LARGE.fits(*placement_args, shift), shift) for shift in slots.SHIFTS)
    )
    slack = F.when(shift == 0, LARGE.slack(*placement_args))
    expected_df = claims.join(packed_df, "board_id", "left").select(
        "claim_id", shift, slack
    )
    actual_df = result_df.select("claim_id", "lane_shift", "slack")
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
