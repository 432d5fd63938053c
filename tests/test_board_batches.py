"""Test that batched board updates and searches match sequential processing."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from playledger import settings
from playledger.boards import advice, rebuild, review
from playledger.functions.grid import BOARD
from playledger.plans.fold import fold_runs_vectorized
from tests.support import brute_force
from tests.support.compare import assert_rows_equal


def make_random_move(rng):
    """Return a move filling half of 1-3 rows near the bottom, so clears and overlaps are common."""
    row_mask = sum(
        1 << pos for pos in rng.sample(range(15, BOARD.n_pos), rng.randint(1, 3))
    )
    piece_mask = sum(
        row_mask << lane * BOARD.n_pos for lane in rng.choice([range(5), range(5, 10)])
    )
    return rng.random() < 0.05, *(
        piece_mask >> 60 * word & 2**60 - 1 for word in range(4)
    )


@pytest.mark.parametrize(
    "lengths", [[1], [700], [1] * 40, [*range(1, 90), 600, 1, 300]]
)
def test_vectorized_fold_matches_sequential_loop(lengths):
    rng = Random(3)
    state_machine = replace(rebuild.PLACEMENT, traced=True)
    runs = [[make_random_move(rng) for _ in range(length)] for length in lengths]
    outcomes, prior_states, final_states = [], [], []
    for moves in runs:
        board = 0
        for move in moves:
            prior_states.append(state_machine.dump(board))
            board, outcome = state_machine.step(board, *move)
            outcomes.append(outcome)
        final_states.append(state_machine.dump(board))

    inputs = [
        np.array(column) for column in zip(*(move for moves in runs for move in moves))
    ]
    initial_states = np.zeros((len(runs), BOARD.n_lanes), np.int64)
    actual = fold_runs_vectorized(
        state_machine, initial_states, np.cumsum([0, *lengths]), inputs
    )

    assert [array.tolist() for array in actual] == [
        outcomes,
        prior_states,
        final_states,
    ]
    assert len(outcomes) < 1000 or set(outcomes) == {-2, -1, 0, 1, 2, 3}


@pytest.mark.parametrize("batch_rows", [1, 10_000])
@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (rebuild.rebuilt_boards, brute_force.rebuilt_boards),
        (review.floating_placements, brute_force.floating_placements),
        (advice.move_advice, brute_force.move_advice),
    ],
)
def test_results_are_independent_of_arrow_batch_size(
    spark, odd_dir, query, plain, batch_rows
):
    single_partition_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        "spark.sql.shuffle.partitions": 1,
    }
    with settings.overridden(spark, single_partition_conf):
        assert_rows_equal(query(spark, odd_dir), plain(odd_dir))
