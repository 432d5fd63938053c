"""Test reports against results that were computed by hand or are known by construction."""

from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playledger import settings
from playledger.boards import advice, moves, review
from playledger.boards.reports import saved_score_audit
from playledger.functions.earnable import score_verdict
from playledger.games.inputs import frequent_input_sequences
from playledger.games.reports import piece_droughts, release_health
from playledger.sources import tables as t
from tests.support import brute_force
from tests.support.files import write_tables
from tests.support.made_up import SHAPES

NOON = datetime(2025, 3, 3, 12)
VERTICAL_I_PIECE = [[1]] * 4


def write_player_events(data_dir, *events_by_player):
    """Write each player's events (dicts or event types) a second apart and return the directory."""
    player_events = [
        (player_id, event)
        for player_id, events in enumerate(events_by_player)
        for event in events
    ]
    rows = [
        {"event_id": n, "player_id": player_id, "ts": NOON + timedelta(seconds=n)}
        | (event if isinstance(event, dict) else {"event_type": event})
        for n, (player_id, event) in enumerate(player_events)
    ]
    return write_tables(data_dir, {t.GAME_EVENTS: rows})


def make_lock_events(kinds):
    return [{"event_type": "lock", "kind": kind} for kind in kinds]


def write_boards(data_dir, pieces, cells):
    board_rows = [
        dict(zip(("board_id", "shape", "pos", "lane"), piece)) for piece in pieces
    ]
    cell_rows = [dict(zip(("board_id", "pos", "lane"), cell)) for cell in cells]
    return write_tables(data_dir, {t.BOARDS: board_rows, t.BOARD_CELLS: cell_rows})


def test_score_audit_flags_unachievable_scores(spark, tmp_path):
    expected_verdicts = {
        (0, 0): "plausible",
        (1, 100): "plausible",
        (1, 200): "too_high",
        (4, 300): "too_low",
        (4, 650): "off_step",
        (4, 700): "in_a_gap",
        (4, 800): "plausible",
        (11, 1100): "too_low",
        (10**9, 5 * 10**18 + 5 * 10**10): "plausible",
        (10**9, 5 * 10**18 + 5 * 10**10 - 100): "too_low",
        (2**63 - 1, 2**63 - 1): "too_low",
    }
    board_rows = [
        {"lines_total": lines_total, "score": score}
        for lines_total, score in expected_verdicts
    ]
    audit_rows = saved_score_audit(
        spark, write_tables(tmp_path, {t.BOARDS: board_rows})
    ).collect()
    assert {
        (row.lines_total, row.score): row.verdict for row in audit_rows
    } == expected_verdicts


def test_score_verdict_matches_brute_force_beyond_lookup_table(spark):
    cases = []
    for n_rows, score_mask in enumerate(brute_force.achievable_scores(3000)):
        min_bit, max_bit = (
            score_mask & -score_mask
        ).bit_length() - 1, score_mask.bit_length() - 1
        assert max_bit - min_bit + 1 - score_mask.bit_count() == (n_rows in (4, 8))
        for score in (
            100 * max(bound + offset, 0)
            for bound in (min_bit, max_bit)
            for offset in (-1, 0, 1)
        ):
            expected = brute_force.score_verdict(score, score_mask)
            cases.append({"n_rows": n_rows, "score": score, "wanted": expected})
    verdict_col = score_verdict(F.col("score"), F.col("n_rows"))
    assert (
        spark.createDataFrame(pa.Table.from_pylist(cases))
        .where(verdict_col != F.col("wanted"))
        .isEmpty()
    )


def test_piece_droughts_includes_open_ended_droughts(spark, tmp_path):
    data_dir = write_player_events(
        tmp_path, make_lock_events("IOI" + "O" * 20), make_lock_events("I" + "O" * 19)
    )
    [actual] = piece_droughts(spark, data_dir).where("kind = 'I'").collect()
    assert actual[1:5] == (2, 1 + 20 + 19, 20, 0.5)


def test_uniform_randomizer_has_expected_droughts_and_seven_bag_has_none(
    spark, tmp_path
):
    def compute_mean_drought_share(name, generate_pieces):
        data_dir = write_player_events(
            tmp_path / name, *(make_lock_events(generate_pieces()) for _ in range(2500))
        )
        return piece_droughts(spark, data_dir).agg(F.avg("drought_share")).first()[0]

    rng, kinds = Random(1), list(SHAPES)
    assert compute_mean_drought_share(
        "fair", lambda: rng.choices(kinds, k=35)
    ) == pytest.approx((6 / 7) ** 20, rel=0.06)
    assert (
        compute_mean_drought_share(
            "bag", lambda: [k for _ in range(5) for k in rng.sample(kinds, 7)]
        )
        == 0
    )


def test_release_health_counts_game_outcomes_per_release(spark, tmp_path):
    def make_start_event(event_type, app_version):
        return {"event_type": event_type, "app_version": app_version}

    double_clear = {"event_type": "lock", "cleared": 2}
    first_player_events = [
        double_clear,
        make_start_event("start", "a"),
        double_clear,
        "game_over",
        double_clear,
        make_start_event("restart", "a"),
        "quit",
    ]
    second_player_events = [
        make_start_event("start", "a"),
        make_start_event("restart", "a"),
        double_clear,
        make_start_event("start", "b"),
    ]
    health_df = release_health(
        spark, write_player_events(tmp_path, first_player_events, second_player_events)
    )
    assert sorted(health_df.collect()) == [
        ("a", 4, 150, 1, 1, 1, 1, 0.25),
        ("b", 1, 0, 0, 0, 0, 1, 1),
    ]


@pytest.mark.parametrize("slice_rows", [700, 10**6])
def test_very_long_sequences_are_ranked_exactly(spark, tmp_path, slice_rows):
    left_inputs = ["left"] * 1500
    right_inputs = ["right"] * 1500
    events = [
        event
        for inputs in (left_inputs, right_inputs, left_inputs, ["rotate"])
        for event in [*inputs, *make_lock_events("T")]
    ]
    with settings.overridden(spark, {settings.SLICE_ROWS: slice_rows}):
        ranking_df = frequent_input_sequences(
            spark, write_player_events(tmp_path, events)
        ).sort("place")
    counts = [(row.inputs.split(","), row.n_locks) for row in ranking_df.collect()]
    assert counts == [(left_inputs, 2), (right_inputs, 1), (["rotate"], 1)]


def test_rotation_handles_wall_kicks_and_blocked_pieces(spark, tmp_path):
    pieces = [
        (1, VERTICAL_I_PIECE, 5, 3),
        (2, VERTICAL_I_PIECE, 5, 8),
        (3, VERTICAL_I_PIECE, 5, 9),
        (4, VERTICAL_I_PIECE, 5, 3),
    ]
    rotations_df = moves.rotation_kicks(
        spark, write_boards(tmp_path, pieces, [(4, 5, 6)])
    )
    assert sorted(rotations_df.collect()) == [
        (1, "turned", 0, 3, "[[1,1,1,1]]"),
        (2, "kicked", -2, 6, "[[1,1,1,1]]"),
        (3, "blocked", None, 9, "[[1],[1],[1],[1]]"),
        (4, "kicked", -1, 2, "[[1,1,1,1]]"),
    ]


def test_move_advice_rotates_and_drops_i_piece_into_well(spark, tmp_path):
    occupied_cells = [(1, pos, lane) for pos in range(16, 20) for lane in range(9)]
    pieces = [
        (1, SHAPES["I"], 0, 3),
        (2, SHAPES["O"], -(2**31), 4),
        (3, SHAPES["O"], 19, 0),
    ]
    assert sorted(
        advice.move_advice(
            spark, write_boards(tmp_path, pieces, occupied_cells)
        ).collect()
    ) == [
        (1, 17, 4, "169,179,189,199", 7),
        (2, 9, 0, "180,181,190,191", 4),
    ]


def test_floating_o_piece_is_detected_and_ranked_below_all_drops(spark, tmp_path):
    lock_rows = [
        {
            "lock_id": n,
            "recording_id": 1,
            "player_id": 5,
            "move_no": n,
            "pos": pos,
            "lane": lane,
        }
        | {"kind": "O", "shape": SHAPES["O"]}
        for n, (pos, lane) in enumerate([(18, 0), (18, 1), (13, 0)], start=1)
    ]
    kind_rows = [{"kind": "O", "shape": SHAPES["O"]}]
    data_dir = write_tables(
        tmp_path, {t.PIECE_LOCKS: lock_rows, t.PIECE_KINDS: kind_rows}
    )
    assert review.floating_placements(spark, data_dir).collect() == [(3, 1, 5, 3, 3, 1)]
    review_rows = sorted(review.reviewed_moves(spark, data_dir).collect())
    assert review_rows == [(1, 1, 0, 0, 9, 0, 0), (3, 1, 0, 6, 9, 0, 9)]
