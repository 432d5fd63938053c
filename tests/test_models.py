"""Tests that models perform well on held-out data and are free of data leakage."""

from collections import Counter
from datetime import datetime, timedelta
from hashlib import md5
from itertools import pairwise, takewhile
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playledger.models import (
    abandonment,
    anomalies,
    bots,
    difficulty,
    next_event,
    styles,
    topout,
)
from playledger.models.logistic import LogisticModel
from playledger.passwords import sql as password_sql
from playledger.sources import tables as t
from tests.support.brute_force import group_and_sort
from tests.support.compare import assert_rows_equal, collect_records, query_duckdb
from tests.support.files import read_rows, write_rows, write_tables

NOON = datetime(2025, 3, 3, 12)


@pytest.fixture(scope="module")
def medium(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def large(sample_data):
    return str(sample_data / "sf0.1")


def held_out_roc_auc(version, label_col, score_col):
    """Return the pairwise ROC AUC on held-out rows, asserting that the job's metric matches."""
    rows = [row for row in collect_records(version.read("scores")) if row["held_out"]]
    positive, negative = (
        [r[score_col] for r in rows if r[label_col] is value] for value in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2
    assert version.read("quality").first().roc_area == pytest.approx(auc, abs=0.005)
    return auc


def test_bot_model_separates_bots_from_humans(spark, large, tmp_path):
    inputs = t.GAME_EVENTS.path(large), t.PLAYERS.path(large)
    version = bots.run_bot_training(spark, *inputs, str(tmp_path))
    assert held_out_roc_auc(version, "is_bot", "bot_score") >= 0.85

    rescored = dict(
        bots.score_players(version, t.GAME_EVENTS.load(spark, large)).collect()
    )
    for row in version.read("scores").collect():
        assert rescored[row.player_id] == pytest.approx(row.bot_score, abs=2e-6)


def test_predicts_topout_without_label_leakage(spark, large, tmp_path):
    cells_path = t.BOARD_CELLS.path(large)
    version = topout.run_topout_training(
        spark, t.BOARDS.path(large), cells_path, str(tmp_path)
    )
    assert held_out_roc_auc(version, "topped_out", "risk") >= 0.88

    scores_df = version.read("scores")
    held_out = {row.board_id for row in scores_df.where("held_out").collect()}
    flipped = [
        (
            board | {"topped_out": not board["topped_out"]}
            if board["board_id"] in held_out
            else board
        )
        for board in read_rows(large, t.BOARDS)
    ]
    boards_path = write_rows(tmp_path / "flipped.parquet", t.BOARDS, flipped)
    retrained = topout.run_topout_training(
        spark, boards_path, cells_path, str(tmp_path)
    )
    inputs = t.BOARDS.load(spark, large), t.BOARD_CELLS.load(spark, large)
    assert_rows_equal(
        topout.score_boards(retrained, *inputs),
        collect_records(scores_df.select("board_id", "risk")),
    )


def test_predicts_abandonment_without_temporal_leakage(spark, large, tmp_path):
    attempts_path = t.PASSWORD_ATTEMPTS.path(large)
    version = abandonment.run_abandonment_training(spark, attempts_path, str(tmp_path))
    assert held_out_roc_auc(version, "gave_up", "risk") >= 0.72

    rank = F.expr("dense_rank() OVER (PARTITION BY prompt_id ORDER BY ts, attempt_id)")
    prefix_df = (
        t.PASSWORD_ATTEMPTS.read(spark, attempts_path)
        .withColumn("place", rank)
        .where("place <= 2")
    )
    prefix_risks = dict(abandonment.score_rejections(version, prefix_df).collect())
    risks = dict(version.read("scores").select("attempt_id", "risk").collect())
    assert prefix_risks and prefix_risks.items() <= risks.items()


def test_predicts_next_event_without_temporal_leakage(spark, medium, tmp_path):
    version = next_event.run_next_event_training(
        spark, t.GAME_EVENTS.path(medium), str(tmp_path)
    )
    predictions = version.read("predictions").toPandas()
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.next_type == held_out.predicted_type).mean()
    assert accuracy >= held_out.next_type.value_counts(normalize=True).max() + 0.25
    assert version.read("quality").first().accuracy == pytest.approx(accuracy)

    rank = F.expr("dense_rank() OVER (PARTITION BY player_id ORDER BY ts, event_id)")
    prefix_df = (
        t.GAME_EVENTS.load(spark, medium).withColumn("place", rank).where("place <= 30")
    )
    prefix_predictions_df = next_event.predict_events(version, prefix_df)
    merged = prefix_predictions_df.toPandas().merge(predictions, on="event_id")
    assert len(merged) and merged.predicted_type_x.equals(merged.predicted_type_y)


def test_style_clusters_are_compact_and_match_stored_centroids(spark, medium, tmp_path):
    version = styles.run_style_clustering(
        spark, t.GAME_EVENTS.path(medium), str(tmp_path)
    )
    players = version.read("players").toPandas()
    feature_cols = list(styles.SHARES)
    features = players[feature_cols].to_numpy()
    means = players.groupby("style_no")[feature_cols].mean().to_numpy()
    sq_distances = ((features[:, None] - means) ** 2).sum(axis=2)

    assert len(means) == styles.N_STYLES
    assert (sq_distances.argmin(axis=1) == players.style_no).mean() >= 0.98
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.15 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    centroids = (
        version.read("centres").sort("style_no").toPandas()[feature_cols].to_numpy()
    )
    assert centroids == pytest.approx(means, abs=0.001)


def make_game_events(rng, player_id, key_gaps_ms=(150, 400), clock_rate=1):
    """Yield the events of one synthetic game."""
    steps = [("start", 0, None)]
    while len(steps) < 20 or rng.random() > 0.03:
        steps += [
            ("left", rng.randint(*key_gaps_ms), None),
            ("lock", 100, rng.randrange(3)),
        ]
    ts = NOON
    for event_type, dt_ms, cleared in [*steps, ("game_over", 1, None)]:
        ts += timedelta(milliseconds=dt_ms / clock_rate)
        payload = {"event_type": event_type, "dt_ms": dt_ms, "cleared": cleared}
        yield {
            "event_id": rng.getrandbits(60),
            "player_id": player_id,
            "ts": ts,
            **payload,
        }


@pytest.mark.usefixtures("small_slices")
def test_injected_cheaters_rank_above_game_with_corrupt_events(spark, tmp_path):
    rng = Random(2)
    events = [
        event for player_id in range(80) for event in make_game_events(rng, player_id)
    ]
    events[1]["dt_ms"], events[2]["cleared"] = 2**31 - 1, 99
    events += make_game_events(rng, 98, clock_rate=0.5)
    events += make_game_events(rng, 99, key_gaps_ms=(16, 17))
    ranked_df = anomalies.unusual_games(
        spark, write_tables(tmp_path, {t.GAME_EVENTS: events})
    )
    games = ranked_df.sort("place").collect()

    assert [game.place for game in games] == list(range(1, 83))
    assert [game.score for game in games] == sorted(
        (game.score for game in games), reverse=True
    )
    reasons = {game.player_id: game.reason for game in games[:2]}
    assert reasons == {98: "clock_drift", 99: "key_pace"}


def write_synthetic_games(output_dir, effect_of_speed, ace_share):
    """Write synthetic games and return their mean length in pieces.

    Loss probability is proportional to ``speed ** effect_of_speed`` and is much lower for expert
    players (``ace_share`` of games). Players are more likely to return the day after a long game.
    """
    rng = np.random.default_rng(4)
    n_games = 40_000
    n_pieces = 250
    cleared = rng.integers(3, size=(n_games, n_pieces), dtype=np.int32)
    speed = 800 / np.maximum(100, 800 - 70 * (cleared.cumsum(axis=1) // 10))
    base_loss_rate = np.where(rng.random((n_games, 1)) < ace_share, 0.004, 0.03)
    is_loss = rng.random(speed.shape) < base_loss_rate * speed**effect_of_speed
    is_loss[:, :9], is_loss[:, -1] = False, True
    lengths = is_loss.argmax(axis=1) + 1
    is_retained = rng.random(n_games) < lengths / 150
    player_ids = np.append(0, (~is_retained).cumsum()[:-1])
    days = (
        np.arange(n_games) - np.searchsorted(player_ids, player_ids) + player_ids % 20
    )

    # Step 0 is the start event; the step after the last piece is the end event.
    game, step = np.nonzero(np.arange(n_pieces + 2) <= lengths[:, None] + 1)
    end_type = np.where(lengths[game] == n_pieces, "quit", "game_over")
    events = {
        "event_id": np.arange(len(game)),
        "player_id": player_ids[game],
        "ts": np.datetime64(NOON)
        + (days[game] * 86_400 + step).astype("timedelta64[s]"),
        "event_type": np.where(
            step == 0, "start", np.where(step > lengths[game], end_type, "lock")
        ),
        "cleared": cleared[game, (step - 1) % n_pieces],
    }
    pq.write_table(
        pa.table(events), t.GAME_EVENTS.path(write_tables(output_dir, {t.PLAYERS: []}))
    )
    return lengths.mean()


def test_recovers_simulated_speed_effect(spark, tmp_path):
    mean_pieces = write_synthetic_games(tmp_path, effect_of_speed=1, ace_share=0)
    schedules = difficulty.schedule_proposals(spark, str(tmp_path)).collect()
    [baseline], [proposed] = (
        [s for s in schedules if s[flag]] for flag in ("in_use", "proposed")
    )

    assert baseline.speed_effect_on_loss == pytest.approx(1.1, abs=0.3)
    assert baseline.conclusive
    assert baseline.mean_pieces == pytest.approx(mean_pieces, rel=0.1)
    assert proposed.mean_pieces > baseline.mean_pieces
    assert proposed.return_rate > baseline.return_rate
    assert proposed.gain > 2 * proposed.gain_error > 0


def test_survivorship_bias_is_not_mistaken_for_speed_effect(spark, tmp_path):
    write_synthetic_games(tmp_path, effect_of_speed=0, ace_share=0.2)
    [proposed] = (
        difficulty.schedule_proposals(spark, str(tmp_path)).where("proposed").collect()
    )
    assert proposed.speed_effect_error < 0.25
    assert not proposed.conclusive
    assert proposed.in_use


def test_projection_includes_very_short_and_very_long_games(spark):
    band = {
        "band": 0,
        "skill": 0.0,
        "n_short": 1,
        "short_pieces": 3.0,
        "short_loss_rate": 1.0,
    }
    band |= {"n_long": 3, "tier_pieces": 10.0, "leave_rate": 0.0005}
    loss_model = LogisticModel(np.log(0.0005 / 0.9995).item(), {})
    return_model = LogisticModel(0.0, {})
    projected = difficulty.project_schedules(
        spark.createDataFrame([band]), loss_model, return_model
    )
    assert projected[800, 70, 100].mean_pieces == pytest.approx(
        (3 + 3 * (9 + 1000)) / 4
    )
    assert projected[800, 70, 100].loss_rate == pytest.approx((1 + 3 / 2) / 4)


def is_held_out(key):
    return md5(f"42:{key}".encode()).hexdigest()[0] in "0123"


def test_player_model_deterministic_columns_match_reference(spark, odd_rows, odd_dir):
    events_by_player = dict(
        group_and_sort(odd_rows[t.GAME_EVENTS], "player_id", "ts", "event_id")
    )
    known_ids = events_by_player.keys() & {
        player["player_id"] for player in odd_rows[t.PLAYERS]
    }
    split_df = bots.bot_scores(spark, odd_dir).select("player_id", "held_out")
    assert sorted(split_df.collect()) == [
        (key, is_held_out(key)) for key in sorted(known_ids)
    ]

    transitions, input_shares = [], []
    for player_id, events in events_by_player.items():
        for event, following in pairwise(
            e for e in events if e["event_type"] is not None
        ):
            transitions.append(
                (event["event_id"], is_held_out(player_id), following["event_type"])
            )
        counts = Counter(event["event_type"] for event in events)
        presses = [
            counts["left"] + counts["right"],
            counts["rotate"],
            counts["soft_drop"],
            counts["hard_drop"],
        ]
        if sum(presses):
            input_shares.append(
                (player_id, sum(presses), *(count / sum(presses) for count in presses))
            )
    predictions_df = next_event.next_event_predictions(spark, odd_dir)
    assert sorted(
        predictions_df.select("event_id", "held_out", "next_type").collect()
    ) == sorted(transitions)
    share_cols = "side_share", "rotate_share", "soft_share", "hard_share"
    styles_df = styles.play_styles(spark, odd_dir).select(
        "player_id", "n_inputs", *share_cols
    )
    assert sorted(styles_df.collect()) == sorted(input_shares)


def test_prompt_and_board_model_deterministic_columns_match_reference(
    spark, odd_rows, odd_dir
):
    validations = query_duckdb(odd_dir, password_sql.ATTEMPT_VERDICTS)
    invalid_ids = {row["attempt_id"] for row in validations if not row["is_valid"]}
    rejections = []
    for prompt_id, attempts in group_and_sort(
        odd_rows[t.PASSWORD_ATTEMPTS], "prompt_id", "ts", "attempt_id"
    ):
        ids = [attempt["attempt_id"] for attempt in attempts]
        rejections += [
            (n, is_held_out(prompt_id), n == ids[-1])
            for n in takewhile(invalid_ids.__contains__, ids)
        ]
    risks_df = abandonment.abandonment_risks(spark, odd_dir).select(
        "attempt_id", "held_out", "gave_up"
    )
    assert sorted(risks_df.collect()) == sorted(rejections)

    split_df = topout.topout_risks(spark, odd_dir).select("board_id", "held_out")
    assert sorted(split_df.collect()) == [
        (b["board_id"], is_held_out(b["board_id"])) for b in odd_rows[t.BOARDS]
    ]


@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (bots.bot_scores, "bot_score BETWEEN 0 AND 1"),
        (topout.topout_risks, "risk BETWEEN 0 AND 1"),
        (abandonment.abandonment_risks, "risk BETWEEN 0 AND 1"),
        (next_event.next_event_predictions, "predicted_type IS NOT NULL"),
        (styles.play_styles, "style_no BETWEEN 0 AND 3"),
        (anomalies.unusual_games, "score BETWEEN 0 AND 1000"),
        (difficulty.schedule_proposals, "return_rate BETWEEN 0 AND 1"),
    ],
)
def test_edge_case_rows_produce_valid_outputs(spark, odd_dir, query, is_sound):
    assert query(spark, odd_dir).selectExpr(is_sound).distinct().collect() == [(True,)]
