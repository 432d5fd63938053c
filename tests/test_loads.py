"""Tests for splitting logs into incremental loads, and for their scan and shuffle costs."""

import os
from datetime import date, datetime, timedelta

import pytest

from playledger.games import incremental
from playledger.passwords import current
from playledger.sources.loads import side_jobs, split_by_week
from playledger.sources.store import Store
from playledger.sources.tables import CONSOLE_LINES, PIECE_CLAIMS, PIECE_KINDS
from playledger.streaming.boards import LiveClaimChecks
from playledger.streaming.ingest import EventIngest
from tests.support.compare import collect_records
from tests.support.event_log import collect_shuffle_metrics
from tests.support.files import write_rows

MONDAY = datetime(2025, 3, 3)


@pytest.mark.parametrize(
    ("names", "seconds"),
    [("acb", (0, 1, 2)), ("abc", (0, 0, 0))],
    ids=["by time", "by name"],
)
def test_weekly_load_reads_only_its_own_files(spark, tmp_path, names, seconds):
    for name, second, days in zip(names, seconds, [(0, 6), (6, 7), (21, 22)]):
        rows = [
            {"line_id": day, "received_at": MONDAY + timedelta(day)} for day in days
        ]
        os.utime(
            write_rows(tmp_path / f"{name}.parquet", CONSOLE_LINES, rows),
            (0, 1e9 + second),
        )
    loads = split_by_week(CONSOLE_LINES.read(spark, str(tmp_path)))
    assert list(loads) == [date(2025, 3, 3), date(2025, 3, 10), date(2025, 3, 24)]

    # Corrupt the last file so that any attempt to read it fails.
    (tmp_path / f"{names[-1]}.parquet").write_bytes(b"not a table")
    first, second, _ = loads.values()
    assert sorted(row["line_id"] for row in collect_records(first)) == [0, 6, 6]
    assert [row["line_id"] for row in collect_records(second)] == [7]


def make_log(spark, start, end):
    """Build rows one second apart that serve as both game events and dummy password attempts."""
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id AS event_id",
        "id AS attempt_id",
        "id AS prompt_id",
        "if(id % 3 = 0, 1, id % 50) AS player_id",
        "TIMESTAMP_NTZ '2025-03-03' + id * INTERVAL 1 SECOND AS ts",
        "ts AS received_at",
        "if(id % 7 = 0, 'restart', 'lock') AS event_type",
        "1 AS dt_ms",
        "'I' AS kind",
        "1 AS cleared",
        "'1' AS app_version",
        "'Spark#42' AS candidate",
    )


@pytest.mark.parametrize("job", ["scores", "passwords", "ingest"])
def test_load_shuffle_size_does_not_grow_with_history(spark, odd_dir, tmp_path, job):
    def count_shuffled_rows(n_stored):
        store = Store(spark, str(tmp_path / str(n_stored)))
        loader = EventIngest(spark, PIECE_KINDS.path(odd_dir), store.root)
        apply_load = {
            "scores": incremental.apply_load,
            "passwords": current.apply_load,
            "ingest": lambda _store, _week, df: loader.load(df),
        }[job]
        apply_load(store, date(2025, 3, 3), make_log(spark, 40_000 - n_stored, 40_000))
        load_df = make_log(spark, 39_990, 40_100)
        log_path = tmp_path / f"log-{n_stored}"
        tasks = collect_shuffle_metrics(
            spark, log_path, lambda: apply_load(store, date(2025, 3, 10), load_df)
        )
        return sum(task.rows_written for task in tasks)

    assert 0 < count_shuffled_rows(40_000) <= 1.1 * count_shuffled_rows(4_000)


def test_late_reset_updates_checkpoints_of_games_with_unchanged_scores(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    events_df = make_log(spark, 0, 100)
    # Player 1 restarts when the event ID is a multiple of 21 and clears a row at other multiples of 3.
    for week, ids in enumerate(["21, 42, 63", "0", "45"]):
        load_week = MONDAY.date() + timedelta(weeks=week)
        incremental.apply_load(
            store, load_week, events_df.where(f"event_id IN ({ids})")
        )

    changes_df = (
        incremental.read_change_log(store)
        .where("load_week > '2025-03-03'")
        .sort("load_week")
    )
    assert changes_df.select("game_no", "change_type", "points").collect() == [
        (4, "insert", 0),
        (3, "update", 100),
    ]


def test_failed_side_job_prevents_publishing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), store.publish(), side_jobs(spark) as submit:
        submit(divmod, 1, 0)
    assert store.n_versions() == 0


def test_claim_batch_avoids_full_scan_of_stored_boards(spark, tmp_path):
    n_boards = 300_000
    cells_path = str(tmp_path / "cells")
    input_dir = tmp_path / "inbox"
    cell_exprs = "id AS board_id", "19 AS pos", "4 AS lane", "'I' AS kind"
    spark.range(n_boards).selectExpr(*cell_exprs).write.parquet(cells_path)
    input_dir.mkdir()

    def process_claim(lane):
        claim = {
            "claim_id": lane,
            "board_id": 7,
            "shape": [[1]],
            "pos": 19,
            "lane": lane,
        }
        write_rows(input_dir / f"{lane}.parquet", PIECE_CLAIMS, [claim])
        return LiveClaimChecks(spark, cells_path, str(tmp_path / "out")).catch_up(
            str(input_dir)
        )

    job = process_claim(lane=3)
    tasks = collect_shuffle_metrics(
        spark, tmp_path / "log", lambda: process_claim(lane=4)
    )
    assert sorted(job.results().collect()) == [(3, 0, "accepted"), (4, -1, "shifted")]
    assert 0 < sum(task.rows_scanned for task in tasks) < n_boards / 5
