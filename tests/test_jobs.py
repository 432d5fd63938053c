"""Tests for batch job side outputs, failure recovery and reruns."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from playledger.boards import cells, rebuild, settle
from playledger.boards import sql as board_sql
from playledger.console import transcripts
from playledger.games import incremental
from playledger.passwords import current, exposure, prompts
from playledger.passwords import sql as password_sql
from playledger.sources import tables as t
from playledger.sources.store import Store
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_records, query_duckdb

MONDAY = date(2025, 3, 3)
NOON = datetime(2025, 3, 3, 12)


def week_start(week_offset):
    return MONDAY + timedelta(weeks=week_offset)


def test_echo_reads_directory_of_text_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    (input_dir / "nested").mkdir(parents=True)
    (input_dir / "a b.txt").write_bytes(
        "\ufeffhi\r\n\r가\t나\n!quit\nunseen\n".encode()
    )
    # Deliberately invalid UTF-8.
    (input_dir / "nested" / "broken.txt").write_bytes(b"fine\n\xff")

    version = transcripts.run_echo(
        spark, str(input_dir), str(tmp_path / "out"), text_folder=True
    )

    output_lines = [
        r["out_line"]
        for r in collect_records(transcripts.read_transcripts(version).sort("out_no"))
    ]
    assert output_lines[::2] == [
        f"출력된 문장: {line}" for line in ("\ufeffhi", "", "가\t나")
    ]
    assert output_lines[1::2] == ["-" * 30] * 3
    [unreadable] = collect_records(version.read("unreadable"))
    assert unreadable["file_id"].endswith("broken.txt")
    assert unreadable["reason"] == "invalid_utf8"


def test_line_export_writes_raw_bytes_and_quarantines_invalid_lines(
    spark, odd_rows, odd_dir, tmp_path
):
    version = transcripts.run_line_export(
        spark, t.CONSOLE_LINES.path(odd_dir), str(tmp_path)
    )
    texts = {row["line_id"]: row["line_text"] for row in odd_rows[t.CONSOLE_LINES]}
    invalid_ids = {
        i for i, text in texts.items() if text is None or {"\r", "\n"} & set(text)
    }

    content = b"".join(
        path.read_bytes() for path in (tmp_path / "lines").glob("part-*")
    )
    valid_lines = [
        text.encode() for line_id, text in texts.items() if line_id not in invalid_ids
    ]
    assert sorted(content.split(b"\n")) == sorted([*valid_lines, b""])
    assert {
        row["line_id"] for row in collect_records(version.read("set_aside"))
    } == invalid_ids


@pytest.mark.parametrize(
    "job",
    [
        prompts.run_password_setup,
        prompts.run_policy_split,
        current.run_password_merge,
        exposure.run_reuse_screen,
    ],
)
def test_outputs_contain_no_plaintext_passwords(
    spark, odd_rows, odd_dir, tmp_path, job
):
    job(spark, t.PASSWORD_ATTEMPTS.path(odd_dir), str(tmp_path))
    passwords = {row["candidate"] for row in odd_rows[t.PASSWORD_ATTEMPTS]} - {None, ""}
    rows = [
        row
        for path in tmp_path.rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]
    assert rows
    assert passwords.isdisjoint(value for row in rows for value in row.values())


def test_password_setup_quarantines_rejected_attempts(spark, odd_dir, tmp_path):
    version = prompts.run_password_setup(
        spark, t.PASSWORD_ATTEMPTS.path(odd_dir), str(tmp_path)
    )
    assert_rows_equal(
        version.read("rejected"), query_duckdb(odd_dir, password_sql.REJECTED_TRIES)
    )


def test_board_settle_writes_cells_and_quarantines_invalid_rows(
    spark, odd_rows, odd_dir, tmp_path
):
    inputs = (table.path(odd_dir) for table in (t.BOARDS, t.BOARD_CELLS, t.PIECE_KINDS))
    version = settle.run_board_settle(spark, *inputs, str(tmp_path))

    assert_rows_equal(
        version.read("cells"), query_duckdb(odd_dir, board_sql.SETTLED_CELLS)
    )
    unsettled_df = (
        version.read("scores").where("landing_pos IS NULL").select("board_id")
    )
    assert_rows_equal(
        version.read("unfit_boards").select("board_id"), collect_records(unsettled_df)
    )
    out_of_bounds = [
        c
        for c in odd_rows[t.BOARD_CELLS]
        if (c["pos"], c["lane"]) not in brute_force.GRID
    ]
    assert_rows_equal(version.read("outside_cells"), out_of_bounds)


def test_board_rebuild_quarantines_each_rejected_placement_once(
    spark, odd_dir, tmp_path
):
    version = rebuild.run_board_rebuild(
        spark, t.PIECE_LOCKS.path(odd_dir), str(tmp_path)
    )
    rejected = collect_records(version.read("refused"))
    expected_count = sum(
        board["n_refused"] for board in brute_force.rebuilt_boards(odd_dir)
    )
    assert len(rejected) == len({row["lock_id"] for row in rejected}) == expected_count
    assert {row["reason"] for row in rejected} == {"outside", "overlap"}


def test_cell_upsert_is_atomic_and_idempotent(
    spark, odd_dir, tmp_path, stopped_before_publishing
):
    writes_path = t.CELL_WRITES.path(odd_dir)
    store = Store(spark, str(tmp_path))
    first = cells.run_cell_upsert(
        spark, t.BOARD_CELLS.path(odd_dir), writes_path, store.root
    )
    with stopped_before_publishing():
        cells.run_cell_upsert(spark, first.path("cells"), writes_path, store.root)
    assert store.latest() == first

    second = cells.run_cell_upsert(spark, first.path("cells"), writes_path, store.root)
    assert store.latest() == second
    assert_rows_equal(second.read("cells"), collect_records(first.read("cells")))


def test_late_events_restate_and_renumber_games(
    spark, tmp_path, stopped_before_publishing
):
    store = Store(spark, str(tmp_path))

    def load_event(event_id, minute, event_type, cleared=None):
        event = {
            "event_id": event_id,
            "player_id": 1,
            "event_type": event_type,
            "cleared": cleared,
        }
        event["ts"] = NOON + timedelta(minutes=minute)
        load_df = spark.createDataFrame([event], t.GAME_EVENTS.schema)
        return incremental.apply_load(store, week_start(event_id), load_df)

    assert load_event(0, 10, "lock", cleared=4)
    with stopped_before_publishing():
        load_event(1, 5, "lock", cleared=12)
    assert load_event(1, 5, "lock", cleared=12)
    assert not load_event(1, 5, "lock", cleared=12)
    assert load_event(2, 0, "start")

    assert sorted(map(tuple, incremental.read_change_log(store).collect())) == [
        (week_start(0), 1, 0, "insert", 4, 800),
        (week_start(1), 1, 0, "update", 16, 1600),
        (week_start(2), 1, 0, "delete", None, None),
        (week_start(2), 1, 1, "insert", 16, 1600),
    ]
    assert incremental.read_scores(store).collect() == [(1, 1, 16, 1600)]


def test_late_arriving_attempt_supersedes_accepted_one(
    spark, tmp_path, stopped_before_publishing
):
    store = Store(spark, str(tmp_path))

    def load_and_read_current(attempt_id, player_id, minute):
        # Dummy password, used only for testing.
        attempt = {"attempt_id": attempt_id, "prompt_id": 1, "candidate": "Spark#42"}
        attempt |= {"player_id": player_id, "ts": NOON + timedelta(minutes=minute)}
        load_df = spark.createDataFrame([attempt], t.PASSWORD_ATTEMPTS.schema)
        current.apply_load(store, week_start(attempt_id), load_df)
        return (
            current.read_current(store)
            .select("player_id", "attempt_id", "n_changes")
            .collect()
        )

    assert load_and_read_current(0, player_id=7, minute=10) == [(7, 0, 1)]
    assert load_and_read_current(1, player_id=7, minute=20) == [(7, 0, 1)]
    with stopped_before_publishing():
        load_and_read_current(2, player_id=8, minute=5)
    assert load_and_read_current(0, player_id=7, minute=10) == [(7, 0, 1)]
    assert load_and_read_current(2, player_id=8, minute=5) == [(8, 2, 1)]
