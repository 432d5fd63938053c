"""Live jobs give their batch results however the input is delivered, stopped and resumed."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from playledger import settings
from playledger.sources.tables import (
    BOARD_CELLS,
    CELL_WRITES,
    CONSOLE_LINES,
    GAME_EVENTS,
    PASSWORD_ATTEMPTS,
    PIECE_CLAIMS,
    PIECE_KINDS,
)
from playledger.streaming import (
    allocation,
    boards,
    console,
    games,
    ingest,
    invalidations,
    loyalty,
    outages,
    passwords,
    sql,
)
from playledger.streaming.event_time import EventTimeJob
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_records, query_duckdb
from tests.support.event_log import collect_shuffle_metrics
from tests.support.files import write_backlog, write_rows
from tests.support.sessions import (
    CONF_BY_DATASET,
    ONE_FILE_PER_BATCH_CONF,
    run_cases_concurrently,
)

# Each job's query and the SQL for its result, if SQL can state it.
JOBS = {
    ingest.EventIngest: (ingest.ingest_summary, sql.INGEST_SUMMARY),
    console.LiveTakeUntil: (
        console.live_lines_until_sentinel,
        sql.LIVE_LINES_UNTIL_SENTINEL,
    ),
    console.LiveEcho: (console.live_transcript, sql.LIVE_TRANSCRIPT),
    passwords.LiveValidation: (passwords.live_verdicts, sql.LIVE_VERDICTS),
    passwords.LivePasswordSetup: (passwords.live_tries, sql.LIVE_TRIES),
    passwords.LiveRejectionRates: (
        passwords.live_rejection_rates,
        sql.LIVE_REJECTION_RATES,
    ),
    games.LiveScores: (games.live_scores, sql.LIVE_SCORES),
    games.LiveGravity: (games.live_gravity_ticks, None),
    games.LiveIdleTimeouts: (games.live_idle_timeouts, sql.LIVE_IDLE_TIMEOUTS),
    boards.LiveCells: (boards.live_cells, sql.LIVE_CELLS),
    boards.LiveClaimChecks: (boards.live_claim_answers, sql.LIVE_CLAIM_ANSWERS),
    invalidations.LiveInvalidations: (
        invalidations.live_invalidations,
        sql.LIVE_INVALIDATIONS,
    ),
    allocation.LiveAllocation: (allocation.live_allocations, None),
    loyalty.LiveLoyalty: (loyalty.live_visits, sql.LIVE_VISITS),
    outages.LiveOutages: (outages.live_outages, sql.LIVE_OUTAGES),
}
BRUTE_FORCE_REFERENCES = {
    games.LiveScores: brute_force.live_scores,
    games.LiveGravity: brute_force.live_gravity_ticks,
    invalidations.LiveInvalidations: brute_force.live_invalidations,
    allocation.LiveAllocation: brute_force.live_allocations,
}
EVENT_TIME_JOBS = [job_type for job_type in JOBS if issubclass(job_type, EventTimeJob)]
LOOKUP_TABLES = {
    ingest.EventIngest: [PIECE_KINDS],
    boards.LiveCells: [BOARD_CELLS],
    boards.LiveClaimChecks: [BOARD_CELLS],
    allocation.LiveAllocation: [BOARD_CELLS],
}

# Each cut puts the watermark, an hour behind, in the middle of a burst of made-up rows.
BATCH_CUTOFFS = [datetime(2025, 3, 9, 3, 16, 33), datetime(2025, 3, 10, 1, 0, 33)]

NOON = datetime(2025, 3, 3, 12)


def get_expected_rows(job_type, data_dir):
    _, statement = JOBS[job_type]
    return (
        query_duckdb(data_dir, statement)
        if statement
        else BRUTE_FORCE_REFERENCES[job_type](data_dir)
    )


def get_lookup_paths(job_type, data_dir):
    return [table.path(data_dir) for table in LOOKUP_TABLES.get(job_type, [])]


def arrival(row):
    return row.get("received_at") or row["ts"] or NOON


def make_console_line(line_id, ts, received_at=None, session_id=7):
    times = {"ts": ts, "received_at": received_at or ts}
    return {"line_id": line_id, "session_id": session_id, "line_text": "hi", **times}


def remove_last_commit(job):
    """Leave the checkpoint as if the job had died between writing and recording a micro-batch."""
    commits = Path(job.path("_checkpoint")) / "commits"
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job_type", [games.LiveScores, invalidations.LiveInvalidations]
)
def test_the_sql_agrees_with_a_plain_loop(odd_dir, job_type):
    assert_rows_equal(
        get_expected_rows(job_type, odd_dir), BRUTE_FORCE_REFERENCES[job_type](odd_dir)
    )


@pytest.fixture(scope="module")
def replays(request, spark, folders):
    def replay(session, job_type):
        query, _ = JOBS[job_type]
        return query(session, folders["sample"])

    yield from run_cases_concurrently(request, spark, replay)


@pytest.mark.parametrize("job_type", JOBS)
def test_replay_of_the_sample_tables(request, replays, folders, job_type):
    assert_rows_equal(
        replays[request.node].result(), get_expected_rows(job_type, folders["sample"])
    )


@pytest.fixture(scope="module")
def interrupted_jobs(request, spark, odd_rows, odd_dir, tmp_path_factory):
    """Jobs that got the made-up logs in three deliveries and were restarted for each."""
    root = tmp_path_factory.mktemp("interrupted")

    def run(session, job_type):
        folder = root / job_type.__name__
        lookups = get_lookup_paths(job_type, odd_dir)
        inboxes = [str(folder / table.name) for table in job_type.inputs]

        def restarted_after_delivery(number):
            start, end = [datetime.min, *BATCH_CUTOFFS, datetime.max][
                number : number + 2
            ]
            for table in job_type.inputs:
                rows = [row for row in odd_rows[table] if start < arrival(row) <= end]
                write_rows(folder / table.name / f"{number}.parquet", table, rows)
            return job_type(session, *lookups, str(folder / "output"))

        with settings.overridden(session, CONF_BY_DATASET["odd"]):
            restarted_after_delivery(0).catch_up(*inboxes)
            remove_last_commit(restarted_after_delivery(1).catch_up(*inboxes))
            job = restarted_after_delivery(2)
            return (job.finish if isinstance(job, EventTimeJob) else job.catch_up)(
                *inboxes
            )

    yield from run_cases_concurrently(request, spark, run)


@pytest.mark.parametrize("job_type", JOBS)
def test_deliveries_restarts_and_a_repeated_batch(
    request, interrupted_jobs, odd_dir, job_type
):
    job = interrupted_jobs[request.node].result()
    assert_rows_equal(job.results(), get_expected_rows(job_type, odd_dir))
    if isinstance(job, EventTimeJob) and len(job.inputs) == 1:
        [identifier, *_], [key] = job.inputs[0].schema.split(), job.keys or ["ts"]
        columns = list(dict.fromkeys([key, "ts", identifier, job.arrival]))
        aside = f"""
            SELECT DISTINCT {", ".join(columns)},
                   CASE WHEN {key} IS NULL OR ts IS NULL THEN 'incomplete'
                        WHEN {job.arrival} > ts + INTERVAL 1 HOUR THEN 'late' END AS reason
            FROM {job.inputs[0].name} WHERE reason IS NOT NULL"""
        found = job.late_rows().select(*columns, "reason").distinct()
        assert_rows_equal(found, query_duckdb(odd_dir, aside))


@pytest.fixture(scope="module")
def stopped_backfills(request, spark, odd_rows, odd_dir, tmp_path_factory):
    """Backfills stopped after writing their second micro-batch, and again before their third."""
    root = tmp_path_factory.mktemp("backfills")

    def run(session, job_type):
        class Stopping(job_type):
            def publish(self, batch, batch_id):
                if self.stop != ("before", batch_id):
                    super().publish(batch, batch_id)
                if self.stop[1] == batch_id:
                    raise InterruptedError("stopped by the test")

        folder = root / job_type.__name__
        places = *get_lookup_paths(job_type, odd_dir), str(folder / "output")
        logs = [
            write_backlog(
                folder / table.name, table, sorted(odd_rows[table], key=arrival), 3
            )
            for table in job_type.inputs
        ]
        with settings.overridden(session, ONE_FILE_PER_BATCH_CONF):
            for stop in (("after", 1), ("before", 2)):
                Stopping.stop = stop
                with pytest.raises(Exception, match="stopped by the test"):
                    Stopping(session, *places).backfill(*logs)
            return job_type(session, *places).backfill(*logs).backfill(*logs)

    yield from run_cases_concurrently(request, spark, run)


@pytest.mark.parametrize("job_type", EVENT_TIME_JOBS)
def test_a_backfill_of_several_batches_resumes(
    request, stopped_backfills, odd_dir, job_type
):
    job = stopped_backfills[request.node].result()
    assert len(job.store.versions()) > 2
    assert_rows_equal(job.results(), get_expected_rows(job_type, odd_dir))


def test_a_backlog_in_any_order_is_read_in_bounded_batches(
    spark, odd_rows, odd_dir, tmp_path
):
    newest_first = sorted(odd_rows[CONSOLE_LINES], key=arrival, reverse=True)
    inbox = write_backlog(tmp_path / "in", CONSOLE_LINES, newest_first, 3)
    with settings.overridden(spark, ONE_FILE_PER_BATCH_CONF):
        job = console.LiveEcho(spark, str(tmp_path / "out")).finish(inbox)
    assert job.store.n_versions() > 3
    assert_rows_equal(job.results(), get_expected_rows(console.LiveEcho, odd_dir))


@pytest.fixture(scope="module")
def uneven_jobs(request, spark, odd_rows, odd_dir, tmp_path_factory):
    """Running jobs that read all of one stream while the others were still days behind."""
    root = tmp_path_factory.mktemp("uneven")

    def run(session, job_type, ahead):
        folder = root / f"{job_type.__name__}-{ahead}"
        logs = [
            write_backlog(
                folder / table.name,
                table,
                sorted(odd_rows[table], key=arrival),
                n_files=1 if number == ahead else 4,
            )
            for number, table in enumerate(job_type.inputs)
        ]
        job = job_type(
            session, *get_lookup_paths(job_type, odd_dir), str(folder / "output")
        )
        with settings.overridden(session, ONE_FILE_PER_BATCH_CONF):
            running = job.start(*logs)
            running.processAllAvailable()
            running.stop()
        return job.results().count(), job.finish(*logs)

    yield from run_cases_concurrently(request, spark, run)


@pytest.mark.parametrize("ahead", [0, 1])
@pytest.mark.parametrize("job_type", [j for j in EVENT_TIME_JOBS if len(j.inputs) > 1])
def test_either_stream_may_run_ahead(request, uneven_jobs, odd_dir, job_type, ahead):
    n_while_running, job = uneven_jobs[request.node].result()
    assert n_while_running > 0
    assert_rows_equal(job.results(), get_expected_rows(job_type, odd_dir))
    assert job.late_rows().where("reason != 'late'").isEmpty()


def test_a_file_that_looks_nine_days_old_is_still_read(spark, tmp_path):
    job = passwords.LiveValidation(spark, str(tmp_path / "out"))
    inbox = tmp_path / "in"
    for number, days_old in enumerate([0, 9]):
        path = write_rows(
            inbox / f"{number}.parquet", PASSWORD_ATTEMPTS, [{"attempt_id": number}]
        )
        os.utime(path, (0, os.path.getmtime(path) - days_old * 86_400))
        job.catch_up(str(inbox))
    assert sorted(row["attempt_id"] for row in collect_records(job.results())) == [0, 1]


def test_every_row_counts_or_is_set_aside(spark, tmp_path):
    job = console.LiveEcho(spark, str(tmp_path / "out"))
    inbox = tmp_path / "in"
    unset_clocks = [
        make_console_line(1, datetime(1969, 12, 31)),
        make_console_line(2, datetime(1970, 1, 1)),
    ]
    write_rows(
        inbox / "0.parquet", CONSOLE_LINES, [*unset_clocks, make_console_line(3, NOON)]
    )
    running = job.start(str(inbox))
    running.processAllAvailable()
    assert job.results().count() == 2
    yesterday = NOON - timedelta(days=1)
    behind = [
        make_console_line(4, yesterday),
        make_console_line(5, yesterday, NOON),
        make_console_line(6, NOON, session_id=None),
    ]
    staged_file = write_rows(
        tmp_path / "1.parquet", CONSOLE_LINES, [*behind, make_console_line(7, NOON)]
    )
    os.link(staged_file, inbox / "1.parquet")
    running.processAllAvailable()
    running.stop()

    assert sorted(
        row.line_id for row in job.finish(str(inbox)).results().collect()
    ) == [1, 2, 3, 7]
    aside = dict(job.late_rows().select("line_id", "reason").collect())
    assert aside == {4: "out_of_order", 5: "late", 6: "incomplete"}


def test_a_gap_of_exactly_800_ms_joins_across_slices_and_batches(spark, tmp_path):
    def event(number, extra=timedelta()):
        ts = NOON + number * timedelta(milliseconds=800) + extra
        return {"event_id": number, "player_id": 1, "ts": ts, "received_at": ts}

    events = [*map(event, range(300)), event(300, timedelta(microseconds=1))]
    job = games.LiveIdleTimeouts(spark, str(tmp_path / "out"), delay=timedelta())
    with settings.overridden(spark, ONE_FILE_PER_BATCH_CONF):
        job.finish(write_backlog(tmp_path / "in", GAME_EVENTS, events, 4))
    assert sorted(job.results().collect()) == [
        (1, NOON + timedelta(seconds=240), 300),
        (1, NOON + timedelta(seconds=240.8, microseconds=1), 1),
    ]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Logs of 30,000 rows, of which a third belong to one player, session or cell."""
    folder = tmp_path_factory.mktemp("skewed")
    rows = spark.range(30_000).selectExpr(
        *(
            f"id AS {name}_id"
            for name in ("event", "line", "claim", "write", "attempt")
        ),
        *(
            f"if(id % 3 = 0, -1, id % 500) AS {name}_id"
            for name in ("player", "session", "board")
        ),
        "player_id AS prompt_id",
        "TIMESTAMP_NTZ '2025-03-03' + id * INTERVAL 1 SECOND AS ts",
        "ts AS received_at",
        "'lock' AS event_type",
        "int(id % 10 = 0) AS cleared",
        "if(id = 29997, '!quit', 'hi') AS line_text",
        *("array(array(1)) AS shape", "1 AS pos", "1 AS lane", "'I' AS kind"),
    )
    for table in (
        GAME_EVENTS,
        CONSOLE_LINES,
        PIECE_CLAIMS,
        CELL_WRITES,
        PASSWORD_ATTEMPTS,
    ):
        rows.write.parquet(table.path(folder))
    return str(folder)


@pytest.mark.parametrize(
    ("query", "n_results", "most_rows"),
    [
        (games.live_idle_timeouts, 30_000, 5_000),
        (games.live_scores, 30_000, 7_500),
        (console.live_lines_until_sentinel, 30_000, 5_000),
        (passwords.live_tries, 30_000, 7_500),
        (invalidations.live_invalidations, 30_000, 12_000),
        (outages.live_outages, 12, 1_000),
    ],
)
def test_no_task_gets_all_rows_of_a_key_with_a_third_of_them(
    spark, skewed_dir, tmp_path, query, n_results, most_rows
):
    def replay():
        assert query(spark, skewed_dir).count() == n_results

    layout = {settings.SLICE_ROWS: 500, "spark.sql.shuffle.partitions": 16}
    with settings.overridden(spark, layout):
        tasks = collect_shuffle_metrics(spark, tmp_path / "log", replay)
    assert 0 < max(task.rows_read for task in tasks) < most_rows


def test_a_key_that_cannot_be_split_is_read_a_task_full_at_a_time(
    spark, skewed_dir, tmp_path
):
    events = (
        GAME_EVENTS.load(spark, skewed_dir).drop("dt_ms").selectExpr("*", "70 AS dt_ms")
    )
    inbox = Path(GAME_EVENTS.path(tmp_path))
    write_backlog(
        inbox, GAME_EVENTS, events.sort("ts").toArrow().to_pylist(), n_files=6
    )
    n_bytes = sum(path.stat().st_size for path in inbox.iterdir())
    job = games.LiveGravity(spark, str(tmp_path / "output"))

    sizes = {settings.TRIGGER_BYTES: n_bytes, settings.TASK_BYTES: n_bytes // 8}
    with settings.overridden(spark, sizes):
        tasks = collect_shuffle_metrics(
            spark, tmp_path / "log", lambda: job.backfill(str(inbox))
        )

    assert job.batch_bytes == pytest.approx(3 * n_bytes / 8, rel=0.01)
    assert 0 < max(task.rows_read for task in tasks) < 5_000
    assert_rows_equal(job.results(), brute_force.live_gravity_ticks(str(tmp_path)))


def test_a_batch_cut_off_before_publishing_is_redone(
    spark, odd_dir, tmp_path, stopped_before_publishing
):
    job = passwords.LivePasswordSetup(spark, str(tmp_path))
    log = PASSWORD_ATTEMPTS.path(odd_dir)
    with stopped_before_publishing():
        job.finish(log)
    assert job.results().isEmpty()
    assert_rows_equal(
        job.finish(log).results(),
        get_expected_rows(passwords.LivePasswordSetup, odd_dir),
    )


def test_lines_wait_for_stragglers_and_sessions_stay_closed(spark, tmp_path):
    def passed_after(line_id, session_id, text, minute, received_minute):
        line = {
            "line_id": line_id,
            "session_id": session_id,
            "line_text": text,
            "ts": NOON + timedelta(minutes=minute),
            "received_at": NOON + timedelta(minutes=received_minute),
        }
        write_rows(tmp_path / "inbox" / f"{line_id}.parquet", CONSOLE_LINES, [line])
        job = console.LiveTakeUntil(spark, str(tmp_path / "output"))
        job.catch_up(str(tmp_path / "inbox"))
        return sorted(row["line_id"] for row in collect_records(job.results()))

    assert (
        passed_after(1, 7, "typed after quitting", minute=10, received_minute=10) == []
    )
    assert passed_after(2, 7, "!quit", minute=5, received_minute=65) == []
    assert passed_after(
        3, 7, "a week later", minute=10_000, received_minute=10_000
    ) == [2]
    assert passed_after(
        4, 8, "another session", minute=20_000, received_minute=20_000
    ) == [2]


@pytest.mark.parametrize("max_broadcast_ids", [0, 600, 10**6])
def test_ingest_completes_a_half_written_batch_and_reads_by_day(
    spark, odd_dir, tmp_path, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(ingest, "MAX_BROADCAST_IDS", max_broadcast_ids)
    job = ingest.EventIngest(spark, PIECE_KINDS.path(odd_dir), str(tmp_path))
    events = GAME_EVENTS.load(spark, odd_dir)
    job.load(events.where("player_id = 1"))
    job.load(events)
    assert_rows_equal(job.results(), get_expected_rows(ingest.EventIngest, odd_dir))

    day = date(2025, 3, 10)
    stored = job.table(ingest.CLEAN, [day]).select("status", "event_day").distinct()
    assert_rows_equal(stored, [{"status": "ok", "event_day": day}])
    assert job.table(ingest.QUARANTINE).where("status = 'ok'").isEmpty()
