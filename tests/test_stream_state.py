"""Streaming state and micro-batch sizes stay bounded as input grows, without changing results."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playledger import settings
from playledger.sources import tables
from playledger.sources.tables import GAME_EVENTS
from playledger.streaming import operators
from playledger.streaming.allocation import LiveAllocation
from playledger.streaming.console import LiveEcho, LiveTakeUntil
from playledger.streaming.games import LiveGravity, LiveIdleTimeouts, LiveScores
from playledger.streaming.job import CHECKPOINT
from playledger.streaming.ordered import in_order
from playledger.streaming.passwords import LivePasswordSetup
from tests.support.compare import assert_rows_equal
from tests.support.files import write_rows
from tests.test_streaming import get_expected_rows, get_lookup_paths

N_ROWS, N_KEYS = 3_000, 600


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings.overridden(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture(scope="module")
def logs_dir(spark, tmp_path_factory):
    """Write synthetic logs with many keys and some duplicates; each file spans the time range."""
    data_dir = tmp_path_factory.mktemp("logs")
    ids_df = spark.range(N_ROWS).union(spark.range(0, N_ROWS, 10))
    df = ids_df.selectExpr(
        *(
            f"id AS {name}_id"
            for name in ("event", "line", "claim", "write", "attempt")
        ),
        *(
            f"id % {N_KEYS} AS {name}_id"
            for name in ("player", "session", "board", "prompt")
        ),
        "TIMESTAMP_NTZ '2025-03-03' + id * INTERVAL 1 MINUTE AS ts",
        "ts + id % 70 * INTERVAL 1 MINUTE AS received_at",
        *("'lock' AS event_type", "int(id % 7) AS cleared", "500 AS dt_ms"),
        "if(id % 7 = 0, '!quit', 'hi') AS line_text",
        "if(id % 7 = 0, 'Madeup1!', 'short') AS candidate",
        *("array(array(1)) AS shape", "1 AS pos", "int(id % 7) AS lane", "'I' AS kind"),
    )
    log_tables = GAME_EVENTS, tables.CONSOLE_LINES, tables.PASSWORD_ATTEMPTS
    for table in (
        *log_tables,
        tables.PIECE_CLAIMS,
        tables.CELL_WRITES,
        tables.BOARD_CELLS,
    ):
        df.repartition(2).write.parquet(table.path(data_dir))
    return str(data_dir)


@pytest.mark.parametrize(
    "job_type",
    [
        LiveIdleTimeouts,
        LiveGravity,
        LivePasswordSetup,
        LiveAllocation,
        LiveEcho,
        LiveTakeUntil,
    ],
)
def test_state_size_stays_well_below_key_count(spark, logs_dir, tmp_path, job_type):
    job = job_type(spark, *get_lookup_paths(job_type, logs_dir), str(tmp_path))
    input_paths = [table.path(logs_dir) for table in job.inputs]
    query = job.start(*input_paths, availableNow=True)
    query.awaitTermination()
    state_sizes = [
        sum(op.numRowsTotal for op in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert 0 < max(state_sizes) < N_KEYS / 5
    assert_rows_equal(
        job.finish(*input_paths).results(), get_expected_rows(job_type, logs_dir)
    )


@pytest.mark.parametrize(
    "job_type",
    [
        LiveIdleTimeouts,
        LiveScores,
        LiveAllocation,
    ],
)
def test_unordered_backfill_emits_results_incrementally(
    spark, logs_dir, tmp_path, job_type
):
    job = job_type(spark, *get_lookup_paths(job_type, logs_dir), str(tmp_path))
    with settings.overridden(spark, {settings.TASK_ROWS: N_ROWS // 5}):
        job.backfill(*(table.path(logs_dir) for table in job.inputs))
    expected = list(get_expected_rows(job_type, logs_dir))
    assert_rows_equal(job.results(), expected)
    batch_counts_df = (
        job.results()
        .groupBy(F.substring_index(F.input_file_name(), "/part-", 1))
        .count()
    )
    assert max(n_rows for _, n_rows in batch_counts_df.collect()) < len(expected) * 0.7


def test_sorted_backfill_resumes_and_reports_late_arriving_rows(
    spark, logs_dir, tmp_path, mounted
):
    class InterruptedJob(LiveIdleTimeouts):
        def publish(self, batch, batch_id):
            super().publish(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

    input_dir = f"{mounted}/in box"
    output_dir = f"{mounted}/out"
    GAME_EVENTS.load(spark, logs_dir).write.parquet(input_dir)
    with settings.overridden(spark, {settings.TASK_ROWS: N_ROWS // 3}):
        with pytest.raises(Exception, match="stopped by the test"):
            InterruptedJob(spark, output_dir).backfill(input_dir)
        job = LiveIdleTimeouts(spark, output_dir).backfill(input_dir)
        assert job.backlog.exists()

        timestamps = dict.fromkeys(["ts", "received_at"], datetime(2025, 3, 4))
        late_event = {"event_id": -1, "player_id": 1, **timestamps}
        write_rows(Path(tmp_path, "in box", "later.parquet"), GAME_EVENTS, [late_event])
        job.catch_up(input_dir)
    assert_rows_equal(job.results(), get_expected_rows(LiveIdleTimeouts, logs_dir))
    out_of_order_df = job.late_rows().where("reason = 'out_of_order'")
    assert out_of_order_df.select("event_id").collect() == [(-1,)]


def test_sorted_backlog_does_not_store_passwords(spark, logs_dir, tmp_path):
    job = LivePasswordSetup(spark, str(tmp_path))
    with settings.overridden(spark, {settings.TASK_ROWS: N_ROWS // 3}):
        job.backfill(tables.PASSWORD_ATTEMPTS.path(logs_dir))
    assert "candidate" not in job.backlog.store.latest().read("input-0").columns
    assert_rows_equal(job.results(), get_expected_rows(LivePasswordSetup, logs_dir))


@pytest.mark.parametrize(
    ("job_type", "wanted"),
    [
        (LiveScores, {"event_id", "event_type"}),
        (LiveEcho, {"line_id", "line_text"}),
        (LiveTakeUntil, {"line_id", "line_text"}),
    ],
)
def test_only_required_columns_are_sent_to_python(
    spark, logs_dir, tmp_path, monkeypatch, job_type, wanted
):
    passthrough_columns = set()

    def in_order_spy(stream, keys, ties, rule, keep, *args, **kwargs):
        passthrough_columns.update(keep)
        return in_order(stream, keys, ties, rule, keep, *args, **kwargs)

    monkeypatch.setattr(operators, "in_order", in_order_spy)
    job = job_type(spark, str(tmp_path))
    job.backfill(*(table.path(logs_dir) for table in job.inputs))
    assert passthrough_columns == wanted
    assert_rows_equal(job.results(), get_expected_rows(job_type, logs_dir))


def test_take_until_avoids_per_session_python_calls(
    spark, logs_dir, tmp_path, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)

    def in_order_spy(stream, keys, ties, rule, *args, **kwargs):
        advance = rule.advance

        def advance_spy(*advance_args):
            call_count.add(1)
            return advance(*advance_args)

        return in_order(
            stream, keys, ties, replace(rule, advance=advance_spy), *args, **kwargs
        )

    monkeypatch.setattr(operators, "in_order", in_order_spy)
    job = LiveTakeUntil(spark, str(tmp_path)).backfill(
        tables.CONSOLE_LINES.path(logs_dir)
    )
    assert 0 < call_count.value < N_KEYS / 5
    assert_rows_equal(job.results(), get_expected_rows(LiveTakeUntil, logs_dir))


def test_backfill_caps_state_partitions_by_core_count(spark, logs_dir, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    with settings.overridden(spark, {"spark.sql.shuffle.partitions": 6 * n_cores}):
        job = LiveTakeUntil(spark, str(tmp_path)).backfill(
            tables.CONSOLE_LINES.path(logs_dir)
        )
        assert settings.shuffle_partitions(spark) == 6 * n_cores
    assert len(list(Path(job.path(CHECKPOINT)).glob("state/0/[0-9]*"))) == 4 * n_cores
    assert job.layout["state_groups"] == 32 * n_cores
    assert_rows_equal(job.results(), get_expected_rows(LiveTakeUntil, logs_dir))


@pytest.mark.parametrize(
    ("begin", "is_elastic"), [("catch_up", False), ("backfill", True)]
)
def test_job_that_may_scale_out_uses_all_shuffle_partitions(
    spark, logs_dir, tmp_path, monkeypatch, begin, is_elastic
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(settings, "is_elastic", lambda _: is_elastic)
    job = LiveTakeUntil(spark, str(tmp_path))
    with settings.overridden(spark, {"spark.sql.shuffle.partitions": 5}):
        getattr(job, begin)(tables.CONSOLE_LINES.path(logs_dir))
    assert len(list(Path(job.path(CHECKPOINT)).glob("state/0/[0-9]*"))) == 5
