"""Tests for streaming operators on a generic schema with a composite key and tz-aware event time."""

import shutil
import time
from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playledger import settings
from playledger.functions.tiers import ScoringScheme
from playledger.sources.tables import Table
from playledger.streaming import steps
from playledger.streaming.arrivals import summarize_row_counts, screen
from playledger.streaming.event_time import StreamJob
from playledger.streaming.operators import (
    stream_accrual,
    stream_idle_timeouts,
    stream_take_until,
    stream_tries,
)
from playledger.streaming.outages import StreamOutageMonitor
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.files import write_stream_file, write_backlog
from tests.support.sessions import ONE_FILE_PER_BATCH_CONF

READINGS = Table(
    "readings",
    "site string, meter int, at timestamp, signal string, amount bigint, seen timestamp",
)
KEYS, ORDER = ["site", "meter"], ["at"]
SCHEME = ScoringScheme({1: 5, 2: 20}, tier_size=2)

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)


def make_reading(
    minute, signal="on", amount=None, meter=1, site="a", delay=timedelta()
):
    timestamps = {"at": NOON + minute * MINUTE, "seen": NOON + minute * MINUTE + delay}
    return {
        "site": site,
        "meter": meter,
        "signal": signal,
        "amount": amount,
        **timestamps,
    }


def is_signal(name):
    return F.col("signal") == name


def build_accrual_stream(df, shards=None):
    accrual_args = F.col("amount"), SCHEME, is_signal("trip"), is_signal("clear")
    return stream_accrual(df, KEYS, ORDER, *accrual_args, shards)


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings.overridden(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def finished(spark, tmp_path):
    """Return a helper that runs a transform to completion over ordered rows in micro-batches."""

    def run(transform, rows, n_files=2):
        input_dir = write_backlog(tmp_path / "in", READINGS, rows, n_files)
        with settings.overridden(spark, ONE_FILE_PER_BATCH_CONF):
            streams = [READINGS.stream(spark, input_dir)]
        job = StreamJob(
            streams, transform, str(tmp_path / "out"), "at", KEYS, delay=timedelta()
        )
        return job.finish()

    return run


@pytest.fixture
def readings():
    signals = [
        (0, "on", 2),
        (1, "on", 2),
        (2, "trip", 1),
        (9, "on", 2),
        (10, "clear", 1),
    ]
    rows_with_nulls = [
        make_reading(0, None, meter=2),
        make_reading(0, amount=1, site=None),
    ]
    return [
        *rows_with_nulls,
        *(make_reading(*signal) for signal in sorted(signals * 2)),
    ]


@pytest.fixture
def plain_query(spark, tmp_path):
    """Return a helper that writes input rows and runs an availableNow query without a StreamJob."""

    def run(transform, rows, checkpoint="checkpoint"):
        write_stream_file(tmp_path / "in", READINGS, rows)
        results = []
        query = (
            transform(READINGS.stream(spark, str(tmp_path / "in")))
            .writeStream.foreachBatch(
                lambda batch_df, _: results.extend(collect_records(batch_df))
            )
            .trigger(availableNow=True)
            .start(checkpointLocation=str(tmp_path / checkpoint))
        )
        query.awaitTermination()
        return results, query.recentProgress

    return run


@pytest.mark.parametrize(
    ("inclusive", "passed"), [(False, ["on", "on"]), (True, ["on", "on", "trip"])]
)
def test_take_until_supports_generic_schema(finished, readings, inclusive, passed):
    job = finished(
        lambda df: stream_take_until(
            df, KEYS, ORDER, is_signal("trip"), inclusive, F.lit(3)
        ),
        readings,
    )
    assert [row.signal for row in job.results().sort("meter", "at").collect()] == [
        *passed,
        None,
    ]
    assert job.late_rows().select("site", "reason").collect() == [(None, "incomplete")]


@pytest.mark.parametrize("n_shards", [None, 4])
def test_accrual_supports_generic_schema(finished, readings, n_shards):
    job = finished(
        lambda df: build_accrual_stream(df, n_shards and F.lit(n_shards)), readings
    )
    totals = job.results().where("meter = 1").sort("at")
    assert totals.select("counted", "total_units", "points", "tier").collect() == [
        (True, 2, 20, 2),
        (True, 4, 60, 3),
        (True, 5, 75, 3),
        (False, 5, 75, 3),
        (True, 1, 5, 1),
    ]


def test_sharded_attempt_numbering_handles_reordering_duplicates_and_restart(
    plain_query,
):
    def number_attempts(stream):
        on_time_df = screen(stream, "at", KEYS, delay=MINUTE, arrival="seen").on_time
        return stream_tries(
            on_time_df, KEYS, ORDER, is_signal("ok"), shards=F.col("meter")
        )

    rng, rows, expected = Random(5), [], []
    for meter, first_ok in ((1, 90), (2, 0), (3, 150), (4, 999), (7, 201)):
        for index, second in enumerate(sorted(rng.sample(range(400), 250))):
            choices = ["on", None] if index < first_ok else ["on", "ok"]
            signal = "ok" if index == first_ok else rng.choice(choices)
            for delay in rng.sample(range(61), rng.choice([1, 2])):
                rows.append(
                    make_reading(
                        second / 60, signal, second, meter, delay=delay * SECOND
                    )
                )
            if index <= first_ok:
                expected.append((meter, second, index + 1))
    rows.sort(key=lambda row: row["seen"])

    first_output, _ = plain_query(number_attempts, rows[: len(rows) // 2])
    second_output, _ = plain_query(
        number_attempts, [*rows[len(rows) // 2 :], make_reading(60, site="b")]
    )

    assert first_output and second_output
    assert (
        sorted(
            (row["meter"], row["amount"], row["try_no"])
            for row in first_output + second_output
        )
        == expected
    )


def test_idle_timeouts_support_generic_schema(finished, readings):
    job = finished(lambda df: stream_idle_timeouts(df, KEYS, ORDER, MINUTE), readings)
    timeouts = [
        (row.meter, row.fired_at.minute, row.n_events)
        for row in job.results().collect()
    ]
    assert sorted(timeouts) == [(1, 3, 3), (1, 11, 2), (2, 1, 1)]


@pytest.mark.parametrize("slice_minutes", [1, 3, 10])
def test_idle_timeouts_are_independent_of_slice_length(finished, slice_minutes):
    rng = Random(slice_minutes)
    gap = 3 * MINUTE
    expected = []
    minutes_by_meter = {
        meter: sorted(rng.sample(range(200), 20 * meter)) for meter in range(1, 7)
    }
    for meter, times in minutes_by_meter.items():
        burst_ends = [
            n for n, (a, b) in enumerate(pairwise([*times, 999]), 1) if b - a > 3
        ]
        expected += [
            {
                "meter": meter,
                "fired_at": NOON + times[b - 1] * MINUTE + gap,
                "n_events": b - a,
            }
            for a, b in pairwise([0, *burst_ends])
        ]
    rows = [
        make_reading(minute, meter=meter)
        for meter, times in minutes_by_meter.items()
        for minute in times
    ]
    job = finished(
        lambda df: stream_idle_timeouts(df, KEYS, ORDER, gap, slice_minutes * MINUTE),
        sorted(rows, key=lambda row: row["at"]),
        n_files=5,
    )
    assert_rows_equal(job.results().drop("site"), expected)


def test_preserves_values_across_data_types(spark, finished):
    extra_columns = [
        "if(meter = 1, 9007199254740993, NULL) AS large",
        "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001' AS ancient",
        "double('NaN') AS odd_number",
        "X'00ff' AS raw",
        "1.250 AS exact",
        "array(named_struct('day', DATE '9999-12-31'), NULL) AS nested",
    ]
    rows = [make_reading(0), make_reading(0, 'quote " and \\ \x00 😀', meter=2)]
    job = finished(
        lambda df: stream_take_until(
            df.selectExpr("*", *extra_columns), KEYS, ORDER, F.lit(None)
        ),
        rows,
    )
    expected_df = spark.createDataFrame(rows, READINGS.schema).selectExpr(
        "*", *extra_columns
    )
    assert job.results().count() == 2 and job.results().exceptAll(expected_df).isEmpty()


def test_metrics_account_for_all_rows_and_closed_keys_stay_closed(plain_query):
    def take_until_trip(stream):
        arrivals = screen(stream, "at", KEYS, delay=5 * MINUTE, arrival="seen")
        return stream_take_until(arrivals.on_time, KEYS, ORDER, is_signal("trip"))

    rows = [
        make_reading(0),
        make_reading(0),
        make_reading(1, "trip"),
        make_reading(2),
        make_reading(3, site=None),
    ]
    first_output, first_progress = plain_query(
        take_until_trip,
        [*rows, make_reading(4, delay=6 * MINUTE), make_reading(30, meter=2)],
    )
    second_output, second_progress = plain_query(
        take_until_trip,
        [make_reading(9, meter=2), make_reading(40), make_reading(99, meter=3)],
    )

    assert sorted(
        (row["meter"], row["at"].minute) for row in first_output + second_output
    ) == [(1, 0), (2, 30)]
    counts = summarize_row_counts([*first_progress, *second_progress])
    rejected_counts = {
        "n_incomplete": 1,
        "n_late": 1,
        "n_out_of_order": 1,
        "n_copies": 1,
    }
    assert counts == {"n_read": 10, **rejected_counts, "n_passed": 2, "n_cut": 3}


def test_accrual_state_is_restored_from_checkpoint_alone(plain_query, tmp_path):
    def accrue_totals(stream):
        return build_accrual_stream(stream.withWatermark("at", "5 minutes"))

    plain_query(
        accrue_totals,
        [
            make_reading(0, amount=2),
            make_reading(1, amount=2),
            make_reading(20, amount=2),
        ],
    )
    shutil.copytree(tmp_path / "checkpoint", tmp_path / "copy")
    resumed_output, _ = plain_query(
        accrue_totals, [make_reading(19, amount=1), make_reading(60, meter=2)], "copy"
    )
    assert sorted((row["total_units"], row["points"]) for row in resumed_output) == [
        (5, 75),
        (7, 135),
    ]


def test_rejects_stream_without_watermark(spark, tmp_path):
    with pytest.raises(ValueError, match="watermark"):
        stream_idle_timeouts(READINGS.stream(spark, str(tmp_path)), KEYS, ORDER, MINUTE)


def test_timeout_fires_when_entire_stream_is_idle(spark, tmp_path):
    write_stream_file(tmp_path / "in", READINGS, [make_reading(0)])
    job = StreamJob(
        [READINGS.stream(spark, str(tmp_path / "in"))],
        lambda df: stream_idle_timeouts(df, KEYS, ORDER, SECOND, slice_length=SECOND),
        str(tmp_path / "out"),
        "at",
        delay=timedelta(),
        patience=SECOND,
    )
    running_job = job.start()
    try:
        wait_until(lambda: job.store.n_versions() and job.results().count() == 1)
        write_stream_file(tmp_path / "in", READINGS, [make_reading(60)])
        wait_until(lambda: job.results().count() == 2)
    finally:
        running_job.stop()
    fired_times = sorted(row["fired_at"] for row in collect_records(job.results()))
    assert fired_times == [NOON + SECOND, NOON + 60 * MINUTE + SECOND]


def test_outage_alarms_continue_without_input_and_across_restarts(spark, tmp_path):
    write_stream_file(tmp_path / "in", READINGS, [make_reading(0)])
    (tmp_path / "never").mkdir()

    def run_monitor_until(condition):
        streams = {
            name: READINGS.stream(spark, str(tmp_path / name))
            for name in ("in", "never")
        }
        job = StreamOutageMonitor(
            streams, KEYS, "at", str(tmp_path / "out"), SECOND, patience=SECOND
        )
        running_job = job.start()
        try:
            wait_until(
                lambda: job.store.n_versions()
                and job.results().where(condition).count()
            )
        finally:
            running_job.stop()
        return collect_records(job.results().sort("signal_at"))

    n_before_restart = len(run_monitor_until("n_alarms = 2"))
    run_monitor_until(f"n_alarms = {n_before_restart + 2}")
    write_stream_file(tmp_path / "in", READINGS, [make_reading(10)])
    signals = run_monitor_until("signal = 'recovery'")

    _, outage = next(groupby(signals, lambda signal: signal["silent_since"]))
    assert [(row["signal"], row["signal_at"], row["n_alarms"]) for row in outage] == [
        *(("alarm", NOON + n * SECOND, n) for n in range(1, 600)),
        ("recovery", NOON + 10 * MINUTE, 599),
    ]


_EVENT_STRATEGY = st.tuples(
    st.integers(0, 5), st.integers(0, 3), st.integers(0, 1), st.integers(0, 1)
)


@given(st.lists(st.lists(_EVENT_STRATEGY, max_size=6), min_size=1, max_size=5))
def test_stateful_steps_are_independent_of_batch_boundaries(batches):
    def run(micro_batches):
        state = (
            steps.INITIAL_TAKE_UNTIL_STATE
            | steps.INITIAL_ACCRUAL_STATE
            | steps.initial_burst_state("n")
        )
        now = 0
        outputs = []
        closed_bursts = []
        for micro_batch in [*micro_batches, [(9, 0, 0, 0)]]:
            gaps, units, stop, reset = np.array(micro_batch, np.int64).reshape(-1, 4).T
            times, now = now + gaps.cumsum(), now + gaps.sum()
            totals = steps.accrue(state, units, stop, reset, SCHEME)
            outputs += zip(
                steps.take_until_mask(state, stop, inclusive=True), *totals.values()
            )
            if micro_batch:
                closed_bursts += zip(
                    *steps.close_bursts(
                        state, times, now - 1, 2, {"n": units}, {}
                    ).values()
                )
        return outputs, closed_bursts

    events = [event for batch in batches for event in batch]
    assert run(batches) == run([events]) == run([[event] for event in events])


@given(
    st.lists(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 1)))), st.booleans()
)
def test_grouped_take_until_mask_matches_per_key_mask(batches, inclusive):
    per_key_states = [dict(steps.INITIAL_TAKE_UNTIL_STATE) for _ in range(4)]
    grouped_state = {"closed": np.zeros(4, np.int64)}
    for batch in batches:
        key_indices, stop = (
            np.array(sorted(batch, key=lambda row: row[0]), np.int64).reshape(-1, 2).T
        )
        grouped_mask = steps.grouped_take_until_mask(
            grouped_state, key_indices, stop, inclusive
        )
        for key, state in enumerate(per_key_states):
            key_mask = key_indices == key
            assert list(grouped_mask[key_mask]) == list(
                steps.take_until_mask(state, stop[key_mask], inclusive)
            )
            assert grouped_state["closed"][key] == state["closed"]


def test_drops_only_exact_duplicates_when_sort_keys_collide(finished):
    def deduplicate(df):
        decimal_expr = (
            "CAST(if(signal = 'exact', amount, 0) AS decimal(19, 0)) AS exact"
        )
        bigint_expr = "if(signal = 'exact', 0, amount) AS plain"
        tied_df = df.selectExpr("*", decimal_expr, bigint_expr, "double('NaN') AS odd")
        return stream_take_until(
            tied_df, KEYS, [*ORDER, "exact", "plain", "odd"], F.lit(False)
        )

    ties = {("exact", 2**60), ("exact", 2**60 + 1), ("on", None), ("on", -(2**63))}
    job = finished(deduplicate, [make_reading(0, *tie) for tie in [*ties, *ties]])
    actual = job.results().select("signal", "amount").collect()
    assert len(actual) == len(ties) and set(actual) == ties
