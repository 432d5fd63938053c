"""Rows per task stay bounded even when the session has few shuffle partitions."""

from datetime import datetime

import pytest

from playledger import settings
from playledger.games.events import player_timeline
from playledger.games.inputs import event_transitions, frequent_input_sequences
from playledger.games.scoring import game_scores
from playledger.games.views import counted_events, game_numbers
from playledger.models.anomalies import game_signals, unusual_games
from playledger.models.next_event import next_event_predictions
from playledger.plans.skew import repartition_by_row_count
from playledger.sources.tables import GAME_EVENTS, LINEITEM, PIECE_KINDS
from playledger.stock import stock_balance
from playledger.streaming.ingest import ingest_summary
from tests.support.compare import assert_rows_equal, collect_records
from tests.support.event_log import collect_shuffle_metrics
from tests.support.files import write_tables

N_ROWS, TASK_ROWS = 24_000, 2_000

# Scale down the AQE partition coalescing target to match the small test tables.
SMALL_TASK_CONF = {
    settings.TASK_ROWS: TASK_ROWS,
    settings.SLICE_ROWS: TASK_ROWS // 4,
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """Write skewed synthetic tables in which one player or product has half of the rows."""
    data_dir = tmp_path_factory.mktemp("sized")
    df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        *(f"id AS {name}" for name in ("event_id", "l_orderkey")),
        *(
            f"if(id % 2 = 0, -1, id % 800) AS {name}"
            for name in ("player_id", "l_partkey")
        ),
        "TIMESTAMP_NTZ '2025-03-03' + id * INTERVAL 1 SECOND AS ts",
        *(f"ts AS {name}" for name in ("received_at", "l_shipdate")),
        "if(id % 7 = 0, 'left', 'lock') AS event_type",
        *("'I' AS kind", "int(id % 3) AS cleared", "int(id % 900) AS dt_ms"),
        *(
            "double(id % 47 + 1) AS l_quantity",
            "if(id % 3 = 0, 'R', 'N') AS l_returnflag",
        ),
    )
    for table in (GAME_EVENTS, LINEITEM):
        df.write.parquet(table.path(data_dir))
    return write_tables(data_dir, {PIECE_KINDS: [{"kind": "I"}]})


@pytest.mark.parametrize(
    "query",
    [
        game_scores,
        next_event_predictions,
        event_transitions,
        unusual_games,
        counted_events,
        game_numbers,
        frequent_input_sequences,
        stock_balance,
        ingest_summary,
    ],
)
def test_task_size_is_bounded_without_changing_results(
    spark, tables_dir, tmp_path, query
):
    records = []
    with settings.overridden(spark, SMALL_TASK_CONF):
        tasks = collect_shuffle_metrics(
            spark,
            tmp_path / "log",
            lambda: records.extend(collect_records(query(spark, tables_dir))),
        )
    assert 0 < max(task.rows_read for task in tasks) < 2 * TASK_ROWS
    assert_rows_equal(query(spark, tables_dir), records)


@pytest.mark.parametrize(
    "query",
    [
        next_event_predictions,
        event_transitions,
        unusual_games,
        counted_events,
        game_numbers,
        stock_balance,
    ],
)
def test_aqe_does_not_coalesce_partitions_into_large_tasks(
    spark, tables_dir, tmp_path, query
):
    conf = SMALL_TASK_CONF | {
        "spark.sql.shuffle.partitions": 2 * N_ROWS // TASK_ROWS,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    }
    with settings.overridden(spark, conf):
        tasks = collect_shuffle_metrics(
            spark, tmp_path / "log", lambda: collect_records(query(spark, tables_dir))
        )
    assert 0 < max(task.rows_read for task in tasks) < 2 * TASK_ROWS


def test_scan_does_not_buffer_split_for_high_fanout_shuffle(
    spark, tables_dir, tmp_path
):
    events_df = GAME_EVENTS.load(spark, tables_dir).select("event_id")
    with settings.overridden(spark, {settings.TASK_ROWS: N_ROWS // 800}):
        repartitioned_df = repartition_by_row_count(events_df, ["event_id"], N_ROWS)
    tasks = collect_shuffle_metrics(spark, tmp_path / "log", repartitioned_df.collect)
    assert {task.peak_bytes for task in tasks if task.rows_scanned} == {0}
    assert 0 < max(task.rows_read for task in tasks) < 8 * N_ROWS // 800


def test_partition_count_scales_up_for_very_large_inputs(spark):
    repartitioned_df = repartition_by_row_count(
        spark.range(1), ["id"], 2_000 * settings.task_rows(spark)
    )
    assert repartitioned_df.rdd.getNumPartitions() == 2_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_game_signals_sorts_events_once(spark, tables_dir):
    assert (
        get_executed_plan(game_signals(GAME_EVENTS.load(spark, tables_dir))).count(
            "- Sort ["
        )
        == 1
    )


@pytest.mark.parametrize("slice_rows", [2, 100])
def test_clock_drift_excludes_time_between_games(spark, slice_rows):
    event_types = [
        "left",
        "lock",
        "start",
        None,
        "game_over",
        "left",
        "restart",
        "restart",
        "lock",
    ]
    seconds = [0, 1, 50, 51, 52, 60, 70, 80, 81]
    df = spark.createDataFrame(
        list(zip(event_types, seconds)), "event_type string, event_id long"
    )
    events_df = df.selectExpr(
        *("*", "1L AS player_id", "1000 AS dt_ms", "0 AS cleared"),
        "TIMESTAMP_NTZ '2025-03-03' + event_id * INTERVAL 1 SECOND AS ts",
    )
    with settings.overridden(spark, {settings.SLICE_ROWS: slice_rows}):
        drift_by_game = dict(
            game_signals(events_df).select("game_no", "clock_drift").collect()
        )
    assert drift_by_game == {0: 0.0, 1: 0.0, 2: None, 3: 0.0}


def test_hot_key_is_deduplicated_without_hash_aggregate(spark, tables_dir):
    events_df = GAME_EVENTS.load(spark, tables_dir)
    with settings.overridden(spark, {settings.SLICE_ROWS: TASK_ROWS}):
        hot_key_df = player_timeline(events_df.union(events_df), "event_type").heavy
    assert "- HashAggregate(" not in get_executed_plan(hot_key_df)
    assert sorted(row["event_id"] for row in collect_records(hot_key_df)) == list(
        range(0, N_ROWS, 2)
    )


def test_game_numbers_does_not_shuffle_event_type_strings(spark, tables_dir, tmp_path):
    # Synthetic invalid event types: 128-character strings that compress poorly.
    invalid_type_expr = "sha2(string(event_id), 512) AS event_type"
    events_df = GAME_EVENTS.load(spark, tables_dir).selectExpr(
        "event_id", "player_id", "ts", invalid_type_expr
    )
    events_df.write.parquet(GAME_EVENTS.path(tmp_path))
    tasks = collect_shuffle_metrics(
        spark, tmp_path / "log", lambda: collect_records(game_numbers(spark, tmp_path))
    )
    assert 0 < sum(task.bytes_written for task in tasks) < 48 * N_ROWS


def test_duplicate_stock_movements_are_counted_without_hash_aggregate(spark, tmp_path):
    shipment = {"l_partkey": 1, "l_orderkey": 1, "l_shipdate": datetime(2025, 3, 3)}
    returned_item = shipment | {
        "l_orderkey": 2,
        "l_quantity": 70.0,
        "l_returnflag": "R",
    }
    movements = 4 * [shipment | {"l_quantity": 30.0}] + 3 * [returned_item]
    balances_df = stock_balance(spark, write_tables(tmp_path, {LINEITEM: movements}))
    assert "HashAggregate" not in get_executed_plan(balances_df)
    assert balances_df.collect() == [(1, 150, 5, 2)]
