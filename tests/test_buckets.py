"""Tests for tables that are hash-partitioned by key."""

import re
from pathlib import Path
from random import Random

import pytest

from playledger import settings
from playledger.sources.buckets import BucketedTable
from playledger.sources.scratch import materialize, workspace
from playledger.sources.store import Store
from tests.support.event_log import collect_shuffle_metrics

TABLE = BucketedTable("rows", "key bigint, value string, at int", ["key"])


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def upsert(store, rows, order=()):
    if isinstance(rows, list):
        rows = store.spark.createDataFrame(rows, TABLE.schema).coalesce(1)
    with store.publish() as version, workspace(store.spark) as materialize_fn:
        load = TABLE.stage(store, rows, materialize_fn)
        if order:
            TABLE.upsert(store, version, load, order)
        else:
            TABLE.replace(store, version, load, load.rows.where("at >= 0"))
    return Path(store.root, TABLE.name, f"load={version.name}")


def read_key_values(store):
    rows = TABLE.read(store).collect()
    assert len({row.key for row in rows}) == len(rows)
    return {row.key: row.value for row in rows}


def make_rows(spark, n_rows):
    return spark.range(n_rows).selectExpr("id AS key", "'old' AS value", "0 AS at")


def test_latest_load_wins_for_each_key(store):
    expected = {}
    for changes in [
        {},
        {1: "a", 2: "b", None: "c"},
        {1: None},
        {3: "d"},
        {},
        {None: "e", 2: "f"},
    ]:
        upsert(store, [(key, value, 0) for key, value in changes.items()])
        expected |= changes
        assert read_key_values(store) == expected


def test_ordered_upsert_handles_out_of_order_and_duplicate_writes(store):
    rng = Random(3)
    writes = [(rng.randrange(40), f"write {ts}", ts) for ts in range(150)]
    shuffled = rng.sample(writes, len(writes))
    for load in (shuffled[:50], shuffled[50:], shuffled[:50] * 2):
        upsert(store, load, order=["at"])
    assert read_key_values(store) == {key: value for key, value, _ in writes}


def test_load_reads_and_rewrites_only_affected_buckets(spark, store, tmp_path):
    with settings.overridden(spark, {settings.BUCKETS: 20}):
        upsert(store, make_rows(spark, 20_000))
    load_dirs = []
    tasks = collect_shuffle_metrics(
        spark,
        tmp_path / "log",
        lambda: load_dirs.append(upsert(store, [(7, "new", 1)])),
    )
    assert len(list(load_dirs[0].glob("bucket=*"))) == 1
    assert 0 < sum(task.rows_scanned for task in tasks) < 1_200
    assert sum(task.rows_written for task in tasks) < 10
    assert read_key_values(store) == dict.fromkeys(range(20_000), "old") | {7: "new"}


def test_staging_prunes_unaffected_partitions(spark, store, capsys):
    upsert(store, make_rows(spark, 100))
    TABLE.stage(store, make_rows(spark, 4), materialize).stored.explain("formatted")
    assert re.search(
        r"PartitionFilters: \[bucket#\d+ IN \([\d,]{,7}\)\]", capsys.readouterr().out
    )


def test_replace_deletes_staged_keys_without_replacement_rows(store):
    upsert(store, [(1, "a", 0), (2, "b", 0)])
    upsert(store, [(1, None, -1)])
    assert read_key_values(store) == {2: "b"}


def test_interrupted_load_leaves_table_unchanged(store, stopped_before_publishing):
    upsert(store, [(1, "a", 0)])
    with stopped_before_publishing():
        upsert(store, [(1, "b", 1), (2, "b", 1)])
    assert read_key_values(store) == {1: "a"}
    upsert(store, [(2, "c", 2)])
    assert read_key_values(store) == {1: "a", 2: "c"}


def test_bucket_rewrite_compacts_small_files(spark, store):
    with settings.overridden(spark, {settings.BUCKETS: 1}):
        for key in range(9):
            with store.publish() as version:
                TABLE.append(
                    store, version, spark.range(key, key + 1, 1, 1).toDF("key")
                )
    upsert(store, [(0, "new", 1)])
    assert len(TABLE.read(store).inputFiles()) == 1
    assert read_key_values(store) == dict.fromkeys(range(9)) | {0: "new"}
