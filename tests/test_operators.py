"""Tests for lookups, label assignment, medians, graph operators and timestamp arithmetic."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from playledger import settings
from playledger.functions import clock
from playledger.operators.graph import connected_components
from playledger.operators.ranking import lower_median
from playledger.operators.records import (
    assign_uniform,
    format_records,
    lookup_default,
    upsert,
)


@pytest.mark.parametrize("max_broadcast_rows", [1, 100])
def test_lookup_is_broadcast_only_within_row_limit(spark, capsys, max_broadcast_rows):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "key int")
    rates_df = spark.createDataFrame([(1, 10), (2, None)], "key int, rate int")
    enriched_df = lookup_default(
        df, rates_df, ["key"], {"rate": -1}, max_broadcast_rows
    )
    enriched_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (max_broadcast_rows == 100)
    assert dict(enriched_df.collect()) == {1: 10, 2: -1, 3: -1, None: -1}


def test_labels_are_uniform_and_depend_only_on_id_and_seed(spark):
    def assign_labels(df, **options):
        return dict(
            assign_uniform(df, "id", "abc", **options).select("id", "label").collect()
        )

    all_labels = assign_labels(spark.range(9000))
    assert all(2850 < n < 3150 for n in Counter(all_labels.values()).values())
    assert (
        assign_labels(spark.range(50, 90).repartition(3)).items() <= all_labels.items()
    )
    assert assign_labels(spark.range(9000), seed=1) != all_labels


def test_upsert_keeps_latest_value_even_if_null(spark):
    base_df = spark.createDataFrame([(1, "kept"), (2, "old")], "key int, value string")
    writes = [(2, None, 2), (2, "stale", 1), (3, "new", 0)]
    updates_df = spark.createDataFrame(writes, "key int, value string, ts int")
    assert dict(upsert(base_df, updates_df, ["key"], ["ts"]).collect()) == {
        1: "kept",
        2: None,
        3: "new",
    }


def test_format_records_rejects_placeholder_count_mismatch(spark):
    with pytest.raises(ValueError, match="2 places for 1 values"):
        format_records(spark.range(1), "%s: %s", ["id"])


def test_lower_median_returns_lower_of_two_middle_values(spark):
    counts = [(1, 10, 2), (1, 20, 2), (2, 10, 2), (2, 20, 3), (3, 7, 1)]
    histogram_df = spark.createDataFrame(counts, "key int, value int, n int")
    assert dict(lower_median(histogram_df, ["key"], "value", "n").collect()) == {
        1: 10,
        2: 20,
        3: 7,
    }


@pytest.mark.usefixtures("small_slices")
def test_connected_components_of_chain_star_and_pair(spark):
    chain = Random(5).sample(range(400), 400)
    leaves = range(1001, 1200)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in leaves),
        (-1, -2),
        (-2, -1),
        (-3, -3),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    actual = sorted(nodes for _, nodes in members_df.collect())
    assert actual == [[-2, -1], sorted(chain), [1000, *leaves]]


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2025, 3, 9, 2, 30, 0, 999_999),
    ]
    with settings.overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        ts = F.col("ts")
        df = spark.createDataFrame([(time,) for time in times], "ts timestamp_ntz")
        round_trip = clock.from_micros(clock.micros(ts))
        result_df = df.select(round_trip, clock.ticks(ts, clock.SECOND))
        expected = {
            time: (time - datetime(1970, 1, 1)) // timedelta(seconds=1)
            for time in times
        }
        assert dict(result_df.collect()) == expected
