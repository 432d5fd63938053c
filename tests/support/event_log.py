"""Collect a workload's per-task input and shuffle metrics from a dedicated Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    rows_read: int
    rows_written: int
    rows_scanned: int
    peak_bytes: int
    bytes_written: int


def collect_shuffle_metrics(
    spark: SparkSession, log_dir: Path, workload: Callable[[], object]
) -> list[Task]:
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener_args = (
        "measured",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        workload()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "measured").read_bytes().splitlines())
    return [
        Task(
            event["Stage ID"],
            event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"],
            event["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"],
            event["Task Metrics"]["Input Metrics"]["Records Read"],
            event["Task Metrics"]["Peak Execution Memory"],
            event["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"],
        )
        for event in events
        if "Task Metrics" in event
    ]
