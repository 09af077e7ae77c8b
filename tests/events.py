"""Test helpers for capturing task I/O metrics from the Spark event log."""

import json
from contextlib import contextmanager
from typing import NamedTuple


class Task(NamedTuple):
    stage: int
    rows_scanned: int
    rows_shuffled: int
    bytes_shuffled: int
    bytes_spilled: int
    rows_collected: int


@contextmanager
def logged_tasks(spark, folder):
    """Yield a list that is populated on exit with one ``Task`` per Spark task run in the block."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    tasks = []
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    tasks.extend(
        _iter_tasks(map(json.loads, (folder / "events").read_text().split("\n")[:-1]))
    )


def rows_scanned(tasks):
    """Return the total number of rows the tasks read from Parquet."""
    return sum(task.rows_scanned for task in tasks)


def _iter_tasks(events):
    scan_stages, object_agg_stages = set(), set()
    for event in events:
        if event["Event"] == "SparkListenerStageSubmitted":
            operators = str(
                [rdd.get("Scope") for rdd in event["Stage Info"]["RDD Info"]]
            )
            if "Scan parquet" in operators:
                scan_stages.add(event["Stage Info"]["Stage ID"])
            if "ObjectHashAggregate" in operators:
                object_agg_stages.add(event["Stage Info"]["Stage ID"])
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            stage_id = event["Stage ID"]
            metrics = event["Task Metrics"]
            input_metrics = metrics["Input Metrics"]
            shuffle_write_metrics = metrics["Shuffle Write Metrics"]
            rows_read = (
                input_metrics["Records Read"]
                + metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
            yield Task(
                stage_id,
                input_metrics["Records Read"] if stage_id in scan_stages else 0,
                shuffle_write_metrics["Shuffle Records Written"],
                shuffle_write_metrics["Shuffle Bytes Written"],
                metrics["Disk Bytes Spilled"],
                rows_read if stage_id in object_agg_stages else 0,
            )
